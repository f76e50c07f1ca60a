"""Sales fact loads: the line-grain transaction fact with resolved surrogate
keys, the daily fact, the resumable file-by-file incremental load, and the
compaction of cleaned lines into clustered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstar.functions import date_key, money, month_key, sum_cents, utc_date
from dimstar.operators.keys import assign_keys, resolve_keys
from dimstar.operators.quality import require_not_null
from dimstar.plans.cleansing import CLEAN_COLUMNS, accepted_lines, screen_lines, to_clean_lines
from dimstar.plans.dimensions import product_dimension, store_dimension
from dimstar.session import ensure_utc
from dimstar.sources import Feeds, Warehouse

FACT_COLUMNS = ["line_id", "date_key", "product_key", "store_key", "customer_id", "txn_id",
                "quantity_sold", "unit_price", "sales_amount"]


def transaction_fact(lines: DataFrame, dim_product: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Accepted lines with surrogate keys; codes that do not resolve leave the row out."""
    keyed = resolve_keys(lines, dim_product, "product_code", "product_key", on_missing="drop")
    keyed = resolve_keys(keyed, dim_store, "store_code", "store_key", on_missing="drop")
    return keyed.select(
        "line_id", date_key(utc_date("sold_at")).alias("date_key"), "product_key", "store_key", "customer_id",
        "txn_id", F.col("quantity").alias("quantity_sold"), money("unit_price").alias("unit_price"),
        money("amount").alias("sales_amount"))


def dimension_keys(f: Feeds) -> tuple[DataFrame, DataFrame]:
    return (product_dimension(f.products).select("product_key", "product_code"),
            store_dimension(f.stores).select("store_key", "store_code"))


def sales_transaction_fact_load(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Resolve keys and append new lines to ``fact_sales``; unresolved or incomplete ones go to quarantine."""
    ensure_utc(spark)
    f = Feeds(spark, source_dir)
    wh = warehouse or Warehouse(spark)
    dim_product, dim_store = dimension_keys(f)
    screened = screen_lines(f.pos_lines, f.products, f.stores)
    wh.append_new("fact_sales_quarantine", screened.filter(F.size("reasons") > 0), ["line_id"])
    fact = transaction_fact(accepted_lines(f.pos_lines, f.products, f.stores), dim_product, dim_store)
    wh.append_new("fact_sales", require_not_null(fact, ["line_id", "date_key", "product_key", "store_key"]), ["line_id"])
    return wh.read("fact_sales").select(*FACT_COLUMNS)


def sales_daily_fact_load(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write ``fact_sales_daily``: quantity and cents summed per day, product and store."""
    ensure_utc(spark)
    f = Feeds(spark, source_dir)
    wh = warehouse or Warehouse(spark)
    dim_product, dim_store = dimension_keys(f)
    lines = accepted_lines(f.pos_lines, f.products, f.stores)
    keyed = resolve_keys(lines, dim_product, "product_code", "product_key", on_missing="drop")
    keyed = resolve_keys(keyed, dim_store, "store_code", "store_key", on_missing="drop")
    daily = keyed.groupBy(date_key(utc_date("sold_at")).alias("date_key"), "product_key", "store_key").agg(
        F.sum("quantity").cast("long").alias("quantity_sold"), sum_cents("amount").alias("sales_amount"))
    wh.replace("fact_sales_daily", daily)
    return wh.read("fact_sales_daily").select("date_key", "product_key", "store_key", "quantity_sold", "sales_amount")


def feed_files(pos_lines: DataFrame) -> DataFrame:
    """Feed files with their earliest ``loaded_at`` (the order they are loaded in)."""
    return pos_lines.groupBy("source_file").agg(F.min("loaded_at").alias("first_loaded_at"))


def sales_incremental_load(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                           files_per_batch: int = 1000, max_batches: int | None = None) -> DataFrame:
    """Load the till feed file by file into ``fact_sales_incremental``.

    Files are taken in order of their earliest ``loaded_at`` (ties by name),
    in batches of ``files_per_batch``. A batch appends the accepted lines of
    its files whose ``line_id`` is not already in the fact (the earliest file
    holding a line loads it), then records its files in ``_processed_files``.
    Rerunning with the same warehouse resumes at the first unprocessed file;
    a batch interrupted after its append but before its record is redone
    without repeating lines, because loaded ids are skipped. The file list is
    ranked in Spark (only the number of batches reaches the driver).
    ``max_batches`` stops early.
    """
    ensure_utc(spark)
    f = Feeds(spark, source_dir)
    wh = warehouse or Warehouse(spark)
    fact_name, log_name = "fact_sales_incremental", "_processed_files"
    files = feed_files(f.pos_lines)
    if wh.exists(log_name):
        files = files.join(wh.read(log_name).select("source_file"), "source_file", "left_anti")
    ranked = assign_keys(files, "file_rank", ["first_loaded_at", "source_file"])
    wh.checkpoint_dir()
    ranked = ranked.withColumn("batch", ((F.col("file_rank") - 1) / files_per_batch).cast("long")).checkpoint(eager=True)
    last = ranked.agg(F.max("batch").alias("b")).first()["b"]
    batches = [] if last is None else list(range(last + 1))
    if max_batches is not None:
        batches = batches[:max_batches]
    dim_product, dim_store = dimension_keys(f)
    for b in batches:
        order = ranked.filter(F.col("batch") == b).select("source_file", "file_rank")
        raw = f.pos_lines.join(F.broadcast(order), "source_file")
        # Within the batch, a line repeated across files is loaded from its earliest file.
        lines = accepted_lines(raw, f.products, f.stores)
        fact = transaction_fact(lines, dim_product, dim_store)
        wh.append_new(fact_name, fact, ["line_id"])
        wh.append(log_name, order)
    if not wh.exists(fact_name):
        return spark.createDataFrame([], transaction_fact(
            accepted_lines(f.pos_lines, f.products, f.stores), dim_product, dim_store).schema)
    return wh.read(fact_name).select(*FACT_COLUMNS)


def sales_compaction(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                     files_per_partition: int = 2) -> DataFrame:
    """Rewrite cleaned lines as ``sales_lines_compacted``: partitioned by sale
    month, at most ``files_per_partition`` files each, rows sorted by store
    and sale time within every file. Rows are unchanged."""
    ensure_utc(spark)
    f = Feeds(spark, source_dir)
    wh = warehouse or Warehouse(spark)
    clean = to_clean_lines(accepted_lines(f.pos_lines, f.products, f.stores)).withColumn(
        "sale_month", month_key("sale_date"))
    # A store's rows of one month share a file: clustered by store, files bounded per month.
    bucket = F.pmod(F.xxhash64("store_code"), F.lit(files_per_partition))
    laid_out = (clean.repartition("sale_month", bucket)
                .sortWithinPartitions("sale_month", "store_code", "sold_at"))
    wh.replace("sales_lines_compacted", laid_out, partition_by=["sale_month"])
    return wh.read("sales_lines_compacted").select(*CLEAN_COLUMNS)
