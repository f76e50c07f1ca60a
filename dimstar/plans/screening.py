"""Data-quality jobs over the raw feeds: error events per failed rule, feed
file profiles, the bus matrix of key coverage, the audit dimension, the
junk dimension of till flags, and placeholder members for late products."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstar.functions import blank_to_null, clean_code, utc_date
from dimstar.operators.dimensions import junk_dimension
from dimstar.operators.keys import assign_keys
from dimstar.operators.quality import flag_members, screen
from dimstar.plans.cleansing import accepted_lines, dedupe_lines, product_codes, store_codes
from dimstar.plans.dimensions import product_dimension
from dimstar.session import ensure_utc
from dimstar.sources import Feeds, Warehouse


def _customer_ids(f: Feeds) -> DataFrame:
    return f.customer_changes.select(F.col("customer_id").alias("member")).filter(F.col("member").isNotNull())


def sales_error_events(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """One error event per till line and failed screening rule; writes ``fact_sales_errors``."""
    ensure_utc(spark)
    f = Feeds(spark, source_dir)
    wh = warehouse or Warehouse(spark)
    lines = dedupe_lines(f.pos_lines).withColumn("_p", clean_code("product_code")).withColumn(
        "_s", clean_code("store_code"))
    lines = flag_members(lines, product_codes(f.products), "_p", "product_code", "_known_p")
    lines = flag_members(lines, store_codes(f.stores), "_s", "store_code", "_known_s")
    lines = flag_members(lines, _customer_ids(f), "customer_id", "member", "_known_c")
    rules = {
        "product_missing": blank_to_null("product_code").isNull(),
        "product_unknown": (F.col("_p") != "") & ~F.col("_known_p"),
        "store_unknown": ~F.coalesce(F.col("_known_s"), F.lit(False)),
        "quantity_missing": F.col("quantity").isNull(),
        "currency_missing": F.col("currency").isNull(),
        "customer_unknown": F.col("customer_id").isNotNull() & ~F.col("_known_c"),
    }
    events = screen(lines, rules, ["line_id", "source_file", "loaded_at"]).select(
        "line_id", "rule", "source_file", "loaded_at")
    wh.replace("fact_sales_errors", events)
    return wh.read("fact_sales_errors").select("line_id", "rule", "source_file", "loaded_at")


def source_file_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed file: volumes, repeats, missing and unknown product codes, time span."""
    f = Feeds(spark, source_dir)
    raw = f.pos_lines.withColumn("_p", clean_code("product_code"))
    raw = flag_members(raw, product_codes(f.products), "_p", "product_code", "_known")
    blank = blank_to_null("product_code").isNull()
    prof = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.countDistinct("line_id").alias("distinct_lines"),
        F.count_if(blank).alias("null_product"),
        F.count_if(~blank & ~F.col("_known")).alias("unknown_product"),
        F.count_if(F.col("quantity").isNull()).alias("null_quantity"),
        F.min("sold_at").alias("first_sold_at"), F.max("loaded_at").alias("last_loaded_at"))
    return prof.select("source_file", "raw_rows", "distinct_lines",
                       (F.col("raw_rows") - F.col("distinct_lines")).alias("repeated_rows"),
                       "null_product", "unknown_product", "null_quantity", "first_sold_at", "last_loaded_at")


def _coverage(fact: DataFrame, fact_name: str, keys: dict[str, tuple[str, DataFrame, bool]]) -> DataFrame:
    """Matched / orphan / missing counts of each key of one fact (one pass over it)."""
    df = fact
    aggs = []
    for dim, (column, members, is_code) in keys.items():
        k = f"_k_{dim}"
        df = df.withColumn(k, blank_to_null(clean_code(column)) if is_code else F.col(column))
        df = flag_members(df, members, k, "member", f"_m_{dim}")
        aggs += [F.count_if(F.col(f"_m_{dim}")).alias(f"{dim}__matched"),
                 F.count_if(~F.col(f"_m_{dim}")).alias(f"{dim}__orphan"),
                 F.count_if(F.col(k).isNull()).alias(f"{dim}__null")]
    counts = df.agg(*aggs)
    rows = [F.struct(F.lit(fact_name).alias("fact"), F.lit(dim).alias("dimension"),
                     F.col(f"{dim}__matched").alias("matched"), F.col(f"{dim}__orphan").alias("orphan"),
                     F.col(f"{dim}__null").alias("null_key")) for dim in keys]
    return counts.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def bus_matrix_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fact and dimension of the bus matrix: keys matched, orphaned or missing."""
    f = Feeds(spark, source_dir)
    prod = product_codes(f.products).select(F.col("product_code").alias("member"))
    store = store_codes(f.stores).select(F.col("store_code").alias("member"))
    cust = _customer_ids(f)
    parts = [
        _coverage(dedupe_lines(f.pos_lines), "pos_lines", {
            "product": ("product_code", prod, True), "store": ("store_code", store, True),
            "customer": ("customer_id", cust, False)}),
        _coverage(f.stock_moves.dropDuplicates(["move_id"]), "stock_moves", {
            "product": ("product_code", prod, True), "store": ("store_code", store, True)}),
        _coverage(f.order_lines.dropDuplicates(["order_id", "line_no"]), "order_lines", {
            "product": ("product_code", prod, True)}),
        _coverage(f.order_headers.dropDuplicates(["order_id"]), "order_headers", {
            "store": ("store_code", store, True), "customer": ("customer_id", cust, False)}),
        _coverage(f.promo_windows.dropDuplicates(["product_code", "promo_code"]), "promo_windows", {
            "product": ("product_code", prod, True)}),
    ]
    return reduce(DataFrame.unionByName, parts)


def audit_tagged_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit attributes of each accepted line: source file, load time, lateness, copies."""
    ensure_utc(spark)
    f = Feeds(spark, source_dir)
    lines = accepted_lines(f.pos_lines, f.products, f.stores)
    copies = f.pos_lines.groupBy("line_id").agg(F.count(F.lit(1)).cast("int").alias("copies"))
    late = F.datediff(utc_date("loaded_at"), utc_date("sold_at")).cast("int")
    return (lines.join(copies, "line_id")
            .select("line_id", "source_file", "loaded_at", late.alias("lateness_days"), "copies",
                    (late > 1).alias("is_late")))


def sales_junk_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed till flag combinations (tender, entry mode, loyalty scan) with keys and line counts."""
    lines = dedupe_lines(Feeds(spark, source_dir).pos_lines)
    return junk_dimension(lines, ["tender_type", "entry_mode", "loyalty_scanned"], "junk_key", "line_count")


PLACEHOLDER_SOURCES = {
    "pos_lines": "sold_at", "stock_moves": "moved_at", "order_lines": None, "promo_windows": None,
}


def inferred_products(f: Feeds) -> DataFrame:
    """Codes referenced by facts but unknown to the product master, keyed after it."""
    refs = []
    for table, ts in PLACEHOLDER_SOURCES.items():
        df = getattr(f, table)
        seen = F.col(ts) if ts else F.lit(None).cast("timestamp")
        refs.append(df.select(blank_to_null(clean_code("product_code")).alias("product_code"),
                              seen.alias("_seen"), F.lit(table).alias("_src")))
    codes = (reduce(DataFrame.unionByName, refs).filter(F.col("product_code").isNotNull())
             .join(product_codes(f.products), "product_code", "left_anti")
             .groupBy("product_code").agg(F.min("_seen").alias("first_seen_at"),
                                          F.array_sort(F.collect_set("_src")).alias("sources")))
    known = f.products.count()
    keyed = assign_keys(codes, "product_key", ["product_code"], start=known)
    return keyed.select("product_key", "product_code", "first_seen_at", "sources")


def refresh_placeholders(dim: DataFrame, master_dim: DataFrame) -> DataFrame:
    """Overwrite inferred members whose master row has arrived, keeping their key."""
    arrived = master_dim.drop("product_key", "is_inferred")
    inferred = dim.filter(F.col("is_inferred"))
    filled = (inferred.select("product_key", "product_code").join(arrived, "product_code", "inner")
              .withColumn("is_inferred", F.lit(False)))
    untouched = dim.join(filled.select("product_code"), "product_code", "left_anti")
    return untouched.unionByName(filled.select(*dim.columns))


def late_arriving_products(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append placeholder members for unknown product codes to ``dim_product``.

    Placeholders carry ``is_inferred`` and NULL attributes. A run on an existing
    dimension keeps every key: placeholders whose master row has arrived are
    filled in place, and new members are numbered after the highest key.
    """
    ensure_utc(spark)
    f = Feeds(spark, source_dir)
    wh = warehouse or Warehouse(spark)
    master = product_dimension(f.products).withColumn("is_inferred", F.lit(False))
    new = inferred_products(f)
    if wh.exists("dim_product"):
        dim = refresh_placeholders(wh.read("dim_product"), master)
        highest = dim.agg(F.max("product_key")).first()[0] or 0
        missing = master.drop("product_key").join(dim.select("product_code"), "product_code", "left_anti")
        dim = dim.unionByName(assign_keys(missing, "product_key", ["product_code"], start=highest).select(*dim.columns))
        highest += missing.count()
        unseen = new.drop("product_key").join(dim.select("product_code"), "product_code", "left_anti")
        added = assign_keys(unseen, "product_key", ["product_code"], start=highest)
        keys = dim.select("product_key", "product_code").unionByName(added.select("product_key", "product_code"))
        new = new.drop("product_key").join(keys, "product_code")
    else:
        dim, added = master, new
    placeholders = added.select(
        "product_key", "product_code",
        *[F.lit(None).cast(master.schema[c].dataType).alias(c) for c in master.columns
          if c not in ("product_key", "product_code", "is_inferred")],
        F.lit(True).alias("is_inferred"))
    wh.replace("dim_product", dim.unionByName(placeholders.select(*dim.columns)).select(*master.columns), operation="MERGE")
    wh.replace("inferred_products", new.select("product_key", "product_code", "first_seen_at", "sources"))
    inferred = wh.read("inferred_products")
    return inferred.select("product_key", "product_code", "first_seen_at", "sources")
