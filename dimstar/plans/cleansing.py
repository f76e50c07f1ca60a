"""Refining raw till lines into accepted sales lines.

The accepted lines are the common input of every sales report: exact
repeats removed (one row per ``line_id``), product and store codes trimmed,
upper-cased and found in the product and store masters, quantity present.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstar.functions import clean_code, money, utc_date
from dimstar.sources import Feeds, Warehouse
from dimstar.session import ensure_utc

CLEAN_COLUMNS = [
    "line_id", "txn_id", "line_no", "sold_at", "sale_date", "store_code", "product_code",
    "customer_id", "promo_code", "quantity", "unit_price", "discount_amount", "sales_amount",
    "source_file", "loaded_at",
]


def dedupe_lines(pos_lines: DataFrame) -> DataFrame:
    """One row per ``line_id``; repeats are exact copies, so any copy will do."""
    return pos_lines.dropDuplicates(["line_id"])


def product_codes(products: DataFrame) -> DataFrame:
    return products.select(clean_code("product_code").alias("product_code")).distinct()


def store_codes(stores: DataFrame) -> DataFrame:
    return stores.select(clean_code("store_code").alias("store_code")).distinct()


def _flag_known(df: DataFrame, members: DataFrame, column: str, flag: str) -> DataFrame:
    marked = members.select(F.col(column).alias(f"_{flag}_code")).withColumn(flag, F.lit(True))
    return (df.join(marked, df[column] == marked[f"_{flag}_code"], "left")
            .drop(f"_{flag}_code")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def screen_lines(pos_lines: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """De-duplicated lines with cleaned codes and ``reasons`` (empty = accepted)."""
    lines = (dedupe_lines(pos_lines)
             .withColumn("product_code", clean_code("product_code"))
             .withColumn("store_code", clean_code("store_code")))
    lines = _flag_known(lines, product_codes(products), "product_code", "_known_product")
    lines = _flag_known(lines, store_codes(stores), "store_code", "_known_store")
    reasons = F.filter(F.array(
        F.when(~F.col("_known_product"), F.lit("product_unknown")),
        F.when(~F.col("_known_store"), F.lit("store_unknown")),
        F.when(F.col("quantity").isNull(), F.lit("quantity_missing")),
    ), lambda x: x.isNotNull())
    return lines.withColumn("reasons", reasons).drop("_known_product", "_known_store")


def accepted_lines(pos_lines: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Accepted lines with cleaned codes (raw double amounts kept).

    Semi joins against the product and store code sets: each is a small
    distinct set, so Spark broadcasts it and the large feed is never shuffled
    for the membership test; only the ``line_id`` de-duplication shuffles.
    """
    # Repeats are exact copies, so filtering before the de-duplication is
    # equivalent and keeps rejected rows out of the shuffle.
    lines = (pos_lines.filter(F.col("quantity").isNotNull())
             .withColumn("product_code", clean_code("product_code"))
             .withColumn("store_code", clean_code("store_code")))
    lines = (lines.join(product_codes(products), "product_code", "left_semi")
             .join(store_codes(stores), "store_code", "left_semi"))
    return dedupe_lines(lines)


def to_clean_lines(lines: DataFrame) -> DataFrame:
    """Typed clean-lines shape: UTC sale date and amounts as exact cents."""
    return lines.select(
        "line_id", "txn_id", "line_no", "sold_at", utc_date("sold_at").alias("sale_date"),
        "store_code", "product_code", "customer_id", "promo_code", "quantity",
        money("unit_price").alias("unit_price"), money("discount_amount").alias("discount_amount"),
        money("amount").alias("sales_amount"), "source_file", "loaded_at")


def clean_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted, typed sales lines computed from the raw feeds (no writes)."""
    ensure_utc(spark)
    f = Feeds(spark, source_dir)
    return to_clean_lines(accepted_lines(f.pos_lines, f.products, f.stores))


def sales_cleanse(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write accepted lines to ``sales_lines`` and rejected ones, with their
    reasons, to ``sales_lines_quarantine``; return the accepted lines."""
    ensure_utc(spark)
    wh = warehouse or Warehouse(spark)
    f = Feeds(spark, source_dir)
    screened = screen_lines(f.pos_lines, f.products, f.stores).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = to_clean_lines(screened.filter(F.size("reasons") == 0))
        rejected = screened.filter(F.size("reasons") > 0)
        wh.replace("sales_lines", accepted)
        wh.replace("sales_lines_quarantine", rejected)
    finally:
        screened.unpersist()
    return wh.read("sales_lines").select(*CLEAN_COLUMNS)
