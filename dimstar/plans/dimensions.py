"""Product and store dimension loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimstar.functions import money, title_words
from dimstar.operators.dimensions import build_dimension
from dimstar.sources import Feeds, Warehouse


def product_dimension(products: DataFrame) -> DataFrame:
    """Product members keyed 1..n in code order; category title-cased, price exact."""
    return build_dimension(
        products, "product_code",
        ["product_name", title_words("category").alias("category"), "subcategory", "department",
         "brand", money("list_price").alias("list_price"), "is_active"],
        "product_key")


def store_dimension(stores: DataFrame) -> DataFrame:
    """Store members keyed 1..n in code order; region title-cased."""
    return build_dimension(
        stores, "store_code",
        ["store_name", "store_type", "city", "state", title_words("region").alias("region"),
         "country", "unit_id", "time_zone", "currency"],
        "store_key")


def product_dimension_load(spark: SparkSession, source_dir: str,
                           warehouse: Warehouse | None = None) -> DataFrame:
    """Load ``dim_product`` from the product master and return it."""
    wh = warehouse or Warehouse(spark)
    wh.replace("dim_product", product_dimension(Feeds(spark, source_dir).products))
    return wh.read("dim_product")


def store_dimension_load(spark: SparkSession, source_dir: str,
                         warehouse: Warehouse | None = None) -> DataFrame:
    """Load ``dim_store`` from the store master and return it."""
    wh = warehouse or Warehouse(spark)
    wh.replace("dim_store", store_dimension(Feeds(spark, source_dir).stores))
    return wh.read("dim_store")
