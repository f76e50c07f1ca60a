"""Cross-domain jobs: drill-across comparison of facts, the multi-domain
mart built on shared dimensions, and the load history of the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstar.functions import clean_code, month_key, sum_cents, title_words, utc_date
from dimstar.operators.star import drill_across
from dimstar.plans.cleansing import accepted_lines
from dimstar.plans.inventory import accepted_moves
from dimstar.session import ensure_utc
from dimstar.sources import Feeds, Warehouse


def _categories(f: Feeds) -> DataFrame:
    return f.products.select(clean_code("product_code").alias("product_code"),
                             title_words("category").alias("category"))


def drill_across_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Till sales, web orders and stock receipts per month and category.

    Each fact is aggregated to (month, category) on its own, and only the
    aggregates are combined, so facts of different grain never meet row by row.
    """
    ensure_utc(spark)
    f = Feeds(spark, source_dir)
    cats = _categories(f)
    till = (accepted_lines(f.pos_lines, f.products, f.stores).join(cats, "product_code")
            .groupBy(month_key(utc_date("sold_at")).alias("month"), "category")
            .agg(F.sum("quantity").cast("long").alias("till_units"), sum_cents("amount").alias("till_revenue")))
    headers = f.order_headers.select("order_id", "ordered_at").dropDuplicates(["order_id"])
    web_lines = (f.order_lines.dropDuplicates(["order_id", "line_no"])
                 .withColumn("product_code", clean_code("product_code"))
                 .join(headers, "order_id").join(cats, "product_code"))
    web = (web_lines.groupBy(month_key(utc_date("ordered_at")).alias("month"), "category")
           .agg(F.sum("quantity").cast("long").alias("web_units")))
    receipts = accepted_moves(f.stock_moves, f.products, f.stores).filter(F.col("move_type") == "receipt")
    received = (receipts.join(cats, "product_code")
                .groupBy(month_key(utc_date("moved_at")).alias("month"), "category")
                .agg(F.sum("quantity").cast("long").alias("received_units")))
    out = drill_across([till, web, received], ["month", "category"])
    zero = F.lit(0)
    return out.select("month", "category",
                      F.coalesce("till_units", zero.cast("long")).alias("till_units"),
                      F.coalesce("till_revenue", zero.cast("decimal(18,2)")).alias("till_revenue"),
                      F.coalesce("web_units", zero.cast("long")).alias("web_units"),
                      F.coalesce("received_units", zero.cast("long")).alias("received_units"))


def multi_domain_mart(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build the sales, inventory and order stars on shared dimensions, then
    report per month and store across them.

    Loads ``dim_product``, ``dim_store``, ``dim_customer`` (conformed), the
    line-grain ``fact_sales``, the weekly ``fact_inventory_snapshot`` and the
    ``fact_order_fulfilment`` accumulating snapshot into one warehouse, and
    returns monthly till revenue, units received and web orders per store,
    each fact aggregated before the facts are combined.
    """
    from dimstar.plans import customers, dimensions, facts, inventory, orders
    ensure_utc(spark)
    wh = warehouse or Warehouse(spark)
    f = Feeds(spark, source_dir)
    dimensions.product_dimension_load(spark, source_dir, wh)
    store_dim = dimensions.store_dimension_load(spark, source_dir, wh)
    wh.replace("dim_customer", customers.conformed_customer_dimension(spark, source_dir))
    sales = facts.sales_transaction_fact_load(spark, source_dir, wh)
    inventory.inventory_snapshot_load(spark, source_dir, wh)
    orders.order_fulfilment_load(spark, source_dir, wh, granularity="year")
    stores = store_dim.select("store_key", "store_code")
    till = (sales.groupBy((F.col("date_key") / 100).cast("int").alias("month"), "store_key")
            .agg(F.sum("sales_amount").cast("decimal(18,2)").alias("till_revenue")))
    received = (accepted_moves(f.stock_moves, f.products, f.stores).filter(F.col("move_type") == "receipt")
                .join(stores, "store_code")
                .groupBy(month_key(utc_date("moved_at")).alias("month"), "store_key")
                .agg(F.sum("quantity").cast("long").alias("received_units")))
    web = (f.order_headers.dropDuplicates(["order_id"]).withColumn("store_code", clean_code("store_code"))
           .join(stores, "store_code")
           .join(wh.read("fact_order_fulfilment").select("order_id"), "order_id", "left_semi")
           .groupBy(month_key(utc_date("ordered_at")).alias("month"), "store_key")
           .agg(F.count(F.lit(1)).alias("web_orders")))
    report = drill_across([till, received, web], ["month", "store_key"])
    return (report.join(stores, "store_key", "left")
            .select("month", "store_key", "store_code",
                    F.coalesce("till_revenue", F.lit(0).cast("decimal(18,2)")).alias("till_revenue"),
                    F.coalesce("received_units", F.lit(0).cast("long")).alias("received_units"),
                    F.coalesce("web_orders", F.lit(0).cast("long")).alias("web_orders")))


def load_audit_history(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every write to each warehouse table, with version, operation and rows.

    Loads the raw till feed by appending one batch per year of arrival, and
    maintains the order accumulating snapshot by merges; ``table_kind`` then
    tells append-only tables from merged ones.
    """
    from dimstar.plans import orders
    ensure_utc(spark)
    wh = warehouse or Warehouse(spark)
    f = Feeds(spark, source_dir)
    raw = f.pos_lines.withColumn("_year", F.year("loaded_at"))
    years = [r["_year"] for r in raw.select("_year").distinct().orderBy("_year").collect()]
    for y in years:
        wh.append("raw_sales_lines", raw.filter(F.col("_year") == y).drop("_year"), label=f"arrived in {y}")
    orders.order_fulfilment_load(spark, source_dir, wh, granularity="year")
    hist = wh.history().filter(~F.col("table_name").startswith("_"))
    kinds = hist.groupBy("table_name").agg(
        F.when(F.count_if(F.col("operation") == "MERGE") > 0, F.lit("merged"))
         .when(F.count_if(F.col("operation") == "WRITE") > 0, F.lit("append-only"))
         .otherwise(F.lit("replaced")).alias("table_kind"))
    return hist.join(kinds, "table_name").select(
        "table_name", "version", "operation", "rows_written", "table_kind").orderBy("table_name", "version")
