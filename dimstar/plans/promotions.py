"""Promotion coverage: the factless fact of which product could be sold on
which promotion on which day, and what actually sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstar.functions import clean_code, date_key, money, utc_date
from dimstar.operators.factless import coverage_days, coverage_split, zero_activity
from dimstar.plans.cleansing import accepted_lines, product_codes
from dimstar.session import ensure_utc
from dimstar.sources import Feeds, Warehouse

OPEN_END = "2026-06-30"


def coverage(f: Feeds, open_end: str = OPEN_END) -> DataFrame:
    windows = (f.promo_windows.withColumn("product_code", clean_code("product_code"))
               .join(product_codes(f.products), "product_code", "left_semi"))
    days = coverage_days(windows, "starts_on", "ends_on", open_end, ["product_code", "promo_code"])
    return days.select(date_key("day").alias("date_key"), "product_code", "promo_code")


def promotion_coverage_load(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append eligible (day, product, promotion) rows that ``fact_promotion_coverage`` doesn't hold yet."""
    ensure_utc(spark)
    wh = warehouse or Warehouse(spark)
    key = ["date_key", "product_code", "promo_code"]
    wh.append_new("fact_promotion_coverage", coverage(Feeds(spark, source_dir)), key)
    return wh.read("fact_promotion_coverage").select(*key)


def _daily_sales(f: Feeds) -> DataFrame:
    lines = accepted_lines(f.pos_lines, f.products, f.stores)
    return lines.select(date_key(utc_date("sold_at")).alias("date_key"), "product_code",
                        money("amount").alias("cents"))


def promotion_zero_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products on promotion on a day whose sales that day total zero."""
    ensure_utc(spark)
    f = Feeds(spark, source_dir)
    zero = zero_activity(coverage(f), _daily_sales(f), ["date_key", "product_code"], "cents", "sales_during_promo")
    names = f.products.select(clean_code("product_code").alias("product_code"), "product_name")
    return zero.join(names, "product_code", "left").select(
        "date_key", "product_code", "product_name", F.col("sales_during_promo").cast("decimal(18,2)"))


def promotion_coverage_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per promotion: eligible product-days, those with a sale and those without."""
    ensure_utc(spark)
    f = Feeds(spark, source_dir)
    cov = coverage(f)
    sold, unsold = coverage_split(cov, _daily_sales(f), ["date_key", "product_code"])
    marked = (sold.select("promo_code", F.lit(1).alias("s"))
              .unionByName(unsold.select("promo_code", F.lit(0).alias("s"))))
    return marked.groupBy("promo_code").agg(
        F.count(F.lit(1)).alias("eligible_days"), F.sum("s").cast("long").alias("sold_days"),
        F.sum(1 - F.col("s")).cast("long").alias("unsold_days"))


def promotion_sales_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold of promoted products against what they sell on days without any promotion.

    Days run from the first to the last sale of all. A product's baseline is its mean daily units over the days
    on which no promotion covers it, days without sales included; without such a day it has none and counts
    in ``eligible_days`` only. The mean comes from totals, so quiet days need no rows.
    """
    ensure_utc(spark)
    f = Feeds(spark, source_dir)
    lines = accepted_lines(f.pos_lines, f.products, f.stores)
    sold = lines.groupBy("product_code", date_key(utc_date("sold_at")).alias("date_key")).agg(F.sum("quantity").alias("units"))
    period = sold.agg(F.min("date_key").alias("first_key"), F.max("date_key").alias("last_key"))
    as_date = lambda c: F.to_date(F.col(c).cast("string"), "yyyyMMdd")
    days = period.select("*", (F.datediff(as_date("last_key"), as_date("first_key")) + 1).alias("days"))
    covered = coverage(f).join(F.broadcast(days), F.col("date_key").between(F.col("first_key"), F.col("last_key")))
    covered = covered.join(sold, ["product_code", "date_key"], "left").withColumn("units", F.coalesce("units", F.lit(0)))

    # A day under several promotions counts once for the baseline.
    promoted = covered.groupBy("product_code", "date_key", "days").agg(F.max("units").alias("units")).groupBy("product_code", "days").agg(
        F.count("*").alias("covered_days"), F.sum("units").alias("covered_units"))
    totals = sold.groupBy("product_code").agg(F.sum("units").alias("all_units"))
    free_days = F.col("days") - F.col("covered_days")
    free_units = F.coalesce("all_units", F.lit(0)) - F.col("covered_units")
    baselines = promoted.join(totals, "product_code", "left").select(
        "product_code", F.when(free_days > 0, free_units / free_days).alias("baseline"))

    products = covered.groupBy("promo_code", "product_code").agg(F.count("*").alias("days"), F.sum("units").alias("units"))
    known = F.col("baseline").isNotNull()
    sums = products.join(baselines, "product_code").groupBy("promo_code").agg(
        F.sum("days").alias("eligible_days"), F.coalesce(F.sum(F.when(known, F.col("units"))), F.lit(0)).alias("promo_units"),
        F.coalesce(F.sum(F.col("days") * F.col("baseline")), F.lit(0.0)).alias("expected_units"))
    return sums.withColumn("lift", F.when(F.col("expected_units") > 0, F.col("promo_units") / F.col("expected_units")))
