"""Approximate aggregates stay within their stated error of the exact answer."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from dimstar.functions import month_key, utc_date
from dimstar.plans import sales
from dimstar.plans.cleansing import accepted_lines
from dimstar.sources import Feeds


def test_distinct_customers_within_five_percent(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    approx = sales.distinct_customers_approx(spark, src)
    f = Feeds(spark, src)
    exact = (accepted_lines(f.pos_lines, f.products, f.stores).filter(F.col("customer_id").isNotNull())
             .groupBy("store_code", month_key(utc_date("sold_at")).alias("month"))
             .agg(F.countDistinct("customer_id").alias("exact"), F.count(F.lit(1)).alias("lines")))
    joined = approx.join(exact, ["store_code", "month"]).collect()
    assert len(joined) == approx.count() == exact.count()
    for r in joined:
        assert abs(r["approx_customers"] - r["exact"]) <= 0.05 * r["exact"]
        assert r["exact_lines"] == r["lines"]


def test_basket_quantiles_within_one_percent_of_rank(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    q = {r["store_code"]: r for r in sales.basket_value_quantiles_approx(spark, src).collect()}
    baskets = sales.sales_basket_summary(spark, src).select("store_code", F.col("basket_amount").cast("double"))
    by_store: dict[str, list[float]] = {}
    for r in baskets.collect():
        by_store.setdefault(r[0], []).append(r[1])
    for store, values in by_store.items():
        values.sort()
        n = len(values)
        assert q[store]["baskets"] == n
        for quantile, col in [(0.5, "p50"), (0.9, "p90")]:
            exact_rank = math.ceil(quantile * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q[store][col]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1
