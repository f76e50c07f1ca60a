"""Laws of the inventory snapshots: every stocked pair has one dense row per
week from its first move to the last week, balances carry forward, and the
closing balance equals the replay of all moves."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from dimstar.plans import inventory


def test_dense_rows_and_closing_balance(spark, data_dir):
    src = os.path.join(data_dir, "odd")
    dense = inventory.inventory_snapshot_densify(spark, src)
    sparse = inventory.inventory_snapshot_load(spark, src)
    last_week = dense.agg(F.max("week_key")).first()[0]
    firsts = sparse.groupBy("store_code", "product_code").agg(F.min("week_key").alias("first"))
    weeks = spark.sql(
        "SELECT explode(sequence(DATE'2023-01-02', DATE'2027-12-27', INTERVAL 7 DAYS)) AS d").select(
        (F.extract(F.lit("YEAROFWEEK"), "d") * 100 + F.weekofyear("d")).cast("int").alias("week_key"))
    expected = (firsts.join(weeks, (weeks["week_key"] >= firsts["first"]) & (weeks["week_key"] <= last_week))
                .groupBy("store_code", "product_code").count())
    got = dense.groupBy("store_code", "product_code").count()
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())
    closing = dense.filter(F.col("week_key") == last_week).select("store_code", "product_code", "quantity_on_hand")
    replay = inventory.stock_balance_as_of(spark, src, cutoff=dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc))
    joined = closing.join(replay, ["store_code", "product_code"], "full_outer")
    assert joined.filter(~F.col("quantity_on_hand").eqNullSafe(F.col("on_hand"))).count() == 0
    flows = dense.agg(F.sum("quantity_sold_wtd"), F.sum("quantity_received_wtd")).first()
    sparse_flows = sparse.agg(F.sum("quantity_sold_wtd"), F.sum("quantity_received_wtd")).first()
    assert tuple(flows) == tuple(sparse_flows)
