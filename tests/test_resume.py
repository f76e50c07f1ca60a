"""Incremental loads resume after a stop without losing or repeating rows."""

from __future__ import annotations

import os

from dimstar.plans import facts, orders
from dimstar.sources import Warehouse


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_incremental_sales_load_resumes(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    full = _rows(facts.sales_transaction_fact_load(spark, src, Warehouse(spark)))
    wh = Warehouse(spark)
    first = facts.sales_incremental_load(spark, src, wh, files_per_batch=40, max_batches=2)
    assert 0 < first.count() < len(full)
    # A restart with a new warehouse handle on the same run folder picks up where it stopped.
    resumed = facts.sales_incremental_load(spark, src, Warehouse(spark, run_id=wh.run_id), files_per_batch=40)
    assert _rows(resumed) == full
    again = facts.sales_incremental_load(spark, src, Warehouse(spark, run_id=wh.run_id), files_per_batch=40)
    assert again.count() == len(full)


def test_order_snapshot_is_batch_independent_and_resumes(spark, data_dir):
    src = os.path.join(data_dir, "odd")
    whole = _rows(orders.order_snapshot(spark, src))
    monthly = _rows(orders.order_fulfilment_load(spark, src, Warehouse(spark), granularity="month"))
    assert monthly == whole
    wh = Warehouse(spark)
    orders.order_fulfilment_load(spark, src, wh, granularity="quarter", max_batches=3)
    resumed = orders.order_fulfilment_load(spark, src, Warehouse(spark, run_id=wh.run_id), granularity="quarter")
    assert _rows(resumed) == whole


def test_replayed_order_batch_changes_nothing(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    wh = Warehouse(spark)
    orders.order_fulfilment_load(spark, src, wh)
    before = _rows(orders.publish_snapshot(wh, spark.read.parquet(os.path.join(src, "order_headers.parquet"))))
    events = orders.clean_events(spark.read.parquet(os.path.join(src, "order_events.parquet")))
    orders.merge_event_batch(wh, events.limit(500))
    after = _rows(orders.publish_snapshot(wh, spark.read.parquet(os.path.join(src, "order_headers.parquet"))))
    assert after == before


def test_type1_upsert_is_idempotent(spark, data_dir):
    from dimstar.plans import customers
    src = os.path.join(data_dir, "odd")
    wh = Warehouse(spark)
    first = _rows(customers.customer_scd_type1(spark, src, wh))
    second = _rows(customers.customer_scd_type1(spark, src, wh))
    assert first == second
    history = [r["operation"] for r in wh.history("dim_customer").collect()]
    assert history == ["CREATE OR REPLACE", "MERGE"]
