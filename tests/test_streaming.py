"""Streams restart without loss or repeats, and replayed batches are skipped.
Till lines here are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from dimstar.sources import FEED_SCHEMAS, Warehouse
from dimstar.streaming.ingest import pos_stream_ingest
from dimstar.streaming.sales import hourly_store_sales_stream

T0 = dt.datetime(2025, 3, 1, 9, 0)


def _lines(spark, ids, file_name):
    rows = [(i, f"T{i // 3}", i % 3, T0 + dt.timedelta(minutes=i), "ST-0001", "SKU-1", None, None, 1, 2.5, 0.0, 2.5,
             "ALD", "card", "scan", True, None, file_name, T0 + dt.timedelta(minutes=i, seconds=30)) for i in ids]
    return spark.createDataFrame(rows, FEED_SCHEMAS["pos_lines"])


def _drop(spark, feed, df):
    df.coalesce(1).write.mode("append").parquet(feed)


def test_ingest_restarts_without_loss_or_repeats(spark):
    feed = os.path.join(tempfile.mkdtemp(prefix="feed-"), "pos")
    wh = Warehouse(spark)
    _drop(spark, feed, _lines(spark, range(0, 10), "f1"))
    _drop(spark, feed, _lines(spark, list(range(10, 20)) + [3, 3], "f2"))   # repeats of an earlier line
    first = pos_stream_ingest(spark, feed, wh)
    assert first.count() == 20
    _drop(spark, feed, _lines(spark, list(range(20, 25)) + [12], "f3"))
    resumed = pos_stream_ingest(spark, feed, Warehouse(spark, run_id=wh.run_id))
    assert sorted(r["line_id"] for r in resumed.collect()) == list(range(25))
    again = pos_stream_ingest(spark, feed, Warehouse(spark, run_id=wh.run_id))
    assert again.count() == 25


def test_backlog_of_small_files_is_one_batch(spark):
    feed = os.path.join(tempfile.mkdtemp(prefix="feed-"), "pos")
    for i in range(4):
        _drop(spark, feed, _lines(spark, range(i * 5, i * 5 + 7), f"f{i}"))
    for files_per_batch, batches in [(None, 1), (1, 4)]:
        wh = Warehouse(spark)
        assert pos_stream_ingest(spark, feed, wh, files_per_batch).count() == 22
        assert wh.read("_batches_ingest_raw_sales_lines").count() == batches


def test_hourly_sales_do_not_depend_on_batches(spark):
    feed = os.path.join(tempfile.mkdtemp(prefix="feed-"), "pos")
    for i in range(3):
        _drop(spark, feed, _lines(spark, range(i * 4000, i * 4000 + 4000, 25), f"f{i}"))
    for i in (10**6, 10**6 + 1):   # close the last windows
        _drop(spark, feed, _lines(spark, [i], "end").withColumn("store_code", F.lit(None).cast("string")))
    products = spark.createDataFrame([("SKU-1",)], "product_code string")
    stores = spark.createDataFrame([("ST-0001",)], "store_code string")
    results, batches = [], []
    for files_per_batch in (None, 1):
        wh = Warehouse(spark)
        sold = hourly_store_sales_stream(spark, feed, products, stores, wh, files_per_batch=files_per_batch)
        results.append(sorted(map(tuple, sold.collect())))
        batches.append(wh.read("_batches_hourly_store_sales").count())
    assert results[0] == results[1] and sum(r[2] for r in results[0]) == 480
    assert batches[0] < batches[1]
