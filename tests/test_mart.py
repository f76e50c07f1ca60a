"""Jobs without a fixed output, checked by their laws: the load history tells
merged tables from append-only ones, and the mart's report keeps every cent
of the sales fact."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from dimstar.plans import mart
from dimstar.sources import Warehouse


def test_load_history_kinds(spark, data_dir):
    src = os.path.join(data_dir, "odd")
    hist = mart.load_audit_history(spark, src, Warehouse(spark))
    kinds = {r["table_name"]: r["table_kind"] for r in hist.collect()}
    assert kinds["raw_sales_lines"] == "append-only"
    assert kinds["order_fulfilment_state"] == "merged"
    raw = hist.filter(F.col("table_name") == "raw_sales_lines")
    versions = [r["version"] for r in raw.orderBy("version").collect()]
    assert versions == list(range(len(versions)))
    assert raw.agg(F.sum("rows_written")).first()[0] == spark.read.parquet(os.path.join(src, "pos_lines.parquet")).count()


def test_mart_report_conserves_sales(spark, data_dir):
    src = os.path.join(data_dir, "odd")
    wh = Warehouse(spark)
    report = mart.multi_domain_mart(spark, src, wh)
    sales_total = wh.read("fact_sales").agg(F.sum("sales_amount")).first()[0]
    assert report.agg(F.sum("till_revenue")).first()[0] == sales_total
    assert report.groupBy("month", "store_key").count().filter("count > 1").count() == 0
    assert wh.read("fact_order_fulfilment").count() > 0 and wh.read("dim_customer").count() > 0
