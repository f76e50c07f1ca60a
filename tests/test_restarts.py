"""Loads that run again on a grown feed, or after a stop, equal one clean run."""

from __future__ import annotations

from pyspark.sql import functions as F

from dimstar.plans.inventory import inventory_late_restatement, inventory_snapshot_load
from dimstar.plans.orders import order_fulfilment_load
from dimstar.plans.screening import late_arriving_products
from dimstar.sources import Warehouse


def _with(spark, source: str, folder, **changed) -> str:
    """A feed folder in which some tables are replaced."""
    for table in ("products", "pos_lines", "stock_moves", "order_events", "order_headers", "order_lines", "promo_windows", "stores"):
        rows = changed.get(table, spark.read.parquet(f"{source}/{table}.parquet"))
        rows.write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


def test_events_recorded_later_in_a_loaded_period(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    events = spark.read.parquet(f"{source}/order_events.parquet")
    half = _with(spark, source, tmp_path / "half", order_events=events.where("recorded_at < timestamp '2025-06-15'"))
    warehouse = Warehouse(spark)
    order_fulfilment_load(spark, half, warehouse)
    grown = order_fulfilment_load(spark, source, warehouse)
    clean = order_fulfilment_load(spark, source)
    assert sorted(map(str, grown.collect())) == sorted(map(str, clean.collect()))


def test_held_events_survive_a_stop_while_they_are_written(spark):
    warehouse = Warehouse(spark)
    warehouse.replace("held", spark.range(3))
    # A stop leaves a folder whose audit row was never written.
    spark.range(1).write.parquet(f"{warehouse.path('held')}/_load=1")
    again = Warehouse(spark, run_id=warehouse.run_id)
    assert again.current("held", spark.range(1).schema).count() == 3
    again.replace("held", spark.range(5))
    assert again.current("held", spark.range(1).schema).count() == 5


def test_first_write_that_stopped_is_done_again(spark):
    warehouse = Warehouse(spark)
    assert not warehouse.exists("lines")
    spark.range(2).write.parquet(f"{warehouse.path('lines')}/_load=1")
    again = Warehouse(spark, run_id=warehouse.run_id)
    assert not again.exists("lines")
    again.append("lines", spark.range(4))
    assert again.read("lines").count() == 4


def test_product_keys_stay_when_master_rows_arrive(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.01"
    warehouse = Warehouse(spark)
    first = late_arriving_products(spark, source, warehouse).collect()
    before = {r.product_code: r.product_key for r in warehouse.read("dim_product").collect()}
    products = spark.read.parquet(f"{source}/products.parquet")
    arrived = products.limit(1).withColumn("product_code", F.lit(first[0].product_code))
    grown = _with(spark, source, tmp_path / "grown", products=products.unionByName(arrived))
    late_arriving_products(spark, grown, warehouse)
    after = {r.product_code: r for r in warehouse.read("dim_product").collect()}
    assert {code: row.product_key for code, row in after.items()} == before
    assert not after[first[0].product_code].is_inferred
    assert after[first[1].product_code].is_inferred


def test_restated_weeks_equal_a_full_snapshot(spark, data_dir):
    restated, full = Warehouse(spark), Warehouse(spark)
    inventory_late_restatement(spark, f"{data_dir}/sf0.001", restated)
    expected = inventory_snapshot_load(spark, f"{data_dir}/sf0.001", full)
    found = restated.read("fact_inventory_snapshot").select(*expected.columns)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
