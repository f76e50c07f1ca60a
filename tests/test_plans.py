"""Physical plans: filters reach the Parquet scan, only needed columns are
read, small dimensions are broadcast, and no fact passes through one task."""

from __future__ import annotations

import os

import pytest

from dimstar.plans import inventory, orders, sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_prunes_and_broadcasts(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    plan = _plan(sales.sales_star_rollup(spark, src))
    assert "PushedFilters: [IsNotNull(quantity)" in plan
    assert "note" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "Exchange SinglePartition" not in plan


@pytest.fixture
def whole_plans(spark):
    """Scans are printed with all their filters and columns."""
    shown = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", shown)


def _scan(df, table: str) -> tuple[str, str]:
    """Pushed filters and columns read of a table that is scanned once."""
    [line] = [line for line in _plan(df).splitlines() if f"{table}.parquet" in line and "ReadSchema" in line]
    return tuple(line.split("PushedFilters: ")[1].split("ReadSchema: "))


def test_point_in_time_balance_reads_only_needed_rows_and_columns(spark, data_dir, whole_plans):
    filters, columns = _scan(inventory.stock_balance_as_of(spark, os.path.join(data_dir, "sf0.01")), "stock_moves")
    assert "IsNotNull(quantity)" in filters and "LessThan(moved_at," in filters
    assert "unit_cost" not in columns and "po_number" not in columns


def test_order_snapshot_as_of_reads_only_earlier_events(spark, data_dir, whole_plans):
    filters, _ = _scan(orders.order_fulfilment_as_of(spark, os.path.join(data_dir, "sf0.01")), "order_events")
    assert "LessThan(recorded_at," in filters


@pytest.mark.parametrize("job, shuffles", [
    (inventory.inventory_additivity_rollup, 2), (inventory.store_sales_vs_stock_cover, 0),
    (inventory.inventory_snapshot_densify, 0), (inventory.inventory_average_balance, 0)])
def test_quiet_weeks_are_filled_after_the_last_sort(spark, data_dir, job, shuffles):
    """Dense rows are many times the moves. The additivity rollup shuffles only totals by category, twice."""
    above, found, _ = _plan(job(spark, os.path.join(data_dir, "sf0.01"))).partition("Generate explode")
    assert found and "Sort" not in above and "Window" not in above
    assert above.count("Exchange") == shuffles


def test_grain_check_does_not_collect_distinct_ids(spark, data_dir):
    """Accepted lines are distinct already, so that rows need only be counted."""
    plan = _plan(sales.sales_grain_violations(spark, os.path.join(data_dir, "sf0.01")))
    assert "count(1)" in plan and "distinct" not in plan.lower()
