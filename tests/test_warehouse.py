"""Warehouse tables: versions, replaced partitions, and stops at any point of a write."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from dimstar.plans import attendance, facts, inventory, promotions, screening
from dimstar.sources import Warehouse
from dimstar.sources import warehouse as module


def _rows(df):
    return sorted(map(str, df.collect()))


def test_versions_and_replaced_partitions(spark):
    wh = Warehouse(spark)
    weeks = lambda *values: spark.createDataFrame([(week, text) for week, text in values], "week int, text string")
    wh.overwrite_partitions("t", weeks((1, "a"), (2, "b"), (None, "n")), ["week"])
    wh.append("t", weeks((2, "more")), ["week"])
    wh.overwrite_partitions("t", wh.read("t").where("week = 2").withColumn("text", F.upper("text")), ["week"])
    wh.append("t", weeks((2, "late"), (3, "c")), ["week"])
    expected = [
        {(1, "a"), (2, "b"), (None, "n")},
        {(1, "a"), (2, "b"), (None, "n"), (2, "more")},
        {(1, "a"), (2, "B"), (None, "n"), (2, "MORE")},
        {(1, "a"), (2, "B"), (None, "n"), (2, "MORE"), (2, "late"), (3, "c")},
    ]
    for handle in (wh, Warehouse(spark, run_id=wh.run_id)):
        for version, rows in enumerate(expected):
            found = handle.read("t", version=version).select("week", "text").collect()
            assert len(found) == len(rows) and set(map(tuple, found)) == rows
    wh.overwrite_partitions("t", weeks((None, "new")), ["week"])
    assert {r.text for r in wh.read("t").where("week is null").collect()} == {"new"}
    wh.replace("t", spark.range(2))
    assert wh.read("t").columns == ["id"] and wh.read("t", version=3).count() == 6
    assert [r.version for r in wh.history("t").collect()] == [0, 1, 2, 3, 4, 5]


def test_replaced_partitions_are_not_scanned(spark):
    wh = Warehouse(spark)
    frame = spark.range(10).withColumn("week", (F.col("id") % 2).cast("int"))
    wh.replace("t", frame, ["week"])
    wh.overwrite_partitions("t", frame.where("week = 1"), ["week"])
    plan = wh.read("t")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "_load" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_empty_tables_can_be_read(spark):
    wh = Warehouse(spark)
    nothing = spark.createDataFrame([], "week int, text string")
    wh.replace("plain", nothing)
    wh.overwrite_partitions("weekly", nothing, ["week"])
    assert wh.read("plain").count() == wh.read("weekly").count() == 0
    assert wh.read("weekly").columns == ["text", "week"]
    with pytest.raises(LookupError):
        wh.read("absent")


def test_labelled_rows_are_added_once(spark):
    wh = Warehouse(spark)
    for handle in (wh, wh, Warehouse(spark, run_id=wh.run_id)):
        handle.append("t", spark.range(3), label="batch 0")
    assert Warehouse(spark, run_id=wh.run_id).read("t").count() == 3


class _Stop(Exception):
    pass


LOADS = {
    "attendance": (attendance.attendance_fact_load, "fact_attendance"),
    "coverage": (promotions.promotion_coverage_load, "fact_promotion_coverage"),
    "sales": (facts.sales_transaction_fact_load, "fact_sales"),
    "inventory": (inventory.inventory_snapshot_load, "fact_inventory_snapshot"),
    "restatement": (inventory.inventory_late_restatement, "fact_inventory_snapshot"),
    "products": (screening.late_arriving_products, "dim_product"),
}


@pytest.mark.parametrize("name", LOADS)
def test_loads_stopped_and_run_again_equal_one_clean_run(spark, data_dir, monkeypatch, name):
    load, table = LOADS[name]
    source = os.path.join(data_dir, "odd")
    clean = Warehouse(spark)
    result = _rows(load(spark, source, clean))
    expected = _rows(clean.read(table))

    stopped = Warehouse(spark)
    # First the audit row of the first write is missing, then that of the second, then none.
    for finished in (0, 1):
        left = [finished]

        def frame(rows, schema=None, _left=left, **more):
            if schema is module.AUDIT_SCHEMA:
                if not _left[0]:
                    raise _Stop
                _left[0] -= 1
            return make(rows, schema, **more)

        make = spark.createDataFrame
        with monkeypatch.context() as patch:
            patch.setattr(spark, "createDataFrame", frame)
            try:
                load(spark, source, Warehouse(spark, run_id=stopped.run_id))
            except _Stop:
                pass
    for _ in range(2):
        again = Warehouse(spark, run_id=stopped.run_id)
        assert _rows(load(spark, source, again)) == result
        assert _rows(again.read(table)) == expected


def test_versions_share_the_rows_that_no_write_replaced(spark):
    wh = Warehouse(spark)
    rows = lambda *pairs: spark.createDataFrame(pairs, "p long, x long")
    wh.overwrite_partitions("t", rows((1, 1), (2, 2), (3, 3)), ["p"])
    wh.overwrite_partitions("t", rows((2, 20), (4, 4)), ["p"])
    wh.append("t", rows((1, 10)), ["p"])
    values = lambda parts: [sorted(r.x for r in part.collect()) for part in parts]
    assert values(wh.split_versions("t", 0, 2)) == [[2], [4, 10, 20], [1, 3]]
    assert values(wh.split_versions("t", 1, 1)) == [[], [], [1, 3, 4, 20]]
    wh.replace("t", rows((1, 1)), ["p"])
    assert values(wh.split_versions("t", 2, 3)) == [[1, 3, 4, 10, 20], [1], []]
