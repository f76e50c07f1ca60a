"""The order snapshot as table versions: stopped and repeated loads, and reading the past."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dimstar.plans.orders import SNAPSHOT_COLUMNS, order_snapshot_versions
from dimstar.sources import Warehouse

TABLE = "fact_order_snapshot"


def test_versions_stay_readable(spark, tmp_path):
    at = lambda month, day=1: dt.datetime(2025, month, day, 12, tzinfo=dt.timezone.utc)
    events = [(1, "a", "ordered", at(1), at(1)), (2, "a", "paid", at(1, 3), at(2)), (3, "b", "shipped", at(2), at(2)), (4, "b", "ordered", at(1), at(3)),
              (5, "a", "paid", at(1, 5), at(4)), (6, "c", "paid", at(4), at(4))]

    def feed(name, rows):
        spark.createDataFrame(rows, "event_id long, order_id string, milestone string, event_at timestamp, recorded_at timestamp").withColumn(
            "source_system", F.lit("shop")).write.parquet(f"{tmp_path}/{name}/order_events.parquet")
        spark.createDataFrame([("a", 7), ("b", None)], "order_id string, customer_id long").write.parquet(f"{tmp_path}/{name}/order_headers.parquet")
        return f"{tmp_path}/{name}"

    first, longer = feed("first", events), feed("longer", [*events, (7, "b", "delivered", at(4), at(4, 9)), (8, "a", "shipped", at(5), at(5))])
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    order_snapshot_versions(spark, first, wh, max_loads=2)
    reopened = Warehouse(spark, str(tmp_path / "warehouse"), wh.run_id)
    rows = lambda frame: sorted(tuple(r) for r in frame.collect())
    found = rows(order_snapshot_versions(spark, first, reopened))
    assert found == [("a", 202501, None, "ordered", []), ("a", 202502, "ordered", "paid", ["date_paid_key", "days_to_payment", "order_status"]),
                     ("b", 202503, None, "shipped", [])]
    assert rows(order_snapshot_versions(spark, first, reopened)) == found
    assert reopened.version(TABLE) == 3
    state = lambda version=None: {r.order_id: r.order_status for r in reopened.read(TABLE, version=version).select(*SNAPSHOT_COLUMNS).collect()}
    assert [state(v) for v in range(4)] == [{"a": "ordered"}, {"a": "paid"}, {"a": "paid", "b": "shipped"}, {"a": "paid", "b": "shipped"}]

    # April has gained an event since it was loaded, and May is new.
    later = rows(order_snapshot_versions(spark, longer, reopened))
    assert [r[:4] for r in later if r not in found] == [("a", 202505, "paid", "shipped"), ("b", 202504, "shipped", "delivered")]
    assert state(3) == {"a": "paid", "b": "shipped"} and state() == {"a": "shipped", "b": "delivered"}
