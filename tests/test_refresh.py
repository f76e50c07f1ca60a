"""The incremental refresh against full loads of everything that had arrived, also after stops."""

from __future__ import annotations

import datetime as dt

import pytest

from dimstar.plans import customers, facts, inventory, orders, refresh
from dimstar.sources import Warehouse

FULL = {
    "sales": facts.sales_transaction_fact_load,
    "inventory": inventory.inventory_snapshot_load,
    "orders": orders.order_fulfilment_load,
    "customers": customers.customer_scd_type2,
}
ARRIVAL = {"pos_lines": "loaded_at", "stock_moves": "loaded_at", "order_events": "recorded_at", "customer_changes": "captured_at"}


def _rows(df, key):
    df = df.drop("bucket", "customer_key")
    others = sorted(set(df.columns) - set(key))
    return {tuple(r[k] for k in key): tuple(r[c] for c in others) for r in df.collect()}


def test_refresh_equals_full_loads(spark, data_dir, tmp_path, monkeypatch):
    source, cutoff = f"{data_dir}/sf0.001", dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    for table in (*ARRIVAL, "products", "stores", "order_headers"):
        rows = spark.read.parquet(f"{source}/{table}.parquet")
        if table in ARRIVAL:
            rows = rows.where(f"{ARRIVAL[table]} < timestamp '2026-01-01 00:00:00Z'")
        rows.write.parquet(f"{tmp_path}/{table}.parquet")
    expected, latest = {}, {}
    for name, load in FULL.items():
        key = refresh.TABLES[name][1]
        before, after = _rows(load(spark, str(tmp_path)), key), _rows(load(spark, source), key)
        both = before.keys() & after.keys()
        expected[name] = (len(before), len(after), len(after.keys() - both), sum(before[k] != after[k] for k in both), len(before.keys() - both))
        latest[name] = after

    class Stop(Exception):
        pass

    # Made-up stops: before each record that a table is done, so that its load runs twice.
    wh, append, stopped = Warehouse(spark), Warehouse.append, set()

    def stop_once(self, table, df, *args, **more):
        if table == refresh.DONE:
            mark = tuple(df.first())[:2]
            if mark not in stopped:
                stopped.add(mark)
                raise Stop
        return append(self, table, df, *args, **more)

    monkeypatch.setattr(Warehouse, "append", stop_once)
    for _ in range(9):
        try:
            report = refresh.warehouse_refresh(spark, source, Warehouse(spark, run_id=wh.run_id), cutoff)
            break
        except Stop:
            continue
    else:
        pytest.fail("the refresh never ended")
    assert {r.table_name: tuple(r)[1:] for r in report.collect()} == expected
    done = Warehouse(spark, run_id=wh.run_id)
    for name, rows in latest.items():
        table, key, _ = refresh.TABLES[name]
        assert _rows(done.read(table), key) == rows
