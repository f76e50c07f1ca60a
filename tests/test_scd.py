"""Type 2 history against a direct walk of each customer's changes, on made-up
changes with deletes, re-inserts, no-op updates and ties on the change time."""

from __future__ import annotations

import datetime as dt
import random

from dimstar.operators.changes import apply_changes, effective_changes
from dimstar.operators.scd import scd2_versions

T0 = dt.datetime(2024, 1, 1)


def _changes(seed: int):
    rnd = random.Random(seed)
    rows, cid = [], 0
    for customer in range(1, 30):
        t = T0
        for _ in range(rnd.randint(1, 8)):
            cid += 1
            t += dt.timedelta(hours=rnd.choice([0, 1, 5]))
            op = rnd.choice("IUUUD")
            city = None if op == "D" else rnd.choice(["A", "B", None])
            rows.append((cid, customer, op, t, city))
            if rnd.random() < 0.1:
                rows.append((cid, customer, op, t, city))  # exact repeat
    return rows


def _walk(rows):
    eff = {}
    for cid, cust, op, t, city in set(rows):
        key = (cust, t)
        if key not in eff or eff[key][0] < cid:
            eff[key] = (cid, cust, op, t, city)
    out, by = [], {}
    for r in sorted(eff.values(), key=lambda r: (r[1], r[3], r[0])):
        by.setdefault(r[1], []).append(r)
    for cust, changes in by.items():
        open_v = None
        for cid, _, op, t, city in changes:
            if op == "D":
                if open_v:
                    open_v[3] = t
                    out.append(tuple(open_v))
                    open_v = None
            elif open_v is None or open_v[1] != city:
                if open_v:
                    open_v[3] = t
                    out.append(tuple(open_v))
                open_v = [cust, city, t, None]
        if open_v:
            out.append(tuple(open_v))
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_type2_matches_walk(spark):
    for seed in (1, 2, 3):
        rows = _changes(seed)
        df = spark.createDataFrame(rows, "change_id long, customer_id long, op string, changed_at timestamp, city string")
        eff = effective_changes(df, "customer_id", "change_id", "changed_at")
        got = scd2_versions(eff, "customer_id", ["changed_at", "change_id"], "op", ["city"], surrogate="k")
        got_rows = sorted(((r["customer_id"], r["city"], r["valid_from"], r["valid_to"]) for r in got.collect()),
                          key=lambda r: (r[0], r[2]))
        assert got_rows == _walk(rows)
        keys = [r["k"] for r in got.orderBy("customer_id", "valid_from").collect()]
        assert keys == list(range(1, len(keys) + 1))


def test_cdc_apply_last_change_wins(spark):
    rows = _changes(7)
    df = spark.createDataFrame(rows, "change_id long, customer_id long, op string, changed_at timestamp, city string")
    eff = effective_changes(df, "customer_id", "change_id", "changed_at")
    cur = {r["customer_id"]: r["city"] for r in apply_changes(eff, "customer_id", ["changed_at", "change_id"], "op",
                                                              ["city"]).collect()}
    last = {}
    for cid, cust, op, t, city in sorted(set(rows), key=lambda r: (r[1], r[3], r[0])):
        last[cust] = (op, city)
    assert cur == {c: city for c, (op, city) in last.items() if op != "D"}
