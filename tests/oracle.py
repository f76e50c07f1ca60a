"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from importlib import resources

import duckdb


def sql_for(name: str) -> str:
    return (resources.files("dimstar.plans") / f"{name}.sql").read_text()


def duck_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.quantize(decimal.Decimal("0.01"))) if v.as_tuple().exponent >= -2 else str(v))
    if isinstance(v, float):
        return ("float", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x[1] if isinstance(x, tuple) and x and x[0] == "float" else x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and a and a[0] == "float" and isinstance(b, tuple) and b and b[0] == "float":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, sql: str, source_dir: str, ordered: bool = False, float_cols: tuple = ()) -> None:
    """Rows of ``spark_df`` equal the SQL's rows (as a bag unless ``ordered``)."""
    cols, expected = duck_rows(sql, source_dir)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        # Sort on non-float columns first so that tiny float differences do not reorder rows.
        fi = {cols.index(c) for c in float_cols}
        def k(r):
            return _key(tuple(x for i, x in enumerate(r) if i not in fi)) + _key(r)
        got, want = sorted(got, key=k), sorted(want, key=k)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
