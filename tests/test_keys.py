"""Surrogate keys equal a global row_number in key order, whatever the partitioning."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from dimstar.operators.keys import assign_keys, resolve_keys


def _expected(df, cols):
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    return {tuple(r[:-1]): r[-1] for r in df.withColumn("k", F.row_number().over(w)).collect()}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 5)), st.text(alphabet="abcXYZ ", max_size=3)),
                unique=True, max_size=60),
       st.integers(1, 7), st.integers(0, 100))
def test_keys_equal_row_number(spark, rows, parts, start):
    df = spark.createDataFrame(rows, "a int, b string").repartition(parts)
    keyed = assign_keys(df, "k", ["a", "b"], start=start, partitions=parts + 1)
    got = {(r["a"], r["b"]): r["k"] for r in keyed.collect()}
    want = {k: v + start for k, v in _expected(df, ["a", "b"]).items()}
    assert got == want


def test_keys_stable_across_partitionings(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("code"))
    a = {r["code"]: r["k"] for r in assign_keys(df.repartition(3), "k", ["code"]).collect()}
    b = {r["code"]: r["k"] for r in assign_keys(df.repartition(11), "k", ["code"], partitions=5).collect()}
    assert a == b and sorted(a.values()) == list(range(1, 5001))


def test_resolve_keys_fails_on_unknown(spark):
    # Made-up codes for the test.
    fact = spark.createDataFrame([(" p1 ",), ("P9",)], "code string")
    dim = spark.createDataFrame([("P1", 1)], "code string, code_key long")
    assert resolve_keys(fact, dim, "code", "code_key", on_missing="null").filter("code_key IS NULL").count() == 1
    assert resolve_keys(fact, dim, "code", "code_key", on_missing="drop").count() == 1
    with pytest.raises(Exception):
        resolve_keys(fact, dim, "code", "code_key").collect()
