"""Merge semantics: first true branch wins, NULL conditions are false,
branches may set NULL, repeated source keys fail, inserts are opt-in."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dimstar.operators.merge import Insert, When, merge, upsert


def _target(spark):
    return spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, "c", 30)], "id int, s string, v int")


def test_branches_and_nulls(spark):
    src = spark.createDataFrame([(1, None, 5), (2, "x", None), (9, "new", 1)], "id int, flag string, nv int")
    out = merge(_target(spark), src, ["id"], [
        When({"v": F.col("src_nv")}, F.col("src_flag") == "x"),          # NULL flag: condition is false
        When({"s": F.lit(None).cast("string")}, F.col("src_nv") > 0),    # sets NULL
    ])
    assert sorted(tuple(r) for r in out.collect()) == [(1, None, 10), (2, "b", None), (3, "c", 30)]


def test_insert_is_opt_in(spark):
    src = spark.createDataFrame([(9, "z")], "id int, s string")
    assert merge(_target(spark), src, ["id"], [When({"s": F.col("src_s")})]).count() == 3
    out = merge(_target(spark), src, ["id"], [When({"s": F.col("src_s")})], insert=Insert({"v": F.lit(0)}))
    assert (9, "z", 0) in [tuple(r) for r in out.collect()]


def test_repeated_source_key_fails(spark):
    src = spark.createDataFrame([(1, "p"), (1, "q")], "id int, s string")
    with pytest.raises(ValueError):
        merge(_target(spark), src, ["id"], [When({"s": F.col("src_s")})])


def test_upsert_keeps_newer(spark):
    target = spark.createDataFrame([(1, "old", 5), (2, "keep", 9)], "id int, s string, ts int")
    batch = spark.createDataFrame([(1, "new", 6), (2, "stale", 3), (3, "ins", 1)], "id int, s string, ts int")
    out = sorted(tuple(r) for r in upsert(target, batch, ["id"], newer=("ts", "ts")).collect())
    assert out == [(1, "new", 6), (2, "keep", 9), (3, "ins", 1)]
    again = sorted(tuple(r) for r in upsert(upsert(target, batch, ["id"], ("ts", "ts")), batch, ["id"],
                                              ("ts", "ts")).collect())
    assert again == out
