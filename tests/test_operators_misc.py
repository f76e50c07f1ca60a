"""Smaller operators: schema conforming, additivity rules, role-playing joins,
grain checks and required columns (rows made up for the test)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimstar.operators.accumulating import join_roles
from dimstar.operators.additivity import SEMI_ADDITIVE, AdditivityError, Measure, rollup_measures
from dimstar.operators.dimensions import date_dimension
from dimstar.operators.quality import DataQualityError, conform, grain_violations, require_not_null


def test_conform_by_name_and_position(spark):
    schema = T.StructType([T.StructField("k", T.LongType(), False), T.StructField("amount", T.DecimalType(10, 2))])
    raw = spark.createDataFrame([("1", 2.005, "x")], "a string, b double, c string")
    by_pos = conform(raw, schema, by_position=True).collect()[0]
    assert by_pos["k"] == 1 and str(by_pos["amount"]) == "2.01"
    with pytest.raises(DataQualityError):
        conform(raw, schema)
    nulls = spark.createDataFrame([(None, 1.0)], "k string, amount double")
    with pytest.raises(Exception):
        conform(nulls, schema).collect()


def test_balance_is_never_summed_over_time(spark):
    snap = spark.createDataFrame([(1, "s1", 10, 3), (1, "s2", 5, 1), (2, "s1", 7, 2)],
                                 "week int, store string, on_hand int, sold int")
    with pytest.raises(AdditivityError):
        rollup_measures(snap, [], "week", {"on_hand": Measure("on_hand", SEMI_ADDITIVE)})
    out = rollup_measures(snap, [], "week", {"on_hand": Measure("on_hand", SEMI_ADDITIVE, "closing"),
                                             "avg_on_hand": Measure("on_hand", SEMI_ADDITIVE, "average"),
                                             "sold": Measure("sold")}).collect()[0]
    assert (out["on_hand"], out["avg_on_hand"], out["sold"]) == (7, 11.0, 6)


def test_role_playing_dates(spark):
    dates = date_dimension(spark, "2026-06-17", "2026-06-20").select("date_key", "day_of_week")
    fact = spark.createDataFrame([("o1", 20260617, 20260620), ("o2", 20260617, None)],
                                 "order_id string, ordered_key int, shipped_key int")
    out = {r["order_id"]: (r["ordered_day_of_week"], r["shipped_day_of_week"])
           for r in join_roles(fact, dates, "date_key", {"ordered_key": "ordered_", "shipped_key": "shipped_"}).collect()}
    assert out == {"o1": ("Wednesday", "Saturday"), "o2": ("Wednesday", None)}


def test_grain_and_required(spark):
    df = spark.createDataFrame([(1, "a", 10), (1, "a", 11), (2, "b", 12)], "d int, p string, id int")
    assert [tuple(r) for r in grain_violations(df, ["d", "p"]).collect()] == [(1, "a", 2)]
    with pytest.raises(Exception):
        require_not_null(df.withColumn("p", F.lit(None).cast("string")), ["p"]).collect()
