"""Allocations conserve every cent of the amount they spread."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dimstar.operators.measures import allocate

cents = st.integers(min_value=-50_000, max_value=500_000).map(lambda c: Decimal(c).scaleb(-2))


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), cents), min_size=1, max_size=40), st.lists(cents, min_size=6, max_size=6))
def test_parts_sum_to_amount(spark, lines, freights):
    rows = [(g, i, w) for i, (g, w) in enumerate(lines)]
    df = spark.createDataFrame(rows, "g int, n int, w decimal(18,2)")
    amounts = spark.createDataFrame(list(enumerate(freights)), "g int, f decimal(18,2)")
    out = allocate(df.join(amounts, "g"), ["g"], ["n"], "w", "f", "part")
    sums = {r["g"]: (r["s"], r["f"]) for r in out.groupBy("g").agg(F.sum("part").alias("s"), F.first("f").alias("f")).collect()}
    for g, (s, f) in sums.items():
        assert s == f


def test_half_cent_rounds_away_from_zero(spark):
    df = spark.createDataFrame([(1, 1, Decimal("1.00")), (1, 2, Decimal("1.00"))], "g int, n int, w decimal(18,2)")
    out = allocate(df.withColumn("f", F.lit(Decimal("0.01")).cast("decimal(18,2)")), ["g"], ["n"], "w", "f", "p")
    assert [r["p"] for r in out.orderBy("n").collect()] == [Decimal("0.01"), Decimal("0.00")]
