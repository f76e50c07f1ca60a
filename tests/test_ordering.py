"""Skew-safe lag and lead equal window lag and lead, with one key holding most rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from dimstar.operators.keys import range_bucket
from dimstar.operators.ordering import shift_within, with_latest_event


def test_shift_matches_window(spark):
    # One hot key with most of the rows, plus small keys and a NULL value.
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 10 < 7, F.lit(1)).otherwise(F.col("id") % 13).alias("k"),
        F.col("id").alias("t"), F.when(F.col("id") % 17 == 0, None).otherwise(F.col("id") % 5).alias("v"))
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("n"))
    got = shift_within(shift_within(df, "k", ["t"], ["v"], -1, "p_", buckets=9), "k", ["t"], ["v"], 1, "n_", buckets=9)
    got = got.select("k", "t", F.col("p_v").alias("p"), F.col("n_v").alias("n"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_running_totals_match_window(spark):
    df = spark.range(0, 2500).select(
        F.when(F.col("id") % 10 < 6, F.lit(3)).otherwise(F.col("id") % 11).alias("k"),
        F.col("id").alias("t"), (F.col("id") % 7 - 2).alias("v"))
    from dimstar.operators.ordering import running_totals_within
    w = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("k", "t", F.sum("v").over(w).alias("s"), F.count("v").over(w).alias("n"))
    got = running_totals_within(df.withColumn("one", F.lit(1)), "k", ["t"], {"s": "v", "n": "one"}, buckets=7)
    assert sorted(tuple(r) for r in got.select("k", "t", "s", "n").collect()) == \
        sorted(tuple(r) for r in want.collect())


def test_latest_event_matches_a_search(spark):
    import random
    draw = random.Random(6)
    # One key holds most rows; instants repeat, within events and between events and facts.
    key = lambda: draw.choice(["hot"] * 8 + ["a", "b", "quiet", None])
    events = [(key(), draw.choice([None, *range(400)]), i, None if i % 9 == 0 else i * 10) for i in range(900)]
    facts = [(i, key() if i % 50 else "unknown", draw.choice([None, *range(-5, 410)])) for i in range(1500)]
    want = {}
    for i, k, t in facts:
        before = [e for e in events if k is not None and t is not None and e[0] == k and e[1] is not None and e[1] <= t]
        want[i] = max(before, key=lambda e: (e[1], e[2]))[2:] if before else (None, None)
    events = spark.createDataFrame(events, "k string, at int, id int, cost int").withColumn("event", F.col("id"))
    facts = spark.createDataFrame(facts, "fact int, k string, t int").repartition(4)
    for buckets in (1, 12, 300):
        got = with_latest_event(facts, events, "k", "t", "at", "id", ["event", "cost"], buckets=buckets).collect()
        assert len(got) == len(want) and {r.fact: (r.event, r.cost) for r in got} == want
    nothing = with_latest_event(facts, events.limit(0), "k", "t", "at", "id", ["cost"])
    assert nothing.where("cost is null").count() == 1500


def test_many_ranges_need_few_comparisons(spark):
    df = spark.range(4000)
    bounds = [(i,) for i in range(3, 4000, 4)]
    ranged = df.select("id", range_bucket(df, [F.col("id")], bounds=bounds).alias("r"))
    assert ranged.where("r != floor((id + 1) / 4)").isEmpty()
