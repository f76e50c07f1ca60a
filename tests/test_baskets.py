"""Pairs from baskets of any size, and milestone merges that repeat."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from dimstar.plans import orders
from dimstar.plans.sales import product_pairs


def test_pairs_of_large_and_small_baskets(spark):
    baskets = {"large": range(95), "one": [3], "two": [3, 90], "four": [1, 3, 5, 90]}
    items = [(name, f"P{i:03}") for name, held in baskets.items() for i in held]
    expected = Counter(pair for held in baskets.values() for pair in combinations([f"P{i:03}" for i in held], 2))
    frame = spark.createDataFrame(items, "basket string, product string").repartition(3)
    for piece in (1, 10, 95, 500):
        found = product_pairs(frame, "basket", "product", piece).collect()
        assert len(found) == len(expected) and {(r.product_a, r.product_b): r.receipts_together for r in found} == expected


def test_merging_milestones_twice_equals_once(spark, data_dir):
    source = f"{data_dir}/odd"
    before = orders.order_fulfilment_as_of(spark, source)
    events = orders.clean_events(spark.read.parquet(f"{source}/order_events.parquet")).where("recorded_at >= timestamp '2025-07-01 00:00:00Z'")
    once = orders.merge_milestones(before, events).checkpoint()
    twice = orders.merge_milestones(once, events)
    assert once.where("updated").count() > 0 and twice.where("updated").isEmpty()
    assert twice.count() == before.count()
    assert once.drop("updated").exceptAll(twice.drop("updated")).isEmpty()
