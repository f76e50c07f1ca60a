"""First in, first out stock layers against moving single units, with one product that has most receipts."""

from __future__ import annotations

import random

from dimstar.operators.measures import latest_layers


def test_matches_single_units(spark):
    draw = random.Random(5)
    receipts = [(draw.choice(["hot"] * 6 + ["a", "b", "c"]), draw.randrange(40), i, draw.randrange(1, 9)) for i in range(400)]
    stock = {"hot": 700, "a": 1, "b": 10_000, "without receipts": 3}
    expected = {}
    for product, left in stock.items():
        for _, at, number, quantity in sorted((r for r in receipts if r[0] == product), key=lambda r: r[1:3], reverse=True):
            expected[number] = 0
            while left and expected[number] < quantity:
                expected[number] += 1
                left -= 1
    frame = spark.createDataFrame(receipts, "product string, at int, number int, quantity int").repartition(4)
    held = spark.createDataFrame(list(stock.items()), "product string, on_hand long")
    for buckets in (None, 23):
        found = latest_layers(frame, held, "product", ["at", "number"], "quantity", "on_hand", "units", buckets).collect()
        assert {r.number: r.units for r in found} == expected
        assert len(found) == len(expected)
