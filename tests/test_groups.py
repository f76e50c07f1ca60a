"""Linked groups against a walk over all links: long chains, one value shared by very many, and odd rows."""

from __future__ import annotations

import random

from dimstar.operators.groups import linked_groups


def walked(rows):
    """Smallest member reachable from each member."""
    root = {m: m for m, _ in rows if m is not None}

    def find(m):
        while root[m] != m:
            root[m] = m = root[root[m]]
        return m

    first = {}
    for member, value in rows:
        if member is not None and value is not None:
            a, b = sorted((find(member), find(first.setdefault(value, member))))
            root[b] = a
    return {m: find(m) for m in root}


def test_matches_a_walk(spark):
    draw = random.Random(8)
    order = draw.sample(range(1000, 1700), 700)
    chain = [row for i, m in enumerate(order) for row in ((m, f"c{i}"), (m, f"c{i + 1}"))]
    star = [(m, "shared") for m in range(5000, 9000)]
    loose = [(draw.randrange(300), f"x{draw.randrange(400)}") for _ in range(350)]
    rows = [*chain, *star, *loose, *loose[:20], (9500, None), (None, "shared"), (None, None), (8999, "x1")]
    draw.shuffle(rows)
    frame = spark.createDataFrame(rows, "id long, email string").repartition(5)
    found = linked_groups(frame, "id", "email", "master").collect()
    assert len(found) == len({r.id for r in found})
    assert {r.id: r.master for r in found} == walked(rows)


def test_nothing_to_link(spark):
    schema = "id long, email string"
    assert linked_groups(spark.createDataFrame([], schema), "id", "email", "master").collect() == []
    assert linked_groups(spark.createDataFrame([(4, None), (4, "a")], schema), "id", "email", "master").collect() == [(4, 4)]
