"""Decontamination: planted passages are found in spite of substitutions, clean texts are left alone."""

from __future__ import annotations

import itertools
import random

from dimstar.llm import contamination
from dimstar.llm.contamination import SEEDS, drop_contaminated, find_contamination


def test_seeds_hit_every_overlap():
    for length, changed in ((13, 2), (20, 4)):
        for places in itertools.combinations(range(length), changed):
            assert any(
                all(used == "0" or i + at not in places for i, used in enumerate(seed))
                for seed in SEEDS for at in range(length - len(seed) + 1)
            )


def test_finds_short_items_with_every_allowed_substitution(spark):
    rows, items, expected = [], [], set()
    for n in range(1, 12):
        item = [f"item{n}word{i}" for i in range(n)]
        items.append((n, " ".join(item)))
        for changed in range(n // 5 + 2):
            for places in itertools.combinations(range(n), changed):
                text = ["other" if i in places else word for i, word in enumerate(item)]
                if changed <= n // 5:
                    expected.add((len(rows), n, 2, n, n - changed))
                rows.append((len(rows), " ".join(["some", "text", *text])))
                rows.append((len(rows), "more of it"))
        rows += [(len(rows), " ".join(item[: n // 2])), (len(rows) + 1, " ".join(item[n // 2 :]))] if n > 1 else []
    documents = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = find_contamination(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == expected


def test_finds_planted_passages(spark, monkeypatch):
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(5))
    items = [[word() for _ in range(draw.randrange(13, 50))] for _ in range(40)]
    rows, planted = [], set()
    for doc in range(400):
        text = [word() for _ in range(draw.randrange(60))]
        if doc % 2:
            number = draw.randrange(40)
            item = list(items[number])
            start = draw.randrange(len(item) - 12)
            part = item[start : start + draw.randrange(13, 40)]
            for at in draw.sample(range(1, len(part) - 1), 2):
                part[at] = word()
            at = draw.randrange(len(text) + 1)
            text[at:at] = [w.upper() + "," for w in part]
            planted.add((doc, number))
        elif doc % 4 == 0:
            text += draw.choice(items)[:9]
        rows.append((doc, " ".join(text), 0))
    rows += [(None, None, 0), (None, "a b", 0), (1000, "", 0), (1001, None, 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(90, None), (91, ""), (92, "short one")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_contamination(documents, benchmark).collect()} == planted
    monkeypatch.setattr(contamination, "SLAB_WORDS", 900)
    assert {(r.doc_id, r.item_id) for r in find_contamination(documents, benchmark).collect()} == planted
    kept = drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert kept.count() == len(rows) - len({doc for doc, _ in planted})
    assert find_contamination(documents, benchmark.limit(0)).count() == 0
    assert find_contamination(documents.limit(0), benchmark).count() == 0
