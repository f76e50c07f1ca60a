"""Near-duplicate groups against all pairs."""

from __future__ import annotations

import random
import re

from dimstar.llm import similarity
from dimstar.llm.similarity import near_duplicate_groups


def all_pairs(rows):
    """Set size and smallest reachable doc_id of each row by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                group[find(i)] = find(j)
    smallest = {}
    for i, (doc, _) in enumerate(rows):
        smallest[find(i)] = min(doc, smallest.get(find(i), doc))
    return sorted((doc, len(s), smallest[find(i)]) for i, ((doc, _), s) in enumerate(zip(rows, sets)))


def test_matches_all_pairs(spark):
    draw = random.Random(8)
    words = [f"w{i}" for i in range(3000)]
    passage = draw.choices(words, k=25)
    texts = []
    for _ in range(40):
        base = draw.choices(words, k=draw.choice([3, 6, 20, 60, 150]))
        if draw.random() < 0.4:
            base[2:2] = passage
        for _ in range(draw.choice([1, 1, 2, 5, 40])):
            copy = list(base)
            for _ in range(draw.randrange(1 + len(copy) // 25)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy[: draw.choice([len(copy), len(copy), len(copy) * 9 // 10 + 1])]))
    texts += [None, "", " ", "A", "a", "a b", "A\tB", "z " * 5000, "z " * 4000]
    draw.shuffle(texts)
    rows = [(i * 2 - 100, t) for i, t in enumerate(texts)]
    frame = spark.createDataFrame([(*r, 1) for r in rows] + [(None, texts[0], 1)], "doc_id long, text string, node int").repartition(6)
    found = near_duplicate_groups(frame, sketch_bits=14).collect()
    assert [r.component_id for r in found if r.doc_id is None] == [None]
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found if r.doc_id is not None) == all_pairs(rows)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicate_groups(spark.createDataFrame([], schema), sketch_bits=10).collect() == []
    found = near_duplicate_groups(spark.createDataFrame([(7, "a b c"), (7, "a b c"), (5, "a b c")], schema), sketch_bits=10).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(5, 5), (7, 5), (7, 5)]


def test_texts_that_share_a_passage_are_not_compared(spark, monkeypatch):
    """Three fifths of their shingles are equal: too few for a link, but enough to meet in many regions."""
    compared, beside = [], similarity._beside
    monkeypatch.setattr(similarity, "_beside", lambda pairs, *more: compared.append(pairs.count()) or beside(pairs, *more))
    draw = random.Random(5)
    words = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    passages = [words(240) for _ in range(30)]
    rows = [(i, " ".join(passages[i % 30] + words(160))) for i in range(120)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), sketch_bits=18).collect()
    assert all(r.component_id == r.doc_id for r in found) and len(found) == 120
    assert sum(compared) == 0
