"""Cutting repeated passages, against a walk over all windows."""

from __future__ import annotations

import random
import re

from dimstar.llm.substrings import remove_repeated_passages


def walk(rows, size):
    """Kept words and word counts by the definition."""
    seen, kept = {}, {}
    for doc, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - size + 1):
            if seen.setdefault(tuple(words[i : i + size]), (doc, i)) != (doc, i):
                gone.update(range(i, i + size))
        kept[doc] = (len(words), len(gone), [w for i, w in enumerate(words) if i not in gone])
    return kept


def test_matches_walk_over_windows(spark):
    draw = random.Random(5)
    words = [f"w{i}é" for i in range(400)]
    passages = [[draw.choice(words) for _ in range(draw.choice([5, 9, 14, 30]))] for _ in range(12)]
    rows = []
    for doc in range(120):
        text = []
        for _ in range(draw.randrange(6)):
            text += draw.choice(passages) if draw.random() < 0.5 else [draw.choice(words) for _ in range(draw.randrange(12))]
        rows.append((doc * 3 - 50, draw.choice([" ", "\n", " \t "]).join(text)))
    rows += [(1000, None), (1001, ""), (1002, " \n "), (1003, "again " * 60), (1004, "x" * 700_000 + " y"), (None, rows[5][1]), (None, None)]
    draw.shuffle(rows)
    frame = spark.createDataFrame([(*r, 7, "s") for r in rows], "doc_id long, text string, n_words int, _id string").repartition(5)
    for size in (6, 10):
        expected = walk(rows, size)
        found = remove_repeated_passages(frame, size, sketch_bits=12).collect()
        assert len(found) == len(rows)
        originals = dict(rows)
        for row in found:
            if row.doc_id is None:
                assert row.n_removed == 0
                continue
            n_words, n_removed, kept = expected[row.doc_id]
            assert (row.n_words, row.n_removed) == (n_words, n_removed)
            assert re.findall(r"[^\x20\x09-\x0D]+", row.text or "") == kept
            if not n_removed:
                assert row.text == originals[row.doc_id]


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert remove_repeated_passages(spark.createDataFrame([], schema), 3, sketch_bits=10).collect() == []
    twice = [(4, "one two three four")] * 2
    assert {r.n_removed for r in remove_repeated_passages(spark.createDataFrame(twice, schema), 3, sketch_bits=10).collect()} == {0}
