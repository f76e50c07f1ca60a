"""Exact copies, against grouping by the text itself."""

from __future__ import annotations

import hashlib
import os
import random

from dimstar.llm.recipes import DOCUMENT_COPIES_SQL, document_copies, exact_copies
from tests.oracle import assert_same


def test_matches_sql(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        source = os.path.join(data_dir, folder)
        assert_same(document_copies(spark, source), DOCUMENT_COPIES_SQL, source)


def test_long_texts_differing_in_one_character(spark):
    draw = random.Random(3)
    long = " ".join(draw.choice(["salt", "é.", "🌊", "wide\n", "sea"]) for _ in range(60_000))
    texts = [long, long[:-1], long[:150_000] + "x" + long[150_001:], long, "a" * 300_000, "a" * 300_000, "a" * 299_999, " ", "", None, "\n", "A", "a"]
    rows = [(i * 7 - 20, text, "x") for i, text in enumerate(texts)]
    found = {r.doc_id: r for r in exact_copies(spark.createDataFrame(rows, "doc_id long, text string, recipe string").repartition(4)).collect()}
    assert len(found) == len(rows)
    for doc, text, _ in rows:
        same = [d for d, other, _ in rows if (other or "") == (text or "")]
        row = found[doc]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), doc == max(same))
        assert row.text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_one_row_stays_where_ids_repeat_or_are_missing(spark):
    rows = [(5, "one"), (5, "one"), (None, "one"), (3, "one"), (None, "two"), (None, "two"), (5, "three")]
    found = exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size) for r in found if r.kept)
    assert kept == [(0, 0, 2), (5, 5, 1), (5, 5, 4)]


def test_bytes_that_are_not_text_stay_different(spark):
    rows = spark.createDataFrame([(1, bytearray(b"ab\xff")), (2, bytearray(b"ab\xfe")), (3, bytearray(b"ab\xff"))], "doc_id long, raw binary")
    found = exact_copies(rows.selectExpr("doc_id", "cast(raw as string) as text")).collect()
    assert {r.doc_id: r.keep_id for r in found} == {1: 3, 2: 2, 3: 3}


def test_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
