"""Stages of the corpus pipeline on rows whose ids repeat or are missing."""

from __future__ import annotations

import pytest

from corpus_pipeline import cut_repeated_passages, keep_one_of_each_group
from dimstar.llm.contamination import drop_contaminated

SCHEMA = "doc_id long, text string, n_chars long"


def _text(name: str, n: int = 40) -> str:
    return " ".join(f"{name}{i}" for i in range(n))


def _frame(spark, rows):
    return spark.createDataFrame([(i, text, len(text)) for i, text in rows], SCHEMA)


def _rows(frame):
    return sorted(((r.doc_id, r.text) for r in frame.collect()), key=str)


@pytest.mark.parametrize("stage", [keep_one_of_each_group, cut_repeated_passages])
def test_one_copy_stays(spark, stage):
    a, b, c = map(_text, "abc")
    docs = _frame(spark, [(None, a), (1, a), (1, a), (2, a), (None, b), (None, b), (3, c)])
    assert _rows(stage(spark, docs, "")) == _rows(_frame(spark, [(1, a), (None, b), (3, c)]))


def test_contaminated_rows_go_by_their_own_text(spark):
    item, clean = _text("item", 20), _text("clean")
    docs = _frame(spark, [(None, item), (None, clean), (1, item), (1, clean)])
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert _rows(drop_contaminated(docs, benchmark)) == _rows(_frame(spark, [(None, clean), (1, clean)]))
