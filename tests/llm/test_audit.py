"""The filter audit, against SQL over all documents and orders."""

from __future__ import annotations

import os
from importlib import resources

from dimstar.llm.audit import audit_filters, document_filter_audit
from tests.oracle import assert_same

DOCUMENTS = "doc_id long, source string, text string, part int"
LABELS = "doc_id long, quality int, toxic int"


def test_matches_sql(spark, data_dir):
    sql = (resources.files("dimstar.llm") / "document_filter_audit.sql").read_text()
    for folder in ("sf0.01", "odd"):
        source = os.path.join(data_dir, folder)
        assert_same(document_filter_audit(spark, source), sql, source)


def test_by_hand(spark):
    plain = " ".join(f"w{i}" for i in range(250))
    rows = [(1, "x", plain, 0), (2, "x", plain, 0), (2, "x", "short #", 0), (None, None, plain, 0), (3, None, None, 0)]
    labels = [(2, 1, 0), (2, None, 1), (None, 1, 1)]
    audit = audit_filters(spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(labels, LABELS)).collect()
    assert len(audit) == 2 * 600
    at = {(r.part, r.filter_order, r.step): r[3:] for r in audit}
    # kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley
    assert at["x", "ABCDE", 1] == (2, 1, 0, 0, 1, 1, 60)
    assert at["x", "ABCDE", 4] == (2, 0, 1, 0, 0, 0, 60)
    assert at["x", "ABCDE", 5] == (1, 1, 0, 1, 1, 1, 120)
    assert at["", "EDCBA", 5] == (1, 1, 0, 1, 0, 0, 120)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], LABELS)
    assert audit_filters(spark.createDataFrame([], DOCUMENTS), nothing).collect() == []
    assert audit_filters(spark.createDataFrame([(1, "x", "", 0)], DOCUMENTS), nothing).count() == 600
