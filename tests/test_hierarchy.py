"""Ragged hierarchy bridges and their failure on cycles (trees made up for the test)."""

from __future__ import annotations

import pytest

from dimstar.operators.hierarchies import HierarchyCycleError, hierarchy_bridge, pathstrings


def test_bridge_and_paths(spark):
    nodes = spark.createDataFrame([(1, None), (4, 1), (9, 4), (5, 1), (7, 99)], "unit_id long, parent_id long")
    bridge = hierarchy_bridge(nodes, "unit_id", "parent_id")
    rows = {(r["ancestor_id"], r["descendant_id"]): (r["depth"], r["is_leaf"]) for r in bridge.collect()}
    assert rows[(1, 9)] == (2, True) and rows[(4, 9)] == (1, True) and rows[(1, 1)] == (0, False)
    assert rows[(7, 7)] == (0, True) and (99, 7) not in rows
    paths = {r["unit_id"]: (r["path"], r["depth"]) for r in pathstrings(bridge).collect()}
    assert paths[9] == ("/1/4/9/", 2) and paths[7] == ("/7/", 0)
    assert all(paths[c][0].startswith(paths[p][0]) for c, p in [(4, 1), (9, 4), (5, 1)])


def test_cycle_fails(spark):
    nodes = spark.createDataFrame([(1, 3), (2, 1), (3, 2), (4, None)], "unit_id long, parent_id long")
    with pytest.raises(HierarchyCycleError):
        hierarchy_bridge(nodes, "unit_id", "parent_id").collect()
