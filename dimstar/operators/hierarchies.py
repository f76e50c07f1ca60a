"""Hierarchies: ancestor-descendant bridges of ragged parent-child trees and
root-to-node path strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class HierarchyCycleError(ValueError):
    """Following parent links returned to a node."""


def hierarchy_bridge(nodes: DataFrame, child: str, parent: str) -> DataFrame:
    """One row per (ancestor, descendant, depth), depth 0 being the node itself.

    A node whose parent is NULL or unknown is a root. The bridge grows one
    level per iteration by joining the frontier to the parent links; each
    iteration is a join on the ancestor column, and the loop runs once per
    level of the tree. The job fails if a path returns to its start.
    """
    spark = nodes.sparkSession
    ids = nodes.select(F.col(child).alias("_id")).distinct()
    links = (nodes.select(F.col(child).alias("_c"), F.col(parent).alias("_p"))
             .filter(F.col("_p").isNotNull())
             .join(ids, F.col("_p") == F.col("_id"), "left_semi"))
    bridge = nodes.select(F.col(child).alias("ancestor_id"), F.col(child).alias("descendant_id"),
                          F.lit(0).alias("depth"))
    frontier = bridge
    limit = None
    depth = 0
    while True:
        step = (frontier.join(links, frontier["ancestor_id"] == links["_c"])
                .select(F.col("_p").alias("ancestor_id"), "descendant_id", (F.col("depth") + 1).alias("depth")))
        stats = step.agg(F.count(F.lit(1)).alias("n"),
                         F.count_if(F.col("ancestor_id") == F.col("descendant_id")).alias("cycles")).first()
        if stats["cycles"]:
            raise HierarchyCycleError("parent links form a cycle")
        if not stats["n"]:
            break
        depth += 1
        if limit is None:
            limit = ids.count()
        if depth > limit:
            raise HierarchyCycleError("parent links form a cycle")
        bridge = bridge.unionByName(step)
        frontier = step
        if depth % 4 == 0 and spark.sparkContext.getCheckpointDir():
            # Deep trees: cut the lineage of the frontier in the shared checkpoint folder.
            frontier = frontier.checkpoint(eager=True)
    parents = nodes.select(F.col(parent).alias("descendant_id")).filter(F.col("descendant_id").isNotNull()).distinct()
    leafs = bridge.join(parents.withColumn("_has_child", F.lit(True)), "descendant_id", "left")
    return leafs.select("ancestor_id", "descendant_id", F.col("depth").cast("int"),
                        F.col("_has_child").isNull().alias("is_leaf"))


def pathstrings(bridge: DataFrame, sep: str = "/") -> DataFrame:
    """Root-to-node path per node from its bridge rows, e.g. ``/1/4/9/``."""
    steps = F.array_sort(F.collect_list(F.struct(F.negative(F.col("depth")).alias("o"),
                                                 F.col("ancestor_id").cast("string").alias("a"))))
    return bridge.groupBy("descendant_id").agg(steps.alias("_s"), F.max("depth").alias("depth")).select(
        F.col("descendant_id").alias("unit_id"),
        F.concat(F.lit(sep), F.concat_ws(sep, F.transform("_s", lambda s: s["a"])), F.lit(sep)).alias("path"),
        F.col("depth").cast("int").alias("depth"))
