"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstar.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of ``links`` (a, b); connected nodes share their smallest node as label.

    Each round gives a node the smallest label around it and then that label's own label, so that long
    chains shorten quickly. Rounds are written to shared storage. Without links there are no rows.
    """
    both = stored(links.unionAll(links.select("b", "a")).distinct())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label"))
    before = None
    while True:
        labels = stored(labels)
        state = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if state == before:
            return labels
        before = state
        around = both.join(labels, both["b"] == labels["node"]).select(F.col("a").alias("node"), "label")
        nearest = labels.unionAll(around).groupBy("node").agg(F.min("label").alias("label"))
        onward = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = nearest.join(onward, "label", "left").select("node", F.least("label", "next").alias("label"))
