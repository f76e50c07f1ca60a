"""Organisation hierarchy jobs: the ancestor-descendant bridge of the ragged
org tree, path strings with subtree store counts, and reporting the same
sales through interchangeable store groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstar.functions import clean_code, sum_cents, title_words
from dimstar.operators.hierarchies import hierarchy_bridge, pathstrings
from dimstar.operators.star import Star, star_query
from dimstar.plans.cleansing import accepted_lines
from dimstar.session import ensure_utc
from dimstar.sources import Feeds


def org_bridge(f: Feeds) -> DataFrame:
    return hierarchy_bridge(f.org_units, "unit_id", "parent_id")


def org_hierarchy_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every (ancestor, descendant, depth) pair of the org tree; fails on a cycle."""
    return org_bridge(Feeds(spark, source_dir))


def org_pathstrings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Root-to-unit path, depth, and stores reporting anywhere below each unit."""
    f = Feeds(spark, source_dir)
    bridge = org_bridge(f)
    paths = pathstrings(bridge)
    stores = f.stores.filter(F.col("unit_id").isNotNull()).groupBy("unit_id").agg(F.count(F.lit(1)).alias("_n"))
    counts = (bridge.join(stores, bridge["descendant_id"] == stores["unit_id"])
              .groupBy("ancestor_id").agg(F.sum("_n").alias("store_count")))
    return (paths.join(counts, paths["unit_id"] == counts["ancestor_id"], "left")
            .select("unit_id", "path", "depth", F.coalesce("store_count", F.lit(0)).cast("long").alias("store_count")))


def store_org_regions(f: Feeds, level: str = "region") -> DataFrame:
    """Each store's nearest unit of ``level`` (its own unit or an ancestor)."""
    bridge = org_bridge(f)
    units = f.org_units.filter(F.col("unit_level") == level).select(
        F.col("unit_id").alias("ancestor_id"), F.col("unit_name"))
    regions = (bridge.join(units, "ancestor_id")
               .groupBy("descendant_id").agg(F.min_by("unit_name", "depth").alias("group_label")))
    return (f.stores.select(clean_code("store_code").alias("store_code"), "unit_id")
            .join(regions, F.col("unit_id") == F.col("descendant_id"), "left")
            .select("store_code", "group_label"))


def hot_swappable_store_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same revenue grouped by geographic region and by organisation region."""
    ensure_utc(spark)
    f = Feeds(spark, source_dir)
    lines = accepted_lines(f.pos_lines, f.products, f.stores)
    geography = f.stores.select(clean_code("store_code").alias("store_code"),
                                title_words("region").alias("group_label"))
    star = Star(lines, {"store": (geography, ["store_code"])})
    measures = {"revenue": sum_cents("amount")}
    geo = star_query(star, ["group_label"], measures, dimensions=["store"])
    org = star_query(star.swap("store", store_org_regions(f)), ["group_label"], measures, dimensions=["store"])
    return (geo.select(F.lit("geography").alias("grouping"), "group_label", "revenue")
            .unionByName(org.select(F.lit("organisation").alias("grouping"), "group_label", "revenue")))
