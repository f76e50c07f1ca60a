"""Rows that look up values of their group, and groups of linked rows, also where one group is very large."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimstar.session import checkpoint_root

SALTS = 32


def with_group_values(rows: DataFrame, key: str, salt_by: str, values: dict[str, tuple[Column, Column]]) -> DataFrame:
    """Add aggregates of each row's ``key`` group; rows with a NULL key are left out.

    ``values`` gives each new column an aggregate over rows and one that merges such aggregates, say a
    count and the sum of it under the column's name. A window or plain join would bring a group to one
    task. Here its rows are dealt by ``salt_by`` into parts that find the group through one row each.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(SALTS)))
    parts = salted.groupBy(key, "_salt").agg(*[part.alias(name) for name, (part, _) in values.items()])
    groups = parts.groupBy(key).agg(*[merged.alias(name) for name, (_, merged) in values.items()])
    return salted.join(parts.select(key, "_salt").join(groups, key), [key, "_salt"]).drop("_salt")


def _least(rows: DataFrame, key: str, value: str) -> DataFrame:
    return with_group_values(rows, key, value, {"least": (F.min(value), F.min("least"))})


def linked_groups(members: DataFrame, member: str, shared: str, group: str) -> DataFrame:
    """Group members that share a value of ``shared``, directly or through others.

    Returns each distinct ``member`` with its ``group``, the smallest member it is linked to. A NULL
    value links nothing; NULL members are left out.

    Members of one value are linked to its smallest member, not to each other. Then every round links the
    neighbours of a node to the smallest of them, first the larger ones, then the smaller. Long chains
    shorten by a factor per round until each member is linked to its group's smallest alone.
    """
    spark = members.sparkSession
    checkpoint_root(spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints")
    pairs = members.select(F.col(member).alias("a"), F.col(shared).alias("value")).where("a is not null").distinct()
    links = _least(pairs.where("value is not null"), "value", "a").where("a > least").select("a", F.col("least").alias("b"))
    while True:
        links = links.distinct().checkpoint()
        unsettled = links.groupBy("a").count().where("count > 1").select("a").unionAll(
            links.select(F.col("b").alias("a")).join(links.select("a"), "a", "left_semi"))
        if unsettled.isEmpty():
            break
        both = links.unionAll(links.select("b", "a"))
        larger = _least(both, "a", "b").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        around = _least(larger.distinct(), "a", "b")
        links = around.select("a", F.col("least").alias("b")).unionAll(
            around.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")))
    return pairs.select("a").distinct().join(links, "a", "left").select(F.col("a").alias(member), F.coalesce("b", "a").alias(group))
