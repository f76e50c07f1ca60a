"""Dimension builders: flat dimensions with surrogate keys, the date
dimension, junk and mini-dimensions, and conformed dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstar.functions.calendar import date_key, week_key
from dimstar.operators.keys import assign_keys
from dimstar.operators.quality import require_unique


def build_dimension(src: DataFrame, natural_key: str, attributes: list[str | Column], key: str,
                    start: int = 0) -> DataFrame:
    """One row per source member with a generated key in natural-key order.

    Fails if the natural key is NULL or repeated.
    """
    require_unique(src, [natural_key])
    shaped = src.select(F.col(natural_key), *attributes)
    keyed = assign_keys(shaped, key, [natural_key], start=start)
    return keyed.select(key, natural_key, *[c for c in shaped.columns if c != natural_key])


def date_dimension(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day from ``start`` to ``end`` (inclusive, ISO dates)."""
    days = spark.sql(
        f"SELECT explode(sequence(DATE'{start}', DATE'{end}', INTERVAL 1 DAY)) AS full_date")
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"), d,
        F.date_format(d, "EEEE").alias("day_of_week"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"), F.year(d).alias("year"),
        F.month(d).alias("month"), week_key(d).alias("week_key"))


def junk_dimension(df: DataFrame, flags: list[str], key: str, count_name: str | None = None) -> DataFrame:
    """Observed combinations of low-cardinality flags, numbered in flag order
    (NULL first, false before true). NULL is a value of its own."""
    aggs = [F.count(F.lit(1)).alias(count_name)] if count_name else [F.lit(1).alias("_one")]
    combos = df.groupBy(*flags).agg(*aggs)
    keyed = assign_keys(combos, key, flags)
    cols = [key, *flags] + ([count_name] if count_name else [])
    return keyed.select(*cols)


def null_safe_lookup(df: DataFrame, dim: DataFrame, on: list[str], key: str) -> DataFrame:
    """Attach ``key`` of the dimension row equal on ``on`` (NULL matches NULL)."""
    right = dim.select(key, *[F.col(c).alias(f"_d_{c}") for c in on])
    cond = None
    for c in on:
        part = df[c].eqNullSafe(right[f"_d_{c}"])
        cond = part if cond is None else cond & part
    return df.join(right, cond, "left").drop(*[f"_d_{c}" for c in on])
