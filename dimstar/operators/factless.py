"""Factless facts: event facts whose rows are the measurement, and coverage
facts recording what could have happened."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def factless_fact(events: DataFrame, keys: list[str | Column], first: dict[str, Column] | None = None,
                  order: Column | None = None) -> DataFrame:
    """One row per distinct key combination; repeated events collapse.

    ``first`` adds attributes taken from the earliest event of the group in
    ``order`` (an aggregate, so a busy group is combined map-side).
    """
    aggs = [F.min_by(v, order).alias(n) for n, v in (first or {}).items()]
    if not aggs:
        return events.select(*keys).distinct()
    return events.groupBy(*keys).agg(*aggs)


def coverage_days(windows: DataFrame, start: str, end: str, open_end, keys: list[str | Column]) -> DataFrame:
    """Expand date windows into one row per day covered (both ends included).

    A NULL ``end`` runs through ``open_end``; a window ending before it starts
    covers nothing. Overlapping and repeated windows collapse.
    """
    stop = F.coalesce(F.col(end), F.lit(open_end).cast("date"))
    valid = windows.filter(stop >= F.col(start))
    return (valid.select(*keys, F.explode(F.sequence(F.col(start), stop)).alias("day"))
            .distinct())


def coverage_split(coverage: DataFrame, activity: DataFrame, on: list[str]) -> tuple[DataFrame, DataFrame]:
    """Coverage rows that saw activity (semi join) and those that did not (anti join)."""
    seen = activity.select(*on).distinct()
    return coverage.join(seen, on, "left_semi"), coverage.join(seen, on, "left_anti")


def zero_activity(coverage: DataFrame, activity: DataFrame, on: list[str], measure: str, out: str) -> DataFrame:
    """Covered keys whose activity totals zero, counting no activity as zero.

    Activity is pre-aggregated to the join key before the join, so the
    coverage fact never meets raw activity rows.
    """
    totals = activity.groupBy(*on).agg(F.sum(measure).alias(out))
    covered = coverage.select(*on).distinct()
    zero = F.lit(0).cast(activity.schema[measure].dataType)
    j = covered.join(totals, on, "left").withColumn(out, F.coalesce(F.col(out), zero))
    return j.filter(F.col(out) == 0)
