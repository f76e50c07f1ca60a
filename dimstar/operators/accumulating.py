"""Accumulating snapshots: one row per process instance, updated as it
reaches each milestone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimstar.functions.calendar import date_key, utc_date


def milestone_times(events: DataFrame, key: str | list[str], milestone: str, ts: str, milestones: list[str]) -> DataFrame:
    """Earliest ``ts`` of each milestone per instance: one ``<m>_at`` column each.

    Conditional minimums in one aggregation (combined map-side), not a pivot.
    """
    return events.groupBy(key).agg(*[
        F.min(F.when(F.col(milestone) == m, F.col(ts))).alias(f"{m}_at") for m in milestones])


def combine_times(a: DataFrame, b: DataFrame, key: str, milestones: list[str]) -> DataFrame:
    """Milestone times of two partial views of the same instances (earliest wins)."""
    cols = [f"{m}_at" for m in milestones]
    return a.select(key, *cols).unionByName(b.select(key, *cols)).groupBy(key).agg(
        *[F.min(c).alias(c) for c in cols])


def status_of(reached: dict[str, Column], precedence: list[str], default: str) -> Column:
    """The first milestone in ``precedence`` that is reached, else ``default``."""
    out = None
    for m in precedence:
        out = F.when(reached[m], F.lit(m)) if out is None else out.when(reached[m], F.lit(m))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def lag_days(start: Column, end: Column) -> Column:
    """Whole days between two dates; NULL when either is missing."""
    return F.datediff(end, start).cast("int")


def join_roles(fact: DataFrame, dim: DataFrame, key: str, roles: dict[str, str]) -> DataFrame:
    """Join one dimension once per role: ``roles`` maps a fact column to a prefix.

    Left joins, so a fact row whose role key is NULL or unknown stays.
    """
    out = fact
    for fact_col, prefix in roles.items():
        d = dim.select(*[F.col(c).alias(f"{prefix}{c}") for c in dim.columns])
        out = out.join(d, out[fact_col] == d[f"{prefix}{key}"], "left").drop(f"{prefix}{key}")
    return out


def order_snapshot_columns(times: DataFrame, *keys: str) -> DataFrame:
    """Date keys, lags from the ordered date and status of order milestone times."""
    d = {m: utc_date(f"{m}_at") for m in ["ordered", "paid", "shipped", "delivered", "cancelled"]}
    status = status_of({m: F.col(f"{m}_at").isNotNull() for m in ["delivered", "shipped", "paid", "cancelled"]},
                       ["delivered", "shipped", "paid", "cancelled"], "ordered")
    return times.select(
        *keys,
        date_key(d["ordered"]).alias("date_ordered_key"), date_key(d["paid"]).alias("date_paid_key"),
        date_key(d["shipped"]).alias("date_shipped_key"), date_key(d["delivered"]).alias("date_delivered_key"),
        lag_days(d["ordered"], d["paid"]).alias("days_to_payment"),
        lag_days(d["ordered"], d["shipped"]).alias("days_to_ship"),
        lag_days(d["ordered"], d["delivered"]).alias("days_to_deliver"),
        status.alias("order_status"))
