"""Periodic snapshots and semi-additive balances.

Flows (units sold, received) add up over any dimension. Balances (on hand)
add across stores and products but not over time: over time they are taken
at period end or averaged per period, never summed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimstar.functions.calendar import week_key


def running_balance(period_sums: DataFrame, subject: list[str], period: str, delta: str, out: str) -> DataFrame:
    """Closing balance per subject and period: the running sum of period deltas."""
    w = Window.partitionBy(*subject).orderBy(period).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return period_sums.withColumn(out, F.sum(delta).over(w))


def next_period_value(df: DataFrame, subject: list[str], period_start: str, value: str, out: str,
                      step_days: int = 7) -> DataFrame:
    """``value`` of the subject's row in the immediately following period, else 0."""
    w = Window.partitionBy(*subject).orderBy(period_start)
    nxt = F.lead(period_start).over(w)
    return df.withColumn(out, F.when(nxt == F.date_add(F.col(period_start), step_days), F.lead(value).over(w))
                         .otherwise(F.lit(0)).cast("long"))


def week_spine(subjects: DataFrame, first_week_start: str, last_week_start: Column) -> DataFrame:
    """Every ISO week from each subject's first week to ``last_week_start``."""
    return (subjects.withColumn("week_start", F.explode(F.sequence(
        F.col(first_week_start), last_week_start, F.expr("INTERVAL 7 DAYS"))))
        .withColumn("week_key", week_key("week_start")))


def densify(weekly: DataFrame, subject: list[str], balances_from: dict[str, str], flows: list[str],
            last_week: DataFrame, together: list[str] | None = None) -> DataFrame:
    """Give every subject a row in every week from its first week to the last.

    ``weekly`` holds sparse rows (subject, week_start, week deltas and flows);
    ``last_week`` is a one-row frame whose ``_last`` column is the final week
    start. Quiet weeks get 0 flows; each balance in ``balances_from`` (output
    -> delta column) is the running sum of its delta, so it carries forward.

    Balances are summed over the sparse rows, and each of those then fills the
    quiet weeks up to the next. So only sparse rows are shuffled and sorted.
    The dense rows stay partitioned by ``together``, some of the subject's
    columns (all by default): grouping or joining by them needs no shuffle.
    """
    moved = [*flows, *balances_from.values()]
    sparse = (weekly.drop("week_key").where(F.col("week_start").isNotNull()).fillna(0, subset=moved)
              .repartition(*[F.col(c) for c in together or subject]))
    for out, delta in balances_from.items():
        sparse = running_balance(sparse, subject, "week_start", delta, out)
    following = F.lead("week_start").over(Window.partitionBy(*subject).orderBy("week_start"))
    spans = (sparse.withColumn("_next", following).withColumnRenamed("week_start", "_first")
             .crossJoin(F.broadcast(last_week.select("_last")))
             .withColumn("_last", F.coalesce(F.date_sub("_next", 7), "_last")))
    dense = week_spine(spans, "_first", F.col("_last"))
    quiet = F.col("week_start") != F.col("_first")
    return dense.withColumns({c: F.when(quiet, 0).otherwise(F.col(c)) for c in moved}).drop("_first", "_next", "_last")


def balance_at(snapshot: DataFrame, period: str, at, by: list[str], balance: str, out: str) -> DataFrame:
    """Sum of a balance over everything but time, for one period."""
    return snapshot.filter(F.col(period) == at).groupBy(*by).agg(F.sum(balance).alias(out))


def period_totals(snapshot: DataFrame, by: list[str], period: str, balance: str, out: str = "_total") -> DataFrame:
    return snapshot.groupBy(*by, period).agg(F.sum(balance).alias(out))


def balance_overstatement(snapshot: DataFrame, by: list[str], period: str, balance: str) -> DataFrame:
    """The wrong sum of a balance over time beside the closing balance."""
    totals = period_totals(snapshot, by, period, balance)
    return totals.groupBy(*by).agg(
        F.sum("_total").alias("naive_total"), F.max(period).alias("closing_period"),
        F.max_by("_total", F.col(period)).alias("closing_total"))


def average_balance(snapshot: DataFrame, by: list[str], period: str, balance: str) -> DataFrame:
    """Average over periods of the balance summed within each period."""
    totals = period_totals(snapshot, by, period, balance)
    return totals.groupBy(*by).agg(F.count(F.lit(1)).alias("periods"), F.avg("_total").alias("avg_balance"))


def rollup_by_additivity(snapshot: DataFrame, by: list[str], period: str, bucket: Column,
                         flows: dict[str, str], balances: dict[str, str]) -> DataFrame:
    """Aggregate each measure by its kind per ``by`` and time ``bucket``.

    Flows (output -> column) are summed. Each balance column yields
    ``closing_<name>`` (total of the latest period in the bucket) and
    ``avg_<name>`` (mean of the period totals); it is never summed over time.
    """
    per_period = snapshot.groupBy(*by, period).agg(
        *[F.sum(c).alias(f"_f_{o}") for o, c in flows.items()],
        *[F.sum(c).alias(f"_b_{o}") for o, c in balances.items()])
    per_period = per_period.withColumn("_bucket", bucket)
    return per_period.groupBy(*by, "_bucket").agg(
        *[F.sum(f"_f_{o}").alias(o) for o in flows],
        *[F.max_by(f"_b_{o}", F.col(period)).alias(f"closing_{o}") for o in balances],
        *[F.avg(f"_b_{o}").alias(f"avg_{o}") for o in balances])
