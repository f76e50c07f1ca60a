"""Measures beyond plain sums: rates in force, allocations, weighted bridges
and period-to-date totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimstar.operators.ordering import running_totals_within


def rates_in_force(rates: DataFrame, key: str, date: str, value: str, needed_dates: DataFrame,
                   home: str | None = None, home_currency_col: str = "currency",
                   date_out: str = "sale_date", value_out: str = "rate") -> DataFrame:
    """Daily (key, date) -> value of the latest row dated on or before that day.

    Each rate row is expanded to the days until the next row of its key (the
    last one to the latest needed date), so the lookup becomes an equi-join
    on (key, day) rather than a range join. The expansion has one row per key
    and calendar day: bounded by the calendar, not by the fact.
    """
    horizon = needed_dates.agg(F.max(F.col(date_out)).alias("_horizon")).withColumn("_one", F.lit(1))
    by_key = Window.partitionBy(key).orderBy(date)
    spans = (rates.select(key, date, value).dropDuplicates([key, date])
             .withColumn("_next", F.lead(date).over(by_key))
             .withColumn("_one", F.lit(1))
             .join(F.broadcast(horizon), "_one")
             .withColumn("_until", F.coalesce(F.date_sub("_next", 1), F.greatest(F.col("_horizon"), F.col(date)))))
    out = spans.select(
        F.col(key).alias(home_currency_col),
        F.explode(F.sequence(F.col(date), F.col("_until"))).alias(date_out),
        F.col(value).alias(value_out))
    return out


def _round_div(p: Column, t: Column) -> Column:
    """p / t for integers, t > 0, rounded half away from zero, exactly."""
    n, d = F.abs(p) * 2 + t, t * 2
    # n - pmod(n, d) is an exact multiple of d, so the quotient is exact.
    q = ((n - F.pmod(n, d)) / d).cast("long")
    return F.when(p < 0, -q).otherwise(q)


def allocate(lines: DataFrame, group: list[str], order: list[str], weight: str, amount: str,
             out: str) -> DataFrame:
    """Spread a per-group ``amount`` (decimal cents) over its lines by ``weight``.

    Allocation i is round(F*C_i/T) - round(F*C_(i-1)/T) with C the running
    weight in ``order`` and T the group total, rounding half away from zero,
    so the parts of a group sum exactly to F. When T <= 0 the first line takes
    everything. Arithmetic is done in whole cents (integers), so rounding is
    exact.
    """
    if len(group) != 1:
        raise ValueError("allocate takes one group column")
    g = group[0]
    in_cents = (F.col(weight) * 100).cast("long")
    weighted = lines.withColumn("_w", in_cents).withColumn("_one", F.lit(1))
    # Running weight and line number per group, balanced over value ranges so
    # a group with very many lines is not handled by a single task.
    df = running_totals_within(weighted, g, order, {"_c": "_w", "_rn": "_one"})
    totals = weighted.groupBy(g).agg(F.sum("_w").alias("_t"))
    df = (df.join(totals, g).withColumn("_f", (F.col(amount) * 100).cast("long")))
    share_now = _round_div(F.col("_f") * F.col("_c"), F.col("_t"))
    share_before = _round_div(F.col("_f") * (F.col("_c") - F.col("_w")), F.col("_t"))
    alloc_cents = (F.when(F.col("_t") <= 0, F.when(F.col("_rn") == 1, F.col("_f")).otherwise(F.lit(0)))
                   .otherwise(share_now - share_before))
    return (df.withColumn(out, (alloc_cents.cast("decimal(20,0)") / 100).cast("decimal(18,2)"))
            .drop("_w", "_c", "_t", "_rn", "_f", "_one"))


def latest_layers(receipts: DataFrame, stock: DataFrame, key: str, order: list[str], quantity: str, on_hand: str,
                  out: str, buckets: int | None = None) -> DataFrame:
    """Add ``out``: how many units of each receipt are still in stock when the oldest leave first.

    ``stock`` has one row per ``key`` with its units ``on_hand``; receipts of other keys are left out. The
    units in stock are those received last, so a receipt keeps what later receipts don't cover. Running totals
    are balanced over value ranges, also for a key with very many receipts. ``order`` must make the
    receipts of a key unique, and quantities must be above 0.
    """
    running = running_totals_within(receipts, key, order, {"_through": quantity}, buckets)
    received = receipts.groupBy(key).agg(F.sum(quantity).alias("_received"))
    rows = running.join(stock.select(key, on_hand).join(received, key), key)
    uncovered = F.col(on_hand) - (F.col("_received") - F.col("_through"))
    units = F.greatest(F.lit(0), F.least(F.col(quantity), uncovered)).cast("long")
    return rows.withColumn(out, units).drop("_through", "_received")


def period_to_date(df: DataFrame, by: list[str], reset: list[str], order: str, measure: str,
                   out: str) -> DataFrame:
    """Running total of ``measure`` in ``order`` that restarts at each ``reset`` value."""
    w = Window.partitionBy(*by, *reset).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out, F.sum(measure).over(w))
