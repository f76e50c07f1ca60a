"""Ordered neighbours within a key (lag and lead), running totals and the latest
earlier event, balanced also when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimstar.operators.keys import range_bucket


def shift_within(df: DataFrame, key: str, order: list[str], columns: list[str], offset: int = -1,
                 prefix: str | None = None, buckets: int | None = None, bounds: list | None = None) -> DataFrame:
    """Add ``<prefix><c>``: the value of ``c`` on the previous (``offset=-1``) or
    next (``offset=1``) row of the same ``key`` in ``order``; NULL at the ends.

    ``Window.partitionBy(key)`` would put all rows of a key in one task. Here
    rows are split into value ranges of (key, order) drawn from a sample, so
    a busy key spans many ranges; the shift runs within each range, and the
    first (or last) row of a range takes its neighbour from a small table of
    range boundary rows, one per range, broadcast to every task. ``order``
    must make rows of a key unique.
    """
    if offset not in (-1, 1):
        raise ValueError("offset must be -1 or 1")
    prefix = prefix or ("_prev_" if offset < 0 else "_next_")
    sort = [F.col(key).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in order]]
    ranged = df.withColumn("_rb", range_bucket(df, [F.col(key), *[F.col(c) for c in order]], buckets, bounds))
    payload = F.struct(F.col(key).alias("k"), *[F.col(c).alias(f"v{i}") for i, c in enumerate(columns)])
    w = Window.partitionBy("_rb").orderBy(*sort)
    neighbour = (F.lag if offset < 0 else F.lead)(payload).over(w)
    position = F.struct(F.col(key), *[F.col(c) for c in order])
    # The boundary row each range hands to the next (or previous) non-empty range.
    edge = (F.max_by if offset < 0 else F.min_by)(payload, position)
    edges = ranged.groupBy("_rb").agg(edge.alias("_edge"))
    over_ranges = Window.orderBy("_rb")
    handed = (edges.withColumn("_from", (F.lag if offset < 0 else F.lead)("_edge").over(over_ranges))
              .select("_rb", "_from"))
    out = (ranged.withColumn("_n", neighbour)
           .join(F.broadcast(handed), "_rb", "left")
           .withColumn("_n", F.coalesce(F.col("_n"), F.col("_from"))))
    same = F.col("_n.k") == F.col(key)
    for i, c in enumerate(columns):
        out = out.withColumn(f"{prefix}{c}", F.when(same, F.col(f"_n.v{i}")))
    return out.drop("_rb", "_n", "_from")


def running_totals_within(df: DataFrame, key: str, order: list[str], values: dict[str, str],
                          buckets: int | None = None) -> DataFrame:
    """Add running totals (through the current row) of ``values`` (output ->
    column) per ``key`` in ``order``, balanced like ``shift_within``.

    Within each value range the totals run per key; a key that started in
    earlier ranges adds a carry-in: the sum of its rows in those ranges, taken
    from a table with one row per range. ``order`` must make rows of a key
    unique.
    """
    sort_cols = [F.col(key), *[F.col(c) for c in order]]
    ranged = df.withColumn("_rb", range_bucket(df, sort_cols, buckets))
    running = Window.partitionBy("_rb", key).orderBy(*[F.col(c).asc_nulls_first() for c in order]) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    position = F.struct(*sort_cols)
    edges = ranged.groupBy("_rb").agg(F.min_by(key, position).alias("_first"), F.max_by(key, position).alias("_last"))
    # Totals of each range's last key within that range (one row per range).
    lasts = (ranged.join(F.broadcast(edges.select("_rb", F.col("_last").alias(key))), ["_rb", key])
             .groupBy("_rb", key).agg(*[F.sum(c).alias(f"_t_{o}") for o, c in values.items()]))
    earlier = lasts.select(F.col("_rb").alias("_prb"), F.col(key).alias("_k"), *[f"_t_{o}" for o in values])
    carry = (edges.join(earlier, (earlier["_k"] == edges["_first"]) & (earlier["_prb"] < edges["_rb"]), "left")
             .groupBy("_rb", "_first").agg(*[F.coalesce(F.sum(f"_t_{o}"), F.lit(0)).alias(f"_carry_{o}")
                                             for o in values]))
    out = ranged.join(F.broadcast(carry), "_rb", "left")
    for o, c in values.items():
        carried = F.when(F.col(key) == F.col("_first"), F.col(f"_carry_{o}")).otherwise(F.lit(0))
        out = out.withColumn(o, F.sum(c).over(running) + carried)
    return out.drop("_rb", "_first", *[f"_carry_{o}" for o in values])


def with_latest_event(facts: DataFrame, events: DataFrame, key: str, at: str, event_at: str, event_order: str,
                      columns: list[str], buckets: int | None = None) -> DataFrame:
    """Add ``columns`` of the latest event of the fact's ``key`` at or before its time ``at``.

    Of events at the same ``event_at`` the one with the highest ``event_order`` counts. Facts without
    such an event, or with a NULL key or time, get NULLs. Events need no validity intervals: both tables
    are laid out in one order of (key, time) and split into value ranges, so that a busy key spans many
    of them. Within a range each fact takes the last event above it; the first facts of a range take
    theirs from a table with the last event of each range.
    """
    payload = F.struct(F.col(key).alias("k"), *[F.col(c).alias(f"v{i}") for i, c in enumerate(columns)])
    usable = F.col(key).isNotNull() & F.col(event_at).isNotNull()
    above = events.where(usable).select(
        F.col(key).alias("_k"), F.col(event_at).alias("_t"), F.col(event_order).alias("_o"),
        payload.alias("_event"), F.lit(None).cast(facts.select(F.struct("*")).schema[0].dataType).alias("_fact"))
    below = facts.select(
        F.col(key).alias("_k"), F.col(at).alias("_t"), F.lit(None).cast(events.schema[event_order].dataType).alias("_o"),
        F.lit(None).cast(above.schema["_event"].dataType).alias("_event"), F.struct("*").alias("_fact"))
    # Facts come after the events of the same instant.
    order = [F.col("_k"), F.col("_t"), F.col("_fact").isNotNull().alias("_is_fact"), F.col("_o")]
    rows = above.unionAll(below)
    rows = rows.withColumn("_rb", range_bucket(rows, order, buckets))
    within = Window.partitionBy("_rb").orderBy(*[c.asc_nulls_first() for c in order]).rowsBetween(Window.unboundedPreceding, 0)
    lasts = rows.groupBy("_rb").agg(F.max_by("_event", F.when(F.col("_event").isNotNull(), F.struct(*order))).alias("_last"))
    earlier = Window.orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)
    handed = lasts.select("_rb", F.last("_last", ignorenulls=True).over(earlier).alias("_handed"))
    found = (rows.withColumn("_found", F.last("_event", ignorenulls=True).over(within)).where("_fact is not null")
             .join(F.broadcast(handed), "_rb").withColumn("_found", F.coalesce("_found", "_handed")))
    same = F.col("_found.k") == F.col("_k")
    dated = F.col("_t").isNotNull()
    return found.select("_fact.*", *[F.when(same & dated, F.col(f"_found.v{i}")).alias(c) for i, c in enumerate(columns)])
