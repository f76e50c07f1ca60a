"""Change data capture: effective change streams, applying ordered changes,
and differencing two states of a table into change rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def effective_changes(changes: DataFrame, key: str, change_id: str, ts: str) -> DataFrame:
    """Changes that count: one row per ``change_id`` (repeats are exact copies),
    and of several changes of one ``key`` at the same ``ts`` only the one with
    the highest ``change_id``. The result is totally ordered per key by ``ts``.
    """
    deduped = changes.dropDuplicates([change_id])
    latest = F.max_by(F.struct(*[F.col(c) for c in deduped.columns]), F.col(change_id))
    return (deduped.groupBy(key, ts).agg(latest.alias("_c"))
            .select("_c.*"))


def null_safe_differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def apply_changes(changes: DataFrame, key: str, order: list[str], op: str, columns: list[str],
                  delete_value: str = "D", sequence_name: str = "last_changed_at",
                  target: DataFrame | None = None) -> DataFrame:
    """Current rows after applying ordered inserts, updates and deletes.

    The last change of each key (in ``order``) decides: a delete removes the
    key, an insert or update sets the whole record (an update of an absent
    key inserts it). With a ``target`` (same columns plus ``sequence_name``),
    its rows take part as the earliest change of their key. One aggregation
    per key; no window, so a key with many changes is combined map-side.
    """
    rows = changes.select(key, *columns, F.col(op).alias("_op"), *[F.col(c) for c in order])
    if target is not None:
        base = target.select(key, *columns, F.lit("U").alias("_op"), F.col(sequence_name).alias(order[0]),
                             *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in order[1:]])
        rows = base.unionByName(rows)
    order_key = F.struct(*[F.col(c) for c in order])
    last = F.max_by(F.struct("_op", *columns, F.col(order[0]).alias("_seq")), order_key)
    out = rows.groupBy(key).agg(last.alias("_last"))
    return (out.filter(F.col("_last._op") != delete_value)
            .select(key, *[F.col(f"_last.{c}").alias(c) for c in columns],
                    F.col("_last._seq").alias(sequence_name)))


def diff_states(before: DataFrame, after: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Change rows turning ``before`` into ``after``: insert, delete, or update
    with the sorted names of the columns that differ (NULL equals NULL)."""
    b = before.select(key, *[F.col(c).alias(f"_b_{c}") for c in columns], F.lit(True).alias("_in_b"))
    a = after.select(key, *[F.col(c).alias(f"_a_{c}") for c in columns], F.lit(True).alias("_in_a"))
    j = b.join(a, key, "full_outer")
    changed = F.filter(F.array(*[
        F.when(null_safe_differs(F.col(f"_b_{c}"), F.col(f"_a_{c}")), F.lit(c)) for c in sorted(columns)
    ]), lambda x: x.isNotNull())
    kind = (F.when(F.col("_in_b").isNull(), F.lit("insert"))
            .when(F.col("_in_a").isNull(), F.lit("delete"))
            .when(F.size(changed) > 0, F.lit("update")))
    empty = F.array().cast("array<string>")
    return (j.withColumn("change_type", kind).filter(F.col("change_type").isNotNull())
            .select(key, "change_type",
                    F.when(F.col("change_type") == "update", changed).otherwise(empty).alias("changed_columns")))


def any_of(conds: list[Column]) -> Column:
    return reduce(lambda x, y: x | y, conds)
