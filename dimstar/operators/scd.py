"""Slowly changing dimensions (types 0 to 7), mini-dimension bands, and the
effective-date join that finds the version in force at a fact's time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimstar.operators.changes import any_of, null_safe_differs
from dimstar.operators.keys import assign_keys, range_bounds
from dimstar.operators.ordering import shift_within


def _struct(cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def scd0(changes: DataFrame, key: str, order: list[str], columns: list[str], seen_name: str) -> DataFrame:
    """Type 0: attributes of each member's first change; they never change after."""
    first = F.min_by(F.struct(*[F.col(c) for c in columns], F.col(order[0]).alias("_seq")), _struct(order))
    return (changes.groupBy(key).agg(first.alias("_f"))
            .select(key, *[F.col(f"_f.{c}").alias(c) for c in columns], F.col("_f._seq").alias(seen_name)))


def scd1(upserts: DataFrame, all_changes: DataFrame, key: str, order: list[str], columns: list[str],
         op: str, delete_value: str = "D", updated_name: str = "updated_at",
         deleted_name: str = "is_deleted") -> DataFrame:
    """Type 1: latest attributes of each member, deleted members flagged.

    ``upserts`` are the insert/update changes, ``all_changes`` include deletes.
    """
    last = F.max_by(F.struct(*[F.col(c) for c in columns], F.col(order[0]).alias("_seq")), _struct(order))
    current = upserts.groupBy(key).agg(last.alias("_l"))
    last_op = all_changes.groupBy(key).agg(F.max_by(F.col(op), _struct(order)).alias("_last_op"))
    return (current.join(last_op, key, "left")
            .select(key, *[F.col(f"_l.{c}").alias(c) for c in columns],
                    (F.col("_last_op") == delete_value).alias(deleted_name),
                    F.col("_l._seq").alias(updated_name)))


def scd2_versions(changes: DataFrame, key: str, order: list[str], op: str, tracked: list[str],
                  delete_value: str = "D", surrogate: str | None = None) -> DataFrame:
    """Type 2: one row per version of the tracked attributes.

    Walking a member's changes in ``order``, an insert or update starts a
    version when no version is open or its tracked values differ from the
    open one's; a delete closes the open version. The open version always
    carries the tracked values of the member's previous non-delete change, so
    a version starts exactly where the previous change is absent, a delete,
    or has different tracked values. ``valid_to`` is the time of the next
    version start or delete, NULL while open.
    """
    ts = order[0]
    # Neighbours come from a range-balanced shift, not a window per member,
    # so a member with a very long change history is spread over many tasks.
    # One sample of (member, time) bounds every ranged step below.
    bounds = range_bounds(changes, [F.col(key), F.col(ts)])
    widen = [(*b, None) for b in bounds]
    prev = shift_within(changes, key, order, [op, *tracked], -1, "_p_", bounds=[b[:1 + len(order)] for b in widen])
    differs = any_of([null_safe_differs(F.col(c), F.col(f"_p_{c}")) for c in tracked])
    is_upsert = F.col(op) != delete_value
    prev_op = F.col(f"_p_{op}")
    starts = (prev_op.isNull() | (prev_op == delete_value) | differs)
    marked = prev.withColumn("_start", is_upsert & starts).withColumn("_delete", ~is_upsert)
    edges = marked.filter(F.col("_start") | F.col("_delete")).select(key, *order, "_start", *tracked)
    versions = (shift_within(edges, key, order, [ts], 1, "_n_", bounds=[b[:1 + len(order)] for b in widen])
                .withColumn("valid_to", F.col(f"_n_{ts}"))
                .filter(F.col("_start"))
                .select(key, *tracked, F.col(ts).alias("valid_from"), "valid_to",
                        F.col("valid_to").isNull().alias("is_current")))
    if surrogate:
        versions = assign_keys(versions, surrogate, [key, "valid_from"], bounds=bounds)
        versions = versions.select(surrogate, *[c for c in versions.columns if c != surrogate])
    return versions


def scd3(changes: DataFrame, key: str, order: list[str], column: str, current_name: str,
         previous_name: str, changed_at_name: str) -> DataFrame:
    """Type 3: the current value and the value before its last change."""
    marker = order[-1]
    shifted = shift_within(changes, key, order, [column, marker], -1, "_p_")
    marked = (shifted.withColumn("_prev", F.col(f"_p_{column}"))
              .withColumn("_chg", F.col(f"_p_{marker}").isNotNull() & null_safe_differs(F.col(column), F.col("_prev"))))
    latest = F.max_by(F.col(column), _struct(order))
    last_change = F.max_by(F.when(F.col("_chg"), F.struct(F.col("_prev").alias("p"), F.col(order[0]).alias("t"))),
                           F.when(F.col("_chg"), _struct(order)))
    out = marked.groupBy(key).agg(latest.alias(current_name), last_change.alias("_lc"))
    return out.select(key, current_name, F.col("_lc.p").alias(previous_name), F.col("_lc.t").alias(changed_at_name))


def with_current_values(versions: DataFrame, key: str, columns: list[str], order: str = "valid_from",
                        prefix: str = "current_") -> DataFrame:
    """Type 6: every version also carries the member's latest version's values."""
    latest = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(order))
    cur = versions.groupBy(key).agg(latest.alias("_cur")).select(
        key, *[F.col(f"_cur.{c}").alias(f"{prefix}{c}") for c in columns])
    return versions.join(cur, key, "left")


def as_of_join(fact: DataFrame, versions: DataFrame, key: str, ts: str, columns: list[str],
               valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Attach ``columns`` of the version of ``key`` in force at the fact's ``ts``
    (valid_from <= ts < valid_to, open-ended when valid_to is NULL).

    Facts with a NULL key skip the join entirely, so a large NULL group never
    lands in one shuffle partition; versions do not overlap, so each fact
    gets at most one match.
    """
    v = versions.select(F.col(key).alias("_vk"), F.col(valid_from).alias("_vf"),
                        F.col(valid_to).alias("_vt"), *columns)
    keyed = fact.filter(F.col(key).isNotNull())
    cond = ((keyed[key] == v["_vk"]) & (v["_vf"] <= keyed[ts])
            & (v["_vt"].isNull() | (keyed[ts] < v["_vt"])))
    matched = keyed.join(v, cond, "left").drop("_vk", "_vf", "_vt")
    unkeyed = fact.filter(F.col(key).isNull())
    for c in columns:
        unkeyed = unkeyed.withColumn(c, F.lit(None).cast(versions.schema[c].dataType))
    return matched.unionByName(unkeyed)


def band(value: Column, bounds: list[tuple[float, str]], top: str, unknown: str = "unknown") -> Column:
    """Label ``value`` with the first band whose upper bound it is below."""
    out = F.when(value.isNull(), F.lit(unknown))
    for upper, label in bounds:
        out = out.when(value < upper, F.lit(label))
    return out.otherwise(F.lit(top))
