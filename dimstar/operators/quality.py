"""Data-quality operators: required columns, unique keys, grain checks and
rule screening into an error-event fact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DataQualityError(ValueError):
    """Raised when a load would break a declared constraint."""


def require_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fail the job, when the rows are computed, if a required column is NULL."""
    out = df
    for c in columns:
        out = out.withColumn(c, F.when(
            F.col(c).isNull(), F.raise_error(F.lit(f"NULL in required column {c}"))
        ).otherwise(F.col(c)))
    return out


def grain_violations(df: DataFrame, grain: list[str | Column], distinct_on: str | None = None,
                     count_name: str = "line_count") -> DataFrame:
    """Grain values held by more than one row (or distinct ``distinct_on`` value)."""
    counted = F.countDistinct(distinct_on) if distinct_on else F.count(F.lit(1))
    return (df.groupBy(*grain).agg(counted.alias(count_name))
            .filter(F.col(count_name) > 1))


def require_unique(df: DataFrame, key: list[str]) -> None:
    """Fail now if ``key`` is NULL or repeated. Runs one aggregation over the key."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    bad = (df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
           .filter((F.col("_n") > 1) | any_null))
    sample = bad.limit(3).collect()
    if sample:
        raise DataQualityError(f"key {key} is NULL or repeated, e.g. {[r.asDict() for r in sample]}")


def screen(df: DataFrame, rules: dict[str, Column], keep: list[str]) -> DataFrame:
    """One error row per input row and failed rule.

    ``rules`` maps a rule name to a condition that is true when the row fails;
    a NULL condition counts as a pass. Rules are checked independently.
    """
    failed = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]),
        lambda x: x.isNotNull())
    return (df.select(*keep, failed.alias("_failed"))
            .select(*keep, F.explode("_failed").alias("rule")))


def flag_members(df: DataFrame, members: DataFrame, column: str, member_column: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: is ``column`` one of ``members[member_column]``?

    NULL keys are flagged NULL without entering the join, so a large NULL
    group never lands in one shuffle partition.
    """
    m = members.select(F.col(member_column).alias(f"_{flag}_k")).distinct().withColumn(f"_{flag}_hit", F.lit(True))
    keyed = df.filter(F.col(column).isNotNull())
    hit = (keyed.join(m, keyed[column] == m[f"_{flag}_k"], "left")
           .withColumn(flag, F.coalesce(F.col(f"_{flag}_hit"), F.lit(False)))
           .drop(f"_{flag}_k", f"_{flag}_hit"))
    nulls = df.filter(F.col(column).isNull()).withColumn(flag, F.lit(None).cast("boolean"))
    return hit.unionByName(nulls)


def conform(df: DataFrame, schema, by_position: bool = False) -> DataFrame:
    """Shape rows to a declared schema: columns by name (or by position), each
    cast to its declared type; columns the schema lacks are dropped and
    missing ones fail. Nothing is inferred."""
    names = schema.names
    if by_position:
        if len(df.columns) < len(names):
            raise DataQualityError(f"expected {len(names)} columns, got {len(df.columns)}")
        cols = [F.col(df.columns[i]).cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    else:
        missing = [n for n in names if n not in df.columns]
        if missing:
            raise DataQualityError(f"missing columns {missing}")
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    out = df.select(*cols)
    return require_not_null(out, [f.name for f in schema.fields if not f.nullable])
