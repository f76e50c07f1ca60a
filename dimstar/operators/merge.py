"""Keyed merges of a source into a target, as pure DataFrame functions.

``merge`` evaluates every branch condition and value against the old target
row joined to its source row: the first branch whose condition is true
wins (a NULL condition counts as false), each branch sets its own columns,
and other rows and columns are kept. Source columns are visible with the
``src_`` prefix. Insertion of unmatched source rows is opt-in. Writing the
result back is left to ``Warehouse.write_state``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimstar.operators.quality import require_unique

SRC = "src_"


@dataclass
class When:
    """A ``WHEN MATCHED [AND condition] THEN UPDATE SET ...`` branch."""
    set: dict[str, Column]
    condition: Column | None = None


@dataclass
class Insert:
    """``WHEN NOT MATCHED THEN INSERT``: target column -> value over source columns."""
    values: dict[str, Column] = field(default_factory=dict)


def merge(target: DataFrame, source: DataFrame, on: list[str], branches: list[When],
          insert: Insert | None = None, check_unique: bool = True) -> DataFrame:
    """The target after applying ``branches`` to matched rows (and ``insert``).

    Fails if two source rows share a key, since they would both change one
    target row.
    """
    if check_unique:
        require_unique(source, on)
    src = source.select(*[F.col(c).alias(f"{SRC}{c}") for c in source.columns], F.lit(True).alias("_matched"))
    cond = None
    for k in on:
        part = target[k] == src[f"{SRC}{k}"]
        cond = part if cond is None else cond & part
    joined = target.join(src, cond, "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    branch = F.lit(None).cast("int")
    chain = None
    for i, b in enumerate(branches):
        test = matched & (b.condition if b.condition is not None else F.lit(True))
        chain = F.when(test, F.lit(i)) if chain is None else chain.when(test, F.lit(i))
    if chain is not None:
        branch = chain
    joined = joined.withColumn("_branch", branch)
    out_cols = []
    for c in target.columns:
        expr = None
        for i, b in enumerate(branches):
            if c in b.set:
                v = b.set[c].cast(target.schema[c].dataType)
                expr = F.when(F.col("_branch") == i, v) if expr is None else expr.when(F.col("_branch") == i, v)
        out_cols.append((expr.otherwise(target[c]) if expr is not None else target[c]).alias(c))
    updated = joined.select(*out_cols)
    if insert is None:
        return updated
    new_rows = source.join(target.select(*on), on, "left_anti")
    renamed = new_rows.select(*[F.col(c).alias(f"{SRC}{c}") for c in new_rows.columns])
    values = []
    for c in target.columns:
        v = insert.values.get(c, F.col(f"{SRC}{c}") if c in source.columns else F.lit(None))
        values.append(v.cast(target.schema[c].dataType).alias(c))
    return updated.unionByName(renamed.select(*values))


def upsert(target: DataFrame, source: DataFrame, on: list[str],
           newer: tuple[str, str] | None = None) -> DataFrame:
    """Insert new keys and replace matched rows with the source row.

    With ``newer=(target_col, source_col)`` a matched source row only wins when
    it is not older than the target row, so replaying an old batch changes
    nothing. Source and target share columns.
    """
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in target.columns])
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in target.columns], F.lit(True).alias("_in_s"))
    cond = None
    for k in on:
        part = t[f"_t_{k}"] == s[f"_s_{k}"]
        cond = part if cond is None else cond & part
    j = t.join(s, cond, "full_outer")
    take_source = F.col("_in_s").isNotNull()
    if newer is not None:
        tc, sc = newer
        take_source = take_source & (F.col(f"_t_{on[0]}").isNull() | (F.col(f"_s_{sc}") >= F.col(f"_t_{tc}")))
    return j.select(*[F.when(take_source, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c)
                      for c in target.columns])
