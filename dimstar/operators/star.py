"""Star-schema queries: join a fact to the dimensions a report needs, then
aggregate each measure by its kind."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Star:
    """A fact and its dimensions, each dimension joined on its own key columns.

    ``dimensions`` maps a name to ``(DataFrame, join_columns)``. Dimensions
    are joined only when a query uses one of their columns; Spark broadcasts
    those under the broadcast threshold and shuffles the rest.
    """
    fact: DataFrame
    dimensions: dict[str, tuple[DataFrame, list[str]]] = field(default_factory=dict)

    def swap(self, name: str, dim: DataFrame, on: list[str] | None = None) -> "Star":
        """The same star reported through another copy of one dimension."""
        dims = dict(self.dimensions)
        dims[name] = (dim, on or self.dimensions[name][1])
        return Star(self.fact, dims)

    def joined(self, needed: list[str] | None = None, how: str = "inner") -> DataFrame:
        out = self.fact
        for name, (dim, on) in self.dimensions.items():
            if needed is None or name in needed:
                out = out.join(dim, on, how)
        return out


def star_query(star: Star, by: list[str | Column], measures: dict[str, Column],
               dimensions: list[str] | None = None, where: Column | None = None,
               order_by: list[Column] | None = None, how: str = "inner") -> DataFrame:
    """Aggregate ``measures`` by ``by`` over the star, joining only ``dimensions``."""
    df = star.joined(dimensions if dimensions is not None else [], how)
    if where is not None:
        df = df.filter(where)
    out = df.groupBy(*by).agg(*[m.alias(n) for n, m in measures.items()])
    return out.orderBy(*order_by) if order_by else out


def cube(df: DataFrame, by: list[str], measures: dict[str, Column],
         sets: list[list[str]] | None = None, grouping_id: str = "grouping_id") -> DataFrame:
    """Pre-aggregate over every grouping set of ``by`` (or the given ``sets``).

    ``grouping_id`` has one bit per column of ``by``, first column highest,
    set when the column is rolled up.
    """
    aggs = [m.alias(n) for n, m in measures.items()] + [F.grouping_id(*by).cast("int").alias(grouping_id)]
    if sets is None:
        return df.cube(*by).agg(*aggs)
    return df.groupingSets([[F.col(c) for c in s] for s in sets], *by).agg(*aggs)


def hierarchy_rollup(df: DataFrame, levels: list[str], measures: dict[str, Column],
                     level_names: list[str] | None = None, total_name: str = "total",
                     level_column: str = "level") -> DataFrame:
    """Subtotals down a fixed hierarchy (coarsest level first) plus a grand total.

    ``level`` names the finest level present on each row.
    """
    names = level_names or levels
    aggs = [m.alias(n) for n, m in measures.items()] + [F.grouping_id(*levels).alias("_gid")]
    out = df.rollup(*levels).agg(*aggs)
    depth = F.lit(len(levels)) - F.bit_count(F.col("_gid"))
    label = F.lit(total_name)
    for i in range(len(levels), 0, -1):
        label = F.when(depth == i, F.lit(names[i - 1])).otherwise(label)
    return out.withColumn(level_column, label).drop("_gid")


def drill_across(facts: list[DataFrame], by: list[str], fill: dict[str, object] | None = None) -> DataFrame:
    """Combine facts already aggregated to the shared attributes ``by``.

    Each input must hold one row per ``by`` value. Keys are matched
    null-safely, so a NULL group of one fact meets the NULL group of another;
    measures missing on one side take the ``fill`` value.
    """
    def combine(left: DataFrame, right: DataFrame) -> DataFrame:
        lk = left.select(*[F.col(c).alias(f"_l_{c}") for c in by], *[c for c in left.columns if c not in by])
        rk = right.select(*[F.col(c).alias(f"_r_{c}") for c in by], *[c for c in right.columns if c not in by])
        cond = reduce(lambda a, b: a & b, [F.col(f"_l_{c}").eqNullSafe(F.col(f"_r_{c}")) for c in by])
        # A key is NULL on a side only when that side has no row or its group is NULL,
        # so coalescing the two sides gives the group of the combined row.
        keys = [F.coalesce(F.col(f"_l_{c}"), F.col(f"_r_{c}")).alias(c) for c in by]
        rest = [c for c in left.columns if c not in by] + [c for c in right.columns if c not in by]
        return lk.join(rk, cond, "full_outer").select(*keys, *rest)

    out = reduce(combine, facts)
    return out.fillna(fill) if fill else out
