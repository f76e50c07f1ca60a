"""Measures and their additivity.

A flow (units sold) adds up over every dimension. A balance (stock on hand)
adds up across subjects but not over time: over time it is taken at period
end or averaged per period. A non-additive measure (a lag, a ratio) is only
averaged. ``rollup_measures`` picks each measure's aggregate from its kind and
refuses to sum a balance over time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADDITIVE, SEMI_ADDITIVE, NON_ADDITIVE = "additive", "semi-additive", "non-additive"


@dataclass(frozen=True)
class Measure:
    column: str
    kind: str = ADDITIVE
    how: str | None = None  # for balances over time: "closing" or "average"; "sum" is refused


class AdditivityError(ValueError):
    """A measure was asked to be aggregated in a way its kind forbids."""


def rollup_measures(fact: DataFrame, by: list[str], period: str, measures: dict[str, Measure],
                    across_time: bool = True) -> DataFrame:
    """Aggregate ``measures`` by ``by``; ``across_time`` means ``period`` is rolled up.

    Balances are summed within each period first, then taken at the latest
    period (``closing``) or averaged over periods (``average``).
    """
    for name, m in measures.items():
        if m.kind == SEMI_ADDITIVE and across_time and m.how not in ("closing", "average"):
            raise AdditivityError(f"{name}: a balance is not summed over time; use closing or average")
        if m.kind == NON_ADDITIVE and m.how not in (None, "average"):
            raise AdditivityError(f"{name}: a non-additive measure can only be averaged")
    keys = by if across_time else [*by, period]
    per_period = fact.groupBy(*keys, *([period] if across_time else [])).agg(
        *[(F.sum(m.column) if m.kind != NON_ADDITIVE else F.avg(m.column)).alias(n) for n, m in measures.items()],
        *[F.count(m.column).alias(f"_c_{n}") for n, m in measures.items() if m.kind == NON_ADDITIVE])
    if not across_time:
        return per_period.drop(*[c for c in per_period.columns if c.startswith("_c_")])
    aggs = []
    for n, m in measures.items():
        if m.kind == ADDITIVE:
            aggs.append(F.sum(n).alias(n))
        elif m.kind == SEMI_ADDITIVE:
            aggs.append((F.max_by(n, F.col(period)) if m.how == "closing" else F.avg(n)).alias(n))
        else:
            # Weighted by the rows behind each period's average: the overall average.
            aggs.append((F.sum(F.col(n) * F.col(f"_c_{n}")) / F.sum(f"_c_{n}")).alias(n))
    return per_period.groupBy(*by).agg(*aggs)
