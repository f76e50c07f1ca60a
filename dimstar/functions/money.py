"""Exact money arithmetic.

Feeds deliver amounts as doubles with rounding noise. Every amount is cast
to cents (``decimal(10,2)``, half away from zero) before any arithmetic, and
totals are carried as ``decimal(18,2)`` so that they cannot overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"
TOTAL = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Cast a double amount to an exact decimal, rounding half away from zero."""
    return _col(c).cast(f"decimal({precision},{scale})")


def cents(c: Column | str) -> Column:
    """An amount in cents as ``decimal(18,2)``, the type of all totals."""
    return money(c).cast(TOTAL)


def sum_cents(c: Column | str) -> Column:
    """Sum of amounts each first cast to cents, as ``decimal(18,2)``."""
    return F.sum(money(c)).cast(TOTAL)
