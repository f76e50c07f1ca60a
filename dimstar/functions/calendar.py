"""Calendar keys: smart date keys, ISO week keys and month keys.

All keys are defined on the UTC calendar; jobs pin the session time zone to
UTC before deriving them from timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant (the session runs in UTC)."""
    return F.to_date(_col(ts))


def date_key(d: Column | str) -> Column:
    """Integer ``yyyymmdd`` of a date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_key_to_date(k: Column | str) -> Column:
    k = _col(k)
    return F.make_date(F.floor(k / 10000), F.floor(k / 100) % 100, k % 100)


def week_key(d: Column | str) -> Column:
    """ISO week-numbering year times 100 plus ISO week: 2024-12-30 is 202501."""
    d = _col(d)
    return (F.extract(F.lit("YEAROFWEEK"), d) * 100 + F.weekofyear(d)).cast("int")


def week_start(d: Column | str) -> Column:
    """Monday of the ISO week of a date."""
    return F.date_trunc("week", _col(d)).cast("date")


def month_key(d: Column | str) -> Column:
    """Integer ``yyyymm`` of a date."""
    d = _col(d)
    return (F.year(d) * 100 + F.month(d)).cast("int")
