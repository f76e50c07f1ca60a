"""Normalisation of business codes and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_code(c: Column | str) -> Column:
    """Natural key as compared across feeds: trimmed and upper-cased."""
    return F.upper(F.trim(_col(c)))


def blank_to_null(c: Column | str) -> Column:
    """NULL for a NULL or blank (all spaces) string, else the value."""
    c = _col(c)
    return F.when(F.trim(c) == "", F.lit(None).cast("string")).otherwise(c)


def title_words(c: Column | str) -> Column:
    """Trim, then give each space-separated word an upper-case first letter
    and lower-case rest: ``' personal CARE '`` becomes ``'Personal Care'``."""
    return F.initcap(F.lower(F.trim(_col(c))))
