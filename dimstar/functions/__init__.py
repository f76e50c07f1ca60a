"""Column expressions used across the warehouse: codes, money and calendar keys."""

from dimstar.functions.calendar import (
    date_key, date_key_to_date, month_key, utc_date, week_key, week_start,
)
from dimstar.functions.codes import blank_to_null, clean_code, title_words
from dimstar.functions.money import cents, money, sum_cents

__all__ = [
    "blank_to_null", "cents", "clean_code", "date_key", "date_key_to_date",
    "money", "month_key", "sum_cents", "title_words", "utc_date", "week_key",
    "week_start",
]
