"""Column expressions used across the jobs; all are built-in Spark SQL expressions."""

from aidlens.functions.calendar import anchored_monday, iso_week, iso_year, month_start, true_week_start
from aidlens.functions.text import MISSING_TOKENS, is_plain_number, null_tokens, parse_day, to_cents

__all__ = [
    "MISSING_TOKENS",
    "anchored_monday",
    "is_plain_number",
    "iso_week",
    "iso_year",
    "month_start",
    "null_tokens",
    "parse_day",
    "to_cents",
    "true_week_start",
]
