"""Text cleaning and strict parsing of the raw extracts.

The extracts hold every value as text. These helpers turn the usual CSV
missing-value spellings into SQL NULL and parse numbers and days strictly, so a
malformed value can be detected (and quarantined) instead of silently becoming
NULL or NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-cell spellings that CSV exports use for a missing value (the pandas
# default list). Matching is exact and case-sensitive.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)

# A plain decimal number: optional minus, digits, optional dot followed by digits.
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"

# Year-month-day with hyphens; month and day may lack their leading zero.
LOOSE_DAY = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# Year-month-day with hyphens and zero padding.
PADDED_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Amounts as people write them: groups of three digits set apart by one (narrow or no-break) space, a decimal comma.
SPACED_NUMBER = "^-?([0-9]+|[0-9]{1,3}([ \u00a0\u202f][0-9]{3})+)(,[0-9]{1,2})?\\z"
# Days written day first with slashes, or as eight digits.
SLASHED_DAY = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
COMPACT_DAY = r"^([0-9]{4})([0-9]{2})([0-9]{2})\z"

MONEY_TYPE = "decimal(18,2)"


_TOKEN_SQL = ", ".join("'" + t.replace("\\", "\\\\").replace("'", "\\'") + "'" for t in MISSING_TOKENS)


def null_tokens(c: Column | str) -> Column:
    """The value, or NULL when it is one of ``MISSING_TOKENS``.

    For a column name the expression is built from one SQL string (one call to
    the JVM instead of one per token); Catalyst plans the same set lookup.
    """
    if isinstance(c, str):
        name = "`" + c.replace("`", "``") + "`"
        return F.expr(f"CASE WHEN {name} NOT IN ({_TOKEN_SQL}) THEN {name} END")
    return F.when(~c.isin(*MISSING_TOKENS), c)


def is_plain_number(c: Column) -> Column:
    """True when ``c`` is a plain decimal number; NULL when ``c`` is NULL."""
    return c.rlike(PLAIN_NUMBER)


def parse_day(c: Column, padded: bool = False) -> Column:
    """Parse ``yyyy-M-d`` (or strict ``yyyy-MM-dd``) text to a date; NULL when it names no real day.

    The pattern fixes the accepted shapes; Spark's built-in text-to-date cast, which
    accepts exactly these shapes and checks the calendar (no 2020-02-30), does the
    parsing. It is several times cheaper per row than a pattern-based formatter.
    """
    return F.when(c.rlike(PADDED_DAY if padded else LOOSE_DAY), c.try_cast("date"))


def to_cents(c: Column) -> Column:
    """Round a plain-number text half-up to cents as ``decimal(18,2)``; NULL if it does not fit."""
    return c.try_cast(MONEY_TYPE)


def plain_number_text(c: Column) -> Column:
    """Text like ``1 500,00`` rewritten as a plain number (``1500.00``); all other text stays."""
    return F.when(c.rlike(SPACED_NUMBER), F.replace(F.translate(c, " \u00a0\u202f", ""), F.lit(","), F.lit("."))).otherwise(c)


def plain_day_text(c: Column) -> Column:
    """``31/05/2020`` and ``20200531`` rewritten as ``2020-05-31``; all other text stays."""
    return F.regexp_replace(F.regexp_replace(c, SLASHED_DAY, "$3-$2-$1"), COMPACT_DAY, "$1-$2-$3")
