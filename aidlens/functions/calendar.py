"""ISO-week calendar expressions.

The dashboard buckets payments by ISO week number and draws week N at the Monday
of week N of a fixed anchor year (2020), ignoring the payment's own year: a payment
of 2021-01-04 (week 1 of 2021) lands on 2019-12-30. ``true_week_start`` is the
calendar-correct alternative.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ANCHOR_YEAR = 2020


def iso_week(day: Column) -> Column:
    """ISO-8601 week number (1..53) of a date."""
    return F.weekofyear(day)


def iso_year(day: Column) -> Column:
    """ISO-8601 week-numbering year of a date."""
    return F.extract(F.lit("YEAROFWEEK"), day)


def _monday_of_week_one(year: int) -> _dt.date:
    jan4 = _dt.date(year, 1, 4)
    return jan4 - _dt.timedelta(days=jan4.weekday())


def anchored_monday(week: Column, anchor_year: int = ANCHOR_YEAR) -> Column:
    """Monday of ISO week ``week`` of ``anchor_year`` (the year of the payment is ignored)."""
    first = F.lit(_monday_of_week_one(anchor_year))
    return F.date_add(first, (week - 1) * 7)


def true_week_start(day: Column) -> Column:
    """Monday of the date's own ISO week."""
    return F.to_date(F.date_trunc("week", day))


def month_start(day: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(day, "month")
