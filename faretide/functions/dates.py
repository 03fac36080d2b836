"""Calendar and booking lead-time expressions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, lit, when

WEEKDAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

# Inclusive upper bound in days and report label for each lead-time band.
LEAD_BANDS = (
    (7, "00–07"),
    (14, "08–14"),
    (21, "15–21"),
    (28, "22–28"),
    (42, "29–42"),
    (60, "43–60"),
)
LAST_LEAD_BAND = "61+"


def is_weekend(date_col: Column | str) -> Column:
    return F.weekday(date_col) >= 5


def weekday_name(weekday: Column) -> Column:
    """Return the English name for a weekday index (Monday = 0), regardless of locale."""
    return get(lit(list(WEEKDAY_NAMES)), weekday)


def lead_band(lead_days: Column) -> Column:
    """Return the lead-time band. Negative values fall in the first band and nulls in the last."""
    candidates = [
        when(lead_days <= upper_bound, label) for upper_bound, label in LEAD_BANDS
    ]
    return coalesce(*candidates, lit(LAST_LEAD_BAND))


def null_safe_isin(date_col: Column, dates: Iterable[date | None]) -> Column:
    """Like `isin`, but a `None` in `dates` matches null."""
    date_set = set(dates)
    is_match = date_col.isin(sorted(date_set - {None}))
    return (
        is_match | date_col.isNull()
        if None in date_set
        else is_match & date_col.isNotNull()
    )
