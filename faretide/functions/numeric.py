"""Numeric expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, lit, shiftright, try_divide


def to_cents(amount: Column | str) -> Column:
    """Round the amount half up to two decimal places.

    Rounds to nine places first, so floating-point error from the summation order of a mean cannot
    change how a half cent is rounded.
    """
    return F.round(F.round(amount, 9), 2)


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    size = F.size(values)
    return (get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))) / 2
