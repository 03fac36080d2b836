"""Strict parsing of raw text.

Spark's casts are too permissive for fares: `12d` and `NaN` become numbers, and `2025` becomes a
date. Every value is therefore validated against a regex before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    nanvl,
    nullif,
    regexp_extract,
    substring,
    upper,
    when,
)

# Code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))

ISO_DATE = r"\d{4}-\d{2}-\d{2}"

# A failed cast costs an exception per row, so the regex validates everything except leap days.
_VALID_DATE = (
    r"(?!0000)\d{4}-(?!02-3|0[469]-31|11-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
)
_INTEGER = r"[+-]?\d++"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def _trim(text: Column) -> Column:
    return btrim(text, lit(WHITESPACE))


def strip(text: Column) -> Column:
    """Strip surrounding Unicode whitespace; `trim` alone leaves tabs and non-breaking spaces."""
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(_trim(text))


def empty_to_null(text: Column) -> Column:
    return when(text != "", text)


def normalize_code(text: Column) -> Column:
    """Strip and uppercase a city, route or currency code for comparison."""
    return upper(strip(text))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    non_nan = nanvl(number, lit(None))
    return nullif(nullif(non_nan, lit(float("inf"))), lit(float("-inf")))


def _extract_or_null(text: Column, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def _trim_if_matches(text: Column, pattern: str) -> Column:
    padding = r"\p{IsWhite_Space}*+"
    exact_regex = rf"\A{pattern}\z"
    padded_regex = rf"\A{padding}{pattern}{padding}\z"
    return when(text.rlike(exact_regex), text).when(
        text.rlike(padded_regex), _trim(text)
    )


def is_integer(text: Column) -> Column:
    """Return whether the text is ASCII digits with an optional sign."""
    return _trim_if_matches(text, _INTEGER).isNotNull()


def parse_price(text: Column) -> Column:
    """Parse `text` as a finite decimal number, returning null if it is invalid."""
    return finite_or_null(_trim_if_matches(text, _DECIMAL).cast("double"))


def parse_date(text: Column) -> Column:
    """Parse `text` strictly as a `YYYY-MM-DD` date, returning null if it is invalid."""
    return _trim_if_matches(text, _VALID_DATE).try_cast("date")


def date_in_name(name: Column) -> Column:
    """Return the first `YYYY-MM-DD` date in a file name, or null if it is missing or invalid."""
    return _extract_or_null(name, f"(?={ISO_DATE})({_VALID_DATE})?").try_cast("date")


def extract_local_date(timestamp: Column) -> Column:
    """Extract the date from a `YYYY-MM-DD` string, ignoring any trailing time and time zone."""
    return _extract_or_null(timestamp, rf"(?s)\A({_VALID_DATE})(?:\z|[T ].)").try_cast(
        "date"
    )


def is_invalid_date(text: Column) -> Column:
    """Return whether `text` is an unparseable date. Null and blank count as missing, not invalid."""
    return text.isNotNull() & (strip(text) != "") & parse_date(text).isNull()


def matches_glob(name: Column, pattern: str) -> Column:
    """Return whether the full name matches a case-sensitive glob with `*` and `?` wildcards."""
    glob_to_like = str.maketrans(
        {"*": "%", "?": "_", "%": r"\%", "_": r"\_", "\\": "\\\\"}
    )
    return name.like(pattern.translate(glob_to_like))
