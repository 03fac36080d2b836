"""Parse CSV text stored in a column.

`from_csv` maps fields by position to a fixed schema. Each landed file has its own header, with any
number of columns, so records are split into arrays and fields are selected by name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD = rf"(?!\r?\n|\r?\z){_FIELD}(?:,{_FIELD})*+"


def strip_byte_order_mark(text: Column) -> Column:
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def has_unclosed_quote(line: Column) -> Column:
    """Return whether a line ends inside a quoted value. Quotes only open at the start of a field."""
    return line.contains('"') & line.rlike(rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z')


def split_records(content: Column) -> Column:
    """Split file content into non-empty records, preserving line breaks inside quotes."""
    return regexp_extract_all(strip_byte_order_mark(content), lit(_RECORD), 0)


def extract_header(content: Column) -> Column:
    """Return the header record of a file, or an empty string if there is none."""
    return regexp_extract(strip_byte_order_mark(content), _RECORD, 0)


def fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), quote_aware).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"?+(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    unquoted = concat(unescaped, regexp_extract(field, pattern, 2))
    return when(field.startswith('"'), unquoted).otherwise(field)


def value(field: Column) -> Column:
    """Return the unquoted field value, or null if it is empty or missing."""
    return nullif(unquote(field), lit(""))
