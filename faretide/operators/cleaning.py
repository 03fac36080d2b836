"""Clean raw fares into the typed, deduplicated fact table and the classifier input."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    assert_true,
    col,
    concat,
    datediff,
    isnan,
    lit,
    nanvl,
    struct,
    to_json,
)
from pyspark.sql.types import DataType, StructType

from faretide import schemas
from faretide.functions import text
from faretide.operators.joins import first_per_group
from faretide.schemas import DATE, DOUBLE, FARE_KEY, TEXT, require_columns

DATE_COLUMNS = ("search_date", "depart_date", "snapshot_date")

# Maps column names in fare exports to the names the classifier expects.
MODEL_ALIASES = {
    "route": "route_id",
    "check_date": "snapshot_date",
    "departure_date": "depart_date",
}

_TEXT_PARSERS = {
    TEXT: text.empty_to_null,
    DATE: text.parse_date,
    DOUBLE: text.parse_price,
}


def _cast_column(df: DataFrame, name: str, target_type: DataType) -> Column:
    value = schemas.column(name)
    if df.schema[name].dataType == TEXT:
        parser = _TEXT_PARSERS.get(target_type)
        return parser(value) if parser else text.strip(value).try_cast(target_type)
    cast_value = value.try_cast(target_type)
    return nanvl(cast_value, lit(None)) if target_type == DOUBLE else cast_value


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of `schema`. Invalid values, NaN and empty strings become null."""
    require_columns(df, schema.names)
    return df.select(
        *[_cast_column(df, f.name, f.dataType).alias(f.name) for f in schema]
    )


def has_invalid_date(df: DataFrame) -> Column:
    """Return a predicate matching rows with an unparseable value in a string-typed date column."""
    string_cols = [
        f.name for f in df.schema if f.name in DATE_COLUMNS and f.dataType == TEXT
    ]
    return reduce(
        operator.or_, [text.is_invalid_date(col(c)) for c in string_cols], lit(False)
    )


def coerce_types(df: DataFrame, strict: bool = False) -> DataFrame:
    """Cast the fact columns present in `df` to their schema types. Invalid values become null.

    With `strict`, an unparseable date fails the query instead.
    """
    if strict:
        error_message = concat(lit("unreadable date in "), to_json(struct("*")))
        df = df.filter(assert_true(~has_invalid_date(df), error_message).isNull())
    fact_fields = [field for field in schemas.FACT if field.name in df.columns]
    return df.withColumns(
        {f.name: _cast_column(df, f.name, f.dataType) for f in fact_fields}
    )


def with_snapshot_date(df: DataFrame) -> DataFrame:
    """Add `snapshot_date`, parsed from each row's source file name."""
    return df.withColumn("snapshot_date", text.date_in_name(col("source_name")))


def with_route(df: DataFrame, normalize_codes: bool = False) -> DataFrame:
    """Add the directed route. The code columns are unchanged unless `normalize_codes` is set."""
    codes = {name: text.normalize_code(col(name)) for name in ("origin", "destination")}
    route = {"route": concat(codes["origin"], lit("-"), codes["destination"])}
    return df.withColumns(route | codes if normalize_codes else route)


def with_lead_time(
    df: DataFrame, since: str = "search_date", out: str = "lead_time_days"
) -> DataFrame:
    """Add the number of days from `since` to departure; it is negative for past departures."""
    return df.withColumn(out, datediff("depart_date", since))


def type_fares(raw: DataFrame) -> DataFrame:
    """Cast raw fares and derive the remaining fact columns, keeping every row."""
    typed = coerce_types(require_columns(raw, schemas.RAW_FARES.names))
    return with_lead_time(with_route(with_snapshot_date(typed)))


def dedupe_fares(df: DataFrame) -> DataFrame:
    """Deduplicate on `FARE_KEY`, keeping the first row by `source_name`. Nulls compare equal."""
    if set(df.columns) == {*FARE_KEY, "source_name"}:
        first_file = F.min("source_name").alias("source_name")
        return df.groupBy(*FARE_KEY).agg(first_file).select(*df.columns)
    return first_per_group(df, FARE_KEY, [asc_nulls_last("source_name")])


def build_fact(raw: DataFrame) -> DataFrame:
    """Cast, deduplicate and enrich raw fares. Rows with missing or non-positive prices are kept.

    Route and lead time are derived from the key, so they are added after the shuffle.
    """
    typed = cast_to_schema(
        raw, schemas.build_schema(schemas.SNAPSHOT, source_name=TEXT)
    )
    fares = dedupe_fares(with_snapshot_date(typed))
    return with_lead_time(with_route(fares)).select(*schemas.FACT.names)


def union_snapshots(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of `cols`, using a filter that can be pushed down to Parquet."""
    return df.filter(reduce(operator.and_, [col(name).isNotNull() for name in cols]))


def drop_invalid_prices(df: DataFrame) -> DataFrame:
    """Keep positive prices. NaN is checked separately because Spark orders it above all numbers."""
    return df.filter((col("price") > 0) & ~isnan("price"))


def filter_fares(
    df: DataFrame, route: str, depart_from: date, depart_to: date
) -> DataFrame:
    """Filter fares to one route and an inclusive range of departure dates."""
    return df.filter(
        (col("route") == route) & col("depart_date").between(depart_from, depart_to)
    )


def rename_aliases(df: DataFrame) -> DataFrame:
    """Give export columns the classifier's names, unless such a column exists already."""
    existing_cols = df.columns
    return df.withColumnsRenamed(
        {old: new for old, new in MODEL_ALIASES.items() if new not in existing_cols}
    )


def prepare_model_input(fares: DataFrame, strict: bool = False) -> DataFrame:
    """Return the classifier input: fares with a route, both dates and a positive price.

    Accepts either the standard or the aliased column names. Routes are not normalized.
    """
    required_cols = schemas.MODEL_INPUT.names
    typed = coerce_types(
        require_columns(rename_aliases(fares), required_cols).select(*required_cols),
        strict,
    )
    return drop_invalid_prices(drop_incomplete(typed, required_cols))


def get_rejected_model_input(fares: DataFrame) -> DataFrame:
    """The rows that `prepare_model_input` sets aside for an unreadable date, still as text."""
    renamed = require_columns(rename_aliases(fares), schemas.MODEL_INPUT.names)
    return renamed.filter(has_invalid_date(renamed))
