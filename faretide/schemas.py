"""Schemas and keys of the tables that the library reads and writes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(*column) for column in columns.items()]
    )


SNAPSHOT = build_schema(
    origin=TEXT, destination=TEXT, search_date=DATE, depart_date=DATE, price=DOUBLE
)
SNAPSHOT_TEXT = build_schema(**dict.fromkeys(SNAPSHOT.names, TEXT))
RAW_FARES = build_schema(SNAPSHOT_TEXT, source_name=TEXT)
FACT = build_schema(
    SNAPSHOT, source_name=TEXT, snapshot_date=DATE, route=TEXT, lead_time_days=INT
)
LANDED_FILES = build_schema(
    file_id=LONG, collector_id=LONG, file_name=TEXT, landed_at=TIMESTAMP, content=TEXT
)
PRICE_RESPONSES = build_schema(
    response_id=LONG,
    origin=TEXT,
    destination=TEXT,
    search_date=DATE,
    fetched_at=TIMESTAMP,
    body=TEXT,
)
FARE_CHECKS = build_schema(
    route=TEXT, check_date=TEXT, departure_date=TEXT, price=DOUBLE
)
ADVICE_REQUESTS = build_schema(
    request_id=LONG, route=TEXT, depart_date=DATE, asked_on=DATE
)
MODEL_INPUT = build_schema(
    route_id=TEXT, depart_date=DATE, snapshot_date=DATE, price=DOUBLE
)

# The price is part of the key, because an itinerary can have several fares on one day.
FARE_KEY = (
    "origin",
    "destination",
    "search_date",
    "depart_date",
    "snapshot_date",
    "price",
)
ITINERARY_KEY = ("route", "depart_date")
MODEL_ITINERARY_KEY = ("route_id", "depart_date")


class SchemaError(ValueError):
    """Raised when an input does not match the schema that a job requires."""


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks from a CSV header."""
    return col("`" + name.replace("`", "``") + "`")


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> DataFrame:
    """Return `df`, or raise `SchemaError` listing all missing columns."""
    actual_columns = df.columns
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise SchemaError(
            f"missing columns {missing_columns}; the input has {actual_columns}"
        )
    return df


def require_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Return `df`, or raise `SchemaError` if a `schema` column is missing or has the wrong type."""
    actual_types = dict(require_columns(df, schema.names).dtypes)
    mismatches = {
        f.name: actual_types[f.name]
        for f in schema
        if actual_types[f.name] != f.dataType.simpleString()
    }
    if mismatches:
        raise SchemaError(f"columns {mismatches} do not fit {schema.simpleString()}")
    return df


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)
