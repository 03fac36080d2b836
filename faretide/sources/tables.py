"""Read and write catalog and JDBC tables, and load datasets by location."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, NumericType, StructType

from faretide import filesystem, schemas
from faretide.operators.cleaning import cast_to_schema
from faretide.sources.files import read_csv_text

TABLE_PREFIX = "table:"
DEFAULT_JDBC_PARTITIONS = 8


def replace_table(
    df: DataFrame,
    name: str,
    url: str | None = None,
    options: Mapping[str, str] | None = None,
) -> None:
    """Drop and reload a table in the catalog, or in the database at the JDBC `url`.

    `options` are passed to Spark's writer, e.g. database credentials or an external table's `path`.
    """
    writer = df.write.mode("overwrite").options(**(options or {}))
    if url:
        writer.jdbc(url, name)
    else:
        writer.format("parquet").saveAsTable(name)


def register_parquet_table(spark: SparkSession, name: str, path: str) -> None:
    """Create or replace an external table over an existing Parquet directory without copying it."""
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": name})
    # Qualify the path, as the catalog resolves relative paths against the warehouse directory.
    spark.catalog.createTable(name, filesystem.qualify_path(spark, path), "parquet")


def read_table(
    spark: SparkSession,
    name: str,
    url: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table by name from the catalog, or from the database at the JDBC `url`.

    JDBC reads are range-partitioned across `numPartitions` connections. Unless `options` sets
    `partitionColumn`, the first date column is used, falling back to the first numeric column.
    """
    if not url:
        return spark.table(name)
    options = {"numPartitions": str(DEFAULT_JDBC_PARTITIONS), **(options or {})}
    if "partitionColumn" not in options:
        options |= _get_jdbc_partition_options(spark, name, url, options)
    return spark.read.options(**options).jdbc(url, name)


def _get_jdbc_partition_options(
    spark: SparkSession, name: str, url: str, options: Mapping[str, str]
) -> dict[str, str]:
    """Return options for a partitioned JDBC read, pushing the bounds query down to the database."""
    schema = spark.read.options(**options).jdbc(url, name).schema
    dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
    for dtype in (DateType, NumericType):
        for column in (
            field.name for field in schema if isinstance(field.dataType, dtype)
        ):
            quoted = dialect.quoteIdentifier(column)
            query = f"(SELECT MIN({quoted}) AS low, MAX({quoted}) AS high FROM {name}) extremes"
            low, high = spark.read.options(**options).jdbc(url, query).first()
            if low != high:
                bounds = map(
                    str, (low, high) if dtype is DateType else (int(low), int(high))
                )
                return dict(
                    zip(
                        ("partitionColumn", "lowerBound", "upperBound"),
                        (column, *bounds),
                    )
                )
    return {}


def read_dataset(spark: SparkSession, location: str) -> DataFrame:
    """Read `table:NAME` from the catalog, a `.csv` path as strings, and other paths as Parquet."""
    if location.startswith(TABLE_PREFIX):
        return read_table(spark, location.removeprefix(TABLE_PREFIX))
    if location.rstrip("/").endswith(".csv"):
        return read_csv_text(spark, location)
    return spark.read.parquet(location)


def check_source_not_overwritten(spark: SparkSession, source: str, target: str) -> None:
    """Raise if a job would overwrite its own input, which Spark would delete before reading."""
    if not source.startswith(TABLE_PREFIX) and filesystem.is_subpath(
        spark, source, target
    ):
        raise ValueError(
            f"writing {target} would destroy the input; choose another output"
        )


def read_typed(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read the columns of `schema` from a dataset, casting only if the types differ."""
    df = schemas.require_columns(read_dataset(spark, location), schema.names).select(
        *schema.names
    )
    return (
        df
        if df.schema.simpleString() == schema.simpleString()
        else cast_to_schema(df, schema)
    )


def read_fact(spark: SparkSession, location: str) -> DataFrame:
    return read_typed(spark, location, schemas.FACT)
