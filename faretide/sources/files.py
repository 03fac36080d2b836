"""Read and write CSV and Parquet exports: directories of part files written by the executors."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    lit,
    regexp_replace,
    replace,
    substring_index,
    transform,
    url_decode,
)
from pyspark.sql.types import DataType, StructType

from faretide import schemas
from faretide.functions import csv_text
from faretide.operators.cleaning import cast_to_schema, with_route
from faretide.operators.profiling import infer_column_types
from faretide.operators.series import filter_complete_fares
from faretide.sources.csv_records import Paths, number_lines, read_records, scan_lines

# Write standard CSV, in part files small enough for one task to read back. By default Spark would
# trim values and escape quotes with a backslash.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 500_000,
}


def _decode_uri(uri: Column) -> Column:
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def get_file_name(uri: Column) -> Column:
    """Extract the decoded file name from the percent-encoded URI that Spark reports."""
    return _decode_uri(substring_index(uri, "/", -1))


def uri_to_literal_path(uri: Column) -> Column:
    """Decode a file URI and escape glob characters so that a reader matches only that file."""
    return regexp_replace(_decode_uri(uri), r"[\\*?\[\]{}]", r"\\$0")


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite `path` with CSV. Each part file has a header, and file names follow row order."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with Parquet, and return a scan of it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by this library, preserving values exactly."""
    # Use a null marker that never occurs, so quoted empty strings are not read as null.
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=True, nullValue="\0", mode="FAILFAST"
    )
    return reader.schema(schema).csv(path)


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write `df` with `write_csv` and return a scan of the output to avoid recomputation."""
    write_csv(df, path)
    return read_written_csv(df.sparkSession, path, df.schema)


def read_csv_text(spark: SparkSession, path: Paths) -> DataFrame:
    """Read CSV with a header as string columns. Raise `SchemaError` if the files' columns differ.

    Lines end in LF or CRLF, and empty lines are skipped. Empty or missing values become null. An
    empty or duplicate column name is replaced with `_c<index>`.
    """
    scan_df = scan_lines(spark, path)
    first_line = scan_df.filter(~col("value").isin("", "\r")).first()
    if first_line is None:
        return schemas.create_empty_df(spark, StructType())
    header_marker = max(re.split('[",\r]', first_line.value), key=len)
    headers, records = read_records(number_lines(scan_df), header_marker)

    parsed_headers = headers.select(
        transform(csv_text.fields(col("header")), csv_text.unquote)
    )
    (column_names,), *mismatches = parsed_headers.distinct().take(2)
    if mismatches:
        raise schemas.SchemaError(
            f"the files have different columns: {column_names} and {mismatches[0][0]}"
        )
    columns = [
        csv_text.value(get("fields", i)).alias(
            name if name and name not in column_names[:i] else f"_c{i}"
        )
        for i, name in enumerate(column_names)
    ]
    return records.select(csv_text.fields(col("record")).alias("fields")).select(
        *columns
    )


def read_fares_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV and infer its schema, using the narrowest type that fits all values in each column.

    Integers that overflow bigint become decimals, and those over 38 digits remain strings.
    """
    raw_df = read_csv_text(spark, path)
    types_df = infer_column_types(raw_df, raw_df.columns, by=(), with_storage_type=True)
    ddl_types = dict(types_df.select("column_name", "storage_type").collect())
    column_types = {
        name: DataType.fromDDL(ddl_types.get(name, "string")) for name in raw_df.columns
    }
    return cast_to_schema(raw_df, schemas.build_schema(**column_types))


def read_fact_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a fact table export and cast it to the fact schema, matching columns by name."""
    return cast_to_schema(read_csv_text(spark, path), schemas.FACT)


def load_fact_for_analysis(spark: SparkSession, path: str) -> DataFrame:
    """Read a fact table export, drop incomplete rows, and normalize codes and routes."""
    return with_route(
        filter_complete_fares(read_fact_csv(spark, path)), normalize_codes=True
    )
