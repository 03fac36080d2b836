"""Parse and audit daily CSV files stored in a landing table, one row per file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    octet_length,
    replace,
    transform,
    when,
    zeroifnull,
)

from faretide.functions import csv_text
from faretide.functions.text import empty_to_null, matches_glob
from faretide.operators.joins import first_per_group
from faretide.schemas import SNAPSHOT

FILE_PATTERN = "flight_prices_*.csv"
FILE_KEY = ("collector_id", "file_name")


def daily_file_name(day: Column) -> Column:
    """Return the snapshot file name for a day."""
    return replace(lit(FILE_PATTERN), lit("*"), day.cast("string"))


def with_header_layout(files: DataFrame, header: Column) -> DataFrame:
    """Add the one-based `positions` of the snapshot columns in a header, and `missing_columns`.

    Duplicate names use the first occurrence. `missing_columns` is null for a complete header.
    """
    positions = array(
        *[array_position("_names", name).cast("int") for name in SNAPSHOT.names]
    )
    missing = array_join(array_except(lit(SNAPSHOT.names), "_names"), ",")
    return (
        files.withColumn("_names", transform(csv_text.fields(header), csv_text.unquote))
        .withColumns(
            {"positions": positions, "missing_columns": empty_to_null(missing)}
        )
        .drop("_names")
    )


def with_parsed_fields(lines: DataFrame, line_col: str) -> DataFrame:
    """Parse each line into untrimmed snapshot columns using its file's header `positions`."""
    field_exprs = {
        name: csv_text.value(get("_fields", col("positions")[i] - 1))
        for i, name in enumerate(SNAPSHOT.names)
    }
    tokenized = lines.withColumn("_fields", csv_text.fields(col(line_col)))
    return tokenized.withColumns(field_exprs).drop("_fields")


def filter_matching_files(files: DataFrame, pattern: str = FILE_PATTERN) -> DataFrame:
    return files.filter(matches_glob(col("file_name"), pattern))


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the most recently landed version for each collector and file name."""
    return first_per_group(files, FILE_KEY, [desc("landed_at"), desc("file_id")])


def _get_latest_matching_files(files: DataFrame, pattern: str) -> DataFrame:
    return get_latest_files(filter_matching_files(files, pattern))


def split_files(files: DataFrame) -> DataFrame:
    """Replace `content` with its header layout and data `lines` (null for a rejected file)."""
    content = col("content")
    data_records = F.slice(csv_text.split_records(content), 2, octet_length(content))
    with_layout = with_header_layout(files, csv_text.extract_header(content))
    lines = when(isnull("missing_columns"), data_records)
    return with_layout.withColumn("lines", lines).drop("content")


def explode_lines(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode `split_files` output to one untrimmed raw fare per line, `keep` columns first."""
    line = explode(coalesce("lines", array())).alias("line")
    lines = files.select(*keep, "file_name", "positions", line)
    source_name = col("file_name").alias("source_name")
    return with_parsed_fields(lines, "line").select(*keep, *SNAPSHOT.names, source_name)


def merge_landed_files(files: DataFrame, pattern: str = FILE_PATTERN) -> DataFrame:
    """Union the raw fares of all current files by column name, skipping rejected files."""
    return explode_lines(split_files(_get_latest_matching_files(files, pattern)))


def rejected_files(files: DataFrame, pattern: str = FILE_PATTERN) -> DataFrame:
    """Return the `file` and `missing_columns` of each current file with an incomplete header."""
    checked = _get_latest_matching_files(
        with_header_layout(files, csv_text.extract_header(col("content"))), pattern
    )
    rejected = checked.filter(isnotnull("missing_columns"))
    return rejected.select(concat_ws("/", *FILE_KEY).alias("file"), "missing_columns")


def audit_landed_files(files: DataFrame, pattern: str = FILE_PATTERN) -> DataFrame:
    """Report each file's status (ignored, superseded, rejected or accepted) and row count.

    Rows are counted before file versions are deduplicated, so no content is shuffled.
    """
    with_counts = split_files(files).withColumn(
        "n_rows", array_size("lines").cast("bigint")
    )
    header_status = (
        when(isnull("missing_columns"), "accepted")
        .otherwise("rejected")
        .alias("verdict")
    )
    current = _get_latest_matching_files(with_counts, pattern).select(
        "file_id", header_status, "missing_columns", "n_rows"
    )
    skip_status = when(matches_glob(col("file_name"), pattern), "superseded").otherwise(
        "ignored"
    )
    return files.join(current, "file_id", "left").select(
        "file_id",
        coalesce("verdict", skip_status).alias("status"),
        "missing_columns",
        zeroifnull("n_rows").alias("n_rows"),
    )
