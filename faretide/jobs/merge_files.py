"""Merge daily snapshot files into a single table of raw fares."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from faretide.operators.landed_files import (
    FILE_PATTERN,
    merge_landed_files,
    rejected_files,
)
from faretide.schemas import LANDED_FILES, SchemaError
from faretide.scratch import scope
from faretide.sources.csv_records import many_small_files
from faretide.sources.files import export_csv
from faretide.sources.snapshots import MergedFiles, merge_snapshot_files
from faretide.sources.tables import TABLE_PREFIX, read_typed

log = logging.getLogger(__name__)

RAW_EXPORT = "fares_raw.csv"
REJECTED_EXPORT = "rejected_files.csv"


def read_validated_files(
    spark: SparkSession,
    source: str,
    output: str,
    pattern: str = FILE_PATTERN,
    strict: bool = False,
) -> DataFrame:
    """Read raw fares from a directory of CSV files or a landed-files table (`.parquet`, `table:`).

    Files missing any of the five required columns are listed in a report under `output`. With
    `strict`, they also raise a `SchemaError`.
    """
    if source.startswith(TABLE_PREFIX) or source.rstrip("/").endswith(".parquet"):
        landed = read_typed(spark, source, LANDED_FILES)
        merged = MergedFiles(
            merge_landed_files(landed, pattern), rejected_files(landed, pattern)
        )
    else:
        merged = merge_snapshot_files(spark, source, pattern)

    report_path = f"{output}/{REJECTED_EXPORT}"
    if n_rejected := export_csv(merged.rejected, report_path).count():
        message = (
            f"{n_rejected} files lack needed columns; they are listed in {report_path}"
        )
        if strict:
            raise SchemaError(message)
        log.warning(message)
    return merged.fares


@scope()
def merge_files(
    spark: SparkSession,
    source: str,
    output: str,
    pattern: str = FILE_PATTERN,
    strict: bool = False,
) -> DataFrame:
    """Merge all daily files into one CSV export that records each row's source file.

    Returns the export, read back with string columns.
    """
    with many_small_files(spark):
        fares = read_validated_files(spark, source, output, pattern, strict)
        return export_csv(fares, f"{output}/{RAW_EXPORT}")
