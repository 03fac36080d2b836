"""Incrementally update snapshots, raw fares and the fact table as input files land."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnotnull

from faretide import schemas
from faretide.functions.text import date_in_name
from faretide.operators import collection, landed_files
from faretide.operators.cleaning import dedupe_fares, type_fares
from faretide.operators.merging import unseen_fares
from faretide.schemas import create_empty_df
from faretide.sources.partitioned import PartitionedTable, get_fact_table
from faretide.streaming.runner import process_arrivals

log = logging.getLogger(__name__)


def stream_responses(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    files_per_batch: int | None = None,
    days_ahead: int = collection.DAYS_AHEAD,
) -> DataFrame:
    """Update the daily snapshots from incoming fare service responses.

    The target stores the latest response and its fares for each route and date. Failed responses
    are stored too, so that a stale response cannot replace them. Returns all snapshot rows.
    """
    schema = schemas.PRICE_RESPONSES

    def parse(responses: DataFrame) -> DataFrame:
        return collection.with_fares(responses, days_ahead)

    def upsert(batch: DataFrame, _: int) -> None:
        table.merge(
            batch,
            lambda existing, new: collection.get_latest_responses(
                existing.unionByName(new)
            ),
        )

    table = PartitionedTable(
        spark, target, parse(create_empty_df(spark, schema)).schema, "search_date"
    )
    process_arrivals(spark, source, schema, progress, files_per_batch, parse, upsert)
    return collection.explode_fares(table.read())


def stream_landed_files(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    files_per_batch: int | None = None,
    pattern: str = landed_files.FILE_PATTERN,
) -> DataFrame:
    """Upsert daily files as they land; a rewritten file replaces the rows of its previous version.

    The target stores the latest version of each file, partitioned by the date in its name. Rejected
    files are retained with their `missing_columns`. Returns all raw fares.
    """
    schema = schemas.LANDED_FILES

    def split_lines(files: DataFrame) -> DataFrame:
        lines = landed_files.split_files(
            landed_files.filter_matching_files(files, pattern)
        )
        return lines.withColumn("snapshot_date", date_in_name(col("file_name")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _log_rejected_files(batch, "file_name", batch_id)
        table.merge(
            batch,
            lambda existing, new: landed_files.get_latest_files(
                existing.unionByName(new)
            ),
        )

    target_schema = split_lines(create_empty_df(spark, schema)).schema
    table = PartitionedTable(spark, target, target_schema, "snapshot_date")
    process_arrivals(
        spark, source, schema, progress, files_per_batch, split_lines, upsert
    )
    return landed_files.explode_lines(table.read(), keep=["collector_id"])


def ingest_incremental(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Cast and deduplicate newly landed raw fares, and append them to the fact table.

    Each batch is deduplicated against the partitions it affects, so the table itself serves as the
    state and late-arriving rows are backfilled into their own partition. Returns the fact table.
    """
    table = get_fact_table(spark, target)

    def append(fares: DataFrame, _: int) -> None:
        table.insert(
            fares, lambda existing, new: unseen_fares(existing, dedupe_fares(new))
        )

    process_arrivals(
        spark, source, schemas.RAW_FARES, progress, files_per_batch, type_fares, append
    )
    return table.read()


def _log_rejected_files(files: DataFrame, name: str, batch_id: int) -> None:
    example_expr = F.min(concat_ws(" lacks ", name, "missing_columns"))
    n_rejected, example = (
        files.filter(isnotnull("missing_columns")).agg(count("*"), example_expr).first()
    )
    if n_rejected:
        log.warning(
            "batch %d: %d files were rejected; %s", batch_id, n_rejected, example
        )
