"""Sync the fact table with directories of daily CSV files that may be rewritten.

Spark's file stream source reads each path only once, so this job maintains two state tables under
`progress`: the size and modification time of each file when last processed, and each file's current
and former fares. A file is marked as processed only after its fares are written, so an interrupted
run can safely be retried.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, zeroifnull
from pyspark.sql.types import BooleanType

from faretide.functions.dates import null_safe_isin
from faretide.functions.text import date_in_name
from faretide.operators.cleaning import dedupe_fares, type_fares
from faretide.operators.joins import join_null_safe
from faretide.operators.landed_files import FILE_PATTERN
from faretide.operators.merging import diff_fares, unseen_fares
from faretide.operators.skew import bounded_tasks
from faretide.schemas import DATE, FACT, FARE_KEY, LONG, TEXT, TIMESTAMP, build_schema
from faretide.scratch import materialize, scope, stores_result
from faretide.sources.csv_records import many_small_files
from faretide.sources.partitioned import PartitionedTable, get_fact_table
from faretide.sources.snapshots import SnapshotFolder

log = logging.getLogger(__name__)

FILES_PER_BATCH = 10_000

# Approximate size of one row in a daily file. Affects only the task count, not the result.
_LINE_BYTES = 35

_VERSION = ("file", "size", "modified")
_READ_FILES = build_schema(
    file=TEXT, size=LONG, modified=TIMESTAMP, missing_columns=TEXT, snapshot_date=DATE
)
_HOLDINGS = build_schema(FACT, file=TEXT, is_current=BooleanType())


@scope()
def ingest_snapshot_folder(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    files_per_batch: int = FILES_PER_BATCH,
    pattern: str = FILE_PATTERN,
) -> DataFrame:
    """Ingest new and rewritten files under `source` into the fact table.

    A rewritten file replaces its previous version even if the new one is rejected or empty. The
    previous version's fares are deleted unless another file still contains them. Fares from files
    that were moved away, or from other sources, are retained. Returns the fact table.
    """
    tables = _IngestTables(SnapshotFolder(spark, source, pattern), target, progress)
    tables.load(files_per_batch)
    return tables.fact.read()


@stores_result
def apply_file_reruns(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    files_per_batch: int = FILES_PER_BATCH,
    pattern: str = FILE_PATTERN,
) -> DataFrame:
    """Ingest new and rewritten daily files, and report the changes to the fact table.

    Returns every fare present before or after the load, with its `change`: added, withdrawn or kept.
    """
    tables = _IngestTables(SnapshotFolder(spark, source, pattern), target, progress)
    days = tables.fact.partitions_of(tables.unread)
    before = materialize(tables.fact.read(days))
    tables.load(files_per_batch)

    changes = materialize(diff_fares(before, tables.fact.read(days)))
    log.info(
        "on the %d days concerned: %s",
        len(days),
        dict(changes.groupBy("change").count().collect()),
    )
    unchanged = tables.fact.read().filter(~null_safe_isin(col("snapshot_date"), days))
    return changes.unionByName(
        unchanged.withColumn("change", lit("kept")).select(*changes.columns)
    )


def rejected_files(spark: SparkSession, progress: str) -> DataFrame:
    """Return `file` and `missing_columns` for each file whose latest version was rejected."""
    return (
        _get_processed_files_table(spark, progress)
        .read()
        .select("file", "missing_columns")
        .dropna()
    )


def _get_processed_files_table(spark: SparkSession, progress: str) -> PartitionedTable:
    return PartitionedTable(spark, f"{progress}/files", _READ_FILES, "snapshot_date")


class _IngestTables:
    """The fact table and the two state tables, all partitioned by the date in the file name."""

    def __init__(self, folder: SnapshotFolder, target: str, progress: str):
        self.folder, spark = folder, folder.spark
        self.fact = get_fact_table(spark, target)
        self.files = _get_processed_files_table(spark, progress)
        self.holdings = PartitionedTable(
            spark, f"{progress}/fares", _HOLDINGS, "snapshot_date"
        )
        for table in (self.holdings, self.fact, self.files):
            table.recover()

        snapshot_date = date_in_name(col("source_name")).alias("snapshot_date")
        processed = self.files.read().select(*_VERSION, lit(True).alias("is_read"))
        with many_small_files(spark):
            source_files = folder.files().select(*_VERSION, snapshot_date)
            self.listed = materialize(
                join_null_safe(source_files, processed, _VERSION, "left")
            )
        self.unread = self.listed.filter(isnull("is_read")).drop("is_read")

    @scope()
    def load(self, files_per_batch: int) -> None:
        """Load pending files, updating each table once because updates rewrite whole partitions."""
        pending_files = self.unread
        if pending_files.isEmpty():
            return
        merged = self.folder.merge(self.listed, isnull("is_read"), files_per_batch)
        rejected = materialize(merged.rejected)
        pending_uris = materialize(pending_files.select("file"))
        is_initial_load = not self.holdings.partitions()

        def merge_file_fares(existing: DataFrame, _: DataFrame) -> DataFrame:
            old = existing.join(pending_uris, "file", "semi").withColumn(
                "is_current", lit(False)
            )
            new = type_fares(merged.fares).withColumn("is_current", lit(True))
            grouped = old.unionByName(new).groupBy(*FACT.names, "file")
            updates = grouped.agg(bool_or("is_current").alias("is_current"))
            return updates.unionByName(existing.join(pending_uris, "file", "anti"))

        def merge_fact_rows(existing: DataFrame, file_fares: DataFrame) -> DataFrame:
            # Only fares in a current or previous version of a pending file can change.
            affected = file_fares
            if not is_initial_load:
                affected = materialize(
                    file_fares.join(pending_uris, "file", "semi").select(*FARE_KEY)
                )
                file_fares = join_null_safe(file_fares, affected, FARE_KEY, "semi")
            current = dedupe_fares(file_fares.filter("is_current").select(*FACT.names))
            return unseen_fares(stored=affected, batch=existing).unionByName(current)

        def upsert_file_versions(
            existing: DataFrame, processed: DataFrame
        ) -> DataFrame:
            return existing.join(pending_uris, "file", "anti").unionByName(processed)

        is_affected = null_safe_isin(
            col("snapshot_date"), self.holdings.partitions_of(pending_files)
        )
        (n_bytes,) = (
            self.listed.filter(is_affected).agg(zeroifnull(F.sum("size"))).first()
        )
        with bounded_tasks(self.folder.spark, n_bytes // _LINE_BYTES):
            updated_file_fares = self.holdings.merge(pending_files, merge_file_fares)
        self.fact.merge(updated_file_fares, merge_fact_rows)
        self.files.merge(
            pending_files.join(rejected, "file", "left"), upsert_file_versions
        )
        if n_rejected := rejected.count():
            log.warning(
                "%d files were rejected; they are listed in %s",
                n_rejected,
                self.files.path,
            )
