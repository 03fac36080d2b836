"""Read and write directories of daily five-column CSV snapshots."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    pmod,
    regexp_extract,
    unix_micros,
    when,
    xxhash64,
)

from faretide import filesystem, schemas
from faretide.functions.dates import null_safe_isin
from faretide.functions.text import ISO_DATE, matches_glob
from faretide.operators import landed_files
from faretide.operators.cleaning import union_snapshots
from faretide.operators.landed_files import FILE_PATTERN, daily_file_name
from faretide.scratch import materialize
from faretide.sources.csv_records import (
    Paths,
    list_input_files,
    many_small_files,
    number_lines,
    read_records,
    scan_lines,
    source_file_uri,
)
from faretide.sources.files import (
    CSV_OPTIONS,
    get_file_name,
    uri_to_literal_path,
    read_written_csv,
    write_csv,
)

# Files up to this size are read as a single value. Larger files are split by line across tasks.
WHOLE_FILE_BYTES = 2**20

_STORED_SNAPSHOT = schemas.build_schema(schemas.SNAPSHOT, snapshot_date=schemas.DATE)


def write_daily_snapshots(
    fares: DataFrame, path: str, empty_days: Iterable[date] = ()
) -> None:
    """Write a folder `snapshot_date=<day>` for each search day, replacing only those days.

    `empty_days` were collected without result. They get a header alone, so that fares of an
    earlier run do not linger.
    """
    snapshots = fares.select(
        *schemas.SNAPSHOT.names, col("search_date").alias("snapshot_date")
    )
    writer = snapshots.hint("rebalance", "snapshot_date").write.partitionBy(
        "snapshot_date"
    )
    writer.mode("overwrite").options(
        **CSV_OPTIONS, partitionOverwriteMode="dynamic"
    ).csv(path)
    empty_df = schemas.create_empty_df(fares.sparkSession, schemas.SNAPSHOT)
    for day in empty_days:
        write_csv(empty_df, f"{path}/snapshot_date={day}")


def read_daily_snapshots(
    spark: SparkSession, path: str, days: Iterable[date] | None = None
) -> DataFrame:
    """Read `write_daily_snapshots` output as typed rows, deriving `source_name` from the date."""
    if filesystem.exists(spark, path):
        snapshots = read_written_csv(spark, path, _STORED_SNAPSHOT)
    else:
        snapshots = schemas.create_empty_df(spark, _STORED_SNAPSHOT)
    day = col("snapshot_date")
    if days is not None:
        snapshots = snapshots.filter(null_safe_isin(day, days))
    return snapshots.select(
        *schemas.SNAPSHOT.names, daily_file_name(day).alias("source_name")
    )


@dataclass(frozen=True)
class MergedFiles:
    """Raw fares, plus the `file` and `missing_columns` of each rejected file."""

    fares: DataFrame
    rejected: DataFrame


def merge_snapshot_files(
    spark: SparkSession, path: Paths, glob: str = FILE_PATTERN, with_file: bool = False
) -> MergedFiles:
    """Recursively read the snapshot files in `path` as strings and union them by column name.

    Spark's CSV reader binds columns by position, so a different column order would silently swap
    values. Each file's fields are resolved against its own header instead. Part files from
    `write_daily_snapshots` use the daily file name of their partition as their source name.
    `with_file` adds each fare's source file URI.
    """
    scan = scan_lines(spark, path)
    matched = scan.filter(matches_glob(_get_source_name(source_file_uri()), glob))
    return _build_merged_files(
        number_lines(matched), _filter_by_glob(list_input_files(scan), glob), with_file
    )


def merge_listed_files(files: DataFrame, files_per_batch: int) -> MergedFiles:
    """Merge each `file` in `files` like `merge_snapshot_files`, adding source file URIs.

    `files` must not be empty. Paths are collected one batch at a time. Each file is opened once to
    materialize its lines, and the lines of all batches are then parsed together.
    """
    spark, file = files.sparkSession, col("file")
    n_batches = math.ceil(files.count() / files_per_batch)
    line_batches = []
    for batch_id in range(n_batches):
        batch_files = files.filter(pmod(xxhash64(file), lit(n_batches)) == batch_id)
        if paths := [
            path for (path,) in batch_files.select(uri_to_literal_path(file)).collect()
        ]:
            with many_small_files(spark):
                line_batches.append(materialize(number_lines(scan_lines(spark, paths))))
    return _build_merged_files(
        union_snapshots(line_batches), files.select(file), with_file=True
    )


def _build_merged_files(
    lines: DataFrame, input_files: DataFrame, with_file: bool
) -> MergedFiles:
    headers, records = read_records(lines, "depart_date", describe=_with_layout)
    fares = landed_files.with_parsed_fields(
        records.filter(isnull("missing_columns")), "record"
    )

    files = input_files.join(headers.drop("source_name"), "file", "left")
    all_columns = ",".join(schemas.SNAPSHOT.names)
    missing = when(isnull("header"), all_columns).otherwise(col("missing_columns"))
    return MergedFiles(
        fares=fares.select(*schemas.RAW_FARES.names, *(["file"] if with_file else [])),
        rejected=files.select("file", missing.alias("missing_columns")).dropna(),
    )


class SnapshotFolder:
    """A directory tree of snapshot files. All operations reuse a single file listing."""

    def __init__(self, spark: SparkSession, path: str, glob: str = FILE_PATTERN):
        self.spark, self.glob = spark, glob
        with many_small_files(spark):
            self._scan = spark.read.format("binaryFile").load(
                path, recursiveFileLookup=True
            )
        self._contents = self._scan.select(
            source_file_uri().alias("file"),
            col("_metadata.file_size").alias("size"),
            col("_metadata.file_modification_time").alias("modified"),
            col("content").cast("string"),
        )

    def files(self) -> DataFrame:
        """Return `file`, `source_name`, `size` and `modified` for each file without opening it.

        Spark reports no size or modification time for zero-byte files, so both are null for them.
        """
        metadata = self._contents.drop("content")
        return _filter_by_glob(
            list_input_files(self._scan).join(metadata, "file", "left"), self.glob
        )

    def merge(
        self, files: DataFrame, predicate: Column, files_per_batch: int
    ) -> MergedFiles:
        """Merge the `files()` entries matching `predicate`, like `merge_snapshot_files`.

        Each fare includes its source file URI. Small files newer than all excluded ones are selected
        by modification time in a single scan, without collecting paths or shuffling. Large,
        compressed and backdated files are read by path in batches. No other file is opened.
        """
        modified = unix_micros("modified")
        can_read_whole = (col("size") <= WHOLE_FILE_BYTES) & col("file").endswith(
            ".csv"
        )
        (max_excluded_mtime,) = (
            files.filter(can_read_whole & ~predicate).agg(F.max(modified)).first()
        )
        if max_excluded_mtime is not None:
            can_read_whole &= modified > max_excluded_mtime

        contents = _filter_by_glob(
            self._contents.filter(can_read_whole), self.glob
        ).drop("size", "modified")
        exploded = landed_files.split_files(contents).withColumn(
            "line", explode_outer("lines")
        )
        with many_small_files(self.spark):
            lines = materialize(exploded.drop("lines"))
        fares = landed_files.with_parsed_fields(lines.filter(isnotnull("line")), "line")
        fares = fares.select(*schemas.RAW_FARES.names, "file")
        all_columns = lit(",".join(schemas.SNAPSHOT.names))
        empty_files = files.filter(predicate & isnull("size")).select(
            "file", all_columns
        )
        rejected = lines.select("file", "missing_columns").dropna().union(empty_files)

        remaining_files = files.filter(predicate & isnotnull("size") & ~can_read_whole)
        if remaining_files.isEmpty():
            return MergedFiles(fares, rejected)
        batched = merge_listed_files(remaining_files, files_per_batch)
        return MergedFiles(
            fares.unionByName(batched.fares), rejected.unionByName(batched.rejected)
        )


def _with_layout(headers: DataFrame) -> DataFrame:
    with_source_name = headers.withColumn("source_name", _get_source_name(col("file")))
    return landed_files.with_header_layout(with_source_name, col("header"))


def _filter_by_glob(files: DataFrame, glob: str) -> DataFrame:
    with_source_name = files.withColumn("source_name", _get_source_name(col("file")))
    return with_source_name.filter(matches_glob(col("source_name"), glob))


def _get_source_name(uri: Column) -> Column:
    day = regexp_extract(uri, rf"/snapshot_date=({ISO_DATE})/part-[^/]*\z", 1)
    return when(day != "", daily_file_name(day)).otherwise(get_file_name(uri))
