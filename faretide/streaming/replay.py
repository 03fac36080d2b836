"""Replay an existing table through a streaming job to backfill its target."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame

from faretide.scratch import scratch_path
from faretide.sources.csv_records import list_input_files

# Parquet row groups are not splittable, so a batch of a few large files would leave cores idle.
MAX_FILE_ROWS = 250_000


class ReplaySource(NamedTuple):
    source: str
    files_per_batch: int


def create_replay_source(df: DataFrame, n_batches: int = 3) -> ReplaySource:
    """Write `df` unchanged to a new landing directory, to be read in about `n_batches` batches."""
    spark = df.sparkSession
    source = scratch_path(spark, "landing")
    target_file_count = max(n_batches, spark.sparkContext.defaultParallelism)
    rows_per_file = min(MAX_FILE_ROWS, math.ceil(df.count() / target_file_count))
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(source)
    n_files = list_input_files(spark.read.schema(df.schema).parquet(source)).count()
    return ReplaySource(source, math.ceil(n_files / n_batches))
