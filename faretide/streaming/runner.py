"""Run a micro-batch job over new files in a landing directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from faretide.operators.cleaning import cast_to_schema
from faretide.schemas import create_empty_df
from faretide.scratch import materialize, scope
from faretide.sources.csv_records import source_file_uri
from faretide.sources.files import uri_to_literal_path, read_csv_text

BatchHandler = Callable[[DataFrame, int], None]

MAX_CSV_FILES_PER_BATCH = 10_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def process_arrivals(
    spark: SparkSession,
    source: str,
    schema: StructType,
    checkpoint: str,
    files_per_batch: int | None,
    transform: Callable[[DataFrame], DataFrame],
    handler: BatchHandler,
) -> None:
    """Pass each new micro-batch and its ID to `handler` until all available files are processed.

    `source` is read as CSV if its name ends in `.csv`, and as Parquet otherwise. For CSV, only the
    paths are streamed, so the files are read exactly as in a batch job. `checkpoint` is Spark's
    checkpoint location. The output of `transform` is materialized before it is passed to `handler`,
    and is cleaned up afterwards along with the batch's other intermediate tables.
    """
    is_csv = source.rstrip("/").endswith(".csv")

    def read_batch(batch: DataFrame) -> DataFrame:
        if not is_csv:
            return batch
        paths = [path for (path,) in batch.collect()]
        return (
            cast_to_schema(read_csv_text(spark, paths), schema)
            if paths
            else create_empty_df(spark, schema)
        )

    @scope()
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        handler(materialize(transform(read_batch(batch)), read_by=spark), batch_id)

    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if is_csv:
        max_files = min(
            files_per_batch or MAX_CSV_FILES_PER_BATCH, MAX_CSV_FILES_PER_BATCH
        )
        listing = (
            reader.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .load(source, maxFilesPerTrigger=max_files)
        )
        stream = listing.select(uri_to_literal_path(source_file_uri()).alias("path"))
    else:
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        stream = reader.options(**options).schema(schema).parquet(source)
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    writer.foreachBatch(process_batch).trigger(
        availableNow=True
    ).start().awaitTermination()
