"""Split records into contiguous shards balanced by byte size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    greatest,
    least,
    lit,
    octet_length,
    struct,
)

from faretide.llm.documents import text_or_empty
from faretide.llm.prefix_sums import with_prefix_sums
from faretide.scratch import materialize, scope

ID_BYTES = 8


def record_size():
    """Return a document's size in bytes: its UTF-8 text plus its id."""
    return octet_length(text_or_empty()).cast("long") + ID_BYTES


def assign_shards(
    records: DataFrame,
    shards: int,
    order: Sequence[str] = ("doc_id",),
    size_col: str = "size",
) -> DataFrame:
    """Add `shard` (0 to `shards` - 1) and `slot` (zero-based row number within the shard).

    Records are sorted by `order`, and their cumulative byte range is split evenly. Each record is
    assigned to the shard containing its midpoint, so shards are contiguous and deviate from the
    target size by at most the size of the largest record. As a result, a shard may be empty.

    Null and negative sizes are treated as 0. Nulls sort first, and ties get consecutive slots.
    Existing `shard` and `slot` columns are replaced.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    keyed = records.drop("shard", "slot").select(
        struct(*order).alias("key"),
        greatest(col(size_col).cast("long"), lit(0)).alias("bytes"),
        struct("*").alias("record"),
    )
    with_offsets = materialize(
        with_prefix_sums(
            keyed, ["key", "bytes"], {"start": col("bytes"), "number": lit(1)}
        )
    )
    total_bytes = with_offsets.agg(F.sum("bytes")).first()[0] or 1
    doubled_midpoint = (2 * col("start") + col("bytes")).cast("decimal(20,0)")
    shard_id = call_function("div", doubled_midpoint * shards, lit(2 * total_bytes))
    sharded = with_offsets.withColumn(
        "shard", least(shard_id, lit(shards - 1)).cast("int")
    )
    shard_starts = sharded.groupBy("shard").agg(F.min("number").alias("first"))
    return sharded.join(broadcast(shard_starts), "shard").select(
        "record.*", "shard", (col("number") - col("first")).alias("slot")
    )


@scope()
def write_shards(docs: DataFrame, path: str, shards: int) -> None:
    """Write documents in id order, with their `slot`, to new Parquet partitions `path/shard=N`.

    A large shard is written by multiple tasks and spans several files.
    """
    records = docs.drop("shard", "slot").select(
        "doc_id", record_size().alias("size"), struct("*").alias("document")
    )
    sharded = assign_shards(records, shards).select("document.*", "shard", "slot")
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
