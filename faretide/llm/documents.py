"""Helpers for joining, deduplicating and sampling documents with minimal shuffling of text."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    max_by,
    octet_length,
    struct,
    to_json,
    transform,
    xxhash64,
    zeroifnull,
)

from faretide.llm.arrays import Batches
from faretide.scratch import materialize

MAX_BROADCAST_ITEMS = 1_000_000

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

BatchFunction = Callable[[Batches], Batches]


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass the result to `body`.

    Referencing `value` directly in an array lambda would recompute or copy it for every element.
    """
    return transform(array(value), body)[0]


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text`, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def map_batches(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Run `mapInArrow` with memory settings suited to document-sized rows.

    Spark's default 64 MB batch is held in several copies, off-heap and in Python. The batch size
    is lowered for the whole session unless it has been set explicitly.
    """

    def run(batches: Batches) -> Batches:
        # Arrow and NumPy reuse each other's freed memory only if they share an allocator.
        pa.set_memory_pool(pa.system_memory_pool())
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, "4m")
    return df.mapInArrow(run, schema)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the lexicographically greatest text for each `doc_id`.

    Ties are broken by a hash of the whole row, so the result is deterministic across runs and
    retries. Rows with a null id are all kept. Duplicates are detected on the id column alone, and
    only their full rows are aggregated.
    """
    id_counts = docs.select("doc_id").dropna().groupBy("doc_id").count()
    dup_ids = id_counts.filter(col("count") > 1).select("doc_id")
    if not dup_ids.count():
        return docs
    dup_ids = _broadcast_if_small(dup_ids)
    row = struct("*")
    max_row = max_by(row, struct(text_or_empty(), xxhash64(to_json(row))))
    deduped = (
        docs.join(dup_ids, "doc_id", "semi").groupBy("doc_id").agg(max_row.alias("row"))
    )
    return docs.join(dup_ids, "doc_id", "anti").union(
        materialize(deduped.select("row.*"))
    )


def join_by_id(
    docs: DataFrame, lookup: DataFrame, how: str, items: str | None = None
) -> DataFrame:
    """Join documents to a narrow lookup table on `doc_id`.

    The lookup table is materialized and sized by its row count, or by the total number of elements
    in the array column `items` if given. Up to `MAX_BROADCAST_ITEMS`, it is broadcast to avoid
    shuffling text. Larger tables use a shuffle join.
    """
    return docs.join(_broadcast_if_small(lookup, items), "doc_id", how)


def _broadcast_if_small(df: DataFrame, items: str | None = None) -> DataFrame:
    df = materialize(df)
    (size,) = df.agg(zeroifnull(F.sum(F.size(items))) if items else count("*")).first()
    return broadcast(df) if size <= MAX_BROADCAST_ITEMS else df


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one `label` per `doc_id`, dropping values other than 0 and 1 and ids with both."""
    return (
        labels.select("doc_id", col("label").try_cast("int").alias("label"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(col("label") == col("highest"))
        .select("doc_id", "label")
    )


def sample_by_hash(df: DataFrame, hash_col: Column, max_rows: int) -> DataFrame:
    """Return the `max_rows` rows with the lowest `hash_col`, a 64-bit hash.

    A plain sort and limit would send `max_rows` rows from every partition to a single task. To
    avoid that, rows are first filtered by a hash cutoff that leaves about twice `max_rows` in total.
    """
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    cutoff = min(int(fraction * 2**64), 2**64 - 1) - 2**63
    return df.filter(hash_col <= cutoff).orderBy(hash_col).limit(max_rows)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for up to `max_rows` documents, sampled by id hash."""
    matched_labels = clean_labels(labels).join(docs.select("doc_id"), "doc_id", "semi")
    sampled_labels = sample_by_hash(
        matched_labels, xxhash64(lit(seed), "doc_id"), max_rows
    )
    return join_by_id(deduplicate_by_id(select_texts(docs)), sampled_labels, "inner")
