"""Find duplicate hash keys in a corpus where the vast majority of keys are unique."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from faretide.llm.arrays import (
    Batches,
    binary_array,
    rebatch_by_size,
    byte_view,
    run_start_mask,
    mix64,
    stable_argsort,
)
from faretide.llm.documents import map_batches, shuffle_partitions
from faretide.scratch import materialize

_TEXT_BYTES = 1 << 20
_SHUFFLE_BATCH_SIZE = 1 << 20
_BUCKET_ENTRIES = 1 << 18


def find_repeated_entries(
    docs: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Mapping[str, np.ndarray]],
    fields: Sequence[str],
    expected_entries: float,
) -> DataFrame:
    """Return entries with duplicate keys, plus each key's count (`holders`) and `first_doc`.

    `extract_entries` maps a batch of documents to entries: a 64-bit hash `key`, `doc_id` and the
    32-bit `fields`. Entries are shuffled as packed binary records, and only candidate duplicates
    are unpacked into rows. A key that repeats within a task is sent to its bucket once; its other
    entries are known duplicates and are salted across buckets to avoid skew from hot keys.
    Candidates are detected by key prefix, then confirmed by counting on the full key.
    """
    columns = [("key", "<i8"), ("doc_id", "<i8"), *[(name, "<i4") for name in fields]]
    record_dtype = np.dtype([*columns, ("repeats", "?")])
    n_buckets = max(
        4 * shuffle_partitions(docs), math.ceil(expected_entries / _BUCKET_ENTRIES)
    )

    def extract_and_pack(batches: Batches) -> Batches:
        buffer = []
        for batch in rebatch_by_size(batches, _TEXT_BYTES):
            buffer.append(extract_entries(batch))
            if sum(len(entries["key"]) for entries in buffer) >= _SHUFFLE_BATCH_SIZE:
                yield _pack_by_bucket(buffer, record_dtype, n_buckets)
                buffer = []
        if buffer:
            yield _pack_by_bucket(buffer, record_dtype, n_buckets)

    def find_candidates(bucket: pa.Table) -> pa.Table:
        entries = byte_view(bucket["entries"].combine_chunks())[0].view(record_dtype)
        matches = entries[
            entries["repeats"] | _find_duplicate_prefixes(entries["key"])[0]
        ]
        return pa.table(
            {name: np.ascontiguousarray(matches[name]) for name, _ in columns}
        )

    schema = ", ".join(["key long", "doc_id long", *[f"{name} int" for name in fields]])
    packed = map_batches(docs, extract_and_pack, "bucket long, entries binary")
    candidates = materialize(
        packed.groupBy("bucket").applyInArrow(find_candidates, schema)
    )
    key_stats = candidates.groupBy("key").agg(
        count("*").alias("holders"), F.min("doc_id").alias("first_doc")
    )
    return candidates.join(materialize(key_stats.filter(col("holders") > 1)), "key")


def _key_prefixes(keys: np.ndarray) -> np.ndarray:
    """Return the high 40 bits of each key."""
    return keys.view(np.uint64) >> 24


def _find_duplicate_prefixes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of keys sharing a prefix, and the indices of all but the first per prefix."""
    prefixes = _key_prefixes(keys)
    order = stable_argsort(prefixes)
    duplicate_idx = np.flatnonzero(~run_start_mask(prefixes[order]))
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[duplicate_idx]] = is_duplicate[order[duplicate_idx - 1]] = True
    return is_duplicate, order[duplicate_idx]


def _pack_by_bucket(
    chunks: list[Mapping[str, np.ndarray]], dtype: np.dtype, n_buckets: int
) -> pa.RecordBatch:
    entries = np.empty(sum(len(chunk["key"]) for chunk in chunks), dtype)
    for name in chunks[0]:
        entries[name] = np.concatenate([chunk[name] for chunk in chunks])
    entries["repeats"], duplicate_idx = _find_duplicate_prefixes(entries["key"])

    # Bucket by prefix rather than full key: the first entry represents all keys with its prefix.
    buckets = _key_prefixes(entries["key"])
    buckets[duplicate_idx] += mix64(entries["doc_id"][duplicate_idx].astype(np.uint64))
    buckets = (buckets % np.uint64(n_buckets)).astype(np.int64)
    order = stable_argsort(buckets)
    starts = np.flatnonzero(run_start_mask(buckets[order]))
    offsets = np.append(starts, len(order)) * dtype.itemsize
    return pa.record_batch(
        {
            "bucket": buckets[order[starts]],
            "entries": binary_array(entries.take(order), offsets),
        }
    )
