"""Exact substring deduplication using suffix arrays.

A *window* is a substring of exactly the minimum match length. A single corpus-wide suffix array
would have to be built on one node, so windows are first sharded with equal windows co-located:

1. Skip windows whose anchor (see `anchors`) is unique in the corpus, as they cannot be duplicates.
2. Group the rest by the first document containing their anchor. This keeps a copied passage intact
   and in the same group as its original. Identical passages are sorted only once.
3. Split oversized groups by the anchors themselves, then by progressively longer anchors.
4. Sort each shard's suffixes (see `induced_sorting`). Adjacent suffixes whose longest common prefix
   (LCP) covers a full window start with the same window; all but the earliest are duplicates.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from faretide.llm.anchors import find_anchor_runs
from faretide.llm.arrays import (
    Batches,
    binary_array,
    rebatch_by_size,
    byte_view,
    run_start_mask,
    lengths_to_offsets,
    ranges,
)
from faretide.llm.documents import (
    join_by_id,
    let,
    map_batches,
    deduplicate_by_id,
    shuffle_partitions,
    total_text_bytes,
    select_texts,
)
from faretide.llm.induced_sorting import sort_suffixes
from faretide.llm.repeated_keys import find_repeated_entries
from faretide.llm.spilling import PriorityQueue, SpillableArray, Workspace
from faretide.scratch import materialize, scratch_path, stores_result

MIN_BYTES = 100
MAX_GROUP_BYTES = 4 << 20
MEMORY_BYTES = 128 << 20

_SHARD_BYTES = 1 << 18
_BLOCK_ROWS = 1 << 15
_PASSAGE_WINDOWS = 4096
# Byte values are offset to reserve symbols for the end-of-shard sentinel and passage separator.
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_ALPHABET = _FIRST_BYTE + 256


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, **limits: int
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the removed `spans` and the `kept` bytes for each document.

    Spans may split a multi-byte character; use `deduplicate` to get valid text. Rows with the same
    id are collapsed to the one with the greatest text. Rows with a null id are kept intact and
    excluded from matching. See `repeated_spans` for the matching rules and supported `limits`.
    """
    docs = deduplicate_by_id(select_texts(docs))
    columns = {"data": col("text").cast("binary"), "spans": coalesce("spans", array())}
    joined = join_by_id(
        docs, repeated_spans(docs, min_bytes, **limits), "left", items="spans"
    )
    return joined.withColumns(columns).select(
        "doc_id",
        length("data").cast("long").alias("n_bytes"),
        "spans",
        let(col("data"), lambda data: _remove_spans(data, col("spans"))).alias("kept"),
    )


def deduplicate(
    docs: DataFrame, min_bytes: int = MIN_BYTES, **limits: int
) -> DataFrame:
    """Remove duplicate spans from `text`, preserving all other columns.

    Characters only partially covered by a span are kept. Fully duplicated documents are dropped,
    and documents without duplicates are unchanged. Ids are handled as in `remove_repeats`.
    """
    docs = deduplicate_by_id(docs)
    rows = docs.select("doc_id", struct("*").alias("row"))
    joined = join_by_id(
        rows, repeated_spans(docs, min_bytes, **limits), "left", items="spans"
    )

    def remove_aligned_spans(data: Column) -> Column:
        return _remove_spans(
            data, transform("spans", lambda span: _align_to_char_boundaries(data, span))
        )

    text = col("row.text")
    first_span = get("spans", 0)
    deduped_text = let(text.cast("binary"), remove_aligned_spans).cast("string")
    row = col("row").withField(
        "text", when(isnull("spans"), text).otherwise(deduped_text)
    )
    fully_removed = (first_span["start"] == 0) & (
        first_span["stop"] == octet_length(text)
    )
    return (
        joined.filter(~coalesce(fully_removed, lit(False)))
        .select(row.alias("row"))
        .select("row.*")
    )


@stores_result
def repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_group_bytes: int = MAX_GROUP_BYTES,
    memory_bytes: int = MEMORY_BYTES,
) -> DataFrame:
    """Return `doc_id` and sorted `spans` (`start`, `stop`) for documents with duplicate content.

    A span is a maximal run of UTF-8 bytes covered by substrings of `min_bytes` bytes that also
    occur earlier, either in a document with a smaller id or earlier in the same one. Substrings may
    overlap but never cross documents. Ids must be unique; rows with a null id are ignored.

    The limits do not affect the result. `max_group_bytes` bounds the data one task must sort
    together, and sorts that exceed `memory_bytes` spill to the shared scratch directory.
    """
    if min_bytes < 1:
        raise ValueError("a repeat needs at least one byte")
    docs = select_texts(docs).filter(isnotnull("doc_id"))
    anchor = max(1, 2 * min_bytes // 5)
    passages, duplicate_spans = _deduplicate_passages(
        _find_candidate_passages(docs, min_bytes, anchor)
    )
    passage_dfs, span_dfs = [], [duplicate_spans]
    for anchor in (anchor, (anchor + min_bytes) // 2, min_bytes):
        group_sizes = passages.groupBy("group").agg(F.sum("size").alias("size"))
        oversized = materialize(
            group_sizes.filter(col("size") > max_group_bytes).select("group")
        )
        if oversized.isEmpty():
            break
        passage_dfs.append(passages.join(oversized, "group", "anti"))
        passages, duplicate_spans = _deduplicate_passages(
            _split_by_anchor(
                passages.join(oversized, "group", "semi"), min_bytes, anchor
            )
        )
        span_dfs.append(duplicate_spans)
        passages = _drop_singleton_groups(passages)

    all_passages = functools.reduce(DataFrame.unionByName, [*passage_dfs, passages])
    span_dfs.append(_find_duplicate_spans(all_passages, min_bytes, memory_bytes))
    merged = _merge_intervals(functools.reduce(DataFrame.unionByName, span_dfs))
    spans = sort_array(collect_list(struct("start", "stop")))
    return merged.groupBy("doc_id").agg(spans.alias("spans"))


@stores_result
def _find_candidate_passages(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """Return the passages (`group`, `doc_id`, `start`, `size`, `text`) that may hold duplicates.

    Each window with a repeated anchor belongs to exactly one passage.
    """

    def extract_anchors(block: pa.RecordBatch) -> dict[str, np.ndarray]:
        runs = find_anchor_runs(block["text"], window, anchor)
        return {"doc_id": block["doc_id"].to_numpy()[runs.pop("row")], **runs}

    expected_anchors = 2 * total_text_bytes(docs) / (window - anchor + 2)
    repeated_runs = find_repeated_entries(
        docs, extract_anchors, ["start", "stop"], expected_anchors
    )
    intervals = _merge_intervals(
        repeated_runs.withColumnRenamed("first_doc", "group"), "group"
    )
    starts = sequence("start", col("stop") - 1, lit(_PASSAGE_WINDOWS))
    size = least(col("stop") - col("start"), lit(_PASSAGE_WINDOWS)) + window - 1
    locations = (
        intervals.withColumn("start", explode(starts))
        .groupBy("doc_id")
        .agg(collect_list(struct("group", "start", size.alias("size"))).alias("places"))
    )

    def with_passage_text(data: Column) -> Column:
        return transform(
            "places",
            lambda p: p.withField("text", substring(data, p["start"] + 1, p["size"])),
        )

    joined = docs.join(materialize(locations), "doc_id")
    return joined.select(
        "doc_id", inline(let(col("text").cast("binary"), with_passage_text))
    )


def _deduplicate_passages(passages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the earliest occurrence of each distinct passage and the spans of its duplicates."""
    earliest = F.min(struct("doc_id", "start")).alias("earliest")
    distinct = passages.groupBy("group", "size", "text").agg(earliest)
    distinct = materialize(distinct.select("group", "earliest.*", "size", "text"))
    duplicates = passages.join(distinct, ["doc_id", "start"], "anti")
    return distinct, duplicates.select(
        "doc_id", "start", (col("start") + col("size")).alias("stop")
    )


def _split_by_anchor(passages: DataFrame, window: int, anchor: int) -> DataFrame:
    """Split passages into runs that share an anchor, using the anchor as the new group key."""

    def split_passages(batches: Batches) -> Batches:
        for block in rebatch_by_size(batches, 1 << 15):
            runs = find_anchor_runs(block["text"], window, anchor)
            row_idx = runs["row"]
            size = runs["stop"] - runs["start"] + window - 1
            data, offsets = byte_view(block["text"])
            run_bytes = data[ranges(offsets[row_idx] + runs["start"], size)]
            yield pa.record_batch(
                {
                    "group": runs["key"],
                    "doc_id": block["doc_id"].take(row_idx),
                    "start": (
                        block["start"].to_numpy()[row_idx] + runs["start"]
                    ).astype(np.int32),
                    "size": size.astype(np.int32),
                    "text": binary_array(run_bytes, lengths_to_offsets(size)),
                }
            )

    schema = "group long, doc_id long, start int, size int, text binary"
    return materialize(map_batches(passages, split_passages, schema))


def _drop_singleton_groups(passages: DataFrame) -> DataFrame:
    """Drop groups with a single anchor run, since they cannot contain further duplicates."""
    multi_run_groups = passages.groupBy("group").count().filter(col("count") > 1)
    return materialize(passages.join(materialize(multi_run_groups), "group", "semi"))


def _find_duplicate_spans(
    passages: DataFrame, window: int, memory_bytes: int
) -> DataFrame:
    """Return `doc_id`, `start` and `stop` of the byte ranges covered by duplicate windows."""
    spill_dir = scratch_path(passages.sparkSession, "spill")

    def find_partition_duplicates(batches: Batches) -> Batches:
        for _, parts in itertools.groupby(
            _assign_shard_ids(batches), lambda part: part[0]
        ):
            with Workspace(spill_dir, memory_bytes, _BLOCK_ROWS) as workspace:
                yield from _Shard((batch for _, batch in parts), workspace).repeats(
                    window
                )

    return (
        passages.repartition(shuffle_partitions(passages), "group")
        .sortWithinPartitions("group", "doc_id", "start")
        .mapInArrow(find_partition_duplicates, "doc_id long, start int, stop int")
    )


def _assign_shard_ids(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (shard id, batch), splitting before each block's last group to keep groups intact."""
    shard_id = 0
    for block in rebatch_by_size(batches, _SHARD_BYTES):
        if split_idx := int(
            np.flatnonzero(run_start_mask(block["group"].to_numpy()))[-1]
        ):
            yield shard_id, block.slice(0, split_idx)
            shard_id += 1
        yield shard_id, block.slice(split_idx)


class _Shard:
    """Concatenated passages, ordered so that each window's earliest occurrence comes first."""

    def __init__(self, passages: Iterable[pa.RecordBatch], workspace: Workspace):
        locations = []

        def iter_symbols() -> Iterator[np.ndarray]:
            for batch in passages:
                locations.append(
                    np.array([batch[name] for name in ("doc_id", "start", "size")])
                )
                data, offsets = byte_view(batch["text"])
                yield np.insert(
                    data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR
                )
            yield np.array([_END], np.uint16)

        self._space = workspace
        self._text = SpillableArray(workspace, iter_symbols())
        self._doc_ids, self._starts, sizes = np.concatenate(locations, axis=1)
        self._offsets = lengths_to_offsets(sizes + 1)

    def repeats(self, window: int) -> Batches:
        position_queue = PriorityQueue(self._space)
        for positions in self._later_occurrences(window):
            position_queue.push(positions[:, None])
        for rows in position_queue.drain():
            passage_idx = self._offsets.searchsorted(rows[:, 0], "right") - 1
            # Windows that cross a passage boundary only match each other, so are safe to drop.
            in_bounds = rows[:, 0] + window < self._offsets[passage_idx + 1]
            position = rows[in_bounds, 0]
            passage_idx = passage_idx[in_bounds]
            run_starts = np.flatnonzero(
                run_start_mask(position - np.arange(len(position)))
            )
            passage_idx = passage_idx[run_starts]
            run_lengths = np.diff(run_starts, append=len(position))
            start = (
                position[run_starts]
                - self._offsets[passage_idx]
                + self._starts[passage_idx]
            )
            yield pa.record_batch(
                {
                    "doc_id": self._doc_ids[passage_idx],
                    "start": start.astype(np.int32),
                    "stop": (start + run_lengths - 1 + window).astype(np.int32),
                }
            )

    def _later_occurrences(self, window: int) -> Iterator[np.ndarray]:
        """Yield all but the minimum position in each run of suffixes with the same first window."""
        carry = np.zeros(0, np.int64)
        for position, _, lcp in sort_suffixes(
            self._text, _ALPHABET, window, self._space
        ):
            # A run may continue from the previous block, so carry over its minimum position.
            position = np.append(carry, position)
            run_starts = np.flatnonzero(np.append(np.zeros_like(carry), lcp) < window)
            run_mins = np.minimum.reduceat(position, run_starts)
            yield position[
                position
                != np.repeat(run_mins, np.diff(run_starts, append=len(position)))
            ]
            carry = run_mins[-1:]


def _merge_intervals(intervals: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent intervals (`start`, `stop`) per document and `keys`."""
    window_spec = Window.partitionBy("doc_id", *keys).orderBy("start")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        intervals.repartition("doc_id")
        .withColumn("after_gap", col("start") > prev_max_stop)
        .withColumn("island", count_if("after_gap").over(running_window))
        .groupBy("doc_id", *keys, "island")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("island")
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside `spans`. Relies on Spark string casts not validating UTF-8."""
    starts = array_prepend(spans["stop"], 0)
    stops = array_append(spans["start"], length(data))
    segments = zip_with(
        starts, stops, lambda a, b: substring(data, a + 1, b - a).cast("string")
    )
    return array_join(segments, "").cast("binary")


def _align_to_char_boundaries(data: Column, span: Column) -> Column:
    """Shrink a span so that both ends fall on UTF-8 character boundaries."""

    def align(position: Column, step: int) -> Column:
        def is_char_boundary(pos: Column) -> Column:
            return ~substring(data, pos + 1, 1).between(lit(b"\x80"), lit(b"\xbf"))

        candidates = [position + step * distance for distance in range(4)]
        return coalesce(
            *[when(is_char_boundary(pos), pos) for pos in candidates], position
        )

    start = align(span["start"], 1)
    return struct(
        start.alias("start"), greatest(start, align(span["stop"], -1)).alias("stop")
    )
