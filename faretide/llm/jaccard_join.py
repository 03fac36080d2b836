"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with the same shingle set are represented by the smallest of their ids.
2. Each representative's parity sketch (see `parity_sketches`) is split into blocks, and the `d + 1`
   rarest in the corpus are kept. Similar sets must share one of those, while common boilerplate
   blocks are skipped.
3. Sets that share a block are grouped under their smallest id, the `leader`. All blocks with the
   same band and leader form one bucket, so a pair is not compared again for each block it shares.
4. Buckets are split into tiles of bounded size. Within each tile pair, a Hamming distance filter
   prunes most candidate pairs, and the rest are verified on their shingles.

Shingles are compared by 64-bit hashes. Nothing else is approximate, and nothing is capped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from faretide.llm.arrays import Batches, binary_array, rebatch_by_size, byte_view
from faretide.llm.components import connected_components
from faretide.llm.documents import (
    join_by_id,
    map_batches,
    deduplicate_by_id,
    select_texts,
)
from faretide.llm.parity_sketches import Bands, ShingleSets, build_shingle_sets
from faretide.llm.repeated_keys import find_repeated_entries
from faretide.scratch import materialize, stores_result

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TILE_ROWS = 256

_TILE_SHINGLES = 1 << 20
_TEXT_BYTES = 2 << 20
_BLOCKING_KEY = ["band", "leader"]


@stores_result
def similar_groups(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `set_id`.

    Documents match if the Jaccard similarity of their sets of `width`-word shingles is at least
    `threshold`. `component_id` is the smallest id in the connected component, and `set_id` the
    smallest with an identical set. Pairs that are already connected are not compared, so the cost
    of a large near-duplicate cluster is roughly linear in its size.

    A text with fewer than `width` words has one shingle. A null or blank text has none and never
    matches. Rows are deduplicated by id, keeping the lexicographically greatest text. Rows with a
    null id never match, and get a null `component_id` and `set_id`.
    """
    join = _SimilarityJoin(docs, width, threshold, tile_rows)
    components = connected_components(join.connect(join.overlapping_tiles()))
    remaining_pairs = materialize(join.tile_pairs(components))
    if not remaining_pairs.isEmpty():
        components = connected_components(
            components.union(join.connect(remaining_pairs))
        )
    return join.membership.join(
        components.toDF("set_id", "root"), "set_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("root", "set_id").alias("component_id"),
        "set_id",
    )


@stores_result
def similar_pairs(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return `set_id`, `other_set_id` and `similarity` for each matching pair of distinct sets.

    `other_set_id` is the larger id. See `similar_groups` for the mapping from documents to sets and
    for the handling of edge cases.
    """
    join = _SimilarityJoin(docs, width, threshold, tile_rows)
    return join.compare(join.all_tile_pairs()).distinct()


@stores_result
def link_counts(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each `doc_id` with `n_links`, the number of other similar or identical documents.

    Exact duplicates are counted per set without generating pairs. Edge cases are handled as in
    `similar_groups`.
    """
    join = _SimilarityJoin(docs, width, threshold, tile_rows)
    doc_counts = materialize(
        join.membership.groupBy("set_id").agg(count("*").alias("copies"))
    )
    pairs = materialize(
        join.compare(join.all_tile_pairs()).drop("similarity").distinct()
    )
    symmetric_pairs = pairs.union(pairs.select("other_set_id", "set_id"))
    neighbours = symmetric_pairs.join(
        doc_counts.toDF("other_set_id", "copies"), "other_set_id"
    )
    n_links = (F.sum("copies") - 1).alias("n_links")
    totals = (
        doc_counts.union(neighbours.select("set_id", "copies"))
        .groupBy("set_id")
        .agg(n_links)
    )
    with_totals = join.membership.join(materialize(totals), "set_id", "left")
    return with_totals.select("doc_id", zeroifnull("n_links").alias("n_links"))


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, with all columns."""
    docs = deduplicate_by_id(docs)
    groups = similar_groups(docs, width, threshold)
    dup_ids = groups.filter(col("doc_id") != col("component_id")).select("doc_id")
    return join_by_id(docs, dup_ids, "anti")


class _SimilarityJoin:
    """Holds the join's materialized intermediate tables, and tiles and compares the candidates."""

    def __init__(self, docs: DataFrame, width: int, threshold: float, tile_rows: int):
        if width < 1:
            raise ValueError("a shingle needs at least one word")
        self._bands = Bands(threshold)
        docs = deduplicate_by_id(select_texts(docs))
        self.membership = _group_identical_sets(docs, width)
        members = _assign_blocking_keys(docs, self.membership, width, self._bands)
        candidate_docs = join_by_id(docs, members.select("doc_id").distinct(), "semi")
        self._sets = materialize(_shingle_documents(candidate_docs, width))

        rows_per_tile = np.clip(_TILE_SHINGLES // self._bands.tops, 2, tile_rows)
        self._tile_rows = lit(rows_per_tile.tolist())[col("band")]
        bucket_sizes = members.groupBy(*_BLOCKING_KEY).agg(count("*").alias("size"))
        self._members = materialize(
            members.join(materialize(bucket_sizes), _BLOCKING_KEY)
        )

    def overlapping_tiles(self) -> DataFrame:
        """Use one tile per bucket, or hash-partition an oversized bucket twice with different salts.

        The two partitionings overlap enough to connect a dense cluster of any size.
        """
        n_tiles = self._tiles(col("size"))
        salts = sequence(lit(0), (n_tiles > 1).cast("int"))
        tile = (
            pmod(xxhash64("doc_id", "leader", "deal"), n_tiles) + col("deal") * n_tiles
        )
        salted = self._members.withColumn("deal", explode(salts))
        return _build_tile_pairs(
            salted.withColumn("component_id", col("doc_id")), tile, tile
        )

    def tile_pairs(self, components: DataFrame) -> DataFrame:
        """Return the tile pairs left to compare in buckets that were too large for one tile.

        Members of the largest component get their own tiles, which are not paired with each other.
        """
        members = materialize(
            self._members.filter(col("size") > self._tile_rows)
            .join(components, "doc_id", "left")
            .withColumn("component_id", coalesce("component_id", "doc_id"))
        )
        component_sizes = members.groupBy(*_BLOCKING_KEY, "component_id").count()
        largest = component_sizes.groupBy(*_BLOCKING_KEY).agg(
            F.max(struct("count", "component_id")).alias("largest")
        )
        return self._pair_tiles(
            members.join(materialize(largest), _BLOCKING_KEY),
            is_settled=col("component_id") == col("largest.component_id"),
            n_settled=col("largest.count"),
        )

    def all_tile_pairs(self) -> DataFrame:
        singletons = self._members.withColumn("component_id", col("doc_id"))
        return self._pair_tiles(singletons, is_settled=lit(False), n_settled=lit(0))

    def connect(self, tile_pairs: DataFrame) -> DataFrame:
        """Return edges between matching components. Each tile pair emits fewer edges than rows."""
        bands = self._bands

        def merge_components(rows: pa.Table) -> pa.Table:
            labels = rows["component_id"].to_numpy()
            new_labels = labels.copy()
            for row, other, _ in _verify_candidate_pairs(rows, bands, new_labels):
                lower, higher = sorted([new_labels[row], new_labels[other]])
                new_labels[new_labels == higher] = lower
            return pa.table({"before": labels, "after": new_labels}).filter(
                labels != new_labels
            )

        return self._in_each(tile_pairs, merge_components, "before long, after long")

    def compare(self, tile_pairs: DataFrame) -> DataFrame:
        """Return all matching pairs of sets within each tile pair."""
        bands = self._bands

        def find_matches(rows: pa.Table) -> pa.Table:
            ids = rows["doc_id"].to_numpy()
            matches = np.array(list(_verify_candidate_pairs(rows, bands, ids))).reshape(
                -1, 3
            )
            lower, higher = np.sort(ids[matches[:, :2].astype(int)]).T
            return pa.table(
                {"set_id": lower, "other_set_id": higher, "similarity": matches[:, 2]}
            )

        return self._in_each(
            tile_pairs,
            find_matches,
            "set_id long, other_set_id long, similarity double",
        )

    def _in_each(self, tile_pairs: DataFrame, func, schema: str) -> DataFrame:
        with_shingles = tile_pairs.join(self._sets, "doc_id")
        return with_shingles.groupBy(*_BLOCKING_KEY, "low", "high").applyInArrow(
            func, schema
        )

    def _tiles(self, n_rows: Column) -> Column:
        return ceil(n_rows / self._tile_rows)

    def _pair_tiles(
        self, members: DataFrame, is_settled: Column, n_settled: Column
    ) -> DataFrame:
        n_pending_tiles = self._tiles(col("size") - n_settled)
        n_settled_tiles = self._tiles(n_settled)
        id_hash = xxhash64("doc_id")
        tile = when(
            is_settled, n_pending_tiles + pmod(id_hash, n_settled_tiles)
        ).otherwise(pmod(id_hash, n_pending_tiles))
        other_tiles = sequence(
            lit(0), n_pending_tiles + when(is_settled, 0).otherwise(n_settled_tiles) - 1
        )
        paired = members.filter(n_pending_tiles > 0).withColumn(
            "partner", explode(other_tiles)
        )
        return _build_tile_pairs(paired, tile, col("partner"))


def _build_tile_pairs(
    members: DataFrame, tile: Column, other_tile: Column
) -> DataFrame:
    """Key each row by its bucket and tile pair (`low`, `high`). A tile may pair with itself."""
    return members.select(
        *_BLOCKING_KEY,
        "doc_id",
        "component_id",
        tile.alias("tile"),
        least(tile, other_tile).alias("low"),
        greatest(tile, other_tile).alias("high"),
    )


def _verify_candidate_pairs(
    tile_pair: pa.Table, bands: Bands, labels: np.ndarray
) -> Iterator[tuple[int, int, float]]:
    """Yield the row indices and similarity of each matching pair whose `labels` differ.

    The caller may merge labels in place during iteration.
    """
    data, offsets = byte_view(tile_pair["shingles"].combine_chunks())
    sets = ShingleSets(data.view(np.uint64), offsets // 8)
    sizes = sets.sizes
    tiles = tile_pair["tile"].to_numpy()
    sketches = bands.sketches(sets, tile_pair["band"][0].as_py())
    is_self_pair = tile_pair["low"][0].equals(tile_pair["high"][0])
    for row in range(1, len(sizes)):
        is_candidate = (labels[:row] != labels[row]) & (
            is_self_pair | (tiles[:row] != tiles[row])
        )
        candidates = np.flatnonzero(is_candidate)
        distances = np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(
            axis=1, dtype=np.int64
        )
        max_distances = bands.max_difference(sizes[row], sizes)
        for other in candidates[distances <= max_distances[candidates]].tolist():
            if labels[other] != labels[row]:
                n_shared = sets.overlap(row, other)
                total_size = sizes[row] + sizes[other]
                if total_size - 2 * n_shared <= max_distances[other]:
                    yield row, other, n_shared / (total_size - n_shared)


def _shingle_documents(docs: DataFrame, width: int) -> DataFrame:
    def shingle_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, _TEXT_BYTES):
            sets = build_shingle_sets(batch["text"], width)
            shingles = binary_array(sets.hashes, 8 * sets.offsets)
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingles})

    return map_batches(docs, shingle_batches, "doc_id long, shingles binary")


@stores_result
def _group_identical_sets(docs: DataFrame, width: int) -> DataFrame:
    """Group documents by identical shingle set, returning `doc_id`, `n_shingles` and `set_id`."""

    def compute_digests(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, _TEXT_BYTES):
            sets = build_shingle_sets(batch["text"], width)
            digests = [
                xxhash.xxh3_128_digest(sets.members(row)) for row in range(len(batch))
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_shingles": sets.sizes, "digest": digests}
            )

    doc_digests = materialize(
        map_batches(
            docs, compute_digests, "doc_id long, n_shingles long, digest binary"
        )
    )
    dup_digests = (
        doc_digests.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), count("doc_id").alias("holders"))
        .filter(col("holders") > 1)
    )
    set_id = when(isnotnull("doc_id"), coalesce("first", "doc_id"))
    joined = doc_digests.join(materialize(dup_digests), "digest", "left")
    return joined.select("doc_id", "n_shingles", set_id.alias("set_id"))


@stores_result
def _assign_blocking_keys(
    docs: DataFrame, membership: DataFrame, width: int, bands: Bands
) -> DataFrame:
    """Return `band`, `leader` and `doc_id`, such that any two similar sets share a blocking key."""

    def compute_block_keys(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        keys = bands.block_keys(build_shingle_sets(batch["text"], width))
        return {"doc_id": batch["doc_id"].to_numpy()[keys.pop("row")], **keys}

    dup_ids = membership.filter(col("doc_id") != col("set_id")).select("doc_id")
    unique_docs = join_by_id(docs.filter(isnotnull("doc_id")), dup_ids, "anti")
    n_shingles = membership.agg(F.sum("n_shingles")).first()[0] or 0
    shared_keys = find_repeated_entries(
        unique_docs, compute_block_keys, ["band", "spare"], n_shingles / 2
    )

    frequency_window = Window.partitionBy("doc_id", "band").orderBy(
        desc("holders"), "key"
    )
    ranked = shared_keys.withColumn("place", row_number().over(frequency_window))
    probes = materialize(
        ranked.filter(col("place") > col("spare")).select("key", "band", "doc_id")
    )
    leaders = probes.groupBy("key").agg(
        F.min("doc_id").alias("leader"), count("*").alias("size")
    )
    with_leaders = probes.join(materialize(leaders.filter(col("size") > 1)), "key")
    return with_leaders.select(*_BLOCKING_KEY, "doc_id").distinct()
