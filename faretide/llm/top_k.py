"""Exact maximum inner product search using norm buckets (LEMP; Teflioudi et al., 2015).

The highest-norm vectors seed each query's threshold, its current k-th best score. Candidates are
sorted by norm and packed into blocks called slabs. A slab is paired with a query block only if its
maximum norm is large enough for at least one query. Within a slab, the threshold determines the
minimum cosine similarity for each bucket. If that exceeds 1, the bucket is skipped. A high cosine
enables coordinate-based pruning; otherwise only norm-based pruning applies. The remaining
candidates are scored exactly, raising the thresholds for the task's later buckets and slabs. Each
task emits only its local top k per query.
"""

from __future__ import annotations

import itertools
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
)
from pyspark.sql.types import IntegralType

from faretide.llm.arrays import Batches, rebatch_by_size, ranges
from faretide.llm.documents import shuffle_partitions
from faretide.scratch import materialize, stores_result

BUCKET_ROWS = 1024
SLAB_VALUES = 1 << 19

_SEED_ROWS = 1024
_QUERY_ROWS = 1024
_NUM_FOCUS_COORDINATES = 8
_COORDINATE_PRUNING_COSINE = 0.7
# Relative tolerance on floating-point bounds, so that rounding never prunes a valid candidate.
_TOLERANCE = 1e-6


class Vectors(NamedTuple):
    """Vectors stored as matrix rows, sorted by descending norm."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, values: np.ndarray) -> Vectors:
        norms = np.linalg.norm(values.astype(float), axis=1)
        return cls(ids, values, norms).rows(np.argsort(-norms, kind="stable"))

    def rows(self, indexer) -> Vectors:
        return Vectors(self.ids[indexer], self.values[indexer], self.norms[indexer])

    def first_copies(self, count: int) -> Vectors:
        """Keep the `count` smallest ids per distinct vector, since larger ids lose any tie."""
        _, group_ids = np.unique(self.values, axis=0, return_inverse=True)
        order = np.lexsort((self.ids, group_ids))
        return self.rows(np.sort(order[ranges(0, np.bincount(group_ids)) < count]))

    def widened(self, width: int) -> Vectors:
        padding = max(0, width - self.values.shape[1])
        return self._replace(values=np.pad(self.values, ((0, 0), (0, padding))))

    def directions(self) -> np.ndarray:
        return self.values / np.where(self.norms > 0, self.norms, 1)[:, None]


@stores_result
def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = False,
    bucket_rows: int = BUCKET_ROWS,
    slab_values: int = SLAB_VALUES,
) -> DataFrame:
    """Return `query_id`, 1-based `rank`, `vec_id` and `score` for each query's top `k` candidates.

    Both inputs need `vec_id` and `vector` columns. Scores are exact longs for integer vectors and
    doubles otherwise. Ties go to the smaller `vec_id`; `exclude_self` excludes the query's own id.

    Rows are ignored if the id or vector is null, a component is null or non-finite, or the squared
    norm overflows. Vectors with fewer dimensions are zero-padded. Rows with the same id are
    deduplicated by keeping the lexicographically greatest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = [
        df.schema["vector"].dataType.elementType for df in (queries, candidates)
    ]
    sql_type = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    dtype = np.int64 if sql_type == "long" else np.float64

    candidates = materialize(_filter_valid_vectors(candidates, sql_type))
    # Materialize so a task merges the per-partition top rows and only the result is collected.
    sorted_by_norm = candidates.orderBy(desc("norm"), "vec_id")
    seed_table = materialize(sorted_by_norm.limit(_SEED_ROWS + k)).toArrow()
    seeds = _from_arrow(
        seed_table["vec_id"].combine_chunks(), seed_table["vector"].combine_chunks()
    )
    # Keep up to k + 1 copies of each vector, because one may be the query itself.
    seeds = seeds.first_copies(k + 1)

    def pack_slabs(batches: Batches) -> Batches:
        for block in rebatch_by_size(batches, slab_values, "vector"):
            slab = _from_arrow(block["vec_id"], block["vector"]).first_copies(k + 1)
            yield _serialize_vectors(slab, np.zeros(0), reach=slab.norms[0])

    def pack_queries(batches: Batches) -> Batches:
        for block in rebatch_by_size(batches, slab_values, "vector"):
            vectors = _from_arrow(block["vec_id"], block["vector"])
            for start in range(0, len(block), _QUERY_ROWS):
                query_block = vectors.rows(slice(start, start + _QUERY_ROWS))
                search = TopKSearch(
                    query_block, np.full(len(query_block.ids), -np.inf), k, exclude_self
                )
                search.scan(seeds, bucket_rows)
                yield _serialize_vectors(
                    query_block, search.thresholds, reach=search.needed_norms().min()
                )

    def search_partition(batches: Batches) -> Batches:
        pairs = (
            pair for batch in batches for pair in zip(batch["block"], batch["slab"])
        )
        for query_block, block_pairs in itertools.groupby(
            pairs, lambda pair: pair[0].as_py()
        ):
            search = TopKSearch(
                *_deserialize_vectors(query_block, dtype), k, exclude_self
            )
            for _, slab in block_pairs:
                if slab["reach"].as_py() >= search.needed_norms().min():
                    search.scan(
                        _deserialize_vectors(slab.as_py(), dtype)[0], bucket_rows
                    )
            yield pa.record_batch(search.results())

    packed_schema = (
        "first long, reach double, ids binary, values binary, thresholds binary"
    )
    slabs = (
        candidates.repartitionByRange(desc("norm"), "vec_id")
        .sortWithinPartitions(desc("norm"), "vec_id")
        .mapInArrow(pack_slabs, packed_schema)
    )
    query_blocks = _filter_valid_vectors(queries, sql_type).mapInArrow(
        pack_queries, packed_schema
    )
    task_grid = _build_task_grid(materialize(query_blocks), materialize(slabs))
    matches = task_grid.mapInArrow(
        search_partition, f"query_id long, vec_id long, score {sql_type}"
    )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class TopKSearch:
    """Tracks the running top-k candidates and score thresholds for a block of queries."""

    def __init__(
        self, queries: Vectors, thresholds: np.ndarray, k: int, exclude_self: bool
    ):
        self.queries = queries
        self.thresholds = thresholds.copy()
        self.k, self.exclude_self = k, exclude_self
        self.verified = 0
        self._best = [
            np.zeros(0, dtype) for dtype in (np.int64, np.int64, queries.values.dtype)
        ]

    def needed_norms(self) -> np.ndarray:
        """Return the minimum candidate norm required to reach each query's threshold."""
        min_norms = np.zeros(len(self.thresholds))
        np.divide(
            self.thresholds,
            self.queries.norms,
            out=min_norms,
            where=self.thresholds > 0,
        )
        return min_norms * (1 - _TOLERANCE)

    def scan(self, slab: Vectors, bucket_rows: int) -> None:
        slab = slab.widened(self.queries.values.shape[1])
        self.queries = self.queries.widened(slab.values.shape[1])
        for start in range(0, len(slab.ids), bucket_rows):
            bucket = slab.rows(slice(start, start + bucket_rows))
            min_norms = self.needed_norms()
            is_reachable = min_norms <= bucket.norms[0]
            if not is_reachable.any():
                return
            use_coord_pruning = min_norms > _COORDINATE_PRUNING_COSINE * bucket.norms[0]

            norm_query_idx = np.flatnonzero(~use_coord_pruning)
            self._verify(
                norm_query_idx, bucket, bucket.norms >= min_norms[norm_query_idx, None]
            )

            coord_query_idx = np.flatnonzero(is_reachable & use_coord_pruning)
            if len(coord_query_idx):
                bounds = (
                    _cosine_bounds(self.queries.rows(coord_query_idx), bucket)
                    * bucket.norms
                )
                self._verify(
                    coord_query_idx, bucket, bounds >= min_norms[coord_query_idx, None]
                )

    def results(self) -> dict[str, np.ndarray]:
        query_idx, vec_id, score = self._best
        return {
            "query_id": self.queries.ids[query_idx],
            "vec_id": vec_id,
            "score": score,
        }

    def _verify(
        self, query_idx: np.ndarray, bucket: Vectors, candidate_mask: np.ndarray
    ) -> None:
        query_idx = query_idx[candidate_mask.any(axis=1)]
        bucket = bucket.rows(candidate_mask.any(axis=0))
        if not len(query_idx):
            return
        queries = self.queries.rows(query_idx)
        scores = _inner_products(queries, bucket)
        self.verified += scores.size
        tolerance = _TOLERANCE * queries.norms * bucket.norms[0]
        keep_mask = scores >= (self.thresholds[query_idx] - tolerance)[:, None]
        if self.exclude_self:
            keep_mask &= queries.ids[:, None] != bucket.ids
        if np.count_nonzero(keep_mask) > 4 * (self.k + 1) * len(query_idx):
            keep_mask &= (
                scores >= np.partition(scores, -self.k - 1, axis=1)[:, [-self.k - 1]]
            )
        row, column = np.nonzero(keep_mask)
        self._keep_best(query_idx[row], bucket.ids[column], scores[row, column])

    def _keep_best(self, *matches: np.ndarray) -> None:
        query_idx, vec_id, score = map(np.concatenate, zip(self._best, matches))
        order = np.lexsort((vec_id, -score, query_idx))
        rank = ranges(0, np.bincount(query_idx))
        self._best = [
            column[order[rank < self.k]] for column in (query_idx, vec_id, score)
        ]
        kth = order[rank == self.k - 1]
        self.thresholds[query_idx[kth]] = np.maximum(
            self.thresholds[query_idx[kth]], score[kth]
        )


def _cosine_bounds(queries: Vectors, bucket: Vectors) -> np.ndarray:
    """Compute an upper bound on the cosine similarity of each query-candidate pair.

    Uses exact products for each query's largest coordinates and Cauchy-Schwarz for the rest.
    """
    unit_queries = queries.directions()
    unit_candidates = bucket.directions().T.copy()
    focus_coords = np.argsort(-np.abs(unit_queries), axis=1)[:, :_NUM_FOCUS_COORDINATES]
    weights = np.take_along_axis(unit_queries, focus_coords, axis=1)
    partial_dot, partial_sq_norm = np.zeros((2, len(unit_queries), len(bucket.ids)))
    for coordinate, weight in zip(focus_coords.T, weights.T):
        values = unit_candidates[coordinate]
        partial_dot += weight[:, None] * values
        partial_sq_norm += values * values
    residual_sq_norm = np.maximum(0, 1 - (weights * weights).sum(axis=1))
    return (
        partial_dot
        + np.sqrt(residual_sq_norm[:, None] * np.maximum(0, 1 - partial_sq_norm))
        + _TOLERANCE
    )


def _inner_products(queries: Vectors, bucket: Vectors) -> np.ndarray:
    """Compute pairwise inner products, using faster float arithmetic for integers when exact."""
    if (
        queries.values.dtype == np.int64
        and queries.norms.max() * bucket.norms[0] < 2.0**52
    ):
        return (queries.values.astype(float) @ bucket.values.astype(float).T).astype(
            np.int64
        )
    return queries.values @ bucket.values.T


def _filter_valid_vectors(vectors: DataFrame, sql_type: str) -> DataFrame:
    sq_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    return (
        vectors.select(
            col("vec_id").cast("long"), col("vector").cast(f"array<{sql_type}>")
        )
        .filter(
            isnotnull("vec_id")
            & (sq_norm < (2.0**63 if sql_type == "long" else math.inf))
        )
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("norm", sqrt(sq_norm))
    )


def _build_task_grid(query_blocks: DataFrame, slabs: DataFrame) -> DataFrame:
    """Join each query block to every slab whose maximum norm meets the block's required minimum.

    Query blocks are hash-partitioned across the rows of a task grid and slabs across its columns,
    so each side is replicated along only one dimension.
    """
    n_cells = 4 * shuffle_partitions(slabs)
    n_blocks = max(1, query_blocks.count())
    n_slabs = max(1, slabs.count())
    n_rows = min(n_blocks, math.ceil(math.sqrt(n_cells * n_blocks / n_slabs)))
    n_cols = min(n_slabs, math.ceil(n_cells / n_rows))

    def replicate(
        df: DataFrame,
        name: str,
        hash_axis: tuple[str, int],
        replica_axis: tuple[str, int],
    ):
        return df.select(
            struct("*").alias(name),
            pmod(F.hash("first"), lit(hash_axis[1])).alias(hash_axis[0]),
            explode(sequence(lit(0), lit(replica_axis[1] - 1))).alias(replica_axis[0]),
        ).repartition(min(n_rows * n_cols, n_cells // 4), "row", "column")

    replicated_queries = replicate(
        query_blocks, "block", ("row", n_rows), ("column", n_cols)
    )
    replicated_slabs = replicate(slabs, "slab", ("column", n_cols), ("row", n_rows))
    joined = replicated_queries.join(replicated_slabs.hint("merge"), ["row", "column"])
    return joined.filter(col("slab.reach") >= col("block.reach")).select(
        "block", "slab"
    )


def _from_arrow(ids: pa.Array, vectors: pa.ListArray) -> Vectors:
    lengths = vectors.value_lengths().to_numpy()
    flat = vectors.flatten().to_numpy()
    values = np.zeros((len(lengths), lengths.max(initial=1)), flat.dtype)
    values[np.arange(values.shape[1]) < lengths[:, None]] = flat
    return Vectors.of(ids.to_numpy(), values)


def _serialize_vectors(
    vectors: Vectors, thresholds: np.ndarray, reach: float
) -> pa.RecordBatch:
    arrays = {"ids": vectors.ids, "values": vectors.values, "thresholds": thresholds}
    row = {"first": int(vectors.ids[0]), "reach": float(reach)}
    return pa.RecordBatch.from_pylist(
        [row | {name: a.tobytes() for name, a in arrays.items()}]
    )


def _deserialize_vectors(row: dict, dtype: type) -> tuple[Vectors, np.ndarray]:
    ids = np.frombuffer(row["ids"], np.int64)
    values = np.frombuffer(row["values"], dtype).reshape(len(ids), -1)
    norms = np.linalg.norm(values.astype(float), axis=1)
    return Vectors(ids, values, norms), np.frombuffer(row["thresholds"])
