"""A random forest of fully grown trees.

MLlib trains all trees together, with a pass over the data and a round of coordination for every
group of nodes, which rules out deep trees. Here Spark draws each tree's bootstrap sample from all
training rows and shuffles it to a single task, which grows the tree to its full depth.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import DefaultParamsWriter, MLReadable, MLReader, MLWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from faretide.models.trees import NODE, PackedTrees, apply_trees, grow_tree, pack_trees
from faretide.operators.features import FEATURES, LABEL

_TREES_SCHEMA = "tree long, nodes binary, importances array<double>, depth long"

# Approximate rows per scoring batch. Larger batches split into more homogeneous blocks.
_SCORING_BATCH_ROWS = 500_000


class Forest(Model, MLWritable, MLReadable):
    """A pipeline stage that adds `probability`, the mean over its trees. It is saved as a table."""

    def __init__(self, trees: DataFrame):
        super().__init__()
        self.trees = trees.toArrow().sort_by("tree")

    @property
    def depth(self) -> int:
        """The depth of the deepest tree."""
        return max(self.trees["depth"].to_pylist())

    @property
    def importances(self) -> np.ndarray:
        """Each feature's normalized impurity decrease, averaged over the trees."""
        sums = np.sum(self.trees["importances"].to_pylist(), axis=0)
        return sums / (sums.sum() or 1)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = [
            np.frombuffer(nodes, NODE) for nodes in self.trees["nodes"].to_pylist()
        ]
        # Use a plain tuple: broadcasts pickle classes by name, and executors may lack this package.
        broadcast_trees = dataset.sparkSession.sparkContext.broadcast(
            tuple(pack_trees(trees))
        )

        @arrow_udf("double")
        def predict_wait_probability(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            def score_buffer(buffer: list[np.ndarray]) -> Iterator[pa.Array]:
                probabilities = apply_trees(
                    PackedTrees(*broadcast_trees.value), np.concatenate(buffer, axis=1)
                )
                return map(
                    pa.array,
                    np.split(
                        probabilities, np.cumsum([x.shape[1] for x in buffer])[:-1]
                    ),
                )

            buffer, n_buffered = [], 0
            for features in batches:
                buffer.append(
                    np.array(
                        [x.to_numpy(zero_copy_only=False) for x in features], float
                    )
                )
                n_buffered += len(features[0])
                if n_buffered >= _SCORING_BATCH_ROWS:
                    yield from score_buffer(buffer)
                    buffer, n_buffered = [], 0
            if buffer:
                yield from score_buffer(buffer)

        probability_vector = array_to_vector(array(1 - col("_wait"), "_wait"))
        scored = dataset.withColumn("_wait", predict_wait_probability(*FEATURES))
        return scored.withColumn("probability", probability_vector).drop("_wait")

    def write(self) -> _ForestWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> _ForestReader:
        return _ForestReader()


def fit_forest(
    train_df: DataFrame,
    trees: int,
    sample_fraction: float,
    seed: int,
    min_leaf: int,
    max_depth: int | None,
) -> Forest:
    """Fit each tree on a bootstrap sample of about `sample_fraction` times the row count.

    Class weights are balanced. Sampling uses row hashes, so the forest does not depend on row order
    or partitioning.
    """

    def fit_tree(sample: pa.Table) -> pa.Table:
        tree_id = sample["tree"][0].as_py()
        _, unique_indices, draw_counts = np.unique(
            sample["lot"], return_index=True, return_counts=True
        )
        x = np.array(
            [sample[name].to_numpy()[unique_indices] for name in FEATURES], float
        )
        y = sample[LABEL].to_numpy()[unique_indices]
        weights = draw_counts / np.bincount(y, draw_counts)[y]
        tree = grow_tree(x, y, weights, (seed, tree_id), min_leaf, max_depth)
        row = {"tree": tree_id, "nodes": tree.nodes.tobytes(), "depth": tree.depth}
        return pa.Table.from_pylist(
            [row | {"importances": tree.gains / (tree.gains.sum() or 1)}]
        )

    hashed = train_df.select(
        *FEATURES, LABEL, xxhash64(lit(seed), *sorted(train_df.columns)).alias("lot")
    )
    n_draws = floor(trees * sample_fraction + pmod("lot", lit(2**40)) / 2**40).cast(
        "int"
    )
    sampled = hashed.filter(n_draws > 0).withColumn(
        "draw", explode(sequence(lit(1), n_draws))
    )
    assigned = sampled.withColumn(
        "tree", pmod(xxhash64("lot", "draw"), lit(trees))
    ).drop("draw")
    return Forest(assigned.groupBy("tree").applyInArrow(fit_tree, _TREES_SCHEMA))


class _ForestWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.sparkSession.createDataFrame(self.instance.trees).write.parquet(
            f"{path}/trees"
        )


class _ForestReader(MLReader):
    def load(self, path: str) -> Forest:
        return Forest(self.sparkSession.read.parquet(f"{path}/trees"))
