"""Rank documents by quality with a Bradley-Terry model and filter them at a quantile threshold.

A document's rating is a weighted sum of its `text_statistics`. The model prefers one document to
another with probability `sigmoid(rating - other rating)`, so the weights minimise the logistic loss
on the feature differences of preference pairs. Ratings are only meaningful relative to each other,
so the threshold is a quantile of the ratings across the whole corpus.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    floor,
    get,
    greatest,
    isnan,
    isnotnull,
    least,
    lit,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from faretide.llm.arrays import Batches, rebatch_by_size, list_array, iter_strings
from faretide.llm.cuts import find_best_threshold, midpoints
from faretide.llm.documents import (
    join_by_id,
    sample_by_hash,
    map_batches,
    deduplicate_by_id,
    select_texts,
    clean_labels,
)
from faretide.llm.text_statistics import FEATURES, TextStatistics
from faretide.scratch import materialize, stores_result

MAX_TRAINING_ROWS = 50_000
MAX_PAIRS = 200_000

_L2_PENALTY = 1e-4
# Ratings are clipped to +/- this limit and binned in steps of 0.001 to bound the histogram size.
_RATING_LIMIT = 100
_STEPS_PER_POINT = 1000

Weights = Mapping[str, float]


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `features` for every row. `features` is null if the text has no words."""

    def featurize(batches: Batches) -> Batches:
        statistics = TextStatistics()
        for batch in rebatch_by_size(batches, 4 << 20):
            values = np.array(
                [statistics(text) for text in iter_strings(batch["text"])]
            )
            features = list_array(
                values.ravel(), np.arange(len(batch) + 1) * len(FEATURES)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "features": features})

    features_df = map_batches(
        select_texts(docs), featurize, "doc_id long, features array<double>"
    )
    return features_df.withColumn(
        "features", when(~isnan(get("features", 0)), col("features"))
    )


def fit_preferences(
    features: DataFrame, pairs: DataFrame, max_pairs: int = MAX_PAIRS, seed: int = 0
) -> Weights:
    """Fit feature weights on at most `max_pairs` preference pairs (`winner_id`, `loser_id`).

    Pairs with an unknown or empty document are ignored. If no pairs remain, all weights are 0.
    """
    sample_key = xxhash64(lit(seed), "winner_id", "loser_id")
    sampled_pairs = sample_by_hash(
        pairs.select("winner_id", "loser_id"), sample_key, max_pairs
    )
    doc_features = _deduplicate_features(features)
    differences = (
        sampled_pairs.join(doc_features.toDF("winner_id", "winner"), "winner_id")
        .join(doc_features.toDF("loser_id", "loser"), "loser_id")
        .select(zip_with("winner", "loser", lambda a, b: a - b).alias("difference"))
    )
    return _fit_bradley_terry(_to_feature_matrix(differences.toArrow()["difference"]))


def rate(features: DataFrame, weights: Weights) -> DataFrame:
    """Return `doc_id` and `rating` for every row. `rating` is null if the text has no words."""
    terms = [
        weights[name] * col("features")[index] for index, name in enumerate(FEATURES)
    ]
    rating = greatest(lit(-_RATING_LIMIT), least(lit(_RATING_LIMIT), sum(terms)))
    return features.select(
        "doc_id", when(isnotnull("features"), rating).alias("rating")
    )


def rating_quantiles(ratings: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return all candidate thresholds and the exact fraction of corpus ratings below each."""
    rating_bin = floor(col("rating") * _STEPS_PER_POINT).alias("step")
    hist = (
        ratings.select(rating_bin)
        .dropna()
        .groupBy("step")
        .count()
        .toArrow()
        .sort_by("step")
    )
    centers = (hist["step"].to_numpy() + 0.5) / _STEPS_PER_POINT
    if not len(centers):
        return np.zeros(1), np.zeros(1)
    half_bin = 0.5 / _STEPS_PER_POINT
    n_below = np.append(0, np.cumsum(hist["count"].to_numpy()))
    return (
        np.r_[centers[0] - half_bin, midpoints(centers), centers[-1] + half_bin],
        n_below / n_below[-1],
    )


def score_ratings(ratings: DataFrame, threshold: float) -> DataFrame:
    """Add `score`, the probability of being preferred to a document at `threshold`, and `keep`.

    Texts with no words score 0. Documents with equal ratings get the same `keep` value.
    """
    score = zeroifnull(1 / (1 + exp(threshold - col("rating"))))
    return ratings.withColumns({"score": score, "keep": score >= 0.5})


@stores_result
def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, `rating`, `score` and `keep` per row, including duplicate and null ids.

    `labels` has `doc_id` and `label` (1 is high quality). Positive and negative examples are paired
    from a sample of at most `max_training_rows` labelled documents. The threshold is the corpus
    quantile nearest to `reject_share`, or by default the one that best matches the labels. Training
    requires both classes; if either is missing, every text with words scores 0.5 and is kept.
    """
    features = materialize(extract_document_features(docs))
    labelled = _deduplicate_features(features).join(clean_labels(labels), "doc_id")
    sample_key = xxhash64(lit(seed), "doc_id")
    sample = (
        materialize(sample_by_hash(labelled, sample_key, max_training_rows))
        .toArrow()
        .sort_by("doc_id")
    )
    x = _to_feature_matrix(sample["features"])
    y = sample["label"].to_numpy()
    weights = _fit_bradley_terry(_sample_pair_differences(x, y, seed))

    ratings = rate(features, weights)
    if not any(weights.values()):
        return score_ratings(ratings, 0.0)
    thresholds, fractions = rating_quantiles(ratings)
    if reject_share is None:
        return score_ratings(
            ratings, find_best_threshold(thresholds, x @ [*weights.values()], y)
        )
    return score_ratings(
        ratings, float(thresholds[np.argmin(np.abs(fractions - reject_share))])
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Filter out the documents rejected by `score_quality`, preserving all columns.

    Rows are deduplicated by id, keeping the greatest text. Rows with a null id cannot be joined to
    a score and are retained.
    """
    docs = deduplicate_by_id(docs)
    rejected = score_quality(docs, labels, **options).filter(~col("keep"))
    return join_by_id(docs, rejected.select("doc_id"), "anti")


def _deduplicate_features(features: DataFrame) -> DataFrame:
    return features.dropna().groupBy("doc_id").agg(F.max("features").alias("features"))


def _to_feature_matrix(features: pa.ChunkedArray) -> np.ndarray:
    return features.combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))


def _sample_pair_differences(
    features: np.ndarray, labels: np.ndarray, seed: int
) -> np.ndarray:
    """Return feature differences for up to `MAX_PAIRS` pairs, using documents about equally."""
    pos = features[labels == 1]
    neg = features[labels == 0]
    indices = np.arange(min(MAX_PAIRS, len(pos) * len(neg)))
    if not len(indices):
        return features[:0]
    return (
        pos[indices % len(pos)]
        - neg[np.random.default_rng(seed).permutation(indices) % len(neg)]
    )


def _fit_bradley_terry(differences: np.ndarray) -> Weights:
    """Minimise L2-regularised mean logistic loss on winner-loser differences by Newton's method."""
    if not len(differences):
        return dict.fromkeys(FEATURES, 0.0)
    # The minimum scale prevents a near-constant feature in the sample from getting a huge weight.
    scale = np.maximum(np.sqrt(np.mean(differences**2, axis=0)), 0.1)
    x = differences / scale

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -x @ weights).mean() + _L2_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(len(FEATURES))
    for _ in range(100):
        p_error = np.exp(-np.logaddexp(0, x @ weights))
        gradient = _L2_PENALTY * weights - p_error @ x / len(x)
        hessian = (x.T * (p_error * (1 - p_error))) @ x / len(x) + _L2_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-12:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return dict(zip(FEATURES, (weights / scale).tolist()))
