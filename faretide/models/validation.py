"""Out-of-time evaluation and cross-validation of the classifiers."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from faretide.models.classifiers import UntrainableError, train_logistic
from faretide.models.scoring import WAIT_THRESHOLD, with_probabilities
from faretide.operators import evaluation
from faretide.operators.features import FEATURES, LABEL
from faretide.operators.splits import FOLDS, time_series_folds
from faretide.schemas import DOUBLE, INT, create_empty_df, build_schema
from faretide.scratch import materialize

ALWAYS_BUY = "always_buy"

_FOLD_SCORES = build_schema(fold=INT, label_wait=INT, score=DOUBLE)


def build_classification_report(
    df: DataFrame, models: Mapping[str, PipelineModel]
) -> DataFrame:
    """Build a classification report for each model and the always-buy baseline.

    It includes per-label metrics, their averages, accuracy and ROC AUC.
    """
    scores = materialize(with_probabilities(df, models).select(LABEL, *models))
    predictions = {ALWAYS_BUY: lit(False)} | {
        name: col(name) >= WAIT_THRESHOLD for name in models
    }
    unpivoted = scores.withColumn(ALWAYS_BUY, lit(0.0)).unpivot(
        LABEL, list(predictions), "model", "score"
    )
    auc_by_model = evaluation.roc_auc(unpivoted, by=["model"]).withColumnRenamed(
        "auc", "roc_auc"
    )
    report = evaluation.classification_report(scores, predictions).join(
        auc_by_model, "model", "left"
    )
    metric_cols = ("support", "precision", "recall", "f1", "accuracy", "roc_auc")
    return report.select("model", "label", *metric_cols).orderBy("model", "label")


def compare_roc_curves(
    test: DataFrame, models: Mapping[str, PipelineModel]
) -> DataFrame:
    """Return the models' ROC curves on a shared grid of false positive rates."""
    unpivoted = with_probabilities(test, models).unpivot(
        LABEL, list(models), "model", "score"
    )
    return evaluation.roc_grid(unpivoted).orderBy("model", "fpr_pct")


def materialize_by_day(table: DataFrame) -> DataFrame:
    """Materialize the columns the folds need, sorted by date so scans can skip other folds' days."""
    projected = table.select("snapshot_date", *FEATURES, LABEL)
    return materialize(projected.sortWithinPartitions("snapshot_date"))


def cross_validate_logistic(table: DataFrame, k: int = FOLDS) -> DataFrame:
    """Return the logistic model's ROC AUC per expanding-window fold of a `materialize_by_day` table.

    MLlib's `CrossValidator` would leak future data into training. Folds are fitted in parallel,
    each with its own scaling and weights; a fold that is missing either class gets a null AUC.
    """
    spark = table.sparkSession
    snapshot_date = col("snapshot_date")
    empty_scores = create_empty_df(spark, _FOLD_SCORES)

    def score_fold(fold: Row) -> DataFrame:
        try:
            model = train_logistic(table.filter(snapshot_date <= fold.train_end))
        except UntrainableError:
            return empty_scores
        validation_df = table.filter(
            snapshot_date.between(fold.valid_start, fold.valid_end)
        )
        scored = with_probabilities(validation_df, {"score": model})
        return scored.select(lit(fold.fold).alias("fold"), LABEL, "score")

    folds = materialize(time_series_folds(table, k))
    with ThreadPoolExecutor(k) as pool:
        fold_scores = list(
            pool.map(inheritable_thread_target(spark)(score_fold), folds.collect())
        )
    all_scores = materialize(reduce(lambda a, b: a.union(b), fold_scores, empty_scores))
    auc_by_fold = evaluation.roc_auc(all_scores, by=["fold"])
    fold_metrics = folds.join(auc_by_fold, "fold", "left")
    return fold_metrics.select("fold", "n_train", "n_valid", "auc").orderBy("fold")
