"""Queries that fit, inspect, compare and apply the Buy/Wait classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faretide.jobs import advise, classifier
from faretide.models import inspection, scoring, validation
from faretide.models.classifiers import (
    UntrainableError,
    fit_or_constant,
    train_forest,
    train_logistic,
)
from faretide.operators.features import model_table
from faretide.operators.splits import get_train_test_sets
from faretide.plans.data import fact, table_path, saved_models
from faretide.schemas import (
    DOUBLE,
    INT,
    MODEL_INPUT,
    TEXT,
    create_empty_df,
    build_schema,
)
from faretide.scratch import scratch_path

_TEST_SCORES = build_schema(
    MODEL_INPUT, pct_change_7d=DOUBLE, label_wait=INT, proba_wait=DOUBLE, decision=TEXT
)
_ROC_GRID = build_schema(model=TEXT, fpr_pct=INT, tpr=DOUBLE, auc=DOUBLE)


def _load_train_test_sets(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return get_train_test_sets(classifier.split_model_table(fact(spark, data_dir)))


def train_buy_wait_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both classifiers and compare them with the always-buy baseline on the test period."""
    source = table_path(data_dir, "fares_fact")
    return classifier.train_models(spark, source, scratch_path(spark, "models"))


def score_buy_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the fare checks with a saved random forest trained on the fact table."""
    model_path = f"{saved_models(spark, data_dir, forest=train_forest)}/forest"
    checks_path = table_path(data_dir, "fare_checks")
    return classifier.score_fares(
        spark, model_path, checks_path, scratch_path(spark, "scores")
    )


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both saved models on the test period and on the later fare checks."""
    models = saved_models(spark, data_dir, logistic=train_logistic, forest=train_forest)
    sources = [table_path(data_dir, table) for table in ("fares_fact", "fare_checks")]
    return classifier.evaluate_saved_models(
        spark, models, *sources, scratch_path(spark, "report")
    )


def advise_travellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return advice for each request from both the median rule and a saved random forest."""
    return advise.advise_travellers(
        spark,
        source=table_path(data_dir, "fares_fact"),
        model=f"{saved_models(spark, data_dir, forest=train_forest)}/forest",
        output=scratch_path(spark, "answers"),
        requests=table_path(data_dir, "advice_requests"),
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's effect on the odds of Wait.

    The result is empty if the training set is missing a class.
    """
    train, _ = _load_train_test_sets(spark, data_dir)
    return inspection.logistic_coefficients(
        spark, fit_or_constant(train_logistic, train)
    )


def logistic_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with the logistic regression model.

    The result is empty if the training set is missing a class.
    """
    train, test = _load_train_test_sets(spark, data_dir)
    try:
        return scoring.score_buy_wait(test, train_logistic(train)).select(
            *_TEST_SCORES.names
        )
    except UntrainableError:
        return create_empty_df(spark, _TEST_SCORES)


def forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by random forest importance.

    The result is empty if the training set is missing a class.
    """
    train, _ = _load_train_test_sets(spark, data_dir)
    return inspection.forest_importances(spark, fit_or_constant(train_forest, train))


def model_roc_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' ROC curves on a 101-point grid, or no rows if a class is missing."""
    train, test = _load_train_test_sets(spark, data_dir)
    try:
        models = {"logistic": train_logistic(train), "forest": train_forest(train)}
    except UntrainableError:
        return create_empty_df(spark, _ROC_GRID)
    return validation.compare_roc_curves(test, models)


def cross_validate_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the logistic regression model's ROC AUC on five expanding-window folds."""
    features_df = validation.materialize_by_day(model_table(fact(spark, data_dir)))
    return validation.cross_validate_logistic(features_df)
