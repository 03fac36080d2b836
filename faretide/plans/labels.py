"""Queries that build the classifier's feature table and evaluate the baselines models must beat."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faretide.jobs.classifier import (
    clean_model_input,
    export_time_split,
    split_model_table,
)
from faretide.operators import cleaning, evaluation, features, scaling, splits
from faretide.operators.features import FEATURES, LABEL
from faretide.plans.data import fact, table_path
from faretide.schemas import MODEL_INPUT
from faretide.scratch import materialize, scratch_path


def _load_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.prepare_model_input(fact(spark, data_dir))


def _baseline_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    df = features.model_table(fact(spark, data_dir), extra_lows=evaluation.RECENT_LOW)
    materialized = materialize(
        df.select("route_id", "snapshot_date", "price", "recent_low", LABEL)
    )
    _, test = splits.get_train_test_sets(splits.time_split(materialized))
    return test.withColumn("score", evaluation.seasonal_naive_score())


def prepare_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid fare checks with columns renamed to match the model input schema."""
    source = table_path(data_dir, "fare_checks")
    return clean_model_input(spark, source, scratch_path(spark, "checks"))


def buy_wait_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each fare Wait if its itinerary's price drops by at least 5% within a week."""
    return features.label_buy_wait(_load_model_input(spark, data_dir))


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fare with its itinerary's seven-fare rolling mean and standard deviation."""
    return features.with_pct_change(
        features.rolling_price_stats(_load_model_input(spark, data_dir))
    )


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the classifier's labelled table of rolling, lead-time and calendar features."""
    return features.model_table(fact(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label distribution before and after dropping fares with missing features."""
    return features.label_distribution_by_stage(_load_model_input(spark, data_dir))


def label_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of Wait labels for each horizon and price-drop threshold."""
    return features.label_sensitivity(_load_model_input(spark, data_dir))


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the training and test periods and the labels whose horizon crosses the cutoff."""
    source = table_path(data_dir, "fares_fact")
    return export_time_split(spark, source, scratch_path(spark, "split"))


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five expanding-window cross-validation folds that never train on future dates."""
    return splits.time_series_folds(model_table(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the features using training set statistics and add balanced class weights."""
    split_df = split_model_table(fact(spark, data_dir))
    train, test = scaling.standardize(*splits.get_train_test_sets(split_df))
    scaled_df = scaling.with_class_weights(train).unionByName(
        test, allowMissingColumns=True
    )
    z_score_columns = [f"z_{name}" for name in FEATURES]
    return scaled_df.select(
        *MODEL_INPUT.names, LABEL, "split", "class_weight", *z_score_columns
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test set confusion matrices for the always-buy and seasonal-naive baselines."""
    test = _baseline_test_rows(spark, data_dir)
    return evaluation.confusion_matrix(test, evaluation.baseline_calls())


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and accuracy for both baselines on the test set."""
    test = _baseline_test_rows(spark, data_dir)
    return evaluation.classification_report(test, evaluation.baseline_calls())


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC and precision-recall curves for the seasonal-naive score."""
    return evaluation.roc_curve(_baseline_test_rows(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal-naive score's exact ROC AUC per route and overall (null `route_id`)."""
    return evaluation.roc_auc_with_overall(
        _baseline_test_rows(spark, data_dir), by=["route_id"]
    )
