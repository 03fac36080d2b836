"""Helpers for loading tables from a data directory and training models on them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from faretide.jobs.classifier import split_model_table
from faretide.models.classifiers import fit_or_constant
from faretide.operators.splits import get_train_test_sets
from faretide.scratch import scope, scratch_path
from faretide.sources.tables import read_fact


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_fact(spark, table_path(data_dir, "fares_fact"))


@scope()
def saved_models(
    spark: SparkSession, data_dir: str, **fits: Callable[[DataFrame], PipelineModel]
) -> str:
    """Fit and save each named model using the fact table's training period.

    Return the path of the new directory containing the models.
    """
    models_dir = scratch_path(spark, "models")
    train, _ = get_train_test_sets(split_model_table(fact(spark, data_dir)))
    for name, fit_fn in fits.items():
        fit_or_constant(fit_fn, train).save(f"{models_dir}/{name}")
    return models_dir
