"""Coefficient and feature importance tables. Empty for a classifier that learned nothing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, exp, lit, struct

from faretide.models.classifiers import has_learned
from faretide.operators.features import FEATURES
from faretide.schemas import DOUBLE, INT, TEXT, create_empty_df, build_schema


def _build_sorted_table(
    spark: SparkSession, names: Iterable[str], values: Iterable[float], value_col: str
) -> DataFrame:
    rows = [
        struct(
            lit(name).alias("feature"),
            lit(value).alias(value_col),
            lit(rank).alias("rank"),
        )
        for rank, (value, name) in enumerate(sorted(zip(map(float, values), names)), 1)
    ]
    return spark.tvf.inline(array(*rows))


def logistic_coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return the intercept and standardized coefficients, ascending. Positive values favour Wait."""
    if not has_learned(model):
        return create_empty_df(
            spark, build_schema(feature=TEXT, coefficient=DOUBLE, odds_ratio=DOUBLE)
        )
    classifier = model.stages[-1]
    values = [*classifier.coefficients, classifier.intercept]
    table = _build_sorted_table(spark, [*FEATURES, "intercept"], values, "coefficient")
    return table.select(
        "feature", "coefficient", exp("coefficient").alias("odds_ratio")
    )


def forest_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return each feature's normalized Gini importance, ranked from least to most important."""
    if not has_learned(model):
        return create_empty_df(
            spark, build_schema(feature=TEXT, importance=DOUBLE, importance_rank=INT)
        )
    importances = model.stages[-1].importances
    table = _build_sorted_table(spark, FEATURES, importances, "importance")
    return table.withColumnRenamed("rank", "importance_rank")
