"""Score feature tables with fitted classifiers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exp, lit, when

from faretide.operators.evaluation import BUY, WAIT

WAIT_THRESHOLD = 0.5


def with_probabilities(df: DataFrame, models: Mapping[str, PipelineModel]) -> DataFrame:
    """Add each model's Wait probability as a column named after the model."""
    for name, model in models.items():
        transformed, probability = _predict_wait_probability(df, model)
        df = transformed.select(*df.columns, probability.alias(name))
    return df


def _predict_wait_probability(
    df: DataFrame, model: PipelineModel
) -> tuple[DataFrame, Column]:
    """Return the transformed DataFrame and a column expression for the Wait probability.

    Logistic models are evaluated with column arithmetic to avoid creating several vectors per row.
    """
    match model.stages:
        case [
            *scaling_stages,
            VectorAssembler() as assembler,
            LogisticRegressionModel() as classifier,
        ]:
            terms = zip(
                assembler.getInputCols(),
                classifier.coefficients.toArray().tolist(),
                strict=True,
            )
            margin = (
                sum(col(name) * weight for name, weight in terms) + classifier.intercept
            )
            probability = coalesce(1 - 1 / (1 + exp(margin)), lit(float("nan")))
            return PipelineModel(scaling_stages).transform(df), probability
    return model.transform(df), vector_to_array("probability")[1]


def with_decision(df: DataFrame, threshold: float = WAIT_THRESHOLD) -> DataFrame:
    """Add `decision`: Wait where `proba_wait` is at least `threshold`, otherwise Buy."""
    return df.withColumn(
        "decision", when(col("proba_wait") >= threshold, WAIT).otherwise(BUY)
    )


def score_buy_wait(
    df: DataFrame, model: PipelineModel, threshold: float = WAIT_THRESHOLD
) -> DataFrame:
    """Add `proba_wait` and `decision` to a DataFrame with the seven feature columns."""
    return with_decision(with_probabilities(df, {"proba_wait": model}), threshold)
