"""Train and evaluate the Buy/Wait classifiers, and score fares with a saved model."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from faretide.models import classifiers
from faretide.models.inspection import forest_importances, logistic_coefficients
from faretide.models.scoring import WAIT_THRESHOLD, score_buy_wait
from faretide.models.validation import ALWAYS_BUY, build_classification_report
from faretide.operators import features
from faretide.operators.cleaning import (
    prepare_model_input,
    union_snapshots,
    get_rejected_model_input,
)
from faretide.operators.evaluation import BUY, WAIT
from faretide.operators.features import DROP, HORIZON_DAYS
from faretide.operators.splits import (
    TRAIN_FRACTION,
    split_summary,
    time_split,
    get_train_test_sets,
)
from faretide.schemas import MODEL_INPUT
from faretide.scratch import materialize, scope, stores_result
from faretide.sources.files import export_csv, write_csv, write_parquet
from faretide.sources.tables import check_source_not_overwritten, read_dataset

log = logging.getLogger(__name__)


def clean_model_input(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> DataFrame:
    """Validate a fare export and save the rows that the classifier can use.

    Rows with an unparseable date go to a quarantine table. With `strict`, they also fail the job.
    """
    fares = read_dataset(spark, source)
    quarantine_path = f"{output}/unreadable.parquet"
    export_path = f"{output}/model_input.parquet"
    for target_path in (quarantine_path, export_path):
        check_source_not_overwritten(spark, source, target_path)
    if n_rejected := write_parquet(
        get_rejected_model_input(fares), quarantine_path
    ).count():
        message = f"{n_rejected} rows have an unreadable date; they are kept in {quarantine_path}"
        if strict:
            raise ValueError(message)
        log.warning(message)
    valid_fares = write_parquet(prepare_model_input(fares), export_path)
    log.info("%d rows are left after cleaning", valid_fares.count())
    return valid_fares


def split_model_table(
    fares: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    drop: float = DROP,
    train_fraction: float = TRAIN_FRACTION,
    embargo_days: int = 0,
) -> DataFrame:
    """Build the model table with a `split` column, materialized for reuse in training and testing."""
    table = materialize(features.model_table(fares, horizon_days, drop))
    return time_split(table, train_fraction, embargo_days)


@stores_result
def export_time_split(
    spark: SparkSession,
    source: str,
    output: str,
    horizon_days: int = HORIZON_DAYS,
    drop: float = DROP,
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Save the train and test sets of the model table, and return a summary of each."""
    split_df = split_model_table(
        read_dataset(spark, source), horizon_days, drop, train_fraction
    )
    for name, df in zip(("train", "test"), get_train_test_sets(split_df)):
        write_parquet(df.drop("split"), f"{output}/{name}.parquet")
    return split_summary(split_df.drop("split"), train_fraction, horizon_days)


@scope()
def train_models(
    spark: SparkSession,
    source: str,
    output: str,
    horizon_days: int = HORIZON_DAYS,
    drop: float = DROP,
    train_fraction: float = TRAIN_FRACTION,
    embargo_days: int = 0,
    trees: int = classifiers.TREES,
    max_depth: int | None = None,
    rows_per_tree: int = classifiers.ROWS_PER_TREE,
    strict: bool = False,
) -> DataFrame:
    """Train both classifiers on a time-based split and compare them with an always-buy baseline.

    The models are saved as `logistic` and `forest` under `output`, along with their coefficients,
    feature importances and comparison report. Each tree samples at most `rows_per_tree` rows. With
    `strict`, an unparseable date fails the job. Returns the per-class metrics, without averages.
    """
    fares = prepare_model_input(read_dataset(spark, source), strict)
    split_df = split_model_table(
        fares, horizon_days, drop, train_fraction, embargo_days
    )
    for row in sorted(features.label_distribution(split_df, ["split"]).collect()):
        log.info("%s: label %d on %d rows, a share of %.3f", *row)

    train, test = get_train_test_sets(split_df)
    fit_forest = partial(
        classifiers.train_forest,
        trees=trees,
        max_depth=max_depth,
        rows_per_tree=rows_per_tree,
    )
    models = {
        "logistic": classifiers.fit_or_constant(classifiers.train_logistic, train),
        "forest": classifiers.fit_or_constant(fit_forest, train),
    }
    for name, model in models.items():
        model.write().overwrite().save(f"{output}/{name}")
    write_csv(
        logistic_coefficients(spark, models["logistic"]), f"{output}/coefficients.csv"
    )
    write_csv(forest_importances(spark, models["forest"]), f"{output}/importances.csv")
    report = export_csv(
        build_classification_report(test, models), f"{output}/model_comparison.csv"
    )
    return report.filter(col("label").isin(BUY, WAIT))


@scope()
def evaluate_saved_models(
    spark: SparkSession,
    models: str,
    source: str,
    checks: str,
    output: str,
    horizon_days: int = HORIZON_DAYS,
    drop: float = DROP,
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Evaluate the saved classifiers on fares that are newer than their training data.

    `models` is the output directory of the training job; pass the same settings used for training.
    The `test` dataset is the holdout at the end of the fare history, and `checks` holds later
    fares, labelled independently of that history. Models that were not trained on both classes are
    skipped. Returns the exported report.
    """
    saved_models = {
        name: PipelineModel.load(f"{models}/{name}") for name in ("logistic", "forest")
    }
    fitted_models = {
        name: model
        for name, model in saved_models.items()
        if classifiers.has_learned(model)
    }
    if "forest" in fitted_models:
        log.info(
            "the forest reached a depth of %d",
            classifiers.forest_depth(fitted_models["forest"]),
        )
    history = split_model_table(
        read_dataset(spark, source), horizon_days, drop, train_fraction
    )
    datasets = {
        "test": get_train_test_sets(history)[1],
        "checks": features.model_table(read_dataset(spark, checks), horizon_days, drop),
    }
    report = union_snapshots(
        build_classification_report(df, fitted_models).select(
            lit(name).alias("dataset"), "*"
        )
        for name, df in datasets.items()
    )
    sorted_report = report.filter(col("model") != ALWAYS_BUY).orderBy(
        "dataset", "model", "label"
    )
    return export_csv(sorted_report, f"{output}/model_evaluation.csv")


@scope()
def score_fares(
    spark: SparkSession,
    model: str,
    source: str,
    output: str,
    threshold: float = WAIT_THRESHOLD,
    strict: bool = False,
) -> DataFrame:
    """Score new fares as Buy or Wait with a saved random forest or logistic regression model.

    Features are computed from these fares only, so the first two per itinerary are not scored.
    """
    features_df = features.feature_table(
        clean_model_input(spark, source, output, strict)
    )
    scored = score_buy_wait(features_df, PipelineModel.load(model), threshold)
    advice = scored.select(*MODEL_INPUT.names, "proba_wait", "decision")
    return write_parquet(advice, f"{output}/advice.parquet")
