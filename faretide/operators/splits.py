"""Time-based splits of the model table, so no model is trained on its evaluation dates.

Boundaries are computed on one row per snapshot date. That table is small, so its windows need no
partitioning.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    floor,
    lit,
    ntile,
    row_number,
    when,
)

from faretide.operators.features import HORIZON_DAYS, LABEL

TRAIN_FRACTION = 0.8
FOLDS = 5


def _daily_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("snapshot_date").agg(
        count("*").alias("n"), F.sum(LABEL).alias("n_wait")
    )


def _with_cutoff(dates_df: DataFrame, train_fraction: float) -> DataFrame:
    if not 0 <= train_fraction <= 1:
        raise ValueError(
            f"train_fraction must lie between 0 and 1, not {train_fraction}"
        )
    window = Window.orderBy("snapshot_date")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cutoff_index = floor(count("*").over(full_window) * train_fraction)
    train_date = when(
        row_number().over(window) - 1 <= cutoff_index, col("snapshot_date")
    )
    cutoff = F.max("_trained_on").over(full_window).alias("cutoff_date")
    return dates_df.withColumn("_trained_on", train_date).select(
        *dates_df.columns, cutoff
    )


def split_cutoff(df: DataFrame, train_fraction: float = TRAIN_FRACTION) -> date | None:
    """Return the last training date, `train_fraction` of the way through the distinct dates."""
    row = _with_cutoff(df.select("snapshot_date").distinct(), train_fraction).first()
    return row.cutoff_date if row else None


def time_split(
    df: DataFrame, train_fraction: float = TRAIN_FRACTION, embargo_days: int = 0
) -> DataFrame:
    """Add `split`: `train` up to and including the cutoff date, and `test` after it.

    Labels on the last training days leak information from the test period. `embargo_days` marks
    that many days as `embargo` instead. `df` is read twice, so it should be materialized.
    """
    days_past_cutoff = datediff("snapshot_date", lit(split_cutoff(df, train_fraction)))
    split = when(days_past_cutoff > 0, "test").when(
        days_past_cutoff > -embargo_days, "embargo"
    )
    return df.withColumn("split", split.otherwise("train"))


def get_train_test_sets(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets from a `time_split` result."""
    return split_df.filter(col("split") == "train"), split_df.filter(
        col("split") == "test"
    )


def split_summary(
    df: DataFrame,
    train_fraction: float = TRAIN_FRACTION,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return the date range, row count and label count of each split.

    `n_overlap` counts training rows whose label horizon extends past the cutoff.
    """
    days_past_cutoff = datediff("snapshot_date", "cutoff_date")
    split = when(days_past_cutoff > 0, "test").otherwise("train").alias("split")
    overlap_count = when(
        days_past_cutoff.between(1 - horizon_days, 0), col("n")
    ).otherwise(0)
    return (
        _with_cutoff(_daily_counts(df), train_fraction)
        .groupBy(split, "cutoff_date")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            count("*").alias("n_dates"),
            F.sum("n").alias("n"),
            F.sum("n_wait").alias("n_wait"),
            F.sum(overlap_count).alias("n_overlap"),
        )
    )


def time_series_folds(df: DataFrame, k: int = FOLDS) -> DataFrame:
    """Return up to `k` expanding-window cross-validation folds.

    Each fold validates on one block of dates and trains on all earlier dates.
    """
    block = ntile(k + 1).over(Window.orderBy("snapshot_date"))
    blocks = (
        _daily_counts(df)
        .withColumn("fold", block - 1)
        .groupBy("fold")
        .agg(
            F.min("snapshot_date").alias("valid_start"),
            F.max("snapshot_date").alias("valid_end"),
            F.sum("n").alias("n_valid"),
            F.sum("n_wait").alias("n_valid_wait"),
        )
    )
    preceding_window = Window.orderBy("fold").rowsBetween(Window.unboundedPreceding, -1)
    folds = blocks.select(
        "fold",
        F.max("valid_end").over(preceding_window).alias("train_end"),
        "valid_start",
        "valid_end",
        F.sum("n_valid").over(preceding_window).alias("n_train"),
        "n_valid",
        "n_valid_wait",
    )
    return folds.filter(col("fold") > 0)
