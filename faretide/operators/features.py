"""Labels and features of the Buy/Wait classifier. Label 0 is Buy and label 1 is Wait.

Except for `model_table`, the functions expect fares as returned by `prepare_model_input`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from faretide.operators.cleaning import prepare_model_input, with_lead_time
from faretide.operators.enrichment import with_calendar
from faretide.operators.itinerary_windows import with_itinerary_windows
from faretide.operators.joins import first_per_group
from faretide.schemas import MODEL_INPUT, MODEL_ITINERARY_KEY

HORIZON_DAYS = 7
DROP = 0.05
ROLLING_ROWS = 7
MIN_ROLLING_ROWS = 3

LABEL = "label_wait"

# The inputs of both classifiers, in feature vector order.
FEATURES = (
    "price",
    "pct_change_7d",
    "rolling_std_7d",
    "days_to_departure",
    "dow",
    "month",
    "is_weekend",
)

FEATURE_TABLE_COLUMNS = (
    *MODEL_INPUT.names,
    *("days_to_departure", "dow", "month", "is_weekend"),
    *("rolling_mean_7d", "rolling_std_7d", "pct_change_7d"),
)


def has_price_drop(min_price_col: str, drop: float, price_col: str = "price") -> Column:
    """Check that `min_price_col` is at least the fraction `drop` below the price; false if null."""
    return coalesce(col(min_price_col) <= col(price_col) * (1 - drop), lit(False))


def _with_label(df: DataFrame, drop: float) -> DataFrame:
    return df.withColumn(LABEL, has_price_drop("future_min", drop).cast("int"))


def _apply_min_periods(df: DataFrame, min_periods: int = MIN_ROLLING_ROWS) -> DataFrame:
    has_history = col("rolling_n") >= min_periods
    stats = {
        f"{name}_7d": when(has_history, col(name))
        for name in ("rolling_mean", "rolling_std")
    }
    return df.withColumns(stats).drop("rolling_n", "rolling_mean", "rolling_std")


def _with_features(df: DataFrame) -> DataFrame:
    eligible = _apply_min_periods(df.filter(col("rolling_n") >= MIN_ROLLING_ROWS))
    enriched = with_lead_time(eligible, since="snapshot_date", out="days_to_departure")
    return with_pct_change(with_calendar(enriched, "snapshot_date"))


def label_buy_wait(
    df: DataFrame, horizon_days: int = HORIZON_DAYS, drop: float = DROP
) -> DataFrame:
    """Label a fare Wait if its itinerary's price falls by at least `drop` within the horizon.

    `future_min` is the minimum price over the following days. If it is null, the label is Buy.
    """
    return _with_label(
        with_itinerary_windows(df, {"future_min": (1, horizon_days)}), drop
    )


def rolling_price_stats(
    df: DataFrame, rows: int = ROLLING_ROWS, min_periods: int = MIN_ROLLING_ROWS
) -> DataFrame:
    """Add the mean and sample stddev of an itinerary's last `rows` fares, regardless of age."""
    return _apply_min_periods(with_itinerary_windows(df, {}, rows), min_periods)


def with_pct_change(df: DataFrame) -> DataFrame:
    """Add the price's deviation from its rolling mean, as a fraction of that mean."""
    mean = col("rolling_mean_7d")
    return df.withColumn("pct_change_7d", try_divide(col("price") - mean, mean))


def feature_table(fares: DataFrame) -> DataFrame:
    """Compute unlabelled features for every fare that has enough history."""
    windowed = with_itinerary_windows(fares, {}, ROLLING_ROWS)
    return _with_features(windowed).select(*FEATURE_TABLE_COLUMNS)


def daily_features(fares: DataFrame) -> DataFrame:
    """Return the first, and therefore cheapest, `feature_table` row per itinerary and day."""
    windowed = with_itinerary_windows(fares, {}, ROLLING_ROWS, mark_day_openers=True)
    is_first = col("opens_day") | (col("rolling_n") == MIN_ROLLING_ROWS)
    return _with_features(windowed.filter(is_first)).select(*FEATURE_TABLE_COLUMNS)


def model_table(
    fact: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    drop: float = DROP,
    extra_lows: Mapping[str, tuple[int, int]] | None = None,
) -> DataFrame:
    """Return cleaned fares with their features and label.

    Fares with too little history are dropped only after labelling, so they still count towards
    other fares' `future_min`. `extra_lows` adds minimum-price columns, as in
    `with_itinerary_windows`.
    """
    extra_lows = extra_lows or {}
    day_ranges = {"future_min": (1, horizon_days), **extra_lows}
    windowed = with_itinerary_windows(
        prepare_model_input(fact), day_ranges, ROLLING_ROWS
    )
    labelled = _with_label(_with_features(windowed), drop)
    return labelled.select(*FEATURE_TABLE_COLUMNS, LABEL, *extra_lows)


def last_fares(fares: DataFrame) -> DataFrame:
    """Return the fares needed to compute the features of each itinerary's latest fare."""
    newest_first = [desc("snapshot_date"), desc("price")]
    return first_per_group(fares, MODEL_ITINERARY_KEY, newest_first, ROLLING_ROWS)


def latest_features(fares: DataFrame) -> DataFrame:
    """Compute the `feature_table` row for each itinerary's latest fare only."""
    stats = (
        last_fares(fares)
        .groupBy(*MODEL_ITINERARY_KEY)
        .agg(
            F.max(struct("snapshot_date", "price")).alias("newest"),
            count("price").alias("rolling_n"),
            avg("price").alias("rolling_mean"),
            stddev_samp("price").alias("rolling_std"),
        )
    )
    return _with_features(stats.select("*", "newest.*")).select(*FEATURE_TABLE_COLUMNS)


def label_distribution(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the count and share of each label within each `by` group."""
    counts = df.groupBy(*by, LABEL).agg(count("*").alias("n"))
    return counts.withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy(*by))
    )


def label_distribution_by_stage(
    fares: DataFrame, horizon_days: int = HORIZON_DAYS, drop: float = DROP
) -> DataFrame:
    """Count labels for all fares (stage `labelled`) and those with features (stage `model`)."""
    windowed = with_itinerary_windows(
        fares, {"future_min": (1, horizon_days)}, ROLLING_ROWS
    )
    has_features = col("rolling_n") >= MIN_ROLLING_ROWS
    stages = when(has_features, lit(["labelled", "model"])).otherwise(lit(["labelled"]))
    stage_labels = _with_label(windowed, drop).select(
        explode(stages).alias("stage"), LABEL
    )
    return label_distribution(stage_labels, ["stage"])


def label_sensitivity(
    fares: DataFrame,
    horizons: Sequence[int] = (3, 7, 14),
    drop_pcts: Sequence[int] = (2, 5, 10),
) -> DataFrame:
    """Return the share of Wait labels for each combination of horizon and price-drop threshold."""
    windowed = with_itinerary_windows(
        fares, {f"low_{days}": (1, days) for days in horizons}
    )
    grid_aggs = [
        struct(
            lit(days).alias("horizon_days"),
            lit(pct).alias("drop_pct"),
            count("*").alias("n"),
            count_if(has_price_drop(f"low_{days}", pct / 100)).alias("n_wait"),
        )
        for days in horizons
        for pct in drop_pcts
    ]
    counts = windowed.agg(array(*grid_aggs).alias("settings")).select(
        inline("settings")
    )
    return counts.withColumn("wait_share", try_divide("n_wait", "n"))
