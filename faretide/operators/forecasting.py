"""Seasonal-naive, moving-average and weekly forecasts of a daily price series.

Each function adds columns using windows partitioned by the series keys, so chained calls share one
shuffle. There is no look-ahead: forecasts use only prices from earlier dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    explode,
    lit,
    row_number,
    sequence,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from faretide.operators.series import ROUTE_KEY, daily_window

SEASON = 7
MIN_HISTORY = 100
REFIT_EVERY = 30


def seasonal_naive_shift(
    ts: DataFrame, lag: int = SEASON, keys: Sequence[str] = ROUTE_KEY
) -> DataFrame:
    """Add `baseline_7d`: the price `lag` rows earlier, ignoring date gaps."""
    return ts.withColumn("baseline_7d", F.lag("price", lag).over(daily_window(keys)))


def _nearest_price(
    keys: Sequence[str], lag_days: int = SEASON, tolerance_days: int = 1
) -> Column:
    if not 0 <= tolerance_days < lag_days:
        raise ValueError(
            "the tolerance must be shorter than the lag, or a price forecasts itself"
        )
    candidates = range(-lag_days - tolerance_days, -lag_days + tolerance_days + 1)
    offsets = sorted(candidates, key=lambda day: abs(day + lag_days))
    window = daily_window(keys)
    return coalesce(
        *[F.max("price").over(window.rangeBetween(day, day)) for day in offsets]
    )


def seasonal_naive_nearest(
    ts: DataFrame,
    lag_days: int = SEASON,
    tolerance_days: int = 1,
    keys: Sequence[str] = ROUTE_KEY,
) -> DataFrame:
    """Add `baseline_7d_nn`: the price nearest to `lag_days` ago. Ties use the earlier date."""
    return ts.withColumn(
        "baseline_7d_nn", _nearest_price(keys, lag_days, tolerance_days)
    )


def baseline_forecast(ts: DataFrame, keys: Sequence[str] = ROUTE_KEY) -> DataFrame:
    """Add `fcst_baseline`: last week's price by date, falling back to the row-based lag."""
    baselines = seasonal_naive_nearest(seasonal_naive_shift(ts, keys=keys), keys=keys)
    return baselines.withColumn(
        "fcst_baseline", coalesce("baseline_7d_nn", "baseline_7d")
    )


def forecast_coverage(ts: DataFrame) -> DataFrame:
    """Return one row with the non-null coverage of a `baseline_forecast` and counts by source."""
    n_nearest = count("baseline_7d_nn")
    n_covered = count("fcst_baseline")
    return ts.agg(
        count("*").alias("n_rows"),
        n_nearest.alias("n_nearest"),
        (n_covered - n_nearest).alias("n_fallback"),
        try_divide(n_covered, count("*")).alias("coverage"),
    )


def moving_average_forecast(
    ts: DataFrame, days: int = 7, keys: Sequence[str] = ROUTE_KEY
) -> DataFrame:
    """Add the mean (`fcst_moving_avg`) and count (`n_days`) of prices in the prior `days` days."""
    lookback = daily_window(keys).rangeBetween(-days, -1)
    return ts.withColumns(
        {
            "n_days": count("price").over(lookback),
            "fcst_moving_avg": avg("price").over(lookback),
        }
    )


def with_refit_schedule(
    ts: DataFrame, min_history: int, refit_every: int, keys: Sequence[str] = ROUTE_KEY
) -> DataFrame:
    """Add `n_train`: the number of leading rows used for training as of each row's latest refit."""
    index = row_number().over(daily_window(keys)) - 1
    last_refit = index - (index - min_history) % refit_every
    return ts.withColumn("n_train", when(index >= min_history, last_refit))


def training_window(*partition_cols: Column | str) -> WindowSpec:
    """Return a window over the rows before the latest refit of `with_refit_schedule`."""
    window = Window.partitionBy(*partition_cols).orderBy(zeroifnull("n_train"))
    return window.rangeBetween(Window.unboundedPreceding, -1)


def weekly_walkforward(
    ts: DataFrame,
    min_history: int = MIN_HISTORY,
    refit_every: int = REFIT_EVERY,
    keys: Sequence[str] = ROUTE_KEY,
) -> DataFrame:
    """Add `fcst_weekly`: a constant level with weekly seasonality, refitted on an expanding window.

    The least-squares fit of this model is the mean of each weekday, so no solver is needed. A
    weekday missing from the training rows falls back to the overall training mean.
    """
    weekday_mean = avg("price").over(training_window(*keys, weekday("date")))
    overall_mean = avg("price").over(training_window(*keys))
    scheduled = with_refit_schedule(ts, min_history, refit_every, keys)
    return scheduled.withColumn("fcst_weekly", coalesce(weekday_mean, overall_mean))


def forecast_next_week(
    ts: DataFrame, min_history: int = MIN_HISTORY, keys: Sequence[str] = ROUTE_KEY
) -> DataFrame:
    """Return the baseline and weekly forecasts for the seven days after each series ends."""
    window = Window.partitionBy(*keys)
    is_last = col("date") == F.max("date").over(window)
    extended = (
        ts.withColumn("steps", when(is_last, SEASON).otherwise(0))
        .withColumn("days_ahead", explode(sequence(lit(0), "steps")))
        .select(
            *keys,
            date_add("date", "days_ahead").alias("date"),
            "days_ahead",
            col("price").alias("last_price"),
            when(col("days_ahead") == 0, col("price")).alias("price"),
        )
    )
    weekday_mean = avg("price").over(Window.partitionBy(*keys, weekday("date")))
    weekly_forecast = coalesce(weekday_mean, avg("price").over(window))
    forecasts = {
        "fcst_baseline": _nearest_price(keys),
        "fcst_weekly": when(
            count("price").over(window) >= min_history, weekly_forecast
        ),
    }
    return extended.withColumns(forecasts).filter(col("days_ahead") > 0).drop("price")
