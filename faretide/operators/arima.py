"""One-step forecasts from a seasonal ARIMA(1,0,1)(0,1,1) model with a seven-day seasonal period.

Coefficients are selected by grid search to minimise the conditional sum of squares. Every candidate
is invertible, and the grid includes the seasonal-naive model. Residuals depend only on past values,
so a single pass over a series covers all of its refits.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    isnull,
    last,
    lit,
    pandas_udf,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
)

from faretide.functions.text import finite_or_null
from faretide.operators.forecasting import MIN_HISTORY, REFIT_EVERY, SEASON
from faretide.operators.series import ROUTE_KEY

# Search grids for the autoregressive, moving-average and seasonal moving-average coefficients.
AR_GRID = (0.0, 0.3, 0.6, 0.8, 0.9, 0.95, 1.0)
MA_GRID = (0.0, 0.2, -0.2, -0.4, -0.6, -0.75, -0.9)
SEASONAL_MA_GRID = (0.0, -0.3, -0.55, -0.7, -0.8, -0.9)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def seasonal_arima_walkforward(
    ts: DataFrame,
    min_history: int = MIN_HISTORY,
    refit_every: int = REFIT_EVERY,
    keys: Sequence[str] = ROUTE_KEY,
) -> DataFrame:
    """Return each series from row index `min_history` onward, with `fcst_arima` and `fit_failed`.

    If no model gives a finite forecast, the row is flagged and falls back to the last finite price.
    The recursion cannot be expressed as a window function, so each series is fitted with NumPy in a
    pandas UDF. A series has at most one row per calendar day.
    """

    @pandas_udf("array<double>")
    def forecast_udf(days: pd.Series, prices: pd.Series) -> pd.Series:
        return pd.Series(
            [
                _walk_forward(d, p, min_history, refit_every)
                for d, p in zip(days, prices)
            ]
        )

    # Series are small but slow to fit, so set the partition count to prevent size-based coalescing.
    num_partitions = int(ts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    days = transform("points.date", lambda day: unix_date(day))
    fitted = (
        ts.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct("date", "price"))).alias("points"))
        .where(size("points") > min_history)
        .withColumn("forecast", forecast_udf(days, "points.price"))
        .select(
            *keys, posexplode(arrays_zip("points", "forecast")).alias("index", "row")
        )
        .select(
            *keys,
            "index",
            "row.points.*",
            finite_or_null(col("row.forecast")).alias("forecast"),
        )
    )
    history_window = (
        Window.partitionBy(*keys)
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fallback_price = last(finite_or_null(col("price")), ignorenulls=True).over(
        history_window
    )
    output_cols = {
        "fcst_arima": coalesce("forecast", fallback_price, lit(0.0)),
        "fit_failed": isnull("forecast"),
    }
    return (
        fitted.withColumns(output_cols)
        .where(col("index") >= min_history)
        .drop("index", "forecast")
    )


def _walk_forward(
    days: np.ndarray, prices: np.ndarray, min_history: int, refit_every: int
) -> np.ndarray:
    """Forecast each row from `min_history` onward with the best candidate at the latest refit."""
    prices = np.where(np.isfinite(prices), prices, np.nan)
    best_forecasts = np.full(len(prices), np.nan)
    with np.errstate(over="ignore", invalid="ignore"):
        forecasts = _candidate_forecasts(days, prices)
        losses = np.nancumsum((prices[:, None] - forecasts) ** 2, axis=0)
    for refit in range(min_history, len(prices), refit_every):
        best = losses[refit - 1].argmin()
        if np.isfinite(losses[refit - 1, best]):
            best_forecasts[refit : refit + refit_every] = forecasts[
                refit : refit + refit_every, best
            ]
    return best_forecasts


def _candidate_forecasts(days: np.ndarray, prices: np.ndarray) -> np.ndarray:
    """Return one-step forecasts, with one row per price and one column per candidate model.

    Missing days are imputed with their forecast. Long gaps are shortened by whole weeks, which
    keeps weekdays aligned.
    """
    ar, ma, seasonal_ma = np.array(
        list(itertools.product(AR_GRID, MA_GRID, SEASONAL_MA_GRID))
    ).T
    time_indices = SEASON + np.concatenate(
        [[0], np.cumsum((np.diff(days) - 1) % SEASON + 1)]
    )
    observed = np.full(time_indices[-1] + 1, np.nan)
    observed[time_indices] = prices

    # The innovations algorithm ramps the seasonal coefficient up to its full weight week by week,
    # so that long-memory models are not penalised for the initial conditions of the series.
    weeks = np.arange(len(observed) // SEASON + 1)[:, None]
    seasonal_coefs = (
        seasonal_ma
        * (1 - seasonal_ma ** (2 * weeks))
        / (1 - seasonal_ma ** (2 * weeks + 2))
    )

    level = np.full((len(observed), len(ar)), prices[0])
    forecast = level.copy()
    residual = np.zeros_like(level)
    for t in range(SEASON + 1, len(observed)):
        week_ago = t - SEASON
        forecast[t] = (
            level[week_ago]
            + ar * (level[t - 1] - level[week_ago - 1])
            + ma * residual[t - 1]
            + seasonal_coefs[max(0, t // SEASON - 2)]
            * (residual[week_ago] + ma * residual[week_ago - 1])
        )
        level[t] = forecast[t] if np.isnan(observed[t]) else observed[t]
        residual[t] = level[t] - forecast[t]
    return forecast[time_indices]
