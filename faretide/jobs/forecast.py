"""Backtest forecasts of each route's daily median fare."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, count, isnotnull

from faretide.operators import backtesting
from faretide.operators.arima import seasonal_arima_walkforward
from faretide.operators.bayesian_weekly import bayesian_weekly_walkforward
from faretide.operators.forecasting import (
    MIN_HISTORY,
    REFIT_EVERY,
    baseline_forecast,
    weekly_walkforward,
)
from faretide.operators.profiling import dataset_summary
from faretide.operators.series import daily_median_series
from faretide.scratch import materialize, scope
from faretide.sources.files import export_csv
from faretide.sources.tables import read_fact

log = logging.getLogger(__name__)


class ForecastExports(NamedTuple):
    detail: DataFrame
    summary: DataFrame


@scope()
def backtest_forecasts(
    spark: SparkSession,
    source: str,
    output: str,
    min_history: int = MIN_HISTORY,
    refit_every: int = REFIT_EVERY,
) -> ForecastExports:
    """Backtest the seasonal-naive and weekly forecasts, and export detail and summary reports."""
    fact = read_fact(spark, source)
    series = materialize(daily_median_series(fact))
    forecasts = baseline_forecast(weekly_walkforward(series, min_history, refit_every))
    scored = materialize(backtesting.backtest(forecasts))

    stats = dataset_summary(series, "date").first()
    log.info("%d fares gave %d days on %d routes, from %s to %s", fact.count(), *stats)
    log.info(
        "%.1f%% of those days have a baseline", 100 * scored.count() / max(stats.n, 1)
    )
    return ForecastExports(
        export_csv(
            backtesting.forecast_detail(scored), f"{output}/forecast_detail.csv"
        ),
        export_csv(
            backtesting.forecast_summary(scored), f"{output}/forecast_summary.csv"
        ),
    )


@scope()
def backtest_arima(
    spark: SparkSession,
    source: str,
    output: str,
    min_history: int = MIN_HISTORY,
    refit_every: int = REFIT_EVERY,
) -> DataFrame:
    """Backtest a seasonal ARIMA model per route, and report the routes where fitting failed."""
    series = daily_median_series(read_fact(spark, source))
    forecasts = seasonal_arima_walkforward(series, min_history, refit_every)
    detail = export_csv(
        forecasts.withColumnRenamed("price", "actual"), f"{output}/arima_detail.csv"
    )

    failures_path = f"{output}/arima_failures.csv"
    failures = (
        detail.filter("fit_failed").groupBy("route").agg(count("*").alias("n_days"))
    )
    if n_failed := export_csv(failures, failures_path).count():
        log.warning(
            "the fit failed on %d routes, which are listed in %s",
            n_failed,
            failures_path,
        )
    return detail.drop("fit_failed")


@scope()
def compare_fitted_forecasts(
    spark: SparkSession,
    source: str,
    output: str,
    min_history: int = MIN_HISTORY,
    refit_every: int = REFIT_EVERY,
) -> DataFrame:
    """Export error metrics for the ARIMA, Bayesian and baseline forecasts over the same dates."""
    series = materialize(daily_median_series(read_fact(spark, source)))
    bayesian = bayesian_weekly_walkforward(
        baseline_forecast(series), min_history, refit_every
    )
    arima = seasonal_arima_walkforward(series, min_history, refit_every)
    forecasts = materialize(
        backtesting.attach_forecast(bayesian.filter(isnotnull("n_train")), arima)
    )

    summary = backtesting.kpis_by_route(
        forecasts, "price", "fcst_baseline"
    ).withColumnsRenamed({"mae": "mae_baseline", "mape": "mape_baseline"})
    for model in ("bayes", "arima"):
        model_kpis = backtesting.kpis_by_route(forecasts, "price", f"fcst_{model}")
        summary = backtesting.attach_model_kpis(summary, model_kpis, model)
    sorted_summary = summary.orderBy(asc_nulls_last("mape_baseline"), "route")
    return export_csv(sorted_summary, f"{output}/fitted_forecast_summary.csv")
