"""Queries that forecast each route's daily median fare and evaluate the forecasts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from faretide.jobs import forecast
from faretide.operators import backtesting, bayesian_weekly, forecasting, series
from faretide.plans.data import fact, table_path
from faretide.scratch import scratch_path


def _forecast_with_actuals(
    method: Callable[[DataFrame], DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    return method(daily_median_series(spark, data_dir)).withColumnRenamed(
        "price", "actual"
    )


def daily_median_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median price per route and snapshot date."""
    return series.daily_median_series(fact(spark, data_dir))


def approx_daily_median_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the daily median series using quantile sketches."""
    return series.approx_daily_median_series(fact(spark, data_dir))


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing date ranges in each route's price history."""
    return series.snapshot_gaps(fact(spark, data_dir))


def seasonal_naive_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each day using the price one week earlier, tolerating missing days."""
    return forecasting.baseline_forecast(daily_median_series(spark, data_dir))


def baseline_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of route-days with a baseline forecast and how many use the fallback."""
    return forecasting.forecast_coverage(seasonal_naive_baseline(spark, data_dir))


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's daily error, rolling medians and win flag."""
    return backtesting.backtest(seasonal_naive_baseline(spark, data_dir))


def backtest_by_lead_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's error metrics per route and lead-time band."""
    return backtesting.backtest_by_lead_band(fact(spark, data_dir))


def moving_average_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each day using the mean of the previous seven days."""
    return _forecast_with_actuals(forecasting.moving_average_forecast, spark, data_dir)


def weekly_walkforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each day using a constant level with weekly seasonality, refitted every 30 rows."""
    return _forecast_with_actuals(forecasting.weekly_walkforward, spark, data_dir)


def bayesian_weekly_walkforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bayesian weekly forecasts with 80% prediction intervals calibrated on past errors."""
    forecast_df = bayesian_weekly.bayesian_weekly_walkforward(
        daily_median_series(spark, data_dir)
    )
    return bayesian_weekly.calibrate_prediction_interval(forecast_df).withColumnRenamed(
        "price", "actual"
    )


def seasonal_arima_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-step-ahead forecasts from a seasonal ARIMA model fitted per route."""
    source = table_path(data_dir, "fares_fact")
    return forecast.backtest_arima(spark, source, scratch_path(spark, "arima"))


def forecast_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily backtest results for the baseline and weekly forecasts."""
    source = table_path(data_dir, "fares_fact")
    return forecast.backtest_forecasts(
        spark, source, scratch_path(spark, "forecast")
    ).detail


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both forecasts' error metrics and the baseline's win rate per route."""
    source = table_path(data_dir, "fares_fact")
    return forecast.backtest_forecasts(
        spark, source, scratch_path(spark, "forecast")
    ).summary


def compare_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline, moving-average and weekly forecast errors on the same dates."""
    forecasts = (
        seasonal_naive_baseline(spark, data_dir)
        .transform(forecasting.moving_average_forecast)
        .transform(forecasting.weekly_walkforward)
    )
    forecast_columns = {
        "seasonal_naive": "fcst_baseline",
        "moving_average": "fcst_moving_avg",
        "weekly": "fcst_weekly",
    }
    return backtesting.compare_forecasts(forecasts, forecast_columns)


def fitted_forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's ARIMA and Bayesian forecasts with the baseline on the same dates."""
    source = table_path(data_dir, "fares_fact")
    return forecast.compare_fitted_forecasts(
        spark, source, scratch_path(spark, "forecast")
    )


def forecast_next_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the seven days after each route's latest snapshot."""
    return forecasting.forecast_next_week(daily_median_series(spark, data_dir))
