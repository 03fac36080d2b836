"""Backtest forecasts against actual prices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from faretide.functions.numeric import median_of_sorted
from faretide.operators.cleaning import DATE_COLUMNS, drop_incomplete
from faretide.operators.enrichment import with_lead_band
from faretide.operators.forecasting import baseline_forecast
from faretide.operators.series import ROUTE_KEY, daily_window, daily_median_series

DETAIL_COLUMNS = (
    "route",
    "date",
    "actual",
    "fcst_baseline",
    "fcst_weekly",
    "median_30d",
)


def rolling_median(
    df: DataFrame,
    col: str,
    out: str,
    days: int = 30,
    min_periods: int = 7,
    keys: Sequence[str] = ROUTE_KEY,
) -> DataFrame:
    """Add the median of `col` over the trailing `days` days, or null below `min_periods` values."""
    window_values = sort_array(
        collect_list(col).over(daily_window(keys).rangeBetween(1 - days, 0))
    )
    median = when(size(out) >= min_periods, median_of_sorted(F.col(out)))
    return df.withColumn(out, window_values).withColumn(out, median)


def with_win_flag(backtest_df: DataFrame, keys: Sequence[str] = ROUTE_KEY) -> DataFrame:
    """Add `win_flag`: whether `abs_error` is at most its rolling median. False during warm-up."""
    with_median = rolling_median(
        backtest_df, "abs_error", "median_abs_err_30d", keys=keys
    )
    is_win = F.col("abs_error") <= F.col("median_abs_err_30d")
    return with_median.withColumn("win_flag", coalesce(is_win, lit(False)))


def backtest(ts: DataFrame, keys: Sequence[str] = ROUTE_KEY) -> DataFrame:
    """Add errors and rolling medians to `baseline_forecast` output, dropping null forecasts."""
    scored = (
        drop_incomplete(ts, ["fcst_baseline"])
        .drop("baseline_7d", "baseline_7d_nn")
        .withColumnRenamed("price", "actual")
        .withColumn("abs_error", F.abs(F.col("actual") - F.col("fcst_baseline")))
    )
    return with_win_flag(
        rolling_median(scored, "actual", "median_30d", keys=keys), keys
    )


def stage_summary(fact: DataFrame) -> DataFrame:
    """Return the row count, route count and date range of each pipeline stage.

    Whether a day has a baseline depends only on which days exist, so one count per route and day
    covers all four stages (fact, complete, series and backtest) without computing medians.
    """
    is_complete = least(*[isnotnull(name) for name in ("price", *DATE_COLUMNS)])
    daily_counts = fact.groupBy("route", F.col("snapshot_date").alias("date")).agg(
        count("*").alias("fact"), count_if(is_complete).alias("complete")
    )
    in_series = isnotnull("route") & (F.col("complete") > 0)
    indicator_series = daily_counts.withColumn(
        "price", when(in_series, lit(1).cast("bigint"))
    )
    forecast = baseline_forecast(indicator_series, keys=["route", "price"])
    count_cols = {
        "fact": "fact",
        "complete": "complete",
        "series": "price",
        "backtest": "fcst_baseline",
    }

    def aggregate_route(stage: str, count_col: str) -> Column:
        date = when(F.col(count_col) > 0, F.col("date"))
        metrics = (
            F.sum(count_col).alias("n"),
            F.min(date).alias("first"),
            F.max(date).alias("last"),
        )
        return struct(*metrics).alias(stage)

    def aggregate_stage(stage: str) -> Column:
        return struct(
            lit(stage).alias("stage"),
            zeroifnull(F.sum(f"{stage}.n")).alias("n"),
            count_if(isnotnull("route") & (F.col(f"{stage}.n") > 0)).alias("routes"),
            F.min(f"{stage}.first").alias("first_date"),
            F.max(f"{stage}.last").alias("last_date"),
        )

    route_stats = forecast.groupBy("route").agg(
        *[aggregate_route(stage, col) for stage, col in count_cols.items()]
    )
    return route_stats.agg(
        array(*map(aggregate_stage, count_cols)).alias("stages")
    ).select(inline("stages"))


def _error_metrics(actual: str, pred: str, suffix: str = "") -> list[Column]:
    abs_error = F.abs(F.col(actual) - F.col(pred))
    rel_error = when(F.col(actual) > 0, abs_error / F.col(actual))
    return [
        avg(abs_error).alias(f"mae{suffix}"),
        (100 * avg(rel_error)).alias(f"mape{suffix}"),
    ]


def _period_metrics() -> list[Column]:
    return [
        count("*").alias("n_obs"),
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
    ]


def kpis_by_route(
    backtest_df: DataFrame,
    actual: str = "actual",
    pred: str = "fcst_baseline",
    win_flag: str | None = None,
    keys: Sequence[str] = ROUTE_KEY,
) -> DataFrame:
    """Return MAE, MAPE and the evaluation period per route, in ascending order of MAPE.

    MAPE is a percentage, computed over positive prices only.
    """
    win_rate = [avg(F.col(win_flag).cast("int")).alias("win_rate")] if win_flag else []
    grouped = drop_incomplete(backtest_df, [actual, pred]).groupBy(*keys)
    kpis = grouped.agg(*_error_metrics(actual, pred), *_period_metrics(), *win_rate)
    return kpis.orderBy(asc_nulls_last("mape"), *keys)


def attach_forecast(
    backtest_df: DataFrame, forecast: DataFrame, keys: Sequence[str] = ROUTE_KEY
) -> DataFrame:
    """Left join the new columns of a separately computed forecast, with nulls for missing dates."""
    join_keys = [*keys, "date"]
    new_cols = [name for name in forecast.columns if name not in backtest_df.columns]
    return backtest_df.join(forecast.select(*join_keys, *new_cols), join_keys, "left")


def attach_model_kpis(
    base_kpis: DataFrame,
    model_kpis: DataFrame,
    name: str,
    keys: Sequence[str] = ROUTE_KEY,
) -> DataFrame:
    """Left join `mae_<name>` and `mape_<name>` from a model's `kpis_by_route` output."""
    error_cols = [F.col(metric).alias(f"{metric}_{name}") for metric in ("mae", "mape")]
    return base_kpis.join(model_kpis.select(*keys, *error_cols), list(keys), "left")


def forecast_detail(backtest_df: DataFrame) -> DataFrame:
    """Select the daily export columns from a `backtest` that includes the weekly forecast."""
    return backtest_df.select(*DETAIL_COLUMNS).orderBy("route", "date")


def forecast_summary(backtest_df: DataFrame) -> DataFrame:
    """Return baseline and weekly forecast errors per route, in ascending order of baseline MAPE.

    Each forecast is evaluated on the days it covers.
    """
    summary = backtest_df.groupBy("route").agg(
        *_error_metrics("actual", "fcst_baseline", "_baseline"),
        *_period_metrics(),
        avg(F.col("win_flag").cast("int")).alias("win_rate_baseline"),
        *_error_metrics("actual", "fcst_weekly", "_weekly"),
    )
    return summary.orderBy(asc_nulls_last("mape_baseline"), "route")


def backtest_by_lead_band(fact: DataFrame) -> DataFrame:
    """Return baseline error metrics, treating each route and lead-time band as its own series."""
    keys = ("route", "lead_band")
    series = daily_median_series(with_lead_band(fact), keys)
    scored = backtest(baseline_forecast(series, keys), keys)
    return kpis_by_route(scored, win_flag="win_flag", keys=keys)


def compare_forecasts(ts: DataFrame, methods: Mapping[str, str]) -> DataFrame:
    """Return error metrics per route and method, over the days where every method has a forecast.

    `methods` maps each method name to its forecast column in `ts`.
    """
    common_days = drop_incomplete(ts, list(methods.values()))
    forecasts = map_from_arrays(lit(list(methods)), array(*methods.values()))
    unpivoted = common_days.select(
        "route", "price", explode(forecasts).alias("method", "forecast")
    )
    grouped = unpivoted.groupBy("route", "method")
    return grouped.agg(count("*").alias("n_obs"), *_error_metrics("price", "forecast"))
