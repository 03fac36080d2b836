"""Tests for the forecasting models and their backtests."""

import random
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, isnotnull

from faretide.jobs.forecast import backtest_arima
from faretide.operators import backtesting, forecasting
from faretide.operators.arima import seasonal_arima_walkforward
from faretide.operators.bayesian_weekly import (
    bayesian_weekly_walkforward,
    calibrate_prediction_interval,
)
from faretide.plans import forecasts
from faretide.sources.files import read_csv_text
from tests.helpers import (
    assert_rows_equal,
    column,
    day,
    make_fact_df,
    make_fare,
    make_df,
    make_series_df,
)


def generate_noisy_weekly_series(days, seed=1):
    rng = random.Random(seed)
    return {d: 300 + 12 * (d % 7) + rng.gauss(0, 9) for d in days}


def test_seasonal_naive_nearest_breaks_ties_by_earlier_date(spark):
    forecast_df = forecasting.seasonal_naive_nearest(
        make_series_df(spark, a={0: 100, 2: 102, 8: 108, 9: 109})
    )
    assert column(forecast_df, "baseline_7d_nn", "date") == [None, None, 100, 102]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(-5, 500), min_size=20),
    st.integers(0, 3),
)
def test_window_functions_match_pandas(spark, prices, tolerance):
    series = pd.Series(
        {pd.Timestamp(day(d)): float(p) for d, p in prices.items()}
    ).sort_index()
    medians = series.rolling("30D", min_periods=7).median()
    nearest_days = [
        min(
            (e for e in prices if abs(d - 7 - e) <= tolerance),
            key=lambda e: (abs(d - 7 - e), e),
            default=None,
        )
        for d in sorted(prices)
    ]
    baseline_df = forecasting.seasonal_naive_nearest(
        make_series_df(spark, a=prices), tolerance_days=tolerance
    )
    result_df = backtesting.rolling_median(baseline_df, "price", "median").orderBy(
        "date"
    )
    expected = [
        (prices.get(e), None if pd.isna(m) else m)
        for e, m in zip(nearest_days, medians)
    ]
    assert_rows_equal(
        result_df.select("baseline_7d_nn", "median"), expected, ordered=True
    )


def test_mape_excludes_zero_prices(spark):
    rows = [
        ("a", day(0), 100, 110),
        ("a", day(1), 0, 10),
        ("a", day(2), 200, 180),
        ("a", day(3), 1, None),
    ]
    backtest_df = make_df(
        spark, rows, "route string, date date, actual double, fcst_baseline double"
    )
    assert_rows_equal(
        backtesting.kpis_by_route(backtest_df), [("a", 40 / 3, 10.0, 3, day(0), day(2))]
    )


def build_fourier_design_matrix(days):
    angles = 2 * np.pi * np.outer(days, [1, 2, 3]) / 7
    return np.column_stack([np.ones(len(days)), np.sin(angles), np.cos(angles)])


def test_weekday_means_match_fourier_regression(spark):
    prices = generate_noisy_weekly_series(d for d in range(150) if d % 11)
    days = np.array(list(prices))
    values = np.array(list(prices.values()))
    expected = [None] * 100
    for train_size in (100, 130):
        coefficients = np.linalg.lstsq(
            build_fourier_design_matrix(days[:train_size]), values[:train_size]
        )[0]
        expected += list(
            build_fourier_design_matrix(days[train_size : train_size + 30])
            @ coefficients
        )
    forecast_df = forecasting.weekly_walkforward(make_series_df(spark, a=prices))
    assert column(forecast_df, "fcst_weekly", "date") == pytest.approx(expected)


def test_unseen_weekday_falls_back_to_overall_mean(spark):
    forecast_df = forecasting.weekly_walkforward(
        make_series_df(spark, a={0: 10, 1: 20, 7: 99, 9: 99}), min_history=2
    )
    assert column(forecast_df, "fcst_weekly", "date") == [None, None, 10, 15]


@pytest.mark.parametrize("prior", [10.0, 0.005])
def test_closed_form_matches_bayesian_regression(spark, prior):
    prices = generate_noisy_weekly_series(
        d for d in range(140) if d % 7 != 3 or d > 120
    )
    days = np.array(list(prices))
    values = np.array(list(prices.values()))
    scale = values[:100].max()
    x = build_fourier_design_matrix(days[:100])
    y = values[:100] / scale
    x_test = build_fourier_design_matrix(days[100:])
    rss = np.sum((y - x @ np.linalg.lstsq(x, y, rcond=1e-9)[0]) ** 2)
    noise_variance = np.roots([1 / 0.5**2, 100, -rss]).max()
    covariance = np.linalg.inv(
        x.T @ x / noise_variance + np.diag([5.0**-2] + [prior**-2] * 6)
    )
    mean = x_test @ covariance @ x.T @ y / noise_variance * scale
    margin = (
        NormalDist().inv_cdf(0.9)
        * np.sqrt(np.diag(x_test @ covariance @ x_test.T) + noise_variance)
        * scale
    )

    forecast_df = bayesian_weekly_walkforward(
        make_series_df(spark, a=prices), seasonality_prior=prior
    )
    expected = [(None,) * 3] * 100 + np.column_stack(
        [mean, mean - margin, mean + margin]
    ).tolist()
    result_df = forecast_df.orderBy("date").select(
        "fcst_bayes", "fcst_lower", "fcst_upper"
    )
    assert_rows_equal(result_df, expected, ordered=True, tolerance=1e-6)


@pytest.mark.parametrize(
    ("method", "name"),
    [
        (bayesian_weekly_walkforward, "fcst_bayes"),
        (seasonal_arima_walkforward, "fcst_arima"),
    ],
)
def test_constant_series_are_forecast_exactly(spark, method, name):
    series_df = make_series_df(
        spark, flat=dict.fromkeys(range(110), 250), free=dict.fromkeys(range(110), 0)
    )
    forecast_df = method(series_df).where(isnotnull(name))
    assert_rows_equal(
        forecast_df.select("route", name), [("flat", 250.0)] * 10 + [("free", 0.0)] * 10
    )


@pytest.mark.parametrize(
    ("method", "name"),
    [
        (forecasting.baseline_forecast, "fcst_baseline"),
        (forecasting.moving_average_forecast, "fcst_moving_avg"),
        (forecasting.weekly_walkforward, "fcst_weekly"),
        (bayesian_weekly_walkforward, "fcst_bayes"),
        (seasonal_arima_walkforward, "fcst_arima"),
    ],
)
def test_forecasts_do_not_leak_current_or_future_prices(spark, method, name):
    prices = generate_noisy_weekly_series(range(170))
    perturbed_prices = {
        d: price * 40 if d >= 130 else price for d, price in prices.items()
    }
    forecast_df = method(make_series_df(spark, a=prices, b=perturbed_prices)).where(
        col("date") <= day(130)
    )
    rows = forecast_df.orderBy("date").collect()
    original, perturbed = (
        [row[name] for row in rows if row.route == route] for route in "ab"
    )
    assert original == perturbed and original[-1] is not None


def test_arima_error_is_near_noise_floor_on_seasonal_series_with_gaps(spark):
    rng, drift, prices = random.Random(5), 0.0, {}
    for d in range(400):
        drift = 0.9 * drift + rng.gauss(0, 5)
        prices[d] = 300 + 40 * (d % 7 > 4) + drift
    observed = {d: price for d, price in prices.items() if d % 31 and not 200 < d < 217}
    forecast_df = seasonal_arima_walkforward(
        make_series_df(
            spark, a=observed, short=generate_noisy_weekly_series(range(100))
        )
    )
    errors = [row.price - row.fcst_arima for row in forecast_df.collect()]
    assert len(errors) == len(observed) - 100
    assert np.std(errors) < 5 * 1.3


def test_arima_fit_failure_is_reported_without_blocking_other_routes(spark, tmp_path):
    fares = [
        make_fare(d, price, "OKA-YYY")
        for d, price in generate_noisy_weekly_series(range(105)).items()
    ]
    fares += [
        make_fare(d, price * 1e200, "HUG-EEE")
        for d, price in generate_noisy_weekly_series(range(105)).items()
    ]
    make_fact_df(spark, fares).write.parquet(str(tmp_path / "fact"))
    detail_df = backtest_arima(spark, str(tmp_path / "fact"), str(tmp_path))
    assert np.isfinite(column(detail_df, "fcst_arima")).sum() == 10
    assert_rows_equal(
        read_csv_text(spark, str(tmp_path / "arima_failures.csv")), [("HUG-EEE", "5")]
    )


def test_arima_outperforms_baseline_on_sample_data(spark, data_dir):
    summary = forecasts.fitted_forecast_summary(spark, data_dir).toPandas()
    detail = forecasts.seasonal_arima_backtest(spark, data_dir).toPandas()
    arima_error = (detail.actual - detail.fcst_arima).abs().sum()
    assert summary.mae_arima @ summary.n_obs == pytest.approx(arima_error)
    assert 0 < arima_error < summary.mae_baseline @ summary.n_obs
    assert summary.mae_bayes.notna().all()


def test_calibration_restores_interval_coverage_under_level_drift(spark):
    rng = np.random.default_rng(0)
    random_walks = (
        300 + rng.normal(0, 2, (40, 220)).cumsum(axis=1) + rng.normal(0, 8, (40, 220))
    )
    series_df = make_series_df(
        spark,
        **{f"r{i}": dict(enumerate(w.tolist())) for i, w in enumerate(random_walks)},
    )
    coverage = avg(
        col("price").between(col("fcst_lower"), col("fcst_upper")).cast("int")
    )
    forecast_df = bayesian_weekly_walkforward(series_df)
    assert forecast_df.agg(coverage).first()[0] < 0.7
    assert calibrate_prediction_interval(forecast_df).agg(coverage).first()[
        0
    ] == pytest.approx(0.8, abs=0.05)
