"""A Bayesian model with a constant level and weekly seasonality, solved in closed form.

The model is the trendless case of Taylor and Letham (2018), "Forecasting at scale". Prices are
scaled by their maximum absolute value and modelled as a level plus a weekly Fourier series of order
three, with normal priors on all seven coefficients and a half-normal prior on the noise.

The seven coefficients are equivalent to seven weekday means. Their prior precision is a multiple of
the identity plus a constant, so the Sherman-Morrison formula gives the posterior from counts and
sums per weekday. These are window aggregates, so the computation runs entirely in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    nullifzero,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from faretide.operators.forecasting import (
    MIN_HISTORY,
    REFIT_EVERY,
    SEASON,
    training_window,
    with_refit_schedule,
)
from faretide.operators.series import ROUTE_KEY, daily_window

# Prior standard deviations, in units of the largest training price.
LEVEL_PRIOR = 5.0
SEASONALITY_PRIOR = 10.0
NOISE_PRIOR = 0.5

# Variance floor that keeps the posterior defined when the weekday means fit a series exactly.
MIN_NOISE_VARIANCE = 1e-12


def bayesian_weekly_walkforward(
    ts: DataFrame,
    min_history: int = MIN_HISTORY,
    refit_every: int = REFIT_EVERY,
    seasonality_prior: float = SEASONALITY_PRIOR,
    interval: float = 0.8,
    keys: Sequence[str] = ROUTE_KEY,
) -> DataFrame:
    """Add the posterior mean `fcst_bayes` and its prediction interval `fcst_lower`, `fcst_upper`.

    Refits follow the schedule of `weekly_walkforward`. A smaller `seasonality_prior` shrinks the
    weekday means towards their common level.
    """
    window = training_window(*keys)
    price, weekday = col("price"), F.weekday("date")
    weekday_prices = [when(weekday == day, price) for day in range(SEASON)]
    scale = coalesce(nullifzero(F.max(F.abs(price)).over(window)), lit(1.0))
    fitted = (
        with_refit_schedule(ts, min_history, refit_every, keys)
        .withColumns(
            {
                "_scale": scale,
                "_counts": array(*[count(p).over(window) for p in weekday_prices]),
                "_sums": array(
                    *[zeroifnull(F.sum(p).over(window)) / scale for p in weekday_prices]
                ),
                "_squares": F.sum(price * price).over(window) / (scale * scale),
            }
        )
        .withColumn("_noise", _estimate_noise_variance())
        .withColumn("_posterior", _weekday_posterior(weekday, seasonality_prior))
    )
    mean = when(isnotnull("n_train"), col("_posterior.mean") * col("_scale"))
    stddev = sqrt(col("_posterior.variance") + col("_noise")) * col("_scale")
    margin = NormalDist().inv_cdf((1 + interval) / 2) * stddev
    forecast_cols = {
        "fcst_bayes": mean,
        "fcst_lower": mean - margin,
        "fcst_upper": mean + margin,
    }
    temp_cols = ("_scale", "_counts", "_sums", "_squares", "_noise", "_posterior")
    return fitted.withColumns(forecast_cols).drop(*temp_cols)


def calibrate_prediction_interval(
    forecast: DataFrame,
    interval: float = 0.8,
    days: int = 14,
    keys: Sequence[str] = ROUTE_KEY,
) -> DataFrame:
    """Widen the prediction interval to reach `interval` coverage over the previous `days` days.

    The model's own interval assumes a constant level and is too narrow when the level drifts. The
    margin is a conformal quantile of earlier walk-forward errors, excluding the current day.
    """
    abs_error = F.abs(col("price") - col("fcst_bayes"))
    past_errors = sort_array(
        collect_list(abs_error).over(daily_window(keys).rangeBetween(-days, -1))
    )
    n = size("_errors")
    margin = get("_errors", (least(ceil((n + 1) * interval), n) - 1).cast("int"))
    bounds = {
        "fcst_lower": least("fcst_lower", col("fcst_bayes") - margin),
        "fcst_upper": greatest("fcst_upper", col("fcst_bayes") + margin),
    }
    return (
        forecast.withColumn("_errors", past_errors).withColumns(bounds).drop("_errors")
    )


def _estimate_noise_variance() -> Column:
    """Return the MAP estimate of the noise variance, given residuals from the weekday means."""
    counts = col("_counts")
    sums = col("_sums")
    n = col("n_train").cast("double")
    explained_ss = sum(
        sums[d] * sums[d] / greatest(counts[d], lit(1)) for d in range(SEASON)
    )
    residual_ss = greatest(col("_squares") - explained_ss, lit(0.0))
    variance = 2 * residual_ss / (n + sqrt(n * n + 4 * residual_ss / NOISE_PRIOR**2))
    return greatest(variance, lit(MIN_NOISE_VARIANCE))


def _weekday_posterior(weekday: Column, seasonality_prior: float) -> Column:
    """Return the posterior `mean` and `variance` of one weekday's scaled price."""
    diagonal = 2 / (SEASON * seasonality_prior**2)
    constant = (1 / (SEASON * LEVEL_PRIOR**2) - diagonal) / SEASON
    counts = col("_counts")
    sums = col("_sums")
    noise = col("_noise")

    def weight(day: Column | int) -> Column:
        return 1 / (counts[day] + diagonal * noise)

    rank_one_coef = (
        constant * noise / (1 + constant * noise * sum(map(weight, range(SEASON))))
    )
    correction = rank_one_coef * sum(sums[day] * weight(day) for day in range(SEASON))
    return struct(
        (weight(weekday) * (sums[weekday] - correction)).alias("mean"),
        (noise * weight(weekday) * (1 - rank_one_coef * weight(weekday))).alias(
            "variance"
        ),
    )
