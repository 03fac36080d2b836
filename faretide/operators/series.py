"""Daily price series per route, the input to all forecasts.

A series has one row per key and calendar day, so window partitions stay small regardless of how
many fares a route has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    lag,
    percentile_approx,
    unix_date,
)

from faretide.operators.cleaning import DATE_COLUMNS, drop_incomplete
from faretide.operators.profiling import SKETCH_ACCURACY
from faretide.operators.quantiles import exact_quantiles

ROUTE_KEY = ("route",)


def daily_window(keys: Sequence[str] = ROUTE_KEY) -> WindowSpec:
    """Return a per-series window whose range frames are measured in calendar days."""
    return Window.partitionBy(*keys).orderBy(unix_date("date"))


def filter_complete_fares(fact: DataFrame) -> DataFrame:
    """Keep the fares that have a price and all three dates."""
    return drop_incomplete(fact, ["price", *DATE_COLUMNS])


def _select_observations(fact: DataFrame, keys: Sequence[str] = ROUTE_KEY) -> DataFrame:
    fares = drop_incomplete(filter_complete_fares(fact), keys)
    return fares.select(*keys, col("snapshot_date").alias("date"), "price")


def daily_median_series(fact: DataFrame, keys: Sequence[str] = ROUTE_KEY) -> DataFrame:
    """Return the exact median `price` per key and snapshot `date`, omitting days without fares."""
    return exact_quantiles(
        _select_observations(fact, keys), [*keys, "date"], "price", {"price": 0.5}
    )


def approx_daily_median_series(
    fact: DataFrame, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Approximate `daily_median_series` with fixed-size mergeable sketches, adding fare counts."""
    median = percentile_approx("price", 0.5, accuracy).alias("price")
    return (
        _select_observations(fact)
        .groupBy("route", "date")
        .agg(count("*").alias("n"), median)
    )


def snapshot_gaps(fact: DataFrame) -> DataFrame:
    """Return each range of missing dates between a route's first and last snapshot."""
    route_dates = _select_observations(fact).select("route", "date").distinct()
    previous_date = lag("date").over(daily_window())
    gaps = route_dates.select(
        "route",
        date_add(previous_date, 1).alias("gap_start"),
        date_sub("date", 1).alias("gap_end"),
        (datediff("date", previous_date) - 1).alias("missing_days"),
    )
    return gaps.filter(col("missing_days") > 0)
