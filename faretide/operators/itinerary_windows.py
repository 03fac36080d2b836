"""Look-back and look-ahead window aggregates over the fares of each itinerary."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnull,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    sqrt,
    try_divide,
    unix_date,
    zeroifnull,
)

from faretide.operators.skew import SLICE, apply_by_group_size, assign_range_slices
from faretide.schemas import MODEL_ITINERARY_KEY
from faretide.scratch import materialize

_DAY = "_day"
_FARE_ORDER = (_DAY, "price")


def with_itinerary_windows(
    fares: DataFrame,
    day_ranges: Mapping[str, tuple[int, int]],
    rolling_rows: int | None = None,
    mark_day_openers: bool = False,
) -> DataFrame:
    """Add per-itinerary window aggregates to each fare, using a single shuffle for all of them.

    `day_ranges` maps each output column to inclusive start and end day offsets from the fare's
    snapshot; the column holds the itinerary's minimum price in that range. With `rolling_rows`,
    `rolling_n`, `rolling_mean` and `rolling_std` cover that many fares up to and including the
    current row, ordered by day and price, and `mark_day_openers` adds an `opens_day` flag for each
    day's first fare in that order. The itinerary and snapshot columns must not be null.
    """

    def process_regular_groups(rows: DataFrame) -> DataFrame:
        if rolling_rows:
            rows = _with_rolling_stats(
                rows, MODEL_ITINERARY_KEY, _FARE_ORDER, rolling_rows
            )
        return rows.withColumns(_min_price_exprs(day_ranges))

    def process_skewed_groups(rows: DataFrame) -> DataFrame:
        # A row ID breaks ties between equal fares. Materialize it to keep it stable across retries.
        indexed = materialize(rows.withColumn("_copy", monotonically_increasing_id()))
        windowed = (
            _with_sliced_rolling_stats(indexed, rolling_rows)
            if rolling_rows
            else indexed
        )
        return (
            _join_daily_min_prices(windowed, indexed, day_ranges)
            if day_ranges
            else windowed
        ).drop("_copy")

    with_day = fares.withColumn(_DAY, unix_date("snapshot_date"))
    result = apply_by_group_size(
        with_day,
        MODEL_ITINERARY_KEY,
        process_regular_groups,
        process_skewed_groups,
        gathered=True,
    ).drop(_DAY)
    return result if mark_day_openers else result.drop("opens_day")


def _with_rolling_stats(
    fares: DataFrame, within: Sequence[str], order: Sequence[str], rows: int
) -> DataFrame:
    """Add the rolling count, mean and sample stddev of the price, and the `opens_day` flag.

    Spark recomputes a sliding aggregate for each row, so arithmetic on lags is much faster.
    The variance uses differences from the current price, which avoids catastrophic cancellation
    and gives exactly 0 for a constant price.
    """
    window = Window.partitionBy(*within).orderBy(*order)
    price = col("price")
    lags = {f"_lag_{k}": lag(price, k).over(window) for k in range(1, rows)}
    lagged_prices = [col(name) for name in lags]
    deltas = [zeroifnull(value - price) for value in lagged_prices]

    n = sum((value.isNotNull().cast("int") for value in lagged_prices), lit(1))
    sum_deltas = sum(deltas, lit(0.0))
    sum_squares = sum(d * d for d in deltas)
    stats = {
        "rolling_n": n,
        "rolling_mean": sum(map(zeroifnull, lagged_prices), price) / n,
        "rolling_std": sqrt(
            try_divide(n * sum_squares - sum_deltas * sum_deltas, n * (n - 1))
        ),
    }
    first_of_day = {"opens_day": ~lag(_DAY).over(window).eqNullSafe(col(_DAY))}
    return fares.withColumns(lags | first_of_day).withColumns(stats).drop(*lags)


def _min_price_exprs(day_ranges: Mapping[str, tuple[int, int]]) -> dict[str, Column]:
    window = Window.partitionBy(*MODEL_ITINERARY_KEY).orderBy(_DAY)
    return {
        name: F.min("price").over(window.rangeBetween(*bounds))
        for name, bounds in day_ranges.items()
    }


def _with_sliced_rolling_stats(indexed: DataFrame, rows: int) -> DataFrame:
    """Compute rolling stats per range slice, overlapping with the last rows of preceding slices."""
    order = [*_FARE_ORDER, "_copy"]
    sliced = assign_range_slices(indexed, [*MODEL_ITINERARY_KEY, *order])
    desc_window = Window.partitionBy(SLICE).orderBy(
        *map(desc, [*MODEL_ITINERARY_KEY, *order])
    )
    ranked = sliced.withColumn("_from_end", row_number().over(desc_window))
    # A slice may be shorter than the frame, so copy trailing rows to all slices that may need them.
    target_slices = sequence(col(SLICE) + 1, col(SLICE) + rows - col("_from_end"))
    overlap = ranked.filter(col("_from_end") < rows).withColumn(
        SLICE, explode(target_slices)
    )
    return (
        sliced.unionByName(overlap, allowMissingColumns=True)
        .transform(_with_rolling_stats, [*MODEL_ITINERARY_KEY, SLICE], order, rows)
        .filter(isnull("_from_end"))
        .drop(SLICE, "_from_end")
    )


def _join_daily_min_prices(
    target: DataFrame, fares: DataFrame, day_ranges: Mapping[str, tuple[int, int]]
) -> DataFrame:
    """Compute windowed minimum prices on one row per itinerary and day, then join to `target`."""
    join_keys = [*MODEL_ITINERARY_KEY, _DAY]
    daily = fares.groupBy(*join_keys).agg(F.min("price").alias("price"))
    min_prices = materialize(
        daily.withColumns(_min_price_exprs(day_ranges)).drop("price")
    )
    return target.join(min_prices, join_keys).select(*target.columns, *day_ranges)
