"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    collect_list,
    count,
    date_sub,
    explode,
    floor,
    get,
    isnotnull,
    log1p,
    sequence,
    signum,
    size,
    sort_array,
    when,
)

from faretide.operators.running import with_running
from faretide.operators.skew import apply_by_group_size
from faretide.scratch import materialize

# Relative bucket width in `trailing_medians`. It affects performance only, never the result.
_BUCKET_WIDTH = 0.002


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles of the non-null values in each group.

    `quantiles` maps output column names to probabilities. Groups with only nulls are omitted.
    """

    def compute_by_array(group_df: DataFrame) -> DataFrame:
        groups = group_df.groupBy(*keys).agg(
            sort_array(collect_list(value_col)).alias("_sorted")
        )
        return groups.select(
            *keys, *[_quantile_in_array(q).alias(name) for name, q in quantiles.items()]
        )

    def compute_by_rank(group_df: DataFrame) -> DataFrame:
        counts = group_df.groupBy(*keys, value_col).agg(count("*").alias("n"))
        return quantiles_from_counts(counts, keys, value_col, quantiles)

    non_null_df = df.select(*keys, value_col).filter(isnotnull(value_col))
    return apply_by_group_size(non_null_df, keys, compute_by_array, compute_by_rank)


def quantiles_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute `exact_quantiles` from a frequency table with a count `n` per distinct value.

    Values are looked up by rank, so no group is ever held in memory.
    """
    ranked = with_running(counts, keys, asc(value_col), sums=["n"])
    agg_exprs = [
        _quantile_by_rank(value_col, q).alias(name) for name, q in quantiles.items()
    ]
    return ranked.groupBy(*keys).agg(*agg_exprs)


def trailing_medians(
    df: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    days: int,
) -> DataFrame:
    """Compute the exact `median` of the values 1 to `days` days before each target key and date.

    Each value falls in many trailing windows. To avoid replicating it to all of them, each window
    is first aggregated into narrow buckets, and only those containing the median are expanded.
    """
    x = col(value_col)
    n = col("n")
    target_keys = [*keys, date_col]
    grouped = df.filter(x.isNotNull()).groupBy(
        *keys, col(date_col).alias("_seen"), value_col
    )
    bucket = floor(signum(x) * log1p(F.abs(x)) / _BUCKET_WIDTH)
    counts = materialize(
        grouped.agg(count("*").alias("n")).withColumn("_bucket", bucket)
    )

    def aggregate_history(
        target_df: DataFrame, history_df: DataFrame, grain: str
    ) -> DataFrame:
        lookback_date = explode(
            sequence(date_sub(date_col, days), date_sub(date_col, 1))
        )
        exploded = target_df.withColumn("_seen", lookback_date)
        joined = exploded.join(
            history_df, [name for name in exploded.columns if name != date_col]
        )
        return joined.groupBy(*target_keys, col(grain).alias("_grain")).agg(*agg_exprs)

    agg_exprs = (F.min(x).alias(value_col), F.sum(n).alias("n"))
    daily_buckets = counts.groupBy(*keys, "_seen", "_bucket").agg(*agg_exprs)
    histogram = aggregate_history(
        targets.select(*target_keys), daily_buckets, "_bucket"
    )
    ranked = with_running(histogram, target_keys, asc("_grain"), sums=["n"])
    has_median = (col("total_n") / 2).between(col("cum_n") - n, col("cum_n"))
    median_buckets = ranked.filter(has_median).select(
        *target_keys, col("_grain").alias("_bucket")
    )

    # Other buckets only contribute counts to the ranking, so their minimum can represent them.
    collapsed = ranked.filter(~has_median).select(*target_keys, value_col, n)
    expanded = aggregate_history(median_buckets, counts, value_col).drop("_grain")
    return quantiles_from_counts(
        collapsed.unionByName(expanded), target_keys, value_col, {"median": 0.5}
    )


def _quantile_in_array(q: float) -> Column:
    position = (size("_sorted") - 1) * q
    lower, upper = (
        get("_sorted", index.cast("int")) for index in _bounding_ranks(position)
    )
    return _interpolate(lower, upper, position)


def _quantile_by_rank(value_col: str, q: float) -> Column:
    position = (col("total_n") - 1) * q
    lower, upper = (
        F.min(when(col("cum_n") > i, col(value_col))) for i in _bounding_ranks(position)
    )
    return _interpolate(lower, upper, F.max(position))


def _bounding_ranks(position: Column) -> tuple[Column, Column]:
    return floor(position), ceil(position)


def _interpolate(lower: Column, upper: Column, position: Column) -> Column:
    weight = position - floor(position)
    return when(lower == upper, lower).otherwise((1 - weight) * lower + weight * upper)
