"""Exact running sums and minima over groups of any size.

These are the basis for ranks, quantiles, ROC curves and false discovery rate control.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, least, zeroifnull

from faretide.operators.joins import join_null_safe
from faretide.operators.skew import SLICE, apply_by_group_size, assign_range_slices
from faretide.scratch import materialize


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order: Column,
    sums: Sequence[str] = (),
    minima: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates of non-null columns by `order`, which must be unique within a group.

    Each column `c` in `sums` gets `cum_c`, its cumulative sum including the current row, and
    `total_c`, its group total. Each column in `minima` gets `min_c`, its running minimum.

    A group too large for one task is range-partitioned into slices. Each slice is aggregated
    independently and then adjusted with offsets from the other slices.
    """

    def accumulate(
        group_df: DataFrame, partition_cols: Sequence[str] = keys
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return group_df.withColumns(
            {f"cum_{c}": F.sum(c).over(running_window) for c in sums}
            | {f"total_{c}": F.sum(c).over(full_window) for c in sums}
            | {f"min_{c}": F.min(c).over(running_window) for c in minima}
        )

    def accumulate_in_slices(group_df: DataFrame) -> DataFrame:
        sliced = assign_range_slices(group_df, [*keys, order])
        partials = accumulate(sliced, [*keys, SLICE])
        # Safe to broadcast: only a slice's first and last groups can span other slices, so there
        # are at most two rows per slice.
        offsets = broadcast(_compute_slice_offsets(sliced, keys, sums, minima))
        adjusted = join_null_safe(
            partials, offsets, [*keys, SLICE], "left"
        ).withColumns(
            {f"cum_{c}": col(f"cum_{c}") + zeroifnull(f"_before_{c}") for c in sums}
            | {f"total_{c}": coalesce(f"_overall_{c}", f"total_{c}") for c in sums}
            | {f"min_{c}": least(f"min_{c}", f"_before_{c}") for c in minima}
        )
        return adjusted.select(*partials.columns).drop(SLICE)

    return apply_by_group_size(materialize(df), keys, accumulate, accumulate_in_slices)


def _compute_slice_offsets(
    sliced: DataFrame, keys: Sequence[str], sums: Sequence[str], minima: Sequence[str]
) -> DataFrame:
    """Return preceding-slice aggregates and group totals for each slice of a multi-slice group."""
    per_slice = sliced.groupBy(*keys, SLICE).agg(
        *[F.sum(c).alias(c) for c in sums], *[F.min(c).alias(c) for c in minima]
    )
    window = Window.partitionBy(*keys).orderBy(SLICE)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = per_slice.select(
        *keys,
        SLICE,
        count("*").over(full_window).alias("_slices"),
        *[F.sum(c).over(preceding_window).alias(f"_before_{c}") for c in sums],
        *[F.sum(c).over(full_window).alias(f"_overall_{c}") for c in sums],
        *[F.min(c).over(preceding_window).alias(f"_before_{c}") for c in minima],
    )
    return offsets.filter(col("_slices") > 1)
