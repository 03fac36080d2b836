"""Exact global prefix sums, computed from the totals of a table's range partitions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, zeroifnull

from faretide.llm.documents import shuffle_partitions
from faretide.operators.skew import SLICE, assign_range_slices


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], columns: Mapping[str, Column]
) -> DataFrame:
    """Add the exclusive prefix sum of each expression in `columns`, named by its key.

    Rows are range-partitioned into slices of similar size. Each slice computes local prefix sums
    and offsets them by the totals of the preceding slices. Only those totals, one row per shuffle
    partition, are moved to a single partition.
    """

    def preceding_rows(window) -> Window:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    sliced = assign_range_slices(df, order_by)
    totals = sliced.groupBy(SLICE).agg(
        *[F.sum(c).alias(name) for name, c in columns.items()]
    )
    global_window = preceding_rows(Window.orderBy(SLICE))
    slice_offsets = totals.select(
        SLICE,
        *[zeroifnull(F.sum(name).over(global_window)).alias(name) for name in columns],
    )
    slice_window = preceding_rows(Window.partitionBy(SLICE).orderBy(*order_by))
    return (
        sliced.repartitionById(shuffle_partitions(df), SLICE)
        .join(broadcast(slice_offsets), SLICE)
        .withColumns(
            {
                name: col(name) + zeroifnull(F.sum(c).over(slice_window))
                for name, c in columns.items()
            }
        )
        .drop(SLICE)
    )
