"""Data skew handling: choose plans by group size so no task processes an entire hot key.

Windows and exact medians are cheapest when one task processes a whole group, but a single route or
itinerary may account for a large share of all fares. Such operators provide two exact plans, and
`apply_by_group_size` routes each group to the appropriate one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from faretide.scratch import materialize
from faretide.session import setting

Plan = Callable[[DataFrame], DataFrame]

MAX_GROUP_ROWS = "spark.faretide.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 200_000
ROWS_PER_TASK = "spark.faretide.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000
SLICE = "_slice"

# Expected number of sampled rows for a group at the size limit. A group twice that size is missed
# less than once in 1e25 runs, and a miss only affects performance.
_SAMPLE_ROWS_AT_LIMIT = 200
_MAX_LISTED_GROUPS = 5_000

# Approximate minimum size of a row with a few key columns in Parquet or a shuffle file.
_PACKED_ROW_BYTES = 8


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    default_plan: Plan,
    skew_plan: Plan,
    gathered: bool = False,
) -> DataFrame:
    """Apply `default_plan` to groups that fit in one task, and `skew_plan` to the rest.

    Both plans must give the same result for any group, and every row goes through one of them.
    Sizes are estimated in a job that reads only the key columns, so `df` should be cheap to scan.
    If there are too many hot keys to collect, all groups use `skew_plan`. With `gathered`, the
    input to `default_plan` first goes through `repartition_by_keys`, sized by the same estimate.
    """
    max_group_rows = int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS))
    )
    fraction = min(1.0, _SAMPLE_ROWS_AT_LIMIT / max_group_rows)
    key_hash = xxhash64(lit(0), *keys)
    sizes = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(key_hash.alias("group"))
        .count()
    )
    hot_key_hash = when(col("count") > max_group_rows * fraction, col("group"))
    hot_counts = dict(
        sizes.groupBy(hot_key_hash).agg(F.sum("count")).take(_MAX_LISTED_GROUPS + 2)
    )
    # An empty sample only suggests fewer than 1 / fraction rows, so assume one sampled row.
    n_unskewed_rows = round(hot_counts.pop(None, 1) / fraction)

    def apply_default_plan(group_df: DataFrame) -> DataFrame:
        return default_plan(
            repartition_by_keys(group_df, keys, n_unskewed_rows)
            if gathered
            else group_df
        )

    if not hot_counts:
        return apply_default_plan(df)
    if not keys or len(hot_counts) > _MAX_LISTED_GROUPS:
        return skew_plan(df)
    is_hot_key = key_hash.isin(list(hot_counts))
    return apply_default_plan(df.filter(~is_hot_key)).unionByName(
        skew_plan(df.filter(is_hot_key))
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Hash-partition by `keys`, choosing the partition count from the estimated `n_rows`.

    Spark sizes tasks by compressed bytes and never exceeds the session's shuffle partition count,
    so the memory used by a sort task would otherwise grow with the table.
    """
    n_partitions = _estimate_num_partitions(df.sparkSession, n_rows)
    return (
        df.repartition(n_partitions, *keys)
        if n_partitions > 1
        else df.repartition(*keys)
    )


@contextmanager
def bounded_tasks(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Temporarily size joins and aggregations for about `n_rows`, as `repartition_by_keys` does.

    Narrow rows take many times their compressed size in a hash table. Scan and shuffle partitions
    are therefore smaller than Spark's defaults, and broadcasts are capped at a fraction of a task.
    """
    n_partitions = _estimate_num_partitions(spark, n_rows)
    task_bytes = _get_rows_per_task(spark) * _PACKED_ROW_BYTES
    conf_overrides = {
        "spark.sql.shuffle.partitions": n_partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
        "spark.sql.files.maxPartitionBytes": max(task_bytes, 2**20),
    }
    if not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        conf_overrides["spark.sql.autoBroadcastJoinThreshold"] = task_bytes // 16
    with ExitStack() as stack:
        for key, value in conf_overrides.items() if n_partitions > 1 else ():
            stack.enter_context(setting(spark, key, value))
        yield


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))


def _estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return 1 if the rows fit in one task, otherwise round up to a multiple of the core count."""
    tasks = n_rows / _get_rows_per_task(spark)
    cores = spark.sparkContext.defaultParallelism
    return cores * math.ceil(tasks / cores) if tasks > 1 else 1


def assign_range_slices(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by `order` into similarly sized slices, with the partition ID in `SLICE`.

    There is one slice per shuffle partition, regardless of the value distribution. Tied rows share
    a slice, so `order` should be unique. The result is materialized because Spark would choose
    different range boundaries each time it evaluated the plan.
    """
    n_slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = df.repartitionByRange(n_slices, *order).withColumn(
        SLICE, spark_partition_id()
    )
    return materialize(sliced)
