"""Null-safe joins, as-of joins and top-N selection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, last, struct

from faretide.operators.skew import repartition_by_keys
from faretide.scratch import materialize


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Like `left.join(right, keys, how)`, but null keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    joined = left.join(right.withColumnsRenamed(aliases), conditions, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first `n` rows of each group.

    Spark applies the limit in every map task before the shuffle, so a hot key shuffles at most `n`
    rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_position", row_number)
        .filter(col("_position") <= n)
        .drop("_position")
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_on: str,
    right_on: str,
    how: str = "left",
    n_rows: int = 0,
) -> DataFrame:
    """Join each left row to the latest right row with the same keys, on or before its date.

    `right` must be unique by keys and date; nulls never match. Matches are computed once per
    distinct keys and date, so the window holds at most two rows per calendar day regardless of
    key skew in `left`. They are materialized before the join so that Spark can broadcast them if
    their actual size allows it. For large tables, pass an approximate row count as `n_rows`.
    """
    payload = struct(*[name for name in right.columns if name not in keys])
    candidates = right.select(
        *keys, col(right_on).alias(left_on), payload.alias("_offer")
    )
    left_keys = left.select(*keys, left_on).distinct()
    timeline = candidates.unionByName(left_keys, allowMissingColumns=True).dropna(
        subset=[*keys, left_on]
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(left_on, isnull("_offer"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matches = (
        repartition_by_keys(timeline, keys, n_rows)
        .withColumn("_match", last("_offer", ignorenulls=True).over(window))
        .filter(isnull("_offer") & isnotnull("_match"))
        .select(*keys, left_on, "_match.*")
    )
    return left.join(materialize(matches), [*keys, left_on], how)
