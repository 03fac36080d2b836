"""Merge incoming batches of fares with stored fares."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    least,
    lit,
    struct,
    when,
)

from faretide.operators import cleaning
from faretide.operators.advice import dated_fares, latest_fare
from faretide.operators.joins import join_null_safe
from faretide.schemas import FACT, FARE_KEY, ITINERARY_KEY, RAW_FARES


def unseen_fares(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the rows of `batch` whose key is not in `stored`. Nulls compare equal."""
    return join_null_safe(batch, stored.select(*FARE_KEY), FARE_KEY, "anti")


def merge_fares(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge two deduplicated fact tables, flagging rows found only in `batch` with `is_new`.

    A fare present in both keeps its stored values, but takes the file name that sorts first.
    """
    details = struct("source_name", "route", "lead_time_days")
    joined = join_null_safe(
        stored.select(*FARE_KEY, details.alias("old")),
        batch.select(*FARE_KEY, details.alias("new")),
        FARE_KEY,
        "full",
    )
    resolved = coalesce("old", "new")
    merged_cols = {
        "source_name": least("old.source_name", "new.source_name"),
        "route": resolved["route"],
        "lead_time_days": resolved["lead_time_days"],
    }
    return joined.withColumns(merged_cols).select(
        *FACT.names, isnull("old").alias("is_new")
    )


def diff_fares(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two versions of a fact table, returning each fare's latest source file and `change`."""
    joined = join_null_safe(
        before.select(*FARE_KEY, col("source_name").alias("old")),
        after.select(*FARE_KEY, col("source_name").alias("new")),
        FARE_KEY,
        "full",
    )
    change = (
        when(isnull("old"), "added").when(isnull("new"), "withdrawn").otherwise("kept")
    )
    source_name = coalesce("new", "old").alias("source_name")
    return joined.select(*FARE_KEY, source_name, change.alias("change"))


def merge_latest_fares(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch into a `latest_fare` table; `action` is `inserted`, `updated` or `kept`."""
    latest = latest_fare(stored.unionByName(dated_fares(batch)))
    fare = struct("snapshot_date", "price")
    before = stored.select(*ITINERARY_KEY, fare.alias("before"))
    action = (
        when(isnull("before"), "inserted")
        .when(fare == col("before"), "kept")
        .otherwise("updated")
    )
    return (
        latest.join(before, list(ITINERARY_KEY), "left")
        .withColumn("action", action)
        .drop("before")
    )


def combine_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Deduplicate raw sources into one fact table; `n_<source>` counts a fare's rows per source."""
    unioned = cleaning.union_snapshots(
        cleaning.coerce_types(raw.select(*RAW_FARES.names)).withColumn(
            "source", lit(name)
        )
        for name, raw in sources.items()
    )
    source_counts = [
        count_if(col("source") == name).alias(f"n_{name}") for name in sources
    ]
    fares = (
        cleaning.with_snapshot_date(unioned)
        .groupBy(*FARE_KEY)
        .agg(F.min("source_name").alias("source_name"), *source_counts)
    )
    return cleaning.with_lead_time(cleaning.with_route(fares))


def source_overlap(combined: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Count source rows, deduplicated fares and routes per snapshot date of `combine_sources`."""
    return combined.groupBy("snapshot_date").agg(
        *[F.sum(f"n_{name}").alias(f"n_{name}") for name in sources],
        count("*").alias("n_fact"),
        count_distinct("route").alias("routes"),
    )
