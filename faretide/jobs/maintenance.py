"""Idempotent jobs that incrementally update stored tables from batches of raw fares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from faretide.functions.dates import null_safe_isin
from faretide.operators.advice import latest_fare
from faretide.operators.cleaning import build_fact, type_fares
from faretide.operators.merging import merge_fares, merge_latest_fares
from faretide.operators.profiling import snapshot_totals
from faretide.schemas import DATE, DOUBLE, TEXT, build_schema
from faretide.scratch import materialize, scope
from faretide.sources.files import write_parquet
from faretide.sources.partitioned import (
    MONTH_COL,
    PartitionedTable,
    get_fact_table,
    get_monthly_table,
    with_month,
)
from faretide.sources.tables import (
    check_source_not_overwritten,
    read_dataset,
    read_fact,
)

LATEST_FARES = build_schema(
    route=TEXT, depart_date=DATE, snapshot_date=DATE, price=DOUBLE
)


def _read_unaffected_partitions(table: PartitionedTable, batch: DataFrame) -> DataFrame:
    return table.read().filter(
        ~null_safe_isin(col(table.partition_by), table.partitions_of(batch))
    )


def store_fact_table(spark: SparkSession, source: str, target: str) -> None:
    """Copy a fact table to `target`, partitioned by snapshot as the incremental jobs require."""
    check_source_not_overwritten(spark, source, target)
    get_fact_table(spark, target).overwrite(read_fact(spark, source))


@scope()
def merge_new_fares(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Merge raw fares into the stored fact table without duplicating existing rows.

    Returns the full table, with `is_new` flagging the rows inserted by this run.
    """
    table = get_fact_table(spark, target)
    batch = materialize(build_fact(read_dataset(spark, source)))
    merged = table.merge(batch, merge_fares)
    return merged.unionByName(
        _read_unaffected_partitions(table, batch).withColumn("is_new", lit(False))
    )


@scope()
def replace_snapshot_days(
    spark: SparkSession, source: str, target: str, quarantine: str
) -> DataFrame:
    """Overwrite the fact table's partitions for the snapshot dates in a batch of raw fares.

    Rows with a null snapshot date have no partition and are written to `quarantine`. Returns the
    control totals per snapshot date, with the `action` taken: `replaced`, `added` or `kept`.
    """
    table = get_fact_table(spark, target)
    batch = materialize(build_fact(read_dataset(spark, source)))
    snapshot_date = col("snapshot_date")
    write_parquet(batch.filter(snapshot_date.isNull()), quarantine)

    valid_fares = batch.filter(snapshot_date.isNotNull())
    in_batch = null_safe_isin(snapshot_date, table.partitions_of(valid_fares))
    in_target = null_safe_isin(snapshot_date, table.partitions())
    table.replace_partitions(valid_fares)
    action = (
        when(~in_batch, "kept")
        .when(in_target, "replaced")
        .otherwise("added")
        .alias("action")
    )
    return snapshot_totals(table.read()).select(
        snapshot_date, action, "n", "routes", "price_sum"
    )


def store_latest_fares(spark: SparkSession, source: str, target: str) -> None:
    """Initialize a table of the latest fare per itinerary from a fact table."""
    check_source_not_overwritten(spark, source, target)
    latest = with_month(latest_fare(read_fact(spark, source)), "depart_date")
    get_monthly_table(spark, target, LATEST_FARES).overwrite(latest)


@scope()
def upsert_latest_fares(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Upsert raw fares into the latest-fares table; late-arriving data never replaces a newer fare.

    Returns the full table, with the `action` taken: `inserted`, `updated` or `kept`.
    """

    def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return with_month(
            merge_latest_fares(existing.drop(MONTH_COL), updates), "depart_date"
        )

    table = get_monthly_table(spark, target, LATEST_FARES)
    latest = latest_fare(type_fares(read_dataset(spark, source)))
    batch = materialize(with_month(latest, "depart_date"))
    merged = table.merge(batch, upsert)
    unaffected = _read_unaffected_partitions(table, batch).withColumn(
        "action", lit("kept")
    )
    return merged.unionByName(unaffected).drop(MONTH_COL)
