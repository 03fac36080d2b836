"""Queries that collect, merge, clean and store fares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faretide.jobs import collect, maintenance, merge_files, refresh
from faretide.jobs import fact as fact_jobs
from faretide.operators import cleaning, collection, enrichment, landed_files
from faretide.plans.data import fact, load, table_path
from faretide.scratch import scratch_path
from faretide.sources import files


def _write_fact_copy(spark: SparkSession, data_dir: str) -> str:
    path = scratch_path(spark, "fact")
    maintenance.store_fact_table(spark, table_path(data_dir, "fares_fact"), path)
    return path


def route_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directed routes to collect: every ordered pair of watched cities."""
    return collection.route_pairs(load(spark, data_dir, "cities"))


def response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests that returned fares, no data or an error on each collection date."""
    return collection.response_outcomes(load(spark, data_dir, "price_responses"))


def collection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each watched route was requested and how often it returned fares."""
    cities = load(spark, data_dir, "cities")
    responses = load(spark, data_dir, "price_responses")
    return collection.collection_coverage(cities, responses)


def flatten_price_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the responses into fare rows, flagging those superseded by a rerun."""
    return collection.audit_reruns(load(spark, data_dir, "price_responses"))


def collect_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily CSV snapshots from the landed responses and return their rows."""
    source = table_path(data_dir, "price_responses")
    output = scratch_path(spark, "snapshots")
    return collect.collect_snapshots(spark, source, output).drop("source_name")


def snapshot_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed file is accepted for merging, with the reason if it is not."""
    return landed_files.audit_landed_files(load(spark, data_dir, "snapshot_files"))


def merge_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all daily files as one table of string columns, recording each row's source file."""
    source = table_path(data_dir, "snapshot_files")
    return merge_files.merge_files(spark, source, scratch_path(spark, "merged"))


def build_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, save and publish the typed, deduplicated fact table from the raw fares."""
    source = table_path(data_dir, "fares_raw")
    output = scratch_path(spark, "fact")
    return fact_jobs.build_fact_table(
        spark, source, output, table="faretide_built_fares"
    )


def publish_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table to the catalog and return control totals per snapshot."""
    source = table_path(data_dir, "fares_fact")
    output = scratch_path(spark, "fact")
    return fact_jobs.publish_fact_table(
        spark, source, output, table="faretide_published_fares"
    )


def load_fact_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the fact table via CSV, returning typed, complete rows with normalised codes."""
    csv_path = scratch_path(spark, "fares_fact.csv")
    files.write_csv(fact(spark, data_dir), csv_path)
    return files.load_fact_for_analysis(spark, csv_path)


def read_fares_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the fact table via CSV, inferring the schema on read."""
    csv_path = scratch_path(spark, "fares_fact.csv")
    files.write_csv(fact(spark, data_dir), csv_path)
    return files.read_fares_csv(spark, csv_path)


def union_fare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the responses, daily files and merged export, and report their overlap per day."""
    sources = [
        table_path(data_dir, t)
        for t in ("price_responses", "snapshot_files", "fares_raw")
    ]
    return fact_jobs.combine_fare_sources(
        spark, *sources, scratch_path(spark, "combined")
    )


def merge_new_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw fares into a copy of the fact table and return the result."""
    target = _write_fact_copy(spark, data_dir)
    return maintenance.merge_new_fares(spark, table_path(data_dir, "fares_raw"), target)


def replace_snapshot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the raw fares' snapshot dates in a fact table copy and return totals per date."""
    source = table_path(data_dir, "fares_raw")
    target = _write_fact_copy(spark, data_dir)
    return maintenance.replace_snapshot_days(
        spark, source, target, scratch_path(spark, "undated")
    )


def upsert_latest_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each itinerary's latest fare from the fact table, then upsert the raw fares."""
    target = scratch_path(spark, "latest_fares")
    maintenance.store_latest_fares(spark, table_path(data_dir, "fares_fact"), target)
    return maintenance.upsert_latest_fares(
        spark, table_path(data_dir, "fares_raw"), target
    )


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed responses into a copy of the fact table and return Buy/Wait advice."""
    return refresh.daily_refresh(
        spark,
        responses=table_path(data_dir, "price_responses"),
        snapshots=scratch_path(spark, "snapshots"),
        fact=_write_fact_copy(spark, data_dir),
        advice=scratch_path(spark, "advice"),
    )


def standardize_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert local-currency fares to USD using the exchange rate as of their search date."""
    quotes = load(spark, data_dir, "local_fares")
    rates = load(spark, data_dir, "fx_rates")
    usd_df = enrichment.standardize_currency(quotes, rates)
    return usd_df.select(
        "quote_id", "currency", "price", "rate_date", "usd_per_unit", "price_usd"
    )


def calendar_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add days to departure, day of week, month, and weekend and holiday flags to each fare."""
    holidays = load(spark, data_dir, "holidays")
    return (
        fact(spark, data_dir)
        .select("route", "depart_date", "snapshot_date", "price")
        .transform(cleaning.with_lead_time, "snapshot_date", "days_to_departure")
        .transform(enrichment.with_calendar, "snapshot_date")
        .transform(
            enrichment.with_holiday_flag, holidays, "snapshot_date", "is_holiday"
        )
        .transform(
            enrichment.with_holiday_flag, holidays, "depart_date", "departs_on_holiday"
        )
    )
