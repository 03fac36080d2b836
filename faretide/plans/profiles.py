"""Queries that profile the fares and feed the exploratory charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faretide.jobs import quality
from faretide.operators import backtesting, cleaning, profiling
from faretide.plans.data import fact, load, table_path
from faretide.scratch import scratch_path


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw column's type per source file to detect schema drift."""
    source_path = table_path(data_dir, "fares_raw")
    return quality.export_column_types(
        spark, source_path, scratch_path(spark, "profile")
    )


def profile_raw_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's type, null count, mode and numeric statistics before cleaning."""
    source_path = table_path(data_dir, "fares_raw")
    return quality.profile_raw_fares(spark, source_path, scratch_path(spark, "profile"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column before and after casting the raw fares."""
    return profiling.profile_cast_failures(load(spark, data_dir, "fares_raw"))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw fares removed by deduplication."""
    return profiling.duplicate_report(
        cleaning.type_fares(load(spark, data_dir, "fares_raw"))
    )


def fact_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and null count of each fact table column."""
    return profiling.null_profile(fact(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, stddev, min, max and exact quartiles of price and lead time."""
    return profiling.describe_numeric(fact(spark, data_dir))


def range_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum dates, price and lead time in the fact table."""
    return profiling.range_profile(fact(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, route count and date range per stage, from fact table to backtest."""
    return backtesting.stage_summary(fact(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of all prices with 40 equal-width bins."""
    return profiling.price_histogram(fact(spark, data_dir))


def lead_price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fares by lead time and price for a weighted scatter plot."""
    return profiling.lead_price_points(fact(spark, data_dir))


def preview_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten fares in itinerary order."""
    sort_columns = ["route", "depart_date", "snapshot_date", "price"]
    return profiling.preview(fact(spark, data_dir).select(*sort_columns), sort_columns)


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten routes with the most fares."""
    return profiling.top_routes(fact(spark, data_dir))


def busiest_route_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full price history of the route with the most fares."""
    return profiling.busiest_route_trend(fact(spark, data_dir))


def approx_route_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quartiles per route and overall."""
    return profiling.approx_route_quartiles(fact(spark, data_dir))


def approx_snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's row count and approximate distinct route and itinerary counts."""
    return profiling.approx_snapshot_summary(fact(spark, data_dir))
