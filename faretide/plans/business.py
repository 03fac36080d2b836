"""Queries that answer business questions: volatility, booking windows and Buy/Wait advice."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from faretide.jobs import reporting
from faretide.operators import advice, reports, sql_reports
from faretide.plans.data import fact, table_path
from faretide.schemas import ADVICE_REQUESTS
from faretide.scratch import scratch_path
from faretide.sources.tables import read_typed

# Route and departure date range for the lead-time curve report.
FEATURED_CURVE = ("QVA-ZUM", date(2025, 6, 1), date(2025, 12, 31))


def _run_sql_report(
    report: Callable[..., DataFrame],
    spark: SparkSession,
    data_dir: str,
    *parameters: object,
) -> DataFrame:
    view = f"fares_{uuid4().hex}"
    fact(spark, data_dir).createTempView(view)
    try:
        return report(spark, view, *parameters)
    finally:
        spark.catalog.dropTempView(view)


def route_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten routes whose daily average fare varies most."""
    return reports.route_volatility(fact(spark, data_dir))


def lead_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the featured route's average fare by lead-time band."""
    return reports.lead_time_curve(fact(spark, data_dir), *FEATURED_CURVE)


def buy_wait_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advise BUY if an itinerary's latest fare is 10% or more below its 30-day median, else WAIT."""
    return advice.buy_wait_rule(fact(spark, data_dir))


def price_by_departure_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's average fare per departure weekday."""
    return reports.price_by_departure_weekday(fact(spark, data_dir))


def best_booking_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's lead time with the lowest average fare."""
    return reports.best_booking_window(fact(spark, data_dir))


def sql_route_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `route_volatility` as SQL."""
    return _run_sql_report(sql_reports.route_volatility, spark, data_dir)


def sql_lead_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `lead_time_curve` as SQL."""
    return _run_sql_report(
        sql_reports.lead_time_curve, spark, data_dir, *FEATURED_CURVE
    )


def sql_buy_wait_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `buy_wait_rule` as SQL."""
    return _run_sql_report(sql_reports.buy_wait_rule, spark, data_dir)


def sql_price_by_departure_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `price_by_departure_weekday` as SQL."""
    return _run_sql_report(sql_reports.price_by_departure_weekday, spark, data_dir)


def sql_best_booking_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `best_booking_window` as SQL."""
    return _run_sql_report(sql_reports.best_booking_window, spark, data_dir)


def snapshots_to_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from landed files to reports and return every route's volatility."""
    source = table_path(data_dir, "snapshot_files")
    output = scratch_path(spark, "reports")
    return reporting.files_to_reports(
        spark, source, output, *FEATURED_CURVE, table="faretide_landed_fares"
    )


def daily_average_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fare count and mean price per route and search date."""
    return reports.daily_average_series(fact(spark, data_dir))


def latest_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fare for each itinerary."""
    return advice.latest_fare(fact(spark, data_dir))


def trailing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fares used in each itinerary's 30-day median, to explain its recommendation."""
    return advice.trailing_history(fact(spark, data_dir))


def price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the itineraries with a BUY recommendation on the ten most volatile routes."""
    return advice.price_alerts(fact(spark, data_dir))


def answer_advice_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each advice request using the fares known as of the request date."""
    requests = read_typed(
        spark, table_path(data_dir, "advice_requests"), ADVICE_REQUESTS
    )
    return advice.answer_requests(requests, fact(spark, data_dir))


def buy_wait_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the rule on every past day and report how often waiting would have saved money."""
    return advice.backtest_rule(fact(spark, data_dir))


def route_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard extract of each route's volume, price level and when to book and fly."""
    source = table_path(data_dir, "fares_fact")
    return reporting.export_route_overview(
        spark, source, scratch_path(spark, "dashboard")
    )


def lead_time_curves_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard extract of lead-time curves for all routes."""
    source = table_path(data_dir, "fares_fact")
    return reporting.export_lead_time_curves(
        spark, source, scratch_path(spark, "dashboard")
    )
