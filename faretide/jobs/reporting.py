"""CSV exports of the business reports and the dashboard extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from faretide.jobs.fact import FACT_TABLE, publish, save_fact
from faretide.jobs.merge_files import read_validated_files
from faretide.operators import advice, reports
from faretide.operators.landed_files import FILE_PATTERN
from faretide.scratch import scope
from faretide.sources.files import export_csv, write_csv
from faretide.sources.tables import TABLE_PREFIX, read_fact


@scope()
def business_reports(
    spark: SparkSession,
    source: str,
    output: str,
    route: str,
    depart_from: date,
    depart_to: date,
) -> None:
    """Export the five business reports; the route and dates filter only the lead-time curve."""
    fact = read_fact(spark, source)
    results = {
        "route_volatility": reports.route_volatility(fact),
        "lead_time_curve": reports.lead_time_curve(fact, route, depart_from, depart_to),
        "buy_wait_rule": advice.buy_wait_rule(fact),
        "price_by_departure_weekday": reports.price_by_departure_weekday(fact),
        "best_booking_window": reports.best_booking_window(fact),
    }
    for name, result in results.items():
        write_csv(result, f"{output}/{name}.csv")


@scope()
def files_to_reports(
    spark: SparkSession,
    source: str,
    output: str,
    route: str,
    depart_from: date,
    depart_to: date,
    table: str = FACT_TABLE,
    pattern: str = FILE_PATTERN,
    strict: bool = False,
) -> DataFrame:
    """Merge and clean daily files, publish the fact table and export its business reports.

    Returns the volatility of every route.
    """
    raw = read_validated_files(spark, source, output, pattern, strict)
    published = publish(save_fact(raw, output), output, table)
    business_reports(spark, TABLE_PREFIX + table, output, route, depart_from, depart_to)
    return reports.route_volatility(published, k=None)


@scope()
def export_route_overview(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Export the route overview for the dashboard."""
    overview = reports.route_overview(read_fact(spark, source))
    return export_csv(overview, f"{output}/route_overview.csv")


def export_lead_time_curves(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Export the lead-time curves of all routes for the dashboard."""
    curves = reports.lead_time_curves(read_fact(spark, source))
    return export_csv(curves, f"{output}/lead_time_curves.csv")


@scope()
def export_price_alerts(
    spark: SparkSession, source: str, output: str, k: int = 10
) -> DataFrame:
    """Export the itineraries to buy now on the most volatile routes."""
    alerts = advice.price_alerts(read_fact(spark, source), k)
    return export_csv(alerts, f"{output}/price_alerts.csv")
