"""The five business reports as parameterised Spark SQL on a published fact table or view.

The statements are stored in `sql/` so SQL users can reuse them. They return the same rows as the
functions of the same names in `reports` and `advice`.
"""

from __future__ import annotations

from datetime import date
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from faretide.operators.advice import BUY_RATIO, HISTORY_DAYS


def _run_sql_report(
    spark: SparkSession, report: str, table: str, **parameters: object
) -> DataFrame:
    statement = (resources.files(__package__) / "sql" / f"{report}.sql").read_text(
        "utf-8"
    )
    return spark.sql(statement, args={"fares": table, **parameters})


def route_volatility(spark: SparkSession, table: str, k: int = 10) -> DataFrame:
    return _run_sql_report(spark, "route_volatility", table, k=k)


def lead_time_curve(
    spark: SparkSession, table: str, route: str, depart_from: date, depart_to: date
) -> DataFrame:
    filters = {"route": route, "depart_from": depart_from, "depart_to": depart_to}
    return _run_sql_report(spark, "lead_time_curve", table, **filters)


def buy_wait_rule(
    spark: SparkSession,
    table: str,
    route: str | None = None,
    depart: date | None = None,
    days: int = HISTORY_DAYS,
    ratio: float = BUY_RATIO,
) -> DataFrame:
    filters = {"route": route, "depart": depart}
    return _run_sql_report(
        spark, "buy_wait_rule", table, **filters, days=days, ratio=ratio
    )


def price_by_departure_weekday(spark: SparkSession, table: str) -> DataFrame:
    return _run_sql_report(spark, "price_by_departure_weekday", table)


def best_booking_window(spark: SparkSession, table: str) -> DataFrame:
    return _run_sql_report(spark, "best_booking_window", table)
