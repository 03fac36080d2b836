"""Queries that test whether weekends, lead time or holidays affect fares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faretide.jobs import effects
from faretide.operators import price_effects
from faretide.plans.data import fact, load, table_path
from faretide.scratch import scratch_path


def weekend_vs_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether fares differ between weekend and weekday searches on each route."""
    source = table_path(data_dir, "fares_fact")
    return effects.export_weekend_test(spark, source, scratch_path(spark, "effects"))


def short_vs_long_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether fares differ between short (<= 14 days) and long lead times on each route."""
    source = table_path(data_dir, "fares_fact")
    return effects.export_lead_time_test(spark, source, scratch_path(spark, "effects"))


def weekend_effect_by_lead_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for a weekend effect within each route and lead-time band."""
    return price_effects.weekend_effect_by_lead_band(fact(spark, data_dir))


def market_wide_rank_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekend and lead-time Mann-Whitney U tests on fares pooled across routes."""
    return price_effects.market_wide_rank_tests(fact(spark, data_dir))


def holiday_price_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether fares differ between holiday and non-holiday departures on each route."""
    return price_effects.holiday_effect(
        fact(spark, data_dir), load(spark, data_dir, "holidays")
    )


def route_effect_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the routes where each effect is significant, before and after FDR correction."""
    return price_effects.route_effect_summary(fact(spark, data_dir))
