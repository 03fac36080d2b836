"""Export the per-route hypothesis test results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faretide.operators import price_effects
from faretide.operators.price_effects import SHORT_LEAD_DAYS
from faretide.scratch import scope
from faretide.sources.files import export_csv
from faretide.sources.tables import read_fact


@scope()
def export_weekend_test(
    spark: SparkSession, source: str, output: str, align_signs: bool = False
) -> DataFrame:
    """Export the weekend vs. weekday test results, most significant first."""
    report = price_effects.weekend_vs_weekday(read_fact(spark, source), align_signs)
    return export_csv(report, f"{output}/weekend_vs_weekday.csv")


@scope()
def export_lead_time_test(
    spark: SparkSession,
    source: str,
    output: str,
    cutoff: int = SHORT_LEAD_DAYS,
    align_signs: bool = False,
) -> DataFrame:
    """Export the short vs. long lead-time test results, most significant first."""
    report = price_effects.short_vs_long_lead(
        read_fact(spark, source), cutoff, align_signs
    )
    return export_csv(report, f"{output}/short_vs_long_lead.csv")


def export_price_effects(
    spark: SparkSession,
    source: str,
    output: str,
    cutoff: int = SHORT_LEAD_DAYS,
    align_signs: bool = False,
) -> None:
    """Export the weekend and lead-time test results for every route."""
    export_weekend_test(spark, source, output, align_signs)
    export_lead_time_test(spark, source, output, cutoff, align_signs)
