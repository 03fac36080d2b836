"""Data profiling and data quality exports for fare datasets."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from faretide.operators import profiling
from faretide.scratch import scope
from faretide.sources.files import export_csv, write_csv, write_parquet
from faretide.sources.tables import read_dataset, read_fact

log = logging.getLogger(__name__)

SAMPLE_ROWS = 10

PROFILES = {
    "describe_numeric": profiling.describe_numeric,
    "null_profile": profiling.null_profile,
    "range_profile": profiling.range_profile,
    "price_histogram": profiling.price_histogram,
    "lead_price_points": profiling.lead_price_points,
    "top_routes": profiling.top_routes,
    "busiest_route_trend": profiling.busiest_route_trend,
}


@scope()
def export_profile(spark: SparkSession, source: str, output: str) -> None:
    """Export a fact table's data quality checks and the data for its exploratory charts."""
    fact = read_fact(spark, source)
    for name, profile_fn in PROFILES.items():
        write_csv(profile_fn(fact), f"{output}/{name}.csv")


@scope()
def export_column_types(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Export the inferred type of each string column in a table or a CSV file with a header.

    If the input has a `source_name` column, types are inferred per source file.
    """
    df = read_dataset(spark, source)
    group_cols = [name for name in df.columns if name == "source_name"]
    string_cols = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name not in group_cols
    ]
    return export_csv(
        profiling.infer_column_types(df, string_cols, group_cols),
        f"{output}/column_types.csv",
    )


@scope()
def profile_raw_fares(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Export a profile of an uncleaned table or CSV file with any schema.

    Also logs and exports a sample of ten unmodified rows. Returns the profile.
    """
    df = read_dataset(spark, source)
    for row in export_csv(df.limit(SAMPLE_ROWS), f"{output}/raw_sample.csv").collect():
        log.info("%s", row.asDict())
    return write_parquet(
        profiling.profile_raw_columns(df), f"{output}/raw_profile.parquet"
    )
