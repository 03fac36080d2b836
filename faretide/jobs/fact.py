"""Build the fact table and publish it for SQL users."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, struct

from faretide import schemas
from faretide.operators import merging
from faretide.operators.cleaning import build_fact
from faretide.operators.collection import flatten_price_responses, get_latest_responses
from faretide.operators.landed_files import daily_file_name, merge_landed_files
from faretide.operators.profiling import range_measures, snapshot_totals
from faretide.scratch import materialize, scope, stores_result
from faretide.sources.files import write_csv, write_parquet
from faretide.sources.tables import (
    register_parquet_table,
    check_source_not_overwritten,
    read_dataset,
    read_fact,
    read_table,
    read_typed,
    replace_table,
)

log = logging.getLogger(__name__)

FACT_TABLE = "fares_fact"
PARQUET_EXPORT = "fares_fact.parquet"
CSV_EXPORT = "fares_fact.csv"


def save_fact(raw: DataFrame, output: str) -> DataFrame:
    """Clean raw fares, write them as Parquet, and return the saved fact table."""
    return write_parquet(build_fact(raw), f"{output}/{PARQUET_EXPORT}")


def _log_quality(raw: DataFrame, fact: DataFrame) -> None:
    nulls_expr = struct(*[count_if(isnull(name)).alias(name) for name in fact.columns])
    n_rows, null_counts, ranges = fact.agg(
        count("*"), nulls_expr, struct(*range_measures())
    ).first()
    log.info(
        "%d fares are left after removing %d duplicates", n_rows, raw.count() - n_rows
    )
    for title, values in (("nulls", null_counts), ("ranges", ranges)):
        log.info(
            "%s: %s", title, ", ".join(f"{k}={v}" for k, v in values.asDict().items())
        )


def publish(
    fact: DataFrame,
    output: str,
    table: str,
    url: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replace the named table with `fact`, the Parquet export under `output`, and read it back.

    A catalog table points at the export in place, while a JDBC table is loaded with a copy.
    """
    spark = fact.sparkSession
    if url:
        replace_table(fact, table, url, options)
    else:
        register_parquet_table(spark, table, f"{output}/{PARQUET_EXPORT}")
    published = read_table(spark, table, url, options)
    # Each JDBC write task commits independently, so a retried task can insert duplicate rows.
    if url and (count_diff := published.count() - fact.count()):
        raise RuntimeError(
            f"{table} is off by {count_diff} rows after loading; publish it again"
        )
    return published


@scope()
def build_fact_table(
    spark: SparkSession,
    source: str,
    output: str,
    table: str = FACT_TABLE,
    url: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Clean raw fares, save them as Parquet and CSV, and publish them as a named table.

    Publishes to the catalog, or to the database at the JDBC `url`. Returns the table, read by name.
    """
    check_source_not_overwritten(spark, source, f"{output}/{PARQUET_EXPORT}")
    raw = read_dataset(spark, source)
    fact = save_fact(raw, output)
    _log_quality(raw, fact)
    write_csv(fact, f"{output}/{CSV_EXPORT}")
    return publish(fact, output, table, url, options)


@scope()
def publish_fact_table(
    spark: SparkSession,
    source: str,
    output: str,
    table: str = FACT_TABLE,
    url: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Save a Parquet copy of an existing fact table and publish it as a named table.

    Returns the control totals of the published table, for reconciling the load.
    """
    export_path = f"{output}/{PARQUET_EXPORT}"
    check_source_not_overwritten(spark, source, export_path)
    fact = write_parquet(read_fact(spark, source), export_path)
    return snapshot_totals(publish(fact, output, table, url, options))


@stores_result
def combine_fare_sources(
    spark: SparkSession, responses: str, files: str, raw: str, output: str
) -> DataFrame:
    """Build one fact table from service responses, landed files and a merged export.

    Returns each source's row count and the deduplicated fare count per snapshot date.
    """
    response_fares = flatten_price_responses(
        get_latest_responses(read_typed(spark, responses, schemas.PRICE_RESPONSES))
    )
    sources = {
        "responses": response_fares.withColumn(
            "source_name", daily_file_name(col("search_date"))
        ),
        "files": merge_landed_files(read_typed(spark, files, schemas.LANDED_FILES)),
        "raw": read_dataset(spark, raw),
    }
    combined = materialize(merging.combine_sources(sources))
    write_parquet(combined.select(*schemas.FACT.names), f"{output}/{PARQUET_EXPORT}")
    return merging.source_overlap(combined, list(sources))
