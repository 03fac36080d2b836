"""Build daily snapshots from landed fare service responses."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, size

from faretide.functions.dates import null_safe_isin
from faretide.operators.collection import (
    DAYS_AHEAD,
    explode_fares,
    get_latest_responses,
    with_fares,
)
from faretide.schemas import PRICE_RESPONSES
from faretide.scratch import materialize, scope
from faretide.sources.snapshots import read_daily_snapshots, write_daily_snapshots
from faretide.sources.tables import read_typed

log = logging.getLogger(__name__)


@scope()
def collect_snapshots(
    spark: SparkSession,
    source: str,
    output: str,
    days: Sequence[date] | None = None,
    days_ahead: int = DAYS_AHEAD,
) -> DataFrame:
    """Write one CSV snapshot per search date from a table of responses.

    Overwrites the snapshots for the collected dates and leaves the others unchanged. Failed and
    empty response counts are logged per date. Reads back and returns this run's snapshots.
    """
    responses = read_typed(spark, source, PRICE_RESPONSES)
    if days is not None:
        responses = responses.filter(null_safe_isin(col("search_date"), days))
    latest_responses = materialize(
        get_latest_responses(with_fares(responses, days_ahead))
    )

    outcome = col("outcome")
    counts_df = latest_responses.groupBy("search_date").agg(
        count_if(size("fares") > 0).alias("with_fares"),
        count_if(outcome == "no_data").alias("empty"),
        count_if(outcome == "error").alias("failed"),
    )
    daily_counts = sorted(counts_df.collect())
    for search_date, _, n_empty, n_failed in daily_counts:
        if n_empty or n_failed:
            log.info(
                "%s: skipped %d failed and %d empty responses",
                search_date,
                n_failed,
                n_empty,
            )

    empty_days = [row.search_date for row in daily_counts if not row.with_fares]
    write_daily_snapshots(
        explode_fares(latest_responses), output, empty_days=empty_days
    )
    return read_daily_snapshots(
        spark, output, [row.search_date for row in daily_counts]
    )
