"""Daily pipeline that ingests landed responses and refreshes the advice table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit

from faretide import filesystem
from faretide.jobs.collect import collect_snapshots
from faretide.operators.advice import HISTORY_DAYS, buy_wait_rule, dated_fares
from faretide.operators.cleaning import build_fact
from faretide.operators.merging import unseen_fares
from faretide.schemas import ITINERARY_KEY
from faretide.scratch import materialize, scope
from faretide.sources.files import write_parquet
from faretide.sources.partitioned import get_fact_table

log = logging.getLogger(__name__)


@scope()
def daily_refresh(
    spark: SparkSession,
    responses: str,
    snapshots: str,
    fact: str,
    advice: str,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Collect snapshots, insert their new fares into the fact table and refresh the advice table.

    Once the advice is written, a marker file records the fact table version it was computed from.
    If that version is still current, only the itineraries in the loaded days are recomputed;
    otherwise all are. An interrupted job is therefore safe to rerun, and days can be loaded in any
    order. Returns the advice.
    """
    table = get_fact_table(spark, fact)

    def get_marker_path() -> str:
        return f"{advice}/_describes_{table.version()}"

    batch = materialize(
        build_fact(collect_snapshots(spark, responses, snapshots, days))
    )
    was_current = filesystem.is_flag_set(spark, get_marker_path())
    table.insert(batch, unseen_fares)
    if was_current:
        refreshed = materialize(
            refresh_advice(spark.read.parquet(advice), table.read(), batch)
        )
    else:
        log.info("there is no advice on the table as it was; working out all of it")
        refreshed = buy_wait_rule(table.read())
    written = write_parquet(refreshed, advice)
    filesystem.set_flag(spark, get_marker_path(), True)
    return written


def refresh_advice(
    previous_advice: DataFrame, fact: DataFrame, batch: DataFrame
) -> DataFrame:
    """Recompute advice for the itineraries in `batch` and keep `previous_advice` for the rest.

    An affected itinerary's latest snapshot is no older than its fares in `batch`, which bounds the
    date range to scan.
    """
    batch = dated_fares(batch)
    min_snapshot_date, min_depart_date, max_depart_date = batch.agg(
        F.min("snapshot_date"), F.min("depart_date"), F.max("depart_date")
    ).first()
    if min_snapshot_date is None:
        return previous_advice
    is_recent = col("snapshot_date") >= date_sub(lit(min_snapshot_date), HISTORY_DAYS)
    history = fact.filter(
        is_recent & col("depart_date").between(min_depart_date, max_depart_date)
    )
    unaffected = previous_advice.join(
        batch.select(*ITINERARY_KEY).distinct(), list(ITINERARY_KEY), "anti"
    )
    return unaffected.unionByName(buy_wait_rule(history, among=batch))
