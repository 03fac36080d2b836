"""Incrementally update daily averages and Buy/Wait advice as fares arrive.

All state is stored in date-partitioned tables, and each batch reads and rewrites only the
partitions it affects. Stored rows include their batch ID so that a retried batch is not
double-counted. Each target is therefore tied to a single checkpoint directory (`progress`).
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    try_divide,
    when,
)

from faretide import schemas
from faretide.models.scoring import score_buy_wait
from faretide.operators import advice, features
from faretide.operators.cleaning import (
    prepare_model_input,
    rename_aliases,
    get_rejected_model_input,
)
from faretide.schemas import (
    DATE,
    DOUBLE,
    FACT,
    ITINERARY_KEY,
    LONG,
    MODEL_ITINERARY_KEY,
    TEXT,
    build_schema,
)
from faretide.scratch import materialize
from faretide.session import setting
from faretide.sources.csv_records import many_small_files
from faretide.sources.files import write_parquet
from faretide.sources.partitioned import PartitionedTable
from faretide.streaming.runner import process_arrivals

log = logging.getLogger(__name__)

# Without this setting, Spark re-sorts already sorted rows when collecting their prices.
_KEEP_ORDER = "spark.sql.execution.replaceHashWithSortAgg"

ROUTE_PRICES = build_schema(
    route=TEXT,
    search_date=DATE,
    n=LONG,
    day_avg=DOUBLE,
    n_priced=LONG,
    price_sum=DOUBLE,
    batch_id=LONG,
)
RULE_HISTORY = build_schema(
    route=TEXT, depart_date=DATE, snapshot_date=DATE, price=DOUBLE, batch_id=LONG
)
RULE_ADVICE = build_schema(
    route=TEXT,
    depart_date=DATE,
    latest_snapshot=DATE,
    latest_price=DOUBLE,
    median_30d=DOUBLE,
    recommendation=TEXT,
)
MODEL_HISTORY = build_schema(schemas.MODEL_INPUT, batch_id=LONG)
MODEL_ADVICE = build_schema(
    schemas.MODEL_INPUT,
    pct_change_7d=DOUBLE,
    rolling_std_7d=DOUBLE,
    proba_wait=DOUBLE,
    decision=TEXT,
)


def stream_route_prices(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each route's daily average fare from incoming fact rows.

    The table stores the running sum and counts for each average. Returns the averages.
    """
    table = PartitionedTable(spark, target, ROUTE_PRICES, "search_date")
    keys = ["route", "search_date"]
    aggregations = {
        "n": count("*"),
        "n_priced": count("price"),
        "price_sum": F.sum("price"),
    }

    def aggregate_fares(fares: DataFrame) -> DataFrame:
        return fares.groupBy(*keys).agg(
            *[expr.alias(name) for name, expr in aggregations.items()]
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        def merge_totals(existing: DataFrame, new: DataFrame) -> DataFrame:
            is_existing = isnotnull("batch_id")
            is_retry = bool_or(col("batch_id") == batch_id)
            sums = [
                when(is_retry, F.sum(when(is_existing, col(name))))
                .otherwise(F.sum(name))
                .alias(name)
                for name in aggregations
            ]
            last_batch_id = F.max(coalesce("batch_id", lit(batch_id))).alias("batch_id")
            combined = existing.unionByName(new, allowMissingColumns=True)
            totals = combined.groupBy(*keys).agg(*sums, last_batch_id)
            return totals.withColumn("day_avg", try_divide("price_sum", "n_priced"))

        table.merge(batch, merge_totals)

    process_arrivals(
        spark, source, FACT, progress, files_per_batch, aggregate_fares, process_batch
    )
    return table.read().select(*keys, "n", "day_avg")


def stream_rule_advice(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    files_per_batch: int | None = None,
    days: int = advice.HISTORY_DAYS,
    ratio: float = advice.BUY_RATIO,
) -> DataFrame:
    """Update each itinerary's rule-based BUY or WAIT advice from incoming fact rows.

    The history under `progress` retains only prices within `days` days of an itinerary's latest
    snapshot, since older prices can no longer affect the result. Returns all advice.
    """
    history = PartitionedTable(
        spark, f"{progress}/history", RULE_HISTORY, "depart_date"
    )
    table = PartitionedTable(spark, target, RULE_ADVICE, "depart_date")

    def apply_retention(fares: DataFrame) -> DataFrame:
        return advice.recent_fares(fares, days).drop("latest_snapshot")

    def process_batch(fares: DataFrame, batch_id: int) -> None:
        with many_small_files(spark):
            changed_keys = materialize(fares.select(*ITINERARY_KEY).distinct())
            history_df = _update_history(
                history, fares, changed_keys, batch_id, apply_retention
            )
            updates = advice.buy_wait_rule(
                history_df, days=days, ratio=ratio, among=changed_keys
            )
            with setting(spark, _KEEP_ORDER, "true"):
                _upsert(table, changed_keys, updates, ITINERARY_KEY)

    checkpoint = f"{progress}/stream"
    process_arrivals(
        spark,
        source,
        FACT,
        checkpoint,
        files_per_batch,
        advice.dated_fares,
        process_batch,
    )
    return table.read()


def stream_model_advice(
    spark: SparkSession,
    model: str,
    source: str,
    target: str,
    progress: str,
    quarantine: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each itinerary's advice by scoring incoming fare checks with a saved model.

    The history under `progress` retains the last seven fares per itinerary. Checks with an
    unparseable date are written to a per-batch directory under `quarantine`. Returns all advice.
    """
    pipeline_model = PipelineModel.load(model)
    history = PartitionedTable(
        spark, f"{progress}/history", MODEL_HISTORY, "depart_date"
    )
    table = PartitionedTable(spark, target, MODEL_ADVICE, "depart_date")

    def process_batch(checks: DataFrame, batch_id: int) -> None:
        quarantine_path = f"{quarantine}/batch_id={batch_id}"
        if n_rejected := write_parquet(
            get_rejected_model_input(checks), quarantine_path
        ).count():
            log.warning(
                "%d checks have an unreadable date; see %s", n_rejected, quarantine_path
            )
        fares = prepare_model_input(checks)
        changed_keys = fares.select(*MODEL_ITINERARY_KEY).distinct()
        history_df = _update_history(
            history, fares, changed_keys, batch_id, features.last_fares
        )
        latest = features.latest_features(
            history_df.join(changed_keys, list(MODEL_ITINERARY_KEY), "semi")
        )
        scored = score_buy_wait(latest, pipeline_model).select(*MODEL_ADVICE.names)
        _upsert(table, fares, scored, MODEL_ITINERARY_KEY)

    checkpoint = f"{progress}/stream"
    schema = schemas.FARE_CHECKS
    process_arrivals(
        spark,
        source,
        schema,
        checkpoint,
        files_per_batch,
        rename_aliases,
        process_batch,
    )
    return table.read()


def _update_history(
    history: PartitionedTable,
    fares: DataFrame,
    itineraries: DataFrame,
    batch_id: int,
    apply_retention: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge a batch into `history`, apply retention and return the partitions for `itineraries`."""

    def merge_history(existing: DataFrame, _: DataFrame) -> DataFrame:
        new = fares.withColumn("batch_id", lit(batch_id).cast("bigint"))
        return apply_retention(
            existing.filter(col("batch_id") != batch_id).unionByName(new)
        )

    return history.merge(itineraries, merge_history)


def _upsert(
    table: PartitionedTable, batch: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> None:
    """Delete existing rows that match `batch` on `keys` and insert `updates`."""

    def apply_updates(existing: DataFrame, changed: DataFrame) -> DataFrame:
        unchanged = existing.join(changed.select(*keys).distinct(), list(keys), "anti")
        return unchanged.unionByName(updates)

    table.merge(batch, apply_updates)
