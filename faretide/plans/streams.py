"""Queries that replay a table through a streaming job and return the job's final table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from faretide.models.classifiers import train_logistic
from faretide.plans.data import fact, load, saved_models
from faretide.scratch import scratch_path
from faretide.streaming import advice, ingest
from faretide.streaming.replay import create_replay_source


def _replay_as_stream(
    job: Callable[..., DataFrame], df: DataFrame, **job_kwargs: str
) -> DataFrame:
    spark = df.sparkSession
    source, files_per_batch = create_replay_source(df)
    return job(
        spark,
        source=source,
        target=scratch_path(spark, "target"),
        progress=scratch_path(spark, "progress"),
        files_per_batch=files_per_batch,
        **job_kwargs,
    )


def stream_collect_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all price responses as a stream and return the daily snapshots."""
    return _replay_as_stream(
        ingest.stream_responses, load(spark, data_dir, "price_responses")
    )


def stream_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all daily snapshot files as a stream and return the raw fares."""
    return _replay_as_stream(
        ingest.stream_landed_files, load(spark, data_dir, "snapshot_files")
    )


def stream_ingest_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all raw fares as a stream and return the fact table."""
    return _replay_as_stream(
        ingest.ingest_incremental, load(spark, data_dir, "fares_raw")
    )


def stream_daily_route_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all fares as a stream and return each route's daily average price."""
    return _replay_as_stream(advice.stream_route_prices, fact(spark, data_dir))


def stream_buy_wait_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all fares as a stream and return the rule-based buy/wait advice."""
    return _replay_as_stream(advice.stream_rule_advice, fact(spark, data_dir))


def stream_score_buy_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all fare checks as a stream and return advice from a saved logistic model."""
    model_path = f"{saved_models(spark, data_dir, logistic=train_logistic)}/logistic"
    checks_df = load(spark, data_dir, "fare_checks")
    quarantine_path = scratch_path(spark, "unreadable")
    return _replay_as_stream(
        advice.stream_model_advice,
        checks_df,
        model=model_path,
        quarantine=quarantine_path,
    )
