"""End-to-end tests for job outputs and idempotency."""

import logging

import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from faretide import cli
from faretide.jobs import (
    classifier,
    effects,
    forecast,
    maintenance,
    quality,
    refresh,
    reporting,
)
from faretide.jobs.fact import build_fact_table, publish_fact_table
from faretide.operators.advice import buy_wait_rule
from faretide.plans import ingest_sql
from faretide.plans.profiles_sql import DUPLICATE_REPORT_SQL, PROFILE_RAW_FARES_SQL
from faretide.sources.files import write_csv
from faretide.sources.partitioned import get_fact_table
from faretide.sources.tables import read_fact
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    column,
    day,
    make_fact_df,
    make_fare,
    to_pandas,
)


def read_export(export_dir):
    return pd.concat(
        [pd.read_csv(part) for part in sorted(export_dir.glob("*.csv"))],
        ignore_index=True,
    )


@pytest.fixture
def raw(odd_dir):
    return f"{odd_dir}/fares_raw.parquet"


@pytest.fixture
def stored(spark, odd_dir, tmp_path):
    """Write a fact table with a few snapshot dates and return its path."""
    fact_df = read_fact(spark, f"{odd_dir}/fares_fact.parquet")
    early_df = fact_df.where(
        fact_df.snapshot_date.isNull() | (fact_df.snapshot_date < day(4))
    )
    get_fact_table(spark, str(tmp_path / "stored")).overwrite(early_df)
    return str(tmp_path / "stored")


def restrict_to_early_days(sql):
    early_sql = f"SELECT * FROM main.fares_fact WHERE coalesce(snapshot_date < '{day(4)}', true)"
    return f"WITH fares_fact AS ({early_sql}) SELECT * FROM ({sql})"


def test_build_fact_table_writes_all_outputs_and_logs_quality_metrics(
    spark, raw, odd_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "faretide"):
        for _ in range(2):
            build_fact_table(spark, raw, str(tmp_path), table="built")
    for location in (
        f"{tmp_path}/fares_fact.csv",
        f"{tmp_path}/fares_fact.parquet",
        "table:built",
    ):
        assert_matches_sql(
            read_fact(spark, location), ingest_sql.BUILD_FACT_TABLE_SQL, odd_dir
        )
    rows_removed = to_pandas(DUPLICATE_REPORT_SQL, odd_dir).rows_removed[0]
    assert (
        f"removing {rows_removed} duplicates" in caplog.text
        and "min_price=-1.0" in caplog.text
    )


def test_write_error_fails_job(spark, raw, tmp_path):
    (tmp_path / "file").touch()
    with pytest.raises(Py4JJavaError):
        build_fact_table(spark, raw, str(tmp_path / "file"), table="never_built")
    assert not spark.catalog.tableExists("never_built")


def test_jobs_refuse_to_overwrite_their_input(spark, stored, tmp_path):
    export_path = f"{tmp_path}/fares_fact.parquet"
    maintenance.store_fact_table(spark, stored, export_path)
    for job, output_path in (
        (build_fact_table, f"{tmp_path}/"),
        (publish_fact_table, f"file:{tmp_path}"),
        (maintenance.store_fact_table, export_path),
        (maintenance.store_latest_fares, str(tmp_path)),
    ):
        with pytest.raises(ValueError, match="destroy the input"):
            job(spark, export_path, output_path)
    assert read_fact(spark, export_path).count() == read_fact(spark, stored).count()


def test_merge_new_fares_is_idempotent(spark, raw, stored, odd_dir):
    assert any(column(maintenance.merge_new_fares(spark, raw, stored), "is_new"))
    assert not any(column(maintenance.merge_new_fares(spark, raw, stored), "is_new"))
    expected_sql = restrict_to_early_days(
        f"SELECT * EXCLUDE (is_new) FROM ({ingest_sql.MERGE_NEW_FARES_SQL})"
    )
    assert_matches_sql(read_fact(spark, stored), expected_sql, odd_dir)


def test_replace_snapshot_days_is_idempotent(spark, raw, stored, odd_dir, tmp_path):
    for _ in range(2):
        result_df = maintenance.replace_snapshot_days(
            spark, raw, stored, str(tmp_path / "undated")
        )
    expected_sql = restrict_to_early_days(
        f"SELECT * EXCLUDE (action) FROM ({ingest_sql.REPLACE_SNAPSHOT_DAYS_SQL})"
    )
    assert_matches_sql(result_df.drop("action"), expected_sql, odd_dir)
    undated_sql = (
        f"SELECT * FROM ({ingest_sql.BUILD_FACT_TABLE_SQL}) WHERE snapshot_date IS NULL"
    )
    assert_matches_sql(
        read_fact(spark, str(tmp_path / "undated")), undated_sql, odd_dir
    )


def test_upsert_latest_fares_is_idempotent(spark, raw, odd_dir, tmp_path):
    target_path = str(tmp_path / "latest")
    maintenance.store_latest_fares(spark, f"{odd_dir}/fares_fact.parquet", target_path)
    for _ in range(2):
        latest_df = maintenance.upsert_latest_fares(spark, raw, target_path)
    expected_sql = f"SELECT * REPLACE ('kept' AS action) FROM ({ingest_sql.UPSERT_LATEST_FARES_SQL})"
    assert_matches_sql(latest_df, expected_sql, odd_dir)


def test_daily_refresh_is_idempotent_and_order_independent(
    spark, stored, odd_dir, tmp_path
):
    paths = (
        f"{odd_dir}/price_responses.parquet",
        f"{tmp_path}/snapshots",
        stored,
        f"{tmp_path}/advice",
    )
    for days in ([day(113), day(2)], [day(2), day(1)]):
        advice_df = refresh.daily_refresh(spark, *paths, days=days)
    assert_matches_sql(
        advice_df, restrict_to_early_days(ingest_sql.DAILY_REFRESH_SQL), odd_dir
    )


def test_advice_is_fully_refreshed_only_when_missing_or_stale(
    spark, stored, odd_dir, tmp_path, caplog
):
    def triggers_full_refresh():
        caplog.clear()
        responses_path = f"{odd_dir}/price_responses.parquet"
        with caplog.at_level(logging.INFO, "faretide"):
            advice_df = refresh.daily_refresh(
                spark, responses_path, f"{tmp_path}/s", stored, f"{tmp_path}/a"
            )
        assert_rows_equal(advice_df, buy_wait_rule(read_fact(spark, stored)))
        return "all of it" in caplog.text

    assert triggers_full_refresh() and not triggers_full_refresh()
    get_fact_table(spark, stored).replace_partitions(
        make_fact_df(spark, [make_fare(90, 1.0, "NEW-ONE", 999)])
    )
    assert triggers_full_refresh()


def test_raw_fares_profile_is_unchanged_by_csv_round_trip(
    spark, raw, odd_dir, tmp_path
):
    write_csv(spark.read.parquet(raw), f"{tmp_path}/raw.csv")
    profile_df = quality.profile_raw_fares(spark, f"{tmp_path}/raw.csv", str(tmp_path))
    assert_matches_sql(profile_df, PROFILE_RAW_FARES_SQL, odd_dir)
    assert len(read_export(tmp_path / "raw_sample.csv")) == 10


def test_profile_supports_arbitrary_schema(spark, tmp_path):
    (tmp_path / "in.csv").write_text("value,n.b\n1,\n3,\n3,\nx,\n1,\n")
    profile_df = quality.profile_raw_fares(
        spark, str(tmp_path / "in.csv"), str(tmp_path)
    )
    numeric_stats = (4, 2.0, (4 / 3) ** 0.5, 1.0, 1.0, 2.0, 3.0, 3.0)
    all_null_profile = ("n.b", "text", 0, 5, 0, None, 0, 0, *[None] * 7)
    assert_rows_equal(
        profile_df,
        [("value", "text", 5, 0, 3, "1", 2, *numeric_stats), all_null_profile],
    )


def test_files_to_reports_exports_all_five_reports(spark, odd_dir, tmp_path):
    source_path = f"{odd_dir}/snapshot_files.parquet"
    reporting.files_to_reports(
        spark, source_path, str(tmp_path), "QVA-ZUM", day(0), day(200), "landed"
    )
    reports = ["route_volatility", "lead_time_curve", "buy_wait_rule"]
    reports += ["price_by_departure_weekday", "best_booking_window"]
    assert all(len(read_export(tmp_path / f"{name}.csv")) for name in reports)


def test_exports_are_sorted(spark, mixed_dir, tmp_path):
    forecast.backtest_forecasts(spark, f"{mixed_dir}/fares_fact.parquet", str(tmp_path))
    effects.export_price_effects(
        spark, f"{mixed_dir}/fares_fact.parquet", str(tmp_path)
    )
    sort_keys_by_export = {
        "forecast_detail": ["route", "date"],
        "forecast_summary": ["mape_baseline", "route"],
        "weekend_vs_weekday": ["welch_p", "route"],
        "short_vs_long_lead": ["welch_p", "route"],
    }
    for name, sort_keys in sort_keys_by_export.items():
        export = read_export(tmp_path / f"{name}.csv")
        assert (
            len(export) > 3
            and export.sort_values(sort_keys).index.is_monotonic_increasing
        )


def test_strict_cleaning_quarantines_unparseable_dates_and_fails(
    spark, odd_dir, tmp_path
):
    with pytest.raises(ValueError, match="unreadable date"):
        classifier.clean_model_input(
            spark, f"{odd_dir}/fare_checks.parquet", str(tmp_path), strict=True
        )
    assert "2025-02-30" in column(
        spark.read.parquet(f"{tmp_path}/unreadable.parquet"), "snapshot_date"
    )
    assert not (tmp_path / "model_input.parquet").exists()


def test_strict_training_fails_on_unparseable_date(spark, odd_dir, tmp_path):
    with pytest.raises(SparkRuntimeException, match="unreadable date"):
        classifier.train_models(
            spark, f"{odd_dir}/fare_checks.parquet", str(tmp_path), strict=True
        )


def test_time_split_exports_match_summary(spark, odd_dir, tmp_path):
    summary_df = classifier.export_time_split(
        spark, f"{odd_dir}/fares_fact.parquet", str(tmp_path)
    )
    for split_stats in summary_df.collect():
        export = pd.read_parquet(tmp_path / f"{split_stats.split}.parquet")
        assert (len(export), export.snapshot_date.max()) == (
            split_stats.n,
            split_stats.last_date,
        )


def test_infers_column_types_from_plain_csv(spark, tmp_path):
    (tmp_path / "in.csv").write_text("seen,price\n2025-01-06,1\n2025-01-07,2.5\n")
    types_df = quality.export_column_types(
        spark, str(tmp_path / "in.csv"), str(tmp_path)
    )
    assert column(types_df, "inferred_type", "column_name") == ["number", "date"]


def test_export_profile_writes_one_table_per_chart(spark, odd_dir, tmp_path):
    quality.export_profile(spark, f"{odd_dir}/fares_fact.parquet", str(tmp_path))
    assert all(len(read_export(tmp_path / f"{name}.csv")) for name in quality.PROFILES)


def test_cli_chains_jobs(spark, odd_dir, tmp_path):
    responses_path = f"{odd_dir}/price_responses.parquet"
    for command in (
        f"collect --source {responses_path} --output {tmp_path}/days --days {day(1)}",
        f"merge-files --source {tmp_path}/days --output {tmp_path} --strict",
        f"build-fact --source {tmp_path}/fares_raw.csv --output {tmp_path} --table chained",
        f"query --name top_routes --data-dir {tmp_path} --output {tmp_path}/top.csv",
    ):
        cli.main(command.split())
    assert set(column(spark.table("chained"), "snapshot_date")) == {day(1)}
    assert read_export(tmp_path / "top.csv").n.is_monotonic_decreasing


@pytest.mark.parametrize("job", ["", *cli.JOBS])
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*job.split(), "--help"])
    assert exc_info.value.code == 0 and "usage: faretide" in capsys.readouterr().out
