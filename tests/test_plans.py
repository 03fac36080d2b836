"""Regression tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest

from faretide.jobs.refresh import refresh_advice
from faretide.operators import advice, reports
from faretide.plans.catalog import all_queries
from faretide.plans.data import fact
from faretide.session import setting
from faretide.sources.partitioned import get_fact_table
from tests.helpers import day, make_fact_df, make_fare


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(name):
        with setting(spark, "spark.sql.maxMetadataStringLength", 1000):
            all_queries()[name](spark, data_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("model_table", 1),
        ("buy_wait_rule", 1),
        ("daily_median_series", 1),
        ("route_volatility", 2),
        ("buy_wait_rule_backtest", 2),
        ("baseline_backtest", 2),
        ("compare_forecasts", 2),
        ("bayesian_weekly_walkforward", 2),
        ("forecast_next_week", 2),
        ("preview_fares", 0),
        ("dataset_summary", 4),
    ],
)
def test_plan_has_single_scan_and_expected_shuffle_count(plan_of, name, shuffles):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("lead_time_curve")
    assert (
        "EqualTo(route,QVA-ZUM)" in plan
        and "GreaterThanOrEqual(depart_date,2025-06-01)" in plan
    )
    assert (
        "struct<depart_date:date,price:double,route:string,lead_time_days:int>" in plan
    )


def test_latest_fare_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"Exchange.*WindowGroupLimit.*Partial", plan_of("latest_fare"), re.DOTALL
    )


def test_route_overview_scans_once_plus_once_for_median(spark, data_dir, capsys):
    reports.route_overview(fact(spark, data_dir)).explain()
    assert capsys.readouterr().out.count("FileScan") == 2


def test_sql_buy_wait_rule_sorts_prices_only_within_buckets(plan_of):
    plan = plan_of("sql_buy_wait_rule")
    partition_specs = re.findall(r"windowspecdefinition\(([^()]*), price#\d+ ASC", plan)
    assert partition_specs and all("bucket" in spec for spec in partition_specs)
    assert "ShuffledHashJoin" not in plan


def test_refresh_advice_prunes_partitions_and_pushes_down_departure_filter(
    spark, tmp_path, capsys
):
    table = get_fact_table(spark, str(tmp_path))
    new_fares_df = make_fact_df(spark, [make_fare(50, 1.0)])
    table.overwrite(new_fares_df)
    with setting(spark, "spark.sql.maxMetadataStringLength", 1000):
        refresh_advice(
            advice.buy_wait_rule(new_fares_df), table.read(), new_fares_df
        ).explain()
    plan = capsys.readouterr().out
    assert re.search(rf"PartitionFilters: \[[^\]]*snapshot_date#\d+ >= {day(20)}", plan)
    assert f"LessThanOrEqual(depart_date,{day(200)})" in plan
