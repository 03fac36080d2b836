"""Compare every query that has a SQL equivalent against DuckDB."""

import pytest

from faretide.operators.skew import MAX_GROUP_ROWS
from faretide.plans.catalog import all_queries
from faretide.session import setting
from tests.helpers import assert_matches_sql, get_expected_sql

QUERIES = {
    name: query for name, query in all_queries().items() if get_expected_sql(query)
}

ORDERED_QUERIES = {
    "route_volatility",
    "lead_time_curve",
    "price_by_departure_weekday",
    "best_booking_window",
    "preview_fares",
    "top_routes",
    "busiest_route_trend",
}

# Queries that return rows even for empty input, or that branch on the data they read.
EMPTY_INPUT_QUERIES = [
    "merge_snapshot_files",
    "build_fact_table",
    "load_fact_csv",
    "merge_new_fares",
    "replace_snapshot_days",
    "daily_refresh",
    "null_profile",
    "profile_raw_fares",
    "duplicate_report",
    "describe_numeric",
    "dataset_summary",
    "price_histogram",
    "busiest_route_trend",
    "price_alerts",
    "baseline_coverage",
    "forecast_summary",
    "weekend_vs_weekday",
    "route_effect_summary",
    "label_sensitivity",
    "standardize_features",
    "classification_report",
    "roc_curve",
    "roc_auc",
    "stream_buy_wait_rule",
]

SKEW_AWARE_QUERIES = [
    "describe_numeric",
    "route_overview",
    "buy_wait_rule",
    "trailing_history",
    "answer_advice_requests",
    "buy_wait_rule_backtest",
    "short_vs_long_lead",
    "model_table",
    "roc_curve",
    "roc_auc",
]


def assert_query_matches_sql(spark, name, data_dir):
    query = QUERIES[name]
    ordered = name.removeprefix("sql_") in ORDERED_QUERIES
    assert_matches_sql(
        query(spark, data_dir), get_expected_sql(query), data_dir, ordered
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_on_typical_and_edge_case_rows(spark, mixed_dir, name):
    assert_query_matches_sql(spark, name, mixed_dir)


@pytest.mark.parametrize("name", EMPTY_INPUT_QUERIES)
def test_query_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_query_matches_sql(spark, name, empty_dir)


@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
def test_query_matches_sql_when_hot_groups_are_split(spark, odd_dir, name):
    with setting(spark, MAX_GROUP_ROWS, 20):
        assert_query_matches_sql(spark, name, odd_dir)
