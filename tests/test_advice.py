"""Boundary tests for the Buy/Wait rule and the classifier's feature table."""

import pytest
from pyspark.sql.functions import col

from faretide import schemas
from faretide.operators import advice, evaluation, features, skew, splits, sql_reports
from faretide.operators.cleaning import prepare_model_input
from faretide.operators.scaling import standardize
from faretide.session import setting
from tests.helpers import (
    assert_rows_equal,
    column,
    day,
    make_fact_df,
    make_fare,
    make_df,
    measure_max_stage_tasks,
)


def make_model_input(spark, prices):
    return prepare_model_input(
        make_fact_df(spark, [make_fare(d, price) for d, price in prices.items()])
    )


def test_lookback_window_is_exactly_thirty_days(spark):
    fares = [
        make_fare(0, 100.0, "A-B"),
        make_fare(30, 90.0, "A-B"),
        make_fare(0, 100.0, "C-D"),
        make_fare(31, 90.0, "C-D"),
    ]
    recommendations_df = advice.buy_wait_rule(make_fact_df(spark, fares)).select(
        "route", "median_30d", "recommendation"
    )
    assert_rows_equal(
        recommendations_df, [("A-B", 100.0, "BUY"), ("C-D", None, "WAIT")]
    )


@pytest.mark.parametrize(
    ("route", "depart", "rows"),
    [("A-B", day(9), 1), ("A-B", None, 2), ("A-B' OR '1'='1", None, 0)],
)
def test_rule_filters_by_route_and_depart_date(spark, route, depart, rows):
    fact_df = make_fact_df(
        spark,
        [
            make_fare(0, 1.0, "A-B", 9),
            make_fare(0, 1.0, "A-B", 10),
            make_fare(0, 1.0, "C-D", 9),
        ],
    )
    fact_df.createOrReplaceTempView("few_fares")
    assert advice.buy_wait_rule(fact_df, route, depart).count() == rows
    assert sql_reports.buy_wait_rule(spark, "few_fares", route, depart).count() == rows


def test_answers_ignore_snapshots_after_request_date(spark, either_plan):
    past_fares = [make_fare(0, 100.0), make_fare(1, 120.0), make_fare(3, 95.0)]
    requests_df = make_df(
        spark, [(1, " aaa-bbb", day(200), day(4))] * 2, schemas.ADVICE_REQUESTS
    )
    answers_df = advice.answer_requests(
        requests_df, make_fact_df(spark, [*past_fares, make_fare(5, 1.0)])
    )
    assert_rows_equal(
        answers_df, [(1, day(4), "AAA-BBB", day(200), day(3), 95.0, 110.0, "BUY")]
    )


def test_label_lookahead_is_exactly_seven_days(spark):
    labelled_df = features.label_buy_wait(
        make_model_input(spark, {0: 100.0, 7: 95.0, 15: 50.0})
    )
    assert column(labelled_df, "label_wait", "snapshot_date") == [1, 0, 0]


def test_rolling_statistics_require_three_fares(spark):
    stats_df = features.rolling_price_stats(
        make_model_input(spark, {0: 10.0, 1: 20.0, 50: 30.0})
    )
    result = features.with_pct_change(stats_df).select(
        "rolling_mean_7d", "rolling_std_7d", "pct_change_7d"
    )
    assert_rows_equal(result, [(None,) * 3, (None,) * 3, (20.0, 10.0, 0.5)])


@pytest.mark.parametrize(
    ("dates", "embargo_days", "expected"),
    [
        (10, 0, {"train": 9, "test": 1}),
        (5, 0, {"train": 5}),
        (10, 7, {"train": 2, "embargo": 7, "test": 1}),
    ],
)
def test_train_split_includes_cutoff_date(spark, dates, embargo_days, expected):
    df = make_df(spark, [(day(d),) for d in range(dates)], "snapshot_date date")
    split_df = splits.time_split(df, embargo_days=embargo_days)
    assert dict(split_df.groupBy("split").count().collect()) == expected


def test_fold_count_is_limited_by_available_dates(spark):
    df = make_df(
        spark, [(day(d), 1) for d in range(3)], "snapshot_date date, label_wait int"
    )
    folds_df = splits.time_series_folds(df).select(
        "fold", "train_end", "valid_start", "n_train"
    )
    assert_rows_equal(folds_df, [(1, day(0), day(1), 1), (2, day(1), day(2), 2)])


def test_scaling_uses_only_training_statistics(spark):
    train_df = make_df(
        spark, [(1.0, 0.1, 0), (3.0, 0.1, 1)], "x double, flat double, label_wait int"
    )
    _, test_df = standardize(
        train_df, make_df(spark, [(9.0, 2.1, 0)], train_df.schema), ["x", "flat"]
    )
    assert_rows_equal(test_df.select("z_x", "z_flat"), [(7.0, 2.0)])


@pytest.fixture
def scored(spark):
    rows = [
        ("m", 0, 0.1),
        ("m", 0, 0.4),
        ("m", 1, 0.4),
        ("m", 1, 0.8),
        ("one label", 1, 0.5),
    ]
    return make_df(spark, rows, "model string, label_wait int, score double")


def test_auc_counts_tied_scores_as_half(scored):
    assert_rows_equal(
        evaluation.roc_auc(scored, by=["model"]),
        [("m", 2, 2, 0.875), ("one label", 1, 0, None)],
    )


def test_overall_auc_pairs_rows_across_groups(scored):
    expected = [("m", 2, 2, 0.875), ("one label", 1, 0, None), (None, 3, 2, 5.5 / 6)]
    assert_rows_equal(evaluation.roc_auc_with_overall(scored, by=["model"]), expected)


def test_roc_grid_reports_running_max_tpr(scored):
    expected = [("m", pct, 0.5 if pct < 50 else 1.0, 0.875) for pct in range(101)]
    assert_rows_equal(evaluation.roc_grid(scored), expected)


def test_metrics_are_zero_for_unpredicted_class(scored):
    report_df = evaluation.always_buy_baseline(scored).filter(
        col("label").isin("Buy", "Wait")
    )
    expected = [("Buy", 0.4, 1.0, 4 / 7, 2, 0.4), ("Wait", 0.0, 0.0, 0.0, 3, 0.4)]
    assert_rows_equal(report_df.drop("model"), expected)


def test_advice_parallelism_scales_with_fare_count(spark):
    fact_df = make_fact_df(
        spark, [make_fare(d, 100.0 - d, f"A-{r}") for d in range(10) for r in range(40)]
    )
    requests_df = make_df(
        spark, [(1, "a-7", day(200), day(3))], schemas.ADVICE_REQUESTS
    )

    def check_answers():
        answers_df = advice.answer_requests(requests_df, fact_df).select(
            "latest_price", "median_30d"
        )
        assert_rows_equal(answers_df, [(97.0, 99.0)])

    with setting(spark, skew.ROWS_PER_TASK, 10):
        assert advice.daily_advice(fact_df, among=fact_df).rdd.getNumPartitions() >= 40
        assert measure_max_stage_tasks(spark, check_answers) >= 40


def test_feature_parallelism_scales_with_fare_count(spark):
    fact_df = make_fact_df(
        spark, [make_fare(d, 100.0 - d, f"A-{r}") for d in range(10) for r in range(40)]
    )
    fares_df = prepare_model_input(fact_df)
    with setting(spark, skew.ROWS_PER_TASK, 10):
        features_df = features.daily_features(fares_df)
    assert features_df.rdd.getNumPartitions() >= 40
    assert_rows_equal(features_df, features.daily_features(fares_df))


def test_answer_join_parallelism_scales_with_request_count(spark):
    fact_df = make_fact_df(
        spark, [make_fare(d, 100.0 - d, f"A-{r}") for d in range(4) for r in range(60)]
    )
    requests = [(r, f"a-{r}", day(200), day(3)) for r in range(60)] * 2
    with setting(spark, skew.ROWS_PER_TASK, 10):
        requests_df = make_df(spark, requests, schemas.ADVICE_REQUESTS)
        assert advice.deduplicate_requests(requests_df).rdd.getNumPartitions() >= 12
        with setting(
            spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", 1
        ):
            answers_df = advice.answer_requests(requests_df, fact_df)
    assert len(answers_df.inputFiles()) >= 12
    assert_rows_equal(
        answers_df.select("request_id", "median_30d"), [(r, 99.0) for r in range(60)]
    )


def test_roc_grid_is_exact_with_bounded_running_aggregate_input(spark, monkeypatch):
    original_with_running = evaluation.with_running
    row_counts = []

    def with_running_spy(df, *args, **kwargs):
        row_counts.append(df.count())
        return original_with_running(df, *args, **kwargs)

    monkeypatch.setattr(evaluation, "with_running", with_running_spy)
    rows = [
        (None, i // 3 / 1000 + i % 2 / 1e7, int(i * i % 7 < i / 900))
        for i in range(3000)
    ]
    wait_scores, buy_scores = (
        sorted(s for _, s, label in rows if label == target) for target in (1, 0)
    )
    u_statistic = sum((w > b) + (w == b) / 2 for w in wait_scores for b in buy_scores)
    thresholds = [
        [*reversed(buy_scores), -1][pct * len(buy_scores) // 100] for pct in range(101)
    ]
    expected = [
        (
            None,
            pct,
            sum(w > threshold for w in wait_scores) / len(wait_scores),
            u_statistic / len(wait_scores) / len(buy_scores),
        )
        for pct, threshold in enumerate(thresholds)
    ]
    scored_df = make_df(spark, rows, "model string, score double, label_wait int")
    assert_rows_equal(evaluation.roc_grid(scored_df), expected)
    assert max(row_counts) <= 300
