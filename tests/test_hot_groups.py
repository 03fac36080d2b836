"""Compare skew-aware operators with brute-force results under the default and split plans."""

import random
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, spark_partition_id

from faretide import schemas
from faretide.operators import advice, evaluation, features, running, skew, sql_reports
from faretide.operators.quantiles import exact_quantiles, trailing_medians
from faretide.operators.running import with_running
from faretide.session import setting
from tests.exact_models import pairwise_auc
from tests.helpers import assert_rows_equal, day, make_fact_df, make_fare, make_df


def make_plan_tagger(plan):
    return lambda df: df.withColumn("plan", lit(plan))


def count_rows_by_plan(spark, df, limit):
    with setting(spark, skew.MAX_GROUP_ROWS, limit):
        result_df = skew.apply_by_group_size(
            df, ["key"], make_plan_tagger("whole"), make_plan_tagger("split")
        )
    return dict(result_df.groupBy("plan").count().collect())


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_only_hot_key_uses_split_plan(spark, hot_key):
    df = spark.range(30_000).selectExpr(f"if(id % 3 = 0, {hot_key}, id % 100) AS key")
    assert count_rows_by_plan(spark, df, limit=2_000) == {
        "split": 10_000,
        "whole": 20_000,
    }


def test_all_groups_are_split_when_too_many_are_hot(spark):
    df = spark.range(18_001).selectExpr("id div 3 AS key")
    assert count_rows_by_plan(spark, df, limit=2) == {"split": 18_001}


def test_range_slices_are_ordered_and_balanced_for_clustered_values(spark):
    df = spark.range(40_000).selectExpr(
        "if(id % 3 = 0, id, 0.5D + id * 1e-15) AS value"
    )
    by_slice = skew.assign_range_slices(df, ["value"]).groupBy(skew.SLICE)
    slices = sorted(
        by_slice.agg(F.min("value"), F.max("value"), F.count("*")).collect()
    )
    assert all(prev[2] < curr[1] for prev, curr in zip(slices, slices[1:]))
    assert max(size for *_, size in slices) < 40_000 / 4


def test_running_sums_and_minima(spark, either_plan):
    rng = random.Random(1)
    sizes = {"a": 40, None: 25, "b": 1, "c": 3}
    groups = {
        key: [rng.randint(-9, 9) for _ in range(size)] for key, size in sizes.items()
    }
    rows = [
        (key, -i, v, v) for key, values in groups.items() for i, v in enumerate(values)
    ]
    df = make_df(spark, rows, "key string, place int, x int, y int")
    expected = [
        (key, -i, v, v, sum(values[: i + 1]), sum(values), min(values[: i + 1]))
        for key, values in groups.items()
        for i, v in enumerate(values)
    ]
    assert_rows_equal(
        with_running(df, ["key"], desc("place"), sums=["x"], minima=["y"]), expected
    )


def test_exact_quantiles_match_numpy(spark, either_plan):
    rng = random.Random(2)
    groups = {
        str(size): [rng.randint(-5, 30) / 10 for _ in range(size)]
        for size in (1, 2, 3, 4, 90)
    }
    groups |= {None: [0.1] * 7 + [0.7]}
    rows = [(key, v) for key, values in groups.items() for v in [*values, None]] + [
        ("none", None)
    ]
    probabilities = {"low": 0.0, "p10": 0.1, "p50": 0.5, "high": 1.0}
    result_df = exact_quantiles(
        make_df(spark, rows, "key string, v double"), ["key"], "v", probabilities
    )
    expected = [
        (key, *np.quantile(v, list(probabilities.values())).tolist())
        for key, v in groups.items()
    ]
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize(
    "spread", [0.01, 3, 500], ids=["one bucket", "some", "both signs"]
)
def test_trailing_medians(spark, spread):
    rng = random.Random(6)
    rows = [
        (key, day(rng.randrange(12)), rng.gauss(100, spread))
        for key in "a" * 200 + "b" * 8
    ]
    values_df = make_df(spark, rows, "key string, seen date, v double")
    expected = []
    for key, as_of_date in {row[:2] for row in rows}:
        history = [
            v for k, date, v in rows if k == key and 1 <= (as_of_date - date).days <= 4
        ]
        expected += [(key, as_of_date, statistics.median(history))] if history else []
    targets_df = values_df.select("key", "seen").distinct()
    assert_rows_equal(
        trailing_medians(values_df, targets_df, ["key"], "seen", "v", 4),
        expected,
        tolerance=1e-13,
    )


def random_itineraries(seed, sizes):
    rng = random.Random(seed)
    return {
        f"R-{i}": [
            (
                rng.choice([0, 1, 2, 8, 9, 31, 40]),
                rng.choice([90.0, 95.0, 100.0, 100.1]),
            )
            for _ in range(n)
        ]
        for i, n in enumerate(sizes)
    }


@pytest.mark.parametrize(
    "sizes", [(150, 2, 9), (12,)], ids=["long slices", "slices below a frame"]
)
def test_features_and_labels(spark, either_plan, sizes):
    itineraries = random_itineraries(3, sizes)
    fares = [
        make_fare(d, price, route)
        for route, quotes in itineraries.items()
        for d, price in quotes
    ]
    expected = []
    for route, quotes in itineraries.items():
        sorted_quotes = sorted(quotes)
        for i, (d, price) in list(enumerate(sorted_quotes))[2:]:
            window_prices = [p for _, p in sorted_quotes[max(0, i - 6) : i + 1]]
            should_wait = any(
                0 < quote_day - d <= 7 and p <= price * 0.95 for quote_day, p in quotes
            )
            expected.append(
                (
                    route,
                    day(d),
                    price,
                    statistics.mean(window_prices),
                    statistics.stdev(window_prices),
                    int(should_wait),
                )
            )
    model_df = features.model_table(make_fact_df(spark, fares))
    columns = (
        "route_id",
        "snapshot_date",
        "price",
        "rolling_mean_7d",
        "rolling_std_7d",
        "label_wait",
    )
    assert_rows_equal(model_df.select(*columns), expected)


def test_duplicate_fares_are_distributed_across_partitions(spark):
    duplicates_df = make_df(
        spark, [("A-B", day(9), day(0), 5.0)] * 4000, schemas.MODEL_INPUT
    )
    with (
        setting(spark, skew.MAX_GROUP_ROWS, 100),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
    ):
        partition_sizes = (
            features.feature_table(duplicates_df)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert sum(n for _, n in partition_sizes) == 3998 and len(partition_sizes) > 2


def test_split_plan_results_are_unchanged_after_shuffle_file_loss(spark):
    fares = [make_fare(d, price) for d, price in random_itineraries(5, [200])["R-0"]]
    with setting(spark, skew.MAX_GROUP_ROWS, 10):
        model_df = features.model_table(make_fact_df(spark, fares).repartition(5))
    rows_before = model_df.collect()
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert len(rows_before) == 198
    assert_rows_equal(model_df, rows_before, tolerance=0)


def test_daily_and_latest_advice(spark, either_plan):
    itineraries = random_itineraries(4, (60, 2, 7))
    fares = [
        make_fare(d, price, route)
        for route, quotes in itineraries.items()
        for d, price in quotes
    ]
    expected_by_route = defaultdict(list)
    for route, quotes in itineraries.items():
        for as_of_day in sorted({d for d, _ in quotes}):
            price = min(p for d, p in quotes if d == as_of_day)
            history = [p for d, p in quotes if 1 <= as_of_day - d <= 30]
            median = statistics.median(history) if history else None
            decision = "BUY" if history and price <= 0.9 * median else "WAIT"
            expected_by_route[route].append(
                (route, day(200), day(as_of_day), price, median, decision)
            )
    fact_df = make_fact_df(spark, fares)
    assert_rows_equal(
        advice.daily_advice(fact_df),
        [row for rows in expected_by_route.values() for row in rows],
    )
    assert_rows_equal(
        advice.buy_wait_rule(fact_df), [rows[-1] for rows in expected_by_route.values()]
    )


def test_sql_buy_wait_rule_on_skewed_itineraries(spark):
    rng = random.Random(7)
    route_specs = {
        "A-B": (6000, 300),
        "C-D": (3001, 0.01),
        "E-F": (9, 50),
        "G-H": (2, 50),
    }
    fares, expected = [], []
    for route, (count, stddev) in route_specs.items():
        quotes = [(rng.randrange(10, 40), rng.gauss(100, stddev)) for _ in range(count)]
        edge_case_quotes = [(40, 80.0), (40, None), (40, 100.0), (39, None), (9, 100.0)]
        fares += [make_fare(d, price, route) for d, price in quotes + edge_case_quotes]
        median = statistics.median(price for _, price in quotes)
        decision = "BUY" if 80 <= 0.9 * median else "WAIT"
        expected.append((route, day(200), day(40), 80.0, round(median, 2), decision))
    make_fact_df(spark, fares).createOrReplaceTempView("hot_fares")
    assert_rows_equal(sql_reports.buy_wait_rule(spark, "hot_fares"), expected)


def test_daily_features_selects_first_fare_with_features_per_day(spark, either_plan):
    quotes = [
        (0, 9.0),
        (0, 9.0),
        (0, 12.0),
        (0, 13.0),
        (1, 5.0),
        (1, 5.0),
        (1, 6.0),
        (4, 7.0),
    ]
    fares_df = make_df(
        spark, [("A-B", day(9), day(d), p) for d, p in quotes], schemas.MODEL_INPUT
    )
    daily_df = features.daily_features(fares_df).select(
        "snapshot_date", "price", "rolling_mean_7d"
    )
    assert_rows_equal(
        daily_df, [(day(0), 12.0, 10.0), (day(1), 5.0, 48 / 5), (day(4), 7.0, 57 / 7)]
    )


def assert_exact_roc_auc(spark):
    rng = random.Random(3)
    scores = [-2.0, -1.0, 0.0, 1.0, 3.0, *[0.5 + step * 1e-5 for step in range(30)]]
    rows = [
        (rng.choice(["a", None]), rng.randrange(2), rng.choice(scores))
        for _ in range(400)
    ]
    scored_df = make_df(
        spark, [*rows, ("b", 1, 0.5)], "model string, label_wait int, score double"
    )
    expected = [("b", 1, 0, None)]
    for model in ("a", None):
        labels, model_scores = zip(*[row[1:] for row in rows if row[0] == model])
        expected.append(
            (
                model,
                labels.count(1),
                labels.count(0),
                pairwise_auc(labels, model_scores),
            )
        )
    assert_rows_equal(evaluation.roc_auc(scored_df, by=["model"]), expected)


def test_roc_auc_counts_all_pairs_within_and_across_buckets(spark, either_plan):
    assert_exact_roc_auc(spark)


def test_roc_auc_skips_materialization_for_unskewed_scores(spark, monkeypatch):
    monkeypatch.setattr(
        running, "materialize", lambda _: pytest.fail("the scores were stored")
    )
    assert_exact_roc_auc(spark)
