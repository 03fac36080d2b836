"""Buy/Wait model tests: logistic regression against its exact optimum, forest on held-out data."""

import logging

import numpy as np
import pytest

from faretide import schemas
from faretide.jobs import classifier
from faretide.models import scoring, trees
from faretide.operators.features import FEATURES, feature_table
from faretide.plans import classifiers as queries
from faretide.plans import streams
from faretide.plans.business_sql import ANSWER_ADVICE_REQUESTS_SQL
from faretide.plans.labels_sql import (
    PREPARE_MODEL_INPUT_SQL,
    SPLIT_ROWS,
    TIME_SERIES_FOLDS_SQL,
    model_rows_sql,
)
from tests.exact_models import ExactLogistic, pairwise_auc
from tests.helpers import assert_rows_equal, column, day, make_fare, make_df, to_pandas
from tests.odd_tables import write_tables

FARE_COLUMNS = schemas.MODEL_INPUT.names


def sort_rows(rows):
    return rows.sort_values([*FARE_COLUMNS, "pct_change_7d"], ignore_index=True)


@pytest.fixture(scope="module")
def rows(mixed_dir):
    return to_pandas(SPLIT_ROWS, mixed_dir)


@pytest.fixture(scope="module")
def held_out(rows):
    return sort_rows(rows[rows.split == "test"])


@pytest.fixture(scope="module")
def checks(mixed_dir):
    return sort_rows(to_pandas(model_rows_sql(PREPARE_MODEL_INPUT_SQL), mixed_dir))


@pytest.fixture(scope="module")
def exact(rows):
    return ExactLogistic(rows[rows.split == "train"])


def test_logistic_coefficients_match_exact_model(spark, mixed_dir, exact):
    actual = (
        queries.logistic_coefficients(spark, mixed_dir).toPandas().set_index("feature")
    )
    assert actual.coefficient.is_monotonic_increasing
    assert np.allclose(
        actual.coefficient[[*FEATURES, "intercept"]], exact.coefficients, atol=1e-4
    )
    assert np.allclose(actual.odds_ratio, np.exp(actual.coefficient))


def test_held_out_probabilities_match_exact_model(spark, mixed_dir, exact, held_out):
    actual = queries.logistic_test_scores(spark, mixed_dir).toPandas()
    assert np.allclose(
        np.sort(actual.proba_wait), np.sort(exact.probability(held_out)), atol=1e-4
    )
    assert ((actual.proba_wait >= 0.5) == (actual.decision == "Wait")).all()


def test_each_fold_trains_only_on_earlier_dates(spark, mixed_dir, rows):
    expected = []
    for fold in (
        to_pandas(TIME_SERIES_FOLDS_SQL, mixed_dir).sort_values("fold").itertuples()
    ):
        model = ExactLogistic(rows[rows.snapshot_date <= fold.train_end])
        validation_rows = rows[
            rows.snapshot_date.between(fold.valid_start, fold.valid_end)
        ]
        auc = pairwise_auc(
            validation_rows.label_wait, model.probability(validation_rows)
        )
        expected.append(
            (fold.fold, fold.n_train, fold.n_valid, pytest.approx(auc, abs=1e-4))
        )
    assert [
        tuple(row)
        for row in queries.cross_validate_logistic(spark, mixed_dir).collect()
    ] == expected


def test_training_saves_models_that_beat_always_buy_baseline(
    spark, mixed_dir, tmp_path, caplog, exact, held_out, checks
):
    with caplog.at_level(logging.INFO, "faretide"):
        result = classifier.train_models(
            spark, f"{mixed_dir}/fares_fact.parquet", str(tmp_path)
        )
    assert "without a limit" in caplog.text and "train: label 1" in caplog.text

    report = result.toPandas().set_index(["model", "label"])
    probability = exact.probability(held_out)
    is_wait = held_out.label_wait == 1
    assert list(report.support.xs("Wait", level="label")) == [is_wait.sum()] * 3
    assert (
        report.roc_auc["always_buy", "Buy"] == 0.5
        and report.roc_auc["forest", "Buy"] > 0.6
    )
    assert report.roc_auc["logistic", "Buy"] == pytest.approx(
        pairwise_auc(is_wait, probability), abs=1e-4
    )
    assert report.recall["logistic", "Wait"] == pytest.approx(
        np.mean(probability[is_wait] >= 0.5)
    )

    input_path = f"{mixed_dir}/fare_checks.parquet"
    scored_df = classifier.score_fares(
        spark, str(tmp_path / "logistic"), input_path, str(tmp_path / "out")
    )
    assert np.allclose(
        np.sort(column(scored_df, "proba_wait")),
        np.sort(exact.probability(checks)),
        atol=1e-4,
    )


def test_forest_generalizes_to_later_fare_checks(spark, mixed_dir, checks):
    scored = queries.score_buy_wait(spark, mixed_dir).orderBy(*FARE_COLUMNS).toPandas()
    assert scored[FARE_COLUMNS].equals(checks[FARE_COLUMNS])
    assert pairwise_auc(checks.label_wait, scored.proba_wait) > 0.6


def test_roc_curves_increase_monotonically_to_one(spark, mixed_dir, exact, held_out):
    grid = queries.model_roc_comparison(spark, mixed_dir).toPandas()
    for _, curve in grid.groupby("model"):
        assert list(curve.fpr_pct) == list(range(101))
        assert curve.tpr.is_monotonic_increasing and curve.tpr.iloc[-1] == 1
        assert curve.auc.iloc[0] == pytest.approx(curve.tpr.mean(), abs=0.02)
    auc_by_model = dict(zip(grid.model, grid.auc))
    expected_auc = pairwise_auc(held_out.label_wait, exact.probability(held_out))
    assert auc_by_model["forest"] > 0.6 and auc_by_model["logistic"] == pytest.approx(
        expected_auc, abs=1e-4
    )


def test_stream_scores_latest_check_per_itinerary(spark, mixed_dir, exact, checks):
    model_input = to_pandas(PREPARE_MODEL_INPUT_SQL, mixed_dir).sort_values(
        FARE_COLUMNS
    )
    recent_prices = (
        model_input.groupby(FARE_COLUMNS[:2]).tail(7).groupby(FARE_COLUMNS[:2]).price
    )
    latest = checks.groupby(FARE_COLUMNS[:2]).tail(1).set_index(FARE_COLUMNS[:2])
    latest = latest.assign(
        pct_change_7d=latest.price / recent_prices.mean() - 1,
        rolling_std_7d=recent_prices.std(),
    )
    latest = latest.reset_index()

    actual = sort_rows(streams.stream_score_buy_wait(spark, mixed_dir).toPandas())
    assert actual[FARE_COLUMNS].equals(latest[FARE_COLUMNS])
    assert np.allclose(
        actual[["pct_change_7d", "rolling_std_7d"]],
        latest[["pct_change_7d", "rolling_std_7d"]],
    )
    assert np.allclose(actual.proba_wait, exact.probability(latest), atol=1e-4)


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic rows whose label depends only on `pct_change_7d`; `month` is constant."""
    noise_exprs = [
        f"pmod(hash(id, '{name}'), 100) / 100 AS {name}"
        for name in FEATURES
        if name != "month"
    ]
    label_expr = "int(pct_change_7d > 0.8) AS label_wait"
    return spark.range(2000).selectExpr(*noise_exprs, "6 AS month", label_expr)


def test_forest_importance_ranks_price_change_above_weekday(spark, mixed_dir):
    importances = {
        row.feature: row.importance
        for row in queries.forest_importances(spark, mixed_dir).collect()
    }
    assert importances["pct_change_7d"] > max(
        importances["dow"], importances["is_weekend"]
    )


def test_wait_threshold_is_inclusive(spark):
    probabilities_df = make_df(spark, [(0.4999,), (0.5,)], "proba_wait double")
    assert column(scoring.with_decision(probabilities_df), "decision") == [
        "Buy",
        "Wait",
    ]


def test_tree_uses_best_split_until_leaves_are_pure_or_too_small():
    rng = np.random.default_rng(0)
    x = rng.integers(0, 150, 400) / 4
    weights = rng.uniform(0.5, 2, 400)
    y = (rng.random(400) < 0.5 + 0.4 * np.sin(x)).astype(int)

    def weighted_gini(rows):
        positive_rate = np.average(y[rows], weights=weights[rows])
        return 2 * weights[rows].sum() * positive_rate * (1 - positive_rate)

    def split_into_leaves(rows):
        splits = [
            (rows[x[rows] <= threshold], rows[x[rows] > threshold])
            for threshold in np.unique(x[rows])
        ]
        splits = [pair for pair in splits if min(map(len, pair)) >= 5]
        if not splits or not weighted_gini(rows):
            return [rows]
        left, right = min(splits, key=lambda pair: sum(map(weighted_gini, pair)))
        return split_into_leaves(left) + split_into_leaves(right)

    all_rows = np.arange(400)
    tree = trees.grow_tree(x[None], y, weights, seed=0, min_leaf=5, max_depth=None)
    predictions = trees.apply_tree(tree.nodes, x[None])
    expected_leaves = split_into_leaves(all_rows)
    assert len(tree.nodes) == 2 * len(expected_leaves) - 1
    assert all(
        np.allclose(predictions[r], np.average(y[r], weights=weights[r]))
        for r in expected_leaves
    )
    assert tree.gains[0] == pytest.approx(
        weighted_gini(all_rows) - sum(map(weighted_gini, expected_leaves))
    )


def test_skips_fitting_without_both_classes(spark, tmp_path):
    tables = {
        "fares_fact": [make_fare(d, 100.0 + d) for d in range(20)],
        "fare_checks": [("A-B", str(day(d)), str(day(9)), 5.0) for d in range(3)],
        "advice_requests": [(1, "AAA-BBB", day(200), day(5))],
    }
    data_dir = write_tables(tmp_path, tables)
    for query in (
        queries.logistic_coefficients,
        queries.logistic_test_scores,
        queries.model_roc_comparison,
        queries.forest_importances,
        queries.evaluate_saved_models,
    ):
        assert query(spark, data_dir).isEmpty()
    assert column(queries.cross_validate_logistic(spark, data_dir), "auc") == [None] * 5

    assert (
        column(queries.train_buy_wait_models(spark, data_dir), "roc_auc") == [None] * 6
    )
    for query in (queries.score_buy_wait, streams.stream_score_buy_wait):
        assert_rows_equal(
            query(spark, data_dir).select("proba_wait", "decision"), [(0.0, "Buy")]
        )
    answers_df = queries.advise_travellers(spark, data_dir)
    assert_rows_equal(
        answers_df.select("scored_price", "proba_wait", "decision"),
        [(105.0, None, None)],
    )


def test_ensemble_predictions_match_per_row_traversal():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 40, (3, 3000)) / 2
    y = rng.integers(0, 2, 3000)
    forest = [
        trees.grow_tree(x, y, np.ones(3000), 0, 2, depth).nodes
        for depth in (None, 0, 3)
    ]
    rows = rng.choice([*np.arange(80) / 4, np.nan, np.inf, -np.inf], (3, 250))

    def traverse(nodes, row, node_id=0):
        feature, threshold, child, proba_wait = nodes[node_id]
        return (
            proba_wait
            if child == node_id
            else traverse(nodes, row, child + (row[feature] > threshold))
        )

    expected = [sum(traverse(nodes, row) for nodes in forest) / 3 for row in rows.T]
    assert trees.apply_trees(trees.pack_trees(forest), rows).tolist() == expected
    assert set(trees.apply_tree(forest[1], rows)) == {y.mean()}


@pytest.mark.parametrize("n_rows", [0, 1, 65, 1500])
def test_scores_are_independent_of_block_size(n_rows, monkeypatch):
    rng = np.random.default_rng(2)
    x = np.array([*rng.random((2, 4000)), rng.integers(0, 2, 4000)])
    y = rng.integers(0, 2, 4000)
    forest = [
        trees.grow_tree(x, y, np.ones(4000), seed, 1, None).nodes for seed in range(3)
    ]

    def traverse(nodes, row, node_id=0):
        feature, threshold, child, proba_wait = nodes[node_id]
        return (
            proba_wait
            if child == node_id
            else traverse(nodes, row, child + (row[feature] > threshold))
        )

    expected = [
        sum(traverse(nodes, row) for nodes in forest) / 3 for row in x.T[:n_rows]
    ]
    for block_rows, block_trees in ((50, 2), (2000, 3)):
        monkeypatch.setattr(trees, "_BLOCK_ROWS", block_rows)
        monkeypatch.setattr(trees, "_BLOCK_TREES", block_trees)
        assert (
            trees.apply_trees(trees.pack_trees(forest), x[:, :n_rows]).tolist()
            == expected
        )


def test_cross_validation_input_is_column_pruned_and_sorted_by_date(
    spark, tmp_path, monkeypatch
):
    fares = [make_fare(d, 100.0 + d, f"A-{r}") for d in range(6) for r in range(30)]
    monkeypatch.setattr(queries.validation, "cross_validate_logistic", lambda df: df)
    input_df = queries.cross_validate_logistic(
        spark, write_tables(tmp_path, {"fares_fact": fares})
    )
    assert input_df.count() == 4 * 30 and "route_id" not in input_df.columns
    for file in input_df.inputFiles():
        dates = column(spark.read.parquet(file), "snapshot_date")
        assert dates == sorted(dates)
