"""Tests that norm and coordinate pruning do not change top-k search results."""

import math

import numpy as np
import pytest

from faretide.llm.top_k import TopKSearch, Vectors, top_k
from tests.helpers import assert_rows_equal, make_df
from tests.llm.brute_force import top_k_by_dot_product


def table(spark, rows, element_type="long"):
    return make_df(
        spark,
        [(*row, 0) for row in rows],
        f"vec_id long, vector array<{element_type}>, norm int",
    )


@pytest.mark.parametrize(
    "scale, width", [(1, 3), (100, 20), (10**7, 12)], ids=["ties", "plain", "huge"]
)
def test_integer_vectors_match_brute_force(spark, scale, width):
    rng = np.random.default_rng(width)
    values = rng.normal(size=(2500, width)) * rng.lognormal(0, 0.4, (2500, 1)) * scale
    vectors = dict(enumerate(values.astype(int).tolist())) | {0: [0] * width}
    queries = {i: vectors[i] for i in range(0, 2500, 100)}
    result = top_k(
        table(spark, queries.items()), table(spark, vectors.items()), 5, True, 16, 3000
    )
    assert sorted(map(tuple, result.collect())) == top_k_by_dot_product(
        queries, vectors, 5, True
    )


@pytest.mark.parametrize("length", [20, 300], ids=["ordinary", "longest"])
def test_heavily_duplicated_vector_matches_brute_force(spark, length):
    values = np.random.default_rng(1).integers(-40, 40, (3600, 8))
    values[::3] = length
    vectors = dict(enumerate(values.tolist()))
    queries = {i: vectors[i] for i in [*range(20), 3597]}
    result = top_k(
        table(spark, queries.items()), table(spark, vectors.items()), 5, True, 16, 1000
    )
    assert sorted(map(tuple, result.collect())) == top_k_by_dot_product(
        queries, vectors, 5, True
    )
    assert len(Vectors.of(np.arange(3600), values).first_copies(6).ids) == 2406


def test_float_vectors_with_only_negative_scores(spark):
    rng = np.random.default_rng(0)
    vectors = dict(enumerate(rng.uniform(0.1, 1, (1500, 6)).tolist()))
    queries = dict(enumerate(rng.uniform(-1, -0.1, (9, 6)).tolist()))
    result = top_k(
        table(spark, queries.items(), "double"),
        table(spark, vectors.items(), "double"),
        3,
    )
    assert_rows_equal(result, top_k_by_dot_product(queries, vectors, 3, False))


@pytest.mark.parametrize(
    "spread, width", [(1.0, 40), (0.0, 6)], ids=["by length", "by coordinates"]
)
def test_pruning_skips_most_dot_products(spread, width):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(20_000, width))
    values *= rng.lognormal(0, spread, (20_000, 1)) / np.linalg.norm(
        values, axis=1, keepdims=True
    )
    search = TopKSearch(
        Vectors.of(np.arange(10), values[:10]), np.full(10, -np.inf), 5, False
    )
    search.scan(Vectors.of(np.arange(20_000), values), bucket_rows=200)
    assert search.verified < 0.1 * 10 * 20_000
    expected_ids = np.argsort(-values[:10] @ values.T)[:, :5]
    assert sorted(search.results()["vec_id"]) == sorted(expected_ids.ravel())


def test_handles_edge_case_vectors_and_empty_inputs(spark):
    invalid = [
        (7, None),
        (8, [1.0, None]),
        (9, [math.nan]),
        (10, [math.inf, 1.0]),
        (None, [9.0]),
    ]
    valid = {1: [1.0, 2.0], 2: [3.0], 3: [], 4: [1.0, 1.0, 5.0]}
    vectors_df = table(
        spark, [*invalid, *valid.items(), (2, [3.0]), (2, [-1.0])], "double"
    )
    assert_rows_equal(
        top_k(vectors_df, vectors_df, 5, True),
        top_k_by_dot_product(valid, valid, 5, True),
    )
    assert top_k(vectors_df, table(spark, []), 5).count() == 0
    assert top_k(table(spark, []), vectors_df, 5).count() == 0
