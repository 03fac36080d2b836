"""Test weighted token budgets, local redistribution of shortfalls and sampling to budget."""

from collections import Counter

from pyspark.sql.functions import lit

from faretide.llm.mixing import (
    MixtureLevel,
    mix_sources,
    sample_mixed_documents,
    plan_budgets,
)
from tests.helpers import assert_rows_equal, make_df

DOCS_SCHEMA = "doc_id long, text string, lang string, source string"
LEVELS = [MixtureLevel("lang", {"en": 3, "de": 1}, default=0), MixtureLevel("source")]


def collect_budgets(
    spark, available: dict[str, int], total_tokens: int
) -> dict[str, int]:
    rows = [(path.split("/"), tokens) for path, tokens in available.items()]
    leaves = make_df(spark, rows, "path array<string>, available long")
    budgets = plan_budgets(leaves, [MixtureLevel("domain"), *LEVELS], total_tokens)
    return {"/".join(row.path): row.budget for row in budgets.collect()}


def test_shortfall_is_redistributed_to_siblings_before_ancestors(spark):
    available = {
        "web/en/a": 50,
        "web/en/b": 400,
        "web/de/a": 300,
        "web/xx/a": 999,
        "law/en/a": 2000,
    }
    assert list(map(collect_budgets(spark, available, 800).get, available)) == [
        50,
        250,
        100,
        0,
        400,
    ]
    assert list(map(collect_budgets(spark, available, 1400).get, available)) == [
        50,
        400,
        250,
        0,
        700,
    ]
    assert list(map(collect_budgets(spark, available, 2000).get, available)) == [
        50,
        400,
        300,
        0,
        1250,
    ]


def test_each_leaf_is_sampled_in_epoch_order_up_to_budget(spark):
    rows = [(n, "w " * (n % 7 + 1), "en" if n % 10 else "de", "a") for n in range(700)]
    docs = make_df(spark, rows, DOCS_SCHEMA)
    sampled = sorted(
        mix_sources(docs, LEVELS, 2800, max_epochs=3).collect(),
        key=lambda row: (row.epoch, row.shuffle_key),
    )
    for lang, budget, expected_counts in [("en", 2100, {1}), ("de", 700, {2, 3})]:
        leaf_rows = [row for row in sampled if row.lang == lang]
        assert sum(row.n_taken for row in leaf_rows) == budget
        assert all(row.n_taken == row.n_tokens for row in leaf_rows[:-1])
        assert set(Counter(row.doc_id for row in leaf_rows).values()) == expected_counts

    assert_rows_equal(
        mix_sources(docs.repartition(5), LEVELS, 2800, max_epochs=3), sampled
    )
    reseeded = mix_sources(docs, LEVELS, 2800, max_epochs=3, seed=1).collect()
    assert {row.doc_id for row in reseeded} != {row.doc_id for row in sampled}


def test_handles_edge_case_rows_and_budget_exceeding_corpus_size(spark):
    eligible_rows = [(1, "a b", "en", None), (2, "w " * 300_000, "de", "x")]
    excluded_rows = [
        eligible_rows[0],
        (3, None, "en", "x"),
        (4, " ", "en", "x"),
        (None, "a", "en", "x"),
    ]
    docs = make_df(
        spark, [*eligible_rows, *excluded_rows, (5, "a", None, "x")], DOCS_SCHEMA
    )
    docs = docs.withColumns({"path": lit(1), "n_tokens": lit("x")})
    assert_rows_equal(
        sample_mixed_documents(docs, LEVELS, total_tokens=10**9),
        [(*r, 1, "x") for r in eligible_rows],
    )
    assert mix_sources(make_df(spark, [], DOCS_SCHEMA), LEVELS).count() == 0
