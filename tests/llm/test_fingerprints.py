"""Test bottom-k sketch estimates against exact shingle sets."""

import re

import pytest
from pyspark.sql.functions import col, isnotnull, lit

from faretide.llm import fingerprints as fp
from tests.helpers import assert_rows_equal, make_df
from tests.llm.brute_force import shingles
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, make_docs_df, words


def compare(spark, pairs):
    a, b = col("a"), col("b")
    sketches = make_df(spark, pairs, "a string, b string").withColumns(
        {"a": fp.sketch(a), "b": fp.sketch(b)}
    )
    return sketches.select(
        fp.estimate_jaccard(a, b),
        fp.estimate_containment(a, b),
        fp.estimate_cardinality(a),
    ).collect()


def compute_exact_overlap(a: str, b: str) -> tuple[float, float, int]:
    set_a, set_b = shingles(a, 5), shingles(b, 5)
    return (
        len(set_a & set_b) / len(set_a | set_b),
        len(set_a & set_b) / len(set_a),
        len(set_a),
    )


def test_estimates_are_exact_for_small_sets_and_approximate_for_large_sets(spark):
    tokens = words(0, 100_000)
    slice_bounds = [
        (0, 60, 20, 120),
        (10, 30, 0, 100),
        (0, 3000, 1500, 4500),
        (0, 100_000, 0, 80_000),
    ]
    pairs = [
        (" ".join(tokens[a:b]), " ".join(tokens[c:d])) for a, b, c, d in slice_bounds
    ]
    estimates = compare(spark, pairs)
    assert_rows_equal(
        estimates[:2],
        [compute_exact_overlap(*pair) for pair in pairs[:2]],
        ordered=True,
    )
    for estimate, pair in zip(estimates[2:], pairs[2:]):
        assert estimate[:2] == pytest.approx(compute_exact_overlap(*pair)[:2], abs=0.12)
        assert estimate[2] == pytest.approx(compute_exact_overlap(*pair)[2], rel=0.25)


def test_empty_short_and_reformatted_texts(spark):
    pairs = [
        (None, " "),
        ("", "a b"),
        ("a b", None),
        ("a b", " A\n\tb "),
        ("a b", "b a"),
    ]
    expected = [(1, 1, 0), (0, 1, 0), (0, 0, 1), (1, 1, 1), (0, 0, 1)]
    assert_rows_equal(compare(spark, pairs), expected, ordered=True)


def test_merged_partial_sketches_match_full_sketch(spark):
    tokens = words(1, 3000)
    parts = [(1, " ".join(tokens[start : start + 1504])) for start in (0, 1500)]
    full_sketch = collect_by_doc_id(
        fp.fingerprint_documents(make_docs_df(spark, [(1, " ".join(tokens))])), "sketch"
    )[1]
    sketches = fp.fingerprint_documents(
        make_docs_df(spark, [*parts, *parts, (1, None), (None, "")])
    )
    assert collect_by_doc_id(
        fp.merge_sketches_by_key(sketches, ["doc_id"]), "sketch"
    ) == {1: full_sketch, None: []}
    merged = fp.merge(*[fp.sketch(lit(part)) for _, part in parts])
    assert (
        spark.range(1).select(fp.sketch_from_hex(fp.sketch_to_hex(merged))).first()[0]
        == full_sketch
    )


def test_fingerprints_all_rows_without_python_udfs(spark):
    sketches = fp.fingerprint_documents(
        make_docs_df(spark, [(None, text) for text in EDGE_CASE_TEXTS])
    )
    assert sketches.where(isnotnull("sketch")).count() == len(EDGE_CASE_TEXTS)
    assert not re.search(
        "Python|Pandas|InArrow", sketches._jdf.queryExecution().simpleString()
    )
    assert fp.fingerprint_documents(make_docs_df(spark, [])).count() == 0
