"""Test Bradley-Terry quality ranking on synthetic prose and deliberately corrupted variants."""

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from faretide.llm import quality
from faretide.llm.documents import sample_by_hash
from faretide.llm.text_statistics import FEATURES
from tests.helpers import assert_rows_equal, column, make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    generate_prose,
    words,
)

LABELS_SCHEMA = "doc_id long, label int"


def make_doc_text(doc_id: int) -> str:
    """Generate prose, or one of three kinds of low-quality text for every fourth document."""
    tokens = words(doc_id, 20 + doc_id % 200)
    low_quality_texts = [
        "!! ".join(tokens).upper(),
        " | ".join(tokens),
        " ".join(sorted(tokens[:3] * 20)),
    ]
    return (
        generate_prose(doc_id, len(tokens))
        if doc_id % 4
        else low_quality_texts[doc_id % 3]
    )


@pytest.fixture(scope="module")
def corpus(spark):
    labels = make_df(
        spark,
        [(n, int(n % 4 > 0)) for n in range(150)] + [(200, None), (None, 0)],
        LABELS_SCHEMA,
    )
    return make_docs_df(spark, [(n, make_doc_text(n)) for n in range(400)]), labels


def test_drops_unlabelled_low_quality_text_and_keeps_prose(spark, corpus):
    docs, labels = corpus
    edge_case_docs = make_docs_df(
        spark,
        [
            (500, None),
            (501, " "),
            (1, make_doc_text(1)),
            (502, generate_prose(0, 100_000)),
        ],
    )
    filtered = quality.drop_low_quality(docs.union(edge_case_docs), labels)
    assert filtered.columns == docs.columns
    assert column(filtered, "doc_id", "doc_id") == [n for n in range(400) if n % 4] + [
        502
    ]


def test_rejects_requested_fraction_of_corpus(corpus):
    scored = sorted(
        collect_by_doc_id(
            quality.score_quality(*corpus, 0.6), "rating", "score", "keep"
        ).values()
    )
    assert [row[1:] for row in scored] == sorted(row[1:] for row in scored)
    assert sum(not keep for _, _, keep in scored) == pytest.approx(240, abs=3)


def test_fit_preferences_recovers_true_weights(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(500, len(FEATURES)))
    true_weights = rng.normal(0, 0.4, len(FEATURES))
    a, b = rng.integers(0, 500, (2, 40_000))
    a_wins = rng.random(len(a)) < 1 / (
        1 + np.exp((features[b] - features[a]) @ true_weights)
    )
    pairs = zip(np.where(a_wins, a, b).tolist(), np.where(a_wins, b, a).tolist())
    weights = quality.fit_preferences(
        make_df(
            spark, enumerate(features.tolist()), "doc_id long, features array<double>"
        ),
        make_df(spark, [*pairs, (None, 1), (1, 999)], "winner_id long, loser_id long"),
    )
    assert list(weights.values()) == pytest.approx(true_weights, abs=0.04)


def test_keeps_all_non_blank_texts_when_label_class_is_missing(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "word"), (3, "one")]
    scored = quality.score_quality(
        make_docs_df(spark, rows), make_df(spark, [(3, 1)], LABELS_SCHEMA)
    )
    expected = [
        (n, 0.5, True) if (text or "").strip() else (n, 0.0, False) for n, text in rows
    ]
    assert_rows_equal(scored.drop("rating"), expected)
    assert (
        quality.score_quality(
            make_docs_df(spark, []), make_df(spark, [], LABELS_SCHEMA)
        ).count()
        == 0
    )


@pytest.mark.parametrize("max_rows", [40, 6000])
def test_sample_by_hash_matches_full_sort(spark, max_rows):
    df, hash_col = spark.range(5000), xxhash64("id")
    assert_rows_equal(
        sample_by_hash(df, hash_col, max_rows), df.orderBy(hash_col).limit(max_rows)
    )
