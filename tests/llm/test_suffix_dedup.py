"""Test that substring deduplication exactly matches a brute-force sliding-window scan."""

import random

import pytest

from faretide.llm.suffix_dedup import deduplicate, remove_repeats
from tests.helpers import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    generate_prose,
)


def generate_overlapping_texts(window: int) -> dict[int, str | None]:
    """Generate texts from substrings of one source, plus duplicates, periodic texts and near matches."""
    rng = random.Random(window)
    source = generate_prose(0, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        source,
        "xyz" * 5000,
        generate_prose(1, 12_000),
        generate_prose(1, 12_000)[9:],
    ]
    texts += ["q" * (window + delta) for delta in (-1, 0, 1)]
    texts += [f"{n}{'0123456789' * 20}"[: window + n] for n in range(3)]
    for n in range(60):
        starts = [rng.randrange(len(source)) for _ in range(rng.randint(1, 4))]
        substrings = [
            source[start : start + rng.randint(1, 3 * window)] for start in starts
        ]
        texts.append(generate_prose(100 + n, rng.randint(0, 5)).join(substrings))
    rng.shuffle(texts)
    return dict(enumerate(texts, -10))


@pytest.mark.parametrize(
    "window, limits",
    [(100, {}), (7, {"memory_bytes": 0}), (30, {"max_group_bytes": 150})],
    ids=["default", "spilling", "hot groups"],
)
def test_remove_repeats_matches_brute_force(spark, window, limits):
    texts = generate_overlapping_texts(window)
    result = remove_repeats(make_docs_df(spark, texts.items()), window, **limits)
    assert collect_by_doc_id(
        result, "spans", "kept"
    ) == brute_force.remove_duplicate_spans(texts, window)


def test_preserves_valid_utf8_and_handles_null_and_duplicate_ids(spark):
    rows = [
        (1, "éabcdefghé"),
        (2, "©abcdefghè"),
        (3, "abcdefgh"),
        (3, "abcdefgh"),
        (4, None),
        (5, ""),
        (6, "abcd"),
        (7, "efgh and abcdefgh!"),
        (None, "abcdefgh"),
    ]
    docs = make_docs_df(spark, rows)
    result = deduplicate(docs, min_bytes=8)
    assert result.columns == docs.columns
    expected = [
        rows[0],
        (2, "©è"),
        (4, None),
        (5, ""),
        (6, "abcd"),
        (7, "efgh and !"),
        rows[-1],
    ]
    assert_rows_equal(result.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_docs_df(spark, [])).count() == 0


def test_deduplicates_long_text_with_many_duplicate_spans(spark):
    rng = random.Random(0)
    repeated_span = "<the same line again>"
    unique_spans = [f"{n}{rng.randbytes(60).hex()}{n}" for n in range(30_000)]
    text = repeated_span.join(unique_spans)
    (deduplicated,) = collect_by_doc_id(
        deduplicate(make_docs_df(spark, [(1, text)]), len(repeated_span)), "text"
    ).values()
    assert (
        deduplicated.encode()
        == brute_force.remove_duplicate_spans({1: text}, len(repeated_span))[1][1]
    )
