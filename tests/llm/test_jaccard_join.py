"""Test that the parity-sketch similarity join exactly matches an all-pairs comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from faretide.llm.components import connected_components
from faretide.llm.jaccard_join import (
    drop_near_duplicates,
    link_counts,
    similar_groups,
    similar_pairs,
)
from faretide.llm.parity_sketches import Bands, build_shingle_sets
from tests.helpers import assert_rows_equal, make_df
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, make_docs_df, words


def generate_near_duplicates(seed: int) -> dict[int, str | None]:
    """Generate text variants, many near the similarity threshold, and texts sharing boilerplate."""
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS, "ONE", " one\t", "É x", "é x", None, ""]
    for size, n_variants in [
        (3, 4),
        (9, 8),
        (20, 10),
        (60, 12),
        (110, 45),
        (700, 6),
        (30_000, 2),
    ]:
        for _ in range(n_variants):
            variant = words(size, size)[: size - rng.randint(0, size // 9 + 1)]
            for _ in range(rng.randint(0, min(size // 45, 20))):
                variant[rng.randrange(len(variant))] = f"edit{rng.randrange(3)}"
            texts.append(" ".join(variant))
    texts += [" ".join(words(1, 40) + words(500 + n, n)) for n in range(25)]
    rng.shuffle(texts)
    return dict(enumerate(texts, -20))


@pytest.mark.parametrize(
    "width, threshold, tile_rows", [(4, "0.85", 256), (5, "0.8", 4)]
)
def test_similar_groups_match_brute_force(spark, width, threshold, tile_rows):
    texts = generate_near_duplicates(width)
    sets = {i: brute_force.shingles(text, width) for i, text in texts.items()}
    component_ids = brute_force.find_connected_components(
        sets, brute_force.find_similar_pairs(sets, threshold)
    )
    groups = similar_groups(
        make_docs_df(spark, texts.items()), width, float(threshold), tile_rows
    )
    assert collect_by_doc_id(groups, "n_shingles", "component_id") == {
        i: (len(sets[i]), component_ids[i]) for i in sets
    }


def test_similar_pairs_match_brute_force_on_distinct_sets(spark):
    texts = generate_near_duplicates(0)
    min_id_by_set = {
        brute_force.shingles(texts[i], 3): i for i in sorted(texts, reverse=True)
    }
    expected = brute_force.find_similar_pairs(
        {i: shingle_set for shingle_set, i in min_id_by_set.items()}, "0.7"
    )
    pairs = similar_pairs(make_docs_df(spark, texts.items()), 3, 0.7, tile_rows=8)
    assert_rows_equal(
        pairs, [(*pair, similarity) for pair, similarity in expected.items()]
    )


def test_link_counts_include_exact_duplicates(spark):
    texts = generate_near_duplicates(1)
    sets = {i: brute_force.shingles(text, 5) for i, text in texts.items()}
    degrees = Counter(
        itertools.chain.from_iterable(brute_force.find_similar_pairs(sets, "0.8"))
    )
    counts = link_counts(
        make_docs_df(spark, [*texts.items(), (None, "one")]), tile_rows=8
    )
    assert collect_by_doc_id(counts, "n_links") == {
        i: degrees[i] for i in [*texts, None]
    }


@pytest.mark.parametrize("threshold", ["0.3", "0.5", "0.8", "0.85", "1"])
def test_similar_sets_share_blocking_key_after_dropping_spare_keys(threshold):
    rng = random.Random(threshold)
    texts = [
        " ".join(rng.sample("abcdefghijklmn", rng.randint(1, 14))) for _ in range(300)
    ]
    keys = Bands(float(threshold)).block_keys(build_shingle_sets(pa.array(texts), 1))
    keys_by_row = [set() for _ in texts]
    entries = sorted(
        zip(*(keys[name].tolist() for name in ("row", "band", "spare", "key")))
    )
    for (row, _, n_spare), group in itertools.groupby(entries, lambda entry: entry[:3]):
        keys_by_row[row].update([entry[3] for entry in group][n_spare:])
    sets = {row: frozenset(text.split()) for row, text in enumerate(texts)}
    assert all(
        keys_by_row[a] & keys_by_row[b]
        for a, b in brute_force.find_similar_pairs(sets, threshold)
    )


def test_hamming_distance_is_lower_bound_on_symmetric_difference():
    texts = [" ".join(map(str, range(shift, shift + 200))) for shift in range(0, 40, 3)]
    bands = Bands(0.8)
    sketches = bands.sketches(
        build_shingle_sets(pa.array(texts), 1), bands.tops.searchsorted(200)
    )
    distances = np.bitwise_count(sketches ^ sketches[0]).sum(axis=1)
    differences = 2 * np.arange(0, 40, 3)
    assert (distances <= differences).all() and (distances >= 0.8 * differences).all()


def test_keeps_one_document_per_group_with_inclusive_threshold(spark):
    eight_words = " ".join(words(3, 9)[:8])
    nine_words = " ".join(words(3, 9))
    rows = [
        (5, nine_words),
        (2, eight_words),
        (2, eight_words),
        (7, "a"),
        (7, "b"),
        (8, "B"),
        (9, None),
        (10, ""),
    ]
    docs = make_docs_df(spark, [*rows, (None, nine_words), (None, nine_words)])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [
        (2, eight_words),
        (7, "b"),
        (9, None),
        (10, ""),
        (None, nine_words),
        (None, nine_words),
    ]
    assert_rows_equal(deduplicated.select("doc_id", "text"), expected)


def test_empty_input_returns_no_groups(spark):
    assert similar_groups(make_docs_df(spark, [])).count() == 0


def test_connected_components_on_path_and_star_graphs(spark):
    path_nodes = random.Random(0).sample(range(40), 40)
    edges = [
        *itertools.pairwise(path_nodes),
        *((999, n) for n in range(100, 400)),
        (7, 7),
        (None, 3),
    ]
    component_ids = collect_by_doc_id(
        connected_components(make_df(spark, edges, "a long, b long")), "component_id"
    )
    assert component_ids == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )
