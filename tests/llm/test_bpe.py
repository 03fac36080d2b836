"""Test that BPE encoding matches tiktoken and decoding restores the original text."""

import random

import pytest

from faretide.llm import bpe, recipe
from tests.helpers import assert_rows_equal, make_df
from tests.llm.brute_force import make_reference_encoding
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    generate_prose,
)


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.from_file(recipe.tokenizer_path(recipe.RANK_FILE))


@pytest.mark.parametrize("block_bytes", [500, bpe.BLOCK_BYTES])
def test_encoding_matches_tiktoken_and_round_trips(spark, vocabulary, block_bytes):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_prose(n, 60) for n in range(30)),
                generate_prose(0, 200_000),
            ]
        )
    )
    encoded = bpe.encode(
        make_docs_df(spark, texts.items()), vocabulary, block_bytes=block_bytes
    )
    reference_encode = make_reference_encoding(vocabulary.ranks).encode_ordinary
    expected = {
        i: (reference_encode(text or ""), (text or "").encode())
        for i, text in texts.items()
    }
    assert (
        collect_by_doc_id(bpe.decode(encoded, vocabulary), "ids", "decoded") == expected
    )


@pytest.mark.parametrize("seed", range(30))
def test_merges_match_tiktoken_with_shuffled_ranks(seed):
    """With shuffled ranks, a merge can create a pair with higher priority than the current rank."""
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)
    )
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([b]) for b in range(256)), *tokens])
    }
    words = ["".join(rng.choices("aab", k=rng.randint(1, 30))) for _ in range(200)]
    token_ids = bpe.apply_merges(
        bpe.Vocabulary(ranks), [word.encode() for word in words]
    )
    assert token_ids.to_pylist() == make_reference_encoding(
        ranks
    ).encode_ordinary_batch(words)


def test_encode_handles_duplicate_ids_nulls_and_empty_input(spark, vocabulary):
    a_ids = [vocabulary.ranks[b"a"]]
    encoded = bpe.encode(
        make_docs_df(spark, [(1, "a"), (1, "a"), (None, "a"), (2, None)]), vocabulary
    )
    assert_rows_equal(encoded, [(1, a_ids), (1, a_ids), (None, a_ids), (2, [])])
    assert (
        bpe.decode(bpe.encode(make_docs_df(spark, []), vocabulary), vocabulary).count()
        == 0
    )


def test_unknown_ids_decode_to_replacement_character(spark, vocabulary):
    rows = [(1, [vocabulary.ranks[b"a"], None, -1, 10**6]), (2, None)]
    decoded = bpe.decode(
        make_df(spark, rows, "doc_id long, ids array<int>"), vocabulary
    )
    assert collect_by_doc_id(decoded, "decoded") == {
        1: ("a" + "\ufffd" * 3).encode(),
        2: b"",
    }
