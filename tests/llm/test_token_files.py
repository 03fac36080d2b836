"""Round-trip and random access tests for token files."""

import io
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faretide.llm import addressable_codes, recipe, token_files
from faretide.llm.tokenizing import CorpusTokenizer
from tests.helpers import assert_rows_equal, make_df
from tests.llm.brute_force import encode_with_reference
from tests.llm.corpora import EDGE_CASE_TEXTS, make_docs_df, generate_prose


class CountingFile(io.BytesIO):
    bytes_read = 0

    def read_at(self, n_bytes: int, offset: int) -> bytes:
        self.bytes_read += n_bytes
        self.seek(offset)
        return self.read(n_bytes)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 300) | st.integers(0, 2**32 - 1), max_size=40),
    st.sampled_from([None, [32], [1, 2, 3, 26], [8, 8, 8, 8], [13, 19]]),
    st.data(),
)
def test_codes_round_trip(values, widths, data):
    encoded = addressable_codes.encode(np.array(values, np.uint32), widths)
    codes = addressable_codes.DirectlyAddressableCodes(CountingFile(encoded).read_at)
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert list(codes) == values
    assert codes.slice(start, stop).tolist() == values[start:stop]


def test_codes_are_compact_and_random_access_reads_few_bytes():
    values = np.minimum(np.random.default_rng(0).zipf(1.2, 1_200_000), 50_000).astype(
        np.uint32
    )
    file = CountingFile(addressable_codes.encode(values))
    codes = addressable_codes.DirectlyAddressableCodes(file.read_at)
    chunk_widths = addressable_codes.optimal_chunk_widths(values)
    for uniform_widths in ([16], [8] * 2, [4] * 4, [2] * 8):
        assert len(file.getvalue()) < len(
            addressable_codes.encode(values, uniform_widths)
        )
    for position in [
        0,
        511,
        512,
        513,
        *range(1000, len(values), 9973),
        len(values) - 1,
    ]:
        file.bytes_read = 0
        assert codes[position] == values[position]
        assert file.bytes_read < 80 * len(chunk_widths)
    assert (codes.slice(77, len(values)) == values[77:]).all()


@pytest.mark.parametrize("name", [recipe.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_deduplicated_word_encoding_matches_reference(name):
    rng = random.Random(0)
    fragments = [
        *"  \n\t\r.,'!s1é日\u00a0\u0085\u2003",
        "'ll",
        "the",
        " of",
        "<|endoftext|>",
    ]
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(3000)
    ]
    with open(recipe.tokenizer_path(name), encoding="utf-8") as file:
        batches = [pa.array(texts[:2]), pa.array(texts[2:])]
        tokenizer = CorpusTokenizer(file.read())
    assert pa.concat_arrays(
        tokenizer.encode(batches)
    ).to_pylist() == encode_with_reference(name, texts)
    assert tokenizer.encode(batches[:1])[0].to_pylist() == [[], []]


def test_corpus_is_stored_in_doc_id_order(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(n, 40) for n in range(50)),
        generate_prose(0, 50_000),
    ]
    path = str(tmp_path / "with space")
    tokenizer = recipe.tokenizer_path(recipe.TOKENIZER_FILE)
    token_files.write_texts(
        make_docs_df(spark, enumerate(texts)), path, tokenizer, 0, file_tokens=400
    )

    ids = [
        [*tokens, 0] for tokens in encode_with_reference(recipe.TOKENIZER_FILE, texts)
    ]
    offsets = itertools.accumulate(map(len, ids), initial=0)
    assert_rows_equal(
        token_files.read_documents(spark, path),
        zip(range(99), offsets, map(len, ids), ids),
    )

    corpus = list(itertools.chain(*ids))
    valid_positions = [*range(0, len(corpus), 997), len(corpus) - 1]
    positions_df = make_df(
        spark,
        [(p,) for p in [*valid_positions, 0, None, -1, len(corpus)]],
        "position long",
    )
    assert_rows_equal(
        token_files.read_tokens_at(positions_df, path),
        [(p, corpus[p]) for p in valid_positions],
    )


def test_write_ids_handles_edge_case_rows_and_partial_files(spark, tmp_path):
    (tmp_path / "data").mkdir()
    (tmp_path / "data" / "000000-0000-torn.dac").write_bytes(b"TOKDAC01")
    rows = [(2, [7, None, 70_000]), (None, [5]), (2, [1]), (1, None), (3, [])]
    encoded_df = make_df(spark, rows, "doc_id long, ids array<long>")
    token_files.write_ids(encoded_df, str(tmp_path))
    expected = [
        (None, 0, 1, [5]),
        (1, 1, 0, []),
        (2, 1, 1, [1]),
        (2, 2, 2, [7, 70_000]),
        (3, 4, 0, []),
    ]
    assert_rows_equal(token_files.read_documents(spark, str(tmp_path)), expected)
    with pytest.raises(FileExistsError):
        token_files.write_ids(encoded_df, str(tmp_path))


def test_empty_corpus_writes_empty_store(spark, tmp_path):
    tokenizer = recipe.tokenizer_path(recipe.TOKENIZER_FILE)
    token_files.write_texts(make_docs_df(spark, []), str(tmp_path), tokenizer)
    assert token_files.read_documents(spark, str(tmp_path)).count() == 0
