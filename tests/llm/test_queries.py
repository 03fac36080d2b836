"""Test the predefined queries and the pipeline against the provided datasets."""

import hashlib
import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from faretide.llm import bpe, queries, recipe
from faretide.scratch import materialize
from tests.helpers import assert_rows_equal
from tests.llm import brute_force
from tests.llm.brute_force import make_reference_encoding, encode_with_reference
from tests.llm.corpora import collect_by_doc_id


def read(data_dir, table: str, *columns: str) -> dict:
    return dict(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=[*columns])
            .to_pydict()
            .values()
        )
    )


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    return dict(sorted(read(data_dir, "documents", "doc_id", "text").items()))


def test_bpe_round_trip(spark, data_dir, texts):
    encoding = make_reference_encoding(
        bpe.Vocabulary.from_file(recipe.tokenizer_path(recipe.RANK_FILE)).ranks
    )
    expected = [
        (
            i,
            len(ids),
            sha256(",".join(map(str, ids)).encode()),
            sha256(texts[i].encode()),
        )
        for i, ids in zip(texts, map(encoding.encode_ordinary, texts.values()))
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, data_dir), expected)


def test_jaccard_components(spark, data_dir, texts):
    sets = {i: brute_force.shingles(text, 4) for i, text in texts.items()}
    component_ids = brute_force.find_connected_components(
        sets, brute_force.find_similar_pairs(sets, "0.85")
    )
    result = queries.jaccard_components(spark, data_dir).drop("set_id")
    assert_rows_equal(result, [(i, len(sets[i]), component_ids[i]) for i in sets])


@pytest.mark.parametrize(
    "query, label, folds, fold",
    [
        (queries.toxicity_scores, "toxic", 5, 0),
        (queries.quality_scores, "quality", 3, 1),
    ],
)
def test_held_out_accuracy(spark, data_root, query, label, folds, fold):
    data_dir = str(data_root / "sf0.1")
    scored = collect_by_doc_id(query(spark, data_dir), "held_out", "predicted")
    assert all(
        held_out == (zlib.crc32(b"%d" % i) % folds == fold)
        for i, (held_out, _) in scored.items()
    )
    labels = read(data_dir, "labels", "doc_id", label)
    confusion = Counter(
        (true_label, scored[i][1]) for i, true_label in labels.items() if scored[i][0]
    )
    assert (
        confusion[1, 1] >= 9 * confusion[1, 0]
        and confusion[0, 0] >= 9 * confusion[0, 1]
    )


def test_top_inner_products(spark, data_dir):
    embeddings = read(data_dir, "embeddings", "vec_id", "embedding")
    vectors = {
        i: [math.floor(256 * x) for x in values] for i, values in embeddings.items()
    }
    query_vectors = {i: vector for i, vector in vectors.items() if i % 50 == 0}
    expected = brute_force.top_k_by_dot_product(
        query_vectors, vectors, 5, exclude_self=True
    )
    assert_rows_equal(queries.top_inner_products(spark, data_dir), expected)


def test_balanced_shards(spark, data_dir, texts):
    data = [text.encode() for text in texts.values()]
    sizes = np.array([len(text) + 8 for text in data])
    shards = (2 * np.cumsum(sizes) - sizes) * 24 // (2 * sizes.sum())
    slots = np.arange(len(data)) - shards.searchsorted(shards)
    result = queries.balanced_shards(spark, data_dir).drop("law", "grown_shard")
    expected_columns = [
        sizes.tolist(),
        map(zlib.crc32, data),
        shards.tolist(),
        slots.tolist(),
    ]
    assert_rows_equal(result, zip(texts, *expected_columns))


def test_source_mixture(spark, data_dir, texts):
    tokens_by_domain = dict(
        queries.source_mixture(spark, data_dir)
        .groupBy("domain")
        .sum("n_taken")
        .collect()
    )
    total_tokens = sum(len(text.split()) for text in texts.values())
    proportions = {
        domain: tokens / total_tokens for domain, tokens in tokens_by_domain.items()
    }
    assert proportions == pytest.approx(recipe.DOMAIN_WEIGHTS, abs=0.001)


def test_addressable_tokens(spark, data_dir, texts):
    token_ids = [
        np.array([*row, 0], "<u4")
        for row in encode_with_reference(recipe.TOKENIZER_FILE, texts.values())
    ]
    offsets = itertools.accumulate(map(len, token_ids), initial=0)
    expected = zip(texts, offsets, map(len, token_ids), map(zlib.crc32, token_ids))
    assert_rows_equal(queries.addressable_tokens(spark, data_dir), expected)


def test_suffix_array_dedup(spark, data_dir, texts):
    expected = [
        (
            i,
            len(texts[i].encode()),
            len(texts[i].encode()) - len(remaining),
            len(spans),
            sha256(remaining),
        )
        for i, (spans, remaining) in brute_force.remove_duplicate_spans(
            texts, 100
        ).items()
    ]
    assert_rows_equal(queries.suffix_array_dedup(spark, data_dir), expected)


def test_pipeline_applies_all_stages(spark, data_dir):
    dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        dfs.append(materialize(stage(spark, dfs[-1], data_dir)))
    assert all(df.dtypes == dfs[0].dtypes for df in dfs[:-1])
    _, filtered, doc_deduped, span_deduped, mixed = (
        collect_by_doc_id(df, "text") for df in dfs[:-1]
    )

    labels = read(data_dir, "labels", "doc_id", "quality")
    assert sum((i in filtered) == label for i, label in labels.items()) >= 0.97 * len(
        labels
    )
    sets = {i: brute_force.shingles(text, 5) for i, text in filtered.items()}
    assert set(doc_deduped) == set(
        brute_force.find_connected_components(
            sets, brute_force.find_similar_pairs(sets, "0.8")
        ).values()
    )
    expected_bytes = {
        i: remaining
        for i, (_, remaining) in brute_force.remove_duplicate_spans(
            doc_deduped, 100
        ).items()
        if remaining
    }
    assert set(span_deduped) == set(expected_bytes) and span_deduped != doc_deduped
    assert all(
        0 <= len(span_deduped[i].encode()) - len(expected_bytes[i]) < 10
        for i in span_deduped
    )
    assert mixed.items() < span_deduped.items()
    assert collect_by_doc_id(dfs[-1], "decoded_sha256") == {
        i: sha256(t.encode()) for i, t in mixed.items()
    }


def test_pipeline_handles_empty_corpus(spark, data_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(f"{data_dir}/{name}").slice(0, 0), tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
