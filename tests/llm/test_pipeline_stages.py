"""Test each pipeline stage in isolation on edge-case rows. All texts are synthetic."""

import hashlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from faretide.scratch import materialize
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpora import CONFLICTING_COLUMNS, generate_prose

TEXT = generate_prose(1, 80)
LONG = generate_prose(2, 100_000)
BLANK_TEXT_ROWS = [(-1, None), (-2, ""), (-3, " \n")]
NULL_ID_ROWS = [(None, TEXT), (None, TEXT)]
ORIGINAL_ROWS = [(-9, TEXT), (-7, LONG)]
DUPLICATE_ROW = (-8, TEXT)
ROWS = [
    *BLANK_TEXT_ROWS,
    *NULL_ID_ROWS,
    *ORIGINAL_ROWS,
    DUPLICATE_ROW,
    DUPLICATE_ROW,
    (-9, ""),
]


@pytest.fixture(scope="module")
def docs(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    base_docs = make_df(spark, [(*row, None, None, None) for row in ROWS], schema)
    return materialize(
        base_docs.select("*", *[lit("x").alias(name) for name in CONFLICTING_COLUMNS])
    )


def get_stage_output(stage, docs, data_dir):
    result = materialize(stage(docs.sparkSession, docs, data_dir))
    assert result.dtypes == docs.dtypes
    return result


def test_filter_quality(spark, docs, data_dir):
    source_docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    all_docs = docs.union(
        source_docs.select("*", *[lit("x") for _ in CONFLICTING_COLUMNS])
    )
    retained_ids = [
        row.doc_id
        for row in get_stage_output(
            corpus_pipeline.filter_quality, all_docs, data_dir
        ).collect()
    ]
    assert retained_ids.count(None) == 2 and not {-1, -2, -3} & set(retained_ids)
    assert retained_ids.count(-9) == retained_ids.count(-8) <= 1
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    high_quality_ids = {row["doc_id"] for row in labels if row["quality"]}
    assert len(high_quality_ids & set(retained_ids)) >= 0.97 * len(high_quality_ids)


def test_drop_near_duplicates(docs, data_dir):
    deduplicated = get_stage_output(
        corpus_pipeline.drop_near_duplicates, docs, data_dir
    )
    assert_rows_equal(
        deduplicated.select("doc_id", "text"),
        [*BLANK_TEXT_ROWS, *NULL_ID_ROWS, *ORIGINAL_ROWS],
    )


def test_cut_repeated_passages(docs, data_dir):
    deduplicated = get_stage_output(
        corpus_pipeline.cut_repeated_passages, docs, data_dir
    )
    expected = [
        (i, text, None if text is None else len(text))
        for i, text in [*BLANK_TEXT_ROWS, *NULL_ID_ROWS, *ORIGINAL_ROWS]
    ]
    assert_rows_equal(deduplicated.select("doc_id", "text", "n_chars"), expected)


def test_mix_sources(docs, data_dir):
    sampled = (
        get_stage_output(corpus_pipeline.mix_sources, docs, data_dir)
        .select("doc_id", "text")
        .collect()
    )
    assert len(set(sampled)) == len(sampled)
    assert {(-7, LONG)} <= set(map(tuple, sampled)) <= {*ORIGINAL_ROWS, DUPLICATE_ROW}


def test_encode_tokens(spark, docs, data_dir):
    encoded = corpus_pipeline.encode_tokens(spark, docs, data_dir)
    expected = [
        (i, bool(text), hashlib.sha256((text or "").encode()).hexdigest())
        for i, text in ROWS
    ]
    assert_rows_equal(
        encoded.select("doc_id", col("n_tokens") > 0, "decoded_sha256"), expected
    )
