"""Predefined queries over a data directory with `documents`, `labels` and `embeddings` tables.

Each query runs one operator over a full table. Large outputs are reported as checksums so that two
runs can be compared row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    floor,
    lit,
    sha2,
    size,
    transform,
    when,
)

from faretide.llm import (
    bpe,
    jaccard_join,
    mixing,
    quality,
    recipe,
    sharding,
    suffix_dedup,
    token_files,
    top_k,
    toxicity,
)
from faretide.llm.documents import select_texts
from faretide.plans.data import load
from faretide.scratch import scratch_path


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning token counts and checksums of both forms."""
    return round_trip_tokens(load(spark, data_dir, "documents")).drop("ids")


def round_trip_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token `ids`, token count, and SHA-256 of the ids and decoded text."""
    vocabulary = bpe.Vocabulary.from_file(
        recipe.tokenizer_path(recipe.RANK_FILE, tokenizer_dir)
    )
    ids_csv = array_join(col("ids").cast("array<string>"), ",")
    return bpe.round_trip(docs, vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.85 on 4-word shingles."""
    return jaccard_join.similar_groups(
        load(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a lexicon trained on four fifths of the toxicity labels."""
    docs = load(spark, data_dir, "documents")
    is_holdout = recipe.is_toxicity_holdout()
    labels = recipe.training_labels(
        load(spark, data_dir, "labels"), "toxic", is_holdout
    )
    scored = toxicity.score_toxicity(docs, toxicity.fit_lexicon(docs, labels))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted, "n_hits"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a ranking model trained on two thirds of the quality labels."""
    docs = load(spark, data_dir, "documents")
    is_holdout = recipe.is_quality_holdout()
    labels = recipe.training_labels(
        load(spark, data_dir, "labels"), "quality", is_holdout
    )
    predicted = col("keep").cast("int").alias("predicted")
    scored = quality.score_quality(docs, labels)
    return scored.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted, "rating"
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 inner-product neighbours of every 50th embedding, quantized to 1/256."""

    def quantize(component):
        scaled = 256 * component.cast("double")
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    embeddings = load(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", quantize).alias("vector")
    )
    return top_k.top_k(
        vectors.filter(col("vec_id") % 50 == 0), vectors, k=5, exclude_self=True
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents, in id order, to 24 shards of nearly equal byte size.

    The sharding strategy (`law`) is `bytes`. Adding a shard moves every boundary, so `grown_shard`
    is null.
    """
    records = select_texts(load(spark, data_dir, "documents")).select(
        "doc_id",
        sharding.record_size().alias("size"),
        crc32(col("text").cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
    )
    sharded = sharding.assign_shards(records, 24, order=["doc_id", "text_crc32"])
    return sharded.withColumn("grown_shard", lit(None).cast("int"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample as many words as the corpus contains, at the target weights, in up to four epochs."""
    return mixing.mix_sources(
        load(spark, data_dir, "documents"), recipe.build_mixture_levels(), max_epochs=4
    )


def addressable_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files with end-of-document id 0, then read back offsets, counts and checksums."""
    path = scratch_path(spark, "tokens")
    tokenizer_file = recipe.tokenizer_path(recipe.TOKENIZER_FILE)
    token_files.write_texts(
        load(spark, data_dir, "documents"), path, tokenizer_file, end_id=0
    )
    stored_docs = token_files.read_documents(spark, path, raw=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first, and report removals per document."""
    deduped = suffix_dedup.remove_repeats(
        load(spark, data_dir, "documents"), min_bytes=100
    )
    removed_bytes = aggregate(
        "spans", lit(0), lambda acc, span: acc + span["stop"] - span["start"]
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        removed_bytes.cast("long").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
