"""Build training tokens from raw documents: filter, deduplicate in two passes, mix and tokenize.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the
full output of the previous stage. All but the last preserve the input columns, including extra
ones, and treat rows with the same id as one document, using their maximum text value. Texts are
never truncated on read, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from faretide.llm import (
    cli,
    jaccard_join,
    mixing,
    quality,
    queries,
    recipe,
    suffix_dedup,
)
from faretide.plans.data import load
from faretide.scratch import stores_result

# Fraction of the cleaned corpus sampled into the mixture. Downsampling lets the weights take
# effect without repeating documents that were just deduplicated.
MIXED_SHARE = 0.8

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a ranking model trained on the quality labels.

    Null and blank texts are dropped, documents with tied scores are kept or dropped together, and
    rows with a null id are kept.
    """
    labels = load(spark, sf_dir, "labels")
    train_labels = recipe.training_labels(
        labels, "quality", recipe.is_quality_holdout()
    )
    return quality.drop_low_quality(docs, train_labels)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster linked by 80% Jaccard similarity of 5-word shingles.

    Rows with null or blank text, or a null id, never match and are kept.
    """
    return jaccard_join.drop_near_duplicates(docs, width=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 100 bytes or more, keeping the first, and recompute `n_chars`.

    Documents that lose all their text are dropped. Rows whose input text is null or empty, or
    whose id is null, are kept.
    """
    deduplicated = suffix_dedup.deduplicate(docs, min_bytes=100)
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents to approximate the target domain, language and source weights.

    A null source counts as another open web source, and a null language as another unlisted
    language. Rows with a null id or no words are never sampled.
    """
    return mixing.sample_mixed_documents(
        docs, recipe.build_mixture_levels(), corpus_share=MIXED_SHARE, max_epochs=1
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with checksums of the ids and the decoded text.

    Every row is encoded, including duplicates and null ids. Null or empty text has no tokens.
    """
    return queries.round_trip_tokens(docs)


PIPELINE_STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet for the next stage."""
    return _run_stages(PIPELINE_STAGES, spark, sf_dir)


@stores_result
def _run_stages(
    stages: Sequence[tuple[str, Stage]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    """Run `stages` in order, freeing each stage's materialized input once its output is written."""
    *upstream, (_, stage) = stages
    docs = (
        _run_stages(upstream, spark, sf_dir)
        if upstream
        else load(spark, sf_dir, "documents")
    )
    return stage(spark, docs, sf_dir)


if __name__ == "__main__":
    cli.main(offered=[run])
