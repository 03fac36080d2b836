"""Corpus preparation settings shared by the predefined queries and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, when

from faretide.llm.mixing import MixtureLevel

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"

# Curated sources by domain. All other sources fall back to the "web" domain.
CURATED_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "science": ("src8", "src9"),
}
DOMAIN_WEIGHTS = {"web": 0.5, "books": 0.2, "news": 0.15, "science": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.02


def build_mixture_levels() -> list[MixtureLevel]:
    """Build the mixture hierarchy: domain, then language, then equally weighted sources."""
    domain_cases = [
        when(col("source").isin(*names), domain)
        for domain, names in CURATED_SOURCES.items()
    ]
    return [
        MixtureLevel(
            "domain", DOMAIN_WEIGHTS, value=coalesce(*domain_cases, lit("web"))
        ),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, default=OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError("set TOKENIZER_DIR to the folder with the vocabulary files")
    return os.path.join(tokenizer_dir, filename)


def is_quality_holdout() -> Column:
    """Return a predicate for the one third of documents held out for quality evaluation."""
    return _fold(3) == 1


def is_toxicity_holdout() -> Column:
    """Return a predicate for the one fifth of documents held out for toxicity evaluation."""
    return _fold(5) == 0


def training_labels(labels: DataFrame, label_col: str, is_holdout: Column) -> DataFrame:
    return labels.filter(~is_holdout).select("doc_id", col(label_col).alias("label"))


def _fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
