"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = [
    *(
        "key",
        "size",
        "start",
        "stop",
        "group",
        "row",
        "data",
        "spans",
        "label",
        "score",
        "count",
    ),
    *(
        "ids",
        "path",
        "band",
        "sketch",
        "features",
        "set_id",
        "component_id",
        "_slice",
        "a.b",
    ),
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's 2024:  two  spaces,\n\n tabs\t\tand trailing ones  ",
    "naïve café \u00a0 no-break\u2003em \u0085 日本語のテキスト。😀 👩\u200d👩\u200d👧 done",
    "we've <|endoftext|> they'll 'tis don't ... \x00\x1c\x7f",
    "a" * 3000,
    "ab " * 700,
]


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    syllables = [
        "ka",
        "re",
        "mo",
        "tin",
        "su",
        "pé",
        "an",
        "dor",
        "vi",
        "el",
        "ba",
        "nu",
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(seed: int, word_count: int) -> str:
    rng = random.Random(seed)
    remaining_words = words(seed, word_count)
    sentences = []
    while remaining_words:
        length = rng.randint(4, 14)
        sentences.append(" ".join(remaining_words[-length:]).capitalize() + ".")
        del remaining_words[-length:]
    return " ".join(sentences)


def make_docs_df(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Build a DataFrame from `(doc_id, text)` pairs, with extra columns to test name collisions."""
    docs = make_df(spark, list(rows), "doc_id long, text string").repartition(
        partitions
    )
    return docs.select("*", *[lit("x").alias(name) for name in CONFLICTING_COLUMNS])


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect `columns` into a dict keyed by `doc_id`: scalars for one column, otherwise tuples."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
