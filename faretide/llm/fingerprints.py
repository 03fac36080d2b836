"""Bottom-k sketches of word shingles, as built-in Spark expressions.

A sketch is the `k` smallest distinct 64-bit hashes of a text's shingles, ascending. It is a uniform
sample of the shingle set, coordinated across all texts (Broder, 1997; Beyer et al., 2007). Sets of
fewer than `k` shingles are stored in full, and estimates between them are exact. For larger sets,
the standard error of a Jaccard estimate is at most 0.5 / sqrt(k). Sketches must use the same `k`
to be compared or merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    conv,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from faretide.llm.documents import let, select_texts
from faretide.operators.joins import first_per_group

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_MAX_HASH = 2**63 - 1


def sketch(text: Column, k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS) -> Column:
    """Compute the bottom-k sketch of a text, ignoring differences in case and whitespace.

    A text with fewer than `width` words has one shingle. A null or blank text has an empty sketch.
    """

    def sketch_words(hashes: Column) -> Column:
        def hash_shingle(first: Column, index: Column) -> Column:
            return xxhash64(
                first, *[get(hashes, index + offset) for offset in range(1, width)]
            )

        starts = F.slice(hashes, 1, greatest(size(hashes) - width + 1, lit(1)))
        return _bottom_k(array_distinct(transform(starts, hash_shingle)), k)

    words = array_remove(split(lower(coalesce(text, lit(""))), r"\s+"), "")
    return let(transform(words, lambda word: xxhash64(word)), sketch_words)


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their sets.

    Merging chunks of a text that overlap by one word less than the shingle width gives the sketch
    of the full text.
    """
    return _bottom_k(array_union(a, b), k)


def estimate_jaccard(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two sets, returning 1 if both are empty."""
    n_shared = size(array_intersect(a, b))
    n_sampled = _count_up_to(
        array_union(a, b), least(_sketch_threshold(a, k), _sketch_threshold(b, k))
    )
    return when(n_sampled == 0, 1.0).otherwise(n_shared / n_sampled)


def estimate_containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of the first set that is contained in the second.

    Returns 1 if the first set is empty, and null if the second is so much larger that every hash
    in `a` is above the threshold of `b`.
    """
    n_shared = size(array_intersect(a, b))
    n_sampled = _count_up_to(a, _sketch_threshold(b, k))
    return when(size(a) == 0, 1.0).otherwise(try_divide(n_shared, n_sampled))


def estimate_cardinality(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Return an unbiased estimate of a set's cardinality from its sketch."""
    fraction = (_sketch_threshold(hashes, k).cast("double") + 2.0**63 + 1) / 2.0**64
    return when(size(hashes) < k, size(hashes).cast("double")).otherwise(
        (k - 1) / fraction
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Serialize a sketch to a string with 16 hexadecimal digits per hash."""
    return array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")


def sketch_from_hex(text: Column) -> Column:
    """Parse a sketch serialized by `sketch_to_hex`."""
    hex_hashes = regexp_extract_all(text, lit(".{16}"), 0)
    return transform(hex_hashes, lambda value: conv(value, 16, -10).cast("long"))


def fingerprint_documents(
    docs: DataFrame, k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Return `doc_id`, `sketch` and estimated `n_shingles` for every row.

    Rows with duplicate or null ids are included.
    """
    sketches = select_texts(docs).select(
        "doc_id", sketch(col("text"), k, width).alias("sketch")
    )
    return sketches.withColumn("n_shingles", estimate_cardinality(col("sketch"), k))


def merge_sketches_by_key(
    df: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the `sketch` column per key, e.g. across the pages of a book or a whole source.

    Null keys form a group, and null sketches count as empty. After deduplication, each task emits
    at most `k` hashes per key, regardless of key skew.
    """
    hashes = df.select(
        struct(*keys).alias("key"), explode_outer("sketch").alias("hash")
    )
    bottom_k = first_per_group(hashes.distinct(), ["key"], [asc_nulls_last("hash")], k)
    merged = bottom_k.groupBy("key").agg(
        sort_array(collect_list("hash")).alias("sketch")
    )
    return merged.select("key.*", "sketch")


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(sort_array(hashes), 1, k)


def _sketch_threshold(hashes: Column, k: int) -> Column:
    """Return the hash value up to which a sketch contains every member of its set."""
    return coalesce(get(hashes, k - 1), lit(_MAX_HASH))


def _count_up_to(hashes: Column, threshold: Column) -> Column:
    return let(
        threshold, lambda limit: size(F.filter(hashes, lambda value: value <= limit))
    )
