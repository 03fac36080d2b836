"""Naive reference implementations used to verify the operators."""

from __future__ import annotations

import itertools
import re
from fractions import Fraction

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from faretide.llm.bpe import SPLIT_PATTERN
from faretide.llm.recipe import tokenizer_path


def make_reference_encoding(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_with_reference(name: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def find_similar_pairs(
    sets: dict[int, frozenset], threshold: str
) -> dict[tuple[int, int], float]:
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    similarities = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        intersection_size = len(sets[a] & sets[b])
        union_size = len(sets[a]) + len(sets[b]) - intersection_size
        if (
            intersection_size
            and denominator * intersection_size >= numerator * union_size
        ):
            similarities[a, b] = intersection_size / union_size
    return similarities


def find_connected_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted([labels[a], labels[b]])
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def remove_duplicate_spans(
    texts: dict[int, str | None], window: int
) -> dict[int, tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each document."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = True
            seen.add(data[start : start + window])
        spans = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        remaining = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        result[doc_id] = [tuple(span) for span in spans.tolist()], remaining
    return result


def top_k_by_dot_product(
    queries: dict, candidates: dict, k: int, exclude_self: bool
) -> list[tuple]:
    rows = []
    for query_id, query in queries.items():
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates.items()
            if not (exclude_self and vec_id == query_id)
        )
        rows += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(scored[:k], 1)
        ]
    return rows
