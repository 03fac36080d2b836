"""Byte-level BPE tokenization that applies merges in bulk across a corpus.

Each task splits its documents into words and deduplicates them. The vocabulary's merges are then
applied to all words at once, in rank order. An inverted index from token pair to positions locates
each merge, and only the adjacent pairs are reindexed. The resulting ids match those from encoding
each word separately. No shuffle is required.
"""

from __future__ import annotations

import base64
import heapq
import itertools
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from faretide.llm.arrays import (
    Batches,
    binary_array,
    rebatch_by_size,
    byte_view,
    run_start_mask,
    concatenate_lists,
    list_array,
    lengths_to_offsets,
    stable_argsort,
    iter_strings,
)
from faretide.llm.documents import BatchFunction, map_batches, select_texts

# The pre-tokenization pattern of the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BLOCK_BYTES = 12 << 20

_DECODED_SCHEMA = "doc_id long, ids array<int>, decoded binary"
_OUTPUT_ITEMS = 1 << 20
_NONE = -1


class Vocabulary:
    """A mapping of token bytes to ranks. A rank is both the token id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._results = np.array([*merges, (2**63 - 1, _NONE)]).T.copy()

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        with open(path, "rb") as lines:
            entries = [line.split() for line in lines if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or -1 if the pair has no merge."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._results[indices], _NONE)

    def tokens(self) -> list[bytes | None]:
        """Return the token bytes indexed by id, with None for unused ids."""
        by_rank = {rank: token for token, rank in self.ranks.items()}
        return [by_rank.get(rank) for rank in range(max(by_rank) + 1)]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id` and token `ids` for every row, even if its `doc_id` is duplicated or null.

    Each match of `pattern` is encoded separately, with no special tokens. Null or empty text yields
    no ids. Merges are applied to `block_bytes` of text at a time: larger blocks repeat less work
    but need more memory.
    """
    encoder = _make_encoder(vocabulary, pattern, block_bytes)
    return map_batches(select_texts(docs), encoder, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `ids` and the `decoded` bytes for every row.

    A null list decodes to empty bytes. A null or unknown id decodes to the replacement character.
    """
    df = encoded.select(col("doc_id").cast("long"), col("ids").cast("array<int>"))
    return map_batches(df, _make_decoder(vocabulary), _DECODED_SCHEMA)


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Compute `decode(encode(docs))` with one Python worker per task instead of two."""
    encoder = _make_encoder(vocabulary, pattern, BLOCK_BYTES)
    decoder = _make_decoder(vocabulary)
    return map_batches(
        select_texts(docs), lambda batches: decoder(encoder(batches)), _DECODED_SCHEMA
    )


def apply_merges(vocabulary: Vocabulary, words: Sequence[bytes]) -> pa.ListArray:
    """Return the token ids of each word. A word already in the vocabulary maps to one token."""
    tokens = _TokenLinkedList(vocabulary, words)
    while tokens.index:
        tokens.merge(*tokens.index.pop())
    return tokens.words()


def _make_encoder(
    vocabulary: Vocabulary, pattern: str, block_bytes: int
) -> BatchFunction:
    splitter = regex.compile(pattern)
    if splitter.groups:
        raise ValueError("the split pattern must not have capturing groups")

    def encode_partition(batches: Batches) -> Batches:
        batch_size = min(block_bytes, _OUTPUT_ITEMS)
        rebatched = rebatch_by_size(batches, batch_size)
        while True:
            word_to_id: dict[str, int] = defaultdict(itertools.count().__next__)
            block = [
                (
                    batch["doc_id"].to_pylist(),
                    *_assign_word_ids(batch["text"], splitter, word_to_id),
                )
                for batch in itertools.islice(rebatched, block_bytes // batch_size)
            ]
            if not block:
                return
            words = [word.encode() for word in word_to_id]
            word_to_id.clear()
            encoded = apply_merges(vocabulary, words)
            for doc_ids, word_ids, offsets in block:
                ids = concatenate_lists(encoded, word_ids, offsets)
                yield pa.record_batch(
                    {"doc_id": pa.array(doc_ids, pa.int64()), "ids": ids}
                )

    return encode_partition


def _make_decoder(vocabulary: Vocabulary) -> BatchFunction:
    replacement = "\N{REPLACEMENT CHARACTER}".encode()
    token_bytes = [token or replacement for token in vocabulary.tokens()] + [
        replacement
    ]
    unknown_id = len(token_bytes) - 1

    def decode_partition(batches: Batches) -> Batches:
        lookup = pa.array(token_bytes, pa.large_binary())
        for batch in rebatch_by_size(batches, _OUTPUT_ITEMS, "ids"):
            ids = batch["ids"].flatten().fill_null(unknown_id).to_numpy()
            data, token_offsets = byte_view(
                lookup.take(np.minimum(ids.view(np.uint32), unknown_id))
            )
            row_offsets = lengths_to_offsets(
                batch["ids"].value_lengths().fill_null(0).to_numpy()
            )
            yield batch.append_column(
                "decoded", binary_array(data, token_offsets[row_offsets])
            )

    return decode_partition


def _assign_word_ids(texts: pa.Array, splitter, word_to_id: dict[str, int]):
    """Return the flattened word ids of all texts and each text's offset into them."""
    ids_per_text = [
        np.fromiter(map(word_to_id.__getitem__, splitter.findall(text)), np.int32)
        for text in iter_strings(texts)
    ]
    return np.concatenate(ids_per_text), lengths_to_offsets(
        [len(ids) for ids in ids_per_text]
    )


class _PairIndex:
    """An inverted index from merge rank to the positions of adjacent token pairs."""

    def __init__(self) -> None:
        self._postings: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._ranks)

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        mergeable = np.flatnonzero(ranks != _NONE)
        order = mergeable[stable_argsort(ranks[mergeable])]
        ranks = ranks[order]
        positions = positions[order].astype(np.int32)
        starts = np.flatnonzero(run_start_mask(ranks))
        bounds = [*starts.tolist(), len(ranks)]
        for rank, start, stop in zip(ranks[starts].tolist(), bounds, bounds[1:]):
            if rank not in self._postings:
                self._postings[rank] = []
                heapq.heappush(self._ranks, rank)
            self._postings[rank].append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its positions, some of which may be stale."""
        rank = heapq.heappop(self._ranks)
        return rank, np.concatenate(self._postings.pop(rank), dtype=np.intp)


class _TokenLinkedList:
    """A doubly linked list of the tokens of all words, with a sentinel on each side of a word."""

    def __init__(self, vocabulary: Vocabulary, words: Sequence[bytes]):
        self.vocabulary = vocabulary
        word_ranks = np.array(
            [vocabulary.ranks.get(word, _NONE) for word in words], np.int32
        )
        word_bytes = [
            word if rank == _NONE else word[:1]
            for word, rank in zip(words, word_ranks.tolist())
        ]
        self.gaps = lengths_to_offsets([len(word) + 1 for word in word_bytes])
        self.token = vocabulary.byte_ids[
            np.frombuffer(b" ".join([b"", *word_bytes, b""]), np.uint8)
        ]
        self.token[self.gaps] = _NONE
        self.token[self.gaps[:-1][word_ranks != _NONE] + 1] = word_ranks[
            word_ranks != _NONE
        ]

        size = len(self.token)
        self.following = np.arange(1, size + 1, dtype=np.int32)
        self.preceding = np.arange(-1, size - 1, dtype=np.int32)
        self.pair_rank = np.full(size, _NONE, np.int32)
        self.index = _PairIndex()
        for start in range(0, size - 1, 1 << 18):
            self._index_pairs(np.arange(start, min(start + (1 << 18), size - 1)))

    def merge(self, rank: int, positions: np.ndarray) -> None:
        """Apply one merge from left to right in each word, skipping stale positions."""
        valid_positions = np.sort(positions[self.pair_rank[positions] == rank])
        if not len(valid_positions):
            return
        valid_positions = valid_positions[run_start_mask(valid_positions)]
        disjoint = self._without_overlaps(valid_positions)
        left = self._until_overtaken(rank, disjoint)
        if len(left) < len(disjoint):
            self.index.add(np.full(len(valid_positions), rank), valid_positions)

        right = self.following[left]
        next_pos = self.following[right]
        self.token[left] = rank
        self.token[right] = self.pair_rank[right] = _NONE
        self.following[left] = next_pos
        self.preceding[next_pos] = left
        self._index_pairs(np.concatenate([self.preceding[left], left]))

    def words(self) -> pa.ListArray:
        token_positions = np.flatnonzero(self.token != _NONE)
        return list_array(
            self.token[token_positions], token_positions.searchsorted(self.gaps)
        )

    def _index_pairs(self, left: np.ndarray) -> None:
        ranks = self.vocabulary.merged(
            self.token[left], self.token[self.following[left]]
        )
        self.pair_rank[left] = ranks
        self.index.add(ranks, left)

    def _without_overlaps(self, left: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs: in a run such as `aaaa`, only every other pair merges."""
        overlaps = self.following[left[:-1]] == left[1:]
        if not overlaps.any():
            return left
        indices = np.arange(len(left))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return left[(indices - run_start) % 2 == 0]

    def _until_overtaken(self, rank: int, left: np.ndarray) -> np.ndarray:
        """Keep each word's merges up to and including the first that creates a lower-rank pair.

        That pair has higher priority, so it must be merged before the remaining positions.
        """
        word_idx = self.gaps.searchsorted(left)
        first_in_word = run_start_mask(word_idx)
        if first_in_word.all():
            return left
        next_pos = self.following[self.following[left]]
        prev_ids = self.token[self.preceding[left]]
        prev_ids[1:][next_pos[:-1] == left[1:]] = rank
        new_ids = np.full(len(left), rank)
        pair_ranks = [
            self.vocabulary.merged(prev_ids, new_ids),
            self.vocabulary.merged(new_ids, self.token[next_pos]),
        ]
        has_lower_rank = np.logical_or(
            *[(ranks != _NONE) & (ranks < rank) for ranks in pair_ranks]
        )
        prefix_sums = np.cumsum(has_lower_rank) - has_lower_rank
        return left[
            prefix_sums
            == np.maximum.accumulate(np.where(first_in_word, prefix_sums, 0))
        ]
