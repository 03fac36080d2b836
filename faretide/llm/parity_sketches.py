"""Shingle sets and parity sketches, computed within the tasks of the Jaccard join.

A sketch is an array of 64-bit blocks in which each shingle flips one bit. Shingles common to two
sets cancel out, so the Hamming distance between their sketches is a lower bound on the size of the
symmetric difference. If that size is at most `d`, at most `d` blocks hold different shingles, so by
the pigeonhole principle at least one of any `d + 1` blocks matches.

Because `d` grows with set size, sizes are grouped into bands, each with its own block count.
Candidate pairs are generated in the band of the larger set.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from faretide.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    ranges,
)

_BAND_GROWTH = 1.5
# Extra blocks beyond the required `d + 1` let a set skip its empty and most frequent blocks.
_SPARE_SHARE = 0.25
_SPARE_BLOCKS = 8


class ShingleSets(NamedTuple):
    """Sets of 64-bit hashes, each sorted ascending, stored as a flat array with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def members(self, row: int) -> np.ndarray:
        return self.hashes[self.offsets[row] : self.offsets[row + 1]]

    def rows(self, indices: np.ndarray) -> ShingleSets:
        sizes = self.sizes[indices]
        return ShingleSets(
            self.hashes[ranges(self.offsets[indices], sizes)], lengths_to_offsets(sizes)
        )

    def overlap(self, row: int, other_row: int) -> int:
        merged = np.sort(np.concatenate([self.members(row), self.members(other_row)]))
        return np.count_nonzero(merged[1:] == merged[:-1])


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash the distinct `width`-word shingles of each text. A shorter text yields one shingle.

    Words are split on ASCII whitespace, and only A to Z are lowercased.
    """
    tokenized = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokenized.flatten().cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    words = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    words = words[encoded.indices.to_numpy()]
    empty_idx = np.flatnonzero(words == xxhash.xxh3_64_intdigest(b""))
    bounds = tokenized.offsets.to_numpy()
    words = np.delete(words, empty_idx)
    counts = np.diff(bounds - empty_idx.searchsorted(bounds))

    # Zero-pad each text so that one shorter than `width` still forms a full shingle.
    starts = lengths_to_offsets(counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[ranges(starts[:-1], counts)] = words
    shingles = padded[:-width].copy()
    for shift in range(1, width):
        shingles *= GOLDEN_RATIO_64
        shingles += padded[shift : shift - width]
    shingles = mix64(shingles)

    n_shingles = np.maximum(counts - width + 1, counts > 0)
    for start, count in zip(starts.tolist(), n_shingles.tolist()):
        shingles[start : start + count].sort()
    hashes = shingles[ranges(starts[:-1], n_shingles)]
    offsets = lengths_to_offsets(n_shingles)
    is_first = run_start_mask(hashes)
    is_first[offsets[:-1][n_shingles > 0]] = True
    unique_idx = np.flatnonzero(is_first)
    return ShingleSets(hashes[unique_idx], unique_idx.searchsorted(offsets))


class Bands:
    """Size bands and sketch layouts for a given Jaccard threshold."""

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must lie above 0 and not above 1")
        self._shared, self._whole = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        upper_bounds = [1]
        while upper_bounds[-1] < 2**30:
            upper_bounds.append(int(upper_bounds[-1] * _BAND_GROWTH) + 1)
        self.tops = np.array(upper_bounds)
        min_blocks = self.max_difference(self.tops, self.tops) + 1
        self.n_blocks = (min_blocks * (1 + _SPARE_SHARE)).astype(
            np.int64
        ) + _SPARE_BLOCKS

    def max_difference(self, size, other_size):
        """Return the largest symmetric difference that meets the threshold for these set sizes."""
        return (
            (size + other_size)
            * (self._whole - self._shared)
            // (self._whole + self._shared)
        )

    def sketches(self, sets: ShingleSets, band: int) -> np.ndarray:
        """Build the parity sketches for `band`, one row of blocks per set."""
        bands = np.full(len(sets.sizes), band)
        filled, bits = self._fold(sets, bands, np.uint64(1) << (sets.hashes & 63))
        sketches = np.zeros((len(bands), self.n_blocks[band]), np.uint64)
        sketches.flat[filled] = bits
        return sketches

    def block_keys(self, sets: ShingleSets) -> dict[str, np.ndarray]:
        """Compute a join `key` per block of each `row`, for every `band` that could hold a match.

        Keys are derived from the XOR of the full hashes in a block to avoid accidental collisions.
        Up to `spare` keys per row and band may be dropped, provided that all rows select them using
        the same ordering.
        """
        sizes = sets.sizes
        min_band = self.tops.searchsorted(sizes)
        max_band = self.tops[:-1].searchsorted(sizes * self._whole // self._shared)
        parts = []
        for band_offset in range(int((max_band - min_band).max()) + 1):
            rows = np.flatnonzero((sizes > 0) & (min_band + band_offset <= max_band))
            keys = self._keys_in_bands(sets.rows(rows), min_band[rows] + band_offset)
            parts.append(keys | {"row": rows[keys["row"]]})
        return {
            name: np.concatenate([part[name] for part in parts]) for name in parts[0]
        }

    def _keys_in_bands(
        self, sets: ShingleSets, bands: np.ndarray
    ) -> dict[str, np.ndarray]:
        offsets = lengths_to_offsets(self.n_blocks[bands])
        filled, hashes = self._fold(sets, bands, sets.hashes)
        bounds = filled.searchsorted(offsets)
        max_match_size = np.minimum(
            self.tops[bands], sets.sizes * self._whole // self._shared
        )
        spare = np.diff(bounds) - self.max_difference(sets.sizes, max_match_size) - 1

        # Empty blocks match across unrelated sets, so use them only if too few blocks are filled.
        empty_blocks = [
            np.setdiff1d(
                np.arange(*offsets[row : row + 2]),
                filled[slice(*bounds[row : row + 2])],
            )[: -spare[row]]
            for row in np.flatnonzero(spare < 0)
        ]
        blocks = np.concatenate([filled, *empty_blocks])
        rows = offsets.searchsorted(blocks, "right") - 1
        salts = (blocks - offsets[rows] << 8 | bands[rows]).astype(np.uint64)
        keys = mix64(
            np.pad(hashes, (0, len(blocks) - len(filled))) + salts * GOLDEN_RATIO_64
        )
        return {
            "key": keys,
            "row": rows,
            "band": bands[rows],
            "spare": np.maximum(spare, 0)[rows],
        }

    def _fold(self, sets: ShingleSets, bands: np.ndarray, values: np.ndarray):
        """Return the non-empty blocks, indexed across all sets, and the XOR of `values` in each."""
        n_blocks = self.n_blocks[bands]
        blocks = (sets.hashes >> 33).view(np.int64) * np.repeat(
            n_blocks, sets.sizes
        ) >> 31
        blocks += np.repeat(lengths_to_offsets(n_blocks)[:-1], sets.sizes)
        starts = np.flatnonzero(run_start_mask(blocks))
        return blocks[starts], np.bitwise_xor.reduceat(values, starts)
