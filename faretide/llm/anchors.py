"""Minimizer hashes for sliding windows of text.

The *anchor* (minimizer) of a window is its fixed-length substring with the lowest hash (Schleimer,
Wilkerson and Aiken, 2003). Identical windows always share an anchor, and adjacent ones usually do.
Hashes only select candidates for comparison, so collisions cost time but never change the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from faretide.llm.arrays import GOLDEN_RATIO_64, byte_view, run_start_mask, mix64

# Hash positions in chunks that fit in the CPU cache.
_CHUNK_SIZE = 1 << 15


def find_anchor_runs(
    texts: pa.Array, window_size: int, anchor_size: int
) -> dict[str, np.ndarray]:
    """Group each text's consecutive windows into runs that share an anchor.

    Each run has the text's `row`, the anchor's `key`, and the `[start, stop)` range of its window
    start positions. A duplicate window, even within the same text, produces a duplicate key.
    """
    data, offsets = byte_view(texts)
    padded = np.concatenate([data, np.zeros(window_size + 8, np.uint8)])
    last_stops = np.maximum(offsets[:-1], offsets[1:] - window_size + 1)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[offsets] = is_start[last_stops] = True

    keys, prev_anchor_pos = [], -1
    for chunk_offset in range(0, len(data) + 1, _CHUNK_SIZE):
        start_mask = is_start[chunk_offset : chunk_offset + _CHUNK_SIZE]
        hashes = _substring_hashes(
            padded[chunk_offset:],
            len(start_mask) + window_size - anchor_size,
            anchor_size,
        )
        anchor_pos = _sliding_argmin(hashes, window_size - anchor_size + 1)
        start_mask[1:] |= anchor_pos[1:] != anchor_pos[:-1]
        start_mask[0] |= chunk_offset + anchor_pos[0] != prev_anchor_pos
        prev_anchor_pos = chunk_offset + anchor_pos[-1]
        keys.append(hashes[anchor_pos[start_mask]])

    bounds = np.flatnonzero(is_start)
    row = offsets.searchsorted(bounds[:-1], "right") - 1
    valid_runs = np.flatnonzero(bounds[:-1] < last_stops[row])
    key = mix64(np.concatenate(keys)[valid_runs])
    row = row[valid_runs]

    # Periodic text repeats the same anchor many times. Two runs are enough to detect the duplicate.
    is_new = run_start_mask(key) | run_start_mask(row)
    keep_idx = np.flatnonzero(is_new | np.roll(is_new, 1))
    last_runs = valid_runs[np.append(keep_idx, len(valid_runs))[1:] - 1]
    row_offsets = offsets[row[keep_idx]]
    start = bounds[valid_runs[keep_idx]] - row_offsets
    stop = bounds[last_runs + 1] - row_offsets
    return {
        "key": key[keep_idx].view(np.int64),
        "row": row[keep_idx],
        "start": start,
        "stop": stop,
    }


def _substring_hashes(data: np.ndarray, count: int, length: int) -> np.ndarray:
    """Hash the `length` bytes at each of the first `count` positions, using prefix doubling."""
    span = min(8, length)
    words = np.ndarray(count + length - span, "<u8", data, strides=1)
    hashes = words << 64 - 8 * span
    while True:
        hashes ^= hashes >> 29
        hashes *= GOLDEN_RATIO_64
        if span == length:
            return hashes
        step = min(span, length - span)
        hashes = hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:]
        span += step


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each window of `width` hashes, leftmost on ties."""
    index_mask = np.uint64((1 << (_CHUNK_SIZE + width).bit_length()) - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & index_mask).view(np.int64)
