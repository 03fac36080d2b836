"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = np.cumsum(lengths)
    return offsets


def ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers.

    Sorting values is several times faster than sorting indices, so each index is packed into the
    low bits of its key when both fit in one word.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64) << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed


def byte_view(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from `data` split at `offsets`, without copying the data."""
    buffers = [
        None,
        pa.array(offsets, pa.int32()).buffers()[1],
        pa.py_buffer(data.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concatenate_lists(
    lists: pa.ListArray, indices, offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate the lists selected by each slice of `indices`, as delimited by `offsets`."""
    selected = lists.take(indices)
    return list_array(selected.values, selected.offsets.to_numpy()[offsets])


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_size: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about `target_size` bytes or list items of `column`.

    Rows are never split, so a batch exceeds `target_size` by at most one row.
    """
    pending: list[pa.RecordBatch] = []
    remaining = target_size
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        # Add a fixed per-row overhead; otherwise empty rows would never fill a batch.
        offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy() + 16)
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining)), len(batch)
            )
            pending.append(batch.slice(start, stop - start))
            remaining -= offsets[stop] - offsets[start]
            start = stop
            if remaining <= 0:
                yield pending[0] if len(pending) == 1 else pa.concat_batches(pending)
                pending, remaining = [], target_size
    if pending:
        yield pa.concat_batches(pending)


def iter_strings(texts: pa.Array) -> Iterator[str]:
    """Yield each text as a Python string, decoding invalid UTF-8 to replacement characters."""
    for text in texts.cast(pa.large_binary()):
        yield text.as_py().decode(errors="replace")
