"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit values.

Each value is split into chunks, least significant bits first. Level 0 stores the first chunk of
every value and a continuation bitmap; level 1 stores the next chunk of the flagged values only, and
so on. A position's rank (the number of set bits before it) is its position in the next level. A
rank directory keeps that lookup small, allowing random access without decoding neighbouring values.

Layout, little-endian, every section padded to eight bytes:

    header      number of levels, then width and chunk count of each    uint64
    each level  chunks, bit-packed
                continuation bitmap                                     omitted in last level
                rank directory: set bits before every 512th position    uint32; omitted in last level
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

_RANK_BYTES = 64
_RANK_BITS = 8 * _RANK_BYTES
_BITS_PER_FLAG = 1 + 32 / _RANK_BITS
_BATCH_SIZE = 1 << 20


def optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimize the encoded size, using dynamic programming."""
    n_bits = max(1, int(values.max(initial=0)).bit_length())
    counts_by_bit = [
        len(values),
        *(np.count_nonzero(values >= 1 << low) for low in range(1, n_bits)),
    ]
    best: dict[int, tuple[float, list[int]]] = {n_bits: (0.0, [])}
    for low in reversed(range(n_bits)):
        best[low] = min(
            (
                counts_by_bit[low] * (high - low + _BITS_PER_FLAG * (high < n_bits))
                + best[high][0],
                [high - low, *best[high][1]],
            )
            for high in range(low + 1, n_bits + 1)
        )
    return best[0][1]


def encode(values: np.ndarray, widths: Sequence[int] | None = None) -> bytes:
    """Encode a uint32 array with the given chunk widths, defaulting to the optimal ones."""
    widths = widths or optimal_chunk_widths(values)
    if int(values.max(initial=0)) >> sum(widths):
        raise ValueError("the chunks are too narrow for the largest value")
    header, sections = [len(widths)], []
    for depth, width in enumerate(widths, 1):
        header += [width, len(values)]
        sections.append(b"".join(_pack_bits(values, width)))
        if depth < len(widths):
            has_next_chunk = values >= 1 << width
            bitmap = np.packbits(has_next_chunk, bitorder="little")
            sections += [bitmap.tobytes(), _build_rank_directory(bitmap).tobytes()]
            values = values[has_next_chunk] >> width
    padded = [
        section.ljust(_align_to_word(len(section)), b"\0") for section in sections
    ]
    return b"".join([np.array(header, "<u8").tobytes(), *padded])


class _Level(NamedTuple):
    width: int
    count: int
    chunks: int
    bitmap: int
    directory: int


class DirectlyAddressableCodes:
    """Random-access reader backed by `read(n_bytes, offset)`, such as a file's `read_at`."""

    def __init__(self, read: Callable[[int, int], bytes], offset: int = 0):
        self._read = read
        n_levels = self._number(8, offset)
        header = (
            np.frombuffer(read(16 * n_levels, offset + 8), "<u8")
            .reshape(-1, 2)
            .tolist()
        )
        offset += 8 + 16 * n_levels
        self._levels = []
        for width, count in header:
            bitmap_offset = offset + _align_to_word(_bits_to_bytes(width * count))
            directory_offset = bitmap_offset + _align_to_word(_bits_to_bytes(count))
            self._levels.append(
                _Level(width, count, offset, bitmap_offset, directory_offset)
            )
            offset = directory_offset + _align_to_word(4 * -(-count // _RANK_BITS))

    def __len__(self) -> int:
        return self._levels[0].count

    def __getitem__(self, position: int) -> int:
        """Decode one value, reading fewer than 80 bytes from each level it spans."""
        if not 0 <= position < len(self):
            raise IndexError(position)
        value = shift = 0
        for level in self._levels:
            value |= (
                self._bits(level.chunks, position * level.width, level.width) << shift
            )
            if level is self._levels[-1] or not self._bits(level.bitmap, position, 1):
                break
            position = self._rank(level, position)
            shift = shift + level.width
        return value

    def slice(self, start: int, stop: int) -> np.ndarray:
        """Return the values in `[start, stop)` without decoding those outside the range."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError((start, stop))
        return self._gather(0, start, stop - start)

    def _gather(self, depth: int, start: int, count: int) -> np.ndarray:
        if not count:
            return np.zeros(0, np.uint32)
        level = self._levels[depth]
        byte, skip = divmod(start, 8)
        packed = self._read(
            _bits_to_bytes((skip + count) * level.width),
            level.chunks + byte * level.width,
        )
        values = _unpack_bits(packed, level.width, skip + count)[skip:]
        if depth + 1 < len(self._levels):
            bitmap = np.frombuffer(
                self._read(_bits_to_bytes(skip + count), level.bitmap + byte), np.uint8
            )
            flags = np.unpackbits(bitmap, bitorder="little")[skip : skip + count]
            continued_idx = np.flatnonzero(flags.view(bool))
            if len(continued_idx):
                high_bits = self._gather(
                    depth + 1, self._rank(level, start), len(continued_idx)
                )
                values[continued_idx] |= high_bits << level.width
        return values

    def _rank(self, level: _Level, position: int) -> int:
        """Count the continuation bits set before `position`."""
        block, bit_offset = divmod(position, _RANK_BITS)
        prefix_bits = self._bits(level.bitmap, block * _RANK_BITS, bit_offset)
        return self._number(4, level.directory + 4 * block) + prefix_bits.bit_count()

    def _bits(self, section_offset: int, start_bit: int, count: int) -> int:
        byte, skip = divmod(start_bit, 8)
        return (
            self._number(_bits_to_bytes(skip + count), section_offset + byte) >> skip
            & (1 << count) - 1
        )

    def _number(self, n_bytes: int, offset: int) -> int:
        return int.from_bytes(self._read(n_bytes, offset), "little")


def _bits_to_bytes(n_bits: int) -> int:
    return -(-n_bits // 8)


def _align_to_word(n_bytes: int) -> int:
    return -(-n_bytes // 8) * 8


def _build_rank_directory(bitmap: np.ndarray) -> np.ndarray:
    blocks = np.pad(bitmap, (0, -len(bitmap) % _RANK_BYTES)).reshape(-1, _RANK_BYTES)
    counts = np.bitwise_count(blocks).sum(axis=1)
    return (np.cumsum(counts) - counts).astype("<u4")


def _iter_lanes(groups: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, int]]:
    """Yield each lane's uint64 view across all groups, and its bit shift.

    A group packs eight chunks, one per lane, into `width` bytes.
    """
    for lane in range(8):
        byte, shift = divmod(lane * width, 8)
        yield groups[:, byte : byte + 8].view("<u8")[:, 0], shift


def _pack_bits(values: np.ndarray, width: int) -> Iterator[bytes]:
    for start in range(0, len(values), _BATCH_SIZE):
        batch = values[start : start + _BATCH_SIZE]
        chunks = np.pad(batch & (1 << width) - 1, (0, -len(batch) % 8)).reshape(-1, 8)
        groups = np.zeros((len(chunks), width + 8), np.uint8)
        for lane, (words, shift) in enumerate(_iter_lanes(groups, width)):
            words |= chunks[:, lane].astype(np.uint64) << shift
        yield groups[:, :width].tobytes()[: _bits_to_bytes(len(batch) * width)]


def _unpack_bits(packed: bytes, width: int, count: int) -> np.ndarray:
    groups = np.zeros((-(-count // 8), width + 8), np.uint8)
    padded = packed.ljust(len(groups) * width, b"\0")
    groups[:, :width] = np.frombuffer(padded, np.uint8).reshape(-1, width)
    chunks = np.empty((len(groups), 8), np.uint32)
    for lane, (words, shift) in enumerate(_iter_lanes(groups, width)):
        chunks[:, lane] = words >> shift & (1 << width) - 1
    return chunks.reshape(-1)[:count]
