"""Arrays and a priority queue that spill to files when a task exceeds its memory budget."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from faretide.llm.arrays import run_start_mask, stable_argsort
from faretide.llm.stores import resolve_filesystem

_FENCE_ROWS = 256
# Coalesce reads across gaps of up to this many rows, which is cheaper than issuing another read.
_GAP_ROWS = 4096


class Workspace:
    """A task's memory budget, block size in rows, and spill directory."""

    def __init__(self, spill_dir: str, memory_bytes: int, block_rows: int):
        self.folder = spill_dir
        self.free_bytes = memory_bytes
        self.block_rows = block_rows
        self.spilled_bytes = 0
        self.open_tapes: set[SpillableArray] = set()

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        for array in list(self.open_tapes):
            array.close()


class SpillableArray:
    """A write-once, random-access array built from one or more blocks."""

    def __init__(self, workspace: Workspace, blocks: Iterable[np.ndarray]):
        self._space = workspace
        self._length = 0
        self._reserved = 0
        self._rows = self._file = None
        workspace.open_tapes.add(self)
        buffer = []
        for block in blocks:
            self._length += len(block)
            self._row = np.dtype((block.dtype, block.shape[1:]))
            buffer.append(block)
            if self._file is None and block.nbytes <= workspace.free_bytes:
                self._reserve(block.nbytes)
            else:
                self._spill(buffer)
                buffer = []
        if self._file is None:
            self._rows = buffer[0] if len(buffer) == 1 else np.concatenate(buffer)
        else:
            self._file.close()
            self._file = self._store.open_input_file(self._path)

    def __len__(self) -> int:
        return self._length

    def read(self, start: int, stop: int) -> np.ndarray:
        if self._file is None:
            return self._rows[start:stop]
        row_bytes = self._row.itemsize
        data = self._file.read_at(
            (min(stop, len(self)) - start) * row_bytes, start * row_bytes
        )
        return np.frombuffer(data, self._row)

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the rows at `indices`.

        A spill file is read in ascending order, at most one page at a time, skipping large gaps.
        I/O is therefore bounded by the number of indices, regardless of the array's length.
        """
        if self._file is None:
            return self._rows.take(indices, axis=0)
        order = stable_argsort(indices)
        sorted_idx = indices[order]
        has_gap = np.diff(sorted_idx, prepend=0) > _GAP_ROWS
        starts = np.flatnonzero(
            has_gap | run_start_mask(sorted_idx // (16 * self._space.block_rows))
        )
        rows = np.empty(len(indices), self._row)
        for start, stop in itertools.pairwise([*starts.tolist(), len(sorted_idx)]):
            idx = sorted_idx[start:stop]
            rows[order[start:stop]] = self.read(int(idx[0]), int(idx[-1]) + 1)[
                idx - idx[0]
            ]
        return rows

    def close(self) -> None:
        self._space.open_tapes.remove(self)
        self._reserve(-self._reserved)
        self._rows = None
        if self._file is not None:
            self._file.close()
            self._store.delete_file(self._path)

    def _reserve(self, n_bytes: int) -> None:
        self._reserved += n_bytes
        self._space.free_bytes -= n_bytes

    def _spill(self, blocks: list[np.ndarray]) -> None:
        if self._file is None:
            self._store, spill_dir = resolve_filesystem(self._space.folder)
            self._store.create_dir(spill_dir)
            self._path = f"{spill_dir}/{uuid.uuid4().hex}"
            self._file = self._store.open_output_stream(self._path, compression=None)
            self._reserve(-self._reserved)
        for block in blocks:
            self._file.write(block.tobytes())
            self._space.spilled_bytes += block.nbytes


@dataclass
class _SortedRun:
    tape: SpillableArray
    fences: np.ndarray
    taken: int = 0


class PriorityQueue:
    """A min-priority queue of integer rows keyed on the first column, with ties in FIFO order.

    Each push creates a sorted run backed by a `SpillableArray`. Only a sparse index of every 256th
    key (fence pointers) must stay in memory, which is enough to determine how far to read each run.
    """

    def __init__(self, workspace: Workspace):
        self._space = workspace
        self._runs: list[_SortedRun] = []
        self._peeked_runs = np.zeros(0, np.int64)

    def __bool__(self) -> bool:
        return bool(self._runs)

    def push(self, rows: np.ndarray) -> None:
        if (rows[1:, 0] < rows[:-1, 0]).any():
            rows = rows.take(stable_argsort(rows[:, 0]), axis=0)
        if len(rows):
            self._runs.append(
                _SortedRun(
                    SpillableArray(self._space, [rows]), rows[::_FENCE_ROWS, 0].copy()
                )
            )

    def peek(self, limit: int) -> np.ndarray:
        """Return up to `limit` rows from the head of the queue. Call `discard` to remove them."""
        max_fences = limit // _FENCE_ROWS + 2
        fences = [
            run.fences[run.taken // _FENCE_ROWS :][:max_fences] for run in self._runs
        ]
        smallest_idx = stable_argsort(np.concatenate(fences))[
            : max_fences + 2 * len(fences)
        ]
        n_strides = np.bincount(
            _part_indices(fences)[smallest_idx], minlength=len(fences)
        ).tolist()
        run_heads = [
            run.tape.read(
                run.taken, max(run.taken, (run.taken // _FENCE_ROWS + n) * _FENCE_ROWS)
            )
            for run, n in zip(self._runs, n_strides)
        ]
        rows = np.concatenate(run_heads)
        order = np.argsort(rows[:, 0], kind="stable")[:limit]
        self._peeked_runs = _part_indices(run_heads)[order]
        return rows.take(order, axis=0)

    def discard(self, count: int) -> None:
        """Remove the first `count` rows returned by the last `peek`."""
        run_counts = np.bincount(self._peeked_runs[:count], minlength=len(self._runs))
        for run, n_consumed in zip(self._runs, run_counts.tolist()):
            run.taken += n_consumed
            if run.taken == len(run.tape):
                run.tape.close()
        self._runs = [run for run in self._runs if run.taken < len(run.tape)]

    def drain(self) -> Iterator[np.ndarray]:
        """Remove and yield all rows in order, one block at a time."""
        while self:
            rows = self.peek(self._space.block_rows)
            self.discard(len(rows))
            yield rows


def _part_indices(parts: list[np.ndarray]) -> np.ndarray:
    """Return the index of the source part for each row of the concatenated `parts`."""
    return np.repeat(np.arange(len(parts)), [len(part) for part in parts])
