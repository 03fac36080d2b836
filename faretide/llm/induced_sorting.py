"""Bounded-memory suffix array and longest common prefix (LCP) construction by induced sorting.

This follows SA-IS (Nong, Zhang and Chan, 2009) in its external-memory form (Bingmann, Fischer and
Osipov, 2013). A text alternates between S-type (rising) and L-type (falling) runs; an LMS (leftmost
S-type) position is the start of an S-type run that follows an L-type run. Given the sorted LMS
suffixes, an ascending scan induces the order of all L-type suffixes, each from its successor. A
descending scan then induces the S-type suffixes. The same two scans first sort the LMS substrings,
which become the symbols of a reduced text of at most half the length. Recursively sorting that
text's suffixes gives the order of the LMS suffixes.

The scans keep pending suffixes in a priority queue. Both the queue and the text of each recursion
level spill to disk. Tuples are popped one block at a time so that the work is vectorized.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from faretide.llm.arrays import run_start_mask, lengths_to_offsets, stable_argsort
from faretide.llm.spilling import PriorityQueue, SpillableArray, Workspace

# A block of sorted suffixes: their positions, their run ids (even runs are S-type), and the LCP
# length of each with the previous suffix.
Suffixes = tuple[np.ndarray, np.ndarray, np.ndarray]

# Column indices of a queued tuple. The key is twice the first symbol's rank in scan order, plus one
# for a seed, since seeds sort last in their bucket. A tuple induced in a different block from its
# predecessor has only a partial LCP: `_COMMON` covers its own block up to that tuple, and the
# predecessor's `_TAIL` covers the rest of the predecessor's block.
_KEY, _POSITION, _STRETCH, _COMMON, _TAIL, _BLOCK = range(6)

_NO_BOUND = np.iinfo(np.int64).max


def sort_suffixes(
    text: SpillableArray, alphabet_size: int, depth: int, workspace: Workspace
) -> Iterator[Suffixes]:
    """Yield all suffixes in descending order, with LCP lengths capped at `depth` symbols.

    Symbols must be below `alphabet_size`, and the last must be a sentinel smaller than all others.
    """
    if len(text) == 1:
        yield tuple(np.zeros((3, 1), np.int64))
        return
    level = _RecursionLevel(text, alphabet_size, depth, workspace)
    reduced_text = level.name_pieces(
        level.induce(level.unsorted_valleys(), only_pieces=True)
    )
    descending = sort_suffixes(
        reduced_text, len(reduced_text), (depth + 1) // 2, workspace
    )
    ascending = _reverse_suffixes(descending, workspace)
    reduced_text.close()
    yield from level.induce(level.sorted_valleys(ascending))
    level.turns.close()


class _RecursionLevel:
    """The text of one recursion level, with the start positions of its runs in `turns`."""

    def __init__(
        self, text: SpillableArray, alphabet_size: int, depth: int, workspace: Workspace
    ):
        self.text = text
        self.alphabet = alphabet_size
        self.depth = depth
        self.space = workspace
        self.turns = SpillableArray(workspace, self._find_turns())

    def induce(
        self, lms_suffixes: Iterable[Suffixes], only_pieces: bool = False
    ) -> Iterator[Suffixes]:
        """Induce all suffixes in descending order from the LMS suffixes in ascending order.

        With `only_pieces`, only LMS substrings are sorted. That needs no LCPs, and only the start
        of each L-type run as a seed.
        """

        def is_seed(position: np.ndarray, run_id: np.ndarray) -> np.ndarray:
            is_l_type = run_id & 1 == 1
            return (
                is_l_type & (position == self.turns.take(run_id))
                if only_pieces
                else is_l_type
            )

        ascending = _InductionScan(self, ascending=True, compares=not only_pieces).run(
            lms_suffixes
        )
        seeds = _reverse_suffixes(_filter_suffixes(ascending, is_seed), self.space)
        yield from _InductionScan(self, ascending=False, compares=not only_pieces).run(
            seeds
        )
        # The sentinel is the smallest suffix and has no successor to induce it.
        yield np.array([len(self.text) - 1]), np.array([len(self.turns) - 1]), np.zeros(
            1, np.int64
        )

    def unsorted_valleys(self) -> Iterator[Suffixes]:
        """Yield the LMS suffixes in text order, for the queue to sort by first symbol only."""
        step = 2 * self.space.block_rows
        for start in range(2, len(self.turns), step):
            position = self.turns.read(start, start + step)[::2]
            yield position, start + 2 * np.arange(len(position)), np.zeros_like(
                position
            )

    def name_pieces(self, suffixes: Iterable[Suffixes]) -> SpillableArray:
        """Build the reduced text by replacing each LMS substring with its rank."""

        def is_lms(position: np.ndarray, run_id: np.ndarray) -> np.ndarray:
            return (
                (run_id & 1 == 0) & (run_id > 0) & (position == self.turns.take(run_id))
            )

        rank_queue = PriorityQueue(self.space)
        last_rank = len(self.turns) // 2
        last_position = 0
        last_length = 0
        for position, run_id, _ in _filter_suffixes(suffixes, is_lms):
            length = (
                self.turns.take(np.minimum(run_id + 2, len(self.turns) - 1))
                - position
                + 1
            )
            limit = length * (length == _shift_right(length, last_length))
            is_equal = (
                self.extend(position, _shift_right(position, last_position), 0, limit)
                == length
            )
            ranks = last_rank - np.cumsum(~is_equal)
            rank_queue.push(np.column_stack([run_id, ranks]))
            last_rank = ranks[-1]
            last_position = position[-1]
            last_length = length[-1]
        return SpillableArray(
            self.space, (rows[:, 1].copy() for rows in rank_queue.drain())
        )

    def sorted_valleys(
        self, reduced_suffixes: Iterable[Suffixes]
    ) -> Iterator[Suffixes]:
        """Map suffixes of the reduced text and their LCPs back to this level's LMS suffixes."""
        last_position = len(self.text) - 1
        for lms_index, _, reduced_lcp in reduced_suffixes:
            run_id = 2 * lms_index + 2
            position = self.turns.take(run_id)
            known_lcp = self.turns.take(run_id + 2 * reduced_lcp) - position
            prev_position = _shift_right(position, last_position)
            yield position, run_id, self.extend(
                position, prev_position, known_lcp, self.depth
            )
            last_position = position[-1]

    def extend(
        self, first: np.ndarray, second: np.ndarray, known_lcp, limit
    ) -> np.ndarray:
        """Return the LCPs, capped at `limit`, of suffix pairs that match in `known_lcp` symbols."""
        limit = np.minimum(limit, len(self.text) - np.maximum(first, second))
        lcp = np.minimum(known_lcp, limit)
        active = np.flatnonzero(lcp < limit)
        while len(active):
            left, right = (
                self.text.take(pos[active] + lcp[active]) for pos in (first, second)
            )
            active = active[left == right]
            lcp[active] += 1
            active = active[lcp[active] < limit[active]]
        return lcp

    def _find_turns(self) -> Iterator[np.ndarray]:
        """Yield the start position of each S-type and L-type run.

        Equal adjacent symbols belong to the run that follows them. The first run may be empty.
        """
        yield np.zeros(1, np.int64)
        last_change, was_rising = -1, True
        for start in range(0, len(self.text) - 1, self.space.block_rows):
            symbols = self.text.read(start, start + self.space.block_rows + 1)
            changes = np.flatnonzero(symbols[1:] != symbols[:-1])
            if len(changes):
                is_rising = (symbols[1:] > symbols[:-1])[changes]
                yield _shift_right(changes + start, last_change)[
                    is_rising != _shift_right(is_rising, was_rising)
                ] + 1
                last_change = changes[-1] + start
                was_rising = is_rising[-1]
        yield np.array([len(self.text) - 1])


class _InductionScan:
    """One induced-sorting pass, in which each scanned suffix induces its predecessor in the text.

    Each suffix heads a *chain*: the preceding positions of the type (L or S) that this scan
    induces. Chain members that fall within the current block are sorted into it. The first member
    beyond the block is pushed to the queue.
    """

    def __init__(self, level: _RecursionLevel, ascending: bool, compares: bool):
        self.level = level
        self.ascending = ascending
        self.compares = compares
        self.queue = PriorityQueue(level.space)
        self.length_type = np.min_scalar_type(level.depth + 1)
        self.tuple_type = (
            np.int32 if len(level.text) + level.alphabet < 2**30 else np.int64
        )
        self.block_minima: list[int] = []
        self.last = np.zeros(
            (1, 1 + (_BLOCK if compares else _COMMON)), self.tuple_type
        )

    def run(self, seeds: Iterable[Suffixes]) -> Iterator[Suffixes]:
        """Yield the seeds, given in scan order, merged with all the suffixes they induce."""
        for position, run_id, lcp in seeds:
            self.queue.push(
                self._tuples(self._keys(position) + 1, position, run_id, lcp, 0)
            )
        while self.queue:
            yield self._next_block()

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        symbols = self.level.text.take(positions).astype(np.int64)
        return 2 * (symbols + 1 if self.ascending else self.level.alphabet - symbols)

    def _tuples(self, *columns) -> np.ndarray:
        rows = np.empty((len(columns[0]), self.last.shape[1]), self.tuple_type)
        for target, column in zip(rows.T, [*columns, len(self.block_minima)]):
            target[:] = column
        return rows

    def _next_block(self) -> Suffixes:
        popped, chain_lengths, key_bound = self._pop()
        head_indices = np.flatnonzero(chain_lengths > 0)
        offsets = lengths_to_offsets(chain_lengths[head_indices])
        chain_starts = offsets[:-1]
        chain_id = np.zeros(offsets[-1], np.int64)
        chain_id[chain_starts[1:]] = 1
        chain_id = chain_id.cumsum()
        heads = popped.take(head_indices, axis=0)
        position = (heads[:, _POSITION] - 1 + chain_starts)[chain_id] - np.arange(
            len(chain_id)
        )
        run_id = (heads[:, _STRETCH] - (heads[:, _KEY] & 1))[chain_id]
        key = self._keys(position)

        is_in_block = key < key_bound
        in_block = np.flatnonzero(is_in_block)
        successor = np.zeros(len(chain_id) + 1, np.int64)
        successor[in_block + 1] = np.arange(len(popped), len(popped) + len(in_block))
        successor[chain_starts] = head_indices
        induced = self._tuples(
            key[in_block], position[in_block], run_id[in_block], self.level.depth, 0
        )
        rows = np.concatenate([popped, induced])
        order, rank = _sort_chains(rows[:, _KEY].astype(np.int64), successor[in_block])
        rows = rows.take(order, axis=0)

        deferred = np.flatnonzero(~is_in_block & (successor[:-1] > 0))
        deferred = deferred[
            stable_argsort(key[deferred] * len(rows) + rank[successor[deferred]])
        ]
        lcp = np.zeros(len(rows), self.length_type)
        partial_lcps = (0, 0)
        if self.compares:
            successor_rank = np.zeros(len(rows), np.int64)
            successor_rank[rank[len(popped) :]] = rank[successor[in_block]]
            lcp = self._common_prefixes(rows, successor_rank)
            partial_lcps = self._carried(key[deferred], rank[successor[deferred]], lcp)
        self.queue.push(
            self._tuples(
                key[deferred], position[deferred], run_id[deferred], *partial_lcps
            )
        )
        self.block_minima.append(lcp.min())
        self.last = rows[-1:].copy()
        return (
            rows[1:, _POSITION].astype(np.int64),
            rows[1:, _STRETCH].astype(np.int64),
            lcp[1:],
        )

    def _pop(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Pop a block and return its tuples, chain lengths to follow and exclusive upper key bound.

        The last suffix of the previous block is prepended for the LCP comparison.
        """
        run_starts = self.level.turns
        limit = self.level.space.block_rows
        rows = self.queue.peek(limit + 1)
        key, position, run_id = rows[:, :3].T.astype(np.int64, order="C")
        is_seed = key & 1
        chain_lengths = position - run_starts.take(run_id - is_seed)
        chain_lengths *= (is_seed == 0) | (position == run_starts.take(run_id))

        n_fitting = min(
            limit, int(np.cumsum(chain_lengths).searchsorted(4 * limit, "right"))
        )
        first_bucket_size = min(limit, int(key.searchsorted(key[0], "right")))
        if n_fitting < first_bucket_size:
            count, key_bound = first_bucket_size, key[0]
        else:
            count = n_fitting
            key_bound = key[n_fitting] if n_fitting < len(key) else _NO_BOUND
        self.queue.discard(count)
        boundary_lengths = chain_lengths[key.searchsorted(key_bound) :]
        np.minimum(boundary_lengths, 1, out=boundary_lengths)
        return (
            np.concatenate([self.last, rows[:count]]),
            np.append(0, chain_lengths[:count]),
            key_bound,
        )

    def _common_prefixes(
        self, rows: np.ndarray, successor_rank: np.ndarray
    ) -> np.ndarray:
        """Compute the LCP of each row with the previous row.

        Adjacent suffixes in a bucket share their first symbol plus the LCP of their successors,
        which is the minimum LCP over the range between them. `successor_rank` is the successor's
        rank for rows induced within this block, and 0 for the others.
        """
        level = self.level
        key = np.ascontiguousarray(rows[:, _KEY])
        same_key = ~run_start_mask(key)
        lcp = (rows[:, _COMMON] * same_key).astype(self.length_type)
        lcp[0] = level.depth

        cross_block = np.flatnonzero(same_key & run_start_mask(rows[:, _BLOCK]))
        minima = np.array([*self.block_minima, level.depth], self.length_type)
        start = rows[cross_block - 1, _BLOCK] + 1
        stop = rows[cross_block, _BLOCK]
        has_gap = start < stop
        gap_lcp = _RangeMinima(start[has_gap], stop[has_gap], len(minima))(minima) + 1
        lcp[cross_block] = np.minimum(lcp[cross_block], rows[cross_block - 1, _TAIL])
        lcp[cross_block[has_gap]] = np.minimum(lcp[cross_block[has_gap]], gap_lcp)

        seed_starts = np.flatnonzero(key[1:] ^ key[:-1] == 1) + 1
        lcp[seed_starts] = level.extend(
            rows[seed_starts, _POSITION],
            rows[seed_starts - 1, _POSITION],
            1,
            level.depth,
        )

        # These LCPs depend on each other along the chains; each iteration resolves one more step.
        induced = np.flatnonzero(same_key & (successor_rank > 0))
        range_min = _RangeMinima(
            successor_rank[induced - 1] + 1, successor_rank[induced] + 1, len(lcp)
        )
        values = lcp[induced]
        while not np.array_equal(
            values, updated := np.minimum(values, range_min(lcp) + 1)
        ):
            lcp[induced] = values = updated
        return lcp

    def _carried(self, key, successor_rank, lcp) -> tuple[np.ndarray, np.ndarray]:
        """Compute `_COMMON` and `_TAIL` for tuples induced here but deferred to a later block."""
        prev_rank = _shift_right(successor_rank, 0) * ~run_start_mask(key)
        extended_lcp = np.append(np.minimum(lcp + 1, self.level.depth), lcp[:1])
        block_lcp = _RangeMinima(prev_rank + 1, successor_rank + 1, len(extended_lcp))(
            extended_lcp
        )
        return (
            block_lcp,
            np.minimum.accumulate(extended_lcp[::-1])[::-1][successor_rank + 1],
        )


class _RangeMinima:
    """Sparse-table range minimum queries over fixed, non-empty ranges of an array."""

    def __init__(self, starts: np.ndarray, stops: np.ndarray, size: int):
        powers = np.frexp(stops - starts)[1].astype(np.int64) - 1
        self._height = int(powers.max(initial=0)) + 1
        self._first = powers * size + starts
        self._second = powers * size + stops - (1 << powers)

    def __call__(self, values: np.ndarray) -> np.ndarray:
        table = np.empty((self._height, len(values)), values.dtype)
        table[0] = values
        for power in range(1, self._height):
            half = 1 << power - 1
            np.minimum(
                table[power - 1, :-half],
                table[power - 1, half:],
                out=table[power, :-half],
            )
        return np.minimum(table.take(self._first), table.take(self._second))


def _sort_chains(
    keys: np.ndarray, successors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of a block and the rank of each row.

    The leading rows are already sorted. The trailing rows, which have `successors`, sort after them
    within a bucket, by successor rank. Ties are resolved by prefix doubling along the chains.
    """
    n_sorted = len(keys) - len(successors)
    order = stable_argsort(keys)
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.arange(len(keys))
    jump = np.concatenate([np.arange(n_sorted), successors])

    slots = np.flatnonzero(order >= n_sorted)
    tied = order[slots]
    values = keys[tied]
    while True:
        starts = run_start_mask(values)
        rank[tied] = np.maximum.accumulate(slots * starts)
        unresolved = np.flatnonzero(~(starts & np.append(starts[1:], True)))
        if not len(unresolved):
            return order, rank
        slots, tied = slots[unresolved], tied[unresolved]
        targets = jump[tied]
        values = rank[tied] * len(keys) + rank[targets]
        jump[tied] = jump[targets]
        tie_order = stable_argsort(values)
        tied, values = tied[tie_order], values[tie_order]
        order[slots] = tied


def _shift_right(values: np.ndarray, fill_value) -> np.ndarray:
    """Shift `values` right by one, inserting `fill_value` at the start."""
    return np.append(fill_value, values)[:-1]


def _filter_suffixes(suffixes: Iterable[Suffixes], predicate) -> Iterator[Suffixes]:
    """Filter suffixes by `predicate(position, run_id)` and recompute LCPs between the matches."""
    trailing_min = None
    for position, run_id, lcp in suffixes:
        matches = np.flatnonzero(predicate(position, run_id))
        padded_lcp = np.append(lcp, lcp.dtype.type(np.iinfo(lcp.dtype).max))
        offsets = np.concatenate([[0], matches + 1, [len(padded_lcp)]])
        minima = _RangeMinima(offsets[:-1], offsets[1:], len(padded_lcp))(padded_lcp)
        if trailing_min is not None:
            minima[0] = min(minima[0], trailing_min)
        trailing_min = minima[-1]
        if len(matches):
            yield position[matches], run_id[matches], minima[:-1]


def _reverse_suffixes(
    suffixes: Iterable[Suffixes], workspace: Workspace
) -> Iterator[Suffixes]:
    """Eagerly buffer all suffixes and return an iterator over them in reverse order."""
    buffer = SpillableArray(workspace, map(np.column_stack, suffixes))

    def iter_reversed() -> Iterator[Suffixes]:
        pending_lcp = 0
        for stop in range(len(buffer), 0, -workspace.block_rows):
            position, run_id, lcp = buffer.read(
                max(0, stop - workspace.block_rows), stop
            )[::-1].T
            yield position, run_id, _shift_right(lcp, pending_lcp)
            pending_lcp = lcp[-1]
        buffer.close()

    return iter_reversed()
