"""Test the external suffix sort and its priority queue against in-memory sorting."""

import heapq
import itertools
import os
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faretide.llm.induced_sorting import sort_suffixes
from faretide.llm.spilling import PriorityQueue, SpillableArray, Workspace


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("spill"))


def assert_sorted(symbols: list[int], depth: int, workspace: Workspace) -> None:
    text = [*symbols, 0]
    with workspace:
        blocks = list(
            sort_suffixes(
                SpillableArray(workspace, [np.array(text)]),
                max(text) + 1,
                depth,
                workspace,
            )
        )
    expected_order = sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    expected_lcp = [
        len(os.path.commonprefix([text[a : a + depth], text[b : b + depth]]))
        for a, b in itertools.pairwise(expected_order)
    ]
    assert np.concatenate([block[0] for block in blocks]).tolist() == expected_order
    assert np.concatenate([block[2] for block in blocks]).tolist() == [0, *expected_lcp]


phrases = st.tuples(st.lists(st.integers(1, 4), max_size=6), st.integers(1, 7))


@settings(max_examples=150, deadline=None)
@given(
    st.lists(phrases, max_size=8),
    st.sampled_from([1, 3, 8, 300]),
    st.sampled_from([1, 5, 999]),
)
def test_suffix_order_and_lcp_match_in_memory_sort(
    folder, phrase_counts, depth, block_rows
):
    symbols = [symbol for phrase, count in phrase_counts for symbol in phrase * count]
    assert_sorted(symbols, depth, Workspace(folder, 1 << 20, block_rows))


def make_fibonacci_word(min_length: int) -> list[int]:
    previous, current = [1], [1, 2]
    while len(current) < min_length:
        previous, current = current, current + previous
    return current


@pytest.mark.parametrize(
    "symbols",
    [
        [],
        [7] * 600,
        [1, 2] * 300,
        [*range(1, 400)] * 2,
        [*range(400, 0, -1)] * 2,
        make_fibonacci_word(900),
    ],
    ids=["empty", "run", "periodic", "rising", "falling", "fibonacci"],
)
def test_sorts_pathological_inputs_when_fully_spilled(folder, symbols):
    workspace = Workspace(folder, memory_bytes=0, block_rows=40)
    assert_sorted(symbols, 50, workspace)
    assert workspace.spilled_bytes > 0
    assert not os.listdir(folder)


def test_peak_memory_stays_well_below_spill_size(folder):
    rng = np.random.default_rng(0)
    chunks = (rng.integers(1, 20, 10_000) for _ in range(50))
    tracemalloc.start()
    with Workspace(folder, memory_bytes=100_000, block_rows=2048) as workspace:
        text = SpillableArray(workspace, itertools.chain(chunks, [np.array([0])]))
        suffix_count = sum(
            len(block[0]) for block in sort_suffixes(text, 20, 100, workspace)
        )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert suffix_count == 500_001
    assert peak_bytes < workspace.spilled_bytes / 10


def test_priority_queue_matches_stable_heap(folder):
    rng = np.random.default_rng(1)
    heap = []
    counter = itertools.count()
    with Workspace(folder, memory_bytes=20_000, block_rows=100) as workspace:
        queue = PriorityQueue(workspace)
        for _ in range(40):
            rows = [[key, next(counter)] for key in rng.integers(0, 30, 900).tolist()]
            queue.push(np.array(rows))
            for row in rows:
                heapq.heappush(heap, row)
            assert queue.peek(700).tolist() == heapq.nsmallest(700, heap)
            queue.discard(500)
            heap = sorted(heap)[500:]
        assert np.concatenate(list(queue.drain())).tolist() == heap


def test_spilled_array_take_reads_only_required_ranges(tmp_path, monkeypatch):
    values = np.arange(2_000_000)
    positions = np.array([1_999_999, 5, 700_000, 5, 9, 300_000])
    with Workspace(str(tmp_path), memory_bytes=0, block_rows=1 << 15) as workspace:
        array = SpillableArray(workspace, [values])
        read_lengths = []
        original_read = array.read
        monkeypatch.setattr(
            array,
            "read",
            lambda start, stop: read_lengths.append(stop - start)
            or original_read(start, stop),
        )
        assert array.take(positions).tolist() == positions.tolist()
        assert read_lengths == [5, 1, 1, 1]
        assert not len(array.take(positions[:0]))
