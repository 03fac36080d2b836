"""Classification trees: what a task of the forest grows from its sample, and applies."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# This code travels with its tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A row goes to node `child` if its feature is at most the threshold, and else to the next one. A
# leaf is its own child, under an infinite threshold.
NODE = np.dtype(
    [("feature", "i1"), ("threshold", "<f8"), ("child", "<i4"), ("wait", "<f8")]
)

# So many rows go down so many trees together. Both affect speed, never the result.
_BLOCK_ROWS, _BLOCK_TREES = 1024, 100


class PackedTrees(NamedTuple):
    """The nodes of all trees in one row. `test` numbers a node's feature and threshold."""

    thresholds: list[np.ndarray]
    roots: np.ndarray
    test: np.ndarray
    child: np.ndarray
    wait: np.ndarray


class Tree(NamedTuple):
    nodes: np.ndarray
    gains: np.ndarray
    depth: int


def grow_tree(
    x: np.ndarray,
    y: np.ndarray,
    weights: np.ndarray,
    seed,
    min_leaf: int,
    max_depth: int | None,
) -> Tree:
    """Split by Gini impurity, a level at a time. `x` has one row per feature.

    Each node tries the square root of the number of features, and further ones while it has found
    no split. `gains` is the decrease in impurity that each feature brought.
    """
    rng = np.random.default_rng(seed)
    n_tried = int(len(x) ** 0.5)
    ranks = np.array([np.unique(values, return_inverse=True)[1] for values in x])
    levels, gains = [], np.zeros(len(x))
    rows = np.arange(len(y))
    node = np.zeros(len(y), np.int64)
    n_before = 0
    while len(rows):
        weight = weights[rows]
        wait = np.bincount(node, weight * y[rows]) / np.bincount(node, weight)
        level = np.zeros(len(wait), NODE)
        best = np.zeros(len(wait))
        level["wait"], level["threshold"] = wait, np.inf

        is_open = (0 < wait) & (wait < 1) & (np.bincount(node) >= 2 * min_leaf)
        is_open &= len(levels) != max_depth
        excess = weight * (y[rows] - wait[node])
        for attempt, feature in enumerate(
            rng.random((len(x), len(wait))).argsort(axis=0)
        ):
            at = np.flatnonzero((is_open & ((attempt < n_tried) | (best == 0)))[node])
            if not len(at):
                break
            order = node[at] * len(y) + ranks[feature[node[at]], rows[at]]
            at = np.sort(order * len(y) + at) % len(y)
            values = x[feature[node[at]], rows[at]]
            nodes, gain, cut = _find_best_splits(
                node[at], values, weight[at], excess[at], min_leaf
            )
            better = gain > best[nodes]
            nodes = nodes[better]
            best[nodes], level["threshold"][nodes] = gain[better], cut[better]
            level["feature"][nodes] = feature[nodes]

        splits = best > 0
        first_child = 2 * (np.cumsum(splits) - 1)
        level["child"] = n_before + np.where(
            splits, len(wait) + first_child, np.arange(len(wait))
        )
        gains += np.bincount(level["feature"], best, len(x))
        levels.append(level)
        n_before += len(wait)
        rows = rows[splits[node]]
        node = node[splits[node]]
        node = first_child[node] + (
            x[level["feature"][node], rows] > level["threshold"][node]
        )
    return Tree(np.concatenate(levels), gains, len(levels) - 1)


def pack_trees(trees: Sequence[np.ndarray]) -> PackedTrees:
    """Number the distinct tests by feature and then by threshold. A leaf has the test -1."""
    sizes = [len(tree) for tree in trees]
    nodes = np.concatenate(trees)
    roots = np.cumsum(sizes) - sizes
    child = (nodes["child"] + np.repeat(roots, sizes)).astype(np.int32)
    thresholds = []
    test = np.full(len(nodes), -1, np.int32)
    for feature in range(nodes["feature"].max() + 1):
        asking = (nodes["feature"] == feature) & (child != np.arange(len(nodes)))
        distinct, number = np.unique(nodes["threshold"][asking], return_inverse=True)
        test[asking] = sum(map(len, thresholds)) + number
        thresholds.append(distinct)
    return PackedTrees(thresholds, roots, test, child, nodes["wait"].copy())


def apply_trees(packed: PackedTrees, x: np.ndarray) -> np.ndarray:
    """The mean of `apply_tree` over the trees of `pack_trees`.

    The rows at a node are a set of bits, so one instruction takes 64 of them a step down. Rows that
    are alike go together, which leaves most nodes without any.
    """
    x, sums = np.fmax(x, -np.inf), np.zeros(x.shape[1])
    for rows in _partition_similar_rows(x):
        sets, set_of_test = _build_split_bitsets(packed.thresholds, x[:, rows])
        total = np.zeros(len(rows))
        for start in range(0, len(packed.roots), _BLOCK_TREES):
            roots = packed.roots[start : start + _BLOCK_TREES]
            leaves, members = _traverse_trees(packed, roots, sets, set_of_test)
            order = np.argsort(leaves)
            firsts = leaves[order].searchsorted(roots)
            shares = packed.wait[leaves[order]]
            for first, places in zip(
                firsts, _decode_leaf_indices(members, order, firsts)
            ):
                total += shares[first:].take(places[: len(rows)])
        sums[rows] = total
    return sums / len(packed.roots)


def apply_tree(nodes: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The weighted share of Wait in the leaf that each column of `x` reaches."""
    return apply_trees(pack_trees([nodes]), x)


def _partition_similar_rows(x: np.ndarray) -> list[np.ndarray]:
    """Blocks of like rows: grouped by the features of few values, then halved by the others."""
    rows = np.arange(x.shape[1])
    if not len(rows):
        return []
    n_values = np.array(
        [len(np.unique(values[:: len(rows) // 1000 + 1])) for values in x]
    )
    coarse, fine = x[n_values <= 12], x[n_values > 12]

    def halved(rows: np.ndarray, depth: int) -> list[np.ndarray]:
        n_blocks = -(-len(rows) // _BLOCK_ROWS)
        if n_blocks == 1:
            return [rows]
        middle = len(rows) * (n_blocks // 2) // n_blocks
        if len(fine):
            rows = rows[np.argpartition(fine[depth % len(fine), rows], middle)]
        return halved(rows[:middle], depth + 1) + halved(rows[middle:], depth + 1)

    cuts = [0]
    if len(coarse):
        rows = np.lexsort(coarse)
        for change in np.flatnonzero(
            (coarse[:, rows[1:]] != coarse[:, rows[:-1]]).any(axis=0)
        ):
            if change - cuts[-1] >= _BLOCK_ROWS // 4:
                cuts.append(change + 1)
    return [block for alike in np.split(rows, cuts[1:]) for block in halved(alike, 0)]


def _build_split_bitsets(
    thresholds: Sequence[np.ndarray], x: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The sets of each feature's k lowest rows, for every k, and which of them passes each test."""
    n = x.shape[1]
    sets = np.zeros((len(thresholds), n + 1, -(-n // 64)), "<u8")
    set_of_test = []
    for feature, limits in enumerate(thresholds):
        order = np.argsort(x[feature])
        sets[feature].view(np.uint8)[np.arange(1, n + 1), order >> 3] = 1 << (order & 7)
        fails = np.bincount(
            limits.searchsorted(x[feature, order]), minlength=len(limits) + 1
        )
        set_of_test.append(feature * (n + 1) + np.cumsum(fails[:-1]))
    np.bitwise_or.accumulate(sets, axis=1, out=sets)
    return sets.reshape(-1, sets.shape[2]), np.concatenate(set_of_test)


def _traverse_trees(
    packed: PackedTrees, roots: np.ndarray, sets: np.ndarray, set_of_test: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The leaves that any row reaches, and the set of rows in each."""
    node = roots
    rows = np.tile(sets[-1], (len(roots), 1))
    leaves = []
    members = []
    while len(node):
        test, is_reached = packed.test[node], rows.max(axis=1) > 0
        ended, going = (
            np.flatnonzero(is_reached & kind) for kind in (test < 0, test >= 0)
        )
        leaves.append(node[ended])
        members.append(rows.take(ended, axis=0))
        sides = np.empty((2, len(going), rows.shape[1]), rows.dtype)
        sets.take(set_of_test[test[going]], axis=0, out=sides[0], mode="clip")
        rows.take(going, axis=0, out=sides[1], mode="clip")
        sides[0] &= sides[1]
        sides[1] ^= sides[0]
        child = packed.child[node[going]]
        node = np.concatenate([child, child + 1])
        rows = sides.reshape(-1, rows.shape[1])
    return np.concatenate(leaves), np.concatenate(members)


def _decode_leaf_indices(
    members: np.ndarray, order: np.ndarray, firsts: np.ndarray
) -> np.ndarray:
    """For each tree and row, the place of the row's leaf among the tree's, worked out bit by bit.

    `order` arranges the leaves by tree, and each tree begins at its entry in `firsts`.
    """
    sizes = np.diff(firsts, append=len(order))
    place = np.arange(sizes.max())[:, None]
    sets = members.take(order.take(firsts + place, mode="clip"), axis=0)
    sets[place >= sizes] = 0
    places = np.zeros(
        (len(firsts), 64 * members.shape[1]), np.min_scalar_type(len(sets) - 1)
    )
    for bit in reversed(range((len(sets) - 1).bit_length())):
        sets, having = sets[: 2**bit], sets[2**bit :]
        sets[: len(having)] |= having
        rows = np.bitwise_or.reduce(having, axis=0)
        places += places
        places |= np.unpackbits(rows.view(np.uint8), axis=1, bitorder="little")
    return places


def _find_best_splits(node, values, weight, excess, min_leaf: int):
    """Each node with the gain and threshold of its best cut; rows are sorted by node and value."""
    starts = np.flatnonzero(np.diff(node, prepend=-1))
    sizes = np.diff(starts, append=len(node))

    def so_far(amounts: np.ndarray) -> np.ndarray:
        sums = np.cumsum(amounts)
        return sums - np.repeat(sums[starts] - amounts[starts], sizes)

    n_left = np.arange(1, len(node) + 1) - np.repeat(starts, sizes)
    left = so_far(weight)
    whole = np.repeat(left[starts + sizes - 1], sizes)
    following = np.roll(values, -1)
    allowed = (values < following) & (
        np.minimum(n_left, np.repeat(sizes, sizes) - n_left) >= min_leaf
    )
    gain = np.zeros(len(node))
    np.divide(
        2 * whole * so_far(excess) ** 2, left * (whole - left), out=gain, where=allowed
    )

    tops = np.flatnonzero(gain == np.repeat(np.maximum.reduceat(gain, starts), sizes))
    chosen = tops[tops.searchsorted(starts)]
    middle = values[chosen] / 2 + following[chosen] / 2
    return (
        node[starts],
        gain[chosen],
        np.where(middle < following[chosen], middle, values[chosen]),
    )
