"""Suffix tree of a single text, for constant-time longest common extension queries within a task.

The tree is built online (Ukkonen, "On-line Construction of Suffix Trees", 1995). The longest common
prefix of two suffixes is the depth of their lowest common ancestor, which is the shallowest node
between their leaves on an Euler tour (Bender and Farach-Colton, "The LCA Problem Revisited", 2000).

Leaf ``i`` is the suffix starting at ``i``. Nodes are numbered leaves first, then the root, then the
internal nodes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class _Tree(NamedTuple):
    """Edges sorted by parent and then by first symbol, and the string depth of each node."""

    parents: np.ndarray
    children: np.ndarray
    depths: np.ndarray


class SuffixTree:
    """Suffix tree over a sequence of positive ``symbols``, with 0 appended as the sentinel.

    ``ranks`` holds the lexicographic rank of each suffix, including the sentinel suffix.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        n_leaves = len(symbols) + 1
        tree = _build_tree([*symbols.tolist(), 0])
        tour = _euler_tour(tree, root=n_leaves)
        leaf_visits = np.flatnonzero(tour < n_leaves)
        self.ranks = np.empty(n_leaves, np.int64)
        self.ranks[tour[leaf_visits]] = np.arange(n_leaves)
        self._shallowest = _build_sparse_table(
            np.minimum.reduceat(tree.depths[tour], leaf_visits)
        )

    def common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length for each pair of distinct suffix positions."""
        low, high = np.sort([self.ranks[left], self.ranks[right]], axis=0)
        level = np.frexp(high - low)[1] - 1
        return self._shallowest[level, [low, high - (1 << level)]].min(axis=0)


def _build_tree(text: list[int]) -> _Tree:
    """Build the tree, storing each node as its depth and the start of a suffix through it."""
    root, n_symbols = len(text), max(text) + 1
    starts = list(range(root + 1))
    depths = list(range(root, -1, -1))
    edges, suffix_links = {}, {root: root}
    node, suffix = root, 0
    for end, symbol in enumerate(text):
        unlinked = None
        while suffix <= end:
            edge = node * n_symbols + text[suffix + depths[node]]
            child = edges.get(edge)
            if child is None:
                edges[edge] = suffix
                suffix_links[unlinked], unlinked = node, None
            elif depths[child] <= (n_matched := end - suffix):
                node = child
                continue
            elif (next_symbol := text[starts[child] + n_matched]) == symbol:
                suffix_links[unlinked] = node
                break
            else:
                split_node = edges[edge] = len(depths)
                starts.append(suffix)
                depths.append(n_matched)
                edges[split_node * n_symbols + next_symbol] = child
                edges[split_node * n_symbols + symbol] = suffix
                suffix_links[unlinked], unlinked = split_node, split_node
            node, suffix = suffix_links[node], suffix + 1
    keys, children = (
        np.fromiter(view, np.int64, len(edges)) for view in (edges, edges.values())
    )
    order = np.argsort(keys)
    return _Tree(keys[order] // n_symbols, children[order], np.array(depths, np.int32))


def _euler_tour(tree: _Tree, root: int) -> np.ndarray:
    """Return the nodes in Euler tour order. Move ``2v`` enters node v and ``2v + 1`` leaves it."""
    parents, children = tree.parents, tree.children
    is_first = np.diff(parents, prepend=-1) != 0
    moves = np.arange(2 * len(tree.depths))
    next_move, destinations = moves | 1, moves >> 1
    next_move[2 * parents[is_first]] = 2 * children[is_first]
    to_sibling = 2 * np.roll(children, -1)
    next_move[2 * children + 1] = np.where(
        np.roll(is_first, -1), 2 * parents + 1, to_sibling
    )
    destinations[2 * children + 1] = parents
    next_move, move = next_move.tolist(), 2 * root
    return destinations[[move := next_move[move] for _ in range(2 * len(children))]]


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a range-minimum table: entry ``[k, i]`` is the minimum of ``2^k`` values from ``i``."""
    table = np.tile(values, (len(values).bit_length(), 1))
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return table
