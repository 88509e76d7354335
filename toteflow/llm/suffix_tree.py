"""Suffix trees for constant-time longest common prefix (LCP) queries between suffixes of a sequence."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np


def build_tree(text: list[int]) -> tuple[list[dict | None], list[int]]:
    """Build the suffix tree of a sequence that ends in a unique sentinel, in linear time (Ukkonen, 1995).

    Returns two lists indexed by node: its children keyed by first symbol, and its string depth.
    Node ``s`` is the leaf for the suffix starting at ``s``, and node ``len(text)`` is the root.
    """
    root = len(text)
    children = [None] * root + [{}]
    depth = list(range(root, -1, -1))
    label_starts = list(range(root + 1))
    suffix_links = [root] * (root + 1)
    node, suffix = root, 0
    for end, symbol in enumerate(text):
        # The internal node that still needs a suffix link. Leaf 0 means none, since leaf links are never read.
        pending_node = 0
        while suffix <= end:
            edges = children[node]
            first_symbol = text[suffix + depth[node]]
            child = edges.setdefault(first_symbol, suffix)
            if child == suffix:
                suffix_links[pending_node], pending_node = node, 0
            elif depth[child] <= (match_length := end - suffix):
                node = child
                continue
            elif (edge_symbol := text[label_starts[child] + match_length]) == symbol:
                suffix_links[pending_node] = node
                break
            else:
                edges[first_symbol] = suffix_links[pending_node] = pending_node = len(
                    depth
                )
                children.append({edge_symbol: child, symbol: suffix})
                depth.append(match_length)
                label_starts.append(suffix)
                suffix_links.append(root)
            node, suffix = suffix_links[node], suffix + 1
    return children, depth


def euler_tour(children: list[dict | None], root: int) -> list[int]:
    """Return the tree's Euler tour, visiting children in ascending symbol order. Clears ``children`` in place."""
    tour, stack = [], [root]
    while stack:
        tour.append(node := stack.pop())
        if edges := children[node]:
            children[node] = None
            for symbol in sorted(edges, reverse=True):
                stack += node, edges[symbol]
    return tour


def iter_sparse_table_rows(values: np.ndarray, levels: int) -> Iterator[np.ndarray]:
    """Yield the rows of a sparse table. Row ``k`` holds the minimum of the ``2**k`` values starting at each position."""
    for level in range(levels):
        yield values
        width, values = 1 << level, values.copy()
        np.minimum(values[:-width], values[width:], out=values[:-width])


class SuffixForest:
    """Suffix trees of the sequences concatenated in ``symbols``, each ending in a sentinel unique within it.

    Only the Euler tours are stored. The shallowest node between two leaves in a tour is their
    lowest common ancestor, whose path label is the longest common prefix of the two suffixes.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        tours = [np.empty(0, np.int32)]
        depths = [np.empty(0, np.int32)]
        for start, end in pairwise(offsets.tolist()):
            children, depth = build_tree(symbols[start:end].tolist())
            tours.append(np.array(euler_tour(children, end - start), np.int32))
            depths.append(np.array(depth, np.int32)[tours[-1]])
        tour_lengths = [len(tour) for tour in tours[1:]]
        sequence_lengths = np.diff(offsets)
        nodes = np.concatenate(tours)
        self._depths = np.concatenate(depths)
        leaf_indices = np.flatnonzero(nodes < np.repeat(sequence_lengths, tour_lengths))
        self.visits = np.empty(len(symbols), np.int32)
        """Euler tour index of each position's leaf. Within a sequence, this orders the suffixes lexicographically."""
        self.visits[nodes[leaf_indices] + np.repeat(offsets[:-1], sequence_lengths)] = (
            leaf_indices
        )

    def common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of the suffixes at each pair of distinct positions in the same sequence.

        Each result is the minimum of two sparse table entries. Only one table row is held in memory at a time.
        """
        low, high = np.sort([self.visits[left], self.visits[right]], axis=0)
        levels = np.frexp(high - low)[1] - 1
        lengths = np.empty(len(left), np.int64)
        for level, minima in enumerate(
            iter_sparse_table_rows(self._depths, levels.max(initial=-1) + 1)
        ):
            query_indices = np.flatnonzero(levels == level)
            lengths[query_indices] = np.minimum(
                minima[low[query_indices]], minima[high[query_indices] - (1 << level)]
            )
        return lengths
