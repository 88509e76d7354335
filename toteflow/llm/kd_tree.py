"""A k-d tree over count vectors, with vectorized construction and batch queries."""

import numpy as np

from toteflow.llm.words import counts_to_run_ids, find_run_starts

_LEAF = -1


class KdTree:
    """A k-d tree that splits each node at the mean of its highest-variance dimension.

    A node is a leaf if it has at most ``leaf_size`` points or all of its points are identical. The leaves
    cover the whole space, so they also partition vectors not used to build the tree. Node 0 is the root.
    """

    def __init__(self, points: np.ndarray, leaf_size: float = 1):
        # Per node: split axis, lower and upper bounds on that axis, inclusive split value, and left child index.
        self._boxes = np.full((5, 2 * len(points) + 1), _LEAF, np.int32)
        node = np.zeros(len(points), np.int64)
        level_start = 0
        num_nodes = 1
        # Lower and upper bounds of each node's bounding box at the current level.
        bounds = np.repeat(
            [[[0]], [[np.iinfo(np.int32).max]]], points.shape[1], axis=2
        ).astype(np.int32)
        while len(points):
            starts = find_run_starts(node)
            sizes = np.diff(starts, append=len(points))
            means = np.add.reduceat(points, starts, dtype=np.int64) / sizes[:, None]
            sum_squares = np.add.reduceat(
                np.square(points - np.repeat(means, sizes, axis=0)), starts
            )
            is_split = (sizes > leaf_size) & sum_squares.any(axis=1)
            split_nodes = np.flatnonzero(is_split)
            axis = sum_squares[is_split].argmax(axis=1)
            pivot = means[split_nodes, axis].astype(np.int32)
            left = 2 * np.arange(len(split_nodes))
            self._boxes[:, level_start + split_nodes] = (
                axis,
                *bounds[:, split_nodes, axis],
                pivot,
                num_nodes + left,
            )

            bounds = np.repeat(bounds[:, split_nodes], 2, axis=1)
            bounds[1, left, axis], bounds[0, left + 1, axis] = pivot, pivot + 1
            points = points[np.repeat(is_split, sizes)]
            parent = counts_to_run_ids(sizes[split_nodes])
            node = left[parent] + (
                points[np.arange(len(points)), axis[parent]] > pivot[parent]
            )
            order = np.argsort(node, kind="stable")
            points = points[order]
            node = node[order]
            level_start = num_nodes
            num_nodes = num_nodes + 2 * len(split_nodes)
        self._boxes = self._boxes[:, :num_nodes].copy()

    def leaves_near(
        self, vectors: np.ndarray, surplus: int = 0, shortfall: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (vector index, leaf) pairs for leaves within an L1 distance of ``surplus + shortfall``.

        Summed over all dimensions, a vector may exceed a node's upper bounds by ``surplus`` and fall below
        its lower bounds by ``shortfall``. A child differs from its parent in one dimension, so each step
        updates both remaining budgets in constant time. Nodes that exceed either budget are pruned.
        """
        zeros = np.zeros(len(vectors), np.int32)
        frontier = np.stack(
            [
                np.arange(len(vectors), dtype=np.int32),
                zeros,
                zeros + surplus,
                zeros + shortfall,
            ]
        )
        matches = [frontier[:2, :0]]
        while frontier.size:
            vector_idx, node, surplus_budget, shortfall_budget = frontier
            axis, low, high, pivot, child = self._boxes.take(node, axis=1)
            is_split = axis != _LEAF
            clipped = np.clip(vectors[vector_idx, axis], low, high)
            matches.append(frontier[:2].compress(~is_split, axis=1))
            left = np.stack(
                [
                    vector_idx,
                    child,
                    surplus_budget - np.maximum(clipped - pivot, 0),
                    shortfall_budget,
                ]
            )
            right = np.stack(
                [
                    vector_idx,
                    child + 1,
                    surplus_budget,
                    shortfall_budget - np.maximum(pivot + 1 - clipped, 0),
                ]
            )
            children = left.compress(is_split & (left[2] >= 0), axis=1), right.compress(
                is_split & (right[3] >= 0), axis=1
            )
            frontier = np.concatenate(children, axis=1)
        return tuple(np.concatenate(matches, axis=1))
