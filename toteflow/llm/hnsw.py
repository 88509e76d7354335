"""Hierarchical navigable small-world (HNSW) index over one shard of unit vectors (Malkov and Yashunin, 2018).

Inserts and searches are batched, so that each step is a single vectorized operation.
"""

import numpy as np

_INSERT_BATCH_SIZE = 256
_DESCENT_BEAM_WIDTH = 4
_NO_NODE = -1


class HnswIndex:
    """HNSW graph over ``vectors``, which must be in random order because each layer is a prefix of the one below.

    A vector with cosine similarity of at least ``twin_cosine`` to an existing node is not inserted. It is
    represented by that node, its *leader*. Otherwise a cluster of near duplicates would link only to each
    other and trap any search that enters it.
    """

    def __init__(self, vectors: np.ndarray, twin_cosine: float, degree: int, beam: int):
        self.vectors = vectors.astype(np.float32)
        self.leaders = np.arange(len(vectors))
        layer_shapes = [(len(vectors), 2 * degree)]
        while layer_shapes[-1][0] >= degree * degree:
            layer_shapes.append((layer_shapes[-1][0] // degree, degree))
        self._links = [np.full(shape, _NO_NODE) for shape in layer_shapes]
        self._link_cosines = [
            np.full(shape, -np.inf, np.float32) for shape in layer_shapes
        ]

        start = 1
        while start < len(vectors):
            batch = np.arange(
                start,
                min(start + min(max(start, beam), _INSERT_BATCH_SIZE), len(vectors)),
            )
            self._insert(batch, twin_cosine, degree, beam)
            start += len(batch)

    def search(
        self, queries: np.ndarray, beam: int, hints: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``beam`` approximate nearest neighbors and their cosine similarities, best first.

        Similarities are padded with -inf if fewer nodes are found. ``hints`` gives one extra entry point per query.
        """
        queries, nodes = queries.astype(np.float32), np.zeros(
            (len(queries), 1), np.int64
        )
        for layer in range(len(self._links) - 1, 0, -1):
            nodes, _ = self._search_layer(layer, queries, nodes, _DESCENT_BEAM_WIDTH)
        if hints is not None:
            nodes = np.column_stack(
                [np.where(nodes == hints[:, None], _NO_NODE, nodes), hints]
            )
        return self._search_layer(0, queries, nodes, beam)

    def _search_layer(
        self, layer: int, queries: np.ndarray, entry_points: np.ndarray, beam: int
    ) -> tuple:
        """Run beam search on one layer, expanding each query's best unexpanded node until none remain."""
        links = self._links[layer]
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[:, _NO_NODE] = True
        nodes = np.full((len(queries), beam), _NO_NODE)
        cosines = np.full((len(queries), beam), -np.inf, np.float32)
        unexpanded = np.zeros(nodes.shape, bool)
        active = np.arange(len(queries))
        candidates = entry_points
        while len(active):
            is_new = ~visited[active[:, None], candidates]
            visited[active[:, None], candidates] = True
            new_cosines = np.where(
                is_new,
                (self.vectors[candidates] @ queries[active, :, None])[:, :, 0],
                -np.inf,
            )
            cosines[active], nodes[active], unexpanded[active] = _best(
                beam,
                np.hstack([cosines[active], new_cosines]),
                np.hstack([nodes[active], candidates]),
                np.hstack([unexpanded[active], is_new]),
            )
            active = active[unexpanded[active].any(axis=1)]
            best_unexpanded = unexpanded[active].argmax(axis=1)
            unexpanded[active, best_unexpanded] = False
            candidates = links[nodes[active, best_unexpanded]]
        return nodes, cosines

    def _insert(
        self, batch: np.ndarray, twin_cosine: float, degree: int, beam: int
    ) -> None:
        """Insert a batch of vectors, choosing neighbors from search results and earlier vectors in the batch."""
        vectors, layer_results = self.vectors[batch], {}
        nodes = np.zeros((len(batch), 1), np.int64)
        for layer in reversed(range(len(self._links))):
            width = beam if batch[0] < len(self._links[layer]) else _DESCENT_BEAM_WIDTH
            nodes, cosines = layer_results[layer] = self._search_layer(
                layer, vectors, nodes, width
            )

        batch_cosines = np.where(
            np.tri(len(batch), k=-1, dtype=bool), vectors @ vectors.T, -np.inf
        )
        self.leaders[batch] = np.where(cosines[:, 0] >= twin_cosine, nodes[:, 0], batch)
        for i in np.flatnonzero(
            (self.leaders[batch] == batch) & (batch_cosines >= twin_cosine).any(axis=1)
        ):
            near_duplicates = batch[
                (batch_cosines[i] >= twin_cosine) & (self.leaders[batch] == batch)
            ]
            self.leaders[batch[i]] = (
                near_duplicates[0] if len(near_duplicates) else batch[i]
            )

        for layer, (nodes, cosines) in layer_results.items():
            in_layer = (self.leaders[batch] == batch) & (
                batch < len(self._links[layer])
            )
            if in_layer.any():
                batch_candidates = np.tile(batch[in_layer], (in_layer.sum(), 1))
                cosines = np.hstack(
                    [cosines[in_layer], batch_cosines[np.ix_(in_layer, in_layer)]]
                )
                cosines, nodes = _best(
                    beam, cosines, np.hstack([nodes[in_layer], batch_candidates])
                )
                self._connect(
                    layer, batch[in_layer], *self._diverse(cosines, nodes, degree)
                )

    def _diverse(
        self, cosines: np.ndarray, nodes: np.ndarray, degree: int
    ) -> list[np.ndarray]:
        """Select neighbors, preferring candidates closer to the new node than to any already selected candidate."""
        pairwise = self.vectors[nodes] @ self.vectors[nodes].transpose(0, 2, 1)
        selected = np.isfinite(cosines)
        for i in range(1, nodes.shape[1]):
            selected[:, i] &= ~(
                selected[:, :i] & (pairwise[:, i, :i] > cosines[:, i, None])
            ).any(axis=1)
        return _best(degree, selected.astype(np.int8), cosines, nodes)[1:]

    def _connect(
        self,
        layer: int,
        new_nodes: np.ndarray,
        cosines: np.ndarray,
        neighbors: np.ndarray,
    ) -> None:
        """Add bidirectional edges, pruning nodes that exceed the maximum degree to their nearest neighbors."""
        links = self._links[layer]
        link_cosines = self._link_cosines[layer]
        rows, slots = np.nonzero(np.isfinite(cosines))
        new_nodes = new_nodes[rows]
        neighbors = neighbors[rows, slots]
        cosines = cosines[rows, slots]
        affected_nodes = np.unique(neighbors)
        sources = np.concatenate(
            [new_nodes, neighbors, np.repeat(affected_nodes, links.shape[1])]
        )
        targets = np.concatenate([neighbors, new_nodes, links[affected_nodes].ravel()])
        cosines = np.concatenate(
            [cosines, cosines, link_cosines[affected_nodes].ravel()]
        )
        order = np.lexsort([-cosines, sources])
        slots = np.arange(len(order)) - np.searchsorted(sources[order], sources[order])
        order = order[slots < links.shape[1]]
        slots = slots[slots < links.shape[1]]
        links[sources[order], slots], link_cosines[sources[order], slots] = (
            targets[order],
            cosines[order],
        )


def _best(k: int, scores: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    """Return the top ``k`` values in each row of ``scores``, and the corresponding entries of ``arrays``."""
    order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return [np.take_along_axis(values, order, axis=1) for values in (scores, *arrays)]
