"""In-memory and distributed connected components for duplicate graphs."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from toteflow.analytics.components import connected_components
from toteflow.session import materialize


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each zero-based node with the smallest node in its component, given edges ``src[i]``-``dst[i]``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def find_component_roots(edges: DataFrame, edges_per_chunk: int = 500_000) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest id in its connected component.

    Root nodes are omitted. Each chunk of about ``edges_per_chunk`` edges is first contracted to star graphs
    within a task. If there are multiple chunks, the distributed algorithm merges the results.
    """
    pairs = materialize(edges.toDF("node", "root").where("node != root"))
    num_chunks = math.ceil(pairs.count() / edges_per_chunk)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_per_chunk:
                yield _contract_to_stars(pa.Table.from_batches(chunk))
                chunk = []
        if chunk:
            yield _contract_to_stars(pa.Table.from_batches(chunk))

    if not num_chunks:
        return pairs
    star_edges = materialize(
        pairs.coalesce(num_chunks).mapInArrow(
            contract_partition, "node long, root long"
        )
    )
    return star_edges if num_chunks == 1 else connected_components(star_edges)


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    ids, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    roots = ids[label_components(len(ids), *np.split(endpoints, 2))]
    return pa.record_batch({"node": ids[ids != roots], "root": roots[ids != roots]})
