"""Tests that connected components are the same whether edges are processed in one chunk or many."""

import random

import pytest

from toteflow.llm.graph import find_component_roots


@pytest.mark.parametrize("chunk_edges", [40, 1_000])
def test_finds_component_roots_for_chains_stars_and_self_loops(
    spark, configure, chunk_edges
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "25"})
    chain = random.Random(2).sample(range(100, 300), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(500, 560)],
        (1, 1),
        (2, -3),
        (-3, 2),
        (4, None),
    ]
    roots = find_component_roots(
        spark.createDataFrame(edges, "a long, b long"), chunk_edges
    ).collect()
    expected = (
        {2: -3, 999: 500}
        | dict.fromkeys(range(101, 300), 100)
        | dict.fromkeys(range(501, 560), 500)
    )
    assert sorted(roots) == sorted(expected.items())
