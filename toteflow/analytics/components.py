"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from toteflow.operators.skew import join_lookup
from toteflow.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes are omitted. Uses the alternating large-star and small-star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the edge count never
    grows, and even a long chain converges in a logarithmic number of iterations.
    """
    non_loop_edges = edges.toDF("one", "other").where("one != other")
    directed_edges = non_loop_edges.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    ).distinct()
    while True:
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
        if _is_star_forest(directed_edges):
            return directed_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).toDF("root", "lowest")
    return (
        join_lookup(edges, min_neighbours, ["root"])
        .selectExpr("node", "coalesce(lowest, root) AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = join_lookup(edges, _min_neighbours(edges), ["node"])
    return edges_with_min.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (end, is_leaf)")
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("degree"), F.max("is_leaf").alias("is_leaf")
    )
    return degrees.where("is_leaf AND degree > 1").isEmpty()
