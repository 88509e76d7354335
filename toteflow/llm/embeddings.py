"""Near-duplicate detection for embeddings using sharded HNSW indexes.

The distinct vectors of each label are hash-partitioned into shards of bounded size, and each shard is
indexed. Every pair of shards within a label is covered: a vector queries its own shard and all earlier
shards, and is itself a candidate for queries from later shards. Before searching, each task measures
recall against brute force and widens the beam until it meets the target. Candidates are verified in
double precision. Tasks return link counts and a spanning forest instead of the matching pairs.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    expr,
    first,
    lit,
    pmod,
    when,
    xxhash64,
)

from toteflow.llm.frames import staging
from toteflow.llm.graph import find_component_roots, label_components
from toteflow.llm.hnsw import HnswIndex
from toteflow.operators.skew import join_lookup
from toteflow.session import materialize, get_shuffle_partitions

_QUERY_BATCH_SIZE = 256
# Upper bound on the float32 rounding error of a cosine similarity.
_ROUNDING_TOLERANCE = 1e-3


@dataclass(frozen=True)
class GraphSearchConfig:
    """Similarity threshold and HNSW build and search parameters."""

    threshold: float = 0.98
    recall: float = 0.995
    """Minimum mean recall required on the calibration queries."""
    audit_queries: int = 256
    """Real queries sampled per task for calibration. As many synthetic probes are added just within the threshold."""
    degree: int = 16
    first_beam: int = 32
    shard_vectors: int = 8_192
    shards_per_task: int = 4
    """Number of query shards that each task searches against its index."""


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: GraphSearchConfig = GraphSearchConfig()
) -> DataFrame:
    """Cluster near duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per input row.

    Rows with the same ``label`` are linked if the search finds that their ``embedding`` values have a
    cosine similarity at or above the threshold. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id in the connected component, and ``kept`` marks the row with
    that id. Identical vectors are always linked.

    A row is never linked if its id or label is null, or if its vector is null, empty, all zeros or
    has a null or non-finite element. A null id yields a null ``component_id``. Vectors of different
    dimensions are never linked. Duplicate rows link to each other, and rows with the same id belong to
    the same component. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    df = embeddings.select(
        col("vec_id").cast("long").alias("id"),
        "label",
        col("embedding").alias("vector"),
    )
    is_valid = expr(
        "id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0)"
        " AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    digest = concat_ws(
        ":", *[xxhash64(lit(seed), "label", "vector") for seed in range(2)]
    )
    df = df.withColumn("digest", when(is_valid, digest))

    with staging(embeddings.sparkSession) as keep_result:
        grouped = df.dropna(subset="digest").groupBy(
            "digest", "label", F.size("vector").alias("length")
        )
        deduped = grouped.agg(
            F.min("id").alias("id"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
        distinct_vectors = materialize(deduped)
        matches = materialize(_search_shards(distinct_vectors, config))

        link_counts = matches.groupBy("digest").agg(F.sum("links").alias("links"))
        totals = join_lookup(distinct_vectors, link_counts, ["digest"])
        totals = totals.selectExpr(
            "digest", "id AS original", "zeroifnull(links) + copies - 1 AS n_links"
        )
        counts_by_row = materialize(
            join_lookup(df.select("id", "digest"), totals, ["digest"]).drop("digest")
        )
        roots = find_component_roots(
            matches.select("id", "root").union(counts_by_row.select("id", "original"))
        )
        return keep_result(
            join_lookup(counts_by_row, roots.toDF("id", "root"), ["id"]).selectExpr(
                "id AS vec_id",
                "zeroifnull(n_links) AS n_links",
                "coalesce(root, id) AS component_id",
                "root IS NULL AS kept",
            )
        )


def _search_shards(vectors: DataFrame, config: GraphSearchConfig) -> DataFrame:
    """Return one row per task and matched vector, with its ``links`` count and local component ``root``."""
    group_keys = ["label", "length"]
    shards_per_task = config.shards_per_task
    shard_counts = vectors.groupBy(group_keys).agg(
        ceil(count("*") / config.shard_vectors).alias("shards")
    )
    tasks_expr = f"""inline(concat(
        transform(sequence(0, (shards - 1 - home) div {shards_per_task}), turn -> struct(home AS shard, turn AS turn)),
        transform(
            filter(sequence(0, home), shard -> shard < home),
            shard -> struct(shard AS shard, (home - shard) div {shards_per_task} AS turn)
        )
    ))"""
    sharded = join_lookup(vectors, shard_counts, group_keys).withColumn(
        "home", pmod(xxhash64("digest"), "shards")
    )
    task_keys = [*group_keys, "shard", "turn"]

    def search_shard(table: pa.Table) -> pa.Table:
        return _search_shard(
            table.sort_by([("home", "ascending"), ("digest", "ascending")]), config
        )

    tasks = sharded.selectExpr("*", tasks_expr).repartition(
        get_shuffle_partitions(vectors.sparkSession), *task_keys
    )
    return tasks.groupBy(task_keys).applyInArrow(
        search_shard, "digest string, id long, links long, root long"
    )


def _search_shard(table: pa.Table, config: GraphSearchConfig) -> pa.Table:
    """Run one search task. The indexed shard's rows must come first; they are also queries when ``turn`` is 0."""
    vectors = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    size = int(np.sum(table["home"].to_numpy() == table["shard"].to_numpy()))
    query_indices = np.arange(size if table["turn"][0].as_py() else 0, len(table))
    index = _ShardIndex(vectors[:size], config)
    beam = index.audited_beam(
        vectors[query_indices[:: len(query_indices) // config.audit_queries + 1]]
    )

    copies = table["copies"].to_numpy()
    link_counts = np.zeros(len(table), np.int64)
    roots = np.arange(len(table))
    for start in range(0, len(query_indices), _QUERY_BATCH_SIZE):
        batch = query_indices[start : start + _QUERY_BATCH_SIZE]
        entry_points = index.graph.leaders[np.where(batch < size, batch, 0)]
        src, dst = np.nonzero(
            index.links(vectors[batch], beam, entry_points)
            & (np.arange(size) < batch[:, None])
        )
        np.add.at(link_counts, batch[src], copies[dst])
        np.add.at(link_counts, dst, copies[batch[src]])
        roots = label_components(len(table), roots[batch[src]], roots[dst])[roots]
    result = {
        "digest": table["digest"],
        "id": table["id"],
        "links": link_counts,
        "root": table["id"].take(roots),
    }
    return pa.table(result).filter(link_counts > 0)


class _ShardIndex:
    """HNSW index over one shard. Matches are returned as a boolean matrix of shape (queries, vectors)."""

    def __init__(self, vectors: np.ndarray, config: GraphSearchConfig):
        self.units = _l2_normalize(vectors)
        self.method = config
        self.graph = HnswIndex(
            self.units, config.threshold, config.degree, config.first_beam
        )
        # Triangle inequality: a query matching a vector is within twice the threshold angle of that vector's leader.
        self.reach = (
            math.cos(min(2 * math.acos(config.threshold), math.pi))
            - _ROUNDING_TOLERANCE
        )

    def links(
        self, queries: np.ndarray, beam: int, entry_points: np.ndarray | None = None
    ) -> np.ndarray:
        """Return verified matches, using brute force if the beam covers the shard or is full of candidates."""
        queries = _l2_normalize(queries)
        size = len(self.units)
        is_candidate = np.full((len(queries), size), beam >= size)
        if beam < size:
            nodes, cosines = self.graph.search(queries, beam, entry_points)
            rows, cols = np.nonzero(cosines >= self.reach)
            is_candidate[rows, nodes[rows, cols]] = True
            is_candidate[cosines[:, -1] >= self.reach] = True
        is_match = is_candidate.take(self.graph.leaders, axis=1)
        candidates = np.flatnonzero(is_match.any(axis=0))
        is_match[:, candidates] &= (
            queries @ self.units[candidates].T >= self.method.threshold
        )
        return is_match

    def audited_beam(self, sample: np.ndarray) -> int:
        """Double the beam width until both the synthetic probes and the sampled queries meet the recall target."""
        beam = self.method.first_beam
        for queries in (self._probes(), _l2_normalize(sample)):
            expected = (queries @ self.units.T >= self.method.threshold).sum(axis=1)
            queries = queries[expected > 0]
            expected = expected[expected > 0]
            while len(queries) and beam < len(self.units):
                if (
                    np.mean(self.links(queries, beam).sum(axis=1) / expected)
                    >= self.method.recall
                ):
                    break
                beam *= 2
        return beam

    def _probes(self) -> np.ndarray:
        """Generate worst-case queries just within the threshold, since a sample may contain no real matches."""
        rng = np.random.default_rng(0)
        base_vectors = self.units[
            rng.integers(len(self.units), size=self.method.audit_queries)
        ]
        noise = _l2_normalize(rng.normal(size=base_vectors.shape))
        return _l2_normalize(
            base_vectors + 0.99 * math.sqrt(1 - self.method.threshold**2) * noise
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows in float64. Pre-scaling by a power of two is exact and avoids overflow and underflow."""
    vectors = vectors.astype(np.float64)
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
