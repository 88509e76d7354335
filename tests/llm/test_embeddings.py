"""Tests for embedding near-deduplication, using brute-force pairwise comparison as the reference."""

import numpy as np

from tests.llm.corpora import to_sorted_tuples, add_colliding_columns
from toteflow.llm import embeddings, queries
from toteflow.llm.embeddings import GraphSearchConfig, find_near_duplicate_vectors
from toteflow.llm.hnsw import HnswIndex
from toteflow.llm.tables import read_table

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors(count, seed):
    """Return a shuffled mix of singletons, near-threshold pairs, a dense cluster, a sparse cluster and a long chain."""
    rng = np.random.default_rng(seed)
    base_vectors = rng.normal(size=(count, 32))
    cluster_specs = [
        (base_vectors[:100], 0.2),
        (base_vectors[[100] * 300], 0.05),
        (base_vectors[[101] * 150], 0.16),
    ]
    noisy_copies = [
        centers + noise * rng.normal(size=centers.shape)
        for centers, noise in cluster_specs
    ]
    chain = base_vectors[102] + np.cumsum(0.15 * rng.normal(size=(60, 32)), axis=0)
    return rng.permutation(
        np.vstack([base_vectors, *noisy_copies, chain, base_vectors[:20]])
    )


def test_sharded_search_matches_brute_force(spark):
    vectors = make_clustered_vectors(900, seed=1)
    labels = np.arange(len(vectors)) % 5 == 0
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    roots = np.arange(len(vectors))
    while not np.array_equal(
        next_roots := np.where(adjacency, roots, len(vectors)).min(axis=1), roots
    ):
        roots = next_roots
    df = spark.createDataFrame(
        [(n, v.tolist(), int(labels[n])) for n, v in enumerate(vectors)], SCHEMA
    )
    actual = find_near_duplicate_vectors(
        df, GraphSearchConfig(shard_vectors=300, shards_per_task=2)
    ).collect()
    assert sorted(actual) == [
        (n, adjacency[n].sum() - 1, roots[n], roots[n] == n)
        for n in range(len(vectors))
    ]


def test_audit_increases_beam_width_when_recall_is_low():
    vectors = make_clustered_vectors(3000, seed=2)
    shard = embeddings._ShardIndex(vectors, GraphSearchConfig(degree=6, first_beam=4))
    query_vectors = l2_normalize(
        vectors[:1000] + 0.15 * np.random.default_rng(3).normal(size=(1000, 32))
    )
    ground_truth = query_vectors @ l2_normalize(vectors).T >= 0.98
    query_vectors, ground_truth = (
        query_vectors[ground_truth.any(axis=1)],
        ground_truth[ground_truth.any(axis=1)],
    )

    def recall(beam_width):
        matches = shard.links(query_vectors, beam_width)
        assert not (matches & ~ground_truth).any()
        return np.mean(matches.sum(axis=1) / ground_truth.sum(axis=1))

    beam_width = shard.audited_beam(vectors[:50])
    assert recall(4) < 0.9 and recall(beam_width) > 0.98 and beam_width < len(vectors)


def test_hnsw_index_finds_nearest_neighbours():
    vectors, query_vectors = np.split(
        l2_normalize(np.random.default_rng(4).normal(size=(3200, 16))), [3000]
    )
    nodes, _ = HnswIndex(vectors, twin_cosine=0.999, degree=12, beam=32).search(
        query_vectors, beam=48
    )
    exact_neighbours = np.argsort(-query_vectors @ vectors.T, axis=1)[:, :10]
    assert (
        np.mean(
            [
                np.isin(expected, actual[:10])
                for expected, actual in zip(exact_neighbours, nodes)
            ]
        )
        > 0.95
    )


def test_handles_edge_case_vectors_labels_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)] + [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
    ]
    rows += [(22, [1.0, 2.0], 2), (23, [1.0, 2.0, 0.0], 1), (24, [-1.0, -2.0], 1)]
    rows += [(25, [3.0], 1), (None, [1.0, 2.0], 1)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (32, [1e-300, 2e-300], 1),
    ]
    expected += [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
        (32, 3, 30, False),
    ]
    actual_df = find_near_duplicate_vectors(
        add_colliding_columns(spark.createDataFrame(rows, SCHEMA), "digest", "n_links")
    )
    assert to_sorted_tuples(actual_df.collect()) == to_sorted_tuples(expected)


def test_query_link_counts_match_brute_force(spark, small_dir):
    ids, vectors, labels = map(
        np.array, zip(*read_table(spark, small_dir, "embeddings").collect())
    )
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    actual = (
        queries.embedding_near_dedup(spark, small_dir)
        .select("vec_id", "n_links")
        .collect()
    )
    assert sorted(actual) == sorted(zip(ids, adjacency.sum(axis=1) - 1))


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    )
