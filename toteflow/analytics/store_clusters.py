"""Cluster stores by their mix of packing categories."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    collect_list,
    count,
    expr,
    from_json,
    lit,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from toteflow.operators.skew import OrderedGroups, join_lookup, position
from toteflow.session import run_in_parallel, materialize


def cluster_stores(
    picks: DataFrame, num_clusters: int = 5, restarts: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster stores with k-means on their *profile*, the share of their units in each category.

    The model with the lowest training cost across restarts is used. ``distance`` is the Euclidean
    distance from a store's profile to its cluster centroid.
    """
    category_units = (
        picks.where("category IS NOT NULL")
        .groupBy("store_id", "category")
        .agg(F.sum("pick_qty").alias("part"))
    )
    store_totals = category_units.groupBy("store_id").agg(F.sum("part").alias("units"))
    shares = materialize(
        join_lookup(category_units, store_totals, ["store_id"])
        .withColumn("share", expr("part / units"))
        .drop("part")
    )
    assignments = _assign_clusters(shares, num_clusters, range(seed, seed + restarts))

    # The squared distance has two terms: the store's own categories, and those present only in the centroid.
    profiles = join_lookup(shares, assignments, ["store_id"])
    cluster_sizes = assignments.groupBy("cluster_no").count()
    share_sums = profiles.groupBy("cluster_no", "category").agg(
        F.sum("share").alias("total")
    )
    centroids = join_lookup(share_sums, cluster_sizes, ["cluster_no"]).selectExpr(
        "cluster_no", "category", "total / count AS mean"
    )
    centroid_stats = centroids.groupBy("cluster_no").agg(
        count("*").alias("all_axes"), expr("sum(mean * mean) AS all_squares")
    )
    store_stats = (
        join_lookup(profiles, centroids, ["cluster_no", "category"])
        .groupBy("store_id", "units", "cluster_no")
        .agg(
            count("*").alias("axes"),
            expr("sum(mean * mean) AS squares"),
            expr("sum(pow(share - mean, 2)) AS gaps"),
        )
    )
    distance_expr = "sqrt(gaps + if(axes = all_axes, 0, greatest(all_squares - squares, 0))) AS distance"
    return join_lookup(store_stats, centroid_stats, ["cluster_no"]).selectExpr(
        "store_id", "units", "cluster_no", distance_expr
    )


def _assign_clusters(shares: DataFrame, num_clusters: int, seeds: range) -> DataFrame:
    """Assign a ``cluster_no`` to each store, using sparse feature vectors with one dimension per category."""
    categories = OrderedGroups(shares.select("category").distinct(), [], ["category"])
    category_index = materialize(
        categories.annotate(place=position()).selectExpr(
            "category", "int(place - 1) AS axis"
        )
    )
    profile = sort_array(collect_list(struct("axis", "share"))).alias("profile")
    points = (
        join_lookup(shares, category_index, ["category"])
        .groupBy("store_id")
        .agg(profile)
    )
    points = materialize(points.sortWithinPartitions("store_id"))

    profile_hash = xxhash64("profile")
    distinct_hashes = sorted(
        value
        for (value,) in points.select(profile_hash).distinct().take(num_clusters + 1)
    )
    if len(distinct_hashes) <= num_clusters:
        cluster_no = array_position(
            lit(distinct_hashes).cast("array<long>"), profile_hash
        ).cast("int")
        return points.select("store_id", cluster_no.alias("cluster_no"))

    # Spark has no built-in function to construct a sparse vector, but it can parse one from JSON.
    vector_struct = f"named_struct('type', 0, 'size', {category_index.count()}, 'indices', profile.axis, 'values', profile.share)"
    vector = from_json(
        expr(f"to_json(struct({vector_struct} AS vector))"),
        StructType().add("vector", VectorUDT()),
    )
    points = materialize(points.select("store_id", vector["vector"].alias("features")))

    fit_tasks = [
        lambda seed=seed: KMeans(k=num_clusters, seed=seed).fit(points)
        for seed in seeds
    ]
    best_model = min(
        run_in_parallel(shares.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return materialize(
        best_model.transform(points).selectExpr(
            "store_id", "prediction + 1 AS cluster_no"
        )
    )
