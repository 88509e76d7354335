"""Approximate aggregations using fixed-size sketches, which merge across tasks regardless of group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from toteflow.functions.dates import week_start

_QUANTILES = {"p50_kg": 0.5, "p90_kg": 0.9, "p99_kg": 0.99}
_PRECISION_BITS = 13


def compute_tote_weight_quantiles(totes: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Compute gross weight quantiles per channel and tote class, with a rank error of at most ``1 / accuracy``."""
    weight_stats = (
        totes.where("gross_kg IS NOT NULL")
        .groupBy("channel", "tote_class")
        .agg(
            count("*").alias("totes"),
            percentile_approx("gross_kg", list(_QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
            F.max("gross_kg").alias("max_kg"),
        )
    )
    quantile_exprs = [
        f"quantiles[{index}] AS {name}" for index, name in enumerate(_QUANTILES)
    ]
    return weight_stats.selectExpr(
        "channel", "tote_class", "totes", *quantile_exprs, "max_kg"
    )


def build_weekly_reach_sketches(
    picks: DataFrame, precision_bits: int = _PRECISION_BITS
) -> DataFrame:
    """Return the pick count and theta sketches of distinct stores and totes per product and week.

    A sketch keeps the ``2 ** precision_bits`` smallest hashes. It is exact up to that cardinality, with
    about 1% error above it, and unlike Spark's HyperLogLog estimate it doesn't depend on row order.
    """
    # Hash the inputs because sketches ignore empty strings, and an empty store id still counts as a store.
    return picks.groupBy(
        "product_code", week_start("work_date").alias("week_start")
    ).agg(
        count("*").alias("picks"),
        theta_sketch_agg(xxhash64("store_id"), precision_bits).alias("stores"),
        theta_sketch_agg(xxhash64("work_date", "tote_id"), precision_bits).alias(
            "totes"
        ),
    )


def estimate_reach(
    sketches: DataFrame, precision_bits: int = _PRECISION_BITS
) -> DataFrame:
    """Estimate weekly distinct counts, plus a rollup per product (null week) from the union of its sketches."""
    union_aggs = [
        theta_union_agg(name, precision_bits).alias(name)
        for name in ("stores", "totes")
    ]
    product_rollup = sketches.groupBy("product_code").agg(
        F.sum("picks").alias("picks"), *union_aggs
    )
    all_sketches = sketches.unionByName(product_rollup, allowMissingColumns=True)
    return all_sketches.withColumns(
        {name: theta_sketch_estimate(name) for name in ("stores", "totes")}
    )
