"""Estimate the probability that an ordered product is received short."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit, zeroifnull

from toteflow.operators.skew import join_lookup
from toteflow.operators.stock_feed import RECEIPT_KEY
from toteflow.session import materialize

# Smoothing pseudo-counts: the number of receipts at which a supplier's or product's rate weighs as much as its prior.
_PRIOR_WEIGHTS = {"supplier_code": 20, "product_code": 100}


def predict_short_receipts(receipts: DataFrame, start_date: date) -> DataFrame:
    """Score receipts on or after ``start_date`` using the shortage rates of earlier receipts.

    Uses hierarchical smoothing: the overall rate is the prior for the supplier rate, which is the prior
    for the supplier-product rate, and each level is weighted by its receipt count. Unseen suppliers
    and products fall back to the prior. ``is_short`` is the actual outcome, for evaluation.
    """
    labelled_receipts = receipts.where("order_qty > 0").withColumn(
        "is_short", expr("received_qty < order_qty")
    )
    examples = materialize(
        labelled_receipts.select(*RECEIPT_KEY, "supplier_code", "order_qty", "is_short")
    )
    is_train = col("delivery_date") < lit(start_date)
    train_df = examples.where(is_train)
    overall_rate = train_df.selectExpr(
        "(count_if(is_short) + 0.5D) / (count(*) + 1)"
    ).first()[0]

    scored_df = examples.where(~is_train).withColumn(
        "short_probability", lit(overall_rate)
    )
    group_keys = []
    for key, prior_weight in _PRIOR_WEIGHTS.items():
        group_keys = [*group_keys, key]
        group_stats = train_df.groupBy(group_keys).agg(
            count_if("is_short").alias("shorts"), count("*").alias("seen")
        )
        smoothed_shorts = zeroifnull("shorts") + col("short_probability") * prior_weight
        smoothed_total = zeroifnull("seen") + prior_weight
        joined_df = join_lookup(scored_df, group_stats, group_keys, nulls_match=True)
        scored_df = joined_df.withColumn(
            "short_probability", smoothed_shorts / smoothed_total
        ).drop("shorts", "seen")
    return scored_df
