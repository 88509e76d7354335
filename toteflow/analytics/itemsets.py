"""Frequent itemset mining over store deliveries."""

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, try_divide

from toteflow.operators.skew import join_lookup
from toteflow.session import materialize, get_shuffle_partitions

_DELIVERY_KEYS = ["work_date", "store_id"]
_ITEMS_PER_TASK = 2_000_000


def find_frequent_itemsets(
    picks: DataFrame, max_size: int = 4, min_deliveries: int = 5, min_percent: int = 1
) -> DataFrame:
    """Return itemsets of two to ``max_size`` products that meet minimum support in deliveries (one store, one day)."""
    delivery_items = materialize(
        picks.select(*_DELIVERY_KEYS, "product_code").distinct()
    )
    delivery_count = delivery_items.select(_DELIVERY_KEYS).distinct().count()
    min_count = max(min_deliveries, -(-delivery_count * min_percent // 100))

    # Only frequent products can appear in a frequent itemset. Their number is at most 100 / min_percent
    # times the average number of products per delivery, which bounds the basket size.
    frequent_products = (
        delivery_items.groupBy("product_code").count().where(col("count") >= min_count)
    )
    baskets = materialize(
        join_lookup(delivery_items, frequent_products, ["product_code"], "left_semi")
        .repartition(get_shuffle_partitions(picks.sparkSession), *_DELIVERY_KEYS)
        .groupBy(_DELIVERY_KEYS)
        .agg(collect_list("product_code").alias("products"))
        .where("size(products) > 1")
        .selectExpr("array(products) AS sequence")
    )
    basket_count = baskets.count()
    if basket_count < min_count:
        patterns = baskets.limit(0).withColumn("freq", lit(0).cast("long"))
    else:
        # Each basket is a single-itemset sequence. Unlike FP-growth, PrefixSpan caps the pattern length and
        # distributes the prefix growth of very common products. It rounds support up to an integer count.
        min_support = (min_count - 0.5) / basket_count
        prefix_span = PrefixSpan(
            minSupport=min_support,
            maxPatternLength=max_size,
            maxLocalProjDBSize=_ITEMS_PER_TASK,
        )
        patterns = prefix_span.findFrequentSequentialPatterns(baskets)
    itemsets = patterns.selectExpr(
        "sort_array(sequence[0]) AS product_codes",
        "size(sequence[0]) AS set_size",
        "freq AS deliveries",
    )
    return itemsets.where("set_size > 1").withColumn(
        "support", try_divide("deliveries", lit(delivery_count))
    )
