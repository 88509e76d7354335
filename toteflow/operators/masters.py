"""Deduplication and maintenance of the product, location, shelf and route master tables.

The master tables contain duplicate keys. Joining them directly would fan out order lines, so each is
first reduced to one row per join key by a deterministic rule.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    max_by,
    pmod,
    row_number,
    rtrim,
    struct,
    xxhash64,
    zeroifnull,
)

from toteflow.functions.text import trim_codes, upper_case
from toteflow.operators.orders import drop_header_rows
from toteflow.operators.skew import join_lookup
from toteflow.schemas import PRODUCTS, WEIGHT

# Defaults for products without a pick location: the first area, sorted after all of its zones.
DEFAULT_PICK_LOC = "1"
DEFAULT_PICK_ZONE = 999

_ID_BUCKETS = 1024


def build_product_master(products: DataFrame) -> DataFrame:
    """Deduplicate products by code, keeping the first master row, and add the unit weight in kilograms."""
    cleaned = trim_codes(
        products.where("product_code IS NOT NULL"), "product_code", "category"
    )
    row_num = row_number().over(
        Window.partitionBy("product_code").orderBy("product_row")
    )
    deduplicated = cleaned.withColumn("place", row_num).where("place = 1").drop("place")
    return deduplicated.withColumn(
        "unit_weight_kg", expr("round(weight_g) * 0.001").cast(WEIGHT)
    )


def attach_pick_locations(master: DataFrame, pick_locations: DataFrame) -> DataFrame:
    """Add each product's minimum (``pick_loc``, ``pick_zone``) pair, falling back to the defaults."""
    defaults = {"pick_loc": DEFAULT_PICK_LOC, "pick_zone": DEFAULT_PICK_ZONE}
    locations = trim_codes(pick_locations, "product_code", "pick_loc").fillna(defaults)
    min_locations = locations.groupBy("product_code").agg(
        F.min(struct(*defaults)).alias("place")
    )
    return master.join(
        min_locations.select("product_code", "place.*"), "product_code", "left"
    ).fillna(defaults)


def get_store_channels(routes: DataFrame) -> DataFrame:
    """Return one delivery channel per store: the minimum upper-cased value across its route rows."""
    channel = F.min(upper_case(rtrim("channel")))
    return routes.groupBy(rtrim("store_id").alias("store_id")).agg(
        channel.alias("channel")
    )


def build_new_products(products: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Build rows for ordered products missing from the master, one per distinct code, name and weight.

    The new products have no category, so they cannot be packed until one is assigned.
    """
    ordered_products = order_lines.where("product_code IS NOT NULL").selectExpr(
        "product_code",
        "rtrim(product_name) AS product_name",
        "unit_weight_g AS weight_g",
    )
    existing_codes = products.select(
        rtrim("product_code").alias("product_code")
    ).distinct()
    # Deduplicate first: duplicates compress so well that a shuffle join would give one task millions of rows to sort.
    new_products = join_lookup(
        ordered_products.distinct(), existing_codes, ["product_code"], "left_anti"
    )
    # Each hash bucket assigns ids with a stride of 1024, making them unique and deterministic without a global sequence.
    bucket = pmod(xxhash64(*ordered_products.columns), lit(_ID_BUCKETS))
    index_in_bucket = (
        row_number()
        .over(Window.partitionBy(bucket).orderBy(*ordered_products.columns))
        .cast("long")
        - 1
    )
    max_product_row = products.agg(zeroifnull(F.max("product_row"))).scalar()
    with_offset = new_products.withColumn(
        "offset", index_in_bucket * _ID_BUCKETS + bucket + 1
    )
    return with_offset.withColumns(
        {"product_row": max_product_row + col("offset"), "po": lit(0)}
    ).to(PRODUCTS)


def assign_zone_skus(shelves: DataFrame, staging: DataFrame) -> DataFrame:
    """Update each shelf's SKU from the latest staging row for its location, even if that row is rejected.

    ``old_sku`` is the previous SKU. ``line_id`` identifies the source row and is null if none matched.
    """
    latest_skus = (
        drop_header_rows(staging)
        .groupBy(rtrim("col8").alias("location"))
        .agg(
            max_by(rtrim("col9"), "line_id").alias("staged_sku"),
            F.max("line_id").alias("line_id"),
        )
    )
    joined = join_lookup(
        shelves.withColumn("location", rtrim("shelf_location")),
        latest_skus,
        ["location"],
    )
    return joined.selectExpr(
        "shelf_location",
        "sku AS old_sku",
        "if(line_id IS NULL, sku, staged_sku) AS sku",
        "line_id",
    )
