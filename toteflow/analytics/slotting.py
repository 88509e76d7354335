"""Warehouse slotting: assign products to shelves.

Dead-end aisles branch off a single corridor, with the packing station at (0, 0). A tote's walk distance
covers the route from the station along the corridor, into each aisle up to its deepest pick, and back.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    countDistinct,
    expr,
    floor,
    isnotnull,
    log2,
    negative,
    row_number,
    rtrim,
    when,
)

from toteflow.operators.masters import attach_pick_locations, build_product_master
from toteflow.operators.skew import (
    OrderedGroups,
    join_lookup,
    position,
    running_sum,
    group_aggregate,
)
from toteflow.session import materialize

_TOTE_KEYS = ["work_date", "tote_id"]
_SHELF_COLUMNS = ["slot", "shelf_id", "x_cm", "y_cm"]
_FIRST_RING_SHELVES = 50


def assign_velocity_classes(
    picks: DataFrame,
    pick_locations: DataFrame,
    a_percent: int = 80,
    b_percent: int = 95,
) -> DataFrame:
    """Assign ABC classes by pick count. A covers the top ``a_percent`` of picks, and B up to ``b_percent``."""
    product_stats = picks.groupBy("product_code").agg(
        count("*").alias("picks"), F.sum("pick_qty").alias("units")
    )
    ranked = OrderedGroups(
        materialize(product_stats), [], [negative("picks"), "product_code"]
    ).annotate(
        pick_rank=position(),
        reached=running_sum("picks"),
        total=group_aggregate(F.sum, "picks"),
    )
    prior_picks_x100 = expr("100 * (reached - picks)")
    total = col("total")
    velocity_class = (
        when(prior_picks_x100 < total * a_percent, "A")
        .when(prior_picks_x100 < total * b_percent, "B")
        .otherwise("C")
    )
    located_products = pick_locations.selectExpr(
        "rtrim(product_code) AS product_code", "true AS located"
    ).distinct()
    return join_lookup(ranked, located_products, ["product_code"]).select(
        *product_stats.columns,
        "pick_rank",
        expr("reached / total AS cumulative_share"),
        velocity_class.alias("velocity_class"),
        isnotnull("located").alias("has_location"),
    )


def optimize_slotting(
    picks: DataFrame,
    shelves: DataFrame,
    positions: DataFrame,
    products: DataFrame,
    pick_locations: DataFrame,
) -> DataFrame:
    """Assign a ``shelf_id`` to each product in the picks or master data to reduce the walk distance per tote.

    Products with the highest ``past_totes`` get the nearest shelves. A tote holds one category in zone
    order, so within each ring of roughly equidistant shelves, products are then grouped by category and
    zone into few aisles. Finally, each aisle is sorted with its highest-demand products at the entrance.
    If there are too few shelves with coordinates, the slowest-moving products get a null ``shelf_id``.
    ``old_location`` is the first shelf that lists the product.
    """
    demand = picks.groupBy("product_code").agg(
        countDistinct(*_TOTE_KEYS).alias("past_totes")
    )
    located_products = (
        pick_locations.selectExpr("rtrim(product_code) AS product_code")
        .dropna()
        .distinct()
    )
    all_products = (
        build_product_master(products)
        .select("product_code", "category")
        .join(located_products, "product_code", "full")
    )
    all_products = all_products.join(demand, "product_code", "full").fillna(
        {"past_totes": 0}
    )
    demand_order = [negative("past_totes"), "product_code"]
    ranked = OrderedGroups(
        materialize(attach_pick_locations(all_products, pick_locations)),
        [],
        demand_order,
    )
    valid_positions = positions.dropna(subset=["x_cm", "y_cm"])
    slots = OrderedGroups(
        valid_positions, [], [expr("abs(bigint(x_cm)) + y_cm"), "shelf_id"]
    ).annotate(slot=position())
    plan = materialize(
        ranked.annotate(slot=position()).join(
            slots.select(_SHELF_COLUMNS), "slot", "left"
        )
    )

    ring = floor(log2(1 + (col("slot") - 1) / _FIRST_RING_SHELVES))
    zone_order = ["category", "pick_loc", "pick_zone", "product_code"]
    assignments = _reassign_shelves(
        plan.where("x_cm IS NOT NULL"), ring, zone_order, ["x_cm", "slot"]
    )
    assignments = _reassign_shelves(
        assignments, col("x_cm"), demand_order, ["slot"]
    ).unionByName(plan.where("x_cm IS NULL"))

    old_locations = (
        shelves.groupBy(rtrim("sku"))
        .agg(F.min(rtrim("shelf_location")))
        .toDF("product_code", "old_location")
    )
    return join_lookup(assignments, old_locations, ["product_code"]).select(
        "product_code", "past_totes", "old_location", "shelf_id"
    )


def compute_walk_distances(located_picks: DataFrame) -> DataFrame:
    """Compute ``walk_cm`` per tote from picks with shelf coordinates ``x_cm`` and ``y_cm``. Nulls add no distance."""
    aisle_depths = located_picks.groupBy(*_TOTE_KEYS, "x_cm").agg(
        F.max("y_cm").alias("depth")
    )
    one_way_cm = expr(
        "zeroifnull(sum(depth)) + greatest(max(x_cm), 0) - least(min(x_cm), 0)"
    )
    return aisle_depths.groupBy(_TOTE_KEYS).agg((2 * one_way_cm).alias("walk_cm"))


def compute_mean_walk_distance(
    picks: DataFrame, assignment: DataFrame, positions: DataFrame
) -> float | None:
    """Return the mean walk distance per tote under the given shelf assignment, or None if there are no totes."""
    product_positions = assignment.join(positions, "shelf_id").select(
        "product_code", "x_cm", "y_cm"
    )
    return (
        compute_walk_distances(join_lookup(picks, product_positions, ["product_code"]))
        .agg(avg("walk_cm"))
        .first()[0]
    )


def _reassign_shelves(
    plan: DataFrame, area: Column, product_order: list, shelf_order: list
) -> DataFrame:
    """Match products to shelves by rank within each area. The floor plan bounds the window partition size."""

    def with_row_number(order: list) -> DataFrame:
        return plan.withColumns(
            {
                "area": area,
                "place": row_number().over(Window.partitionBy(area).orderBy(*order)),
            }
        )

    join_keys = ["area", "place"]
    return (
        with_row_number(product_order)
        .drop(*_SHELF_COLUMNS)
        .join(
            with_row_number(shelf_order).select(*join_keys, *_SHELF_COLUMNS), join_keys
        )
        .drop(*join_keys)
    )
