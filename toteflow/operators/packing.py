"""Pack order lines into totes.

A *group* is the set of lines that may share a tote: those with the same work date, store and
category. An *allocation* is the portion of an order line assigned to one box in its group.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    greatest,
    isnull,
    least,
    lit,
    negative,
    try_divide,
    when,
    zeroifnull,
)

from toteflow.config import GRAMS_PER_KG, SMALL_TOTE, TICKS_PER_M3, ToteSpec
from toteflow.functions import ColumnOrName
from toteflow.functions.numbers import ceil_div, unsigned_number, int_div
from toteflow.functions.text import first_matching_rule
from toteflow.operators.masters import attach_pick_locations, build_product_master
from toteflow.operators.next_fit import (
    Capacity,
    FloatCapacity,
    pack_next_fit,
    make_open_box,
)
from toteflow.operators.orders import filter_accepted
from toteflow.operators.skew import OrderedGroups, explode_range, join_lookup, position
from toteflow.schemas import VOLUME

GROUP = ["work_date", "store_id", "category"]
ALLOCATION_COLUMNS = ["line_id", "box", *GROUP, "product_code", "qty"]
# Columns required for packing, in addition to the line ID, group key and quantity.
SIZE_AND_SORT_COLUMNS = [
    "grams",
    "ticks",
    "pick_loc",
    "pick_zone",
    "master_weight_g",
    "pick_qty",
]
# Reject reasons that must be corrected in the product master rather than in the order.
MASTER_REJECT_REASONS = [
    "unknown_product",
    "no_category",
    "bad_volume",
    "negative_weight",
]


def validate_pack_lines(
    order_lines: DataFrame,
    products: DataFrame,
    pick_locations: DataFrame,
    spec: ToteSpec = SMALL_TOTE,
) -> DataFrame:
    """Enrich order lines with master data and add a reject ``reason`` for lines that cannot be packed.

    Weight always comes from the product master, even if null. Unit volume is the unit's share of a
    full tote. ``qty`` is the integer quantity, and ``store_id`` is converted to a number. A reject
    reason from an earlier stage takes precedence.

    ``grams`` and ``ticks`` are the integer unit weight and volume used for packing. A missing weight
    is treated as just over the limit, so the unit ships alone.
    """
    units_per_tote = coalesce(spec.capacity_column, lit(1)).cast("long")
    # Tote volume divided by units per tote, rounded half up using integer arithmetic.
    ticks = when(
        units_per_tote > 0,
        int_div(units_per_tote + 2 * spec.max_ticks, units_per_tote * 2),
    )
    over_limit = lit(spec.max_grams + 1)
    grams = least(
        coalesce((F.col("unit_weight_kg") * GRAMS_PER_KG).cast("long"), over_limit),
        over_limit,
    )
    product_lookup = attach_pick_locations(
        build_product_master(products), pick_locations
    ).select(
        "product_code",
        "product_row",
        "category",
        "pick_loc",
        "pick_zone",
        "unit_weight_kg",
        F.col("weight_g").alias("master_weight_g"),
        (ticks * lit(Decimal(1) / TICKS_PER_M3)).cast(VOLUME).alias("unit_volume_m3"),
        grams.alias("grams"),
        ticks.alias("ticks"),
    )
    numeric_cols = {
        "store_id": unsigned_number("store_id"),
        "qty": F.col("pick_qty").try_cast("int"),
    }
    reason = first_matching_rule(
        bad_units=expr("qty IS NULL OR qty < 1"),
        bad_store=isnull("store_id"),
        unknown_product=isnull("product_row"),
        no_category=isnull("category"),
        bad_volume=expr("ticks IS NULL OR ticks = 0"),
        negative_weight=expr("master_weight_g < 0"),
    )
    if "reason" in order_lines.columns:
        reason = coalesce("reason", reason)
    return join_lookup(
        order_lines.withColumns(numeric_cols), product_lookup, ["product_code"]
    ).withColumn("reason", reason)


def get_packable_lines(
    order_lines: DataFrame,
    products: DataFrame,
    pick_locations: DataFrame,
    spec: ToteSpec = SMALL_TOTE,
) -> DataFrame:
    """Return the order lines that can be packed, enriched by ``validate_pack_lines``."""
    return filter_accepted(
        validate_pack_lines(order_lines, products, pick_locations, spec)
    )


def pick_path_order(tiebreaker: str = "line_id") -> list[ColumnOrName]:
    """Return the pick path sort keys: location and zone, then descending weight and quantity."""
    weight_desc = [isnull("master_weight_g"), negative("master_weight_g")]
    return ["pick_loc", "pick_zone", *weight_desc, negative("pick_qty"), tiebreaker]


def add_pack_order(lines: DataFrame) -> DataFrame:
    """Add ``pack_order``: each packable line's 1-based position in its group's pick path."""
    ranked = OrderedGroups(lines, GROUP, pick_path_order()).annotate(
        pack_order=position()
    )
    return ranked.withColumn("pack_order", F.col("pack_order").cast("int"))


def expected_rows(spec: ToteSpec) -> Column:
    """Estimate allocations per line, since one large quantity can cause as much skew as many lines."""
    return expr(
        f"ceil(qty * greatest(grams / {spec.max_grams}, ticks / {spec.max_ticks}))"
    )


def pack_totes(
    lines: DataFrame,
    spec: ToteSpec = SMALL_TOTE,
    *,
    order: list[ColumnOrName] | None = None,
    floating_point: bool = False,
    open_totes: DataFrame | None = None,
) -> DataFrame:
    """Pack each group's units sequentially using next-fit and return one row per line and box.

    A unit that doesn't fit the open box opens a new one, and closed boxes are never revisited.
    An oversize unit is always packed alone in a new box, so a group that begins with one has no
    box 1. Input columns are preserved; ``qty`` becomes the quantity in that ``box``, and ``max_box``
    is the group's highest box number. Placement columns from ``pack_next_fit`` describe the whole line.

    :param lines: output of ``get_packable_lines`` for the same ``spec``.
    :param order: ascending sort keys within a group; defaults to the pick path order.
    :param floating_point: accumulate weights and volumes in binary floating point, matching systems
        that store them in ``FLOAT`` columns. This can miss an exact fit; the default arithmetic is exact.
    :param open_totes: packing state to resume from, as returned by ``get_last_open_totes``.
    """
    start = make_open_box(1)
    if open_totes is not None:
        lines = join_lookup(lines, open_totes, GROUP)
        start = coalesce("open_tote", start)
    capacity = Capacity(spec.max_grams, spec.max_ticks)
    if floating_point:
        capacity = FloatCapacity(
            spec.max_grams, spec.max_ticks, GRAMS_PER_KG, TICKS_PER_M3
        )

    groups = OrderedGroups(
        lines, GROUP, order or pick_path_order(), weight=expected_rows(spec)
    )
    placements = pack_next_fit(
        groups, capacity, F.col("grams"), F.col("ticks"), F.col("qty"), start
    )
    allocations = explode_range(
        placements, "box", "first_box", "last_box", spread=groups.has_heavy_rows
    )
    remaining_qty = "qty - first_qty - (box - first_box - 1) * per_box"
    box_qty = expr(f"if(box = first_box, first_qty, least(per_box, {remaining_qty}))")
    int_cols = {"qty": box_qty, "box": F.col("box"), "max_box": F.col("max_box")}
    return allocations.withColumns(
        {name: col.cast("int") for name, col in int_cols.items()}
    ).drop("open_tote")


def get_last_open_totes(allocations: DataFrame) -> DataFrame:
    """Return each group's last box and its load, so ``pack_totes`` can resume from it."""
    last_tote = expr(
        "max(struct(last_box AS box, last_weight AS weight, last_volume AS volume)) AS open_tote"
    )
    return allocations.groupBy(GROUP).agg(last_tote)


def oversize_lines(lines: DataFrame, spec: ToteSpec = SMALL_TOTE) -> DataFrame:
    """Return packable lines whose units ship alone because their weight is missing or exceeds the limit."""
    reason = first_matching_rule(
        no_weight=isnull("unit_weight_kg"),
        too_heavy=F.col("unit_weight_kg") > lit(spec.max_weight_kg),
    )
    columns = [
        "line_id",
        *GROUP,
        "product_code",
        "unit_weight_kg",
        "unit_volume_m3",
        "qty",
    ]
    return lines.select(*columns, reason.alias("reason")).where("reason IS NOT NULL")


def compute_packing_efficiency(
    allocations: DataFrame, spec: ToteSpec = SMALL_TOTE
) -> DataFrame:
    """Compute each group's tote utilization and excess totes over the lower bound set by weight and volume."""
    shared_qty = when(F.col("grams") <= spec.max_grams, F.col("qty")).otherwise(0)
    totals = allocations.groupBy(GROUP).agg(
        _box_count().alias("totes"),
        F.sum(F.col("qty") - shared_qty).alias("lone_totes"),
        F.sum(F.col("grams") * shared_qty).alias("grams"),
        F.sum(F.col("ticks") * shared_qty).alias("ticks"),
    )
    grams = F.col("grams")
    ticks = F.col("ticks")
    shared_totes = expr("totes - lone_totes")
    min_shared_totes = greatest(
        ceil_div(grams, spec.max_grams), ceil_div(ticks, spec.max_ticks)
    )
    return totals.select(
        *GROUP,
        "totes",
        "lone_totes",
        (F.col("lone_totes") + min_shared_totes).alias("least_totes"),
        (shared_totes - min_shared_totes).alias("spare_totes"),
        try_divide(grams, shared_totes * spec.max_grams).alias("weight_fill"),
        try_divide(ticks, shared_totes * spec.max_ticks).alias("volume_fill"),
    )


def compare_tote_sizes(small: DataFrame, large: DataFrame) -> DataFrame:
    """Compare tote and unit counts per store and day between small-tote and large-tote allocations."""

    def aggregate_groups(allocations: DataFrame, size: str) -> DataFrame:
        return allocations.groupBy(GROUP).agg(
            _box_count().alias(f"{size}_totes"), F.sum("qty").alias(f"{size}_units")
        )

    combined = aggregate_groups(small, "small").unionByName(
        aggregate_groups(large, "large"), allowMissingColumns=True
    )
    measures = ["small_totes", "large_totes", "small_units", "large_units"]
    totals = combined.groupBy("work_date", "store_id").agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in measures]
    )
    return totals.withColumn("totes_saved", expr("small_totes - large_totes"))


def allocation_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return allocations whose quantity differs between two plans, keyed on all columns except ``qty``."""
    keys = [name for name in before.columns if name != "qty"]
    old = before.selectExpr(*keys, "qty AS qty_before", "0 AS qty_after")
    new = after.selectExpr(*keys, "0 AS qty_before", "qty AS qty_after")
    agg_exprs = [F.max(name).alias(name) for name in ("qty_before", "qty_after")]
    return (
        old.unionByName(new)
        .groupBy(keys)
        .agg(*agg_exprs)
        .where("qty_before != qty_after")
    )


def _box_count() -> Column:
    """Count a group's non-empty boxes. Box numbers are contiguous but may not start at 1."""
    return expr("CAST(max(box) - min(box) + 1 AS bigint)")
