"""Picking and dispatch operations: pick lists, picker assignment, truck loading, check-weighing and routes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    count_if,
    expr,
    lag,
    lead,
    least,
    lit,
    negative,
    row_number,
    xxhash64,
    zeroifnull,
)

from toteflow.config import GRAMS_PER_KG, TRUCK, TruckSpec
from toteflow.functions.text import trim_codes
from toteflow.functions.totes import gross_weight
from toteflow.operators.archive import parse_work_dates
from toteflow.operators.next_fit import Capacity, pack_next_fit, make_open_box
from toteflow.operators.skew import OrderedGroups, position, group_aggregate
from toteflow.session import materialize

_SHIFT_KEY = ["work_date", "shift_no"]
_TRIP_KEY = ["work_date", "route_no"]


def build_zone_pick_list(allocations: DataFrame) -> DataFrame:
    """Build a pick list per day and shift, with each product's total units and its line, store and tote counts."""
    stop_key = ["pick_loc", "pick_zone", "product_code"]
    # Pre-aggregate by tote so only one distinct count remains; three would make Spark expand every row.
    per_tote = allocations.groupBy(
        *_SHIFT_KEY, *stop_key, "store_id", "category", "box"
    ).agg(F.sum("qty").alias("units"), expr("count_if(box = first_box) AS lines_begun"))
    stops = per_tote.groupBy(*_SHIFT_KEY, *stop_key).agg(
        F.sum("units").alias("units"),
        F.sum("lines_begun").alias("order_lines"),
        countDistinct("store_id").alias("stores"),
        count("*").alias("totes"),
    )
    # Window partitions are bounded: a shift has at most one stop per product in the master.
    stop_no = (
        row_number()
        .over(Window.partitionBy(_SHIFT_KEY).orderBy(stop_key))
        .alias("stop_no")
    )
    measures = ["units", "order_lines", "stores", "totes"]
    return stops.select(
        *_SHIFT_KEY, "product_code", stop_no, "pick_loc", "pick_zone", *measures
    )


def balance_picker_work(manifest_rows: DataFrame, num_pickers: int = 12) -> DataFrame:
    """Assign each tote in an archive-format manifest to a picker on its shift.

    Totes are sorted by descending line count and assigned in snake order (1..n, then n..1).
    Picker workloads therefore differ by at most the line count of the largest tote.
    """
    valid_rows = parse_work_dates(
        manifest_rows.where("tote_id IS NOT NULL AND pick_qty > 0")
    )
    totes = (
        trim_codes(valid_rows, "shift_no", "tote_id")
        .groupBy(*_SHIFT_KEY, "tote_id")
        .agg(count("*").alias("line_count"))
    )
    ranked = OrderedGroups(
        totes, _SHIFT_KEY, [negative("line_count"), "tote_id"]
    ).annotate(place=position())
    cycle_index = (col("place") - 1) % (2 * num_pickers)
    return ranked.withColumn(
        "picker_no", least(cycle_index + 1, 2 * num_pickers - cycle_index).cast("int")
    ).drop("place")


def assign_totes_to_trucks(picks: DataFrame, truck: TruckSpec = TRUCK) -> DataFrame:
    """Assign totes to trucks per day and route, using next-fit bin packing in tote id order.

    A tote that exceeds the payload gets its own truck. Negative weights are treated as 0.
    """
    totes = _compute_tote_weights(
        picks.where("route_no IS NOT NULL"), expr("greatest(unit_weight_kg, 0)")
    )
    # Model a truck as a box whose volume is its slot count. Start with a closed truck 0 so the first tote opens truck 1.
    capacity = Capacity(int(truck.payload_kg * GRAMS_PER_KG), truck.max_totes)
    weight_g = least("gross_kg", lit(truck.payload_kg + 1)) * GRAMS_PER_KG
    trips = OrderedGroups(totes, _TRIP_KEY, ["tote_id"])
    assignments = pack_next_fit(
        trips,
        capacity,
        weight_g,
        volume=lit(1),
        qty=lit(1),
        start=make_open_box(0, capacity.closed),
    )
    slot_no = row_number().over(
        Window.partitionBy(*_TRIP_KEY, "truck_no").orderBy("tote_id")
    )
    return assignments.selectExpr(
        *totes.columns, "CAST(last_box AS int) AS truck_no"
    ).withColumn("slot_no", slot_no)


def sample_totes(picks: DataFrame, percent: int = 2, seed: int = 1) -> DataFrame:
    """Sample ``percent`` of the totes per day and route, rounded up, for check-weighing.

    Totes are ranked by a hash of the seed and the tote key, so the sample is unbiased and deterministic.
    """
    totes = _compute_tote_weights(picks, col("unit_weight_kg"))
    hash_ordered = OrderedGroups(
        totes, _TRIP_KEY, [xxhash64(lit(seed), *_TRIP_KEY, "tote_id"), "tote_id"]
    )
    ranked = hash_ordered.annotate(
        place=position(), route_totes=group_aggregate(F.sum, lit(1))
    )
    sampled = ranked.where((col("place") - 1) * 100 < col("route_totes") * percent)
    return sampled.select(*_TRIP_KEY, "tote_id", "route_totes", "gross_kg")


def get_store_route_periods(picks: DataFrame) -> DataFrame:
    """Group each store's consecutive delivery days by route. A day's route is the one with the most picks."""
    pick_counts = (
        picks.where("route_no IS NOT NULL")
        .groupBy("store_id", "work_date", "route_no")
        .count()
    )
    daily_routes = pick_counts.groupBy("store_id", "work_date").agg(
        expr("min(struct(-count, route_no)).route_no AS route_no")
    )
    # Each store now has at most one row per calendar day, so these windows are not at risk of skew.
    date_window = Window.partitionBy("store_id").orderBy("work_date")
    with_change_flag = daily_routes.withColumn(
        "switch", ~lag("route_no").over(date_window).eqNullSafe(col("route_no"))
    )
    periods = (
        with_change_flag.withColumn(
            "period_no", count_if("switch").over(date_window).cast("int")
        )
        .groupBy("store_id", "period_no", "route_no")
        .agg(
            F.min("work_date").alias("first_date"),
            F.max("work_date").alias("last_date"),
            count("*").alias("delivery_days"),
        )
    )
    period_window = Window.partitionBy("store_id").orderBy("period_no")
    return periods.withColumn("next_from", lead("first_date").over(period_window))


def _compute_tote_weights(picks: DataFrame, unit_weight_kg: Column) -> DataFrame:
    net_kg = zeroifnull(F.sum(unit_weight_kg * col("pick_qty")))
    return materialize(
        picks.groupBy(*_TRIP_KEY, "tote_id").agg(
            gross_weight(net_kg, "tote_id").alias("gross_kg")
        )
    )
