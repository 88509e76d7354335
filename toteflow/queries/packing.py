"""Queries that pack the staged orders into totes."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from toteflow.config import LARGE_TOTE, SMALL_TOTE, ToteSpec
from toteflow.operators import audits, dispatch, first_fit, manifest, packing
from toteflow.plans import daily, late_orders, operation, split
from toteflow.queries import RUN_DATE
from toteflow.sources.store import Store
from toteflow.sources.tables import Warehouse

_UNIT_SIZE_COLUMNS = ["unit_weight_kg", "unit_volume_m3"]
# Inclusive input cutoff date for each run; None processes all remaining input.
RUN_CUTOFFS = (
    date(2025, 12, 15),
    date(2025, 12, 16),
    date(2026, 1, 5),
    date(2026, 1, 6),
    None,
)


def split_totes(spark: SparkSession, data_dir: str, size: str = "1") -> DataFrame:
    """Run the main job on all staged orders and return the pick manifest, using small totes by default."""
    store = Store.temporary(spark)
    split.split_totes(Warehouse(spark, data_dir), store, size)
    return store.read("manifest")


def split_totes_large(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job with large totes and return the pick manifest."""
    return split_totes(spark, data_dir, size="2")


def daily_warehouse_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily pipeline end to end and return totes, units and weight per work date, channel and class."""
    store = Store.temporary(spark)
    daily.daily_run(Warehouse(spark, data_dir), store, run_date)
    return store.read("day_totals")


def run_day_after_day(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date | None] = RUN_CUTOFFS
) -> DataFrame:
    """Apply one incremental run per cutoff and return manifest, pick plan and product master totals after each."""
    tables = Warehouse(spark, data_dir)
    store = Store.temporary(spark)
    totals_dfs = []
    for run_no, cutoff in enumerate(cutoffs, start=1):
        operation.apply_run(tables, store, cutoff, run_no)
        totals_dfs.append(
            operation.compute_stored_totals(store).selectExpr(
                f"{run_no} AS run_no", "*"
            )
        )
    return reduce(DataFrame.union, totals_dfs)


def prepare_pack_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return packable order lines with weight, volume, category and pick location, numbered in packing order."""
    lines_df = packing.add_pack_order(_load_pack_lines(spark, data_dir))
    return lines_df.select(
        "line_id",
        *packing.GROUP,
        "pack_order",
        "product_code",
        "pick_loc",
        "pick_zone",
        *_UNIT_SIZE_COLUMNS,
        "qty",
    )


def pack_totes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity of each order line allocated to each small tote."""
    return packing.pack_totes(_load_pack_lines(spark, data_dir)).select(
        *packing.ALLOCATION_COLUMNS, *_UNIT_SIZE_COLUMNS
    )


def pack_totes_float_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack totes using floating-point totals, to explain allocation differences after a migration."""
    return packing.pack_totes(
        _load_pack_lines(spark, data_dir), floating_point=True
    ).select(packing.ALLOCATION_COLUMNS)


def float_parity_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return allocations whose quantity differs between floating-point and exact packing."""
    lines_df = _load_pack_lines(spark, data_dir)
    float_allocations_df = packing.pack_totes(lines_df, floating_point=True).select(
        packing.ALLOCATION_COLUMNS
    )
    return packing.allocation_changes(
        float_allocations_df, packing.pack_totes(lines_df)
    )


def tote_id_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totes whose printed IDs collide within a run."""
    return audits.find_tote_id_collisions(
        packing.pack_totes(_load_pack_lines(spark, data_dir))
    )


def pack_totes_first_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack using first-fit decreasing instead of pick path order, to reduce the tote count."""
    return first_fit.pack_first_fit(_load_pack_lines(spark, data_dir)).select(
        packing.ALLOCATION_COLUMNS
    )


def label_tote_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return packed lines with their tote ID, "box k of n" label and running volume."""
    return manifest.label_tote_lines(
        packing.pack_totes(_load_pack_lines(spark, data_dir))
    )


def oversize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines whose units do not fit in a tote and ship individually."""
    return packing.oversize_lines(_load_pack_lines(spark, data_dir))


def quantity_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and unit counts at each stage of the main job, to verify that packing loses no units."""
    return _build_packed_orders(spark, data_dir).ledger


def hand_off_bill_of_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the manifest as a bill of materials listing each tote's crate and products."""
    store = Store.temporary(spark)
    split.publish_bill_of_materials(
        _build_packed_orders(spark, data_dir).manifest, store
    )
    return store.read("bill_of_materials")


def compare_tote_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of small and large totes needed per store and day."""
    small_df, large_df = (
        packing.pack_totes(_load_pack_lines(spark, data_dir, spec), spec)
        for spec in (SMALL_TOTE, LARGE_TOTE)
    )
    return packing.compare_tote_sizes(small_df, large_df)


def packing_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each packing group's fill rates and the gap between its tote count and the lower bound."""
    return packing.compute_packing_efficiency(
        packing.pack_totes(_load_pack_lines(spark, data_dir))
    )


def zone_pick_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one pick list per day and shift, with the quantities to pick at each location."""
    lines_df = split.materialize_pack_lines(
        Warehouse(spark, data_dir), SMALL_TOTE, "shift_no"
    )
    return dispatch.build_zone_pick_list(packing.pack_totes(lines_df))


def resplit_late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allocation changes caused by merging late order lines into the on-time pick plan."""
    lines_df = late_orders.get_lines_with_late_flag(Warehouse(spark, data_dir))
    store = Store.temporary(spark)
    late_orders.pack_on_time_orders(lines_df, store)
    return late_orders.resplit_late_orders(lines_df, store)


def _load_pack_lines(
    spark: SparkSession, data_dir: str, spec: ToteSpec = SMALL_TOTE
) -> DataFrame:
    return split.materialize_pack_lines(Warehouse(spark, data_dir), spec)


def _build_packed_orders(spark: SparkSession, data_dir: str) -> split.PackedOrders:
    tables = Warehouse(spark, data_dir)
    return split.pack_orders(split.validate_orders(tables), tables["products"])
