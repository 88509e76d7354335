"""Jobs that build and publish reports from the archive."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from toteflow.analytics import sketches, slotting
from toteflow.operators import archive, manifest, reports
from toteflow.sources.store import Store
from toteflow.sources.tables import Warehouse


def classified_totes(tables: Warehouse, run_date: date | None = None) -> DataFrame:
    """Return archived totes with weight, channel and class, limited to the report week if ``run_date`` is given."""
    history = (
        tables["tote_history"]
        if run_date is None
        else reports.filter_recent_days(tables["tote_history"], run_date)
    )
    return reports.classify_totes(
        reports.tote_totals(archive.typed_history(history)), tables["store_routes"]
    )


def full_cases(tables: Warehouse, run_date: date) -> DataFrame:
    """Count the report week's unopened cases per delivery channel."""
    week_history = archive.typed_history(
        reports.filter_recent_days(tables["tote_history"], run_date)
    )
    return reports.count_full_cases(
        week_history,
        tables["store_routes"],
        reports.get_case_sizes(tables["product_cases"]),
    )


def publish_tote_report(tables: Warehouse, store: Store, run_date: date) -> DataFrame:
    """Publish and return the seven-day ``tote_weight_report``, in report order."""
    with store.publish() as out:
        return out.replace(
            "tote_weight_report",
            reports.tote_weight_report(classified_totes(tables, run_date)),
        )


def publish_delivery_stats(
    tables: Warehouse, store: Store, run_date: date, with_cases: bool = False
) -> DataFrame:
    """Publish and return ``delivery_stats``, the dashboard's seven-day counts, as JSON records.

    ``full_box`` is null unless ``with_cases`` is true.
    """
    cases = full_cases(tables, run_date) if with_cases else None
    return export_json(
        store,
        "delivery_stats",
        reports.delivery_stats(classified_totes(tables, run_date), cases),
    )


def publish_delivery_dashboard(
    tables: Warehouse, store: Store, run_date: date, with_cases: bool = False
) -> DataFrame:
    """Run ``publish_delivery_stats``, then add totals, format for display and publish as ``delivery_dashboard``."""
    stats_with_totals = reports.with_delivery_totals(
        publish_delivery_stats(tables, store, run_date, with_cases)
    )
    return export_json(
        store, "delivery_dashboard", reports.format_delivery_stats(stats_with_totals)
    )


def publish_packing_slips(tables: Warehouse, store: Store) -> DataFrame:
    """Publish and return ``packing_slips``: one nested JSON record per tote of the pending manifest."""
    return export_json(
        store, "packing_slips", manifest.packing_slips(tables["pending_manifest"])
    )


def publish_weekly_reach(tables: Warehouse, store: Store) -> DataFrame:
    """Publish ``weekly_reach``, one sketch per product and week, and return the reach estimates."""
    with store.publish() as out:
        weekly_sketches = out.replace(
            "weekly_reach",
            sketches.build_weekly_reach_sketches(archive.picks(tables["tote_history"])),
        )
    return sketches.estimate_reach(weekly_sketches)


def publish_shelf_assignment(
    tables: Warehouse, store: Store, end_date: date | None = None
) -> DataFrame:
    """Publish and return ``shelf_assignment``: a new shelf per product, from all totes or those through ``end_date``."""
    picks = archive.picks(tables["tote_history"]).where(
        col("work_date") <= end_date if end_date else lit(True)
    )
    master_tables = [
        tables[name]
        for name in ("shelf_zones", "shelf_positions", "products", "pick_locations")
    ]
    with store.publish() as out:
        return out.replace(
            "shelf_assignment", slotting.optimize_slotting(picks, *master_tables)
        )


def export_json(store: Store, name: str, df: DataFrame) -> DataFrame:
    """Publish ``df`` as JSON records, preserving null fields, and return the data read back from storage."""
    with store.publish() as out:
        return out.export_json(name, df)
