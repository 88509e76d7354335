"""Queries for dispatch and the delivery dashboard."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from toteflow.operators import archive, dispatch, reports
from toteflow.plans import questions
from toteflow.plans.archive import seed_history
from toteflow.plans.reports import (
    classified_totes,
    full_cases,
    publish_delivery_stats,
    publish_tote_report,
)
from toteflow.queries import RUN_DATE
from toteflow.sources.store import Store
from toteflow.sources.tables import Warehouse


def classify_totes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units, weight, volume, channel and class of every archived tote."""
    return classified_totes(Warehouse(spark, data_dir))


def tote_weight_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the seven-day tote report, formatted for dispatch."""
    return publish_tote_report(
        Warehouse(spark, data_dir), Store.temporary(spark), run_date
    )


def delivery_stats(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return tote counts by delivery channel and class for the last seven days."""
    return publish_delivery_stats(
        Warehouse(spark, data_dir), Store.temporary(spark), run_date
    )


def delivery_dashboard(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return delivery statistics with row totals and a grand total, formatted for the dashboard."""
    stats_df = reports.delivery_stats(
        classified_totes(Warehouse(spark, data_dir), run_date)
    )
    return reports.format_delivery_stats(reports.with_delivery_totals(stats_df))


def count_full_cases(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count full cases per delivery channel for the last seven days, using supplier case sizes."""
    return full_cases(Warehouse(spark, data_dir), run_date)


def compare_delivery_periods(
    spark: SparkSession,
    data_dir: str,
    period_a: questions.Period = (date(2025, 11, 16), date(2025, 11, 22)),
    period_b: questions.Period = (date(2025, 12, 14), date(2025, 12, 20)),
) -> DataFrame:
    """Compare each store's tote count, weight, units and product assortment between two periods."""
    tables = Warehouse(spark, data_dir)
    store = Store.temporary(spark)
    seed_history(tables["tote_history"], store)
    return questions.compare_periods(tables, store, period_a, period_b)


def route_load_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load totals per route and day."""
    return reports.build_route_load_sheet(classify_totes(spark, data_dir))


def delivery_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of tote totals by week, channel and class."""
    return reports.build_delivery_rollup(classify_totes(spark, data_dir))


def channel_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's rolling seven-day tote count and the week-over-week change in its daily count."""
    return reports.compute_channel_daily_trend(classify_totes(spark, data_dir))


def load_trucks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every archived tote to a truck and slot, loading each route in tote ID order."""
    return dispatch.assign_totes_to_trucks(
        archive.picks(Warehouse(spark, data_dir)["tote_history"])
    )


def balance_picker_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each tote in the pending manifest to one of twelve pickers per shift."""
    return dispatch.balance_picker_work(Warehouse(spark, data_dir)["pending_manifest"])


def sample_totes_for_weighing(
    spark: SparkSession, data_dir: str, seed: int = 1
) -> DataFrame:
    """Return a reproducible 2% sample of totes, stratified by route and day, with their expected weights."""
    return dispatch.sample_totes(
        archive.picks(Warehouse(spark, data_dir)["tote_history"]), seed=seed
    )


def store_route_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's route history as date ranges."""
    return dispatch.get_store_route_periods(
        archive.picks(Warehouse(spark, data_dir)["tote_history"])
    )
