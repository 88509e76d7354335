"""Queries that maintain, audit and search the archive."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from toteflow.operators import archive, audits
from toteflow.plans import archive as archive_jobs
from toteflow.plans.questions import product_recall
from toteflow.plans.reports import export_json, publish_packing_slips
from toteflow.queries import RUN_DATE
from toteflow.sources.store import Store
from toteflow.sources.tables import Warehouse


def load_tote_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive into a typed table partitioned by work date."""
    store = Store.temporary(spark)
    archive_jobs.load_tote_history(Warehouse(spark, data_dir)["tote_history"], store)
    return store.read("typed_history")


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pending manifest rows that are not yet archived, and return them."""
    tables = Warehouse(spark, data_dir)
    store = Store.temporary(spark)
    archive_jobs.seed_history(tables["tote_history"], store)
    return archive_jobs.archive_manifest(tables["pending_manifest"], store)


def replace_manifest_days(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Overwrite ``run_date`` - 1 through ``run_date`` + 2 with the pending manifest; return totals per stored date."""
    tables = Warehouse(spark, data_dir)
    store = Store.temporary(spark)
    dates_to_replace = [run_date + timedelta(offset) for offset in range(-1, 3)]
    archive_jobs.replace_manifest_days(
        tables["tote_history"].drop("archived_at"), store
    )
    archive_jobs.replace_manifest_days(
        tables["pending_manifest"], store, dates_to_replace
    )
    summary = archive.summarize_by_day(store.read("manifests"))
    is_replaced = col("work_date").isin(dates_to_replace).alias("replaced")
    return summary.select("work_date", is_replaced, "line_count", "totes", "qty")


def merge_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pending manifest into the archived allocations as top-up picks, and return the result."""
    tables = Warehouse(spark, data_dir)
    store = Store.temporary(spark)
    archive_jobs.merge_allocations(
        tables["tote_history"], tables["pending_manifest"], store, portion="pending"
    )
    return store.read("tote_allocations")


def export_packing_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one nested JSON packing slip per tote in the pending manifest."""
    return publish_packing_slips(Warehouse(spark, data_dir), Store.temporary(spark))


def trace_product_recall(
    spark: SparkSession,
    data_dir: str,
    prefix: str = "18",
    first_date: date = date(2025, 11, 1),
    last_date: date = date(2025, 11, 30),
) -> DataFrame:
    """Return the quantities each store received in a date range for product codes starting with ``prefix``."""
    recalled = product_recall(Warehouse(spark, data_dir), prefix, first_date, last_date)
    return export_json(Store.temporary(spark), "recall", recalled)


def audit_tote_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries whose labels are inconsistent or indicate a missing tote."""
    return audits.audit_tote_labels(
        archive.typed_history(Warehouse(spark, data_dir)["tote_history"])
    )


def audit_tote_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived tote ids that would misroute a scanned tote."""
    return audits.audit_tote_ids(
        archive.typed_history(Warehouse(spark, data_dir)["tote_history"])
    )


def overloaded_totes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipped multi-unit totes that exceeded the weight limit or the large tote's volume."""
    return audits.find_overloaded_totes(
        archive.picks(Warehouse(spark, data_dir)["tote_history"])
    )
