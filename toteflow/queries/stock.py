"""Queries on the stock feed and the pick plan."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from toteflow.operators import stock_feed, stock_sync
from toteflow.plans import stock
from toteflow.session import materialize
from toteflow.sources.store import Store
from toteflow.sources.tables import Warehouse


def load_stock_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the main warehouse's JSON responses into a table with one row per element."""
    store = Store.temporary(spark)
    stock.load_stock_feed(Warehouse(spark, data_dir), store)
    return store.read("stock_feed")


def get_stock_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses and elements rejected by the stock sync, with the rejection reason."""
    with Store.temporary(spark).publish() as out:
        rejects = stock.write_feed_rejects(out, _load_payloads(spark, data_dir))
    return rejects.select("payload_id", "element_no", "fetched_at", "reason")


def latest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest received quantity per day, batch, product and store."""
    return stock_feed.get_latest_receipts(
        stock_feed.flatten_stock_feed(_load_payloads(spark, data_dir))
    ).drop("element_no")


def get_stock_feed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log of received quantities across polls."""
    return stock_feed.build_feed_change_log(
        stock_feed.flatten_stock_feed(_load_payloads(spark, data_dir))
    )


def supplier_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate per supplier and day, with the shortfall broken down by cause."""
    return stock_feed.compute_supplier_fill_rate(latest_receipts(spark, data_dir))


def sync_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pick plan with each received quantity assigned to its first tote and the next two totes zeroed."""
    store = Store.temporary(spark)
    stock.sync_stock(Warehouse(spark, data_dir), store)
    return store.read("pick_plan")


def sync_stock_all_totes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stock sync, zeroing every tote after the first so that a product in many totes is not overcounted."""
    store = Store.temporary(spark)
    stock.sync_stock(
        Warehouse(spark, data_dir),
        store,
        correct=partial(stock_sync.sync_plan, zero_through=None),
    )
    return store.read("pick_plan")


def allocate_received_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pick plan with each received quantity allocated across its planned totes, in order."""
    allocated = stock_sync.allocate_receipts(
        Warehouse(spark, data_dir)["pick_plan"], latest_receipts(spark, data_dir)
    )
    with Store.temporary(spark).publish() as out:
        return out.replace("pick_plan", allocated).select(
            "plan_row_id", "has_receipt", "planned_qty", "pick_qty"
        )


def reconcile_plan_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned, received and synced units per key to find shortages, unplanned receipts and overcounts."""
    receipts = materialize(
        latest_receipts(spark, data_dir).select(*stock_feed.RECEIPT_KEY, "received_qty")
    )
    return stock_sync.reconcile_plan(
        stock_sync.sync_plan(Warehouse(spark, data_dir)["pick_plan"], receipts),
        receipts,
    )


def totes_over_limit_after_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totes that gained weight in the stock sync and exceed the weight limit."""
    tables = Warehouse(spark, data_dir)
    synced = stock_sync.sync_plan(tables["pick_plan"], latest_receipts(spark, data_dir))
    return stock_sync.find_overweight_totes(synced, tables["products"])


def repack_after_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repack the synced quantities into new small totes that stay within the limits."""
    tables = Warehouse(spark, data_dir)
    synced = stock_sync.sync_plan(tables["pick_plan"], latest_receipts(spark, data_dir))
    return stock_sync.repack_plan(synced, tables["products"], tables["pick_locations"])


def _load_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_feed.filter_payloads(Warehouse(spark, data_dir)["stock_payloads"])
