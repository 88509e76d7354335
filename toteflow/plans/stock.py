"""Jobs that load the stock feed and apply it to the pick plan.

Batch jobs overwrite whole date partitions. Incremental jobs bucket the plan and receipts by store
instead, so a response rewrites only one bucket of each, regardless of partition size.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from toteflow.config import DEFAULT_WAREHOUSE
from toteflow.operators import stock_feed, stock_sync
from toteflow.schemas import PICK_PLAN
from toteflow.session import (
    bounded_tasks,
    cached,
    run_in_parallel,
    materialize,
    scratch_scope,
    repartition_if_small,
)
from toteflow.sources.feed_files import CORRUPT_RECORD_COLUMN, select_corrupt_records
from toteflow.sources.store import BucketSpec, Publication, Store
from toteflow.sources.tables import Warehouse

CorrectionFn = Callable[[DataFrame, DataFrame], DataFrame]

LANDING_REJECTS_TABLE = "landing_rejects"

_ROWS_PER_BUCKET = 250_000
_FEWEST_BUCKETS, _MOST_BUCKETS = 4, 256
# A row group cannot be split across tasks, and neither can its rows for one date after a shuffle.
_PARSED_ROW_GROUP_BYTES = 1 << 20


def load_stock_feed(
    tables: Warehouse,
    store: Store,
    warehouse: str = DEFAULT_WAREHOUSE,
    dates: Sequence[date] | None = None,
) -> None:
    """Flatten one warehouse's responses into ``stock_feed``, and quarantine invalid records in ``feed_rejects``.

    Overwrites the given delivery ``dates`` (default: all), even if they now have no rows. Other
    dates are unchanged. Each warehouse requires a separate ``Store``.
    """
    raw_payloads = repartition_if_small(
        stock_feed.filter_payloads(tables["stock_payloads"], warehouse, dates)
    )
    with scratch_scope(), bounded_tasks(tables.spark), store.publish() as out:
        payloads = _materialize_parsed_payloads(raw_payloads)
        run_in_parallel(
            tables.spark,
            lambda: _write_feed(out, payloads, dates),
            lambda: write_feed_rejects(out, payloads, dates),
        )
        write_landing_rejects(out, tables["stock_payloads"])


def sync_stock(
    tables: Warehouse,
    store: Store,
    warehouse: str = DEFAULT_WAREHOUSE,
    dates: Sequence[date] | None = None,
    correct: CorrectionFn = stock_sync.sync_plan,
) -> None:
    """Load the feed as in ``load_stock_feed`` and publish it together with the corrected ``pick_plan``.

    The first sync writes the full plan. Later syncs overwrite only their ``dates``, preserving
    corrections on other dates. ``correct`` is ``sync_plan`` or ``allocate_receipts``.
    """
    raw_payloads = repartition_if_small(
        stock_feed.filter_payloads(tables["stock_payloads"], warehouse, dates)
    )
    plan, plan_dates = tables["pick_plan"], (
        dates if "pick_plan" in store.tables() else None
    )
    if plan_dates is not None:
        plan = plan.where(col("work_date").isin(list(plan_dates)))

    def load_and_correct(out: Publication, payloads: DataFrame) -> None:
        feed = _write_feed(out, payloads, dates)
        with bounded_tasks(tables.spark, feed.count()):
            corrected = correct(plan, stock_feed.get_latest_receipts(feed))
            out.replace_days(
                "pick_plan", corrected.select(PICK_PLAN.names), "work_date", plan_dates
            )

    with scratch_scope(), bounded_tasks(
        tables.spark, plan.count()
    ), store.publish() as out:
        payloads = _materialize_parsed_payloads(raw_payloads)
        run_in_parallel(
            tables.spark,
            lambda: load_and_correct(out, payloads),
            lambda: write_feed_rejects(out, payloads, dates),
        )
        write_landing_rejects(out, tables["stock_payloads"])


def seed_plan(plan: DataFrame, store: Store, num_buckets: int | None = None) -> None:
    """Write ``pick_plan`` with ``num_buckets`` ``store_id`` buckets per date, by default sized for the largest date.

    Uses the stored plan if there is one, otherwise ``plan``. Does nothing if the stored plan is already bucketed.
    """
    if store.buckets("pick_plan"):
        return
    if "pick_plan" in store.tables():
        plan = store.read("pick_plan")
    if not num_buckets:
        max_daily_rows = (
            plan.groupBy("work_date").count().agg(F.max("count")).first()[0] or 0
        )
        num_buckets = min(
            max(math.ceil(max_daily_rows / _ROWS_PER_BUCKET), _FEWEST_BUCKETS),
            _MOST_BUCKETS,
        )
    with bounded_tasks(plan.sparkSession), store.publish() as out:
        out.replace_buckets(
            "pick_plan", plan, BucketSpec("work_date", "store_id", num_buckets), None
        )


@dataclass(frozen=True)
class ReceiptUpdate:
    """New feed elements, the buckets they affect, and those buckets' receipts before and after the merge."""

    by: BucketSpec
    touched: list[tuple[str, int]]
    elements: DataFrame
    before: DataFrame
    after: DataFrame


def apply_payloads(
    out: Publication, payloads: DataFrame, log_corrections: bool = False
) -> None:
    """Apply newly landed responses to the affected buckets of the stored ``pick_plan``.

    With ``log_corrections``, each plan row that a response changes is appended to ``plan_corrections``.
    """
    bucket_spec = out.store.buckets("pick_plan")

    def correct_plan(update: ReceiptUpdate) -> None:
        plan = out.store.read_buckets("pick_plan", update.touched)

        def write_plan() -> None:
            synced = stock_sync.sync_plan(plan, update.after).select(PICK_PLAN.names)
            out.replace_buckets("pick_plan", synced, bucket_spec, update.touched)

        def write_log() -> None:
            receipt_updates = stock_feed.compute_receipt_updates(
                update.before, update.elements
            )
            out.append(
                "plan_corrections",
                stock_sync.plan_corrections(plan, receipt_updates),
                "work_date",
            )

        run_in_parallel(
            plan.sparkSession, write_plan, lambda: log_corrections and write_log()
        )

    update_receipts(out, payloads, bucket_spec.count, correct_plan)


def update_receipts(
    out: Publication,
    payloads: DataFrame,
    num_buckets: int,
    on_update: Callable[[ReceiptUpdate], None],
    *extra_keys: str,
) -> None:
    """Upsert newly landed responses into ``receipts`` (``num_buckets`` buckets per date) and call ``on_update``.

    ``receipts`` holds the latest record per key, so a late-arriving response never overwrites
    a newer quantity. Invalid records are appended to ``landed_feed_rejects``. Receipts stored
    with a different layout are migrated in a one-time full rewrite.
    """
    store = out.store
    bucket_spec = BucketSpec("delivery_date", "store_id", num_buckets)

    def upsert_receipts(parsed: DataFrame) -> None:
        feed = stock_feed.flatten_stock_feed(parsed, *extra_keys)
        elements = stock_feed.get_valid_elements(feed, *extra_keys).withColumn(
            "versions", lit(1)
        )
        if store.buckets("receipts") == bucket_spec:
            buckets_to_replace = affected_buckets = bucket_spec.touched_by(elements)
            existing = store.read_buckets("receipts", affected_buckets)
        else:
            existing = (
                store.read("receipts")
                if "receipts" in store.tables()
                else elements.limit(0)
            )
            buckets_to_replace, affected_buckets = None, bucket_spec.touched_by(
                elements.unionByName(existing)
            )
        merged = stock_feed.merge_receipts(elements.unionByName(existing), *extra_keys)
        row_count = feed.count() + existing.count()
        # A streaming micro-batch has its own SparkSession, so configure both sessions.
        with bounded_tasks(store.spark, row_count), bounded_tasks(
            parsed.sparkSession, row_count
        ), cached(merged) as updated:
            run_in_parallel(
                store.spark,
                lambda: on_update(
                    ReceiptUpdate(
                        bucket_spec, affected_buckets, elements, existing, updated
                    )
                ),
                lambda: out.replace_buckets(
                    "receipts", updated, bucket_spec, buckets_to_replace
                ),
            )

    with scratch_scope(), bounded_tasks(payloads.sparkSession):
        parsed = _materialize_parsed_payloads(payloads)
        run_in_parallel(
            payloads.sparkSession,
            lambda: upsert_receipts(parsed),
            lambda: out.append("landed_feed_rejects", stock_feed.feed_rejects(parsed)),
        )


def write_landing_rejects(out: Publication, raw_payloads: DataFrame) -> None:
    """If the responses were read from a landing directory, replace ``landing_rejects`` with its corrupt records."""
    if CORRUPT_RECORD_COLUMN in raw_payloads.columns:
        out.replace(LANDING_REJECTS_TABLE, select_corrupt_records(raw_payloads))


def write_feed_rejects(
    out: Publication, payloads: DataFrame, dates: Sequence[date] | None = None
) -> DataFrame:
    """Replace ``feed_rejects`` for the given delivery dates."""
    rejects = stock_feed.feed_rejects(payloads).withColumn(
        "delivery_date", col("fetched_at").cast("date")
    )
    return out.replace_days("feed_rejects", rejects, "delivery_date", dates)


def _materialize_parsed_payloads(payloads: DataFrame) -> DataFrame:
    """Write parsed responses to compressed files. Caching would hold each task's decompressed output as one block."""
    return materialize(stock_feed.validate_payloads(payloads), _PARSED_ROW_GROUP_BYTES)


def _write_feed(
    out: Publication, payloads: DataFrame, dates: Sequence[date] | None
) -> DataFrame:
    return out.replace_days(
        "stock_feed", stock_feed.flatten_stock_feed(payloads), "delivery_date", dates
    )
