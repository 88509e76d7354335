"""Structured Streaming jobs that process stock feed responses as they arrive.

Each stream consumes ``stock_payloads`` rows, or the rows ``sources.feed_files`` reads from a landing directory.
Unexpected files and corrupt records in that directory do not fail the streams.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, desc, expr, lag, window
from pyspark.sql.streaming import StreamingQuery

from toteflow.config import DEFAULT_WAREHOUSE
from toteflow.operators import stock_feed
from toteflow.operators.skew import join_lookup
from toteflow.plans.stock import (
    LANDING_REJECTS_TABLE,
    ReceiptUpdate,
    apply_payloads,
    seed_plan,
    update_receipts,
)
from toteflow.session import cached, run_in_parallel, with_setting
from toteflow.sources.feed_files import (
    CORRUPT_RECORD_COLUMN,
    select_corrupt_records,
    select_valid_responses,
    filter_by_warehouses,
    stream_feed_logs,
)
from toteflow.sources.store import Publication, Store, collect_distinct_days
from toteflow.streaming.sink import publish_batches

_STATE_PARTITIONS = 4
_PROGRESS_BUCKETS = 8


def start_stock_sync(
    payloads: DataFrame,
    plan: DataFrame,
    store: Store,
    warehouse: str = DEFAULT_WAREHOUSE,
    trigger_interval: str | None = None,
    buckets: int | None = None,
    log_corrections: bool = False,
) -> StreamingQuery:
    """Start a stream that applies feed corrections to the stored ``pick_plan``, seeded from ``plan``.

    Each micro-batch rewrites only the ``buckets`` of the stores it references; see ``seed_plan`` and ``apply_payloads``.
    """
    seed_plan(plan, store, buckets)

    def process_batch(publication: Publication, batch_df: DataFrame) -> None:
        apply_payloads(publication, batch_df, log_corrections)

    return _publish_feed_batches(
        filter_by_warehouses(payloads, [warehouse]),
        store,
        "stock_sync",
        process_batch,
        trigger_interval,
    )


def start_plan_corrections(
    landing_dir: str,
    plan: DataFrame,
    store: Store,
    warehouse: str = DEFAULT_WAREHOUSE,
    trigger_interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stock sync on the logs in ``landing_dir``, recording each response's plan changes for pickers.

    Changes are appended to ``plan_corrections`` atomically with the updated plan, so none is lost or
    duplicated. Within a micro-batch, responses are applied in ID order, and superseded changes are
    logged too. If responses also arrive in ID order, the result is independent of batch boundaries.
    """
    payloads = stream_feed_logs(store.spark, landing_dir, max_files_per_trigger)
    return start_stock_sync(
        payloads, plan, store, warehouse, trigger_interval, log_corrections=True
    )


def start_receiving_progress(
    payloads: DataFrame,
    store: Store,
    warehouses: Sequence[str] | None = None,
    trigger_interval: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Maintain ``receiving_progress`` per warehouse, day and batch, optionally filtered to ``warehouses``.

    The latest poll of a receipt takes precedence regardless of arrival order; see ``update_receipts``.
    Each store maps to one of a day's ``buckets``, so progress is rolled up from ``bucket_progress`` and
    a micro-batch reads only the receipts in affected buckets. ``buckets`` defaults to the stored bucket count.
    """
    stored_buckets = store.buckets("receipts")
    buckets = buckets or (stored_buckets.count if stored_buckets else _PROGRESS_BUCKETS)

    def process_batch(publication: Publication, batch_df: DataFrame) -> None:
        def update_progress(update: ReceiptUpdate) -> None:
            days = {day for day, _ in update.touched}
            receipts = update.after.withColumn("bucket", update.by.number)
            bucket_progress = stock_feed.receiving_progress(receipts, "asked", "bucket")
            if store.buckets("receipts") == update.by:
                is_affected = concat_ws("/", "delivery_date", "bucket").isin(
                    ["%s/%d" % key for key in update.touched]
                )
                bucket_progress = bucket_progress.unionByName(
                    store.read("bucket_progress", days).where(~is_affected)
                )
            bucket_progress = publication.replace_days(
                "bucket_progress", bucket_progress, "delivery_date", days
            )
            progress = stock_feed.merge_receiving_progress(
                bucket_progress, "asked"
            ).withColumnRenamed("asked", "warehouse_code")
            publication.replace_days(
                "receiving_progress", progress, "delivery_date", days
            )

        # Payload elements carry their own warehouse code, but the requested warehouse is authoritative.
        update_receipts(
            publication,
            batch_df.withColumnRenamed("warehouse_code", "asked"),
            buckets,
            update_progress,
            "asked",
        )

    filtered_payloads = (
        payloads if warehouses is None else filter_by_warehouses(payloads, warehouses)
    )
    return _publish_feed_batches(
        filtered_payloads, store, "receiving_progress", process_batch, trigger_interval
    )


def start_feed_health(
    payloads: DataFrame,
    store: Store,
    window_duration: str = "15 minutes",
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``feed_health``: response, failure and element counts per warehouse and fetch-time window.

    The state is one small row per warehouse and window, so it is kept in Spark's state store. Corrupt
    records have no warehouse or fetch time and are excluded.
    """
    key_columns = ["warehouse_code", "slot_start"]
    counts = (
        select_valid_responses(payloads)
        .withColumn("elements", stock_feed.element_count())
        .groupBy("warehouse_code", window("fetched_at", window_duration))
        .agg(
            count("*").alias("payloads"),
            expr("count_if(elements IS NULL) AS unreadable"),
            expr("count_if(elements = 0) AS empty_payloads"),
            expr("coalesce(sum(elements), 0) AS elements"),
        )
        .withColumn("window", col("window.start"))
        .withColumnRenamed("window", "slot_start")
    )

    def upsert(publication: Publication, batch_df: DataFrame) -> None:
        with cached(batch_df) as updates_df:
            merged_df = updates_df
            if "feed_health" in store.tables():
                merged_df = (
                    store.read("feed_health")
                    .join(updates_df, key_columns, "left_anti")
                    .unionByName(updates_df)
                )
            publication.replace("feed_health", merged_df)

    # The state partition count is fixed when a query first starts, and each micro-batch writes every state partition.
    with with_setting(
        payloads.sparkSession, "spark.sql.shuffle.partitions", _STATE_PARTITIONS
    ):
        return publish_batches(
            counts, store, "feed_health", upsert, trigger_interval, output_mode="update"
        )


def start_feed_outages(
    payloads: DataFrame,
    store: Store,
    tolerance: timedelta = timedelta(minutes=30),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``feed_outages``: gaps longer than ``tolerance`` between consecutive readable responses.

    A late-arriving response can shorten, split or close an existing gap, so ``feed_pulse`` stores fetch
    times and readability, partitioned by day. Each micro-batch reads only the affected partitions;
    gaps that span midnight are derived from ``feed_days``, which has one row per warehouse and day.
    """

    def process_batch(publication: Publication, batch_df: DataFrame) -> None:
        flagged_df = batch_df.withColumn(
            "readable", stock_feed.element_count().isNotNull()
        )
        counts = flagged_df.groupBy("warehouse_code", "fetched_at", "readable").count()
        fetch_history = publication.append(
            "feed_pulse",
            counts.withColumn("day", col("fetched_at").cast("date")),
            "day",
        )
        days = collect_distinct_days(fetch_history, "day")
        is_initial_load = "feed_pulse" not in store.tables()
        if not is_initial_load:
            fetch_history = fetch_history.unionByName(store.read("feed_pulse", days))
        is_same_day = expr("date(last_good_at) = date(next_good_at)")
        daily_summaries = _summarize_by_day(fetch_history)
        outages = feed_outages(fetch_history, tolerance).where(is_same_day)
        if not is_initial_load:
            daily_summaries = daily_summaries.unionByName(
                store.read("feed_days").where(~col("day").isin(days))
            )
            is_unaffected = is_same_day & ~col("last_good_at").cast("date").isin(days)
            outages = outages.unionByName(
                store.read("feed_outages").where(is_unaffected)
            )
        overnight_outages = _find_overnight_outages(
            publication.replace("feed_days", daily_summaries), tolerance
        )
        publication.replace("feed_outages", outages.unionByName(overnight_outages))

    return _publish_feed_batches(
        payloads, store, "feed_outages", process_batch, trigger_interval
    )


def feed_outages(fetch_history: DataFrame, tolerance: timedelta) -> DataFrame:
    """Return gaps longer than ``tolerance`` between readable responses, counting unreadable ones strictly inside each.

    Responses are grouped into tumbling windows no longer than the tolerance. An outage cannot fit in one
    window, so only each window's first and last readable response are needed. This avoids sorting all
    of a warehouse's responses in a single task.
    """
    window_duration = f"{int(tolerance.total_seconds())} seconds"
    windowed_df = fetch_history.withColumn(
        "slot", window("fetched_at", window_duration)["start"]
    )
    window_asc = Window.partitionBy("warehouse_code").orderBy("slot")
    window_desc = Window.partitionBy("warehouse_code").orderBy(desc("slot"))
    slot_bounds = (
        windowed_df.groupBy("warehouse_code", "slot")
        .agg(
            expr("min(if(readable, fetched_at, NULL)) AS first_good"),
            expr("max(if(readable, fetched_at, NULL)) AS last_good"),
        )
        .withColumn(
            "good_before",
            F.max("last_good").over(
                window_asc.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn(
            "good_after",
            F.min("first_good").over(
                window_desc.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
    )
    gaps = slot_bounds.selectExpr(
        "warehouse_code", "good_before AS last_good_at", "first_good AS next_good_at"
    )
    gap_end_expr = """CASE WHEN fetched_at < first_good THEN first_good
                      WHEN fetched_at <= last_good THEN NULL
                      ELSE good_after END"""
    failure_counts = (
        join_lookup(
            windowed_df.where("NOT readable"), slot_bounds, ["warehouse_code", "slot"]
        )
        .groupBy("warehouse_code", expr(f"{gap_end_expr} AS next_good_at"))
        .agg(F.sum("count").alias("failed_payloads"))
    )
    outages = gaps.where(
        col("next_good_at") > col("last_good_at") + expr(f"INTERVAL {window_duration}")
    )
    outages_with_counts = outages.join(
        failure_counts, ["warehouse_code", "next_good_at"], "left"
    ).fillna({"failed_payloads": 0})
    return outages_with_counts.select(*gaps.columns, "failed_payloads")


def _publish_feed_batches(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Publication, DataFrame], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Run ``publish_batches`` on valid responses and append corrupt records to ``landing_rejects``."""

    def route_records(publication: Publication, batch_df: DataFrame) -> None:
        with cached(batch_df):
            run_in_parallel(
                batch_df.sparkSession,
                lambda: process_batch(publication, select_valid_responses(batch_df)),
                lambda: publication.append(
                    LANDING_REJECTS_TABLE, select_corrupt_records(batch_df)
                ),
            )

    return publish_batches(
        stream_df,
        store,
        name,
        route_records if CORRUPT_RECORD_COLUMN in stream_df.columns else process_batch,
        trigger_interval,
    )


def _summarize_by_day(fetch_history: DataFrame) -> DataFrame:
    """Return the first and last readable fetch times per warehouse and day, with failure counts before, after and in total."""
    key_columns = ["warehouse_code", "day"]
    min_max_exprs = [
        F.min("fetched_at").alias("first_good"),
        F.max("fetched_at").alias("last_good"),
    ]
    grouped_by_day = join_lookup(
        fetch_history,
        fetch_history.where("readable").groupBy(key_columns).agg(*min_max_exprs),
        key_columns,
    ).groupBy(*key_columns, "first_good", "last_good")
    return grouped_by_day.agg(
        expr("sum(if(fetched_at < first_good, count, 0)) AS failed_before"),
        expr("sum(if(fetched_at > last_good, count, 0)) AS failed_after"),
        expr("sum(if(readable, 0, count)) AS failed"),
    )


def _find_overnight_outages(
    daily_summaries: DataFrame, tolerance: timedelta
) -> DataFrame:
    day_window = Window.partitionBy("warehouse_code").orderBy("day")
    readable_days = daily_summaries.withColumn(
        "so_far", F.sum("failed").over(day_window)
    ).where("first_good IS NOT NULL")
    failure_count = expr("so_far - failed + failed_before") - lag(
        expr("so_far - failed_after")
    ).over(day_window)
    gaps = readable_days.select(
        "warehouse_code",
        lag("last_good").over(day_window).alias("last_good_at"),
        col("first_good").alias("next_good_at"),
        failure_count.alias("failed_payloads"),
    )
    return gaps.where(
        f"next_good_at > last_good_at + INTERVAL {int(tolerance.total_seconds())} seconds"
    )
