"""Streaming jobs that archive manifest rows and incrementally count the archived totes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from toteflow.operators import archive, reports
from toteflow.operators.skew import join_lookup
from toteflow.plans.archive import (
    append_history,
    read_matching_history_days,
    seed_history,
)
from toteflow.schemas import PENDING_MANIFEST
from toteflow.sources.store import Publication, Store, collect_distinct_days
from toteflow.streaming.sink import publish_batches

ARCHIVE_STREAM = "archive_stream"


def start_archiving(
    manifest_df: DataFrame,
    history_df: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends manifest rows to ``tote_history``, which is seeded from ``history_df``.

    A row is skipped if another writer has archived the same date, product and tote. Exact duplicates of
    rows archived by this stream are also skipped, because the sender may deliver a row more than once.
    """
    seed_history(history_df, store)

    def process_batch(publication: Publication, batch_df: DataFrame) -> None:
        existing_df = read_matching_history_days(store, batch_df)
        is_from_stream = col("archived_by") == ARCHIVE_STREAM
        candidates_df = archive.find_unarchived_rows(
            batch_df.distinct(), existing_df.where(~is_from_stream)
        )
        streamed_df = existing_df.where(is_from_stream).select(PENDING_MANIFEST.names)
        new_rows_df = join_lookup(
            candidates_df,
            streamed_df,
            PENDING_MANIFEST.names,
            "left_anti",
            nulls_match=True,
        )
        append_history(publication, new_rows_df, ARCHIVE_STREAM)

    return publish_batches(
        manifest_df, store, ARCHIVE_STREAM, process_batch, trigger_interval
    )


def start_delivery_counts(
    history_df: DataFrame,
    routes_df: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains ``delivery_counts``: tote counts by class for each work date and channel.

    A tote's rows may arrive days apart and change its class. Each micro-batch appends its partial
    aggregates to ``tote_totals``, then recomputes the counts for the affected dates.
    """

    def process_batch(publication: Publication, batch_df: DataFrame) -> None:
        totals_df = publication.append(
            "tote_totals",
            reports.tote_totals(archive.typed_history(batch_df)),
            "work_date",
        )
        days = collect_distinct_days(totals_df, "work_date")
        if "tote_totals" in store.tables():
            totals_df = reports.merge_tote_totals(
                totals_df.unionByName(store.read("tote_totals", days))
            )
        counts_df = reports.count_totes_by_class(
            reports.classify_totes(totals_df, routes_df), "work_date", "channel"
        )
        counts_df = counts_df.withColumn(
            "total", expr("small_box + large_box + outside_box")
        )
        if "delivery_counts" in store.tables():
            counts_df = counts_df.unionByName(
                store.read("delivery_counts").where(~col("work_date").isin(days))
            )
        publication.replace("delivery_counts", counts_df.hint("rebalance"))

    return publish_batches(
        history_df, store, "delivery_counts", process_batch, trigger_interval
    )
