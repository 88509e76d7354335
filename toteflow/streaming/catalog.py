"""Streaming job that appends incoming submissions to the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from toteflow.plans.catalog import append_requests, seed_catalog
from toteflow.sources.store import Store
from toteflow.streaming.sink import publish_batches


def start_catalog_append(
    requests_df: DataFrame,
    entries_df: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends incoming requests to the stored catalog, which is seeded from ``entries_df``.

    Each micro-batch continues from the highest published ID, so IDs are contiguous and never change.
    """
    seed_catalog(entries_df, store)
    return publish_batches(
        requests_df, store, "catalog_append", append_requests, trigger_interval
    )
