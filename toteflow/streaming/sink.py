"""Exactly-once publishing of micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from toteflow.session import scratch_scope
from toteflow.sources.store import Publication, Store


def publish_batches(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Publication, DataFrame], object],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` for each micro-batch and commits its writes atomically.

    Spark replays a batch if the query stops before checkpointing it as complete. The batch ID is committed
    with the tables, so replays are detected and skipped. The query runs once per ``trigger_interval``,
    such as ``"1 minute"``; if omitted, it processes all available data and stops.
    """
    marker_key = f"stream/{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = store.mark(marker_key, -1)
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"The checkpoint of {name!r} is behind its tables; skipping on would lose input."
            )
        if batch_id == last_committed_id:
            # A stateful query only commits its state if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(), store.publish() as publication:
            process_batch(publication, batch_df)
            publication.mark(marker_key, batch_id)

    trigger_options = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .trigger(**trigger_options)
    )
    return writer.option(
        "checkpointLocation", f"{store.folder.path}/_streams/{name}"
    ).start()
