"""Streaming jobs that validate, ingest and pack staged order rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from toteflow.config import SMALL_TOTE, ToteSpec
from toteflow.operators import orders, packing
from toteflow.plans.split import validate_staged_rows
from toteflow.session import bounded_tasks, run_in_parallel, materialize
from toteflow.sources.store import Publication, Store, collect_distinct_days
from toteflow.sources.tables import Warehouse
from toteflow.streaming.sink import publish_batches

_LAST_BOX_COLUMNS = ["last_box", "last_weight", "last_volume"]


def start_order_intake(
    staging_df: DataFrame,
    routes_df: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends valid, typed rows to ``order_lines`` and invalid rows to ``order_quarantine``.

    Quarantined rows are stored in full with their rejection reason. Each micro-batch also appends its
    per-file counts, which ``get_intake_counts`` aggregates.
    """

    def process_batch(publication: Publication, batch_df: DataFrame) -> None:
        validated_df = orders.validate_order_rows(batch_df, routes_df)
        counts_df = validated_df.groupBy(
            "file_name", expr("coalesce(reason, 'accepted') AS outcome")
        ).agg(
            count("*").alias("row_count"),
            expr("sum(if(reason IS NULL, pick_qty, NULL)) AS total_qty"),
            F.max("line_id").alias("last_line_id"),
        )
        run_in_parallel(
            batch_df.sparkSession,
            lambda: publication.append(
                "order_lines",
                orders.filter_accepted(validated_df).select(orders.ORDER_LINE_COLUMNS),
            ),
            lambda: publication.append(
                "order_quarantine", orders.get_rejected_order_rows(validated_df)
            ),
            lambda: publication.append("intake_batches", counts_df),
        )

    return publish_batches(
        staging_df, store, "order_intake", process_batch, trigger_interval
    )


def get_intake_counts(store: Store) -> DataFrame:
    """Return the cumulative row count, accepted quantity and last line ID for each file and outcome."""
    grouped_batches = store.read("intake_batches").groupBy("file_name", "outcome")
    return grouped_batches.agg(
        F.sum("row_count").alias("row_count"),
        F.sum("total_qty").alias("total_qty"),
        F.max("last_line_id").alias("last_line_id"),
    )


def start_packing(
    staging_df: DataFrame,
    warehouse: Warehouse,
    store: Store,
    spec: ToteSpec = SMALL_TOTE,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that packs lines in arrival order and writes them to the append-only ``arrival_allocations``.

    ``open_totes`` persists each group's last box and its load across micro-batches, no matter how late the
    group's next line arrives. Rows must arrive in ``line_id`` order across micro-batches.
    """

    def process_batch(publication: Publication, batch_df: DataFrame) -> None:
        spark = batch_df.sparkSession
        # Repartition because a batch of a few large files would leave most cores idle during parsing.
        repartitioned_df = batch_df.repartition(
            spark.sparkContext.defaultParallelism, "line_id"
        )
        validated_df = validate_staged_rows(
            warehouse.with_tables(order_staging=repartitioned_df), spec
        )
        # Materialize before filtering; otherwise the rows would be reparsed for every check of ``reason``.
        required_columns = [
            "line_id",
            *packing.GROUP,
            "product_code",
            "qty",
            "grams",
            "ticks",
            "reason",
        ]
        lines_df = orders.filter_accepted(
            materialize(validated_df.select(required_columns))
        )
        days = collect_distinct_days(lines_df, "work_date")
        prior_state_df = (
            store.read("open_totes", days) if "open_totes" in store.tables() else None
        )
        with bounded_tasks(spark, lines_df.count()):
            packed_df = packing.pack_totes(
                lines_df, spec, order=["line_id"], open_totes=prior_state_df
            )
            # Omit ``max_box`` to avoid the second shuffle and sort it requires.
            allocations_df = materialize(
                packed_df.select(*packing.ALLOCATION_COLUMNS, *_LAST_BOX_COLUMNS)
            )
            open_totes_df = packing.get_last_open_totes(allocations_df)
            if prior_state_df is not None:
                open_totes_df = open_totes_df.unionByName(
                    prior_state_df.join(open_totes_df, packing.GROUP, "left_anti")
                )
            run_in_parallel(
                spark,
                lambda: publication.append(
                    "arrival_allocations",
                    allocations_df.select(packing.ALLOCATION_COLUMNS),
                ),
                lambda: publication.replace_days(
                    "open_totes", open_totes_df, "work_date", days
                ),
            )

    return publish_batches(
        staging_df, store, "pack_on_arrival", process_batch, trigger_interval
    )
