"""Incremental warehouse processing on stored tables, with cost proportional to the new data.

Each run reads the staged rows and feed responses that no earlier run processed. It repacks only the work
dates with new lines, and corrects only the plan buckets with new responses.
All changes from a run are published atomically, together with its checkpoint.
"""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    greatest,
    lit,
    when,
    zeroifnull,
)

from toteflow.config import DEFAULT_WAREHOUSE, ToteSpec, get_tote_spec
from toteflow.operators import masters, orders, packing, stock_feed
from toteflow.plans import split, stock
from toteflow.schemas import ORDER_STAGING
from toteflow.session import (
    bounded_tasks,
    meets_min_file_size,
    run_in_parallel,
    is_clustered_by,
    scratch_scope,
    get_shuffle_partitions,
)
from toteflow.sources.feed_files import select_valid_responses
from toteflow.sources.store import Publication, Store, collect_distinct_days
from toteflow.sources.tables import Warehouse

_CHECKPOINT_KEY = "operation"
# Per input table: the id column, which increases in arrival order, and the timestamp column.
_WATERMARK_COLUMNS = {
    "order_staging": ("line_id", "loaded_at"),
    "stock_payloads": ("payload_id", "fetched_at"),
}


def apply_run(
    tables: Warehouse,
    store: Store,
    end_date: date | None = None,
    run_no: int | None = None,
    size: str = "1",
    warehouse: str = DEFAULT_WAREHOUSE,
) -> None:
    """Apply new orders and feed responses to the store, optionally only up to ``end_date`` (inclusive).

    The first run seeds ``products``, ``shelf_zones`` and ``pick_plan`` from ``tables``; later runs
    update the stored copies. ``manifest``, ``tote_lines`` and ``oversize_lines`` are partitioned by work
    date, and the manifest records the ``run_no`` that packed it (default: the next run number). Rejected
    records are appended to ``order_rejects`` and ``landed_feed_rejects``.

    Runs are atomic and idempotent: an interrupted run changes nothing, nor does repeating a completed one.
    """
    spark, spec = tables.spark, get_tote_spec(size)
    stock.seed_plan(tables["pick_plan"], store)
    if "products" not in store.tables():
        with store.publish() as out:
            out.replace("products", tables["products"])
            out.replace("shelf_zones", tables["shelf_zones"])

    checkpoint = store.mark(_CHECKPOINT_KEY, {"run_no": 0})
    staged, order_watermark = _read_new_rows(
        tables, "order_staging", checkpoint, end_date
    )
    payloads, payload_watermark = _read_new_rows(
        tables, "stock_payloads", checkpoint, end_date
    )
    if not order_watermark and not payload_watermark:
        return
    run_no = run_no or checkpoint["run_no"] + 1
    stored_masters = {name: store.read(name) for name in ("products", "shelf_zones")}
    tables = tables.with_tables(order_staging=staged, **stored_masters)
    with scratch_scope(), bounded_tasks(spark), store.publish() as out:
        run_in_parallel(
            spark,
            lambda: order_watermark and _apply_orders(out, tables, spec, run_no),
            lambda: payload_watermark
            and stock.apply_payloads(
                out, stock_feed.filter_payloads(payloads, warehouse)
            ),
            lambda: stock.write_landing_rejects(out, tables["stock_payloads"]),
        )
        out.mark(
            _CHECKPOINT_KEY,
            {**checkpoint, **order_watermark, **payload_watermark, "run_no": run_no},
        )


def compute_stored_totals(store: Store) -> DataFrame:
    """Count rows, totes and units in the stored manifest, pick plan and product master, by table and work date."""
    schema = "table_name string, work_date date, tote_id string, pick_qty long, packed_in_run int"
    df = store.spark.createDataFrame([], schema)
    for name in {"manifest", "pick_plan", "products"}.intersection(store.tables()):
        df = df.union(
            store.read(name).withColumn("table_name", lit(name)).to(df.schema)
        )
    has_totes = col("table_name") != "products"
    return df.groupBy("table_name", "work_date").agg(
        count("*").alias("row_count"),
        when(has_totes, countDistinct("tote_id")).alias("totes"),
        when(has_totes, zeroifnull(F.sum("pick_qty"))).alias("qty"),
        F.max("packed_in_run").alias("packed_in_run"),
    )


def _read_new_rows(
    tables: Warehouse, name: str, checkpoint: dict, end_date: date | None
) -> tuple[DataFrame, dict]:
    """Return the unprocessed rows and the updated watermark, which is empty if there are no new rows.

    Earlier runs processed exactly the rows at or below both the id and the date watermark, so a
    late-arriving row with an old date is still picked up.
    """
    row_id = col(_WATERMARK_COLUMNS[name][0])
    row_date = col(_WATERMARK_COLUMNS[name][1]).cast("date")
    last_id, last_date = checkpoint.get(name, (None, None))
    last_id = lit(last_id).cast("long")
    last_date = lit(last_date).cast("date")
    df = select_valid_responses(tables[name])
    if name in checkpoint:
        df = df.where((row_id > last_id) | (row_date > last_date))
    if end_date:
        df = df.where(row_date <= greatest(lit(end_date), last_date))
    watermark_exprs = [
        greatest(F.max(row_id), last_id),
        greatest(F.max(row_date), last_date).cast("string"),
    ]
    row_count, *watermark = df.agg(count("*"), *watermark_exprs).first()
    return df, {name: watermark} if row_count else {}


def _count_effective_days(lines: DataFrame) -> int:
    """Return the effective number of work dates, weighted by line count so that sparse dates contribute little."""
    daily_counts = lines.groupBy("work_date").count()
    return math.ceil(
        daily_counts.selectExpr("pow(sum(count), 2) / sum(pow(count, 2))").first()[0]
        or 0
    )


def _apply_orders(
    out: Publication, tables: Warehouse, spec: ToteSpec, run_no: int
) -> None:
    store = out.store
    validated = split.validate_orders(tables, spec, in_buckets=False)
    lines = validated.order_lines

    def repack_affected_days() -> None:
        days = collect_distinct_days(lines, "work_date")
        accepted = lines.select(*ORDER_STAGING.names, "work_date")
        staged = out.append(
            "accepted_orders",
            accepted,
            "work_date",
            is_clustered_by(accepted, "work_date"),
        )
        names = orders.store_names(lines).select("store_id", "store_name")
        if "accepted_orders" in store.tables():
            staged, names = staged.union(
                store.read("accepted_orders", days)
            ), names.union(store.read("store_names"))
        names = out.replace(
            "store_names",
            names.groupBy("store_id").agg(F.min("store_name").alias("store_name")),
        )

        orders_to_repack = split.validate_orders(
            tables.with_tables(order_staging=staged), spec
        )
        packable_count = orders_to_repack.totals["packable"].row_count
        effective_days = _count_effective_days(orders_to_repack.rows)
        oversize = packing.oversize_lines(
            orders.filter_accepted(orders_to_repack.rows), spec
        )

        def write_partitions(name: str, df: DataFrame) -> DataFrame:
            df = (
                df.withColumn("packed_in_run", lit(run_no))
                if name == "manifest"
                else df
            )
            skip_shuffle = meets_min_file_size(
                packable_count, get_shuffle_partitions(tables.spark) * effective_days
            )
            return out.replace_days(name, df, "work_date", days, skip_shuffle)

        run_in_parallel(
            tables.spark,
            lambda: split.pack_orders(
                orders_to_repack, tables["products"], write_partitions, names
            ),
            lambda: out.replace_days("oversize_lines", oversize, "work_date", days),
        )

    run_in_parallel(
        tables.spark,
        repack_affected_days,
        lambda: out.append(
            "order_rejects", orders.get_rejected_order_rows(validated.rows)
        ),
        lambda: out.append(
            "products", masters.build_new_products(tables["products"], lines)
        ),
        lambda: split.write_shelf_zones(
            out, masters.assign_zone_skus(tables["shelf_zones"], validated.rows)
        ),
    )
