"""Update the pick plan with received quantities.

Receipts are joined to plan rows on date, batch, product and store. Within each key, plan rows are
*ranked* by tote id (nulls last), then by row id.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    row_number,
    rtrim,
    when,
    zeroifnull,
)

from toteflow.config import SMALL_TOTE, ToteSpec
from toteflow.functions.numbers import unsigned_number
from toteflow.functions.text import first_matching_rule, trim_codes
from toteflow.operators.masters import build_product_master
from toteflow.operators.packing import pack_totes, get_packable_lines, pick_path_order
from toteflow.operators.skew import OrderedGroups, lead_value, join_lookup, running_sum
from toteflow.operators.stock_feed import RECEIPT_KEY
from toteflow.schemas import PICK_PLAN
from toteflow.session import materialize

PREVIOUS_QTY_PREFIX = "QtyOld "

_CODE_COLUMNS = ["batch_no", "product_code", "store_id"]
_JOIN_KEY = ["work_date", *[f"trimmed_{code}" for code in _CODE_COLUMNS]]
_CORRECTION_COLUMNS = [
    "payload_id",
    "plan_row_id",
    "work_date",
    "store_id",
    "tote_id",
    "product_code",
    "qty_before",
    "qty_after",
    "product_size_od",
]


def sync_plan(
    plan: DataFrame, receipts: DataFrame, zero_through: int | None = 3
) -> DataFrame:
    """Assign each received quantity to its first plan row, and zero the rows ranked 2 to ``zero_through``.

    Later rows keep their quantity, so the established default overcounts a product that spans four
    or more totes; ``None`` zeroes them all. A matched row with a blank size note records its
    previous quantity there, which makes the sync safe to rerun. The result also includes
    ``planned_qty`` (the quantity before the sync) and ``has_receipt``.
    """
    return _apply_corrections(
        *_allocate_to_first_rows(
            plan, _prepare_receipts_for_join(receipts), zero_through
        )
    )


def plan_corrections(
    plan: DataFrame, updates: DataFrame, zero_through: int | None = 3
) -> DataFrame:
    """Return the corrections for pickers if ``sync_plan`` runs after each update from ``compute_receipt_updates``.

    The result has one row per payload and plan row whose quantity or note changes, with ``qty_before``
    and ``qty_after``. Only a key's first update can zero rows or write notes. Later updates change only
    the quantity of its first row, so they are never joined to all rows of the key.
    """
    # The updates and the initial corrections are each used twice; materialize them to avoid repeating their shuffles.
    updates = materialize(updates)
    initial_updates = _prepare_receipts_for_join(
        updates.where("previous_qty IS NULL"), "payload_id"
    ).hint("merge")
    joined_df, pick_qty = _allocate_to_first_rows(plan, initial_updates, zero_through)
    correction_exprs = {
        "qty_before": col("pick_qty"),
        "qty_after": pick_qty,
        "product_size_od": _previous_qty_note(),
    }
    initial_corrections = joined_df.withColumns(
        {**correction_exprs, "note_before": col("product_size_od")}
    ).where("payload_id IS NOT NULL")
    is_changed = "NOT (qty_before <=> qty_after AND note_before <=> product_size_od) AS is_changed"
    is_first = "plan_row_id = first_row AS is_first"
    initial_corrections = materialize(
        initial_corrections.selectExpr(
            *_CORRECTION_COLUMNS, "batch_no", is_changed, is_first
        )
    )
    # Like the initial updates, these grow with the plan, so avoid a broadcast however well their files compress.
    first_rows = _with_join_key(initial_corrections.where("is_first")).hint("merge")

    later_updates = _prepare_receipts_for_join(
        updates.where("previous_qty != received_qty"), "previous_qty", "payload_id"
    )
    update_columns = ["qty_after", "qty_before", "payload_id"]
    later_corrections = join_lookup(
        later_updates.toDF(*_JOIN_KEY, *update_columns),
        first_rows.drop(*update_columns),
        _JOIN_KEY,
        "inner",
    )
    return (
        initial_corrections.where("is_changed")
        .select(_CORRECTION_COLUMNS)
        .union(later_corrections.select(_CORRECTION_COLUMNS))
    )


def allocate_receipts(plan: DataFrame, receipts: DataFrame) -> DataFrame:
    """Allocate received units to plan rows in rank order, filling each up to its planned quantity.

    Any surplus goes to the last row, so the received total is preserved. Negative and null quantities
    count as 0. The result has the same columns as ``sync_plan``.
    """
    keyed_df = _with_join_key(plan).withColumn("room", expr("greatest(pick_qty, 0)"))
    ranked_df = OrderedGroups(keyed_df, _JOIN_KEY, _rank_order()).annotate(
        room_so_far=running_sum("room"), next_row=lead_value("plan_row_id")
    )
    joined_df = join_lookup(ranked_df, _prepare_receipts_for_join(receipts), _JOIN_KEY)
    remaining_qty = expr("greatest(received_qty - (room_so_far - room), 0)")
    allocated_qty = (
        when(isnull("received_qty"), col("pick_qty"))
        .when(isnull("next_row"), remaining_qty)
        .otherwise(least("room", remaining_qty))
    )
    return _apply_corrections(joined_df, allocated_qty.cast("int"))


def reconcile_plan(synced_plan: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return planned, received and synced units per key in either input, with a ``status`` of received versus planned."""
    group_keys = ["work_date", *_CODE_COLUMNS]
    planned_df = trim_codes(
        synced_plan.dropna(subset=group_keys), *_CODE_COLUMNS
    ).select(*group_keys, "plan_row_id", "planned_qty", "pick_qty")
    received_df = receipts.select(*RECEIPT_KEY, "received_qty").withColumnRenamed(
        "delivery_date", "work_date"
    )
    totals = (
        planned_df.unionByName(received_df, allowMissingColumns=True)
        .groupBy(group_keys)
        .agg(
            count("plan_row_id").alias("plan_rows"),
            zeroifnull(F.sum("planned_qty")).alias("planned_qty"),
            F.max("received_qty").alias("received_qty"),
            zeroifnull(F.sum("pick_qty")).alias("synced_qty"),
        )
    )
    status = first_matching_rule(
        plan_only=isnull("received_qty"),
        feed_only=expr("plan_rows = 0"),
        short=expr("received_qty < planned_qty"),
        equal=expr("received_qty = planned_qty"),
    )
    return totals.withColumn("status", status.otherwise("over"))


def find_overweight_totes(
    synced_plan: DataFrame, products: DataFrame, spec: ToteSpec = SMALL_TOTE
) -> DataFrame:
    """Return totes that gained weight in the sync and exceed the weight limit. Unknown weights count as 0."""
    plan_rows = trim_codes(
        synced_plan.dropna(subset=["work_date", "tote_id"]), "tote_id", "product_code"
    )
    weights = build_product_master(products).select("product_code", "unit_weight_kg")
    totes = (
        join_lookup(plan_rows, weights, ["product_code"])
        .groupBy("work_date", "tote_id")
        .agg(
            count("*").alias("plan_rows"),
            expr("count_if(NOT planned_qty <=> pick_qty) AS changed_rows"),
            expr("coalesce(sum(unit_weight_kg * planned_qty), 0) AS planned_kg"),
            expr("coalesce(sum(unit_weight_kg * pick_qty), 0) AS synced_kg"),
        )
    )
    return totes.where(
        col("synced_kg") > greatest("planned_kg", lit(spec.max_weight_kg))
    )


def repack_plan(
    synced_plan: DataFrame,
    products: DataFrame,
    pick_locations: DataFrame,
    spec: ToteSpec = SMALL_TOTE,
) -> DataFrame:
    """Repack a synced plan into new totes, after aggregating it to one line per day, store and product."""
    group_keys = ["work_date", "store_id", "product_code"]
    normalized_df = trim_codes(synced_plan, "product_code").withColumn(
        "store_id", unsigned_number("store_id").cast("string")
    )
    totals = materialize(
        normalized_df.dropna(subset=[*group_keys, "pick_qty"])
        .groupBy(group_keys)
        .agg(F.sum("pick_qty").alias("pick_qty"))
    )
    lines = get_packable_lines(totals, products, pick_locations, spec)
    return pack_totes(lines, spec, order=pick_path_order("product_code")).select(
        *group_keys, "box", "category", "qty"
    )


def _allocate_to_first_rows(
    plan: DataFrame, received_df: DataFrame, zero_through: int | None
) -> tuple[DataFrame, Column]:
    """Return the plan joined to ``received_df`` and each key's ``first_row``, and the synced quantity expression."""
    keyed_df = _with_join_key(plan)
    # Filtering on rank lets Spark limit the rows per key before the shuffle, so hot keys cause no skew.
    rank = row_number().over(Window.partitionBy(_JOIN_KEY).orderBy(_rank_order()))
    top_ranked_df = (
        keyed_df.withColumn("rank", rank)
        .where(col("rank") <= (zero_through or 1))
        .groupBy(_JOIN_KEY)
        .agg(
            min_by("plan_row_id", "rank").alias("first_row"),
            collect_list("plan_row_id").alias("top_rows"),
        )
    )
    should_zero_sql = (
        "first_row IS NOT NULL"
        if zero_through is None
        else "array_contains(top_rows, plan_row_id)"
    )
    synced_qty_sql = f"CASE WHEN plan_row_id = first_row THEN received_qty WHEN {should_zero_sql} THEN 0 ELSE pick_qty END"
    return join_lookup(
        keyed_df, top_ranked_df.join(received_df, _JOIN_KEY), _JOIN_KEY
    ), expr(synced_qty_sql)


def _with_join_key(plan: DataFrame) -> DataFrame:
    return plan.withColumns({f"trimmed_{code}": rtrim(code) for code in _CODE_COLUMNS})


def _prepare_receipts_for_join(receipts: DataFrame, *extra_columns: str) -> DataFrame:
    return receipts.select(*RECEIPT_KEY, "received_qty", *extra_columns).toDF(
        *_JOIN_KEY, "received_qty", *extra_columns
    )


def _rank_order() -> list:
    return [isnull("tote_id"), "tote_id", "plan_row_id"]


def _previous_qty_note() -> Column:
    is_first_sync = expr("received_qty IS NOT NULL AND rtrim(product_size_od) = ''")
    note = concat(lit(PREVIOUS_QTY_PREFIX), col("pick_qty").cast("string"))
    return when(is_first_sync, note).otherwise(col("product_size_od"))


def _apply_corrections(joined_df: DataFrame, pick_qty: Column) -> DataFrame:
    correction_exprs = {
        "product_size_od": _previous_qty_note(),
        "pick_qty": pick_qty,
        "planned_qty": col("pick_qty"),
        "has_receipt": isnotnull("received_qty"),
    }
    return joined_df.withColumns(correction_exprs).select(
        *PICK_PLAN.names, "planned_qty", "has_receipt"
    )
