"""Parse and aggregate the stock feed: JSON responses in which the receiving system reports received stock.

A *payload* is one response, and is parseable if it is a valid JSON object whose ``detail`` is an
array. An *element* is one entry of that array. A *receipt* is the latest record for a delivery
date, batch, product and store.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    exists,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from toteflow.config import DEFAULT_WAREHOUSE
from toteflow.functions import with_pushdown_barrier
from toteflow.functions.json_text import (
    STRING_TAG,
    is_json,
    parse_strict_json,
    tag_json_types,
)
from toteflow.functions.numbers import whole_number
from toteflow.functions.text import first_matching_rule, to_fixed_width, trim_codes
from toteflow.operators.skew import (
    OrderedGroups,
    preceding_max,
    lead_value,
    position,
    lag_value,
)
from toteflow.session import materialize
from toteflow.sources.feed_files import select_valid_responses

# Maps flattened feed columns to their source JSON keys. The pick quantity is the received quantity.
FEED_KEYS = {
    "batch_no": "BatchNo",
    "po_group": "POGroup",
    "product_code": "ProductCode",
    "product_name": "ProductName",
    "supplier_code": "SupplierCode",
    "supplier_name": "SupplierName",
    "store_id": "StoreID",
    "store_name": "StoreName",
    "order_qty": "OrderQty",
    "pick_qty": "ReceiveQTY",
    "receive_qty": "ReceiveQTY",
    "sup_not_ship": "SupNotShip",
    "not_pick": "NotPick",
    "not_receive": "NotReceive",
    "wh_not_ship": "WhNotShip",
    "warehouse_code": "WarehouseCode",
}
RECEIPT_KEY = ["delivery_date", "batch_no", "product_code", "store_id"]
SHORTAGE_CAUSES = ["sup_not_ship", "not_pick", "not_receive", "wh_not_ship"]

_FEED_SORT_COLUMNS = ["fetched_at", "payload_id", "element_no"]
_RECEIPT_VALUE_COLUMNS = [
    "received_qty",
    "order_qty",
    *SHORTAGE_CAUSES,
    "supplier_code",
]
_ELEMENT_SCHEMA = f"struct<{', '.join(f'{key}: string' for key in dict.fromkeys(FEED_KEYS.values()))}>"


def filter_payloads(
    payloads: DataFrame,
    warehouse: str = DEFAULT_WAREHOUSE,
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """Return the valid responses for one warehouse, optionally filtered by fetch date."""
    warehouse_payloads = select_valid_responses(payloads).where(
        col("warehouse_code") == warehouse
    )
    if dates is None:
        return warehouse_payloads
    fetch_date = col("fetched_at").cast("date")
    # The range predicate is pushed down to the scan as a timestamp filter; the IN list alone would not be.
    return warehouse_payloads.where(
        fetch_date.between(min(dates), max(dates)) & fetch_date.isin(*dates)
        if dates
        else lit(False)
    )


def element_count() -> Column:
    """Return the number of elements in ``payload``, or null if it is unparseable."""
    return array_size(_parse_detail("string"))


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add the parsed ``elements`` column if it is missing. It is null for unparseable payloads."""
    return (
        payloads
        if "elements" in payloads.columns
        else payloads.withColumn("elements", with_pushdown_barrier(_parse_elements()))
    )


def flatten_stock_feed(payloads: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode parseable payloads into one row of string values per element, passing through ``extra_columns``.

    The batch number is normalized to two characters to match the pick plan. The delivery date is
    always the fetch date, regardless of any date in the element.
    """
    elements = posexplode("elements").alias("index", "element")
    flattened_df = (
        parse_payloads(payloads)
        .select(*extra_columns, "payload_id", "fetched_at", elements)
        .selectExpr(
            *extra_columns,
            "payload_id",
            "index + 1 AS element_no",
            "fetched_at",
            "CAST(fetched_at AS date) AS delivery_date",
            *[f"element.{key} AS {name}" for name, key in FEED_KEYS.items()],
        )
    )
    return flattened_df.withColumn("batch_no", to_fixed_width("batch_no", "00", 2))


def feed_rejects(payloads: DataFrame) -> DataFrame:
    """Return unparseable payloads (as element 0) and invalid elements, each with its ``reason`` and ``raw_text``."""
    validated_df = (
        payloads if "rejects" in payloads.columns else validate_payloads(payloads)
    )
    rejects_df = validated_df.select("payload_id", "fetched_at", inline("rejects"))
    return rejects_df.select(
        "payload_id", "element_no", "fetched_at", "reason", "raw_text"
    )


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Parse payloads and replace their raw text with ``rejects``. Jobs persist the result to avoid reparsing."""

    def get_reject_reason(element: Column) -> Column:
        is_key_missing = (
            element["BatchNo"].isNull()
            | element["ProductCode"].isNull()
            | element["StoreID"].isNull()
        )
        return first_matching_rule(
            missing_key=is_key_missing,
            bad_quantity=whole_number(element["ReceiveQTY"]).isNull(),
        )

    def build_reject(element_no: Column, reason: Column, raw_text: Column) -> Column:
        return struct(
            element_no.alias("element_no"),
            reason.alias("reason"),
            raw_text.alias("raw_text"),
        )

    validated_df = parse_payloads(payloads).withColumn(
        "faults", with_pushdown_barrier(transform("elements", get_reject_reason))
    )
    payload_reject = build_reject(
        lit(0),
        when(is_json("payload"), "no_detail").otherwise("bad_json"),
        col("payload"),
    )
    element_results = transform(
        arrays_zip("faults", _parse_detail("string").alias("text")),
        lambda pair, index: build_reject(index + 1, pair["faults"], pair["text"]),
    )
    element_rejects = F.filter(
        element_results, lambda result: result["reason"].isNotNull()
    )
    rejects = when(isnull("faults"), array(payload_reject)).when(
        exists("faults", isnotnull), element_rejects
    )
    return validated_df.withColumn("rejects", with_pushdown_barrier(rejects)).drop(
        "payload", "faults"
    )


def get_valid_elements(feed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return flattened feed rows with a complete key and an integer received quantity, with quantities parsed."""
    quantity_exprs = {
        name: whole_number(name) for name in ["order_qty", *SHORTAGE_CAUSES]
    }
    typed_df = feed.withColumns(
        {"received_qty": whole_number("pick_qty"), **quantity_exprs}
    )
    valid_df = typed_df.dropna(subset=[*RECEIPT_KEY, "received_qty"])
    valid_df = valid_df.select(
        *extra_columns, *RECEIPT_KEY, *_RECEIPT_VALUE_COLUMNS, *_FEED_SORT_COLUMNS
    )
    return trim_codes(valid_df, "batch_no", "product_code", "store_id", "supplier_code")


def get_latest_receipts(feed: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest valid element and the ``versions`` count per key. A poll that omits a key leaves it unchanged."""
    return merge_receipts(
        get_valid_elements(feed, *extra_keys).withColumn("versions", lit(1)),
        *extra_keys,
    )


def merge_receipts(receipts: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate receipts from separate parts of the feed, keeping the latest per key and summing ``versions``."""
    group_keys = [*extra_keys, *RECEIPT_KEY]
    merged_df = receipts.groupBy(group_keys).agg(
        F.max(struct(*_FEED_SORT_COLUMNS, *_RECEIPT_VALUE_COLUMNS)).alias("last"),
        F.sum("versions").alias("versions"),
    )
    return merged_df.select(
        *group_keys,
        *[f"last.{name}" for name in _RECEIPT_VALUE_COLUMNS + _FEED_SORT_COLUMNS],
        "versions",
    )


def compute_receipt_updates(receipts: DataFrame, new_elements: DataFrame) -> DataFrame:
    """Compute the updates to ``receipts`` from new ``get_valid_elements`` rows, applied in payload id order.

    Returns one row per key and payload whose version is newer than all preceding ones. ``previous_qty``
    is the ``received_qty`` of the key's previous update, or null for its first update.
    """

    def build_version(is_stored: bool) -> Column:
        """Build a struct that sorts by recency. Stored versions win ties, so a replayed payload yields no update."""
        return struct(
            *_FEED_SORT_COLUMNS, lit(is_stored).alias("is_stored"), "received_qty"
        )

    new_versions = new_elements.groupBy(*RECEIPT_KEY, "payload_id").agg(
        F.max(build_version(False)).alias("word")
    )
    versions = new_versions.unionByName(
        receipts.select(*RECEIPT_KEY, build_version(True).alias("word")),
        allowMissingColumns=True,
    )
    with_previous_df = OrderedGroups(
        materialize(versions), RECEIPT_KEY, ["payload_id"]
    ).annotate(standing=preceding_max("word"))
    return with_previous_df.where(
        "NOT word.is_stored AND (standing IS NULL OR word > standing)"
    ).selectExpr(
        *RECEIPT_KEY,
        "payload_id",
        "word.received_qty",
        "if(standing.is_stored, NULL, standing.received_qty) AS previous_qty",
    )


def receiving_progress(receipts: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the received quantity, outstanding quantity and number of fully supplied stores per day and batch."""
    group_keys = [*extra_keys, "delivery_date", "batch_no"]
    store_totals = receipts.groupBy(*group_keys, "store_id").agg(
        count("*").alias("receipts"),
        F.sum("received_qty").alias("received_qty"),
        expr("sum(greatest(bigint(order_qty) - received_qty, 0)) AS open_qty"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    store_progress = store_totals.selectExpr(
        "*", "1 AS stores", "int(open_qty = 0) AS complete_stores"
    )
    return merge_receiving_progress(store_progress, *extra_keys)


def merge_receiving_progress(
    partial_progress: DataFrame, *extra_keys: str
) -> DataFrame:
    """Merge partial ``receiving_progress`` aggregates computed over disjoint sets of stores."""
    sums = [
        F.sum(name).alias(name)
        for name in (
            "receipts",
            "stores",
            "complete_stores",
            "received_qty",
            "open_qty",
        )
    ]
    last_fetched_at = F.max("last_fetched_at").alias("last_fetched_at")
    return partial_progress.groupBy(*extra_keys, "delivery_date", "batch_no").agg(
        *sums, last_fetched_at
    )


def build_feed_change_log(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 change log: each key's initial received quantity and every change, with validity periods."""
    elements = materialize(
        get_valid_elements(feed).select(
            *RECEIPT_KEY, *_FEED_SORT_COLUMNS, "received_qty"
        )
    )
    history = OrderedGroups(elements, RECEIPT_KEY, _FEED_SORT_COLUMNS)
    changes = history.with_measures(previous_qty=lag_value("received_qty")).where(
        "NOT previous_qty <=> received_qty"
    )
    change_log = changes.annotate(
        change_no=position(), valid_to=lead_value("fetched_at")
    )
    return change_log.selectExpr(
        *RECEIPT_KEY,
        "CAST(change_no AS int) AS change_no",
        "previous_qty",
        "received_qty",
        "fetched_at AS valid_from",
        "valid_to",
    )


def compute_supplier_fill_rate(receipts: DataFrame) -> DataFrame:
    """Compute the fill rate per supplier and day, with shortages broken down by cause.

    Each receipt is capped at its ordered quantity, so a surplus of one product cannot offset a shortage of another.
    """
    totals = (
        receipts.where("order_qty > 0")
        .groupBy("delivery_date", "supplier_code")
        .agg(
            count("*").alias("receipts"),
            expr("count_if(received_qty < order_qty) AS short_receipts"),
            F.sum("order_qty").alias("ordered_qty"),
            expr("sum(greatest(0, least(received_qty, order_qty))) AS filled_qty"),
            *[zeroifnull(F.sum(cause)).alias(cause) for cause in SHORTAGE_CAUSES],
        )
    )
    return totals.selectExpr(
        *[name for name in totals.columns if name not in SHORTAGE_CAUSES],
        "filled_qty / ordered_qty AS fill_rate",
        *SHORTAGE_CAUSES,
        f"ordered_qty - filled_qty - {' - '.join(SHORTAGE_CAUSES)} AS unexplained_qty",
    )


def _parse_detail(element_type: str) -> Column:
    return parse_strict_json("payload", f"struct<detail: array<{element_type}>>")[
        "detail"
    ]


def _parse_elements() -> Column:
    """Parse a payload's elements into structs; return null if it is unparseable."""
    # A single non-object element fails the direct parse. Only then fall back to parsing each element separately.
    # A string's content can look like an object, so a type-tagged copy identifies the actual objects.
    fallback_elements = zip_with(
        _parse_detail("string"),
        parse_strict_json(
            tag_json_types("payload"), f"struct<{STRING_TAG}detail: array<string>>"
        )[f"{STRING_TAG}detail"],
        lambda text, tagged_text: when(
            tagged_text.startswith("{"), parse_strict_json(text, _ELEMENT_SCHEMA)
        ),
    )
    return coalesce(_parse_detail(_ELEMENT_SCHEMA), fallback_elements)
