"""DuckDB SQL equivalents of the stock feed and pick plan queries."""

from toteflow.queries.orders_sql import PRODUCT_MASTER_SQL, validated_pack_lines_sql
from toteflow.queries.packing_sql import allocations_sql, pack_lines_sql

_RECEIPT_KEY = "delivery_date, batch_no, product_code, store_id"


def as_int_sql(expr: str) -> str:
    """Build SQL that casts a string expression to INT, or yields null if it is not an integer."""
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN try_cast({expr} AS INT) END"


PARSED_PAYLOADS_SQL = """
SELECT *, CASE WHEN json_type(document, '$.detail') = 'ARRAY' THEN json_extract(document, '$.detail[*]') END AS elements
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS document FROM stock_payloads)
"""

STOCK_FEED_SQL = f"""
SELECT payload_id, element_no::INT AS element_no, fetched_at, fetched_at::DATE AS delivery_date,
       right('00' || (e ->> 'BatchNo'), 2) AS batch_no, e ->> 'POGroup' AS po_group,
       e ->> 'ProductCode' AS product_code, e ->> 'ProductName' AS product_name,
       e ->> 'SupplierCode' AS supplier_code, e ->> 'SupplierName' AS supplier_name,
       e ->> 'StoreID' AS store_id, e ->> 'StoreName' AS store_name, e ->> 'OrderQty' AS order_qty,
       e ->> 'ReceiveQTY' AS pick_qty, e ->> 'ReceiveQTY' AS receive_qty, e ->> 'SupNotShip' AS sup_not_ship,
       e ->> 'NotPick' AS not_pick, e ->> 'NotReceive' AS not_receive, e ->> 'WhNotShip' AS wh_not_ship,
       e ->> 'WarehouseCode' AS warehouse_code
FROM (
    SELECT payload_id, fetched_at, unnest(elements) AS e, generate_subscripts(elements, 1) AS element_no
    FROM ({PARSED_PAYLOADS_SQL})
    WHERE warehouse_code = 'FC01'
)
"""

FEED_REJECTS_SQL = f"""
SELECT payload_id, 0 AS element_no, fetched_at, if(document IS NULL, 'bad_json', 'no_detail') AS reason
FROM ({PARSED_PAYLOADS_SQL})
WHERE warehouse_code = 'FC01' AND elements IS NULL
UNION ALL
SELECT payload_id, element_no, fetched_at,
       if(batch_no || product_code || store_id IS NULL, 'missing_key', 'bad_quantity')
FROM ({STOCK_FEED_SQL})
WHERE batch_no || product_code || store_id IS NULL OR {as_int_sql("pick_qty")} IS NULL
"""

VALID_ELEMENTS_SQL = f"""
SELECT delivery_date, rtrim(batch_no, ' ') AS batch_no, rtrim(product_code, ' ') AS product_code,
       rtrim(store_id, ' ') AS store_id, {as_int_sql("pick_qty")} AS received_qty, {as_int_sql("order_qty")} AS order_qty,
       {as_int_sql("sup_not_ship")} AS sup_not_ship, {as_int_sql("not_pick")} AS not_pick,
       {as_int_sql("not_receive")} AS not_receive, {as_int_sql("wh_not_ship")} AS wh_not_ship,
       rtrim(supplier_code, ' ') AS supplier_code, fetched_at, payload_id, element_no
FROM ({STOCK_FEED_SQL})
WHERE batch_no || product_code || store_id IS NOT NULL AND received_qty IS NOT NULL
"""

LATEST_RECEIPTS_SQL = f"""
SELECT * EXCLUDE (element_no), count(*) OVER (PARTITION BY {_RECEIPT_KEY}) AS versions
FROM ({VALID_ELEMENTS_SQL})
QUALIFY row_number() OVER (PARTITION BY {_RECEIPT_KEY} ORDER BY fetched_at DESC, payload_id DESC, element_no DESC) = 1
"""

FEED_CHANGES_SQL = f"""
WITH steps AS (
    SELECT *, lag(received_qty) OVER (PARTITION BY {_RECEIPT_KEY} ORDER BY fetched_at, payload_id, element_no) AS previous_qty
    FROM ({VALID_ELEMENTS_SQL})
)
SELECT {_RECEIPT_KEY}, (row_number() OVER in_order)::INT AS change_no, previous_qty, received_qty,
       fetched_at AS valid_from, lead(fetched_at) OVER in_order AS valid_to
FROM steps
WHERE previous_qty IS DISTINCT FROM received_qty
WINDOW in_order AS (PARTITION BY {_RECEIPT_KEY} ORDER BY fetched_at, payload_id, element_no)
"""

FILL_RATE_SQL = f"""
SELECT *, (ordered_qty - filled_qty - sup_not_ship - not_pick - not_receive - wh_not_ship) AS unexplained_qty
FROM (
    SELECT delivery_date, supplier_code, count(*) AS receipts,
           count(*) FILTER (received_qty < order_qty) AS short_receipts, sum(order_qty)::BIGINT AS ordered_qty,
           sum(least(greatest(received_qty, 0), order_qty))::BIGINT AS filled_qty,
           filled_qty / ordered_qty AS fill_rate,
           sum(coalesce(sup_not_ship, 0))::BIGINT AS sup_not_ship, sum(coalesce(not_pick, 0))::BIGINT AS not_pick,
           sum(coalesce(not_receive, 0))::BIGINT AS not_receive, sum(coalesce(wh_not_ship, 0))::BIGINT AS wh_not_ship
    FROM ({LATEST_RECEIPTS_SQL})
    WHERE order_qty > 0
    GROUP BY delivery_date, supplier_code
)
"""

RANKED_PLAN_SQL = f"""
SELECT plan.*, received_qty, greatest(coalesce(pick_qty, 0), 0) AS room, row_number() OVER ranks AS rank,
       sum(room) OVER ranks - room AS room_before, lead(plan_row_id) OVER ranks IS NULL AS is_last
FROM pick_plan AS plan
LEFT JOIN ({LATEST_RECEIPTS_SQL}) AS receipt
       ON delivery_date = work_date AND receipt.batch_no = rtrim(plan.batch_no, ' ')
      AND receipt.product_code = rtrim(plan.product_code, ' ') AND receipt.store_id = rtrim(plan.store_id, ' ')
WINDOW ranks AS (
    PARTITION BY delivery_date, receipt.batch_no, receipt.product_code, receipt.store_id
    ORDER BY tote_id NULLS LAST, plan_row_id
)
"""


def _build_synced_plan_sql(zero_condition: str) -> str:
    return f"""
SELECT plan_row_id, work_date, batch_no, store_id, tote_id, product_code,
       CASE WHEN received_qty IS NULL THEN pick_qty WHEN rank = 1 THEN received_qty WHEN {zero_condition} THEN 0
            ELSE pick_qty END AS pick_qty,
       if(received_qty IS NOT NULL AND regexp_full_match(product_size_od, ' *'),
          'QtyOld ' || pick_qty::VARCHAR, product_size_od) AS product_size_od
FROM ({RANKED_PLAN_SQL})
"""


SYNCED_PLAN_SQL = _build_synced_plan_sql("rank <= 3")
FULLY_SYNCED_PLAN_SQL = _build_synced_plan_sql("rank > 1")

ALLOCATED_PLAN_SQL = f"""
SELECT plan_row_id, received_qty IS NOT NULL AS has_receipt, pick_qty AS planned_qty,
       CASE WHEN received_qty IS NULL THEN pick_qty WHEN received_qty <= room_before THEN 0
            WHEN is_last OR received_qty < room_before + room THEN received_qty - room_before
            ELSE room END::INT AS pick_qty
FROM ({RANKED_PLAN_SQL})
"""

_PLAN_COMPARISON_SQL = f"""
SELECT work_date, rtrim(batch_no, ' ') AS batch_no, rtrim(product_code, ' ') AS product_code,
       rtrim(store_id, ' ') AS store_id, rtrim(tote_id, ' ') AS tote_id, planned, pick_qty AS synced
FROM ({SYNCED_PLAN_SQL}) JOIN (SELECT plan_row_id, pick_qty AS planned FROM pick_plan) USING (plan_row_id)
"""

RECONCILIATION_SQL = f"""
WITH planned AS (
    SELECT work_date AS delivery_date, batch_no, product_code, store_id,
           count(*) AS row_count, sum(planned) AS planned, sum(synced) AS synced
    FROM ({_PLAN_COMPARISON_SQL})
    WHERE work_date IS NOT NULL AND batch_no || product_code || store_id IS NOT NULL
    GROUP BY work_date, batch_no, product_code, store_id
)
SELECT delivery_date AS work_date, batch_no, product_code, store_id, coalesce(row_count, 0) AS plan_rows,
       coalesce(planned, 0)::BIGINT AS planned_qty, received_qty, coalesce(synced, 0)::BIGINT AS synced_qty,
       CASE WHEN row_count IS NULL THEN 'feed_only' WHEN received_qty IS NULL THEN 'plan_only'
            ELSE ['short', 'equal', 'over'][2 + sign(received_qty - planned_qty)] END AS status
FROM planned FULL JOIN ({LATEST_RECEIPTS_SQL}) USING ({_RECEIPT_KEY})
"""

TOTES_OVER_LIMIT_SQL = f"""
SELECT work_date, tote_id, count(*) AS plan_rows, count(*) FILTER (planned IS DISTINCT FROM synced) AS changed_rows,
       coalesce(sum(unit_weight_kg::DECIMAL(28, 3) * planned), 0) AS planned_kg,
       coalesce(sum(unit_weight_kg::DECIMAL(28, 3) * synced), 0) AS synced_kg
FROM ({_PLAN_COMPARISON_SQL}) LEFT JOIN ({PRODUCT_MASTER_SQL}) USING (product_code)
WHERE work_date IS NOT NULL AND tote_id IS NOT NULL
GROUP BY work_date, tote_id
HAVING synced_kg > 22 AND synced_kg > planned_kg
"""

_SYNCED_LINES_SQL = f"""
SELECT work_date, try_cast(store_id AS INT)::VARCHAR AS store, rtrim(product_code, ' ') AS code,
       sum(pick_qty)::BIGINT AS pick_qty
FROM ({SYNCED_PLAN_SQL})
WHERE work_date IS NOT NULL AND regexp_full_match(store_id, ' *[0-9]+ *')
GROUP BY work_date, store, code
"""

_SYNCED_ORDER_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY code, work_date, store) AS line_id, work_date, store AS store_id,
       code AS product_code, pick_qty, NULL::VARCHAR AS reason
FROM ({_SYNCED_LINES_SQL})
"""

REPACKED_PLAN_SQL = f"""
SELECT work_date, store_id, product_code, box, category, qty
FROM ({allocations_sql(pack_lines_sql(validated_pack_lines_sql(rows=_SYNCED_ORDER_ROWS_SQL)))})
"""
