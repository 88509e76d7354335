"""DuckDB SQL equivalents of the order and master data queries."""

from toteflow.queries.archive_sql import PICKS_SQL


def parse_decimal_sql(expr: str, decimal_type: str) -> str:
    """Build SQL that casts a plain, optionally signed decimal string to ``decimal_type``; other input yields null."""
    is_plain_decimal = (
        f"regexp_full_match({expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *')"
    )
    return f"CASE WHEN {is_plain_decimal} THEN try_cast(trim({expr}, ' ') AS {decimal_type}) END"


PRODUCT_MASTER_SQL = """
SELECT * REPLACE (rtrim(product_code, ' ') AS product_code, rtrim(category, ' ') AS category),
       CAST(round(weight_g::DECIMAL(30, 3) * 0.001, 3) AS DECIMAL(18, 3)) AS unit_weight_kg
FROM products
WHERE product_row IN (
    SELECT min(product_row) FROM products WHERE product_code IS NOT NULL GROUP BY rtrim(product_code, ' ')
)
"""

VALIDATED_ORDER_ROWS_SQL = f"""
WITH years AS (
    SELECT *, CASE WHEN regexp_matches(col6, '(?s)^[0-9][0-9].[0-9][0-9].[0-9][0-9]')
                   THEN try_cast(col6[7:8] AS INT) END AS yy
    FROM order_staging
), typed AS (
    SELECT line_id,
           try_strptime((2000 + yy - if(yy >= 43, 43, 0))::VARCHAR || '-' || col6[4:5] || '-' || col6[1:2],
                        '%Y-%m-%d')::DATE AS work_date,
           col1 AS shift_no, col2 AS shift_name, col3 AS route_no, rtrim(col4, ' ') AS store_id,
           col5 AS store_name, col6 AS delivery_date, col7 AS line_no, rtrim(col8, ' ') AS shelf_location,
           rtrim(col9, ' ') AS product_code, col10 AS product_name, col11 AS product_size,
           trim(col12, ' ') AS product_size_od,
           {parse_decimal_sql("col13", "DECIMAL(18, 3)")} AS unit_weight_g,
           {parse_decimal_sql("col14", "DECIMAL(18, 2)")} AS unit_width,
           {parse_decimal_sql("col15", "DECIMAL(18, 2)")} AS unit_length,
           {parse_decimal_sql("col16", "DECIMAL(18, 2)")} AS unit_height,
           {parse_decimal_sql("col17", "DECIMAL(18, 2)")} AS pick_qty
    FROM years
)
SELECT *, CASE
    WHEN contains(upper(delivery_date), 'DELIVERY_DATE') THEN 'header'
    WHEN work_date IS NULL THEN 'bad_date'
    WHEN coalesce(pick_qty, 0) <= 0 THEN 'bad_quantity'
    WHEN product_code LIKE '18%' AND store_id IN (
        SELECT rtrim(store_id, ' ') FROM store_routes WHERE lower(rtrim(store_type, ' ')) = 'on shelf'
    ) THEN 'on_shelf'
END AS reason
FROM typed
"""

CLEAN_ORDER_LINES_SQL = (
    f"SELECT * EXCLUDE (reason) FROM ({VALIDATED_ORDER_ROWS_SQL}) WHERE reason IS NULL"
)


def validated_pack_lines_sql(
    capacity_column: str = "units_per_small",
    tote_volume: int = 350_000,
    rows: str = VALIDATED_ORDER_ROWS_SQL,
) -> str:
    """Build SQL that adds packing attributes and a rejection reason to validated order rows.

    ``tote_volume`` is in units of 0.0000001 cubic metres.
    """
    return f"""
WITH places AS (
    SELECT rtrim(product_code, ' ') AS code, coalesce(rtrim(pick_loc, ' '), '1') AS loc,
           coalesce(pick_zone, 999) AS zone_no
    FROM pick_locations
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY loc, zone_no) = 1
), enriched AS (
    SELECT line_id, work_date, line.product_code, line.reason AS earlier_reason, pick_qty,
           CASE WHEN regexp_full_match(store_id, ' *[0-9]+') THEN try_cast(store_id AS INT) END AS store_id,
           product_row, category, weight_g, unit_weight_kg,
           coalesce(loc, '1') AS pick_loc, coalesce(zone_no, 999) AS pick_zone,
           CASE WHEN coalesce({capacity_column}, 1) > 0 THEN round({tote_volume} / coalesce({capacity_column}, 1))::INT END AS ticks,
           try_cast(trunc(pick_qty) AS INT) AS qty
    FROM ({rows}) AS line
    LEFT JOIN ({PRODUCT_MASTER_SQL}) AS master ON master.product_code = line.product_code
    LEFT JOIN places ON code = line.product_code
)
SELECT *, CAST(ticks * 0.0000001 AS DECIMAL(18, 7)) AS unit_volume_m3, CASE
    WHEN earlier_reason IS NOT NULL THEN earlier_reason
    WHEN coalesce(qty, 0) < 1 THEN 'bad_units'
    WHEN store_id IS NULL THEN 'bad_store'
    WHEN product_row IS NULL THEN 'unknown_product'
    WHEN category IS NULL THEN 'no_category'
    WHEN coalesce(ticks, 0) = 0 THEN 'bad_volume'
    WHEN weight_g < 0 THEN 'negative_weight'
END AS reason
FROM enriched
"""


ORDER_LINE_REJECTS_SQL = f"""
SELECT line_id, reason, file_name, col4, col6, col9, col17
FROM ({validated_pack_lines_sql()}) JOIN order_staging USING (line_id)
WHERE reason IS NOT NULL
"""

UNPACKABLE_PRODUCTS_SQL = f"""
SELECT product_code, reason, count(*) AS order_lines, sum(qty)::BIGINT AS units, count(DISTINCT store_id) AS stores,
       min(work_date) AS first_date
FROM ({validated_pack_lines_sql()})
WHERE earlier_reason IS NULL AND reason NOT IN ('bad_units', 'bad_store')
GROUP BY product_code, reason
"""

NEW_PRODUCTS_SQL = f"""
SELECT DISTINCT product_code, rtrim(product_name, ' ') AS product_name, unit_weight_g AS weight_g,
       NULL::VARCHAR AS barcode, NULL::VARCHAR AS category, 0 AS po
FROM ({CLEAN_ORDER_LINES_SQL}) AS line
WHERE product_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products WHERE rtrim(products.product_code, ' ') = line.product_code)
"""

ZONE_SKUS_SQL = """
WITH latest AS (
    SELECT rtrim(col8, ' ') AS location, rtrim(col9, ' ') AS code, line_id
    FROM order_staging
    WHERE NOT contains(upper(col6), 'DELIVERY_DATE')
    QUALIFY row_number() OVER (PARTITION BY location ORDER BY line_id DESC) = 1
)
SELECT shelf_location, sku AS old_sku, if(line_id IS NULL, sku, code) AS sku, line_id
FROM shelf_zones LEFT JOIN latest ON location = rtrim(shelf_location, ' ')
"""

STORE_NAMES_SQL = f"""
SELECT store_id, min(rtrim(store_name, ' ')) AS store_name,
       count(DISTINCT rtrim(store_name, ' ')) AS name_count, count(*) AS line_count
FROM ({CLEAN_ORDER_LINES_SQL})
WHERE store_id IS NOT NULL AND store_name IS NOT NULL
GROUP BY store_id
"""

RUN_DATES_SQL = f"""
SELECT file_name, coalesce(min(work_date), min(loaded_at)::DATE) AS run_date, max(work_date) AS last_date,
       count(DISTINCT work_date) AS work_dates, count(*) AS staged_rows, count(work_date) AS accepted_rows
FROM order_staging LEFT JOIN ({CLEAN_ORDER_LINES_SQL}) USING (line_id)
GROUP BY file_name
"""

KEY_VIOLATIONS_SQL = """
SELECT table_name, key_value, count(*) AS copies
FROM (
    SELECT 'products' AS table_name, rtrim(product_code, ' ') AS key_value FROM products
    UNION ALL SELECT 'pick_locations', rtrim(product_code, ' ') FROM pick_locations
    UNION ALL SELECT 'store_routes', rtrim(store_id, ' ') FROM store_routes
    UNION ALL SELECT 'shelf_zones', rtrim(shelf_location, ' ') FROM shelf_zones
    UNION ALL SELECT 'order_staging', rtrim(col6, ' ') || '|' || rtrim(col4, ' ') || '|' || rtrim(col9, ' ')
                                      || '|' || rtrim(col7, ' ') || '|' || rtrim(col17, ' ')
              FROM order_staging WHERE NOT contains(upper(col6), 'DELIVERY_DATE')
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
"""

WEIGHT_MISMATCHES_SQL = f"""
WITH in_files AS (
    SELECT product_code, count(*) AS line_count,
           list(unit_weight_g ORDER BY unit_weight_g)[(count(*) + 1) // 2] AS file_weight_g
    FROM ({CLEAN_ORDER_LINES_SQL})
    WHERE unit_weight_g > 0
    GROUP BY product_code
)
SELECT product_code, line_count, file_weight_g, weight_g AS master_weight_g, CASE
    WHEN coalesce(weight_g, 0) <= 0 THEN 'no_master_weight'
    WHEN file_weight_g > 1.1 * weight_g::DECIMAL(30, 3) THEN 'heavier_in_files'
    WHEN file_weight_g < 0.9 * weight_g::DECIMAL(30, 3) THEN 'lighter_in_files'
END AS reason
FROM in_files JOIN ({PRODUCT_MASTER_SQL}) USING (product_code)
WHERE reason IS NOT NULL
"""

UNUSUAL_QUANTITIES_SQL = f"""
WITH usual AS (
    SELECT product_code, list(units ORDER BY units)[(count(*) + 1) // 2] AS usual_qty, count(*) AS deliveries
    FROM (SELECT product_code, sum(pick_qty)::BIGINT AS units FROM ({PICKS_SQL})
          GROUP BY product_code, work_date, store_id)
    GROUP BY product_code
)
SELECT line_id, work_date, store_id, product_code, pick_qty, usual_qty, deliveries
FROM ({CLEAN_ORDER_LINES_SQL}) JOIN usual USING (product_code)
WHERE deliveries >= 5 AND pick_qty > 5 * usual_qty
"""
