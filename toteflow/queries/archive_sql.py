"""DuckDB SQL reference implementations of the archive queries."""

_TEXT_COLUMNS = "shift_no route_no tote_id box_label store_id store_name category product_code product_name".split()


def dated_rows_sql(table: str) -> str:
    """Build SQL selecting the rows of ``table`` with a valid ``work_date``, parsed as a date."""
    return f"""
SELECT * REPLACE (try_strptime(work_date, '%d/%m/%Y')::DATE AS work_date)
FROM {table}
WHERE regexp_full_match(work_date, '[0-9][0-9]/[0-9][0-9]/[0-9][0-9][0-9][0-9]')
  AND year(try_strptime(work_date, '%d/%m/%Y')) > 0
"""


def typed_history_sql(table: str) -> str:
    """Build SQL selecting the rows of ``table`` with a valid ``work_date``, with trailing spaces trimmed."""
    trimmed = ", ".join(f"rtrim({name}, ' ') AS {name}" for name in _TEXT_COLUMNS)
    return f"SELECT * REPLACE ({trimmed}) FROM ({dated_rows_sql(table)})"


def unarchived_rows_sql(table: str) -> str:
    """Build SQL that anti-joins ``table`` against ``tote_history`` on work date, product code and tote id."""
    return f"""
SELECT * FROM {table} AS pending
WHERE tote_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM tote_history AS archived
    WHERE rtrim(archived.tote_id, ' ') = rtrim(pending.tote_id, ' ')
      AND rtrim(archived.work_date, ' ') IS NOT DISTINCT FROM rtrim(pending.work_date, ' ')
      AND rtrim(archived.product_code, ' ') IS NOT DISTINCT FROM rtrim(pending.product_code, ' ')
)
"""


TYPED_HISTORY_SQL = typed_history_sql("tote_history")

PICKS_SQL = f"""
SELECT * FROM ({TYPED_HISTORY_SQL})
WHERE pick_qty > 0 AND store_id IS NOT NULL AND tote_id IS NOT NULL AND product_code IS NOT NULL
"""

UNARCHIVED_ROWS_SQL = unarchived_rows_sql("pending_manifest")

REPLACED_DAYS_SQL = f"""
WITH stored AS (
    SELECT work_date, tote_id, pick_qty, false AS replaced FROM ({dated_rows_sql("tote_history")})
    UNION ALL
    SELECT work_date, tote_id, pick_qty, true FROM ({dated_rows_sql("pending_manifest")})
)
SELECT work_date, replaced, count(*) AS line_count, count(DISTINCT rtrim(tote_id, ' ')) AS totes,
       coalesce(sum(pick_qty), 0)::BIGINT AS qty
FROM stored
WHERE replaced = (work_date BETWEEN DATE '2025-12-19' AND DATE '2025-12-22')
GROUP BY ALL
"""

MERGED_ALLOCATIONS_SQL = """
WITH units AS (
    SELECT rtrim(work_date, ' ') AS work_date, rtrim(tote_id, ' ') AS tote_id, rtrim(store_id, ' ') AS store_id,
           rtrim(category, ' ') AS category, rtrim(product_code, ' ') AS product_code, pick_qty, is_added
    FROM (SELECT *, false AS is_added FROM tote_history
          UNION ALL BY NAME SELECT *, true AS is_added FROM pending_manifest)
)
SELECT work_date, tote_id, store_id, category, product_code,
       sum(if(is_added, 0, pick_qty))::BIGINT AS old_qty, sum(if(is_added, pick_qty, 0))::BIGINT AS added_qty,
       sum(pick_qty)::BIGINT AS qty,
       CASE WHEN bool_and(is_added) THEN 'inserted' WHEN bool_or(is_added) THEN 'updated' ELSE 'kept' END AS outcome
FROM units
WHERE work_date || tote_id || store_id || category || product_code IS NOT NULL AND pick_qty IS NOT NULL
GROUP BY ALL
"""

PACKING_SLIPS_SQL = f"""
WITH lines AS (
    SELECT work_date, rtrim(tote_id, ' ') AS tote, rtrim(store_id, ' ') AS store, rtrim(product_code, ' ') AS code,
           product_name, pick_qty,
           row_number() OVER (
               PARTITION BY work_date, tote ORDER BY code NULLS FIRST, pick_qty, product_name NULLS FIRST
           )::INT AS place
    FROM ({dated_rows_sql("pending_manifest")})
    WHERE tote_id IS NOT NULL AND pick_qty > 0
)
SELECT work_date, tote AS tote_id, min(store) AS store_id, sum(pick_qty)::BIGINT AS units,
       list(struct_pack(no_per_tote := place, product_code := code, product_name := product_name, pick_qty := pick_qty)
            ORDER BY place) AS slip_lines
FROM lines
GROUP BY work_date, tote
"""

PRODUCT_RECALL_SQL = f"""
SELECT product_code, store_id, sum(pick_qty)::BIGINT AS units, count(DISTINCT (work_date, tote_id)) AS totes,
       min(work_date) AS first_date, max(work_date) AS last_date
FROM ({PICKS_SQL})
WHERE product_code LIKE '18%' AND work_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'
GROUP BY ALL
"""

LABEL_AUDIT_SQL = f"""
WITH labels AS (
    SELECT work_date, store_id, category,
           try_cast(regexp_extract(box_label, '^([0-9]{{1,9}})/([0-9]{{1,9}})$', 1) AS INT) AS k,
           try_cast(regexp_extract(box_label, '^([0-9]{{1,9}})/([0-9]{{1,9}})$', 2) AS INT) AS n,
           coalesce(k BETWEEN 1 AND n, false) AS good
    FROM ({TYPED_HISTORY_SQL})
    WHERE store_id IS NOT NULL AND category IS NOT NULL
), deliveries AS (
    SELECT work_date, store_id, category, max(if(good, n, 0)) AS max_box,
           coalesce(list(DISTINCT k) FILTER (good), []) AS boxes,
           count(DISTINCT n) FILTER (good) AS totals_seen, count(*) FILTER (NOT good) AS bad_labels
    FROM labels
    GROUP BY ALL
)
SELECT work_date, store_id, category, max_box, len(boxes) AS boxes_seen, totals_seen,
       greatest(max_box - 1, 0) - len([k FOR k IN boxes IF k > 1]) AS missing_boxes,
       [k FOR k IN range(2, least(max_box, len(boxes) + 2) + 1) IF NOT list_contains(boxes, k)][1]::INT
           AS first_missing,
       bad_labels
FROM deliveries
WHERE missing_boxes > 0 OR bad_labels > 0 OR totals_seen > 1
"""

ID_AUDIT_SQL = f"""
WITH spelled AS (
    SELECT work_date, tote_id,
           printf('D%s%02d%05d%02d%s',
                  if(month(work_date) > 9, chr(55 + month(work_date)::INT), strftime(work_date, '%m')),
                  day(work_date), try_cast(store_id AS INT), try_cast(split_part(box_label, '/', 1) AS INT),
                  category) AS expected_id
    FROM ({TYPED_HISTORY_SQL})
    WHERE category IS NOT NULL AND regexp_full_match(store_id, '[0-9]{{1,9}}')
      AND regexp_full_match(box_label, '[0-9]{{1,9}}/[0-9]{{1,9}}')
)
SELECT work_date, expected_id, tote_id, if(tote_id IS NULL, 'missing', 'mismatch') AS fault, count(*) AS line_count
FROM spelled
WHERE tote_id IS DISTINCT FROM expected_id
GROUP BY ALL
"""

OVERLOADED_TOTES_SQL = f"""
SELECT work_date, tote_id, min(store_id) AS store_id, sum(pick_qty)::BIGINT AS units,
       coalesce(sum(unit_weight_kg::DECIMAL(28, 3) * pick_qty), 0) AS net_kg,
       coalesce(sum(unit_volume_m3::DECIMAL(28, 7) * pick_qty), 0) AS volume_m3,
       net_kg > 22 AS too_heavy, volume_m3 > 0.062 AS too_full
FROM ({PICKS_SQL})
GROUP BY work_date, tote_id
HAVING units > 1 AND (too_heavy OR too_full)
"""
