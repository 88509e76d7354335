"""DuckDB SQL equivalents of the packing queries.

Packing uses a recursive CTE over totes instead of lines: each tote ends at the last unit for which the
cumulative weight and volume, measured from the tote's first unit, are within capacity.
"""

from toteflow.queries.archive_sql import unarchived_rows_sql
from toteflow.queries.orders_sql import (
    CLEAN_ORDER_LINES_SQL,
    PRODUCT_MASTER_SQL,
    STORE_NAMES_SQL,
    validated_pack_lines_sql,
)
from toteflow.queries.reports_sql import classified_totes_sql


def pack_lines_sql(validated_lines_query: str) -> str:
    """Build SQL that selects the packable lines from ``validated_lines_query``, numbered in pick path order."""
    return f"""
SELECT line_id, work_date, store_id, category,
       row_number() OVER (
           PARTITION BY work_date, store_id, category
           ORDER BY pick_loc, pick_zone, weight_g DESC NULLS LAST, pick_qty DESC, line_id
       )::INT AS pack_order,
       product_code, pick_loc, pick_zone, unit_weight_kg, unit_volume_m3, qty
FROM ({validated_lines_query})
WHERE reason IS NULL
"""


def allocations_sql(
    lines_query: str, max_volume: str = "0.035", order_by: str = "pack_order"
) -> str:
    """Build SQL for the quantity of each line in ``lines_query`` allocated to each box."""
    return f"""
WITH RECURSIVE lines AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY work_date, store_id, category) AS grp FROM ({lines_query})
), units AS MATERIALIZED (
    SELECT grp, line_id, kg, m3, row_number() OVER so_far AS unit_no,
           sum(kg) OVER so_far AS kg_after, sum(m3) OVER so_far AS m3_after
    FROM (SELECT *, coalesce(unit_weight_kg, 23) AS kg, unit_volume_m3 AS m3, unnest(range(qty)) AS nth FROM lines)
    WINDOW so_far AS (PARTITION BY grp ORDER BY {order_by}, nth ROWS UNBOUNDED PRECEDING)
), reaches AS MATERIALIZED (
    SELECT opener.grp, opener.unit_no, opener.kg,
           if(opener.kg > 22, opener.unit_no, least(by_weight.unit_no, by_volume.unit_no)) AS last_unit
    FROM units AS opener
    ASOF LEFT JOIN (SELECT grp, kg_after, max(unit_no) AS unit_no FROM units GROUP BY ALL) AS by_weight
        ON opener.grp = by_weight.grp AND opener.kg_after - opener.kg + 22 >= by_weight.kg_after
    ASOF LEFT JOIN units AS by_volume
        ON opener.grp = by_volume.grp AND opener.m3_after - opener.m3 + {max_volume} >= by_volume.m3_after
), boxes AS (
    SELECT grp, if(kg > 22, 2, 1) AS box, unit_no, last_unit FROM reaches WHERE unit_no = 1
    UNION ALL
    SELECT boxes.grp, box + 1, reaches.unit_no, reaches.last_unit
    FROM boxes JOIN reaches ON reaches.grp = boxes.grp AND reaches.unit_no = boxes.last_unit + 1
), counted AS (
    SELECT line_id, box, count(*)::INT AS qty FROM units ASOF JOIN boxes USING (grp, unit_no) GROUP BY ALL
)
SELECT line_id, box, work_date, store_id, category, product_code, counted.qty, unit_weight_kg, unit_volume_m3
FROM counted JOIN lines USING (line_id)
"""


def _tote_lines_sql(allocations_query: str) -> str:
    return f"""
SELECT *, (unit_volume_m3 * qty)::DECIMAL(18, 7) AS volume_m3,
       (sum(unit_volume_m3 * qty) OVER (PARTITION BY work_date, store_id, category, box ORDER BY line_id))
           ::DECIMAL(18, 7) AS running_volume_m3,
       max(box) OVER (PARTITION BY work_date, store_id, category) AS max_box,
       printf('%d/%d', box, max_box) AS box_label,
       printf('%s%05d%02d%s', strftime(work_date, '%m%d'), store_id, box, category) AS raw_tote_id
FROM ({allocations_query})
"""


def _manifest_sql(allocations_query: str) -> str:
    return f"""
SELECT line_id, box, tote.work_date, shift_no, shift_name, route_no, line.store_id,
       coalesce(line.store_name, directory.store_name) AS store_name, delivery_date, tote.category,
       'D' || if(month(tote.work_date) > 9, chr(55 + month(tote.work_date)::INT) || raw_tote_id[3:], raw_tote_id)
           AS tote_id,
       right(raw_tote_id, 7) AS tote_no, box_label,
       row_number() OVER (
           PARTITION BY tote.work_date, tote.store_id, tote.category, box ORDER BY tote.product_code, qty, line_id
       )::INT AS no_per_tote,
       coalesce(line_no, bin_seq) AS bin_loc, tote.product_code,
       coalesce(line.product_name, master.product_name) AS product_name, barcode, product_size, product_size_od,
       qty AS pick_qty, tote.unit_weight_kg, unit_volume_m3, coalesce(unit_width, width_cm) AS unit_width,
       coalesce(unit_length, length_cm) AS unit_length, coalesce(unit_height, height_cm) AS unit_height,
       CASE WHEN line.product_name IS NOT NULL THEN 0 END AS status
FROM ({_tote_lines_sql(allocations_query)}) AS tote
JOIN ({CLEAN_ORDER_LINES_SQL}) AS line USING (line_id)
JOIN ({PRODUCT_MASTER_SQL}) AS master ON master.product_code = tote.product_code
LEFT JOIN ({STORE_NAMES_SQL}) AS directory ON directory.store_id = line.store_id
"""


PACK_LINES_SQL = pack_lines_sql(validated_pack_lines_sql())
ALLOCATIONS_SQL = allocations_sql(PACK_LINES_SQL)
_LARGE_ALLOCATIONS_SQL = allocations_sql(
    pack_lines_sql(validated_pack_lines_sql("units_per_large", 620_000)), "0.062"
)

TOTE_LINES_SQL = _tote_lines_sql(ALLOCATIONS_SQL)
MANIFEST_SQL = _manifest_sql(ALLOCATIONS_SQL)
LARGE_MANIFEST_SQL = _manifest_sql(_LARGE_ALLOCATIONS_SQL)

TOTE_ID_COLLISIONS_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY tote_id) AS totes
FROM (SELECT DISTINCT work_date, store_id::INT AS store_id, category, box, tote_id FROM ({MANIFEST_SQL}))
QUALIFY totes > 1
"""

OVERSIZE_LINES_SQL = f"""
SELECT line_id, work_date, store_id, category, product_code, unit_weight_kg, unit_volume_m3, qty,
       if(unit_weight_kg IS NULL, 'no_weight', 'too_heavy') AS reason
FROM ({PACK_LINES_SQL})
WHERE coalesce(unit_weight_kg, 23) > 22
"""

QUANTITY_LEDGER_SQL = f"""
SELECT stage_no, stage, row_count, coalesce(units, 0)::DECIMAL(38, 2) AS total_qty
FROM (
    SELECT 1, 'loaded', count(*), sum(pick_qty) FROM ({CLEAN_ORDER_LINES_SQL})
    UNION ALL SELECT 2, 'packable', count(*), sum(qty)::BIGINT FROM ({PACK_LINES_SQL})
    UNION ALL SELECT 3, 'packed', count(*), sum(qty)::BIGINT FROM ({ALLOCATIONS_SQL})
    UNION ALL SELECT 4, 'labelled', count(*), sum(qty)::BIGINT FROM ({TOTE_LINES_SQL})
    UNION ALL SELECT 5, 'manifest', count(*), sum(pick_qty)::BIGINT FROM ({MANIFEST_SQL})
) AS stages (stage_no, stage, row_count, units)
"""

_NEW_MANIFEST_SQL = f"(SELECT * REPLACE (strftime(work_date, '%d/%m/%Y') AS work_date) FROM ({MANIFEST_SQL}))"
_EXTENDED_HISTORY_SQL = f"(SELECT * FROM tote_history UNION ALL BY NAME ({unarchived_rows_sql(_NEW_MANIFEST_SQL)}))"

DAY_TOTALS_SQL = f"""
SELECT work_date, channel, tote_class, count(*) AS totes, sum(qty)::BIGINT AS qty, sum(gross_kg) AS gross_kg
FROM ({classified_totes_sql(_EXTENDED_HISTORY_SQL)})
WHERE work_date > DATE '2025-12-13'
GROUP BY work_date, channel, tote_class
"""

TOTE_SIZE_COMPARISON_SQL = f"""
SELECT work_date, store_id,
       count(DISTINCT (category, box)) FILTER (small) AS small_totes,
       count(DISTINCT (category, box)) FILTER (NOT small) AS large_totes,
       sum(if(small, qty, 0))::BIGINT AS small_units, sum(if(small, 0, qty))::BIGINT AS large_units,
       small_totes - large_totes AS totes_saved
FROM (SELECT *, true AS small FROM ({ALLOCATIONS_SQL}) UNION ALL SELECT *, false FROM ({_LARGE_ALLOCATIONS_SQL}))
GROUP BY work_date, store_id
"""

PACKING_EFFICIENCY_SQL = f"""
WITH totals AS (
    SELECT work_date, store_id, category, count(DISTINCT box) AS totes,
           sum(if(unit_weight_kg <= 22, 0, qty))::BIGINT AS lone_totes,
           (sum(if(unit_weight_kg <= 22, unit_weight_kg * qty, 0)) * 1000)::BIGINT AS grams,
           (sum(if(unit_weight_kg <= 22, unit_volume_m3 * qty, 0)) * 10000000)::BIGINT AS ticks
    FROM ({ALLOCATIONS_SQL})
    GROUP BY ALL
)
SELECT * EXCLUDE (grams, ticks), lone_totes + ceil(greatest(grams / 22000, ticks / 350000))::BIGINT AS least_totes,
       totes - least_totes AS spare_totes, grams / nullif(22000 * (totes - lone_totes), 0) AS weight_fill,
       ticks / nullif(350000 * (totes - lone_totes), 0) AS volume_fill
FROM totals
"""

ZONE_PICK_LIST_SQL = f"""
SELECT work_date, shift_no, product_code,
       row_number() OVER (PARTITION BY work_date, shift_no ORDER BY pick_loc, pick_zone, product_code)::INT AS stop_no,
       pick_loc, pick_zone, sum(qty)::BIGINT AS units, count(DISTINCT line_id) AS order_lines,
       count(DISTINCT store_id) AS stores, count(DISTINCT (store_id, category, box)) AS totes
FROM ({ALLOCATIONS_SQL})
JOIN (SELECT line_id, pick_loc, pick_zone FROM ({PACK_LINES_SQL})) USING (line_id)
JOIN (SELECT line_id, col1 AS shift_no FROM order_staging) USING (line_id)
GROUP BY work_date, shift_no, product_code, pick_loc, pick_zone
"""

_LINES_WITH_LATE_FLAG_SQL = f"""
SELECT lines.*, loaded_at::DATE >= work_date AS is_late
FROM ({PACK_LINES_SQL}) AS lines JOIN order_staging USING (line_id)
"""

LATE_ORDER_CHANGES_SQL = f"""
SELECT line_id, box, work_date, store_id, category, is_late, qty_before, qty_after
FROM (
    SELECT line_id, box, coalesce(earlier.qty, 0) AS qty_before, coalesce(later.qty, 0) AS qty_after
    FROM ({allocations_sql(f"SELECT * FROM ({_LINES_WITH_LATE_FLAG_SQL}) WHERE NOT is_late")}) AS earlier
    FULL JOIN ({ALLOCATIONS_SQL}) AS later USING (line_id, box)
)
JOIN ({_LINES_WITH_LATE_FLAG_SQL}) USING (line_id)
WHERE qty_before != qty_after
"""

BILL_OF_MATERIALS_SQL = f"""
WITH goods AS MATERIALIZED (
    SELECT work_date, store_id::INT AS store_id, category, box, tote_id, 'product' AS component_kind,
           product_code AS component_code, barcode, sum(pick_qty)::BIGINT AS qty, count(*) AS order_lines,
           sum(unit_weight_kg * pick_qty) AS weight_kg
    FROM ({MANIFEST_SQL})
    GROUP BY ALL
), crates AS (
    SELECT DISTINCT work_date, store_id, category, box, tote_id, 'packaging', 'TOTE-SMALL', NULL, 1, 0, 3.1
    FROM goods WHERE tote_id NOT LIKE '%1'
)
SELECT work_date, store_id, category, box, tote_id,
       row_number() OVER (PARTITION BY work_date, store_id, category, box ORDER BY component_kind, component_code)::INT
           AS component_no,
       component_kind, component_code, barcode, qty, order_lines, weight_kg
FROM (FROM goods UNION ALL FROM crates)
"""
