"""DuckDB SQL equivalents of the dispatch and dashboard queries."""

from toteflow.queries.archive_sql import PICKS_SQL, typed_history_sql

_CHANNELS_SQL = """
SELECT rtrim(store_id, ' ') AS store_id, min(upper(rtrim(channel, ' '))) AS channel FROM store_routes GROUP BY 1
"""


def classified_totes_sql(history_relation: str) -> str:
    """Build SQL for the totals, channel and class of every tote in ``history_relation``."""
    return f"""
WITH totals AS (
    SELECT work_date, tote_id, store_id, store_name, route_no, box_label, sum(pick_qty)::BIGINT AS qty,
           sum(unit_weight_kg::DECIMAL(28, 3) * pick_qty) AS net_kg,
           net_kg + if(tote_id LIKE '%1', 0, 3.1) AS gross_kg,
           sum(unit_volume_m3::DECIMAL(28, 7) * pick_qty) AS volume_m3
    FROM ({typed_history_sql(history_relation)})
    GROUP BY work_date, tote_id, store_id, store_name, route_no, box_label
)
SELECT totals.*, channel, CASE
    WHEN tote_id LIKE '%1' THEN 'outside'
    WHEN channel IN ('CDC KK', 'CDC NR') OR regexp_matches(route_no, '^(7|9|17)') THEN 'large'
    ELSE if(volume_m3 <= 0.035, 'small', 'large')
END AS tote_class
FROM totals LEFT JOIN ({_CHANNELS_SQL}) USING (store_id)
"""


CLASSIFIED_TOTES_SQL = classified_totes_sql("tote_history")

_RECENT_TOTES_SQL = (
    f"SELECT * FROM ({CLASSIFIED_TOTES_SQL}) WHERE work_date > DATE '2025-12-13'"
)


def _format_number_sql(expr: str, decimals: int) -> str:
    scaled = f"(abs(round({expr}, {decimals})) * {10**decimals})::BIGINT"
    formatted = f"format('{{:,}}.{{:0{decimals}d}}', {scaled} // {10**decimals}, {scaled} % {10**decimals})"
    return f"if(round({expr}, {decimals}) < 0, '-', '') || {formatted}"


TOTE_WEIGHT_REPORT_SQL = f"""
SELECT strftime(work_date, '%Y-%m-%d') AS report_date, right('0000' || route_no, 4) AS route, tote_id, box_label,
       right('0000' || store_id, 5) AS store, store_name, qty,
       {_format_number_sql("gross_kg", 2)} AS weight, {_format_number_sql("volume_m3", 3)} AS volume,
       CASE tote_class WHEN 'small' THEN 'ลังเล็ก' WHEN 'large' THEN 'ลังใหญ่' ELSE 'สินค้านอกลัง' END AS tote_class,
       channel
FROM ({_RECENT_TOTES_SQL})
"""

DELIVERY_STATS_SQL = f"""
SELECT channel, sum(1) FILTER (tote_class = 'small')::BIGINT AS small_box,
       sum(1) FILTER (tote_class = 'large')::BIGINT AS large_box, NULL::BIGINT AS full_box,
       sum(1) FILTER (tote_class = 'outside')::BIGINT AS outside_box
FROM ({_RECENT_TOTES_SQL})
GROUP BY channel
"""


def _dashboard_cell_sql(condition: str) -> str:
    return f"coalesce(format('{{:,}}', nullif(count(*) FILTER ({condition}), 0)), '')"


DELIVERY_DASHBOARD_SQL = f"""
SELECT grouping(channel) = 1 AS is_total, if(grouping(channel) = 1, 'Grand Total', channel) AS channel,
       {_dashboard_cell_sql("tote_class = 'small'")} AS small_box, {_dashboard_cell_sql("tote_class = 'large'")} AS large_box,
       '' AS full_box, {_dashboard_cell_sql("tote_class = 'outside'")} AS outside_box,
       {_dashboard_cell_sql("true")} AS total_text, count(*) AS total
FROM ({_RECENT_TOTES_SQL})
GROUP BY ROLLUP (channel)
"""

FULL_CASES_SQL = f"""
WITH sizes AS (
    SELECT rtrim(product_code, ' ') AS product_code, first(units_per_case ORDER BY case_row) AS per_case
    FROM product_cases
    GROUP BY 1
    HAVING per_case > 0
), in_totes AS (
    SELECT store_id, per_case, sum(pick_qty) AS units, if(per_case > 1, units // per_case, 0) AS cases,
           coalesce(cases * per_case, 0) AS cased
    FROM ({typed_history_sql("tote_history")}) LEFT JOIN sizes USING (product_code)
    WHERE work_date > DATE '2025-12-13' AND pick_qty > 0
    GROUP BY work_date, tote_id, store_id, store_name, route_no, box_label, product_code, per_case
)
SELECT channel, sum(cases)::BIGINT AS full_cases, sum(cased)::BIGINT AS cased_units,
       sum(if(per_case IS NULL, 0, units - cased))::BIGINT AS single_units,
       sum(if(per_case IS NULL, units, 0))::BIGINT AS unknown_units
FROM in_totes LEFT JOIN ({_CHANNELS_SQL}) USING (store_id)
GROUP BY channel
"""

ROUTE_LOAD_SHEET_SQL = f"""
SELECT work_date, route_no, count(DISTINCT store_id) AS stores,
       count(*) FILTER (tote_class = 'small') AS small_totes, count(*) FILTER (tote_class = 'large') AS large_totes,
       count(*) FILTER (tote_class = 'outside') AS outside_totes,
       coalesce(sum(gross_kg), 0) AS gross_kg, coalesce(sum(volume_m3), 0) AS volume_m3,
       count(*) - count(gross_kg) AS unweighed_totes,
       first(tote_id ORDER BY gross_kg DESC, tote_id) FILTER (gross_kg IS NOT NULL AND tote_id IS NOT NULL)
           AS heaviest_tote_id
FROM ({CLASSIFIED_TOTES_SQL})
GROUP BY work_date, route_no
"""

DELIVERY_ROLLUP_SQL = f"""
SELECT grouping(week_start, channel, tote_class)::INT AS total_level, week_start, channel, tote_class,
       count(*) AS totes, coalesce(sum(qty), 0)::BIGINT AS qty, coalesce(sum(gross_kg), 0) AS gross_kg
FROM (SELECT *, date_trunc('week', work_date)::DATE AS week_start FROM ({CLASSIFIED_TOTES_SQL}))
GROUP BY CUBE (week_start, channel, tote_class)
"""

CHANNEL_TREND_SQL = f"""
WITH daily AS (
    SELECT channel, work_date, count(*) AS totes FROM ({CLASSIFIED_TOTES_SQL}) GROUP BY ALL
), calendar AS (
    SELECT channel, unnest(generate_series(min(work_date), max(work_date), INTERVAL 1 DAY))::DATE AS work_date
    FROM daily GROUP BY channel
), filled AS (
    SELECT calendar.*, coalesce(totes, 0) AS totes
    FROM calendar LEFT JOIN daily ON daily.channel IS NOT DISTINCT FROM calendar.channel
                                 AND daily.work_date = calendar.work_date
)
SELECT *, (sum(totes) OVER (PARTITION BY channel ORDER BY work_date ROWS 6 PRECEDING))::BIGINT AS totes_7d,
       lag(totes, 7) OVER (PARTITION BY channel ORDER BY work_date) AS totes_week_before,
       (totes - totes_week_before) / nullif(totes_week_before, 0) AS week_change
FROM filled
"""

TRUCK_LOADS_SQL = f"""
WITH RECURSIVE totes AS MATERIALIZED (
    SELECT work_date, route_no, tote_id,
           sum(if(unit_weight_kg > 0, unit_weight_kg::DECIMAL(28, 3) * pick_qty, 0))
               + if(tote_id LIKE '%1', 0, 3.1) AS gross_kg,
           row_number() OVER (PARTITION BY work_date, route_no ORDER BY tote_id) AS place
    FROM ({PICKS_SQL})
    WHERE route_no IS NOT NULL
    GROUP BY work_date, route_no, tote_id
), loaded AS (
    SELECT *, 1 AS truck_no, 1 AS slot_no, gross_kg AS load_kg FROM totes WHERE place = 1
    UNION ALL
    SELECT work_date, route_no, tote_id, gross_kg, place, truck_no + if(fits, 0, 1), if(fits, slot_no + 1, 1),
           if(fits, load_kg + gross_kg, gross_kg)
    FROM (
        SELECT totes.*, truck_no, slot_no, load_kg, load_kg + totes.gross_kg <= 750 AND slot_no < 80 AS fits
        FROM loaded JOIN totes ON totes.work_date = loaded.work_date AND totes.route_no = loaded.route_no
                              AND totes.place = loaded.place + 1
    )
)
SELECT work_date, route_no, tote_id, gross_kg, truck_no, slot_no FROM loaded
"""

ROUTE_PERIODS_SQL = f"""
WITH days AS (
    SELECT store_id, work_date, route_no FROM ({PICKS_SQL})
    WHERE route_no IS NOT NULL
    GROUP BY store_id, work_date, route_no
    QUALIFY row_number() OVER (PARTITION BY store_id, work_date ORDER BY count(*) DESC, route_no) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY work_date)
              - row_number() OVER (PARTITION BY store_id, route_no ORDER BY work_date) AS island
    FROM days
)
SELECT store_id, (row_number() OVER in_order)::INT AS period_no, route_no, min(work_date) AS first_date,
       max(work_date) AS last_date, count(*) AS delivery_days, lead(min(work_date)) OVER in_order AS next_from
FROM islands
GROUP BY store_id, route_no, island
WINDOW in_order AS (PARTITION BY store_id ORDER BY min(work_date))
"""


def _period_totals_sql(start_date: str, end_date: str) -> str:
    period_filter = f"work_date BETWEEN DATE '{start_date}' AND DATE '{end_date}' AND store_id IS NOT NULL"
    return f"""
SELECT * FROM (
    SELECT store_id, channel, count(*) AS totes, sum(gross_kg) AS gross_kg
    FROM ({CLASSIFIED_TOTES_SQL}) WHERE {period_filter} GROUP BY ALL
) LEFT JOIN (
    SELECT store_id, sum(pick_qty) AS units, list(DISTINCT product_code) AS products
    FROM ({PICKS_SQL}) WHERE {period_filter} GROUP BY ALL
) USING (store_id)
"""


_COMMON_PRODUCT_COUNT_SQL = "coalesce(len(list_intersect(a.products, b.products)), 0)"

PERIOD_COMPARISON_SQL = f"""
SELECT store_id, coalesce(a.channel, b.channel) AS channel,
       coalesce(a.totes, 0) AS totes_a, coalesce(b.totes, 0) AS totes_b,
       coalesce(a.gross_kg, 0) AS gross_kg_a, coalesce(b.gross_kg, 0) AS gross_kg_b,
       coalesce(a.units, 0)::BIGINT AS units_a, coalesce(b.units, 0)::BIGINT AS units_b,
       coalesce(len(b.products), 0) - {_COMMON_PRODUCT_COUNT_SQL} AS gained_products,
       coalesce(len(a.products), 0) - {_COMMON_PRODUCT_COUNT_SQL} AS lost_products
FROM ({_period_totals_sql("2025-11-16", "2025-11-22")}) AS a
FULL JOIN ({_period_totals_sql("2025-12-14", "2025-12-20")}) AS b USING (store_id)
"""
