"""Brute-force DuckDB SQL equivalents of the planning queries that have a unique correct result."""

from toteflow.queries.archive_sql import PICKS_SQL

VELOCITY_CLASSES_SQL = f"""
WITH ranked AS (
    SELECT product_code, count(*) AS picks, sum(pick_qty)::BIGINT AS units, row_number() OVER ranks AS pick_rank,
           sum(count(*)) OVER ranks AS reached, sum(count(*)) OVER () AS total
    FROM ({PICKS_SQL})
    GROUP BY product_code
    WINDOW ranks AS (ORDER BY count(*) DESC, product_code)
)
SELECT product_code, picks, units, pick_rank, reached / total AS cumulative_share,
       CASE WHEN 5 * (reached - picks) < 4 * total THEN 'A' WHEN 20 * (reached - picks) < 19 * total THEN 'B'
            ELSE 'C' END AS velocity_class,
       EXISTS (SELECT 1 FROM pick_locations AS place WHERE rtrim(place.product_code, ' ') = ranked.product_code)
           AS has_location
FROM ranked
"""

_TOTE_PAIRS_SQL = f"""
WITH members AS (
    SELECT DISTINCT work_date, tote_id, product_code FROM ({PICKS_SQL})
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY product_code) AS totes FROM members
)
SELECT one.product_code, other.product_code AS partner_code, one.totes, other.totes AS partner_totes,
       count(*) AS shared_totes, (SELECT count(DISTINCT (work_date, tote_id)) FROM members) AS all_totes
FROM sized AS one JOIN sized AS other USING (work_date, tote_id)
WHERE one.product_code != other.product_code
GROUP BY 1, 2, 3, 4
HAVING count(*) >= 3
"""

PACKED_TOGETHER_SQL = f"""
SELECT product_code, partner_code,
       row_number() OVER (PARTITION BY product_code ORDER BY shared_totes DESC, partner_code)::INT AS partner_rank,
       shared_totes, shared_totes * all_totes / (totes * partner_totes) AS lift
FROM ({_TOTE_PAIRS_SQL})
QUALIFY partner_rank <= 5
"""

SLOTTING_GROUPS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT product_code, partner_code FROM ({_TOTE_PAIRS_SQL})
    WHERE 20 * shared_totes >= totes + partner_totes - shared_totes
), reached (product_code, start_code) AS (
    SELECT DISTINCT product_code, product_code FROM ({PICKS_SQL})
    UNION
    SELECT partner_code, start_code FROM reached JOIN links USING (product_code) WHERE start_code < partner_code
), grouped AS (
    SELECT product_code, min(start_code) AS group_code FROM reached GROUP BY product_code
)
SELECT *, count(*) OVER (PARTITION BY group_code) AS group_size,
       (SELECT count(*) FROM links WHERE links.product_code = grouped.product_code) AS links
FROM grouped
"""


def _extend_itemsets_sql(base_cte: str) -> str:
    return f"""
    SELECT work_date, store_id, list_append(base.codes, extra.codes[1]) AS codes
    FROM {base_cte} AS base JOIN singles AS extra USING (work_date, store_id)
    WHERE extra.codes[1] > base.codes[-1]
    QUALIFY count(*) OVER (PARTITION BY base.codes, extra.codes) >= (SELECT needed FROM totals)
"""


FREQUENT_ITEMSETS_SQL = f"""
WITH members AS (
    SELECT DISTINCT work_date, store_id, product_code FROM ({PICKS_SQL})
), totals AS (
    SELECT count(DISTINCT (work_date, store_id)) AS total, greatest(5, (total + 99) // 100) AS needed FROM members
), singles AS MATERIALIZED (
    SELECT work_date, store_id, [product_code] AS codes FROM members
    QUALIFY count(*) OVER (PARTITION BY product_code) >= (SELECT needed FROM totals)
), pairs AS MATERIALIZED ({_extend_itemsets_sql("singles")}),
triples AS MATERIALIZED ({_extend_itemsets_sql("pairs")}),
quadruples AS ({_extend_itemsets_sql("triples")})
SELECT codes AS product_codes, len(codes)::INT AS set_size, count(*) AS deliveries,
       count(*) / (SELECT total FROM totals) AS support
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples)
GROUP BY codes
"""

SIMILAR_ASSORTMENTS_SQL = f"""
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY store_id) AS size
    FROM (SELECT DISTINCT store_id, product_code FROM ({PICKS_SQL}))
)
SELECT one.store_id AS store_a, other.store_id AS store_b, count(*) AS shared_products,
       count(*) / (one.size + other.size - count(*)) AS similarity
FROM sized AS one JOIN sized AS other USING (product_code)
WHERE one.store_id < other.store_id
GROUP BY one.store_id, other.store_id, one.size, other.size
HAVING similarity >= 0.5
"""
