"""DuckDB SQL equivalents of the catalog queries."""

from toteflow.queries.orders_sql import parse_decimal_sql


def _json_text_sql(key: str) -> str:
    return f"CASE WHEN json_type(body, '$.{key}') = 'VARCHAR' THEN nullif(body ->> '$.{key}', '') END"


_VALIDATED_REQUESTS_SQL = f"""
WITH fields AS (
    SELECT *, {_json_text_sql("name")} AS entry_name, {_json_text_sql("origin")} AS origin, {_json_text_sql("imageUrl")} AS image_url,
           coalesce(json_type(body, '$.price'), 'NULL') AS price_kind, body ->> '$.price' AS price_text,
           price_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number,
           if(is_number, try_cast(price_text AS DECIMAL(10, 2)), {parse_decimal_sql("price_text", "DECIMAL(10, 2)")})
               AS price
    FROM (SELECT *, CASE WHEN json_valid(request_body) THEN request_body END AS body FROM catalog_requests)
)
SELECT *, CASE
    WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
    WHEN entry_name IS NULL THEN 'missing_name'
    WHEN origin IS NULL THEN 'missing_origin'
    WHEN price_kind = 'NULL' OR price_text = '' OR (price_kind = 'BOOLEAN' AND price_text = 'false')
         OR (is_number AND try_cast(price_text AS DOUBLE) = 0) THEN 'missing_price'
    WHEN price IS NULL THEN 'bad_price'
    WHEN length(entry_name) > 100 OR length(origin) > 100 OR length(image_url) > 255 THEN 'too_long'
END AS reason
FROM fields
"""

CATALOG_REJECTS_SQL = f"SELECT request_id, reason, request_body FROM ({_VALIDATED_REQUESTS_SQL}) WHERE reason IS NOT NULL"

EXTENDED_CATALOG_SQL = f"""
SELECT *, NULL::BIGINT AS request_id FROM catalog_entries
UNION ALL
SELECT (SELECT coalesce(max(entry_id), 0) FROM catalog_entries) + row_number() OVER (ORDER BY request_id),
       entry_name, origin, price, coalesce(image_url, 'https://img.example/default.jpg'), received_at, request_id
FROM ({_VALIDATED_REQUESTS_SQL})
WHERE reason IS NULL
"""

CATALOG_LISTING_SQL = """
SELECT entry_id, row_number() OVER (ORDER BY entry_id DESC) AS list_no, entry_name, origin,
       '$' || price::VARCHAR AS price_text,
       if(image_url != '', image_url, 'https://img.example/placeholder.png') AS image_url, created_at
FROM catalog_entries
"""
