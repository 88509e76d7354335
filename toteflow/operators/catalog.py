"""Product catalog operations: validate requests, assign ids to accepted entries, and list the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    length,
    lit,
    nullif,
    when,
)

from toteflow.config import CATALOG_RULES, CatalogRules
from toteflow.functions import with_pushdown_barrier
from toteflow.functions.json_text import (
    STRING_TAG,
    extract_json_number,
    parse_strict_json,
    extract_json_string,
    tag_json_types,
)
from toteflow.functions.numbers import parse_decimal
from toteflow.functions.text import first_matching_rule
from toteflow.operators.skew import OrderedGroups, position
from toteflow.schemas import PRICE

_TEXT_FIELD_KEYS = {"entry_name": "name", "origin": "origin", "image_url": "imageUrl"}
_REQUEST_BODY_SCHEMA = f"struct<{', '.join(f'{STRING_TAG}{key}: string' for key in [*_TEXT_FIELD_KEYS.values(), 'price'])}>"


def validate_requests(
    requests: DataFrame, rules: CatalogRules = CATALOG_RULES
) -> DataFrame:
    """Parse each request into catalog fields and add a rejection ``reason``, which is null for valid requests."""
    # Preserve JSON types: the number 0 counts as a missing price, but the string "0" is a valid one.
    parsed = requests.withColumn(
        "body",
        with_pushdown_barrier(
            parse_strict_json(tag_json_types("request_body"), _REQUEST_BODY_SCHEMA)
        ),
    )
    body = col("body")
    text_columns = {
        name: nullif(extract_json_string(body[STRING_TAG + key]), lit(""))
        for name, key in _TEXT_FIELD_KEYS.items()
    }
    raw_price = body[STRING_TAG + "price"]
    abs_price = F.abs(extract_json_number(raw_price).try_cast("double"))
    # Short-circuit tiny values to 0: exact rounding is very slow for a large negative exponent.
    numeric_price = (
        when(abs_price < 0.001, "0")
        .otherwise(extract_json_number(raw_price))
        .try_cast(PRICE)
    )
    price = coalesce(
        numeric_price, parse_decimal(extract_json_string(raw_price), PRICE)
    )
    is_price_missing = (
        raw_price.isNull() | raw_price.isin(STRING_TAG, "false") | (abs_price == 0)
    )
    is_text_too_long = (
        greatest(length("entry_name"), length("origin")) > rules.max_text_length
    )
    reason = first_matching_rule(
        bad_json=body.isNull(),
        missing_name=isnull("entry_name"),
        missing_origin=isnull("origin"),
        missing_price=is_price_missing,
        bad_price=price.isNull(),
        too_long=is_text_too_long | (length("image_url") > rules.max_url_length),
    )
    return (
        parsed.withColumns(text_columns)
        .withColumns({"price": price, "reason": reason})
        .drop("body")
    )


def get_rejected_requests(validated_requests: DataFrame) -> DataFrame:
    """Return rejected requests with their original body and rejection reason."""
    return validated_requests.where("reason IS NOT NULL").select(
        "request_id", "reason", "request_body", "received_at"
    )


def build_new_entries(
    validated_requests: DataFrame, last_id: int, rules: CatalogRules = CATALOG_RULES
) -> DataFrame:
    """Build catalog rows for accepted requests, assigning consecutive ids after ``last_id`` in request order."""
    accepted_requests = OrderedGroups(
        validated_requests.where("reason IS NULL").drop("request_body"),
        [],
        ["request_id"],
    )
    return accepted_requests.annotate(place=position()).select(
        (col("place") + last_id).alias("entry_id"),
        "entry_name",
        "origin",
        "price",
        coalesce("image_url", lit(rules.default_image)).alias("image_url"),
        col("received_at").alias("created_at"),
        "request_id",
    )


def list_catalog(entries: DataFrame, rules: CatalogRules = CATALOG_RULES) -> DataFrame:
    """Format the catalog for display, numbered and sorted newest first."""
    ranked_entries = OrderedGroups(entries, [], [bitwise_not("entry_id")]).annotate(
        list_no=position()
    )
    return ranked_entries.orderBy("list_no").select(
        "entry_id",
        "list_no",
        "entry_name",
        "origin",
        expr("concat('$', CAST(price AS string)) AS price_text"),
        coalesce(expr("nullif(image_url, '')"), lit(rules.placeholder_image)).alias(
            "image_url"
        ),
        "created_at",
    )
