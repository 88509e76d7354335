"""Parse and validate raw store order records into typed order lines."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    rtrim,
    trim,
)

from toteflow.config import ORDER_RULES, OrderRules
from toteflow.functions.dates import order_date
from toteflow.functions.numbers import parse_decimal
from toteflow.functions.text import first_matching_rule, trim_codes, upper_case
from toteflow.operators.skew import explode_range, join_lookup
from toteflow.schemas import LENGTH, ORDER_STAGING, QUANTITY, WEIGHT

ORDER_LINE_COLUMNS = [
    "line_id",
    "work_date",
    "shift_no",
    "shift_name",
    "route_no",
    "store_id",
    "store_name",
    "delivery_date",
    "line_no",
    "shelf_location",
    "product_code",
    "product_name",
    "product_size",
    "product_size_od",
    "unit_weight_g",
    "unit_width",
    "unit_length",
    "unit_height",
    "pick_qty",
]
NATURAL_KEY = ["work_date", "store_id", "product_code", "line_no", "pick_qty"]
# Reject reasons for staged rows that are not valid order lines.
ORDER_REJECT_REASONS = ["header", "bad_date", "bad_quantity", "on_shelf"]


def is_header(rules: OrderRules = ORDER_RULES) -> Column:
    """Return whether a staged row is a header row, or null if its date field is null."""
    return col("col6").rlike(f"(?i){re.escape(rules.header_marker)}")


def drop_header_rows(staging: DataFrame, rules: OrderRules = ORDER_RULES) -> DataFrame:
    """Drop header rows at any position in a file, as well as rows with a null date field."""
    return staging.where(~is_header(rules))


def add_named_text_columns(staging: DataFrame) -> DataFrame:
    """Add named text columns alongside the 17 positional columns."""
    return staging.withColumns(
        {
            "shift_no": col("col1"),
            "shift_name": col("col2"),
            "route_no": col("col3"),
            "store_id": rtrim("col4"),
            "store_name": col("col5"),
            "delivery_date": col("col6"),
            "line_no": col("col7"),
            "shelf_location": rtrim("col8"),
            "product_code": rtrim("col9"),
            "product_name": col("col10"),
            "product_size": col("col11"),
            "product_size_od": trim("col12"),
        }
    )


def parse_order_lines(staging: DataFrame) -> DataFrame:
    """Add named, typed columns alongside the 17 positional columns. Unparseable values become null."""
    return add_named_text_columns(staging).withColumns(
        {
            "work_date": order_date("col6"),
            "unit_weight_g": parse_decimal("col13", WEIGHT),
            "unit_width": parse_decimal("col14", LENGTH),
            "unit_length": parse_decimal("col15", LENGTH),
            "unit_height": parse_decimal("col16", LENGTH),
            "pick_qty": parse_decimal("col17", QUANTITY),
        }
    )


def flag_on_shelf(
    lines: DataFrame, routes: DataFrame, rules: OrderRules = ORDER_RULES
) -> DataFrame:
    """Add ``on_shelf``: true if the line's store has the restricted type in any route row, otherwise null."""
    restricted_routes = routes.where(
        upper_case(rtrim("store_type")) == rules.restricted_store_type.upper()
    )
    restricted_stores = restricted_routes.selectExpr(
        "rtrim(store_id) AS store_id", "true AS on_shelf"
    ).distinct()
    return join_lookup(lines, restricted_stores, ["store_id"])


def validate_order_rows(
    staging: DataFrame, routes: DataFrame, rules: OrderRules = ORDER_RULES
) -> DataFrame:
    """Return all staged rows with raw and typed columns and a reject ``reason``, which is null for valid rows."""
    reason = first_matching_rule(
        header=is_header(rules),
        bad_date=isnull("work_date"),
        bad_quantity=expr("pick_qty IS NULL OR pick_qty <= 0"),
        on_shelf=col("on_shelf")
        & col("product_code").startswith(rules.restricted_code_prefix),
    )
    return (
        flag_on_shelf(parse_order_lines(staging), routes, rules)
        .withColumn("reason", reason)
        .drop("on_shelf")
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the validated rows that have no reject reason."""
    return validated.where("reason IS NULL").drop("reason")


def get_rejected_order_rows(validated: DataFrame) -> DataFrame:
    """Return rejected rows exactly as staged, with their reason, so they can be corrected and resubmitted."""
    return validated.where("reason IS NOT NULL").select(*ORDER_STAGING.names, "reason")


def clean_order_lines(
    staging: DataFrame, routes: DataFrame, rules: OrderRules = ORDER_RULES
) -> DataFrame:
    """Return accepted rows as typed order lines, without deduplicating."""
    return filter_accepted(validate_order_rows(staging, routes, rules)).select(
        ORDER_LINE_COLUMNS
    )


def store_names(order_lines: DataFrame) -> DataFrame:
    """Return each store's lexicographically smallest name, distinct name count and count of lines with a name."""
    named_lines = trim_codes(
        order_lines.dropna(subset=["store_id", "store_name"]), "store_name"
    )
    name_counts = named_lines.groupBy("store_id", "store_name").count()
    return name_counts.groupBy("store_id").agg(
        F.min("store_name").alias("store_name"),
        count("*").alias("name_count"),
        F.sum("count").alias("line_count"),
    )


def get_run_dates(validated: DataFrame) -> DataFrame:
    """Return each file's work date range. The run date falls back to the load date if no rows were accepted."""
    per_date = validated.groupBy(
        "file_name", expr("if(reason IS NULL, work_date, NULL) AS work_date")
    ).agg(count("*").alias("row_count"), F.min("loaded_at").alias("loaded_at"))
    return per_date.groupBy("file_name").agg(
        coalesce(F.min("work_date"), F.min("loaded_at").cast("date")).alias("run_date"),
        F.max("work_date").alias("last_date"),
        count("work_date").alias("work_dates"),
        F.sum("row_count").alias("staged_rows"),
        expr("sum(if(work_date IS NULL, 0, row_count)) AS accepted_rows"),
    )


def link_source_lines(orphans: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Match orphan rows (those without a line ID) to candidate order lines on the five-column natural key.

    Returns one row per candidate ``line_id``. ``candidates`` and ``orphans`` count the order lines and
    orphan rows with that key, so output size stays linear in the input even with duplicate keys.
    Unmatched keys have a null ``line_id`` and zero candidates.
    """
    source_lines = trim_codes(
        order_lines.select("line_id", *NATURAL_KEY), "line_no"
    ).dropna(subset=NATURAL_KEY)
    combined = trim_codes(orphans.select(NATURAL_KEY), "line_no").unionByName(
        source_lines, allowMissingColumns=True
    )
    key_counts = (
        combined.groupBy(NATURAL_KEY)
        .agg(
            count("line_id").alias("candidates"),
            count_if(isnull("line_id")).alias("orphans"),
        )
        .where("orphans > 0")
    )
    matched = join_lookup(source_lines, key_counts, NATURAL_KEY, "inner")
    links = matched.unionByName(
        key_counts.where("candidates = 0"), allowMissingColumns=True
    )
    return links.select(*NATURAL_KEY, "line_id", "candidates", "orphans")


def explode_source_links(links: DataFrame) -> DataFrame:
    """Explode ``link_source_lines`` output, repeating each candidate once per matching orphan row."""
    return explode_range(links, "copy", lit(1), "orphans", spread=True).drop(
        "copy", "orphans"
    )
