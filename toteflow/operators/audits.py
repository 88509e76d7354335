"""Data quality checks for master data, orders and the archive. Each returns only the records that need review."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    countDistinct,
    count_if,
    expr,
    inline,
    lit,
    rtrim,
    substring_index,
    when,
    zeroifnull,
)

from toteflow.config import LARGE_TOTE, ToteSpec
from toteflow.functions import with_pushdown_barrier
from toteflow.functions.text import first_matching_rule
from toteflow.functions.totes import format_tote_id, raw_tote_id
from toteflow.operators.masters import build_product_master
from toteflow.operators.packing import GROUP, MASTER_REJECT_REASONS
from toteflow.operators.skew import join_lookup, lower_median
from toteflow.session import materialize

_TOTE_ID_COLUMNS = ["work_date", "store_id", "box", "category"]
_LABEL_NUMBER_PATTERN = "[0-9]{1,9}"


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return duplicate string keys, concatenated with ``|``. Rows with a null key column are skipped."""
    key_value = concat_ws("|", *[rtrim(name) for name in key_columns]).alias(
        "key_value"
    )
    return (
        df.dropna(subset=list(key_columns))
        .groupBy(key_value)
        .agg(count("*").alias("copies"))
        .where("copies > 1")
    )


def find_unpackable_products(validated_lines: DataFrame) -> DataFrame:
    """Return products whose master data prevents packing, with totals for the affected order lines."""
    rejected_lines = validated_lines.where(col("reason").isin(MASTER_REJECT_REASONS))
    return rejected_lines.groupBy("product_code", "reason").agg(
        count("*").alias("order_lines"),
        F.sum("qty").alias("units"),
        countDistinct("store_id").alias("stores"),
        F.min("work_date").alias("first_date"),
    )


def find_tote_id_collisions(allocations: DataFrame) -> DataFrame:
    """Return packed totes with a duplicate printed id, along with the number of ``totes`` sharing it.

    Ids can collide because they omit the year, and long store and box numbers are ambiguous once concatenated.
    """
    totes = allocations.select(*GROUP, "box").distinct()
    totes_with_ids = materialize(
        totes.withColumn("tote_id", format_tote_id(raw_tote_id(*_TOTE_ID_COLUMNS)))
    )
    duplicate_ids = (
        totes_with_ids.groupBy("tote_id")
        .agg(count("*").alias("totes"))
        .where("totes > 1")
    )
    return join_lookup(totes_with_ids, duplicate_ids, ["tote_id"], "inner")


def find_master_weight_mismatches(
    order_lines: DataFrame, products: DataFrame, tolerance: Decimal = Decimal("0.1")
) -> DataFrame:
    """Return products whose master weight is missing or differs from the order file median beyond ``tolerance``."""
    medians = lower_median(
        order_lines.where("unit_weight_g > 0"), ["product_code"], "unit_weight_g"
    )
    weights = medians.join(build_product_master(products), "product_code").selectExpr(
        "product_code",
        "count AS line_count",
        "median AS file_weight_g",
        "weight_g AS master_weight_g",
    )
    file_weight = col("file_weight_g")
    master_weight = col("master_weight_g")
    reason = first_matching_rule(
        no_master_weight=zeroifnull(master_weight) <= 0,
        heavier_in_files=file_weight > master_weight * lit(1 + tolerance),
        lighter_in_files=file_weight < master_weight * lit(1 - tolerance),
    )
    return weights.withColumn("reason", reason).where("reason IS NOT NULL")


def find_order_quantity_outliers(
    order_lines: DataFrame, picks: DataFrame, factor: int = 5, min_deliveries: int = 5
) -> DataFrame:
    """Return order lines exceeding ``factor`` times the product's median delivered quantity per store and day."""
    deliveries = picks.groupBy("product_code", "work_date", "store_id").agg(
        F.sum("pick_qty").alias("units")
    )
    medians = lower_median(deliveries, ["product_code"], "units").toDF(
        "product_code", "usual_qty", "deliveries"
    )
    lines = order_lines.select(
        "line_id", "work_date", "store_id", "product_code", "pick_qty"
    )
    lines_with_median = join_lookup(
        lines,
        medians.where(col("deliveries") >= min_deliveries),
        ["product_code"],
        "inner",
    )
    return lines_with_median.where(col("pick_qty") > col("usual_qty") * factor)


def audit_tote_labels(typed_history: DataFrame) -> DataFrame:
    """Return groups whose "box k of n" labels are invalid, have inconsistent n, or indicate a missing box.

    Box 1 can legitimately be absent, so gap detection starts at box 2.
    """
    labels = _parse_box_label(typed_history.dropna(subset=GROUP))
    # Emit box 2 and each box's successor as candidates to find the first gap without sorting the group.
    label_entries = expr("""if(box BETWEEN 1 AND total,
              array((box AS number, 'box' AS role), (total AS number, 'total' AS role),
                    (box + 1 AS number, 'candidate' AS role), (2 AS number, 'candidate' AS role)),
              array((0 AS number, 'bad' AS role)))""")
    number_roles = (
        labels.select(*GROUP, inline(label_entries))
        .groupBy(*GROUP, "number")
        .agg(
            expr("any(role = 'box') AS is_box"),
            expr("any(role = 'total') AS is_total"),
            expr("count_if(role = 'bad') AS bad_labels"),
        )
    )
    group_stats = number_roles.groupBy(GROUP).agg(
        expr("max(if(is_total, number, 0)) AS max_box"),
        count_if("is_box").alias("boxes_seen"),
        count_if("is_total").alias("totals_seen"),
        expr("count_if(is_box AND number > 1) AS later_boxes"),
        expr("min(if(NOT is_box AND number > 1, number, NULL)) AS first_gap"),
        F.sum("bad_labels").alias("bad_labels"),
    )
    findings = group_stats.selectExpr(
        *GROUP,
        "max_box",
        "boxes_seen",
        "totals_seen",
        "greatest(max_box - 1, 0) - later_boxes AS missing_boxes",
        "if(first_gap <= max_box, first_gap, NULL) AS first_missing",
        "bad_labels",
    )
    return findings.where("missing_boxes > 0 OR bad_labels > 0 OR totals_seen > 1")


def audit_tote_ids(typed_history: DataFrame) -> DataFrame:
    """Return tote ids that are missing or differ from the id derived from the row's date, store, box and category."""
    numeric_store_rows = typed_history.where(
        col("store_id").rlike(rf"\A{_LABEL_NUMBER_PATTERN}\z")
    )
    raw_id = raw_tote_id(
        "work_date", col("store_id").try_cast("int"), "box", "category"
    )
    with_raw_id = (
        _parse_box_label(numeric_store_rows)
        .withColumn("raw_id", with_pushdown_barrier(raw_id))
        .where("raw_id IS NOT NULL")
    )
    mismatches = with_raw_id.withColumn("expected_id", format_tote_id("raw_id")).where(
        "NOT tote_id <=> expected_id"
    )
    fault = expr("if(tote_id IS NULL, 'missing', 'mismatch') AS fault")
    return mismatches.groupBy("work_date", "expected_id", "tote_id", fault).agg(
        count("*").alias("line_count")
    )


def find_overloaded_totes(picks: DataFrame, spec: ToteSpec = LARGE_TOTE) -> DataFrame:
    """Return shipped multi-unit totes over the weight or volume limit, which packing should never produce."""
    totes = picks.groupBy("work_date", "tote_id").agg(
        F.min("store_id").alias("store_id"),
        F.sum("pick_qty").alias("units"),
        expr("coalesce(sum(unit_weight_kg * pick_qty), 0) AS net_kg"),
        expr("coalesce(sum(unit_volume_m3 * pick_qty), 0) AS volume_m3"),
    )
    overload_flags = {
        "too_heavy": col("net_kg") > lit(spec.max_weight_kg),
        "too_full": col("volume_m3") > lit(spec.max_volume_m3),
    }
    return totes.withColumns(overload_flags).where(
        "units > 1 AND (too_heavy OR too_full)"
    )


def _parse_box_label(df: DataFrame) -> DataFrame:
    """Parse a ``k/n`` label into ``box`` and ``total`` columns; both are null for any other format."""
    is_valid_label = col("box_label").rlike(
        rf"\A{_LABEL_NUMBER_PATTERN}/{_LABEL_NUMBER_PATTERN}\z"
    )
    label_parts = {
        "box": substring_index("box_label", "/", 1),
        "total": substring_index("box_label", "/", -1),
    }
    return df.withColumns(
        {
            name: when(is_valid_label, digits.try_cast("int"))
            for name, digits in label_parts.items()
        }
    )
