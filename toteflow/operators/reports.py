"""Shipment reporting: per-tote totals, tote classification and derived reports."""

from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    desc,
    grouping_id,
    lag,
    lead,
    lit,
    min_by,
    rtrim,
    when,
    zeroifnull,
)

from toteflow.config import CLASS_RULES, REPORT_DAYS, ClassRules
from toteflow.functions.dates import week_start
from toteflow.functions.numbers import format_with_separators
from toteflow.functions.text import to_fixed_width
from toteflow.functions.totes import gross_weight, is_loose_shipment
from toteflow.operators.archive import filter_by_period
from toteflow.operators.masters import get_store_channels
from toteflow.operators.skew import join_lookup

TOTE_KEY = ["work_date", "tote_id", "store_id", "store_name", "route_no", "box_label"]
TOTE_CLASSES = ["small", "large", "outside"]
DASHBOARD_COUNT_COLUMNS = ["small_box", "large_box", "full_box", "outside_box"]
GRAND_TOTAL = "Grand Total"


def filter_recent_days(
    history: DataFrame, run_date: date, days: int = REPORT_DAYS
) -> DataFrame:
    """Return archive rows from the last ``days`` days, including the run date, and from any later date."""
    return filter_by_period(history, run_date - timedelta(days - 1))


def tote_totals(typed_history: DataFrame) -> DataFrame:
    """Sum units, net weight and volume per tote. Sums are exact because a full tote can equal a class threshold."""
    return typed_history.groupBy(TOTE_KEY).agg(
        F.sum("pick_qty").alias("qty"),
        F.expr("sum(unit_weight_kg * pick_qty) AS net_kg"),
        F.expr("sum(unit_volume_m3 * pick_qty) AS volume_m3"),
    )


def merge_tote_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge partial ``tote_totals`` aggregates computed over separate parts of the archive."""
    return partial_totals.groupBy(TOTE_KEY).agg(
        *[F.sum(name).alias(name) for name in ("qty", "net_kg", "volume_m3")]
    )


def classify_totes(
    totals: DataFrame, routes: DataFrame, rules: ClassRules = CLASS_RULES
) -> DataFrame:
    """Add each tote's gross weight, delivery channel and class.

    Loose shipments are ``outside``. Some channels and routes only carry ``large`` totes. All other
    totes are classified by volume, defaulting to ``large`` if the volume is null.
    """
    large_conditions = [col("channel").isin(*rules.large_channels)]
    large_conditions += [
        col("route_no").startswith(prefix) for prefix in rules.large_route_prefixes
    ]
    tote_class = (
        when(is_loose_shipment("tote_id", rules), "outside")
        .when(reduce(or_, large_conditions), "large")
        .when(col("volume_m3") <= lit(rules.small_volume_m3), "small")
        .otherwise("large")
    )
    return join_lookup(totals, get_store_channels(routes), ["store_id"]).select(
        *TOTE_KEY,
        "qty",
        "net_kg",
        gross_weight("net_kg", "tote_id", rules).alias("gross_kg"),
        "volume_m3",
        "channel",
        tote_class.alias("tote_class"),
    )


def tote_weight_report(totes: DataFrame, rules: ClassRules = CLASS_RULES) -> DataFrame:
    """Format classified totes as text for dispatch, sorted by date descending, then by route and tote."""
    label = (
        when(F.expr("tote_class = 'small'"), rules.small_label)
        .when(F.expr("tote_class = 'large'"), rules.large_label)
        .otherwise(rules.outside_label)
    )
    return totes.orderBy(desc("work_date"), "route_no", "tote_id").select(
        col("work_date").cast("string").alias("report_date"),
        to_fixed_width("route_no", "0000", 4).alias("route"),
        "tote_id",
        "box_label",
        to_fixed_width("store_id", "0000", 5).alias("store"),
        "store_name",
        "qty",
        format_with_separators("gross_kg", 2).alias("weight"),
        format_with_separators("volume_m3", 3).alias("volume"),
        label.alias("tote_class"),
        "channel",
    )


def count_totes_by_class(totes: DataFrame, *keys: str) -> DataFrame:
    """Count totes of each class per key, returning 0 for empty classes."""
    return totes.groupBy(*keys).agg(*_class_count_exprs("box"))


def delivery_stats(totes: DataFrame, full_cases: DataFrame | None = None) -> DataFrame:
    """Count totes per channel and class, with null for zero. ``full_box`` comes from ``count_full_cases``."""
    counts = count_totes_by_class(totes, "channel")
    if full_cases is None:
        counts = counts.withColumn("full_box", lit(None).cast("long"))
    else:
        case_counts = full_cases.selectExpr("channel", "full_cases AS full_box")
        counts = join_lookup(counts, case_counts, ["channel"], nulls_match=True)
    return counts.selectExpr(
        "channel", *[f"nullif({name}, 0) AS {name}" for name in DASHBOARD_COUNT_COLUMNS]
    )


def with_delivery_totals(stats: DataFrame) -> DataFrame:
    """Add a ``total`` column and a grand total row to ``delivery_stats``, even if the input is empty."""
    empty_total = stats.sparkSession.range(1, numPartitions=1).selectExpr(
        "true AS is_total"
    )
    exploded = stats.withColumn("is_total", F.expr("explode(array(false, true))"))
    return (
        exploded.unionByName(empty_total, allowMissingColumns=True)
        .groupBy(
            "is_total",
            when(col("is_total"), GRAND_TOTAL)
            .otherwise(col("channel"))
            .alias("channel"),
        )
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in DASHBOARD_COUNT_COLUMNS])
        .withColumn("total", F.expr(" + ".join(DASHBOARD_COUNT_COLUMNS)))
    )


def format_delivery_stats(
    stats_with_totals: DataFrame, zero_text: str = ""
) -> DataFrame:
    """Format dashboard counts with thousands separators, replacing zeros with ``zero_text``."""

    def format_count(name: str):
        return when(col(name) != 0, format_with_separators(name)).otherwise(zero_text)

    text_cols = [format_count(name).alias(name) for name in DASHBOARD_COUNT_COLUMNS]
    return stats_with_totals.select(
        "is_total",
        "channel",
        *text_cols,
        format_count("total").alias("total_text"),
        "total",
    )


def get_case_sizes(product_cases: DataFrame) -> DataFrame:
    """Return each product's first listed ``units_per_case``, if positive. A size of 1 means single units."""
    by_product = product_cases.groupBy(rtrim("product_code").alias("product_code"))
    return by_product.agg(
        min_by("units_per_case", "case_row").alias("units_per_case")
    ).where("units_per_case > 0")


def count_full_cases(
    typed_history: DataFrame, routes: DataFrame, case_sizes: DataFrame
) -> DataFrame:
    """Count full cases, cased units, individually picked units and units of unknown case size per channel.

    Cases are counted per tote, because a case split across totes must have been opened.
    """
    measures = {
        "full_cases": "cases",
        "cased_units": "cases * units_per_case",
        "single_units": "units - cases * units_per_case",
        "unknown_units": "if(units_per_case IS NULL, units, 0)",
    }
    shipped = typed_history.where("pick_qty > 0")
    tote_product_units = shipped.groupBy(*TOTE_KEY, "product_code").agg(
        F.sum("pick_qty").alias("units")
    )
    per_store = (
        join_lookup(tote_product_units, case_sizes, ["product_code"])
        .withColumn(
            "cases", F.expr("if(units_per_case > 1, units div units_per_case, 0)")
        )
        .groupBy("store_id")
        .agg(
            *[
                F.expr(f"coalesce(sum({expr}), 0) AS {name}")
                for name, expr in measures.items()
            ]
        )
    )
    agg_exprs = [F.sum(name).alias(name) for name in measures]
    return (
        join_lookup(per_store, get_store_channels(routes), ["store_id"])
        .groupBy("channel")
        .agg(*agg_exprs)
    )


def aggregate_by_class(totes: DataFrame, *keys: str) -> DataFrame:
    """Aggregate tote count, units and gross weight by key, channel and class."""
    return totes.groupBy(*keys, "channel", "tote_class").agg(
        count("*").alias("totes"),
        F.sum("qty").alias("qty"),
        F.sum("gross_kg").alias("gross_kg"),
    )


def build_route_load_sheet(totes: DataFrame) -> DataFrame:
    """Summarize each route's daily load: store count, totes by class, weight, volume and heaviest tote."""
    has_weight_and_id = "gross_kg IS NOT NULL AND tote_id IS NOT NULL"
    return totes.groupBy("work_date", "route_no").agg(
        countDistinct("store_id").alias("stores"),
        *_class_count_exprs("totes"),
        zeroifnull(F.sum("gross_kg")).alias("gross_kg"),
        zeroifnull(F.sum("volume_m3")).alias("volume_m3"),
        F.expr("count_if(gross_kg IS NULL) AS unweighed_totes"),
        F.expr(
            f"min(if({has_weight_and_id}, struct(-gross_kg, tote_id), NULL)).tote_id AS heaviest_tote_id"
        ),
    )


def build_delivery_rollup(totes: DataFrame) -> DataFrame:
    """Build a cube of totals over week, channel and class.

    ``total_level`` is the grouping ID, a bitmask of rolled-up dimensions (week 4, channel 2, class 1) that
    distinguishes a subtotal from a null channel. The grand total (level 7) is present even for empty input.
    """
    dimensions = ["week_start", "channel", "tote_class"]
    measures = ["totes", "qty", "gross_kg"]
    agg_exprs = [zeroifnull(F.sum(name)).alias(name) for name in measures]
    # Pre-aggregate to the finest grain, because the cube replicates each input row eight times.
    pre_aggregated = aggregate_by_class(
        totes.withColumn("week_start", week_start("work_date")), "week_start"
    )
    cube = pre_aggregated.cube(dimensions).agg(
        grouping_id().cast("int").alias("total_level"), *agg_exprs
    )
    empty_total = totes.sparkSession.range(1, numPartitions=1).selectExpr(
        "7 AS total_level"
    )
    return (
        cube.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("total_level", *dimensions)
        .agg(*agg_exprs)
    )


def compute_channel_daily_trend(totes: DataFrame) -> DataFrame:
    """Compute the tote count, rolling 7-day total and week-over-week change per channel and calendar day."""
    # The first aggregation leaves one row per channel and day, so these windows have no hot partitions.
    window = Window.partitionBy("channel").orderBy("work_date")
    daily_counts = (
        totes.groupBy("channel", "work_date")
        .count()
        .withColumn("next_day", lead("work_date").over(window))
    )
    day_offsets = F.expr(
        "explode(sequence(0, coalesce(datediff(next_day, work_date) - 1, 0)))"
    )
    gap_filled = daily_counts.withColumn("later", day_offsets).selectExpr(
        "channel",
        "date_add(work_date, later) AS work_date",
        "if(later = 0, count, 0) AS totes",
    )
    weekly_cols = {
        "totes_7d": F.sum("totes").over(window.rowsBetween(-6, Window.currentRow)),
        "totes_week_before": lag("totes", 7).over(window),
    }
    week_change = F.expr("try_divide(totes - totes_week_before, totes_week_before)")
    return gap_filled.withColumns(weekly_cols).withColumn("week_change", week_change)


def _class_count_exprs(suffix: str) -> list:
    return [
        F.expr(f"count_if(tote_class = '{name}') AS {name}_{suffix}")
        for name in TOTE_CLASSES
    ]
