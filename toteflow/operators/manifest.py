"""Build a run's documents from allocations: tote labels, pick manifest, bill of materials and packing slips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from toteflow.config import CLASS_RULES, ClassRules
from toteflow.functions.text import trim_codes
from toteflow.functions.totes import format_tote_id, raw_tote_id, is_loose_shipment
from toteflow.operators.archive import parse_work_dates
from toteflow.operators.masters import build_product_master
from toteflow.operators.packing import ALLOCATION_COLUMNS, GROUP
from toteflow.operators.skew import join_lookup

_UNIT_SIZE_COLUMNS = ["unit_weight_kg", "unit_volume_m3"]
# Allocation columns required for labelling.
PACKED_COLUMNS = [*ALLOCATION_COLUMNS, *_UNIT_SIZE_COLUMNS, "max_box"]
# Column that identifies a range of line ids.
LINE_BLOCK = "line_block"

# A packed tote holds a bounded number of units, so windows partitioned by tote are not at risk of skew.
_TOTE_KEY = [*GROUP, "box"]


def label_tote_lines(allocations: DataFrame) -> DataFrame:
    """Add the raw tote id, the "box k of n" label, and the running volume per tote, ordered by ``line_id``."""
    running_window = (
        Window.partitionBy(_TOTE_KEY)
        .orderBy("line_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    volume = expr("CAST(unit_volume_m3 * qty AS decimal(18,7))")
    return allocations.select(
        *ALLOCATION_COLUMNS,
        *_UNIT_SIZE_COLUMNS,
        volume.alias("volume_m3"),
        F.sum(volume)
        .over(running_window)
        .cast("decimal(18,7)")
        .alias("running_volume_m3"),
        "max_box",
        concat_ws("/", "box", "max_box").alias("box_label"),
        raw_tote_id("work_date", "store_id", "box", "category").alias("raw_tote_id"),
    )


def number_tote_lines(tote_lines: DataFrame) -> DataFrame:
    """Add ``no_per_tote``, the row number within each tote. Requires no shuffle directly after labelling."""
    tote_window = Window.partitionBy(_TOTE_KEY).orderBy(
        "product_code", "qty", "line_id"
    )
    return tote_lines.withColumn("no_per_tote", row_number().over(tote_window))


def build_manifest(
    tote_lines: DataFrame,
    order_lines: DataFrame,
    products: DataFrame,
    store_names: DataFrame,
    hot_lines: bool = False,
) -> DataFrame:
    """Build the pick manifest, with one instruction per labelled and numbered tote line.

    Names, dimensions and bin from the order file take precedence. Missing values are filled from
    the product master and from the store's other lines.

    The order lines are wide. If they are bucketed by ``line_id``, only the tote lines are shuffled.
    Spark cannot split a bucket, so set ``hot_lines`` when some lines span too many totes for one task
    to join. Both sides are then shuffled and the skewed partitions are split. The order lines may
    instead be bucketed by a ``LINE_BLOCK`` column, which must then be present on both sides.
    """
    master = build_product_master(products).selectExpr(
        "product_code",
        "product_name AS master_name",
        "barcode",
        "bin_seq",
        "width_cm",
        "length_cm",
        "height_cm",
    )
    store_lookup = store_names.selectExpr("store_id", "store_name AS known_name")
    # Both sides scale with order volume, so avoid a broadcast even if the compressed files are small.
    tote_side = tote_lines.drop("work_date", "store_id", "product_code")
    order_side = order_lines.hint("merge")
    join_keys = (
        ["line_id", LINE_BLOCK] if LINE_BLOCK in order_lines.columns else ["line_id"]
    )
    joined = (
        join_lookup(tote_side, order_side, join_keys, "inner")
        if hot_lines
        else order_side.join(tote_side, join_keys)
    )
    enriched = join_lookup(
        join_lookup(joined, master, ["product_code"]), store_lookup, ["store_id"]
    )
    return enriched.withColumn("tote_id", format_tote_id("raw_tote_id")).selectExpr(
        "line_id",
        "box",
        "work_date",
        "shift_no",
        "shift_name",
        "route_no",
        "store_id",
        "coalesce(store_name, known_name) AS store_name",
        "delivery_date",
        "category",
        "tote_id",
        "right(raw_tote_id, 7) AS tote_no",
        "box_label",
        "no_per_tote",
        "coalesce(line_no, bin_seq) AS bin_loc",
        "product_code",
        "coalesce(product_name, master_name) AS product_name",
        "barcode",
        "product_size",
        "product_size_od",
        "qty AS pick_qty",
        "unit_weight_kg",
        "unit_volume_m3",
        "coalesce(unit_width, width_cm) AS unit_width",
        "coalesce(unit_length, length_cm) AS unit_length",
        "coalesce(unit_height, height_cm) AS unit_height",
        "if(product_name IS NULL, NULL, 0) AS status",
    )


def bill_of_materials(
    manifest: DataFrame, crate_code: str, rules: ClassRules = CLASS_RULES
) -> DataFrame:
    """List each tote's components for the inventory system that deducts goods and crates from stock.

    A tote has one ``product`` component per product code, aggregated over its order lines, and one
    ``packaging`` component for the crate, unless its goods ship loose. The crate is listed first.
    """
    tote_key = [*_TOTE_KEY, "tote_id"]
    product_totals = (
        manifest.withColumn("store_id", col("store_id").cast("int"))
        .repartition(*tote_key)
        .groupBy(*tote_key, "product_code", "barcode")
        .agg(
            F.sum("pick_qty").alias("qty"),
            count("*").alias("order_lines"),
            expr("sum(unit_weight_kg * pick_qty) AS weight_kg"),
        )
        .withColumn(
            "place",
            row_number().over(Window.partitionBy(tote_key).orderBy("product_code")),
        )
        .withColumn("crates", when(is_loose_shipment("tote_id", rules), 0).otherwise(1))
    )
    product = struct(
        expr("place + crates AS component_no"),
        lit("product").alias("component_kind"),
        col("product_code").alias("component_code"),
        "barcode",
        "qty",
        "order_lines",
        "weight_kg",
    )
    crate_values = dict(
        component_no=1,
        component_kind="packaging",
        component_code=crate_code,
        barcode=None,
        qty=1,
        order_lines=0,
        weight_kg=rules.tare_kg,
    )
    crate = struct(*[lit(value).alias(name) for name, value in crate_values.items()])
    components = when(
        expr("place = 1 AND crates = 1"), array(crate, product)
    ).otherwise(array(product))
    return product_totals.select(*tote_key, inline(components))


def packing_slips(manifest_rows: DataFrame) -> DataFrame:
    """Build one nested record per tote from an archive-format manifest, with its lines sorted and numbered."""
    cleaned_rows = trim_codes(
        parse_work_dates(manifest_rows), "tote_id", "store_id", "product_code"
    )
    slips = (
        cleaned_rows.where("tote_id IS NOT NULL AND pick_qty > 0")
        .groupBy("work_date", "tote_id")
        .agg(
            F.min("store_id").alias("store_id"),
            F.sum("pick_qty").alias("units"),
            sort_array(
                collect_list(struct("product_code", "pick_qty", "product_name"))
            ).alias("slip_lines"),
        )
    )

    def add_line_number(line, index):
        fields = [
            line[name].alias(name)
            for name in ("product_code", "product_name", "pick_qty")
        ]
        return struct((index + 1).alias("no_per_tote"), *fields)

    return slips.withColumn("slip_lines", transform("slip_lines", add_line_number))
