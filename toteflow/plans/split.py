"""The main job: build the pick manifest from staged store orders and export it downstream.

The wide order rows are written once, bucketed by ``line_id``: by id range without a shuffle if the
staging data is already clustered by id, otherwise with one shuffle. Packing reads only a few columns,
and the tote lines are joined back to the bucketed rows. Row counts are observed during each write.
"""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, when

from toteflow.config import SMALL_TOTE, ToteSpec, get_tote_spec
from toteflow.functions.numbers import int_div
from toteflow.operators import masters, orders, packing
from toteflow.operators.ledger import (
    StageMetrics,
    StageTotals,
    get_observed_metrics,
    quantity_ledger,
)
from toteflow.operators.manifest import (
    LINE_BLOCK,
    PACKED_COLUMNS,
    bill_of_materials,
    build_manifest,
    label_tote_lines,
    number_tote_lines,
)
from toteflow.operators.skew import is_hot
from toteflow.schemas import ORDER_STAGING
from toteflow.session import (
    bounded_tasks,
    run_in_parallel,
    is_clustered_by,
    materialize,
    materialize_in_buckets,
    scratch_scope,
    get_shuffle_partitions,
    repartition_if_small,
    estimate_task_count,
    with_setting,
)
from toteflow.sources.store import Publication, Store
from toteflow.sources.tables import Warehouse

_PARSED_COLUMNS = ["unit_weight_g", "unit_width", "unit_length", "unit_height", "qty"]
_PACKING_COLUMNS = [
    *packing.GROUP,
    *packing.SIZE_AND_SORT_COLUMNS,
    "product_code",
    "unit_weight_kg",
    "unit_volume_m3",
]
# Id ranges are hashed to buckets, so each bucket needs several ranges to keep the sizes balanced.
_BLOCKS_PER_BUCKET = 6
# Unless this is disabled, Spark shuffles a table that is bucketed by only a subset of the join keys.
_REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"


def validate_staged_rows(tables: Warehouse, spec: ToteSpec = SMALL_TOTE) -> DataFrame:
    """Return every staged row with its packing attributes, or with its first reject ``reason``."""
    validated = orders.validate_order_rows(
        tables["order_staging"], tables["store_routes"]
    )
    return packing.validate_pack_lines(
        validated, tables["products"], tables["pick_locations"], spec
    )


def materialize_pack_lines(
    tables: Warehouse, spec: ToteSpec = SMALL_TOTE, *extra_columns: str
) -> DataFrame:
    """Materialize and return the packable lines with only the packing columns and ``extra_columns``.

    Packing reads each line twice, or four times in a skewed group. Materializing avoids repeated parsing and lookups.
    """
    validated = validate_staged_rows(
        tables.with_tables(order_staging=repartition_if_small(tables["order_staging"])),
        spec,
    )
    return orders.filter_accepted(
        materialize(
            validated.select(
                "line_id", "qty", *_PACKING_COLUMNS, *extra_columns, "reason"
            )
        )
    )


@dataclass(frozen=True)
class ValidatedOrders:
    """Materialized output of ``validate_staged_rows``, with the raw fields and the expensive derived columns."""

    rows: DataFrame
    spec: ToteSpec
    totals: dict[str, StageTotals]
    """Control totals for the ``loaded`` and ``packable`` ledger stages."""
    has_hot_lines: bool
    """Whether a single line will fill more totes than one task should handle."""
    expected_rows: int
    """Estimated number of tote lines that packing will produce, used to choose the task count."""
    block: Column | None = None
    """Expression mapping ``line_id`` to its ``LINE_BLOCK``, if the rows are bucketed by id range."""

    @cached_property
    def order_lines(self) -> DataFrame:
        """The clean order lines, packable or not."""
        return orders.add_named_text_columns(self.rows.where(_is_order_line()))


def validate_orders(
    tables: Warehouse, spec: ToteSpec = SMALL_TOTE, in_buckets: bool = True
) -> ValidatedOrders:
    """Validate and materialize the staged rows. ``in_buckets`` buckets them by ``line_id`` for ``pack_orders``."""
    spark = tables.spark
    staging = tables["order_staging"]

    def validate(df: DataFrame) -> DataFrame:
        validated = validate_staged_rows(tables.with_tables(order_staging=df), spec)
        return validated.select(
            *ORDER_STAGING.names, *_PARSED_COLUMNS, *_PACKING_COLUMNS, "reason"
        )

    row_count = staging.count()
    num_buckets = max(
        estimate_task_count(row_count), spark.sparkContext.defaultParallelism
    )
    block = int_div("line_id", lit(row_count // (num_buckets * _BLOCKS_PER_BUCKET) + 1))
    with bounded_tasks(spark, row_count):
        if not in_buckets:
            return _save_validated_orders(
                validate(repartition_if_small(staging)), spec, materialize
            )
        if estimate_task_count(row_count) > 1 and is_clustered_by(
            validated := validate(staging), block
        ):
            with_block = validated.withColumn(LINE_BLOCK, block)
            return _save_validated_orders(
                with_block,
                spec,
                lambda df: materialize_in_buckets(df, LINE_BLOCK, num_buckets),
                block,
            )
        shuffled = validate(repartition_if_small(staging, "line_id")).repartition(
            get_shuffle_partitions(spark), "line_id"
        )
        return _save_validated_orders(
            shuffled, spec, lambda df: materialize_in_buckets(df, "line_id")
        )


def _save_validated_orders(
    validated: DataFrame,
    spec: ToteSpec,
    save: Callable[[DataFrame], DataFrame],
    block: Column | None = None,
) -> ValidatedOrders:
    metrics = StageMetrics(
        validated,
        loaded=when(_is_order_line(), col("pick_qty")),
        packable=when(isnull("reason"), col("qty")),
    )
    expected_totes = when(isnull("reason"), packing.expected_rows(spec))
    observation = Observation()
    observed_df = metrics.rows.observe(
        observation,
        F.max(expected_totes).alias("largest"),
        F.sum(expected_totes).alias("all"),
    )
    saved_df = save(observed_df)
    size_stats = get_observed_metrics(observation)
    expected_rows = size_stats.get("all") or 0
    has_hot_lines = is_hot(
        validated.sparkSession, size_stats.get("largest") or 0, expected_rows
    )
    return ValidatedOrders(
        saved_df, spec, metrics.observed(), has_hot_lines, expected_rows, block
    )


@dataclass(frozen=True)
class PackedOrders:
    """The materialized packing output and the control totals for all five stages."""

    tote_lines: DataFrame
    manifest: DataFrame
    ledger: DataFrame


def pack_orders(
    validated: ValidatedOrders,
    products: DataFrame,
    write: Callable[[str, DataFrame], DataFrame] = lambda name, df: materialize(df),
    store_names: DataFrame | None = None,
    meanwhile: Sequence[Callable[[], object]] = (),
) -> PackedOrders:
    """Pack and label the orders, then ``write`` ``tote_lines`` followed by ``manifest`` (default: to scratch space).

    Missing store names are filled from ``store_names``, which defaults to the names in these orders.
    The actions in ``meanwhile`` run concurrently with packing. Fails unless the unit totals match
    across all stages from ``packable`` onward.
    """
    spark = products.sparkSession
    order_lines = validated.order_lines.selectExpr(*orders.ORDER_LINE_COLUMNS)

    def pack() -> tuple[DataFrame, list[StageMetrics]]:
        """Write the tote lines. Group sizing and planning leave most cores idle, so they also overlap other work."""
        allocations = packing.pack_totes(
            orders.filter_accepted(validated.rows), validated.spec
        )
        packed_metrics = StageMetrics(
            allocations.selectExpr(*PACKED_COLUMNS), packed=col("qty")
        )
        labelled_metrics = StageMetrics(
            number_tote_lines(label_tote_lines(packed_metrics.rows)),
            labelled=col("qty"),
        )
        return write("tote_lines", labelled_metrics.rows), [
            packed_metrics,
            labelled_metrics,
        ]

    with bounded_tasks(spark, validated.expected_rows):
        (tote_lines, stage_metrics), name_lookup, *_ = run_in_parallel(
            spark,
            pack,
            # Materializing gives the lookup table a known size, so a small one is broadcast without a shuffle.
            lambda: (
                materialize(orders.store_names(order_lines))
                if store_names is None
                else store_names
            ),
            *meanwhile,
        )
    narrow_df = tote_lines
    wide_df = order_lines
    join_context = nullcontext()
    if validated.block is not None:
        narrow_df = tote_lines.withColumn(LINE_BLOCK, validated.block)
        wide_df = validated.order_lines.select(*orders.ORDER_LINE_COLUMNS, LINE_BLOCK)
        join_context = with_setting(spark, _REQUIRE_ALL_CLUSTER_KEYS_CONF, "false")
    manifest_metrics = StageMetrics(
        build_manifest(
            narrow_df, wide_df, products, name_lookup, validated.has_hot_lines
        ),
        manifest=col("pick_qty"),
    )
    with bounded_tasks(spark, validated.expected_rows), join_context:
        manifest = write("manifest", manifest_metrics.rows)
    totals = _reconcile_stage_totals(
        validated.totals, [*stage_metrics, manifest_metrics]
    )
    return PackedOrders(tote_lines, manifest, quantity_ledger(spark, totals))


def split_totes(tables: Warehouse, store: Store, size: str = "1") -> None:
    """Clean the staged orders, update the master tables, pack and label totes of ``size``, and publish the run.

    Replaces these tables atomically:

    - ``manifest`` and ``tote_lines``: the pick instructions and the underlying labelled allocations
    - ``order_rejects``: the full rejected staging rows, with the reject reason
    - ``products`` and ``shelf_zones``: the master tables, updated with new codes and the staged products
    - ``oversize_lines`` and ``quantity_ledger``: warnings, and the control totals for every stage

    Nothing is published if the ledger's unit totals do not reconcile. Lines are validated against
    the input product master, so reruns produce the same tables.
    """
    spec = get_tote_spec(size)
    products = tables["products"]
    with scratch_scope(), store.publish() as out:
        validated = validate_orders(tables, spec)
        side_output_writes = [
            lambda: out.replace(
                "oversize_lines",
                packing.oversize_lines(orders.filter_accepted(validated.rows), spec),
            ),
            lambda: out.replace(
                "order_rejects", orders.get_rejected_order_rows(validated.rows)
            ),
            lambda: write_product_master(
                out,
                products,
                masters.build_new_products(products, validated.order_lines),
            ),
            lambda: write_shelf_zones(
                out, masters.assign_zone_skus(tables["shelf_zones"], validated.rows)
            ),
        ]
        out.replace(
            "quantity_ledger",
            pack_orders(
                validated, products, out.replace, meanwhile=side_output_writes
            ).ledger,
        )


def write_product_master(
    out: Publication, products: DataFrame, new_products: DataFrame
) -> None:
    """Write ``products`` as the unchanged existing rows plus the newly registered products."""
    out.replace("products", products.unionByName(new_products))


def write_shelf_zones(out: Publication, assignments: DataFrame) -> None:
    """Write ``shelf_zones`` from the result of ``assign_zone_skus``."""
    out.replace("shelf_zones", assignments.select("shelf_location", "sku"))


def publish_bill_of_materials(
    manifest: DataFrame, store: Store, size: str = "1"
) -> None:
    """Publish a pick manifest as ``bill_of_materials``, with control totals for the downstream load.

    Fails without publishing if the component quantities don't sum to the manifest's units.
    """
    crate_code = "TOTE-SMALL" if get_tote_spec(size) == SMALL_TOTE else "TOTE-LARGE"
    line_count, manifest_units = manifest.agg(count("*"), F.sum("pick_qty")).first()
    with bounded_tasks(store.spark, line_count), store.publish() as out:
        components = out.replace(
            "bill_of_materials", bill_of_materials(manifest, crate_code)
        )
        daily_totals = components.groupBy("work_date").agg(
            expr("count_if(component_no = 1) AS totes"),
            expr("count_if(component_kind = 'packaging') AS crates"),
            expr("sum(if(component_kind = 'product', qty, 0)) AS units"),
        )
        bom_units = (
            out.replace("bill_of_materials_totals", daily_totals)
            .agg(F.sum("units"))
            .first()[0]
        )
        if bom_units != manifest_units:
            raise ValueError(
                f"The bill of materials has {bom_units} units, but the manifest has {manifest_units}."
            )


def _is_order_line() -> Column:
    return isnull("reason") | ~col("reason").isin(orders.ORDER_REJECT_REASONS)


def _reconcile_stage_totals(
    validation_totals: dict[str, StageTotals], stage_metrics: list[StageMetrics]
) -> dict[str, StageTotals]:
    """Reconcile and return all stage totals. Task retries can distort observed metrics, so recount before failing."""
    for get_totals in (StageMetrics.observed, StageMetrics.recounted):
        totals = validation_totals | {
            stage: sums
            for metrics in stage_metrics
            for stage, sums in get_totals(metrics).items()
        }
        units = {
            stage: sums.total_qty for stage, sums in totals.items() if stage != "loaded"
        }
        if len(set(units.values())) == 1:
            return totals
    raise ValueError(f"The stages of the run disagree on the units: {units}")
