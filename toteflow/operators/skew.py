"""Skew-resistant joins, window functions and row expansion."""

import copy
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    rand,
    row_number,
    sequence,
    struct,
    zeroifnull,
)

from toteflow.functions import ColumnOrName, with_pushdown_barrier
from toteflow.session import materialize, get_shuffle_partitions

# Session config: groups with at most this many rows are never split.
HOT_GROUP_MIN_ROWS_KEY = "spark.toteflow.hotGroup.minRows"
DEFAULT_HOT_GROUP_MIN_ROWS = 100_000

# A row's hot group id and its slice index within that group; both are null outside hot groups.
HOT_GROUP = "_hot_group"
SLICE = "_slice"
SLICE_ID = [HOT_GROUP, SLICE]

_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 16
_BRANCHES = 16
_RANGE_BLOCK_SIZE = 10_000


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, avoiding skew on hot join keys.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise adaptive query execution splits
    skewed partitions, but only if both sides come directly from a shuffle. A table that was just
    grouped by the same keys does not, so a null-safe join is used to change the shuffle keys and
    force a new shuffle.
    """
    if not nulls_match:
        lookup_df = lookup_df.dropna(subset=list(keys))
    aliases = {key: f"_key_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def explode_range(
    rows: DataFrame,
    name: str,
    first: ColumnOrName,
    last: ColumnOrName,
    spread: bool = False,
) -> DataFrame:
    """Return one row per integer from ``first`` to ``last`` inclusive, exploding in blocks to limit array size.

    Set ``spread`` to repartition the blocks across all tasks when a single row can expand into very many.
    """
    blocks = rows.withColumn(
        "_block", explode(sequence(first, last, lit(_RANGE_BLOCK_SIZE)))
    )
    if spread:
        blocks = blocks.repartition(get_shuffle_partitions(rows.sparkSession))
    block_end = least(col("_block") + (_RANGE_BLOCK_SIZE - 1), last)
    return blocks.withColumn(name, explode(sequence("_block", block_end))).drop(
        "_block"
    )


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed per slice and merged across the slices of a group."""

    within: Callable[[WindowSpec], Column]
    """Computes the partial result over the rows of one slice."""
    summary: Callable[[Column], Column]
    """Aggregates a slice into the summary that other slices need, given the sort key."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carry-over value from the slice summaries of its group."""
    combine: Callable[[Column, Column], Column]
    """Merges the partial result and the carry-over value into the final result."""


def position() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group."""
    return WindowMeasure(
        lambda w: row_number().over(w).cast("long"),
        lambda _: count("*"),
        _preceding_sum,
        _add_preceding,
    )


def running_sum(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the cumulative sum of a non-null column, including the current row."""
    frame = (Window.unboundedPreceding, Window.currentRow)
    return WindowMeasure(
        lambda w: F.sum(value).over(w.rowsBetween(*frame)),
        lambda _: F.sum(value),
        _preceding_sum,
        _add_preceding,
    )


def preceding_max(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the maximum over all preceding rows; null if none has a value."""

    def max_over_preceding(column: ColumnOrName, window: WindowSpec) -> Column:
        return F.max(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return WindowMeasure(
        lambda w: max_over_preceding(value, w),
        lambda _: F.max(value),
        max_over_preceding,
        greatest,
    )


def group_aggregate(
    agg_func: Callable[[ColumnOrName], Column], value: ColumnOrName
) -> WindowMeasure:
    """Return a measure that applies ``F.sum``, ``F.min`` or ``F.max`` over the whole group."""

    def aggregate_over_partition(column: ColumnOrName, window: WindowSpec) -> Column:
        return agg_func(column).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    return WindowMeasure(
        lambda w: aggregate_over_partition(value, w),
        lambda _: agg_func(value),
        aggregate_over_partition,
        lambda own, group_value: coalesce(group_value, own),
    )


def lag_value(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the previous row's value of a non-null column; null on the group's first row."""
    return WindowMeasure(
        lambda w: lag(value).over(w),
        lambda key: max_by(value, key),
        lambda s, w: lag(s).over(w),
        coalesce,
    )


def lead_value(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the next row's value of a non-null column; null on the group's last row."""
    return WindowMeasure(
        lambda w: lead(value).over(w),
        lambda key: min_by(value, key),
        lambda s, w: lead(s).over(w),
        coalesce,
    )


def _preceding_sum(summary: Column, window: WindowSpec) -> Column:
    return F.sum(summary).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _add_preceding(own: Column, earlier: Column) -> Column:
    return own + zeroifnull(earlier)


class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, which must be unique within a group.

    A regular window sorts each group in a single task. The constructor eagerly computes group sizes
    and marks any group that exceeds the per-task threshold as *hot*. Hot groups are range-partitioned
    into *slices* at sampled sort keys. Window functions then run per slice, and slices exchange one
    summary row each. Without keys the whole table is one group, which is hot unless it is small.

    Regardless of table size, there are fewer hot groups than shuffle partitions and at most about
    four slices per partition, which bounds the size of every broadcast in this class.

    ``weight`` is the processing cost of a row, for inputs where that cost is not uniform.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[ColumnOrName],
        weight: Column | None = None,
    ):
        self.keys = list(keys) or ["_everything"]
        self.order = [
            key if isinstance(key, str) else f"_order_{index}"
            for index, key in enumerate(order)
        ]
        helper_exprs = {
            name: key
            for name, key in zip(self.order, order)
            if not isinstance(key, str)
        }
        if not keys:
            # A plain literal would be constant-folded, leaving the joins on it without a join key.
            helper_exprs["_everything"] = with_pushdown_barrier(lit(0))
        self.helper_columns = [*helper_exprs, *SLICE_ID]
        self.rows = rows.withColumns(helper_exprs)

        weight = lit(1) if weight is None else weight
        hot_groups, threshold = _find_hot_groups(self.rows, self.keys, weight)
        slice_weight = threshold / _SLICES_PER_TASK
        self.is_sliced = len(hot_groups) > 0
        self.has_heavy_rows = (
            max(hot_groups["_heaviest"].to_pylist(), default=0)
            > slice_weight / _SAMPLES_PER_SLICE
        )
        if self.is_sliced:
            self._mark_hot_groups(hot_groups)
            self._cut_hot_groups(weight / slice_weight)

    @property
    def slice_keys(self) -> list[str]:
        """The window partition columns, which identify the rows that one task processes in order."""
        return [*self.keys, SLICE] if self.is_sliced else self.keys

    @property
    def window(self) -> WindowSpec:
        """The ordered window over one slice. A group that is not hot is a single slice."""
        return Window.partitionBy(*self.slice_keys).orderBy(*self.order)

    @property
    def hot_rows(self) -> DataFrame:
        """The rows of the hot groups, each with the ``SLICE_ID`` columns."""
        return self.rows.where(isnotnull(HOT_GROUP))

    def attach(self, slice_lookup: DataFrame) -> DataFrame:
        """Left-join the rows to a broadcast lookup table with at most one row per ``SLICE_ID``."""
        return join_lookup(self.rows, broadcast(slice_lookup), SLICE_ID)

    def annotate(self, **measures: WindowMeasure) -> DataFrame:
        """Return the rows with one added column per measure, each computed over the whole group."""
        return self.with_measures(**measures).rows.drop(*self.helper_columns)

    def with_measures(self, **measures: WindowMeasure) -> "OrderedGroups":
        """Add measure columns like ``annotate``, but preserve the groups and slices for chaining."""
        window = self.window
        slice_exprs = {
            name: measure.within(window) for name, measure in measures.items()
        }
        if not self.is_sliced:
            return self._over(self.rows.withColumns(slice_exprs))

        sort_key = struct(*self.order)
        summary_window = Window.partitionBy(HOT_GROUP).orderBy(SLICE)
        carry_measures = {
            f"_carried_{name}": measure for name, measure in measures.items()
        }
        summaries = self.hot_rows.groupBy(SLICE_ID).agg(
            *[m.summary(sort_key).alias(c) for c, m in carry_measures.items()]
        )
        carry_df = summaries.withColumns(
            {c: m.across(col(c), summary_window) for c, m in carry_measures.items()}
        )
        final_exprs = {
            name: measures[name].combine(slice_exprs[name], col(c))
            for name, c in zip(measures, carry_measures)
        }
        return self._over(
            self.attach(carry_df).withColumns(final_exprs).drop(*carry_measures)
        )

    def where(self, condition: Column | str) -> "OrderedGroups":
        """Filter the rows, preserving their group and slice assignments."""
        return self._over(self.rows.where(condition))

    def _over(self, rows: DataFrame) -> "OrderedGroups":
        groups = copy.copy(self)
        groups.rows = rows
        return groups

    def _mark_hot_groups(self, hot_groups: pa.Table) -> None:
        indexed_keys = hot_groups.select(self.keys).append_column(
            HOT_GROUP, pa.array(range(len(hot_groups)), pa.int64())
        )
        schema = self.rows.select(self.keys).schema.add(HOT_GROUP, "long")
        hot_keys = broadcast(
            self.rows.sparkSession.createDataFrame(indexed_keys, schema)
        )
        self.rows = join_lookup(self.rows, hot_keys, self.keys, nulls_match=True)

    def _cut_hot_groups(self, slice_fraction: Column) -> None:
        """Assign slice indexes. Only the sampled bounds are materialized, never the full table."""
        sort_key = struct(*self.order)
        candidates = self.hot_rows.select(
            HOT_GROUP, sort_key.alias("bound"), slice_fraction.alias("share")
        )
        sample_rank = row_number().over(Window.partitionBy(HOT_GROUP).orderBy("bound"))
        bounds = materialize(
            candidates.where(rand(0) < col("share") * _SAMPLES_PER_SLICE)
            .withColumn("place", sample_rank)
            .where(f"place % {_SAMPLES_PER_SLICE} = 0")
            .selectExpr(HOT_GROUP, f"place div {_SAMPLES_PER_SLICE} AS starts", "bound")
        )
        # Bound n is the first sort key of slice n. Each search level narrows the range to one stride.
        bound_count, strides = bounds.count(), [1]
        while strides[0] * _BRANCHES <= bound_count:
            strides.insert(0, strides[0] * _BRANCHES)

        # Find each row's slice with a tree search, one join per level, so it is compared with only a few bounds.
        self.rows = self.rows.withColumn(SLICE, col(HOT_GROUP) * 0)
        for stride in strides:
            span = stride * _BRANCHES
            nodes = (
                bounds.where(f"starts % {stride} = 0 AND starts % {span} > 0")
                .groupBy(HOT_GROUP, expr(f"starts - starts % {span} AS {SLICE}"))
                .agg(collect_list("bound").alias("_bounds"))
            )
            branch_index = zeroifnull(
                array_size(F.filter("_bounds", lambda bound: bound <= sort_key))
            )
            self.rows = (
                self.attach(nodes)
                .withColumn(SLICE, col(SLICE) + branch_index * stride)
                .drop("_bounds")
            )


def lower_median(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return the exact ``median`` (the lower of two middle values) of a non-null column and the row ``count`` per key."""
    histogram = materialize(rows.groupBy(*keys, value).agg(count("*").alias("copies")))
    cumulative_df = OrderedGroups(histogram, keys, [value]).annotate(
        reached=running_sum("copies"), total=group_aggregate(F.sum, "copies")
    )
    median_df = cumulative_df.where(
        "2 * reached >= total AND 2 * (reached - copies) < total"
    )
    return median_df.select(
        *keys, col(value).alias("median"), col("total").alias("count")
    )


def is_hot(spark: SparkSession, size: float, total: float) -> bool:
    """Return whether ``size`` rows out of ``total`` exceed the per-task threshold."""
    return size > _fair_share(spark, total)


def _find_hot_groups(
    rows: DataFrame, keys: list[str], weight: Column
) -> tuple[pa.Table, float]:
    """Return the groups whose total weight exceeds the per-task threshold, and that threshold, in a single pass."""
    spark = rows.sparkSession
    group_sizes = rows.groupBy(keys).agg(
        F.sum(weight).alias("_size"), F.max(weight).alias("_heaviest")
    )
    # Both branches use both aggregates so that Spark reuses the exchange and shuffles only once.
    totals = group_sizes.selectExpr(
        "sum(_size) AS _total", "max(_heaviest) AS _heaviest"
    )
    candidates = group_sizes.where(col("_size") > _fair_share(spark, total=0))
    largest_groups = candidates.orderBy(desc("_size")).limit(
        get_shuffle_partitions(spark)
    )
    stats = largest_groups.unionByName(totals, allowMissingColumns=True).toArrow()
    threshold = _fair_share(spark, pc.max(stats["_total"]).as_py() or 0)
    return stats.filter(pc.field("_size") > int(threshold)), threshold


def _fair_share(spark: SparkSession, total: float) -> float:
    return max(
        int(spark.conf.get(HOT_GROUP_MIN_ROWS_KEY, str(DEFAULT_HOT_GROUP_MIN_ROWS))),
        total / get_shuffle_partitions(spark),
    )
