"""Next-fit bin packing of ordered groups under weight and volume limits.

A unit is added to the open box if it fits; otherwise it opens a new box. Box boundaries depend on
all preceding units, so they cannot be computed with a window function. Instead, each task streams
its sorted rows with the open box as its only state, processing one line at a time, not one unit.

Skewed (hot) groups are split into slices and packed in parallel with identical results. A slice
depends on earlier slices only through the open box it inherits. That box takes at most one boxful
of the slice's leading units, and once it closes, earlier state is irrelevant. Each slice therefore
precomputes its end state for every offset at which the inherited box could close. Chaining these
small lookup tables gives each slice its actual start state, so all slices can be packed concurrently.
"""

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, row_number, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from toteflow.operators.skew import HOT_GROUP, SLICE, SLICE_ID, OrderedGroups
from toteflow.session import materialize, get_shuffle_partitions

Load = tuple[float, float]
"""A ``(weight, volume)`` pair."""

_EMPTY_LOAD = (0, 0)

_OPEN_BOX_FIELDS = [
    ("box", pa.int64()),
    ("weight", pa.float64()),
    ("volume", pa.float64()),
]
_SLICE_ID_FIELDS = [(name, pa.int64()) for name in SLICE_ID]
_PLACEMENT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("first_box", "first_qty", "per_box")]
    + [(f"last_{name}", dtype) for name, dtype in _OPEN_BOX_FIELDS]
)
_SLICE_STARTS_SCHEMA = pa.schema(
    [
        *_SLICE_ID_FIELDS,
        ("inherited", pa.struct(_OPEN_BOX_FIELDS)),
        ("final_box", pa.int64()),
    ]
)
_SLICE_OUTCOMES_SCHEMA = pa.schema(
    [
        *_SLICE_ID_FIELDS,
        ("start", pa.struct(_OPEN_BOX_FIELDS)),
        (
            "head",
            pa.list_(
                pa.struct(
                    [
                        ("weight", pa.int64()),
                        ("volume", pa.int64()),
                        ("qty", pa.int64()),
                    ]
                )
            ),
        ),
        ("endings", pa.list_(pa.struct(_OPEN_BOX_FIELDS))),
    ]
)


@dataclass(frozen=True)
class Capacity:
    """Weight and volume limits of a box, on the same integer scale as the unit sizes."""

    weight: int
    volume: int

    @property
    def closed(self) -> Load:
        """Sentinel load that exceeds both limits, marking a box as closed."""
        return self.weight + 1, self.volume + 1

    def waiting_cases(self) -> "_ExactCases | _FloatCases":
        """Return an empty container for the scenarios tracked by ``compute_slice_outcomes``."""
        return _ExactCases(self)

    def fill(self, load: Load, unit: Load, qty: int) -> tuple[int, Load]:
        """Add up to ``qty`` units to a box and return the quantity added and the new load."""
        added = min(qty, (self.volume - load[1]) // unit[1])
        if unit[0]:
            added = min(added, (self.weight - load[0]) // unit[0])
        if added <= 0:
            return 0, load
        return added, (load[0] + added * unit[0], load[1] + added * unit[1])

    def place(self, load: Load, unit: Load, qty: int) -> tuple[int, int, int, Load]:
        """Pack a line and return (units added to the open box, units per new box, boxes opened, final load)."""
        added, load = self.fill(load, unit, qty)
        if added == qty:
            return added, 0, 0, load
        per_box, load = self.fill(_EMPTY_LOAD, unit, qty - added)
        if not per_box:
            return added, 1, qty, self.closed
        full_boxes, remainder = divmod(qty - added, per_box)
        if not remainder:
            return added, per_box, full_boxes, load
        return (
            added,
            per_box,
            full_boxes + 1,
            self.fill(_EMPTY_LOAD, unit, remainder)[1],
        )


@dataclass(frozen=True)
class FloatCapacity(Capacity):
    """Box limits checked against floating-point totals, accumulated with one rounded addition per unit.

    Sizes are divided by their scale factors first, because rounding depends on the unit of measure.
    """

    weight_scale: int
    volume_scale: int

    def waiting_cases(self) -> "_FloatCases":
        return _FloatCases(self)

    def fill(self, load: Load, unit: Load, qty: int) -> tuple[int, Load]:
        max_weight = self.weight / self.weight_scale
        unit_weight = unit[0] / self.weight_scale
        max_volume = self.volume / self.volume_scale
        unit_volume = unit[1] / self.volume_scale
        (weight, volume), added = load, 0
        while (
            added < qty
            and weight + unit_weight <= max_weight
            and volume + unit_volume <= max_volume
        ):
            weight = weight + unit_weight
            volume = volume + unit_volume
            added = added + 1
        return added, (weight, volume)


def make_open_box(box_number: int, load: Load = _EMPTY_LOAD) -> Column:
    """Build the struct column representing a group's initial open box."""
    weight, volume = (lit(float(size)) for size in load)
    return struct(
        lit(box_number).cast("long").alias("box"),
        weight.alias("weight"),
        volume.alias("volume"),
    )


def pack_next_fit(
    groups: OrderedGroups,
    capacity: Capacity,
    weight: Column,
    volume: Column,
    qty: Column,
    start: Column,
) -> DataFrame:
    """Pack each group using next-fit and add box placement columns to every row.

    ``weight`` (>= 0) and ``volume`` (>= 1) are the integer size of one unit, and ``start`` is the
    group's initial open box. ``first_box`` receives ``first_qty`` units, and each subsequent box up to
    ``last_box`` receives ``per_box`` units or the remainder. ``last_weight`` and ``last_volume`` are the
    resulting load of ``last_box``, and ``max_box`` is the group's highest box number. A unit that
    exceeds either limit is packed alone in a new box.
    """
    line_cols = [
        col.cast("long").alias(name)
        for name, col in dict(weight=weight, volume=volume, qty=qty).items()
    ]
    df = groups.rows
    max_box = F.max("last_box").over(Window.partitionBy(groups.slice_keys))
    if groups.is_sliced:
        df = groups.attach(_compute_slice_starts(groups, capacity, line_cols, start))
        start = coalesce("inherited", start)
        max_box = coalesce("final_box", max_box)

    @arrow_udf(from_arrow_schema(_PLACEMENT_SCHEMA))
    def pack_udf(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        return _pack_batches(capacity, batches)

    # Unlike mapInArrow, an iterator UDF leaves all other columns in the JVM. Its result depends on
    # earlier rows, so it is marked non-deterministic to prevent predicate pushdown.
    return (
        df.withColumn("_start", when(row_number().over(groups.window) == 1, start))
        .sortWithinPartitions(*groups.slice_keys, *groups.order)
        .withColumn("fit", pack_udf.asNondeterministic()(*line_cols, "_start"))
        .select("*", "fit.*")
        .withColumn("max_box", max_box)
        .drop("_start", "inherited", "final_box", "fit", *groups.helper_columns)
    )


def _pack_batches(
    capacity: Capacity, batches: Iterable[tuple[pa.Array, ...]]
) -> Iterator[pa.Array]:
    box, load = 0, _EMPTY_LOAD
    for weights, volumes, quantities, starts in batches:
        placements = []
        units = zip(_to_list(weights), _to_list(volumes))
        for unit, qty, start in zip(units, _to_list(quantities), starts.to_pylist()):
            if start:
                box = start["box"]
                load = (start["weight"], start["volume"])
            added, per_box, new_boxes, load = capacity.place(load, unit, qty)
            placements.append(
                (
                    box if added else box + 1,
                    added or per_box,
                    per_box,
                    box + new_boxes,
                    *load,
                )
            )
            box += new_boxes
        columns = (
            np.array(placements, dtype=np.float64).reshape(-1, len(_PLACEMENT_SCHEMA)).T
        )
        yield pa.StructArray.from_arrays(
            [pa.array(c).cast(f.type) for c, f in zip(columns, _PLACEMENT_SCHEMA)],
            _PLACEMENT_SCHEMA.names,
        )


def _compute_slice_starts(
    groups: OrderedGroups, capacity: Capacity, line_cols: list[Column], start: Column
) -> DataFrame:
    """Return the initial open box and the group's final box number for each slice of a hot group."""
    start_cols = [start[name].alias(f"first_{name}") for name, _ in _OPEN_BOX_FIELDS]
    return materialize(
        groups.hot_rows.select(
            *SLICE_ID, *start_cols, *line_cols, struct(*groups.order).alias("sort_key")
        )
        .repartition(get_shuffle_partitions(groups.rows.sparkSession), *SLICE_ID)
        .sortWithinPartitions(*SLICE_ID, "sort_key")
        .drop("sort_key")
        .mapInArrow(
            lambda batches: _compute_outcome_batches(capacity, batches),
            from_arrow_schema(_SLICE_OUTCOMES_SCHEMA),
        )
        .repartition(HOT_GROUP)
        .sortWithinPartitions(SLICE_ID)
        .mapInArrow(
            lambda batches: _propagate_slice_states(capacity, batches),
            from_arrow_schema(_SLICE_STARTS_SCHEMA),
        )
        .withColumn("final_box", F.max("final_box").over(Window.partitionBy(HOT_GROUP)))
    )


def _compute_outcome_batches(
    capacity: Capacity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*map(_to_list, batch.columns)))
    for (group_id, slice_index, *start), lines in groupby(
        rows, key=lambda row: row[:5]
    ):
        runs = (
            (unit, sum(row[7] for row in run))
            for unit, run in groupby(lines, key=itemgetter(5, 6))
        )
        outcome = (
            group_id,
            slice_index,
            tuple(start),
            *compute_slice_outcomes(capacity, runs),
        )
        yield pa.RecordBatch.from_pylist(
            [dict(zip(_SLICE_OUTCOMES_SCHEMA.names, outcome))], _SLICE_OUTCOMES_SCHEMA
        )


class _PackingScenario(NamedTuple):
    """Packing state of a slice, assuming the inherited box closes after ``point`` units."""

    point: int
    boxes: int
    load: Load


class _ExactCases:
    """Scenario queue ordered by descending load, so a line only visits scenarios whose box it closes."""

    def __init__(self, capacity: Capacity):
        self._capacity = capacity
        self._queue = deque()
        self._totals = _EMPTY_LOAD

    def add(self, scenarios: Iterable[_PackingScenario]) -> None:
        """Enqueue scenarios with loads relative to the running totals, so updating the totals updates them all."""
        for offset, boxes, (weight, volume) in sorted(
            scenarios, key=itemgetter(2), reverse=True
        ):
            self._queue.append(
                (offset, boxes, weight - self._totals[0], volume - self._totals[1])
            )

    def pack(self, unit: Load, qty: int) -> list[_PackingScenario]:
        """Add a line to scenarios where it fits entirely; remove and return the others unchanged."""
        prev_totals, closing = self._totals, []
        self._totals = prev_totals[0] + qty * unit[0], prev_totals[1] + qty * unit[1]
        limits = (
            self._capacity.weight - self._totals[0],
            self._capacity.volume - self._totals[1],
        )
        while self._queue and (
            self._queue[0][2] > limits[0] or self._queue[0][3] > limits[1]
        ):
            offset, boxes, weight, volume = self._queue.popleft()
            closing.append(
                _PackingScenario(
                    offset, boxes, (weight + prev_totals[0], volume + prev_totals[1])
                )
            )
        return closing


class _FloatCases:
    """Scenarios stored as array columns, so each floating-point addition is vectorized across them."""

    def __init__(self, capacity: FloatCapacity):
        self._scales = np.array([[capacity.weight_scale], [capacity.volume_scale]])
        # A box holds at most ``volume`` units, and each addition's rounding error is below epsilon * limit.
        margin = (capacity.volume + 4) * np.finfo(float).eps
        self._safe_load = (
            np.array([[capacity.weight], [capacity.volume]])
            / self._scales
            * (1 - margin)
        )
        self._cases = np.empty((4, 0))

    def add(self, scenarios: Iterable[_PackingScenario]) -> None:
        if columns := [
            (scenario.point, scenario.boxes, *scenario.load) for scenario in scenarios
        ]:
            self._cases = np.concatenate([self._cases, np.transpose(columns)], axis=1)

    def pack(self, unit: Load, qty: int) -> list[_PackingScenario]:
        """Add a line to scenarios where all of it is guaranteed to fit; remove and return the others unchanged."""
        size = np.array(unit)[:, None] / self._scales
        may_close = (self._cases[2:] > self._safe_load - qty * size).any(axis=0)
        closing, self._cases = self._cases.compress(
            may_close, axis=1
        ), self._cases.compress(~may_close, axis=1)
        for _ in range(qty if self._cases.size else 0):
            self._cases[2:] += size
        return [
            _PackingScenario(int(offset), int(boxes), tuple(load))
            for offset, boxes, *load in closing.T.tolist()
        ]


def compute_slice_outcomes(
    capacity: Capacity, lines: Iterable[tuple[Load, int]]
) -> tuple[list[tuple], list[tuple]]:
    """Compute the end states of a slice of ``(unit, qty)`` lines for any inherited box.

    Returns ``(head, endings)``. ``head`` lists the leading lines that an inherited box could reach,
    as ``(weight, volume, qty)``. ``endings[n]`` is ``(boxes opened, last weight, last volume)`` if
    the inherited box closes after receiving ``n`` units.

    Scenarios that converge on the same load are merged.
    """
    head, offset_count, min_load, is_reachable = [], 0, _EMPTY_LOAD, True
    scenarios, merges = capacity.waiting_cases(), []
    for unit, qty in lines:
        closing = [(scenario, qty) for scenario in scenarios.pack(unit, qty)]
        if is_reachable:
            max_added, min_load = capacity.fill(min_load, unit, qty)
            is_reachable, num_new_offsets = max_added == qty, min(max_added + 1, qty)
            head.append((*unit, num_new_offsets))
            closing += [
                (_PackingScenario(offset_count + n, 0, capacity.closed), qty - n)
                for n in range(num_new_offsets)
            ]
            offset_count += num_new_offsets

        by_load = {}
        for scenario, remaining_qty in closing:
            _, _, new_boxes, load = capacity.place(scenario.load, unit, remaining_qty)
            canonical = by_load.setdefault(
                load, _PackingScenario(scenario.point, scenario.boxes + new_boxes, load)
            )
            if canonical.point != scenario.point:
                merges.append(
                    (
                        scenario.point,
                        canonical.point,
                        scenario.boxes + new_boxes - canonical.boxes,
                    )
                )
        scenarios.add(by_load.values())

    # Flush all remaining scenarios by packing an oversize unit.
    endings = {
        scenario.point: (scenario.boxes, *scenario.load)
        for scenario in scenarios.pack(capacity.closed, 1)
    }
    for offset, canonical_offset, extra_boxes in reversed(merges):
        boxes, *load = endings[canonical_offset]
        endings[offset] = (boxes + extra_boxes, *load)
    return head, [endings[offset] for offset in range(offset_count)]


def resolve_slice_outcome(
    capacity: Capacity, load: Load, head: Iterable[tuple], endings: Sequence[tuple]
) -> tuple:
    """Resolve a slice's end state from ``compute_slice_outcomes``, given the inherited box's ``load``."""
    offset = 0
    for weight, volume, qty in head:
        added, load = capacity.fill(load, (weight, volume), qty)
        offset += int(added)
        if added < qty:
            return endings[offset]
    return 0, *load


def _propagate_slice_states(
    capacity: Capacity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    outcomes = (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(batch.num_rows)
    )
    for group_id, slices in groupby(outcomes, key=itemgetter(HOT_GROUP)):
        starts, state = [], None
        for outcome in slices:
            box, *load = state or outcome["start"].values()
            head, endings = (
                [tuple(entry.values()) for entry in outcome[name]]
                for name in ("head", "endings")
            )
            new_boxes, *last_load = resolve_slice_outcome(capacity, load, head, endings)
            starts.append(
                dict(
                    zip(
                        _SLICE_STARTS_SCHEMA.names,
                        (group_id, outcome[SLICE], (box, *load), box + new_boxes),
                    )
                )
            )
            state = box + new_boxes, *last_load
        yield pa.RecordBatch.from_pylist(starts, _SLICE_STARTS_SCHEMA)


def _to_list(column: pa.Array) -> list:
    return column.to_numpy().tolist()
