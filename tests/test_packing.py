"""Packing tests: example-based rule checks and comparisons with the brute-force reference implementation."""

from collections import Counter
from datetime import date
from decimal import Decimal
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests import brute_force
from tests.builders import (
    make_df,
    product,
    collect_sorted_rows,
    make_staging_row,
    warehouse,
)
from tests.compare import run_duckdb_query
from toteflow.config import LARGE_TOTE
from toteflow.operators import audits, orders, packing
from toteflow.operators.next_fit import (
    Capacity,
    FloatCapacity,
    resolve_slice_outcome,
    compute_slice_outcomes,
)
from toteflow.operators.skew import HOT_GROUP_MIN_ROWS_KEY
from toteflow.plans.split import validate_staged_rows
from toteflow.queries import packing as queries
from toteflow.queries.packing_sql import PACK_LINES_SQL

# Input lines as (grams, ticks, quantity), and expected allocations as "<line><box>=<qty>" for lines A, B, ...
EXAMPLES = {
    "weight limit": ([(5000, 1000, 10)], "A1=4 A2=4 A3=2"),
    "volume limit met exactly": ([(100, 35000, 25)], "A1=10 A2=10 A3=5"),
    "the open box is shared": (
        [(5000, 1000, 5), (1000, 1000, 20)],
        "A1=4 A2=1 B2=17 B3=3",
    ),
    "closed boxes are not revisited": (
        [(15000, 1000, 2), (7000, 1000, 2)],
        "A1=1 A2=1 B2=1 B3=1",
    ),
    "a leading oversize unit skips box 1": (
        [(22001, 1000, 2), (100, 1000, 1)],
        "A2=1 A3=1 B4=1",
    ),
    "oversize units stay alone": (
        [(100, 1000, 1), (22001, 1000, 2), (0, 1, 1)],
        "A1=1 B2=1 B3=1 C4=1",
    ),
    "no weight at all": ([(0, 35000, 12)], "A1=10 A2=2"),
    "a third of a tote, rounded up, fits twice": ([(100, 116667, 3)], "A1=2 A2=1"),
    "twenty twentieths fit": ([(100, 17500, 20)], "A1=20"),
}


def make_pack_lines_df(spark, lines_by_category):
    """Build a DataFrame with one packing group per category and sequential line IDs."""
    lines = [
        (category, *line)
        for category, lines in lines_by_category.items()
        for line in lines
    ]
    rows = [
        (
            line_id,
            date(2025, 12, 23),
            42,
            category,
            grams,
            ticks,
            qty,
            Decimal(grams) / 10**3,
            Decimal(ticks) / 10**7,
        )
        for line_id, (category, grams, ticks, qty) in enumerate(lines)
    ]
    columns = "line_id long, work_date date, store_id int, category string, grams long, ticks long, qty int"
    return make_df(
        spark,
        f"{columns}, unit_weight_kg decimal(18,3), unit_volume_m3 decimal(18,7)",
        rows,
    )


def count_allocated_units(allocations_df):
    return Counter(
        {
            (line_id, box): qty
            for line_id, box, qty in collect_sorted_rows(
                allocations_df, "line_id", "box", "qty"
            )
        }
    )


def make_random_lines(seed, count):
    rng = Random(seed)
    units = [
        (
            rng.choice([0, 40, 350, 1100, 7000, 22001]),
            rng.choice([900, 1750, 17500, 116667]),
        )
        for _ in range(9)
    ]
    return [(*rng.choice(units), rng.choice([1, 1, 2, 5, 30])) for _ in range(count)]


def test_pack_totes_matches_expected_allocations(spark, either_slicing):
    lines_df = make_pack_lines_df(
        spark, {name: lines for name, (lines, _) in EXAMPLES.items()}
    )
    packed_rows = collect_sorted_rows(
        packing.pack_totes(lines_df, order=["line_id"]),
        "category",
        "line_id",
        "box",
        "qty",
    )
    for name, (_, expected) in EXAMPLES.items():
        rows = [row[1:] for row in packed_rows if row[0] == name]
        assert (
            " ".join(
                f"{'ABC'[line_id - rows[0][0]]}{box}={qty}"
                for line_id, box, qty in rows
            )
            == expected
        ), name


def test_floating_point_can_miss_an_exact_fit(spark):
    packed_df = packing.pack_totes(
        make_pack_lines_df(spark, {"2": [(100, 17500, 20)]}),
        order=["line_id"],
        floating_point=True,
    )
    assert collect_sorted_rows(packed_df, "box", "qty") == [(1, 19), (2, 1)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_floating_point_packing_matches_brute_force(
    spark, request, folder, either_slicing
):
    folder = request.getfixturevalue(folder)
    expected = brute_force.pack_each_group(
        run_duckdb_query(folder, PACK_LINES_SQL), brute_force.next_fit, float
    )
    assert (
        count_allocated_units(queries.pack_totes_float_parity(spark, folder))
        == expected
    )


def test_float_parity_differences_match_brute_force(spark, odd_dir):
    lines = run_duckdb_query(odd_dir, PACK_LINES_SQL)
    float_qty = brute_force.pack_each_group(lines, brute_force.next_fit, float)
    exact_qty = brute_force.pack_each_group(lines, brute_force.next_fit)
    expected = sorted(
        (*key, float_qty[key], exact_qty[key])
        for key in float_qty | exact_qty
        if float_qty[key] != exact_qty[key]
    )
    actual = collect_sorted_rows(
        queries.float_parity_differences(spark, odd_dir),
        "line_id",
        "box",
        "qty_before",
        "qty_after",
    )
    assert actual == expected != []


def test_detects_tote_id_collisions_across_years_and_from_field_overflow(spark):
    totes = [
        (2025, 42, 1),
        (2026, 42, 1),
        (2025, 12345, 601),
        (2025, 123456, 1),
        (2025, 42, 2),
        (2025, 42, 2),
    ]
    rows = [(date(year, 1, 9), store_id, "2", box) for year, store_id, box in totes]
    collisions_df = audits.find_tote_id_collisions(
        make_df(spark, "work_date date, store_id int, category string, box int", rows)
    )
    assert (
        collect_sorted_rows(collisions_df, "tote_id", "totes")
        == [("D010900042012", 2)] * 2 + [("D0109123456012", 2)] * 2
    )


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_first_fit_matches_brute_force(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = brute_force.pack_each_group(
        run_duckdb_query(folder, PACK_LINES_SQL), brute_force.first_fit_decreasing
    )
    assert (
        count_allocated_units(queries.pack_totes_first_fit(spark, folder)) == expected
    )


@pytest.mark.parametrize(
    "lines",
    [
        make_random_lines(2, 3000),
        [(700, 9000, 1)] * 2000,
        [(0, 1, 3)] * 500,
        [(22001, 5, 2)] * 500,
    ],
    ids=["mixed", "copies of one line", "all in one box", "all oversize"],
)
def test_hot_group_is_split_across_partitions_and_matches_brute_force(
    spark, configure, lines
):
    configure(
        {
            HOT_GROUP_MIN_ROWS_KEY: "10",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
        }
    )
    # AQE would otherwise coalesce these small slices back into a single partition.
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    packed_df = packing.pack_totes(
        make_pack_lines_df(spark, {"2": lines}), order=["line_id"]
    )
    expected = brute_force.next_fit(
        [(n, *line) for n, line in enumerate(lines)], 22_000, 350_000
    )
    assert count_allocated_units(packed_df) == expected
    assert collect_sorted_rows(packed_df.select("max_box").distinct(), "max_box") == [
        max(box for _, box in expected)
    ]
    assert packed_df.select(spark_partition_id()).distinct().count() > 1


def test_packs_max_int_quantity(spark):
    packed_df = packing.pack_totes(
        make_pack_lines_df(spark, {"2": [(1, 1, 5), (1, 35, 2**31 - 1)]}),
        order=["line_id"],
    )
    totals = packed_df.selectExpr(
        "sum(qty)", "count(DISTINCT box)", "max(box)", "max(qty)"
    ).first()
    assert tuple(totals) == (2**31 + 4, 214_749, 214_749, 10_000)


def test_downstream_filter_does_not_change_packing(spark):
    packed_df = packing.pack_totes(
        make_pack_lines_df(spark, {"2": [(5000, 1000, 5), (1000, 1000, 20)]}),
        order=["line_id"],
    )
    assert collect_sorted_rows(packed_df.where("line_id = 1"), "box", "qty") == [
        (2, 17),
        (3, 3),
    ]


def test_incremental_packing_resumes_from_open_totes(spark, either_slicing):
    lines_df = make_pack_lines_df(spark, {"2": make_random_lines(3, 60)})
    first_batch_df = packing.pack_totes(
        lines_df.where("line_id < 25"), order=["line_id"]
    )
    open_totes_df = packing.get_last_open_totes(first_batch_df)
    second_batch_df = packing.pack_totes(
        lines_df.where("line_id >= 25"), order=["line_id"], open_totes=open_totes_df
    )
    assert count_allocated_units(first_batch_df) + count_allocated_units(
        second_batch_df
    ) == count_allocated_units(packing.pack_totes(lines_df, order=["line_id"]))


SIZES = st.tuples(st.integers(0, 12), st.integers(1, 9))
LINES = st.lists(st.tuples(SIZES, st.integers(1, 12)), min_size=1, max_size=8)
CAPACITIES = st.sampled_from([Capacity(10, 20), FloatCapacity(10, 20, 10, 100)])


def pack_sequentially(capacity, load, lines):
    boxes_opened = 0
    for unit, qty in lines:
        _, _, opened, load = capacity.place(load, unit, qty)
        boxes_opened += opened
    return boxes_opened, load


@given(LINES)
@settings(max_examples=500, deadline=None, database=None)
def test_per_line_packing_matches_per_unit_box_count(lines):
    expected = brute_force.next_fit(
        [(n, *unit, qty) for n, (unit, qty) in enumerate(lines)], 10, 20
    )
    assert pack_sequentially(Capacity(10, 20), (0, 0), lines)[0] + 1 == max(
        box for _, box in expected
    )


@given(CAPACITIES, LINES, LINES)
@settings(max_examples=1000, deadline=None, database=None)
def test_slice_outcomes_match_sequential_packing_for_any_initial_load(
    capacity, preceding_lines, lines
):
    _, initial_load = pack_sequentially(capacity, (0, 0), preceding_lines)
    boxes_opened, final_load = pack_sequentially(capacity, initial_load, lines)
    assert resolve_slice_outcome(
        capacity, initial_load, *compute_slice_outcomes(capacity, lines)
    ) == (boxes_opened, *final_load)


def test_non_converging_slice_outcomes_take_one_place_call_per_unit(monkeypatch):
    calls, original_place = [], Capacity.place
    monkeypatch.setattr(
        Capacity, "place", lambda *args: calls.append(1) or original_place(*args)
    )
    _, outcomes = compute_slice_outcomes(
        Capacity(10**9, 500), [((weight, 1), 1) for weight in range(5000)]
    )
    assert len(set(outcomes)) >= 500 and len(calls) <= 5000 + 1


def test_floating_point_outcomes_are_computed_individually_only_near_capacity(
    monkeypatch,
):
    calls, original_place = [], Capacity.place
    monkeypatch.setattr(
        Capacity, "place", lambda *args: calls.append(1) or original_place(*args)
    )
    compute_slice_outcomes(
        FloatCapacity(22_000, 350_000, 10**3, 10**7),
        [((n % 2 + 1, 700), 1) for n in range(5000)],
    )
    assert len(calls) <= 2 * 5000


def test_pack_order_follows_pick_path(spark):
    grams_by_code = {
        "far": "100",
        "heavy": "900",
        "light": "100",
        "unweighed": None,
        "unplaced": "5000",
        "second": "100",
    }
    locations = [
        ("far", "2", 1),
        ("second", "10", 1),
        ("second", "3", 1),
        ("heavy", None, 5),
        ("light", "1 ", 5),
    ]
    locations += [("unweighed", "1", 5)]
    order_lines = [
        ("heavy", "1"),
        ("light", "2.5"),
        ("light", "2"),
        ("light", "2"),
        ("unweighed", "9"),
        ("unplaced", "1"),
    ]
    order_lines += [("second", "1"), ("far", "1")]
    tables = warehouse(
        spark,
        order_staging=[
            make_staging_row(n, code=code, qty=qty)
            for n, (code, qty) in zip([8, 7, 5, 6, 4, 3, 2, 1], order_lines)
        ],
        products=[
            product(n, code, grams)
            for n, (code, grams) in enumerate(grams_by_code.items())
        ],
        pick_locations=[
            dict(product_code=code, pick_loc=loc, pick_zone=zone)
            for code, loc, zone in locations
        ],
    )
    lines_df = packing.add_pack_order(
        orders.filter_accepted(validate_staged_rows(tables))
    )
    assert [
        line_id for _, line_id in collect_sorted_rows(lines_df, "pack_order", "line_id")
    ] == [8, 7, 5, 6, 4, 3, 2, 1]


def test_large_totes_use_their_own_capacity(spark):
    products = [
        product(1, "a", per_small=0, units_per_large=3),
        product(2, "b", units_per_large=0),
        product(3, "c"),
    ]
    tables = warehouse(
        spark,
        order_staging=[make_staging_row(n, code=code) for n, code in enumerate("abc")],
        products=products,
    )
    assert collect_sorted_rows(
        validate_staged_rows(tables, LARGE_TOTE),
        "product_code",
        "unit_volume_m3",
        "reason",
    ) == [
        ("a", Decimal("0.0206667"), None),
        ("b", None, "bad_volume"),
        ("c", Decimal("0.062"), None),
    ]
