"""Example-based tests for reports and dispatch."""

import json
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import rand

from tests.builders import (
    make_history_row,
    make_catalog_entry,
    make_df,
    collect_sorted_rows,
    table,
    warehouse,
    write_warehouse,
)
from tests.compare import run_duckdb_query
from toteflow.operators import archive, audits, catalog, dispatch, reports
from toteflow.plans.questions import run_query
from toteflow.plans.reports import classified_totes, export_json, publish_tote_report
from toteflow.queries import archive as archive_queries
from toteflow.queries import reports as queries
from toteflow.queries.archive_sql import PICKS_SQL, typed_history_sql

STATS_SCHEMA = (
    "channel string, small_box long, large_box long, full_box long, outside_box long"
)


def list_output_files(store, table_name, pattern):
    (output_dir,) = store.paths(table_name)
    return sorted(Path(output_dir.removeprefix("file:")).glob(pattern))


def test_tote_class_and_gross_weight(spark):
    cases = [
        ("1", "KK", "701", "0.010", "outside", "10"),
        ("2", "KK", "101", "0.010", "large", "13.1"),
        ("2", "CM", "701", "0.010", "large", "13.1"),
        ("2", "CM", "905", "0.010", "large", "13.1"),
        ("2", "CM", "1701", "0.010", "large", "13.1"),
        ("2", None, "0701", "0.035", "small", "13.1"),
        ("2", "CM", "101", "0.0350001", "large", "13.1"),
        ("2", "CM", None, None, "large", "13.1"),
    ]
    history = [
        make_history_row(
            "10", m3, tote_id=f"T{i}-{category}", store_id=store_id, route_no=route
        )
        for i, (category, store_id, route, m3, _, _) in enumerate(cases)
    ]
    channels = [("KK", "cdc kk "), ("KK", "DIRECT"), ("CM", "CDC CM"), (None, "CDC NR")]
    routes = [
        dict(store_id=store_id, channel=channel) for store_id, channel in channels
    ]
    totes_df = classified_totes(
        warehouse(spark, tote_history=history, store_routes=routes)
    )
    actual = [
        row[1:]
        for row in collect_sorted_rows(totes_df, "tote_id", "tote_class", "gross_kg")
    ]
    assert actual == [
        (tote_class, Decimal(gross_kg)) for *_, tote_class, gross_kg in cases
    ]


def test_tote_report_is_written_in_sorted_order(spark, store, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    expected_order = [
        ("01/01/2026", "9", "T"),
        ("20/12/2025", None, "T"),
        ("20/12/2025", "1701", None),
    ]
    expected_order += [
        ("20/12/2025", "1701", "T"),
        ("20/12/2025", "33", "A"),
        ("14/12/2025", "1", "A"),
    ]
    history = [
        make_history_row(work_date=d, route_no=r, tote_id=t, pick_qty=n)
        for n, (d, r, t) in enumerate(expected_order)
    ]
    tables = warehouse(
        spark,
        tote_history=[make_history_row(work_date="13/12/2025"), *reversed(history)],
    )
    publish_tote_report(tables, store, date(2025, 12, 20))
    files = list_output_files(store, "tote_weight_report", "*.parquet")
    assert [
        qty for file in files for qty in pq.read_table(file)["qty"].to_pylist()
    ] == list(range(len(expected_order)))


def test_catalog_listing_is_written_newest_first(spark, store, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    entries_df = table(
        spark,
        "catalog_entries",
        [make_catalog_entry(i * 37 % 101, "-4.5") for i in range(101)],
    )
    export_json(store, "listing", catalog.list_catalog(entries_df))
    files = list_output_files(store, "listing", "*.json")
    records = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert [(record["list_no"], record["entry_id"]) for record in records] == [
        (n + 1, 100 - n) for n in range(101)
    ]
    assert (records[0]["price_text"], records[0]["created_at"]) == ("$-4.50", None)


def test_dashboard_totals(spark):
    stats_df = make_df(
        spark,
        STATS_SCHEMA,
        [
            ("DAWN", 1200, 34, None, None),
            (None, None, 5, None, 2),
            ("Grand Total", 1, 0, 0, 0),
        ],
    )
    assert collect_sorted_rows(
        reports.format_delivery_stats(reports.with_delivery_totals(stats_df))
    ) == [
        (False, None, "", "5", "", "2", "7", 7),
        (False, "DAWN", "1,200", "34", "", "", "1,234", 1234),
        (False, "Grand Total", "1", "", "", "", "1", 1),
        (True, "Grand Total", "1,201", "39", "", "2", "1,242", 1242),
    ]
    empty_totals_df = reports.with_delivery_totals(stats_df.limit(0))
    assert collect_sorted_rows(
        reports.format_delivery_stats(empty_totals_df, zero_text="0")
    ) == [(True, "Grand Total", *"00000", 0)]


def test_full_cases_are_counted_per_tote_and_included_in_delivery_stats(spark):
    history = [
        make_history_row(pick_qty=4),
        make_history_row(pick_qty=9),
        make_history_row(pick_qty=5, tote_id="T2"),
    ]
    history += [
        make_history_row(product_code="sold singly"),
        make_history_row(product_code="unlisted", pick_qty=3),
    ]
    history += [
        make_history_row(product_code="unsized", pick_qty=8),
        make_history_row(product_code=None),
    ]
    case_sizes = enumerate(
        [
            ("0200001 ", 6),
            ("0200001", 12),
            ("sold singly", 1),
            ("unsized", 0),
            ("unsized", 2),
        ]
    )
    product_cases = [
        dict(case_row=row, product_code=code, units_per_case=size)
        for row, (code, size) in case_sizes
    ]
    tables = warehouse(spark, tote_history=history, product_cases=product_cases)
    case_sizes = reports.get_case_sizes(tables["product_cases"])
    cases_df = reports.count_full_cases(
        archive.typed_history(tables["tote_history"]),
        tables["store_routes"],
        case_sizes,
    )
    assert collect_sorted_rows(cases_df) == [(None, 2, 12, 7, 12)]
    assert collect_sorted_rows(
        reports.delivery_stats(classified_totes(tables), cases_df)
    ) == [(None, 2, None, 2, None)]


def test_label_audit_flags_missing_inconsistent_and_invalid_labels(spark):
    labels_by_category = {
        "whole": ["2/3", "3/3"],
        "gaps": ["1/6", "2/6", "4/6"],
        "two totals": ["1/1", "2/2"],
    }
    labels_by_category["bad"] = [None, "3/2"]
    history = [
        make_history_row(category=category, box_label=label)
        for category, labels in labels_by_category.items()
        for label in labels
    ]
    audit_df = audits.audit_tote_labels(
        archive.typed_history(table(spark, "tote_history", history))
    )
    assert collect_sorted_rows(audit_df.drop("work_date", "store_id")) == [
        ("bad", 0, 0, 0, 0, None, 2),
        ("gaps", 6, 3, 1, 3, 3, 0),
        ("two totals", 2, 2, 2, 0, None, 0),
    ]


def test_truck_assignment_respects_weight_and_slot_limits(spark, either_slicing):
    weights = ["800", "0", "750", "0.001"] + ["1"] * 80
    history = [
        make_history_row(kg, tote_id=f"T{i:03}-1") for i, kg in enumerate(weights)
    ]
    assignments_df = dispatch.assign_totes_to_trucks(
        archive.picks(table(spark, "tote_history", history))
    )
    expected = [(1, 1), (2, 1), (2, 2), *[(3, slot) for slot in range(1, 81)], (4, 1)]
    assert [
        row[1:]
        for row in collect_sorted_rows(assignments_df, "tote_id", "truck_no", "slot_no")
    ] == expected


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_picker_workloads_differ_by_at_most_the_largest_tote(
    spark, request, folder, either_slicing
):
    folder = request.getfixturevalue(folder)
    assignments = collect_sorted_rows(queries.balance_picker_work(spark, folder))
    pending_sql = typed_history_sql("pending_manifest")
    rows = run_duckdb_query(
        folder, f"FROM ({pending_sql}) WHERE tote_id IS NOT NULL AND pick_qty > 0"
    )
    assert {row[:3]: row[3] for row in assignments} == Counter(
        (r["work_date"], r["shift_no"], r["tote_id"]) for r in rows
    )

    workloads = defaultdict(lambda: dict.fromkeys(range(1, 13), 0))
    max_tote_lines = Counter()
    for day, shift, _, line_count, picker in assignments:
        workloads[day, shift][picker] += line_count
        max_tote_lines[day, shift] = max(max_tote_lines[day, shift], line_count)
    assert all(
        max(load.values()) - min(load.values()) <= max_tote_lines[shift]
        for shift, load in workloads.items()
    )

    reordered_df = spark.read.parquet(f"{folder}/pending_manifest.parquet").orderBy(
        rand(3)
    )
    assert (
        collect_sorted_rows(dispatch.balance_picker_work(reordered_df)) == assignments
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_stratified_sample_takes_two_percent_per_route(
    spark, request, folder, either_slicing
):
    folder = request.getfixturevalue(folder)
    gross_weights = {}
    for pick in run_duckdb_query(folder, PICKS_SQL):
        tote_key = pick["work_date"], pick["route_no"], pick["tote_id"]
        tare = 0 if pick["tote_id"].endswith("1") else "3.1"
        gross_weights[tote_key] = (
            gross_weights.get(tote_key, Decimal(tare))
            + (pick["unit_weight_kg"] or 0) * pick["pick_qty"]
        )
    totes_per_route = Counter(tote_key[:2] for tote_key in gross_weights)

    sample = collect_sorted_rows(queries.sample_totes_for_weighing(spark, folder))
    assert Counter(row[:2] for row in sample) == {
        route: -(-count // 50) for route, count in totes_per_route.items()
    }
    assert all(
        row[3:] == (totes_per_route[row[:2]], gross_weights[row[:3]]) for row in sample
    )


def test_sample_is_deterministic_and_uniform(spark):
    history = [
        make_history_row(route_no=str(route), tote_id=f"T{tote}")
        for route in range(2000)
        for tote in range(4)
    ]
    picks_df = archive.picks(table(spark, "tote_history", history))
    sample = collect_sorted_rows(dispatch.sample_totes(picks_df))
    assert sample == collect_sorted_rows(
        dispatch.sample_totes(picks_df.orderBy(rand(1)))
    )
    assert sample != collect_sorted_rows(dispatch.sample_totes(picks_df, seed=2))
    assert all(
        420 < count < 580 for count in Counter(row[2] for row in sample).values()
    )


def test_recall_parameters_are_treated_as_literals(spark, tmp_path):
    codes = ["18001", "1%", "1_", "x' OR '1'='1", "{picks}"]
    folder = write_warehouse(
        tmp_path,
        tote_history=[
            make_history_row(work_date="30/11/2025", product_code=c) for c in codes
        ],
    )
    for prefix in codes[1:]:
        assert collect_sorted_rows(
            archive_queries.trace_product_recall(spark, folder, prefix), "product_code"
        ) == [prefix]


def test_run_query_binds_typed_parameters(spark):
    tables = warehouse(
        spark,
        catalog_entries=[make_catalog_entry(1, "9.99"), make_catalog_entry(2, "10.00")],
    )
    statement = "SELECT entry_id, date_add(:day, 1), '{{}}' FROM {catalog_entries} WHERE price >= :least"
    result_df = run_query(
        tables, statement, {"least": Decimal("10"), "day": date(2025, 12, 31)}
    )
    assert collect_sorted_rows(result_df) == [(2, date(2026, 1, 1), "{}")]
