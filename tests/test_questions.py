"""Check that ad hoc SQL queries scan only the requested dates."""

import json
import re
from datetime import date
from pathlib import Path

import pytest

from tests.builders import (
    make_history_row,
    collect_sorted_rows,
    table,
    warehouse,
    write_warehouse,
)
from toteflow.plans.archive import load_tote_history, seed_history, read_stored_archive
from toteflow.plans.questions import publish_query_result, compare_periods, run_query
from toteflow.sources.tables import Warehouse

NOVEMBER = (date(2025, 11, 16), date(2025, 11, 22))
DECEMBER = (date(2025, 12, 14), date(2025, 12, 20))


@pytest.fixture(params=[seed_history, load_tote_history], ids=["appended to", "loaded"])
def tables(request, spark, store):
    """Write the archive to the store, parametrized over both of its layouts, and return a Warehouse."""
    history = [
        make_history_row(work_date=f"{day}/11/2025", product_code=code)
        for day, code in enumerate("xabb", start=15)
    ]
    history += [
        make_history_row(product_code="b ", pick_qty=5),
        make_history_row(product_code="c"),
        make_history_row(product_code="d"),
    ]
    history += [
        make_history_row(work_date=day)
        for day in ("23/11/2025", "21/12/2025", "20/12/2025 ", None)
    ]
    request.param(
        table(
            spark,
            "tote_history",
            [*history, make_history_row(None, store_id="7", pick_qty=0)],
        ),
        store,
    )
    return Warehouse(
        spark,
        store_routes=table(
            spark, "store_routes", [dict(store_id="42", channel="DIRECT")]
        ),
    )


def test_compare_periods_reads_only_requested_partitions(tables, store):
    out_of_range_files = [
        file
        for file in read_stored_archive(store).inputFiles()
        if not re.search("=2025-(11-1[6-8]|12-20)/", file)
    ]
    assert len(out_of_range_files) >= 3
    for file in out_of_range_files:
        Path(file.removeprefix("file:")).write_text("ruined on purpose for the test")

    first_row, second_row = collect_sorted_rows(
        compare_periods(tables, store, NOVEMBER, DECEMBER)
    )
    assert first_row[:4] + first_row[6:] == ("42", "DIRECT", 3, 1, 3, 7, 2, 1) and list(
        map(float, first_row[4:6])
    ) == [12.3, 10.1]
    assert second_row == ("7", None, 0, 1, 0, 0, 0, 0, 0, 0)
    part_files = Path(store.paths("period_comparison")[0].removeprefix("file:")).glob(
        "*.json"
    )
    assert {
        json.loads(line)["channel"]
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    } == {"DIRECT", None}

    swapped_row, _ = collect_sorted_rows(
        compare_periods(tables, store, DECEMBER, NOVEMBER)
    )
    assert (swapped_row[2::2], swapped_row[3::2]) == (first_row[3::2], first_row[2::2])
    same_period_row, _ = collect_sorted_rows(
        compare_periods(tables, store, DECEMBER, DECEMBER)
    )
    assert same_period_row[2::2] == same_period_row[3::2] == (*first_row[3:8:2], 0)


@pytest.mark.parametrize("view", ["picks", "totes"])
def test_query_date_filter_prunes_partitions(tables, store, capsys, view):
    stored_tables = tables.with_tables(tote_history=read_stored_archive(store))
    run_query(
        stored_tables,
        f"SELECT * FROM {{{view}}} WHERE work_date = :day",
        {"day": DECEMBER[1]},
    ).explain("formatted")
    assert re.search(r"PartitionFilters: .* = 2025-12-20", capsys.readouterr().out)


@pytest.mark.parametrize(
    "periods, units",
    [
        ([NOVEMBER, DECEMBER], [2, 4]),
        ([DECEMBER, DECEMBER], [4]),
        ([NOVEMBER, (DECEMBER[0], date.max)], [2, 4, 5]),
        ([DECEMBER[::-1]], []),
        ([], []),
    ],
    ids=["apart", "overlapping", "open", "reversed", "none"],
)
def test_period_filters_are_pushed_down_to_raw_archive(
    spark, tmp_path, capsys, periods, units
):
    work_dates = [
        "15/11/2025",
        "16/11/2025",
        "01/12/2025",
        "20/12/2025",
        "21/12/2025",
        "20/12/2025 ",
        "soon",
        None,
    ]
    history = [
        make_history_row(work_date=day, pick_qty=qty)
        for qty, day in enumerate(work_dates, start=1)
    ]
    raw_tables = Warehouse(
        spark, write_warehouse(tmp_path / "tables", tote_history=history)
    )
    result_df = run_query(raw_tables, "SELECT pick_qty FROM {picks}", periods=periods)
    assert collect_sorted_rows(result_df, "pick_qty") == units
    if units:
        result_df.explain("formatted")
        assert re.search(r"PushedFilters: .*In\(work_date", capsys.readouterr().out)


def test_explicit_archive_overrides_stored_archive(spark, store):
    seed_history(table(spark, "tote_history", [make_history_row(pick_qty=1)]), store)
    override_tables = warehouse(spark, tote_history=[make_history_row(pick_qty=2)])
    assert collect_sorted_rows(
        publish_query_result(
            override_tables, store, "answer", "SELECT pick_qty FROM {picks}"
        )
    ) == [(2,)]
