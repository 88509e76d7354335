"""Tests that compare query output with hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.builders import (
    make_history_row,
    element,
    payload,
    make_plan_row,
    product,
    collect_sorted_rows,
    make_staging_row,
    write_warehouse,
)
from toteflow.queries import packing, reports, stock


def december_date(day):
    return date(2025, 12, day)


@pytest.fixture
def orders_dir(tmp_path):
    """Store 42 orders 3 crates (12 kg each), 12 teas (10 per small tote) and an anvil; store 7 orders one tea."""
    return write_warehouse(
        tmp_path,
        order_staging=[
            make_staging_row(1, code="tea", qty="12"),
            make_staging_row(2, code="crate", qty="3"),
            make_staging_row(3, code="anvil"),
            make_staging_row(4, code="tea", store="7"),
        ],
        products=[
            product(1, "tea", "100", 10, units_per_large=20),
            product(2, "crate", "12000", 5, units_per_large=10),
            product(3, "anvil", "30000", 2, units_per_large=0),
        ],
        pick_locations=[
            dict(product_code=code, pick_loc="1", pick_zone=n)
            for n, code in enumerate(["crate", "tea"])
        ],
    )


def test_packing_efficiency(spark, orders_dir):
    """Boxes 1 to 3 hold one crate each, box 3 also holds 8 teas, box 4 the other 4 teas and box 5 the anvil."""
    result_row = (
        packing.packing_efficiency(spark, orders_dir).where("store_id = 42").first()
    )
    assert result_row[3:] == (
        5,
        1,
        3,
        2,
        pytest.approx(37.2 / 88),
        pytest.approx(1.8 / 4),
    )


def test_tote_size_comparison(spark, orders_dir):
    """With large totes, all teas are packed with the third crate; the anvil has zero capacity and is not packed."""
    result_df = packing.compare_tote_sizes(spark, orders_dir).drop("work_date")
    assert collect_sorted_rows(result_df) == [(7, 1, 1, 1, 1, 0), (42, 5, 3, 16, 15, 2)]


def test_zone_pick_list(spark, orders_dir):
    result_df = packing.zone_pick_list(spark, orders_dir)
    assert collect_sorted_rows(
        result_df, "stop_no", "product_code", "units", "order_lines", "stores", "totes"
    ) == [
        (1, "crate", 3, 1, 1, 3),
        (2, "tea", 13, 2, 2, 3),
        (3, "anvil", 1, 1, 1, 1),
    ]


def test_supplier_fill_rate(spark, tmp_path):
    elements = [
        element(6, OrderQty=10, SupplierCode="S", SupNotShip=1, NotPick=2),
        element(15, OrderQty=10, SupplierCode="S ", ProductCode="surplus"),
        element(5, OrderQty=0, SupplierCode="S", ProductCode="unordered"),
    ]
    result_df = stock.supplier_fill_rate(
        spark, write_warehouse(tmp_path, stock_payloads=[payload(1, elements)])
    )
    assert collect_sorted_rows(result_df) == [
        (december_date(20), "S", 2, 1, 20, 16, 0.8, 1, 2, 0, 0, 1)
    ]


def test_repack_after_sync(spark, tmp_path):
    """20 units are planned and 23 are received, all assigned to the first plan row. A tote holds 10."""
    tables = dict(
        pick_plan=[make_plan_row(1), make_plan_row(2)],
        stock_payloads=[payload(1, [element(23)])],
        products=[product(1)],
    )
    result_df = stock.repack_after_sync(spark, write_warehouse(tmp_path, **tables))
    assert collect_sorted_rows(result_df, "box", "qty") == [(1, 10), (2, 10), (3, 3)]


def test_route_load_sheet(spark, tmp_path):
    history = [
        make_history_row("2", "0.01", tote_id="A2", pick_qty=3),
        make_history_row("6", "0.04", tote_id="B2"),
        make_history_row("8", "0.1", tote_id="C1", store_id="7"),
        make_history_row(None, None, tote_id="D2"),
    ]
    result_df = reports.route_load_sheet(
        spark, write_warehouse(tmp_path, tote_history=history)
    )
    assert collect_sorted_rows(result_df) == [
        (
            december_date(20),
            "101",
            2,
            1,
            2,
            1,
            Decimal("26.2"),
            Decimal("0.17"),
            1,
            "A2",
        )
    ]


def test_channel_daily_trend(spark, tmp_path):
    totes_by_day = {1: 2, 3: 1, 8: 3, 9: 1}
    history = [
        make_history_row(work_date=f"0{day}/12/2025", tote_id=str(n))
        for day in totes_by_day
        for n in range(totes_by_day[day])
    ]
    result_df = reports.channel_daily_trend(
        spark, write_warehouse(tmp_path, tote_history=history)
    )
    first_week = [(2, 2), (0, 2), (1, 3), (0, 3), (0, 3), (0, 3), (0, 3)]
    expected = [(*counts, None, None) for counts in first_week] + [
        (3, 4, 2, 0.5),
        (1, 5, 0, None),
    ]
    assert [row[2:] for row in collect_sorted_rows(result_df)] == expected


def test_store_route_periods(spark, tmp_path):
    routes_by_day = {
        1: ["10"],
        2: ["9", "10"],
        4: ["9", "9", "10"],
        7: ["10", None, None],
    }
    history = [
        make_history_row(work_date=f"0{day}/12/2025", route_no=route)
        for day in routes_by_day
        for route in routes_by_day[day]
    ]
    result_df = reports.store_route_periods(
        spark, write_warehouse(tmp_path, tote_history=history)
    )
    assert collect_sorted_rows(result_df.drop("store_id")) == [
        (1, "10", december_date(1), december_date(2), 2, december_date(4)),
        (2, "9", december_date(4), december_date(4), 1, december_date(7)),
        (3, "10", december_date(7), december_date(7), 1, None),
    ]


def test_report_week_has_no_upper_date_bound(spark, tmp_path):
    days = ["13/12/2025", "14/12/2025", "14/12/2025 ", "01/01/2568", "15/12/2024"]
    warehouse_dir = write_warehouse(
        tmp_path, tote_history=[make_history_row(work_date=day) for day in days]
    )
    result_df = reports.tote_weight_report(spark, warehouse_dir)
    assert collect_sorted_rows(result_df, "report_date") == ["2025-12-14", "2568-01-01"]
