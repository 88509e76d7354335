"""Tests for order cleaning and master data maintenance."""

from decimal import Decimal

from tests.builders import (
    product,
    collect_sorted_rows,
    make_staging_row,
    table,
    warehouse,
)
from toteflow.operators import audits, masters, orders
from toteflow.plans.split import validate_staged_rows


def clean(tables):
    return orders.clean_order_lines(tables["order_staging"], tables["store_routes"])


def test_rejected_rows_get_first_matching_reason(spark):
    cases = [
        (dict(day="[Delivery_Date]", qty="PICK_QTY"), "header"),
        (dict(day=None, qty="0"), "bad_date"),
        (dict(qty="0.004", store="7", code="1800001"), "bad_quantity"),
        (dict(store="7 ", code="1800001", qty="0.5"), "on_shelf"),
        (dict(qty="0.5", store="X1"), "bad_units"),
        (dict(qty="2147483648"), "bad_units"),
        (dict(store=None, code="1800001"), "bad_store"),
        (dict(code=None), "unknown_product"),
        (dict(code="uncategorized"), "no_category"),
        (dict(code="flat"), "bad_volume"),
        (dict(code="negative"), "negative_weight"),
        (dict(store="07", code="1800001"), None),
        (dict(store="7", qty="2.99"), None),
    ]
    tables = warehouse(
        spark,
        order_staging=[
            make_staging_row(number, **fields)
            for number, (fields, _) in enumerate(cases)
        ],
        store_routes=[
            dict(store_id=store_id, store_type="ON SHELF ")
            for store_id in ("7", "7", None)
        ],
        products=[
            product(1),
            product(2, "1800001"),
            product(3, "uncategorized", category=None, per_small=0),
            product(4, "flat", "-1", per_small=700_001),
            product(5, "negative", "-0.001"),
            product(6, "negative ", "1"),
        ],
    )
    assert collect_sorted_rows(
        validate_staged_rows(tables), "line_id", "reason"
    ) == list(enumerate(reason for _, reason in cases))
    initial_validation_df = orders.validate_order_rows(
        tables["order_staging"], tables["store_routes"]
    )
    assert set(collect_sorted_rows(initial_validation_df, "reason")) == {
        "header",
        "bad_date",
        "bad_quantity",
        "on_shelf",
        None,
    }


def test_new_products_are_deduplicated_and_registered_once(spark):
    product_fields = [
        ("new", "Tea", "5"),
        ("new ", "Tea ", "5.0"),
        ("new", None, "5"),
        ("", "Tea", "x"),
        (None, "Tea", "5"),
    ]
    rows = [
        make_staging_row(n, code=code, name=name, grams=grams)
        for n, (code, name, grams) in enumerate(product_fields)
    ]
    tables = warehouse(
        spark,
        order_staging=[*rows, make_staging_row(9)],
        products=[product(70, "0200001  ")],
    )
    new_products_df = masters.build_new_products(tables["products"], clean(tables))

    expected = [("", "Tea", None, 0), ("new", None, 5, 0), ("new", "Tea", 5, 0)]
    assert (
        collect_sorted_rows(
            new_products_df, "product_code", "product_name", "weight_g", "po"
        )
        == expected
    )
    assert masters.build_new_products(
        tables["products"].unionByName(new_products_df), clean(tables)
    ).isEmpty()


def test_new_products_get_unique_row_ids_above_existing_max(spark):
    tables = warehouse(
        spark,
        order_staging=[make_staging_row(n, code=f"new {n}") for n in range(3000)],
        products=[product(70)],
    )
    row_ids = collect_sorted_rows(
        masters.build_new_products(tables["products"], clean(tables)), "product_row"
    )
    assert len(set(row_ids)) == 3000 and min(row_ids) > 70


def test_shelf_sku_comes_from_latest_staged_row(spark):
    rows = [
        make_staging_row(1, code="early"),
        make_staging_row(2, code="late ", qty="x"),
        make_staging_row(3, day="DELIVERY_DATE"),
    ]
    rows += [
        make_staging_row(4, day=None),
        make_staging_row(5, shelf="B01-01"),
        make_staging_row(6, shelf="B01-01 ", code=None),
    ]
    shelves = [
        dict(shelf_location=location, sku="old")
        for location in ("A01-01 ", "B01-01", None)
    ]
    assigned_df = masters.assign_zone_skus(
        table(spark, "shelf_zones", shelves), table(spark, "order_staging", rows)
    )
    assert collect_sorted_rows(assigned_df) == [
        (None, "old", "old", None),
        ("A01-01 ", "old", "late", 2),
        ("B01-01", "old", None, 6),
    ]


def test_source_links_avoid_row_explosion_on_duplicate_join_keys(spark):
    rows = [make_staging_row(n, line_no="1 ") for n in range(200)] + [
        make_staging_row(200, line_no="2"),
        make_staging_row(201, line_no=None),
    ]
    source_df = clean(
        warehouse(
            spark, order_staging=[*rows, make_staging_row(202, line_no="unasked")]
        )
    )
    orphans_df = clean(
        warehouse(spark, order_staging=[*rows, make_staging_row(203, line_no="lost")])
    ).drop("line_id")
    links_df = orders.link_source_lines(orphans_df, source_df)

    assert collect_sorted_rows(
        links_df, "line_no", "line_id", "candidates", "orphans"
    ) == [
        (None, None, 0, 1),
        *[("1", line_id, 200, 200) for line_id in range(200)],
        ("2", 200, 1, 1),
        ("lost", None, 0, 1),
    ]
    assert orders.explode_source_links(links_df).count() == 200 * 200 + 3


def test_ten_percent_weight_tolerance_is_inclusive(spark):
    weights = {"a": "110", "b": "110.001", "c": "90", "d": "89.999"}
    tables = warehouse(
        spark,
        order_staging=[
            make_staging_row(n, code=code, grams=grams)
            for n, (code, grams) in enumerate(weights.items())
        ],
        products=[product(n, code) for n, code in enumerate(weights)],
    )
    mismatches_df = audits.find_master_weight_mismatches(
        clean(tables), tables["products"]
    )
    assert collect_sorted_rows(mismatches_df, "file_weight_g", "reason") == [
        (Decimal("89.999"), "lighter_in_files"),
        (Decimal("110.001"), "heavier_in_files"),
    ]
