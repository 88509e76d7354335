"""Tests for batch job outputs, recovery from interruptions and idempotent reruns."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.builders import (
    make_history_row,
    make_catalog_entry,
    product,
    collect_sorted_rows,
    make_staging_row,
    make_catalog_request,
    table,
    warehouse,
)
from tests.stops import stop_at_publication
from toteflow.operators import packing
from toteflow.operators.catalog import validate_requests
from toteflow.operators.ledger import StageMetrics
from toteflow.plans import archive, catalog, daily, late_orders, split
from toteflow.schemas import TOTE_HISTORY
from toteflow.sources.store import Store
from toteflow.sources.tables import Warehouse

RUN_DATE = date(2025, 12, 20)


@pytest.fixture
def tables(spark):
    dimensions = dict(width_cm=Decimal(7), height_cm=Decimal(8))
    return warehouse(
        spark,
        order_staging=[
            make_staging_row(1, day="DELIVERY_DATE"),
            make_staging_row(
                2, qty="12.5", name=None, store_name=None, line_no=None, width="n/a"
            ),
            make_staging_row(3, code="heavy", name="", shelf="B01-01"),
            make_staging_row(4, code="new", shelf="C01-01"),
        ],
        products=[
            product(
                1, product_name="Master tea", barcode="885", bin_seq="77", **dimensions
            ),
            product(2, "heavy", "30000", product_name="Anvil"),
        ],
        shelf_zones=[dict(shelf_location="A01-01", sku="old")],
        store_routes=[dict(store_id="42", channel="DIRECT")],
        tote_history=[make_history_row(), make_history_row(work_date="unreadable")],
    )


def contents(store):
    return {
        name: collect_sorted_rows(store.read(name).drop("archived_at"))
        for name in store.tables()
    }


def test_split_totes_publishes_all_output_tables(tables, store):
    split.split_totes(tables, store)

    manifest_df = store.read("manifest")
    assert collect_sorted_rows(
        manifest_df, "line_id", "tote_id", "tote_no", "box_label", "pick_qty"
    ) == [
        (2, "DC2300042032", "0042032", "3/4", 10),
        (2, "DC2300042042", "0042042", "4/4", 2),
        (3, "DC2300042022", "0042022", "2/4", 1),
    ]
    enriched_df = manifest_df.select(
        "product_name",
        "store_name",
        "bin_loc",
        "unit_width",
        "unit_height",
        "barcode",
        "status",
    )
    assert collect_sorted_rows(enriched_df.distinct()) == [
        ("", "Corner Shop", "1", 1, 3, None, 0),
        ("Master tea", "Corner Shop", "77", 7, 3, "885", None),
    ]
    assert store.read("tote_lines").count() == 3
    assert collect_sorted_rows(
        store.read("order_rejects"), "line_id", "col10", "reason"
    ) == [
        (1, "Tea", "header"),
        (4, "Tea", "unknown_product"),
    ]
    assert collect_sorted_rows(store.read("products"), "product_code") == [
        "0200001",
        "heavy",
        "new",
    ]
    assert collect_sorted_rows(store.read("shelf_zones")) == [("A01-01", "0200001")]
    assert collect_sorted_rows(store.read("oversize_lines"), "line_id", "reason") == [
        (3, "too_heavy")
    ]
    ledger_totals = [
        row[2:] for row in collect_sorted_rows(store.read("quantity_ledger"))
    ]
    assert ledger_totals == [(3, 14.5), (2, 13), (3, 13), (3, 13), (3, 13)]


def test_store_id_variants_share_totes_but_not_store_names(spark):
    named_rows = [
        make_staging_row(1, store="42", store_name="Plain"),
        make_staging_row(2, store="042", store_name="Zero"),
    ]
    unnamed_rows = [
        make_staging_row(3, store="042", store_name=None),
        make_staging_row(4, store=" 42", store_name=None),
    ]
    tables = warehouse(
        spark, order_staging=named_rows + unnamed_rows, products=[product(1)]
    )
    packed = split.pack_orders(split.validate_orders(tables), tables["products"])
    assert collect_sorted_rows(
        packed.manifest, "no_per_tote", "store_id", "store_name"
    ) == [
        (1, "42", "Plain"),
        (2, "042", "Zero"),
        (3, "042", "Zero"),
        (4, " 42", None),
    ]


def test_split_totes_avoids_ledger_rescans_and_leaves_no_catalog_tables(
    spark, tables, store, monkeypatch
):
    monkeypatch.setattr(
        StageMetrics,
        "recounted",
        lambda metrics: pytest.fail("A stage was read again."),
    )
    split.split_totes(tables, store)
    assert collect_sorted_rows(store.read("quantity_ledger"), "total_qty") == [
        13,
        13,
        13,
        13,
        14.5,
    ]
    assert all(
        catalog_table.isTemporary for catalog_table in spark.catalog.listTables()
    )


def test_failed_quantity_reconciliation_publishes_nothing(tables, store, monkeypatch):
    original_build_manifest = split.build_manifest
    monkeypatch.setattr(
        split,
        "build_manifest",
        lambda *args: original_build_manifest(*args).where("box != 4"),
    )
    with pytest.raises(ValueError, match="disagree"):
        split.split_totes(tables, store)
    assert store.tables() == []


def test_resumed_daily_run_matches_uninterrupted_run(spark, tables, store, tmp_path):
    baseline_store = Store(spark, str(tmp_path / "undisturbed"))
    daily.daily_run(tables, baseline_store, RUN_DATE)
    assert collect_sorted_rows(baseline_store.read("delivery_stats")) == [
        ("DIRECT", 4, None, None, None)
    ]

    # Interrupt after the split, then between archiving and recording its completion, then during reporting.
    for publication in (3, 3, 3):
        with stop_at_publication(publication), pytest.raises(InterruptedError):
            daily.daily_run(tables, store, RUN_DATE)
    manifest_files = store.paths("manifest")
    daily.daily_run(tables, store, RUN_DATE)
    assert store.paths("manifest") == manifest_files
    assert contents(store) == contents(baseline_store)

    daily.daily_run(tables, store, RUN_DATE)
    assert store.paths("manifest") != manifest_files
    assert contents(store) == contents(baseline_store)


def test_resplitting_late_orders_matches_full_repack(spark, odd_dir, store):
    lines_df = late_orders.get_lines_with_late_flag(Warehouse(spark, odd_dir))
    late_orders.pack_on_time_orders(lines_df, store)
    on_time_partitions = [
        path for path in store.paths("allocations") if path.endswith("2026-01-09")
    ]

    change_count = late_orders.resplit_late_orders(lines_df, store).count()
    assert change_count > 0 and on_time_partitions[0] in store.paths("allocations")
    assert late_orders.resplit_late_orders(lines_df, store).isEmpty()
    assert store.read("allocation_changes").count() == change_count
    columns = ["line_id", "box", "qty"]
    assert collect_sorted_rows(
        store.read("allocations"), *columns
    ) == collect_sorted_rows(packing.pack_totes(lines_df), *columns)


def test_archiving_appends_new_keys_once(spark, store):
    history_df = table(
        spark,
        "tote_history",
        [make_history_row(), make_history_row(work_date=None, product_code=None)],
    )
    existing_key_rows = [
        make_history_row(work_date="20/12/2025 ", pick_qty=9),
        make_history_row(work_date=None, product_code=None),
    ]
    null_tote_rows = [make_history_row(tote_id=None)]
    new_rows = [make_history_row(tote_id="new")] * 2 + [
        make_history_row(work_date="unreadable")
    ]
    pending_df = table(
        spark, "pending_manifest", existing_key_rows + null_tote_rows + new_rows
    )
    archived_at = datetime(2025, 9, 28, 3)

    archive.seed_history(history_df, store)
    seeded_files = store.paths(archive.HISTORY_TABLE)
    with stop_at_publication(1), pytest.raises(InterruptedError):
        archive.archive_manifest(pending_df, store, archived_at)
    assert collect_sorted_rows(
        archive.archive_manifest(pending_df, store, archived_at)
    ) == collect_sorted_rows(table(spark, "pending_manifest", new_rows))
    assert archive.archive_manifest(pending_df, store).isEmpty()

    expected_df = history_df.union(
        table(
            spark,
            "tote_history",
            [{**row, "archived_at": archived_at} for row in new_rows],
        )
    )
    assert collect_sorted_rows(
        store.read(archive.HISTORY_TABLE), *TOTE_HISTORY.names
    ) == collect_sorted_rows(expected_df)
    assert set(seeded_files) < set(store.paths(archive.HISTORY_TABLE))


def test_replacing_manifest_days_is_atomic_and_idempotent(spark, store):
    def make_snapshot(shift_no, *days):
        return table(
            spark,
            "pending_manifest",
            [make_history_row(work_date=day, shift_no=shift_no) for day in days],
        )

    archive.replace_manifest_days(
        make_snapshot("old", "18/12/2025", "19/12/2025", "20/12/2025"), store
    )
    initial_contents = contents(store)
    run_days = [date(2025, 12, 19), date(2025, 12, 20)]
    pending_df = make_snapshot("new", "18/12/2025", "20/12/2025", "20/12/25")
    with stop_at_publication(1), pytest.raises(InterruptedError):
        archive.replace_manifest_days(pending_df, store, run_days)
    assert contents(store) == initial_contents

    for _ in range(2):
        archive.replace_manifest_days(pending_df, store, run_days)
        stored_rows = collect_sorted_rows(
            store.read("manifests"), "work_date", "shift_no"
        )
        assert [(day.day, shift_no) for day, shift_no in stored_rows] == [
            (18, "old"),
            (20, "new"),
        ]
    rejected_rows = collect_sorted_rows(
        store.read("manifest_rejects"), "work_date", "reason"
    )
    assert rejected_rows == [("18/12/2025", "outside_run"), ("20/12/25", "bad_date")]


def test_load_tote_history_loads_or_rejects_every_row(spark, odd_dir, store):
    history_df = Warehouse(spark, odd_dir)["tote_history"]
    for _ in range(2):
        archive.load_tote_history(history_df, store)
    assert (
        store.read("typed_history").count() + store.read("history_rejects").count()
        == history_df.count()
    )
    assert all(
        "work_date=2025-12-20" in file
        for file in store.read("typed_history", [RUN_DATE]).inputFiles()
    )


def test_merge_allocations_adds_each_batch_exactly_once(spark, store):
    existing_df = table(
        spark,
        "tote_history",
        [make_history_row(pick_qty=5), make_history_row(product_code="kept")],
    )
    batches = {
        "first": [
            make_history_row(pick_qty=2),
            make_history_row(product_code="added "),
        ],
        "second": [make_history_row(pick_qty=-7)],
    }
    for batch_id in ["first", "first", "second", "first"]:
        archive.merge_allocations(
            existing_df,
            table(spark, "pending_manifest", batches[batch_id]),
            store,
            batch_id,
        )
    assert collect_sorted_rows(
        store.read("tote_allocations"), "product_code", "qty"
    ) == [("0200001", 0), ("added", 1), ("kept", 1)]


def test_append_catalog_processes_each_request_exactly_once(spark, store):
    entries_df = table(
        spark, "catalog_entries", [make_catalog_entry(1), make_catalog_entry(3)]
    )
    requests = [
        make_catalog_request(5, price=-1),
        make_catalog_request(6, price=0),
        make_catalog_request(7, price="0", imageUrl="mine"),
    ]
    with stop_at_publication(2), pytest.raises(InterruptedError):
        catalog.append_catalog(
            entries_df, table(spark, "catalog_requests", requests), store
        )
    for batch in (
        requests,
        requests,
        [*requests, make_catalog_request(8, price=2.675)],
    ):
        catalog.append_catalog(
            entries_df, table(spark, "catalog_requests", batch), store
        )

    default_image_url = "https://img.example/default.jpg"
    new_entries_df = store.read(catalog.CATALOG_TABLE).where("entry_id > 3")
    assert collect_sorted_rows(
        new_entries_df, "entry_id", "request_id", "price", "image_url"
    ) == [
        (4, 5, -1, default_image_url),
        (5, 7, 0, "mine"),
        (6, 8, Decimal("2.68"), default_image_url),
    ]
    assert collect_sorted_rows(
        store.read(catalog.REJECTS_TABLE), "request_id", "reason"
    ) == [(6, "missing_price")]


def test_request_body_must_be_single_json_object_but_allows_nested_duplicate_keys(
    spark, store
):
    """Both request bodies are synthetic."""
    prefix = '{"name":"a","origin":"b","price":1'
    bodies = [prefix + '},null],"x":[1', prefix + ',"imageUrl":{"k":1,"k":2}}']
    requests = [
        {**make_catalog_request(n), "request_body": body}
        for n, body in enumerate(bodies)
    ]
    catalog.append_catalog(
        table(spark, "catalog_entries", []),
        table(spark, "catalog_requests", requests),
        store,
    )
    assert collect_sorted_rows(
        store.read(catalog.REJECTS_TABLE), "request_id", "reason"
    ) == [(0, "bad_json")]
    assert collect_sorted_rows(store.read(catalog.CATALOG_TABLE), "request_id") == [1]


def test_validates_prices_in_scientific_notation(spark):
    prices = ["1.2345e2", "1e-300", "1e-999999999", "1e400", "-0.0", "true", '"1e2"']
    bodies = ['{"name":"a","origin":"b","price":%s}' % price for price in prices]
    requests = [
        {**make_catalog_request(n), "request_body": body}
        for n, body in enumerate(bodies)
    ]
    validated_rows = collect_sorted_rows(
        validate_requests(table(spark, "catalog_requests", requests)),
        "request_id",
        "reason",
        "price",
    )
    reject_reasons = [
        "missing_price",
        "bad_price",
        "missing_price",
        "bad_price",
        "bad_price",
    ]
    assert [reason or price for _, reason, price in validated_rows] == [
        Decimal("123.45"),
        0,
        *reject_reasons,
    ]
