"""Example-based tests for the stock feed and stock sync. The malformed responses are synthetic."""

import json
from datetime import date, datetime

import pytest

from tests.builders import (
    element,
    payload,
    make_plan_row,
    collect_sorted_rows,
    make_catalog_request,
    table,
    warehouse,
)
from toteflow.operators import stock_feed, stock_sync
from toteflow.operators.catalog import validate_requests
from toteflow.plans import stock
from toteflow.schemas import PICK_PLAN
from toteflow.sources.feed_files import read_feed_files
from toteflow.sources.tables import Warehouse

FRIDAY = datetime(2025, 12, 19, 6)
SATURDAY = datetime(2025, 12, 20, 6)


def parse_latest_receipts(payloads_df):
    return stock_feed.get_latest_receipts(stock_feed.flatten_stock_feed(payloads_df))


@pytest.mark.parametrize(
    ("plan", "received", "synced", "all_emptied", "spread"),
    [
        ([10], 7, [7], [7], [7]),
        ([10, 10, 5], 22, [22, 0, 0], [22, 0, 0], [10, 10, 2]),
        ([10, 10, 10, 5], 40, [40, 0, 0, 5], [40, 0, 0, 0], [10, 10, 10, 10]),
        ([None, -2, 4], -1, [-1, 0, 0], [-1, 0, 0], [0, 0, 0]),
        ([10, None], "2.5", [10, None], [10, None], [10, None]),
    ],
)
def test_received_quantity_is_allocated_to_plan_rows(
    spark, plan, received, synced, all_emptied, spread
):
    plan = table(
        spark,
        "pick_plan",
        [make_plan_row(row_id, qty) for row_id, qty in enumerate(plan)],
    )
    receipts_df = parse_latest_receipts(
        table(spark, "stock_payloads", [payload(1, [element(received)])])
    )

    def collect_quantities(df):
        return [qty for _, qty in collect_sorted_rows(df, "plan_row_id", "pick_qty")]

    assert collect_quantities(stock_sync.sync_plan(plan, receipts_df)) == synced
    assert (
        collect_quantities(stock_sync.sync_plan(plan, receipts_df, zero_through=None))
        == all_emptied
    )
    assert collect_quantities(stock_sync.allocate_receipts(plan, receipts_df)) == spread


def test_previous_quantity_is_recorded_only_when_note_is_blank(spark):
    cases = [(10, ""), (4, "  "), (None, ""), (10, None), (10, "big")]
    plan_df = table(
        spark,
        "pick_plan",
        [
            make_plan_row(n, qty, product_size_od=note)
            for n, (qty, note) in enumerate(cases)
        ],
    )
    synced_df = stock_sync.sync_plan(
        plan_df,
        parse_latest_receipts(
            table(spark, "stock_payloads", [payload(1, [element(7)])])
        ),
    )
    actual_notes = [
        note
        for _, note in collect_sorted_rows(synced_df, "plan_row_id", "product_size_od")
    ]
    assert actual_notes == ["QtyOld 10", "QtyOld 4", None, None, "big"]


def test_sync_is_idempotent(spark, odd_dir, store):
    tables = Warehouse(spark, odd_dir)
    stock.sync_stock(tables, store)
    first_run_df = store.read("pick_plan")
    stock.sync_stock(tables.with_tables(pick_plan=first_run_df), store)
    assert (
        collect_sorted_rows(store.read("pick_plan"))
        == collect_sorted_rows(first_run_df)
        != collect_sorted_rows(tables["pick_plan"])
    )
    assert (store.tables(), first_run_df.schema) == (
        ["feed_rejects", "pick_plan", "stock_feed"],
        PICK_PLAN,
    )


def test_keeps_latest_valid_element_by_fetch_time(spark):
    payloads = [
        payload(1, [element(5), element(6)], datetime(2025, 12, 20, 9)),
        payload(2, [element(1)], datetime(2025, 12, 20, 8)),
        payload(3, [element("x")], datetime(2025, 12, 20, 10)),
        payload(4, [], datetime(2025, 12, 20, 11)),
    ]
    assert collect_sorted_rows(
        parse_latest_receipts(table(spark, "stock_payloads", payloads)),
        "received_qty",
        "versions",
    ) == [(6, 3)]


def test_rejects_preserve_raw_text(spark):
    truncated_json = json.dumps({"detail": [element(1), element(2)]})[:-20]
    contents = [truncated_json, '{"Detail":[]}', [element(1), element(3.0), 7], []]
    payloads = [
        payload(payload_id, content)
        for payload_id, content in enumerate(contents, start=1)
    ]
    rejects = collect_sorted_rows(
        stock_feed.feed_rejects(table(spark, "stock_payloads", payloads)).drop(
            "fetched_at"
        )
    )
    assert rejects == [
        (1, 0, "bad_json", truncated_json),
        (2, 0, "no_detail", '{"Detail":[]}'),
        (3, 2, "bad_quantity", json.dumps(element(3.0), separators=(",", ":"))),
        (3, 3, "missing_key", "7"),
    ]


def test_reload_overwrites_date_partition_even_with_no_valid_rows(spark, store):
    payloads = [payload(1, [element(1)], FRIDAY), payload(2, [element(2)], SATURDAY)]
    payloads += [payload(3, [element(3)], FRIDAY, "FC06")]
    stock.load_stock_feed(warehouse(spark, stock_payloads=payloads), store)
    assert collect_sorted_rows(store.read("stock_feed"), "payload_id") == [1, 2]

    reload_tables = warehouse(
        spark,
        stock_payloads=[
            payload(4, "<html>", SATURDAY),
            payload(5, [element(5)], FRIDAY),
        ],
    )
    stock.load_stock_feed(reload_tables, store, dates=[SATURDAY.date()])
    assert collect_sorted_rows(store.read("stock_feed"), "payload_id") == [1]
    assert collect_sorted_rows(store.read("feed_rejects"), "payload_id") == [4]


def test_reads_landing_files_as_payloads(spark, tmp_path):
    text = '{"detail":\n[{"ProductName": "ชา"}]}'
    for code, day, name in [
        ("FC01", 19, "054540-7"),
        ("FC01", 20, "235959-8"),
        ("FC06", 20, "000000-9"),
    ]:
        file = tmp_path / f"warehouse_code={code}/fetch_date=2025-12-{day}/{name}.json"
        file.parent.mkdir(parents=True)
        file.write_text(text)
    payloads_df = stock_feed.filter_payloads(
        read_feed_files(spark, str(tmp_path), [date(2025, 12, 20)])
    )
    assert collect_sorted_rows(payloads_df) == [
        (8, "FC01", datetime(2025, 12, 20, 23, 59, 59), text)
    ]


def test_json_payload_with_trailing_garbage_is_rejected(spark):
    payloads_df = table(
        spark,
        "stock_payloads",
        [payload(1, json.dumps({"detail": [element(1)]}) + ',null],"x":[1')],
    )
    assert collect_sorted_rows(stock_feed.flatten_stock_feed(payloads_df)) == []
    assert collect_sorted_rows(stock_feed.feed_rejects(payloads_df), "reason") == [
        "bad_json"
    ]


def test_non_object_elements_are_rejected_regardless_of_duplicate_keys_or_session_state(
    spark, configure
):
    double_encoded_json = json.dumps(json.dumps(element(9)))
    duplicate_key_json = '{"Note":1,"Note":2,' + json.dumps(element(1))[1:]
    text = f'{{"detail":[{duplicate_key_json},{double_encoded_json},[{duplicate_key_json}],-0.5]}}'
    payloads_df = table(spark, "stock_payloads", [payload(1, text)])

    def collect_receipts_and_rejects():
        rejects = collect_sorted_rows(
            stock_feed.feed_rejects(payloads_df), "element_no", "reason"
        )
        return (
            collect_sorted_rows(
                parse_latest_receipts(payloads_df), "received_qty", "versions"
            ),
            rejects,
        )

    expected = ([(1, 1)], [(element_no, "missing_key") for element_no in (2, 3, 4)])
    original_conf = spark.conf.getAll
    assert collect_receipts_and_rejects() == expected
    validate_requests(
        table(spark, "catalog_requests", [make_catalog_request(1)])
    ).collect()
    assert (
        collect_receipts_and_rejects() == expected
        and spark.conf.getAll == original_conf
    )
    configure({"spark.sql.variant.allowDuplicateKeys": "true"})
    assert collect_receipts_and_rejects() == expected


def test_misnamed_files_are_quarantined_and_pruned_partitions_are_not_read(
    spark, store, tmp_path
):
    partition_dir = "warehouse_code=FC01/fetch_date=2025-12-20"
    misnamed_files = [
        f"{partition_dir}/{name}"
        for name in (
            "054540-1 copy.json",
            "256100-2.json",
            f"060000-{2**63}.json",
            "x.json.gz",
        )
    ]
    misnamed_files += [
        "notes.txt",
        f"old/{partition_dir}/070000-3.json",
        "warehouse_code=FC01/fetch_date=2025-02-30/070000-4.json",
    ]
    pruned_files = [
        f"{other_dir}/070000-5.json"
        for other_dir in (
            partition_dir.replace("FC01", "FC06"),
            partition_dir.replace("12-20", "12-19"),
        )
    ]
    for name in [f"{partition_dir}/054540.25-1.json", *misnamed_files, *pruned_files]:
        (tmp_path / "feed" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "feed" / name).write_text(payload(1, [element(4)])["payload"])
    landing_df = read_feed_files(spark, str(tmp_path / "feed"), [SATURDAY.date()])
    for name in pruned_files:
        (tmp_path / "feed" / name).unlink()

    stock.load_stock_feed(Warehouse(spark, stock_payloads=landing_df), store)
    assert collect_sorted_rows(store.read("stock_feed"), "fetched_at") == [
        datetime(2025, 12, 20, 5, 45, 40, 250_000)
    ]
    assert collect_sorted_rows(store.read("landing_rejects")) == [
        (name, "misnamed_file", None) for name in sorted(misnamed_files)
    ]
