"""Tests for the landing-folder stock sync: bad input handling, incremental writes and exactly-once change logging.

The misnamed files and corrupt records in these tests are synthetic.
"""

import json
import os
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    element,
    payload,
    make_plan_row,
    collect_sorted_rows,
    table,
    warehouse,
)
from tests.stops import stop_at_publication
from toteflow.plans.stock import sync_stock
from toteflow.sources.feed_files import read_feed_files, stream_feed_logs
from toteflow.streaming.stock import (
    start_plan_corrections,
    start_receiving_progress,
    start_stock_sync,
)


def at(minutes):
    return datetime(2025, 12, 20, 6) + timedelta(minutes=minutes)


def line(response):
    return json.dumps(response, default=datetime.isoformat)


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def write_landing_files(landing_dir, responses):
    file_number = len(os.listdir(landing_dir)) + 1
    (landing_dir / f"{file_number}.jsonl").write_text(
        "".join(f"{line(response)}\n" for response in responses)
    )
    os.utime(landing_dir / f"{file_number}.jsonl", (file_number, file_number))


def reference_corrections(plan_rows, responses):
    """Apply each response in place to ``plan_rows``, which must be in rank order, and yield the changes."""
    latest_by_key = {}
    for response in responses:
        for position, detail in enumerate(json.loads(response["payload"])["detail"]):
            key = detail["StoreID"], detail["ProductCode"]
            receipt = (
                response["fetched_at"],
                response["payload_id"],
                position,
                detail["ReceiveQTY"],
            )
            latest_by_key[key] = max(receipt, latest_by_key.get(key, receipt))
        for key, (*_, received_qty) in latest_by_key.items():
            for rank, row in enumerate(
                row
                for row in plan_rows
                if (row["store_id"].rstrip(), row["product_code"]) == key
            ):
                old_qty = row["pick_qty"]
                old_note = row["product_size_od"]
                row["pick_qty"] = [received_qty, 0, 0, old_qty][min(rank, 3)]
                if old_note == "":
                    row["product_size_od"] = (
                        None if old_qty is None else f"QtyOld {old_qty}"
                    )
                if (old_qty, old_note) != (row["pick_qty"], row["product_size_od"]):
                    yield response["payload_id"], row["plan_row_id"], old_qty, row[
                        "pick_qty"
                    ], row["product_size_od"]


@pytest.mark.parametrize("batch_size", [60, 20])
def test_changes_are_logged_exactly_once_across_batches_and_restarts(
    spark, store, landing, request, batch_size
):
    rng = Random(1)

    def random_key():
        return str(rng.randrange(4)), rng.choice("abc")

    rows = [
        make_plan_row(
            n,
            rng.choice([None, 0, 2, 9]),
            store_id=store_id + " " * (n % 2),
            product_code=code,
        )
        for n, (store_id, code) in enumerate(random_key() for _ in range(40))
    ]
    rows = [
        {**row, "product_size_od": rng.choice(["", "", None, "big"])} for row in rows
    ]
    details = [
        element(rng.randrange(4), StoreID=store_id, ProductCode=code)
        for store_id, code in (random_key() for _ in range(120))
    ]
    responses = [
        payload(n, details[2 * n : 2 * n + 2], at(n + rng.randrange(25)))
        for n in range(60)
    ]
    plan_df = table(spark, "pick_plan", rows)
    if batch_size == 60:
        request.getfixturevalue("sliced")

    for offset in range(0, 60, batch_size):
        write_landing_files(
            landing, responses[offset : offset + batch_size][::-1] + responses[:3]
        )
        for after_commit in (False, True) if offset == 20 else ():
            with stop_at_publication(1, after_commit), pytest.raises(
                StreamingQueryException, match="InterruptedError"
            ):
                start_plan_corrections(str(landing), plan_df, store).awaitTermination()
        start_plan_corrections(str(landing), plan_df, store).awaitTermination()

    corrections_df = store.read("plan_corrections").drop(
        "work_date", "store_id", "tote_id", "product_code"
    )
    assert (
        collect_sorted_rows(corrections_df)
        == sorted(reference_corrections(rows, responses))
        and corrections_df.count() > 50
    )
    assert collect_sorted_rows(store.read("pick_plan")) == collect_sorted_rows(
        table(spark, "pick_plan", rows)
    )


def test_corrupt_records_and_misnamed_files_are_rejected_without_failing_stream(
    spark, store, landing
):
    valid_response = payload(1, [element(4)])
    rejected_response = payload(2, [element(99)], at(5))
    reasons_by_line = {
        line(rejected_response)[:-9]: "damaged_record",
        line(rejected_response) + line(rejected_response): "damaged_record",
        line({**rejected_response, "fetched_at": "soon"}): "damaged_record",
        line({**rejected_response, "payload_id": None}): "incomplete_record",
    }
    (landing / "1.jsonl").write_bytes(
        "\n".join([*reasons_by_line, "", line(valid_response)]).encode() + b"\n\xff\x00"
    )
    for name in ("1 (copy).jsonl", "2.jsonl.tmp", "3.jsonl.gz"):
        (landing / name).write_text(line(rejected_response))
    for _ in range(2):
        start_plan_corrections(
            str(landing), table(spark, "pick_plan", [make_plan_row(1)]), store
        ).awaitTermination()

    assert collect_sorted_rows(
        store.read("plan_corrections"), "payload_id", "qty_before", "qty_after"
    ) == [(1, 10, 4)]
    expected = [
        ("1.jsonl", reason, text)
        for text, reason in {**reasons_by_line, "�\0": "damaged_record"}.items()
    ]
    expected += [
        (name, "misnamed_file", None)
        for name in ("1 (copy).jsonl", "2.jsonl.tmp", "3.jsonl.gz")
    ]
    assert collect_sorted_rows(store.read("landing_rejects")) == sorted(expected)


def test_batch_with_only_misnamed_file_leaves_plan_unchanged(spark, store, landing):
    (landing / "054540-1 copy.json").write_text("{}")
    responses_df = read_feed_files(spark, str(landing), streaming=True)
    start_stock_sync(
        responses_df,
        table(spark, "pick_plan", [make_plan_row(1)]),
        store,
        log_corrections=True,
    ).awaitTermination()
    assert collect_sorted_rows(store.read("landing_rejects"), "file") == [
        "054540-1 copy.json"
    ]
    assert (
        collect_sorted_rows(store.read("pick_plan"), "pick_qty") == [10]
        and store.read("plan_corrections").isEmpty()
    )


@pytest.mark.parametrize("stream", ["sync", "progress"])
def test_single_store_response_rewrites_one_bucket(spark, store, landing, stream):
    plan_df = table(
        spark, "pick_plan", [make_plan_row(n, store_id=str(n)) for n in range(320)]
    )
    table_names = ["pick_plan", "receipts"] if stream == "sync" else ["receipts"]

    def run_stream(responses):
        write_landing_files(landing, responses)
        logs_df = stream_feed_logs(spark, str(landing))
        if stream == "sync":
            start_stock_sync(logs_df, plan_df, store, buckets=16).awaitTermination()
        else:
            start_receiving_progress(logs_df, store, buckets=16).awaitTermination()
        return {name: set(store.paths(name)) for name in table_names}

    paths_before = run_stream(
        [payload(n, [element(1, StoreID=str(n), OrderQty=7)]) for n in range(320)]
    )
    paths_after = run_stream(
        [payload(320, [element(7, StoreID="42", OrderQty=7)], at(5))]
    )
    for name in table_names:
        (rewritten_path,) = paths_after[name] - paths_before[name]
        assert (
            len(paths_after[name]) == 16
            and spark.read.parquet(rewritten_path).count() < 2 * 320 / 16
        )
    if stream == "sync":
        assert collect_sorted_rows(store.read("pick_plan"), "pick_qty") == [1] * 319 + [
            7
        ]
    else:
        assert collect_sorted_rows(store.read("receiving_progress"))[0][3:] == (
            320,
            320,
            1,
            326,
            319 * 6,
            at(5),
        )


def test_stream_resumes_from_plan_written_by_batch_job(spark, store, landing):
    rows = [make_plan_row(1), make_plan_row(2, store_id="7")]
    tables = warehouse(spark, pick_plan=rows, stock_payloads=[payload(1, [element(4)])])
    sync_stock(tables, store)
    write_landing_files(landing, [payload(2, [element(6, StoreID="7")])])
    start_plan_corrections(str(landing), tables["pick_plan"], store).awaitTermination()
    assert collect_sorted_rows(store.read("pick_plan"), "pick_qty") == [4, 6]
