"""Scalability tests: task count grows with table size, task size stays bounded, and wide rows are not shuffled."""

import random
import re
from contextlib import ExitStack
from typing import NamedTuple

import pytest
from pyspark.sql.functions import expr, input_file_name, lit, spark_partition_id
from pyspark.sql.classic.dataframe import DataFrame

from tests.builders import (
    make_history_row,
    element,
    payload,
    make_plan_row,
    product,
    collect_sorted_rows,
    make_staging_row,
    warehouse,
    write_warehouse,
)
from tests.compare import assert_matches_sql, run_duckdb_query
from toteflow import session
from toteflow.operators.masters import build_new_products
from toteflow.operators.orders import parse_order_lines
from toteflow.plans import stock
from toteflow.plans.archive import archive_manifest, seed_history
from toteflow.plans.operation import apply_run
from toteflow.plans.split import split_totes
from toteflow.queries import packing, packing_sql
from toteflow.queries.stock import sync_stock, sync_stock_all_totes
from toteflow.sources.tables import Warehouse, stream_table
from toteflow.streaming.orders import start_packing
from toteflow.streaming.stock import start_stock_sync

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class CapturedWrite(NamedTuple):
    columns: set[str]
    plan: str
    partitions: int

    @property
    def shuffled(self):
        return "".join(re.findall(r"\) Exchange\nInput .*", self.plan))


@pytest.fixture
def writes(monkeypatch):
    """Capture DataFrame writes and return a function that selects those containing the given columns."""
    captured_writes = []
    original_write = DataFrame.write.fget

    def capture_write(df):
        plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        captured_writes.append(
            CapturedWrite(
                set(df.columns), plan, session.get_shuffle_partitions(df.sparkSession)
            )
        )
        return original_write(df)

    monkeypatch.setattr(DataFrame, "write", property(capture_write))
    return lambda *columns: [
        write for write in captured_writes if write.columns.issuperset(columns)
    ]


@pytest.fixture
def small_tasks(monkeypatch, configure):
    """Lower the rows-per-task limit so that a few hundred rows count as a large table."""
    monkeypatch.setattr(session, "_ROWS_PER_TASK", 50)
    configure({SHUFFLE_PARTITIONS_KEY: "2"})


@pytest.fixture
def feed_dir(tmp_path):
    store_ids = [str(number) for number in range(300)]
    payloads = [
        payload(1, [element(5, StoreID=store_id) for store_id in store_ids]),
        payload(2, "<made-up error page>"),
    ]
    plan_rows = [
        make_plan_row(number, store_id=store_id)
        for number, store_id in enumerate(store_ids)
    ]
    return write_warehouse(
        tmp_path / "feed", stock_payloads=payloads, pick_plan=plan_rows
    )


def assert_parsed_once_and_not_cached(writes):
    (parse_write,) = [write for write in writes() if "from_json" in write.plan]
    assert (
        "InMemoryRelation" not in parse_write.plan
        and "payload" not in parse_write.columns
    )


def test_overlapping_bounded_tasks_contexts_restore_session_conf(
    spark, small_tasks, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "5k"})
    original_conf = {
        key: spark.conf.get(key)
        for key in (SHUFFLE_PARTITIONS_KEY, *session._TASK_SIZE_CONF)
    }
    with ExitStack() as outer_context:
        outer_context.enter_context(session.bounded_tasks(spark, 1000))
        with session.bounded_tasks(spark, 200):
            assert session.get_shuffle_partitions(spark) == 20
            outer_context.close()
            assert session.get_shuffle_partitions(spark) == 4
            assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "5120"
    assert {key: spark.conf.get(key) for key in original_conf} == original_conf


def test_streaming_sync_materializes_parsed_payloads(
    spark, store, feed_dir, tmp_path, writes
):
    tables = Warehouse(spark, feed_dir)
    landing_dir = str(tmp_path / "landing")
    tables["stock_payloads"].write.parquet(landing_dir)
    start_stock_sync(
        stream_table(spark, "stock_payloads", landing_dir), tables["pick_plan"], store
    ).awaitTermination()
    assert_parsed_once_and_not_cached(writes)
    assert collect_sorted_rows(store.read("pick_plan"), "pick_qty") == [5] * 300
    assert collect_sorted_rows(store.read("landed_feed_rejects"), "raw_text") == [
        "<made-up error page>"
    ]


@pytest.fixture
def orders_dir(tmp_path, small_tasks, monkeypatch):
    monkeypatch.setattr(session, "_FEWEST_ROWS_PER_FILE", 1)
    staging_rows = [
        make_staging_row(
            n, store=str(n % 7), day=f"2{3 + n % 2}/12/68", qty=str(1 + n % 12)
        )
        for n in range(-20, 280)
    ]
    history_rows = [make_history_row(tote_id=f"DC{n}") for n in range(100)]
    product_rows = [product(1, units_per_large=20)]
    return write_warehouse(
        tmp_path / "orders",
        order_staging=staging_rows,
        products=product_rows,
        tote_history=history_rows,
    )


def test_is_clustered_by_requires_long_key_runs_and_small_partitions(
    spark, small_tasks, monkeypatch
):
    df = spark.range(0, 20_000, numPartitions=2)
    cluster_key = expr("id div 5000")
    assert session.is_clustered_by(df, cluster_key)
    assert not session.is_clustered_by(df, expr("id % 100"))
    assert not session.is_clustered_by(df.where("id < 0"), cluster_key)
    assert not session.is_clustered_by(
        df.join(spark.range(20_000).hint("merge"), "id"), cluster_key
    )
    monkeypatch.setattr(session, "_MOST_ROWS_SORTED", 9_999)
    assert not session.is_clustered_by(df, cluster_key)


def test_large_run_does_not_shuffle_wide_rows(spark, store, orders_dir, writes):
    apply_run(Warehouse(spark, orders_dir), store)
    assert not [
        write for write in writes() if re.search("col11#|product_size#", write.shuffled)
    ]
    assert_matches_sql(
        store.read("manifest").drop("packed_in_run"),
        orders_dir,
        packing_sql.MANIFEST_SQL,
    )


def test_large_archive_seed_and_append_shuffle_only_keys(
    spark, store, orders_dir, writes
):
    history_df = Warehouse(spark, orders_dir)["tote_history"]
    seed_history(history_df, store)
    pending_df = history_df.union(
        history_df.withColumn("product_code", lit(None).cast("string"))
    ).drop("archived_at")
    assert (
        collect_sorted_rows(archive_manifest(pending_df, store), "product_code")
        == [None] * 100
    )
    assert not [write for write in writes() if "product_name#" in write.shuffled]
    assert archive_manifest(pending_df, store).isEmpty()


def test_logging_corrections_computes_plan_ranks_and_receipt_history_once(
    spark, store, writes
):
    payloads = [payload(1, [element(5)]), payload(2, [element(7)])]
    tables = warehouse(
        spark, pick_plan=[make_plan_row(1), make_plan_row(2)], stock_payloads=payloads
    )
    stock.seed_plan(tables["pick_plan"], store)
    with store.publish() as publication:
        stock.apply_payloads(
            publication, tables["stock_payloads"], log_corrections=True
        )
    corrections = collect_sorted_rows(
        store.read("plan_corrections"),
        "payload_id",
        "plan_row_id",
        "qty_before",
        "qty_after",
    )
    assert corrections == [(1, 1, 10, 5), (1, 2, 10, 0), (2, 1, 5, 7)]
    query_plans = "".join(write.plan for write in writes("payload_id"))
    assert query_plans.count("AS rank#") == 1 and query_plans.count("AS standing#") == 1


def test_packing_partitions_scale_with_tote_line_count(spark, orders_dir, writes):
    assert_matches_sql(
        packing.quantity_ledger(spark, orders_dir),
        orders_dir,
        packing_sql.QUANTITY_LEDGER_SQL,
    )
    assert [write.partitions for write in writes("no_per_tote")] == [7, 7]
    assert session.get_shuffle_partitions(spark) == 2


def test_split_totes_packs_in_bounded_tasks(spark, orders_dir, writes):
    assert_matches_sql(
        packing.split_totes(spark, orders_dir), orders_dir, packing_sql.MANIFEST_SQL
    )
    assert [write.partitions for write in writes("no_per_tote")] == [7, 7]


def test_bill_of_materials_partitions_scale_with_manifest_size(
    spark, orders_dir, writes
):
    components_df = packing.hand_off_bill_of_materials(spark, orders_dir)
    assert_matches_sql(components_df, orders_dir, packing_sql.BILL_OF_MATERIALS_SQL)
    line_count = len(run_duckdb_query(orders_dir, packing_sql.MANIFEST_SQL))
    assert [write.partitions for write in writes("component_no")] == [
        session.estimate_task_count(line_count)
    ]


def test_load_stock_feed_materializes_parsed_payloads(spark, store, feed_dir, writes):
    stock.load_stock_feed(Warehouse(spark, feed_dir), store)
    assert_parsed_once_and_not_cached(writes)
    assert store.read("stock_feed").count() == 300 and collect_sorted_rows(
        store.read("feed_rejects"), "reason"
    ) == ["bad_json"]


def test_sync_stock_materializes_parsed_payloads(spark, feed_dir, small_tasks, writes):
    assert collect_sorted_rows(sync_stock(spark, feed_dir), "pick_qty") == [5] * 300
    assert_parsed_once_and_not_cached(writes)
    assert [write.partitions for write in writes("plan_row_id")] == [6]


def test_sync_stock_all_totes_materializes_parsed_payloads(spark, tmp_path, writes):
    plan_rows = [make_plan_row(number) for number in range(5)]
    payloads = [payload(1, [element(7)])]
    data_dir = write_warehouse(tmp_path, pick_plan=plan_rows, stock_payloads=payloads)
    assert collect_sorted_rows(sync_stock_all_totes(spark, data_dir), "pick_qty") == [
        0,
        0,
        0,
        0,
        7,
    ]
    assert_parsed_once_and_not_cached(writes)


def test_large_totes_are_packed_in_bounded_tasks(spark, orders_dir, writes):
    assert_matches_sql(
        packing.split_totes_large(spark, orders_dir),
        orders_dir,
        packing_sql.LARGE_MANIFEST_SQL,
    )
    assert [write.partitions for write in writes("no_per_tote")] == [6, 6]


def test_streaming_orders_are_parsed_on_all_cores_and_packed_with_one_shuffle(
    spark, store, orders_dir, writes
):
    tables = Warehouse(spark, orders_dir)
    landing_dir = f"{orders_dir}/landing"
    tables["order_staging"].write.parquet(landing_dir)
    start_packing(
        stream_table(spark, "order_staging", landing_dir), tables, store
    ).awaitTermination()
    (validation_write,), (packing_write,) = writes("grams", "reason"), writes(
        "last_box"
    )
    assert re.search(
        rf"hashpartitioning\(line_id#\d+L, {spark.sparkContext.defaultParallelism}\)",
        validation_write.plan,
    )
    assert packing_write.plan.count("hashpartitioning(work_date") == 1
    assert sum(collect_sorted_rows(store.read("arrival_allocations"), "qty")) == 1950


@pytest.fixture
def best_seller(spark, configure):
    """Build synthetic orders skewed to one store and product, with 48 MB of random names and broadcast joins disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(0)
    staging_rows = [
        make_staging_row(number, name=rng.randbytes(2_000).hex())
        for number in range(12_000)
    ]
    return warehouse(
        spark, order_staging=staging_rows, products=[product(1, units_per_large=20)]
    )


def assert_units_split_evenly(manifest_df, boxes):
    rows_per_task = collect_sorted_rows(
        manifest_df.groupBy(input_file_name()).count(), "count"
    )
    assert sum(rows_per_task) == 12_000 and max(rows_per_task) < 8_000
    assert collect_sorted_rows(manifest_df.groupBy("box").count()) == [
        (box, 12_000 // boxes) for box in range(1, boxes + 1)
    ]


def test_split_totes_distributes_skewed_product_across_tasks(spark, store, best_seller):
    split_totes(best_seller, store)
    assert_units_split_evenly(store.read("manifest"), boxes=1_200)
    assert spark.conf.get("spark.sql.adaptive.skewJoin.skewedPartitionFactor") == "5.0"


def test_payloads_parsed_in_one_partition_are_read_back_in_multiple_partitions(spark):
    # Use random names so that the data does not compress.
    rng = random.Random(0)
    payloads = [
        payload(number, [element(5, ProductName=rng.randbytes(1_500).hex())])
        for number in range(2_000)
    ]
    with session.bounded_tasks(spark):
        parsed_df = stock._materialize_parsed_payloads(
            warehouse(spark, stock_payloads=payloads)["stock_payloads"].coalesce(1)
        )
        rows_per_task = collect_sorted_rows(
            parsed_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert sum(rows_per_task) == 2_000 and max(rows_per_task) < 1_500


def test_sync_partitions_scale_with_feed_when_larger_than_pick_plan(
    spark, tmp_path, small_tasks, writes
):
    payloads = [payload(1, [element(7, StoreID=str(number)) for number in range(400)])]
    data_dir = write_warehouse(
        tmp_path,
        pick_plan=[make_plan_row(number) for number in range(5)],
        stock_payloads=payloads,
    )
    assert collect_sorted_rows(sync_stock_all_totes(spark, data_dir), "pick_qty") == [
        0,
        0,
        0,
        0,
        7,
    ]
    assert [write.partitions for write in writes("plan_row_id")] == [8]


def test_large_tote_packing_distributes_skewed_product_across_tasks(store, best_seller):
    split_totes(best_seller, store, size="2")
    assert_units_split_evenly(store.read("manifest"), boxes=600)


def test_build_new_products_does_not_shuffle_every_order_line(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    order_variants = [
        dict(),
        dict(code="0900001"),
        dict(code="0900001", name=None, grams=None),
        dict(code=None),
    ]
    staging_rows = [
        make_staging_row(number, **fields)
        for number, fields in enumerate(order_variants * 500)
    ]
    tables = warehouse(spark, order_staging=staging_rows, products=[product(1)])
    new_products_df = build_new_products(
        tables["products"], parse_order_lines(tables["order_staging"].coalesce(2))
    )

    actual_rows = [
        (row.product_code, row.product_name, row.weight_g)
        for row in new_products_df.collect()
    ]
    assert sorted(actual_rows, key=str) == [
        ("0900001", "Tea", 100),
        ("0900001", None, None),
    ]
    plan = spark._jvm.PythonSQLUtils.explainString(
        new_products_df._jdf.queryExecution(), "formatted"
    )
    shuffle_row_counts = [
        float(row_count)
        for row_count in re.findall(r"ShuffleQueryStage .*rowCount=([^)]+)\)", plan)
    ]
    assert max(shuffle_row_counts) <= 2 * len(order_variants)
