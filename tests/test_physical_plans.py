"""Check that Spark's physical plans scale to large tables."""

import re
from datetime import date

import pytest

from tests.builders import product, collect_sorted_rows, make_staging_row, warehouse
from toteflow.operators import stock_feed
from toteflow.plans import split
from toteflow.plans.archive import HISTORY_TABLE, load_tote_history, seed_history
from toteflow.plans.questions import product_recall
from toteflow.plans.reports import classified_totes, full_cases
from toteflow.queries import catalog, orders, packing, reports, stock
from toteflow.session import materialize, repartition_if_small
from toteflow.sources.tables import Warehouse


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_packing_materializes_and_shuffles_lines_once_and_prunes_columns(
    spark, small_dir, plan_of, monkeypatch
):
    captured_plans = []
    monkeypatch.setattr(
        split,
        "materialize",
        lambda df: captured_plans.append(plan_of(df)) or materialize(df),
    )
    plan = plan_of(packing.pack_totes(spark, small_dir))
    (upstream_plan,) = captured_plans
    assert (
        len(re.findall(r"hashpartitioning\(work_date", plan)) == 1
        and "order_staging" not in plan
    )
    assert (
        "ReadSchema: struct<line_id:bigint,col4:string,col6:string,col9:string,col17:string>"
        in upstream_plan
    )
    assert not re.search("SortMergeJoin|BatchEvalPython", upstream_plan + plan)


def test_main_job_shuffles_wide_rows_once(spark, small_dir, plan_of, monkeypatch):
    plans = {}
    original_materialize_in_buckets = split.materialize_in_buckets

    def capture_plan(name, df):
        plans[name] = plan_of(df)
        return df

    monkeypatch.setattr(
        split,
        "materialize_in_buckets",
        lambda df, key: original_materialize_in_buckets(
            capture_plan("judged", df), key
        ),
    )
    monkeypatch.setattr("toteflow.session._SPREAD_BYTES", range(1 << 30))
    tables = Warehouse(spark, small_dir)
    split.pack_orders(
        split.validate_orders(tables),
        tables["products"],
        lambda name, df: materialize(capture_plan(name, df)),
    )
    shuffle_inputs = {
        name: re.findall(r"\) Exchange\nInput .*", plan) for name, plan in plans.items()
    }
    assert sum("col11#" in columns for columns in shuffle_inputs["judged"]) == 1
    assert not re.search(
        "col11#|product_size#",
        "".join(shuffle_inputs["tote_lines"] + shuffle_inputs["manifest"]),
    )
    assert "Bucketed: true" in plans["manifest"] and "raw_tote_id#" in "".join(
        shuffle_inputs["manifest"]
    )


def test_skewed_line_avoids_bucketed_join_so_spark_can_split_it(spark, plan_of):
    tables = warehouse(
        spark,
        order_staging=[make_staging_row(1, qty="1200000"), make_staging_row(2)],
        products=[product(1)],
    )
    plans = []
    result = split.pack_orders(
        split.validate_orders(tables),
        tables["products"],
        lambda _, df: plans.append(plan_of(df)) or materialize(df),
    )
    assert "Bucketed: true" not in plans[-1] and result.manifest.count() == 120_001


@pytest.mark.parametrize(
    "query",
    [
        orders.clean_order_lines,
        orders.unusual_order_quantities,
        packing.label_tote_lines,
        packing.zone_pick_list,
        stock.totes_over_limit_after_sync,
        reports.route_load_sheet,
        reports.load_trucks,
    ],
    ids=lambda query: query.__name__,
)
def test_no_forced_broadcast_cartesian_product_or_single_partition(
    spark, small_dir, configure, plan_of, query
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search(
        "Broadcast|CartesianProduct|SinglePartition", plan_of(query(spark, small_dir))
    )


def test_sync_applies_window_group_limit_before_shuffle(spark, small_dir, plan_of):
    plan = plan_of(stock.totes_over_limit_after_sync(spark, small_dir))
    assert "row_number(), 3, Partial" in plan and "Python" not in plan


def test_json_is_parsed_once_per_row(spark, small_dir, plan_of):
    assert plan_of(catalog.catalog_rejects(spark, small_dir)).count("from_json(") == 1
    plan_lines = plan_of(stock.latest_receipts(spark, small_dir)).splitlines()
    assert sum("from_json(" in line for line in plan_lines) == 1


def test_feed_warehouse_and_date_filters_are_pushed_down(spark, small_dir, plan_of):
    payloads_df = stock_feed.filter_payloads(
        Warehouse(spark, small_dir)["stock_payloads"], dates=[date(2025, 12, 20)]
    )
    (pushed_filters,) = re.findall("PushedFilters: .*", plan_of(payloads_df))
    assert (
        "EqualTo(warehouse_code,FC01)" in pushed_filters
        and "GreaterThanOrEqual(fetched_at" in pushed_filters
    )


def test_report_prunes_stored_history_partitions_to_report_week(
    spark, odd_dir, store, plan_of
):
    tables = Warehouse(spark, odd_dir)
    load_tote_history(tables["tote_history"], store)
    totes_df = classified_totes(
        tables.with_tables(tote_history=store.read("typed_history")), date(2025, 12, 20)
    )
    assert re.search(
        r"PartitionFilters: .*work_date#\d+ > 2025-12-13", plan_of(totes_df)
    )


def test_reports_and_recalls_push_down_date_filters_to_raw_and_stored_archives(
    spark, odd_dir, store, plan_of
):
    raw_tables = Warehouse(spark, odd_dir)
    today = date(2025, 12, 20)
    seed_history(raw_tables["tote_history"], store)
    stored_tables = raw_tables.with_tables(tote_history=store.read(HISTORY_TABLE))

    def run_recall(tables, end_date):
        return product_recall(tables, "18", date(2025, 11, 1), end_date)

    for report in (classified_totes, full_cases, run_recall):
        raw_df = report(raw_tables, today)
        stored_df = report(stored_tables, today)
        assert re.search(r"PushedFilters: .*In\(work_date", plan_of(raw_df))
        assert re.search(
            r"PartitionFilters: .*work_day#\d+ > 2025-", plan_of(stored_df)
        )
        assert collect_sorted_rows(raw_df) == collect_sorted_rows(stored_df) != []
    assert "StringStartsWith(product_code,18)" in plan_of(
        run_recall(stored_tables, today)
    )


@pytest.mark.parametrize(
    "query",
    [packing.pack_totes, packing.pack_totes_first_fit],
    ids=lambda query: query.__name__,
)
def test_packing_udf_input_is_sorted_after_shuffle(spark, small_dir, plan_of, query):
    nodes = re.findall(r"[-:] (\w+) .*\n", plan_of(query(spark, small_dir)))
    upstream_nodes = [
        node
        for node in nodes[nodes.index("ArrowEvalPython") + 1 :]
        if node not in ("Project", "Window")
    ]
    assert upstream_nodes[:2] == ["Sort", "Exchange"]


def test_only_single_file_tables_above_min_size_are_repartitioned(
    spark, tmp_path, plan_of
):
    def is_repartitioned(num_rows, num_files):
        path = f"{tmp_path}/{num_rows}-{num_files}"
        spark.range(0, num_rows, numPartitions=num_files).selectExpr(
            "xxhash64(id) AS id"
        ).write.parquet(path)
        return "Exchange" in plan_of(repartition_if_small(spark.read.parquet(path)))

    assert [
        is_repartitioned(200_000, 1),
        is_repartitioned(200_000, 2),
        is_repartitioned(10, 1),
    ] == [True, False, False]
