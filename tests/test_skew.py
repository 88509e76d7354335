"""Skew handling tests: hot keys are split across tasks without changing the results."""

from itertools import accumulate, groupby
from random import Random
from statistics import median_low

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import countDistinct, expr, negative

from tests.builders import make_df, collect_sorted_rows
from toteflow.operators import skew
from toteflow.operators.skew import OrderedGroups


@pytest.fixture
def values():
    rng = Random(1)
    return [
        (rng.choice([None, None, None, "a", "b", f"rare {n}"]), n, rng.randint(-5, 50))
        for n in range(400)
    ]


def test_annotate_matches_window_function_semantics(spark, values, either_slicing):
    df = make_df(spark, "key string, id int, value int", values)
    annotated_df = OrderedGroups(df, ["key"], [negative("id")]).annotate(
        place=skew.position(),
        reached=skew.running_sum("value"),
        total=skew.group_aggregate(F.sum, "value"),
        most=skew.group_aggregate(F.max, "value"),
        before=skew.lag_value("value"),
        after=skew.lead_value("value"),
    )
    expected = set()
    for _, group in groupby(
        sorted(values, key=lambda row: (str(row[0]), -row[1])), key=lambda row: row[0]
    ):
        group = list(group)
        group_values = [value for *_, value in group]
        window_rows = zip(
            group,
            accumulate(group_values),
            [None, *group_values],
            [*group_values[1:], None],
        )
        for row_number, (row, running_sum, lag, lead) in enumerate(
            window_rows, start=1
        ):
            expected.add(
                (
                    *row,
                    row_number,
                    running_sum,
                    sum(group_values),
                    max(group_values),
                    lag,
                    lead,
                )
            )
    assert set(collect_sorted_rows(annotated_df)) == expected


def test_only_skewed_tables_are_sliced(spark):
    uniform_df = spark.range(600_000).selectExpr("id", "id % 1000 AS key")
    assert not OrderedGroups(uniform_df, ["key"], ["id"]).is_sliced

    groups = OrderedGroups(
        uniform_df.withColumn("key", expr("if(id % 3 = 0, -1, key)")), ["key"], ["id"]
    )
    assert groups.is_sliced
    assert (
        max(
            collect_sorted_rows(groups.rows.groupBy(groups.slice_keys).count(), "count")
        )
        < 50_000
    )
    assert collect_sorted_rows(groups.hot_rows.select("key").distinct(), "key") == [-1]


@pytest.mark.parametrize("count", [0, 1, 70_000, 250_000])
def test_global_row_numbers_have_no_gaps(spark, count):
    numbered_df = OrderedGroups(spark.range(count), [], ["id"]).annotate(
        place=skew.position()
    )
    assert numbered_df.columns == ["id", "place"]
    assert numbered_df.where("place = id + 1").count() == count


def test_lower_median(spark, values, either_slicing):
    medians_df = skew.lower_median(
        make_df(spark, "key string, id int, value int", values), ["key"], "value"
    )
    values_by_key = {
        key: [value for row_key, _, value in values if row_key == key]
        for key, _, _ in values
    }
    assert set(collect_sorted_rows(medians_df)) == {
        (key, median_low(group_values), len(group_values))
        for key, group_values in values_by_key.items()
    }


def test_join_lookup_is_null_safe_only_when_enabled(spark):
    df = make_df(spark, "key string", [("a",), ("b",), (None,)])
    lookup_df = make_df(spark, "key string, value int", [("a", 1), (None, 2)])
    assert collect_sorted_rows(skew.join_lookup(df, lookup_df, ["key"])) == [
        (None, None),
        ("a", 1),
        ("b", None),
    ]
    assert collect_sorted_rows(
        skew.join_lookup(df, lookup_df, ["key"], nulls_match=True)
    ) == [(None, 2), ("a", 1), ("b", None)]


def test_join_lookup_enables_aqe_skew_join_unlike_plain_join(spark, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(0, 60_000, numPartitions=4).selectExpr(
        "if(id % 4 > 0, 0, id) AS key", "xxhash64(id) AS filler"
    )
    counts_df = skewed_df.groupBy("key").count()
    for joined_df, expect_skew_join in [
        (skewed_df.join(counts_df, "key", "left"), False),
        (skew.join_lookup(skewed_df, counts_df, ["key"]), True),
    ]:
        assert len(joined_df.collect()) == 60_000
        joined_df.explain()
        assert ("skew=true" in capsys.readouterr().out) == expect_skew_join


def test_explode_range_across_blocks(spark):
    ranges_df = make_df(
        spark, "first long, last long", [(1, 1), (5, 10_004), (-3, 25_000)]
    )
    exploded_df = skew.explode_range(ranges_df, "n", "first", "last", spread=True)
    stats_df = exploded_df.groupBy("first").agg(
        F.count("*"), countDistinct("n"), F.min("n"), F.max("n")
    )
    assert collect_sorted_rows(stats_df) == [
        (-3, 25_004, 25_004, -3, 25_000),
        (1, 1, 1, 1, 1),
        (5, 10_000, 10_000, 5, 10_004),
    ]
