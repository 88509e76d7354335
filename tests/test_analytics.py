"""Tests for archive analytics: exact methods against brute force, estimates against their error bounds."""

from random import Random

import pytest

from tests.builders import (
    make_history_row,
    make_df,
    collect_sorted_rows,
    write_warehouse,
)
from tests.compare import assert_matches_sql
from toteflow.analytics import affinity, slotting
from toteflow.analytics.components import connected_components
from toteflow.operators import archive
from toteflow.queries import planning_sql
from toteflow.queries.reports_sql import CLASSIFIED_TOTES_SQL
from toteflow.sources.tables import Warehouse


@pytest.fixture(params=["medium_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_picks(spark, data_dir):
    return archive.picks(Warehouse(spark, data_dir)["tote_history"])


@pytest.mark.parametrize("totes_per_task", [1_000_000, 4])
def test_affinity_counts_are_exact_for_totes_with_many_products(
    spark, tmp_path, totes_per_task
):
    rng = Random(4)
    totes = [rng.sample(range(70), rng.randint(8, 60)) for _ in range(12)]
    totes += [rng.sample(range(60, 75), rng.randint(1, 7)) for _ in range(150)]
    history_rows = [
        make_history_row(tote_id=f"T{n}", product_code=str(code))
        for n, codes in enumerate(totes)
        for code in codes
    ]
    data_dir = write_warehouse(tmp_path, tote_history=history_rows)

    contents = affinity.ToteContents(
        load_picks(spark, data_dir),
        narrow=6,
        tile_size=16,
        totes_per_task=totes_per_task,
    )
    assert_matches_sql(
        affinity.find_top_copacked_products(contents),
        data_dir,
        planning_sql.PACKED_TOGETHER_SQL,
    )
    assert_matches_sql(
        affinity.build_slotting_groups(contents),
        data_dir,
        planning_sql.SLOTTING_GROUPS_SQL,
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = Random(2).sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, spoke) for spoke in range(500, 600)],
        (1, 1),
        (2, 3),
        (3, 2),
    ]
    roots = dict(
        collect_sorted_rows(connected_components(make_df(spark, "a int, b int", edges)))
    )
    assert roots == {3: 2, 999: 500} | dict.fromkeys(
        range(101, 400), 100
    ) | dict.fromkeys(range(501, 600), 500)


def test_walk_distance_counts_corridor_and_each_aisle_once(spark):
    shelves = [
        (None, "T", x, y) for x, y in [(-100, 50), (300, 20), (300, 70), (200, 10)]
    ]
    distances_df = slotting.compute_walk_distances(
        make_df(spark, "work_date date, tote_id string, x_cm int, y_cm int", shelves)
    )
    assert collect_sorted_rows(distances_df, "walk_cm") == [2 * (400 + 50 + 70 + 10)]
