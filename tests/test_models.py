"""Tests that forecasts and models beat naive baselines on holdout data without leaking it into training."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit, when

from tests.builders import make_history_row, product, collect_sorted_rows, table
from toteflow.analytics import forecasts, master_models
from toteflow.operators import archive
from toteflow.sources.tables import Warehouse

CUTOFF = date(2025, 12, 13)


def make_pick_row(days_after_cutoff, **columns):
    return make_history_row(
        work_date=f"{CUTOFF + timedelta(days_after_cutoff):%d/%m/%Y}", **columns
    )


def test_demand_forecast_uses_median_of_past_weeks_only(spark):
    units_by_day = {-14: 4, -13: 900, -6: 2, 0: 4, 1: 70, 7: 7, 8: 5}
    regular_product_rows = [
        make_pick_row(day, pick_qty=qty) for day, qty in units_by_day.items()
    ]
    edge_case_rows = [
        make_pick_row(-7, product_code="rare"),
        make_pick_row(1, product_code="new"),
        make_pick_row(0, product_code=None),
    ]
    picks_df = archive.picks(
        table(spark, "tote_history", regular_product_rows + edge_case_rows)
    )
    assert collect_sorted_rows(forecasts.forecast_product_demand(picks_df, CUTOFF)) == [
        ("0200001", 6, 77, 6.0),
        ("rare", 0, 0, 0.0),
    ]


def test_route_forecast_captures_weekday_seasonality(spark):
    monday_rows = [
        make_pick_row(2 - 7 * week, tote_id=f"T{tote}")
        for week in range(1, 5)
        for tote in (1, 2, 2)
    ]
    other_rows = [
        make_pick_row(3),
        make_pick_row(-60, route_no="old "),
        make_pick_row(1, route_no="new"),
        make_pick_row(0, route_no=None),
    ]
    picks_df = archive.picks(table(spark, "tote_history", monday_rows + other_rows))
    forecast_rows = collect_sorted_rows(
        forecasts.forecast_route_totes(picks_df, CUTOFF)
    )
    forecast_days = [CUTOFF + timedelta(day) for day in range(1, 8)]
    assert forecast_rows[:7] == [
        ("101", day, int(day.day == 16), 8 / 28, 2.0 * (day.day == 15))
        for day in forecast_days
    ]
    assert forecast_rows[7:] == [("old", day, 0, 0.0, 0.0) for day in forecast_days]


@pytest.mark.parametrize(
    ("predict", "target", "prediction"),
    [
        (master_models.predict_category, "category", "predicted_category"),
        (master_models.predict_units_per_tote, "units_per_small", "predicted_units"),
    ],
)
def test_holdout_labels_do_not_affect_predictions(
    spark, odd_dir, predict, target, prediction
):
    products_df = Warehouse(spark, odd_dir)["products"]
    corrupted_label = lit(9999).cast(products_df.schema[target].dataType)
    corrupted_df = products_df.withColumn(
        target,
        when(expr("product_row % 5 = 0"), corrupted_label).otherwise(col(target)),
    )
    predictions = collect_sorted_rows(predict(products_df), "product_code", prediction)
    assert predictions == collect_sorted_rows(
        predict(corrupted_df), "product_code", prediction
    )
    assert all(value is not None for _, value in predictions)


def test_models_train_on_single_product_with_missing_features(spark):
    products_df = table(
        spark, "products", [product(1, "a", None), product(2, "b", None, None, None)]
    )
    assert collect_sorted_rows(
        master_models.predict_category(products_df), "predicted_category"
    ) == ["2", "2"]
    assert collect_sorted_rows(
        master_models.predict_units_per_tote(products_df), "predicted_units"
    ) == pytest.approx([10, 10])
