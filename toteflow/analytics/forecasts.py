"""Forecasts for the week after a cutoff date, with a naive baseline and actuals for comparison.

Both forecasts are medians of past weeks. The median minimises absolute error and, unlike the mean, is
robust to outliers such as a bulk order. Picks after the cutoff are used only for the ``actual`` columns.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    countDistinct,
    date_add,
    datediff,
    expr,
    floor,
    get,
    least,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from toteflow.session import materialize

_BASELINE_WEEKS = 4


def forecast_product_demand(
    picks: DataFrame, cutoff: date, lookback_weeks: int = 12
) -> DataFrame:
    """Forecast next week's units for each previously picked product as its median over ``lookback_weeks``."""
    picks_with_week = _add_relative_week(picks, cutoff, lookback_weeks)
    weekly_units = materialize(
        picks_with_week.groupBy("product_code", "week").agg(
            F.sum("pick_qty").alias("amount")
        )
    )
    forecasts = weekly_units.groupBy("product_code").agg(
        F.max("week").alias("oldest_week"),
        expr("sum(if(week = 1, amount, 0)) AS previous_units"),
        expr("sum(if(week = 0, amount, 0)) AS actual_units"),
        _median_of_past_weeks(weekly_units, lookback_weeks).alias("forecast_units"),
    )
    return forecasts.where("oldest_week > 0").drop("oldest_week")


def forecast_route_totes(
    picks: DataFrame, cutoff: date, lookback_weeks: int = 4
) -> DataFrame:
    """Forecast each route's daily totes for the next seven days as the weekday median over ``lookback_weeks``.

    Stores are served on fixed weekdays; the baseline, a trailing 28-day mean, ignores this seasonality.
    """
    picks_with_week = _add_relative_week(
        picks.where("route_no IS NOT NULL"),
        cutoff,
        max(lookback_weeks, _BASELINE_WEEKS),
    )
    daily_totes = materialize(
        picks_with_week.groupBy("route_no", "week", "day").agg(
            countDistinct("tote_id").alias("amount")
        )
    )
    baseline = expr(
        f"sum(if(week <= {_BASELINE_WEEKS}, amount, 0)) / {7 * _BASELINE_WEEKS} AS baseline_totes"
    )
    route_baselines = daily_totes.where("week > 0").groupBy("route_no").agg(baseline)
    weekday_forecasts = daily_totes.groupBy("route_no", "day").agg(
        expr("sum(if(week = 0, amount, 0)) AS actual_totes"),
        _median_of_past_weeks(daily_totes, lookback_weeks).alias("forecast_totes"),
    )
    route_days = route_baselines.withColumn(
        "day", expr("explode(sequence(1, 7))")
    ).join(weekday_forecasts, ["route_no", "day"], "left")
    work_date = date_add(lit(cutoff), "day").alias("work_date")
    return route_days.fillna(0).select(
        "route_no", work_date, "actual_totes", "baseline_totes", "forecast_totes"
    )


def _add_relative_week(
    picks: DataFrame, cutoff: date, lookback_weeks: int
) -> DataFrame:
    """Add ``day`` (1 to 7) and ``week``, where 0 is the forecast week and 1 is the week before it.

    ``week`` is capped at ``lookback_weeks + 1`` to bound the number of weeks per key.
    """
    horizon_end = lit(cutoff + timedelta(days=7))
    days_back = datediff(horizon_end, "work_date")
    calendar_cols = {
        "week": least(floor(days_back / 7), lit(lookback_weeks + 1)),
        "day": 7 - days_back % 7,
    }
    return picks.where(col("work_date") <= horizon_end).withColumns(calendar_cols)


def _median_of_past_weeks(amounts: DataFrame, lookback_weeks: int) -> Column:
    """Return a median aggregate over one row per week. Missing weeks count as 0, unless absent for every key."""
    in_lookback = col("week").between(1, lookback_weeks)
    num_weeks = max(1, amounts.where(in_lookback).select("week").distinct().count())
    amounts_desc = sort_array(collect_list(when(in_lookback, col("amount"))), asc=False)
    return (
        zeroifnull(get(amounts_desc, (num_weeks - 1) // 2))
        + zeroifnull(get(amounts_desc, num_weeks // 2))
    ) / 2
