"""Run ad hoc SQL queries over the warehouse tables and the archive.

If the archive is partitioned by date, a query's own ``work_date`` predicates prune partitions.
A raw archive stores dates as strings, so the caller must pass the periods to filter the scan.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from string import Formatter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from toteflow.operators import archive, orders
from toteflow.operators.archive import Period
from toteflow.plans.archive import read_stored_archive
from toteflow.plans.reports import classified_totes, export_json
from toteflow.sources.store import Store
from toteflow.sources.tables import Warehouse

# Cleaned views available to ad hoc SQL in addition to the warehouse tables.
VIEWS = {
    "order_lines": lambda tables: orders.clean_order_lines(
        tables["order_staging"], tables["store_routes"]
    ),
    "picks": lambda tables: archive.picks(tables["tote_history"]),
    "totes": classified_totes,
}

_RECALL_SQL = """
    SELECT product_code, store_id, sum(pick_qty) AS units, count(DISTINCT work_date, tote_id) AS totes,
           min(work_date) AS first_date, max(work_date) AS last_date
    FROM {picks}
    WHERE startswith(product_code, :prefix) AND work_date >= :first_date AND work_date <= :last_date
    GROUP BY product_code, store_id
"""

_PERIOD_FLAGS_SQL = "work_date BETWEEN :first_a AND :last_a AS in_a, work_date BETWEEN :first_b AND :last_b AS in_b"
_PERIOD_COMPARISON_SQL = f"""
    WITH delivered AS (
        SELECT store_id, channel, count_if(in_a) AS totes_a, count_if(in_b) AS totes_b,
               zeroifnull(sum(gross_kg) FILTER (WHERE in_a)) AS gross_kg_a,
               zeroifnull(sum(gross_kg) FILTER (WHERE in_b)) AS gross_kg_b
        FROM (SELECT *, {_PERIOD_FLAGS_SQL} FROM {{totes}})
        WHERE (in_a OR in_b) AND store_id IS NOT NULL
        GROUP BY store_id, channel
    ), per_product AS (
        SELECT store_id, sum(if(in_a, pick_qty, 0)) AS units_a, sum(if(in_b, pick_qty, 0)) AS units_b
        FROM (SELECT *, {_PERIOD_FLAGS_SQL} FROM {{picks}})
        WHERE in_a OR in_b
        GROUP BY store_id, product_code
    ), picked AS (
        SELECT store_id, sum(units_a) AS units_a, sum(units_b) AS units_b,
               count_if(units_a = 0) AS gained, count_if(units_b = 0) AS lost
        FROM per_product
        GROUP BY store_id
    )
    SELECT delivered.*, zeroifnull(units_a) AS units_a, zeroifnull(units_b) AS units_b,
           zeroifnull(gained) AS gained_products, zeroifnull(lost) AS lost_products
    FROM delivered LEFT JOIN picked USING (store_id)
"""


def run_query(
    tables: Warehouse,
    sql: str,
    parameters: Mapping[str, object] | None = None,
    periods: Sequence[Period] | None = None,
) -> DataFrame:
    """Run Spark SQL that references tables or ``VIEWS`` as ``{products}`` and parameters as ``:name``.

    Parameters keep their Python types and are bound as values, so they are never parsed as SQL.
    Escape a literal brace by doubling it. If ``periods`` is given, the archive is filtered to those
    dates, and the filter is pushed down to the scan even for a raw archive.
    """
    if periods is not None:
        tables = tables.with_tables(
            tote_history=archive.filter_by_periods(tables["tote_history"], periods)
        )
    source_names = {name for _, name, _, _ in Formatter().parse(sql) if name}
    sources = {
        name: VIEWS[name](tables) if name in VIEWS else tables[name]
        for name in source_names
    }
    return tables.spark.sql(
        sql if sources else sql.format(), args=dict(parameters or {}), **sources
    )


def publish_query_result(
    tables: Warehouse,
    store: Store,
    name: str,
    sql: str,
    parameters: Mapping[str, object] | None = None,
    periods: Sequence[Period] | None = None,
) -> DataFrame:
    """Publish the result of ``run_query`` under ``name`` as JSON records, preserving null fields, and return it.

    Queries the store's archive if there is one, unless ``tables`` overrides the archive source.
    """
    tables = tables.with_defaults(tote_history=read_stored_archive(store))
    return export_json(store, name, run_query(tables, sql, parameters, periods))


def compare_periods(
    tables: Warehouse, store: Store, period_a: Period, period_b: Period
) -> DataFrame:
    """Publish and return ``period_comparison``: one row per store with totes in either period.

    Reports totes, gross weight and picked units per period, and the number of products the store gained
    and lost from ``period_a`` to ``period_b``. The periods may overlap; shared dates count toward both.
    """
    date_params = dict(
        zip(
            ["first_a", "last_a", "first_b", "last_b"],
            [*period_a, *period_b],
            strict=True,
        )
    )
    return publish_query_result(
        tables,
        store,
        "period_comparison",
        _PERIOD_COMPARISON_SQL,
        date_params,
        [period_a, period_b],
    )


def product_recall(
    tables: Warehouse, prefix: str, first_date: date, last_date: date
) -> DataFrame:
    """Find stores that received products with a code ``prefix`` in a date range. Prunes even a raw archive."""
    history = archive.filter_by_period(tables["tote_history"], first_date, last_date)
    filtered_tables = tables.with_tables(
        tote_history=history.where(col("product_code").startswith(prefix))
    )
    return run_query(
        filtered_tables,
        _RECALL_SQL,
        {"prefix": prefix, "first_date": first_date, "last_date": last_date},
    )
