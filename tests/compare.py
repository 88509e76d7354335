"""Helpers for comparing Spark results against reference SQL queries run in DuckDB."""

import math
from collections import Counter
from functools import cache

import duckdb
from pyspark.sql import DataFrame

from toteflow.schemas import TABLES

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


@cache
def _connect_duckdb(folder: str):
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')"
        )
    return connection


def run_duckdb_query(folder: str, sql: str) -> list[dict]:
    """Run ``sql`` in DuckDB against the tables in ``folder`` and return the rows as dicts."""
    relation = _connect_duckdb(folder).sql(sql)
    return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def assert_matches_sql(actual_df: DataFrame, folder: str, sql: str) -> None:
    """Assert that columns, types and rows match DuckDB's result, ignoring row order. Only floats use a tolerance."""
    relation = _connect_duckdb(folder).sql(sql)
    assert actual_df.columns == list(relation.columns)
    for (name, spark_type), duckdb_type in zip(actual_df.dtypes, relation.types):
        if not spark_type.startswith("array"):
            duckdb_type = str(duckdb_type).lower()
            assert spark_type == _SPARK_TYPES.get(duckdb_type, duckdb_type), name

    actual = [_lists_to_tuples(row) for row in actual_df.toArrow().to_pylist()]
    expected = [_lists_to_tuples(row) for row in relation.fetchall()]
    actual_counts, expected_counts = (
        Counter(map(_mask_floats, rows)) for rows in (actual, expected)
    )
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert (
        not unexpected and not missing
    ), f"surplus {list(unexpected)[:3]}, missing {list(missing)[:3]}"
    if any(dtype == "double" for _, dtype in actual_df.dtypes):
        expected_by_key = {_mask_floats(row): row for row in expected}
        for row in actual:
            float_pairs = [
                (a, b)
                for a, b in zip(row, expected_by_key[_mask_floats(row)])
                if isinstance(a, float)
            ]
            assert all(math.isclose(a, b, rel_tol=1e-12) for a, b in float_pairs), row


def _lists_to_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_lists_to_tuples, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _mask_floats(row: tuple) -> tuple:
    return tuple(float if isinstance(value, float) else value for value in row)
