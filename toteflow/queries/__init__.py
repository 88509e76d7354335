"""Built-in queries: each takes a SparkSession and a directory of warehouse tables and returns a DataFrame.

A query that wraps a job runs it end to end, publishes to scratch space and returns the published
data. To persist the output, or to choose dates and sizes, call the job in ``toteflow.plans``.

Each module has a companion ``*_sql.py`` with reference implementations in plain DuckDB SQL, not
optimized for scale. The tests compare the two.
"""

from collections.abc import Callable
from datetime import date
from importlib import import_module
from inspect import getmembers, isfunction

# Default business date for queries that take a run date.
RUN_DATE = date(2025, 12, 20)

_QUERY_MODULES = ["archive", "catalog", "orders", "packing", "reports", "stock"]


def get_builtin_queries() -> dict[str, Callable]:
    """Return all queries in this package, keyed by name."""
    modules = [import_module(f"{__name__}.{name}") for name in _QUERY_MODULES]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
