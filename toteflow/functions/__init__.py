"""Column expressions for warehouse text, numbers, dates, JSON and tote ids. All run in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def with_pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown through an expensive expression in ``withColumn`` or ``select``.

    Spark inlines an expression into every dependent filter that it pushes towards the scan. These
    filters cannot be pushed below an explode, so exploding a one-element array ensures that the
    expression is evaluated only once per row.
    """
    return explode(array(expr))
