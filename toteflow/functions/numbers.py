"""Strict parsing and formatting of numeric strings.

Spark's casts alone would also accept exponents, tabs and non-ASCII digits.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, format_number, lit, when
from pyspark.sql.types import DataType, DecimalType

from toteflow.functions import ColumnOrName, as_column


def parse_decimal(text: ColumnOrName, data_type: DecimalType) -> Column:
    """Parse digits with an optional sign and decimal point, rounding half away from zero. Other input returns null."""
    return _cast_if_matches(
        text, r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)", data_type
    )


def whole_number(text: ColumnOrName) -> Column:
    """Parse an optionally signed int. Overflow and any other input, including ``3.0``, return null."""
    return _cast_if_matches(text, "[+-]?[0-9]++", "int")


def unsigned_number(text: ColumnOrName) -> Column:
    """Parse unsigned digits as an int. Overflow and any other input return null."""
    return _cast_if_matches(text, "[0-9]++", "int")


def format_with_separators(number: ColumnOrName, decimals: int = 0) -> Column:
    """Format with thousands separators, rounding half away from zero (``format_number`` rounds half to even)."""
    return format_number(F.round(number, decimals), decimals)


def int_div(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Perform integer division, avoiding floating-point precision loss."""
    return call_function("div", dividend, divisor)


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Perform ceiling division of a non-negative integer."""
    return int_div(dividend + (divisor - 1), lit(divisor))


def _cast_if_matches(
    text: ColumnOrName, pattern: str, data_type: DataType | str
) -> Column:
    text = as_column(text)
    return when(text.rlike(rf"\A *+{pattern} *+\z"), text.try_cast(data_type))
