"""String helpers for padding, case conversion and trimming of codes and names."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    length,
    lit,
    lpad,
    replace,
    rtrim,
    substring,
    translate,
    try_url_decode,
    upper,
    when,
)

from toteflow.functions import ColumnOrName, as_column


def trim_codes(df: DataFrame, *columns: str) -> DataFrame:
    """Trim trailing spaces from the given columns, since fixed-width sources pad their codes."""
    return df.withColumns({name: rtrim(name) for name in columns})


def upper_case(text: ColumnOrName) -> Column:
    """Convert to upper case like ``upper``, without loading the Unicode case tables for ASCII and Thai text.

    Loading them stalls each JVM for many seconds.
    """
    ascii_upper = translate(text, string.ascii_lowercase, string.ascii_uppercase)
    return when(
        ascii_upper.rlike(r"[\p{IsLowercase}\p{IsTitlecase}]"), upper(text)
    ).otherwise(ascii_upper)


def to_fixed_width(text: ColumnOrName, padding: str, width: int) -> Column:
    """Prepend ``padding`` and keep the last ``width`` characters. Longer text is truncated on the left."""
    return substring(concat(lit(padding), text), -width, width)


def zero_pad(number: ColumnOrName, width: int) -> Column:
    """Left-pad a number with zeros to at least ``width`` digits. Longer numbers are never truncated."""
    digits = as_column(number).cast("string")
    return lpad(digits, greatest(length(digits), lit(width)), "0")


def percent_decode(text: ColumnOrName) -> Column:
    """Decode escapes such as ``%20`` in a URL component or directory name. Malformed input is returned unchanged."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def first_matching_rule(**rules: Column) -> Column:
    """Return the name of the first rule whose condition is true, or null if none matches."""
    (name, condition), *remaining_rules = rules.items()
    matched_rule = when(condition, name)
    for name, condition in remaining_rules:
        matched_rule = matched_rule.when(condition, name)
    return matched_rule
