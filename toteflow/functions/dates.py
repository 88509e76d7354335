"""Parsing and formatting for the warehouse's two date formats."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, date_format, substring, trunc, when

from toteflow.functions import ColumnOrName, as_column

# The Buddhist era is 543 years ahead of the Gregorian calendar, so two-digit years are 43 ahead: 68 is 2025.
BUDDHIST_ERA_OFFSET = 43


def order_date(text: ColumnOrName) -> Column:
    """Parse an order file date, with the day, month and two-digit year at positions 1, 4 and 7.

    Separators and trailing text are ignored. Years of 43 and above are treated as Buddhist era. Malformed
    and invalid dates return null; 29 February is validated after the year has been converted.
    """
    short_year = substring(text, 7, 2).try_cast("int")
    year = when(
        short_year >= BUDDHIST_ERA_OFFSET, short_year - BUDDHIST_ERA_OFFSET
    ).otherwise(short_year)
    return _parse_date_if_matches(
        text, r"(?s)\A[0-9]{2}.[0-9]{2}.[0-9]{2}", (year + 2000).cast("string")
    )


def archive_date(text: ColumnOrName) -> Column:
    """Parse a manifest date in strict ``dd/MM/yyyy`` format. Any other input returns null."""
    return _parse_date_if_matches(
        text, r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z", substring(text, 7, 4)
    )


def format_archive_date(day: ColumnOrName) -> Column:
    """Format a date in the archive's ``dd/MM/yyyy`` format."""
    return date_format(day, "dd/MM/yyyy")


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def _parse_date_if_matches(text: ColumnOrName, pattern: str, year: Column) -> Column:
    iso_date = concat_ws("-", year, substring(text, 4, 2), substring(text, 1, 2))
    return when(as_column(text).rlike(pattern), iso_date.try_cast("date"))
