"""Operations on the tote archive: historical manifests with string dates and possibly space-padded codes."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    date_sub,
    expr,
    lit,
    rtrim,
    when,
    zeroifnull,
)
from pyspark.sql.types import DateType, StringType

from toteflow.functions import with_pushdown_barrier
from toteflow.functions.dates import archive_date, format_archive_date
from toteflow.functions.text import trim_codes
from toteflow.operators.skew import join_lookup
from toteflow.schemas import PENDING_MANIFEST
from toteflow.session import materialize

ARCHIVE_KEY = ["work_date", "product_code", "tote_id"]
ALLOCATION_KEY = ["work_date", "tote_id", "store_id", "category", "product_code"]
# Partition column of the stored history, which keeps its dates as strings. Null for unparseable dates.
HISTORY_DAY = "work_day"

Period = tuple[date, date]
"""An inclusive (start, end) date range."""

_MAX_ENUMERATED_PERIOD = timedelta(366)


def filter_by_period(
    history: DataFrame, start_date: date, end_date: date = date.max
) -> DataFrame:
    """Return unmodified archive rows from ``start_date`` to ``end_date`` inclusive, using predicate pushdown."""
    return filter_by_periods(history, [(start_date, end_date)])


def filter_by_periods(history: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Return each archive row in any of the ``periods`` once, using a single pushed-down filter.

    Day-first date strings don't sort chronologically, so they are filtered with an IN list. For a long or
    open-ended period, the list is built from the distinct dates in the data, which costs a scan of that column.
    """

    def is_in_periods(day: Column) -> Column:
        conditions = [
            (day > date_sub(lit(start), 1)) & (day <= lit(end))
            for start, end in periods
        ]
        return reduce(or_, conditions, lit(False))

    if isinstance(history.schema["work_date"].dataType, DateType):
        return history.where(is_in_periods(col("work_date")))
    if HISTORY_DAY in history.columns:
        return history.where(
            is_in_periods(col(HISTORY_DAY)) & ~col("work_date").endswith(" ")
        )
    if all(end - start < _MAX_ENUMERATED_PERIOD for start, end in periods):
        days = {
            start + timedelta(offset)
            for start, end in periods
            for offset in range((end - start).days + 1)
        }
        date_strings = [f"{day:%d/%m}/{day.year:04}" for day in sorted(days)]
    else:
        # Referencing the count stops Spark from pushing the parse below the aggregation, where it would run per row.
        distinct_dates = history.groupBy("work_date").agg(
            when(count("*") > 0, archive_date("work_date")).alias("day")
        )
        date_strings = [
            row.work_date
            for row in distinct_dates.where(is_in_periods(col("day")))
            .select("work_date")
            .collect()
        ]
    return history.where(col("work_date").isin(date_strings))


def parse_work_dates(df: DataFrame) -> DataFrame:
    """Convert ``work_date`` to a date and drop rows where it is null or invalid.

    If the archive is partitioned by day, the date is taken from the partition column, so downstream
    filters on ``work_date`` benefit from partition pruning.
    """
    if HISTORY_DAY in df.columns:
        # A padded date is stored in its day's partition for duplicate detection, but still counts as invalid.
        df = df.where(~col("work_date").endswith(" ")).withColumn(
            "work_date", col(HISTORY_DAY)
        )
    elif not isinstance(df.schema["work_date"].dataType, DateType):
        df = df.withColumn(
            "work_date", with_pushdown_barrier(archive_date("work_date"))
        )
    return df.where("work_date IS NOT NULL").drop(HISTORY_DAY)


def typed_history(history: DataFrame) -> DataFrame:
    """Return archive rows with a valid, parsed work date and trailing spaces trimmed from all string columns."""
    parsed = parse_work_dates(history)
    return trim_codes(
        parsed,
        *[
            field.name
            for field in parsed.schema
            if isinstance(field.dataType, StringType)
        ],
    )


def filter_undated_rows(history: DataFrame) -> DataFrame:
    """Return the raw rows that ``parse_work_dates`` drops, with a rejection reason."""
    return history.where(archive_date("work_date").isNull()).withColumn(
        "reason", lit("bad_date")
    )


def picks(history: DataFrame) -> DataFrame:
    """Return the typed rows for valid picks: a positive quantity and a non-null store, tote and product."""
    is_valid_pick = "pick_qty > 0 AND store_id IS NOT NULL AND tote_id IS NOT NULL AND product_code IS NOT NULL"
    return typed_history(history.where(is_valid_pick))


def to_archive_rows(manifest: DataFrame) -> DataFrame:
    """Convert a pick manifest to the archive's schema and date format."""
    return manifest.withColumn("work_date", format_archive_date("work_date")).select(
        PENDING_MANIFEST.names
    )


def find_unarchived_rows(pending: DataFrame, history: DataFrame) -> DataFrame:
    """Return pending rows that have a tote id and whose (date, product, tote) key is not yet archived.

    Keys are compared as right-trimmed strings with null-safe equality. Rows are returned unmodified.
    Only the keys are compared at first, so the wide rows are shuffled only if there are many duplicates.
    """
    join_keys = {f"trimmed_{name}": rtrim(name) for name in ARCHIVE_KEY}
    candidates = pending.where("tote_id IS NOT NULL").withColumns(join_keys)
    archived_keys = history.withColumns(join_keys).selectExpr(
        *join_keys, "true AS is_old"
    )
    grouped_keys = archived_keys.union(
        candidates.selectExpr(*join_keys, "false")
    ).groupBy(*join_keys)
    duplicate_keys = materialize(
        grouped_keys.agg(expr("min(is_old) != max(is_old) AS on_both"))
        .where("on_both")
        .select(*join_keys)
    )
    return join_lookup(
        candidates, duplicate_keys, list(join_keys), "left_anti", nulls_match=True
    ).drop(*join_keys)


def merge_allocations(existing: DataFrame, added: DataFrame) -> DataFrame:
    """Upsert top-up picks, adding their quantity to the matching tote line or inserting a new line.

    Returns one row per key with its old, added and new quantity, and whether it was ``updated``,
    ``inserted`` or ``kept``. Rows with a null key column or quantity are dropped.
    """

    def select_quantities(df: DataFrame, qty_alias: str) -> DataFrame:
        non_null_rows = df.select(
            *ALLOCATION_KEY, col("pick_qty").cast("long").alias(qty_alias)
        ).dropna()
        return trim_codes(non_null_rows, *ALLOCATION_KEY)

    combined = select_quantities(existing, "old").unionByName(
        select_quantities(added, "added"), allowMissingColumns=True
    )
    totals = combined.groupBy(ALLOCATION_KEY).agg(
        F.sum("old").alias("old"), F.sum("added").alias("added")
    )
    return totals.selectExpr(
        *ALLOCATION_KEY,
        "coalesce(old, 0) AS old_qty",
        "coalesce(added, 0) AS added_qty",
        "coalesce(old, 0) + coalesce(added, 0) AS qty",
        "CASE WHEN added IS NULL THEN 'kept' WHEN old IS NULL THEN 'inserted' ELSE 'updated' END AS outcome",
    )


def summarize_by_day(dated_rows: DataFrame) -> DataFrame:
    """Compute the row count, distinct tote count and total quantity per work date."""
    return dated_rows.groupBy("work_date").agg(
        count("*").alias("line_count"),
        countDistinct(rtrim("tote_id")).alias("totes"),
        zeroifnull(F.sum("pick_qty")).alias("qty"),
    )
