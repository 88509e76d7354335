"""Jobs that maintain the archive of shipped totes."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, rtrim

from toteflow.functions.dates import archive_date
from toteflow.functions.text import first_matching_rule
from toteflow.operators import archive
from toteflow.operators.archive import HISTORY_DAY
from toteflow.session import (
    bounded_tasks,
    run_in_parallel,
    is_clustered_by,
    scratch_scope,
)
from toteflow.sources.store import Publication, Store, collect_distinct_days

HISTORY_TABLE = "tote_history"


def load_tote_history(history: DataFrame, store: Store) -> None:
    """Publish the raw archive as ``typed_history``, partitioned by work date, and ``history_rejects``."""
    with store.publish() as out:
        run_in_parallel(
            store.spark,
            lambda: out.replace(
                "typed_history", archive.typed_history(history), "work_date"
            ),
            lambda: out.replace(
                "history_rejects", archive.filter_undated_rows(history)
            ),
        )


def seed_history(history: DataFrame, store: Store) -> None:
    """Initialize ``tote_history`` from an existing archive, unless the table already exists."""
    if HISTORY_TABLE not in store.tables():
        seed_df = with_history_day(history.withColumn("archived_by", lit("seed")))
        with bounded_tasks(store.spark), store.publish() as out:
            out.replace(
                HISTORY_TABLE,
                seed_df,
                HISTORY_DAY,
                is_clustered_by(history, "work_date"),
            )


def read_stored_archive(store: Store) -> DataFrame | None:
    """Read the date-partitioned archive from ``tote_history``, falling back to ``typed_history``, then None."""
    return next(
        (
            store.read(name)
            for name in (HISTORY_TABLE, "typed_history")
            if name in store.tables()
        ),
        None,
    )


def with_history_day(df: DataFrame) -> DataFrame:
    """Add the archive's partition date column. Rows with the same key map to the same partition."""
    return df.withColumn(HISTORY_DAY, archive_date(rtrim("work_date")))


def append_history(
    out: Publication,
    df: DataFrame,
    archived_by: str,
    archived_at: datetime | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Append manifest rows to the stored history, with audit columns for the job and time (now by default)."""
    timestamp = lit((archived_at or datetime.now()).isoformat()).cast("timestamp_ntz")
    with_audit_df = df.withColumns(
        {"archived_at": timestamp, "archived_by": lit(archived_by)}
    )
    return out.append(
        HISTORY_TABLE, with_history_day(with_audit_df), HISTORY_DAY, in_place
    )


def read_matching_history_days(store: Store, df: DataFrame) -> DataFrame:
    """Read only the history partitions that could already contain rows of ``df``."""
    return store.read(
        HISTORY_TABLE,
        collect_distinct_days(
            with_history_day(df.select("work_date").distinct()), HISTORY_DAY
        ),
    )


def archive_manifest(
    pending_df: DataFrame, store: Store, archived_at: datetime | None = None
) -> DataFrame:
    """Append and return the pending rows that are not yet in the history. Idempotent: a rerun appends nothing."""
    history = read_matching_history_days(store, pending_df)
    with scratch_scope(), bounded_tasks(
        store.spark, pending_df.count() + history.count()
    ), store.publish() as out:
        new_rows = archive.find_unarchived_rows(pending_df, history)
        in_place = is_clustered_by(new_rows, "work_date")
        return append_history(
            out, new_rows, "archive_manifest", archived_at, in_place
        ).select(pending_df.columns)


def replace_manifest_days(
    snapshot: DataFrame, store: Store, days: Sequence[date] | None = None
) -> None:
    """Overwrite the ``manifests`` partitions for the given work dates (all by default) with ``snapshot``.

    A requested date with no rows ends up empty. Rows with other or invalid dates are written to
    ``manifest_rejects`` instead.
    """

    def is_target_date(work_date):
        return lit(True) if days is None else work_date.isin(list(days))

    work_date = archive_date("work_date")
    validated_df = snapshot.withColumn(
        "reason",
        first_matching_rule(
            bad_date=work_date.isNull(), outside_run=~is_target_date(work_date)
        ),
    )
    accepted_df = archive.parse_work_dates(snapshot).where(
        is_target_date(col("work_date"))
    )
    with store.publish() as out:
        run_in_parallel(
            store.spark,
            lambda: out.replace_days("manifests", accepted_df, "work_date", days),
            lambda: out.replace(
                "manifest_rejects", validated_df.where("reason IS NOT NULL")
            ),
        )


def merge_allocations(
    existing_df: DataFrame, top_up_df: DataFrame, store: Store, portion: str
) -> None:
    """Merge top-up picks into ``tote_allocations``, starting from ``existing_df`` if the table does not exist.

    An additive merge is not inherently idempotent, so a marker for the batch name ``portion`` is
    committed with the table, and batches that were already merged are skipped.
    """
    marker_key = f"tote_allocations/{portion}"
    if store.mark(marker_key):
        return
    if "tote_allocations" in store.tables():
        existing_df = store.read("tote_allocations").withColumnRenamed(
            "qty", "pick_qty"
        )
    with store.publish() as out:
        out.replace(
            "tote_allocations", archive.merge_allocations(existing_df, top_up_df)
        )
        out.mark(marker_key, True)
