"""The end-to-end daily warehouse pipeline."""

from datetime import date

from toteflow.operators import reports
from toteflow.operators.archive import to_archive_rows
from toteflow.plans.archive import HISTORY_TABLE, archive_manifest, seed_history
from toteflow.plans.reports import classified_totes
from toteflow.plans.split import split_totes
from toteflow.session import bounded_tasks, cached, run_in_parallel
from toteflow.sources.store import Store
from toteflow.sources.tables import Warehouse

_CHECKPOINT_KEY = "daily_run"


def daily_run(tables: Warehouse, store: Store, run_date: date, size: str = "1") -> None:
    """Split the staged orders into totes, archive the manifest, and report on the updated archive.

    Publishes the tables of ``split_totes``, then ``tote_history``, then ``tote_weight_report``,
    ``delivery_stats`` and ``day_totals``. An interrupted run resumes after its last completed stage.
    A completed run can be repeated without archiving duplicates.
    """

    def run_archive_stage() -> None:
        seed_history(tables["tote_history"], store)
        archive_manifest(to_archive_rows(store.read("manifest")), store)

    stages = [
        lambda: split_totes(tables, store, size),
        run_archive_stage,
        lambda: _publish_reports(tables, store, run_date),
    ]
    run_key = f"{run_date}/{size}"
    resume_at = store.mark(_CHECKPOINT_KEY, {}).get(run_key, 0)
    for stage_number, stage in enumerate(stages[resume_at:], start=resume_at + 1):
        stage()
        with store.publish() as out:
            out.mark(
                _CHECKPOINT_KEY,
                {run_key: stage_number} if stage_number < len(stages) else {},
            )


def _publish_reports(tables: Warehouse, store: Store, run_date: date) -> None:
    history = store.read(HISTORY_TABLE)
    totes = classified_totes(tables.with_tables(tote_history=history), run_date)
    with bounded_tasks(
        tables.spark, reports.filter_recent_days(history, run_date).count()
    ), cached(totes), store.publish() as out:
        run_in_parallel(
            tables.spark,
            lambda: out.replace(
                "tote_weight_report", reports.tote_weight_report(totes)
            ),
            lambda: out.export_json("delivery_stats", reports.delivery_stats(totes)),
            lambda: out.replace(
                "day_totals", reports.aggregate_by_class(totes, "work_date")
            ),
        )
