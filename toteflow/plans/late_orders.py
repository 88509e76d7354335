"""Jobs that merge late-arriving order lines into an existing packing plan."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from toteflow.config import SMALL_TOTE, ToteSpec
from toteflow.operators.orders import filter_accepted
from toteflow.operators.packing import (
    GROUP,
    SIZE_AND_SORT_COLUMNS,
    allocation_changes,
    pack_totes,
)
from toteflow.operators.skew import join_lookup
from toteflow.plans.split import validate_staged_rows
from toteflow.session import cached, run_in_parallel, materialize
from toteflow.sources.store import Store, collect_distinct_days
from toteflow.sources.tables import Warehouse

_PLAN_COLUMNS = ["line_id", "box", *GROUP, "is_late", "qty"]


def get_lines_with_late_flag(
    tables: Warehouse, spec: ToteSpec = SMALL_TOTE
) -> DataFrame:
    """Return the packable lines, with ``is_late`` set for those loaded on or after their work date."""
    lines = filter_accepted(validate_staged_rows(tables, spec))
    is_late = expr("CAST(loaded_at AS date) >= work_date AS is_late")
    return materialize(
        lines.select("line_id", *GROUP, "qty", *SIZE_AND_SORT_COLUMNS, is_late)
    )


def pack_on_time_orders(
    lines: DataFrame, store: Store, spec: ToteSpec = SMALL_TOTE
) -> None:
    """Pack the on-time lines and publish the plan as ``allocations``."""
    with store.publish() as out:
        out.replace(
            "allocations",
            pack_totes(lines.where("NOT is_late"), spec).select(_PLAN_COLUMNS),
            "work_date",
        )


def resplit_late_orders(
    lines: DataFrame, store: Store, spec: ToteSpec = SMALL_TOTE
) -> DataFrame:
    """Incrementally repack the groups with late lines, so the stored plan matches a full repack of ``lines``.

    Date partitions without late lines are not rewritten. Returns the changes for pickers, which are also
    appended to ``allocation_changes``. The result is empty if the plan already includes the late lines.
    """
    affected_groups = materialize(lines.where("is_late").select(GROUP).distinct())
    affected_days = collect_distinct_days(affected_groups, "work_date")
    stored_df = store.read("allocations", affected_days)
    previous_df, unaffected_df = (
        join_lookup(stored_df, affected_groups, GROUP, how)
        for how in ("left_semi", "left_anti")
    )
    repacked_df = pack_totes(
        join_lookup(lines, affected_groups, GROUP, "left_semi"), spec
    ).select(_PLAN_COLUMNS)
    with cached(repacked_df), store.publish() as out:
        _, changes = run_in_parallel(
            store.spark,
            lambda: out.replace_days(
                "allocations",
                unaffected_df.unionByName(repacked_df),
                "work_date",
                affected_days,
            ),
            lambda: out.append(
                "allocation_changes", allocation_changes(previous_df, repacked_df)
            ),
        )
    return changes
