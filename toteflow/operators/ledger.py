"""Control totals for a job's stages, collected as observed metrics during existing writes."""

import time
from collections.abc import Mapping
from decimal import Decimal
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, zeroifnull

_OBSERVATION_TIMEOUT_SECONDS = 60
_LEDGER_SCHEMA = pa.schema(
    {
        "stage_no": pa.int32(),
        "stage": pa.string(),
        "row_count": pa.int64(),
        "total_qty": pa.decimal128(38, 2),
    }
)


class StageTotals(NamedTuple):
    row_count: int
    total_qty: Decimal


class StageMetrics:
    """Collects per-stage row counts and total quantities during the first action on ``rows``.

    ``stages`` maps each stage name to a quantity column that is null for rows outside that stage.

    Spark counts metrics from a result task once, but from a shuffle map task on every re-execution.
    After an executor is lost, ``observed`` may therefore overcount, but it never undercounts.
    """

    def __init__(self, rows: DataFrame, **stages: Column):
        self._unmetered = rows
        self._observation = Observation()
        self._totals = [
            struct(count(qty), zeroifnull(F.sum(qty)).cast("decimal(38,2)")).alias(
                stage
            )
            for stage, qty in stages.items()
        ]
        self.rows = rows.observe(self._observation, *self._totals)

    def observed(self) -> dict[str, StageTotals]:
        """Return the totals observed by the completed action, recomputing them if Spark reports none."""
        return {
            stage: StageTotals(*totals)
            for stage, totals in get_observed_metrics(self._observation).items()
        } or self.recounted()

    def recounted(self) -> dict[str, StageTotals]:
        """Return exact totals, at the cost of recomputing the DataFrame."""
        return {
            stage: StageTotals(*totals)
            for stage, totals in self._unmetered.agg(*self._totals)
            .first()
            .asDict()
            .items()
        }


def get_observed_metrics(observation: Observation) -> dict:
    """Return an observation's metrics after its action completes, or an empty dict if they are unavailable.

    Spark removes the observation from the plan if it detects empty input. Metrics are also delivered as a
    listener event, which an overloaded driver may drop, so waiting without a timeout could block forever.
    """
    deadline = time.monotonic() + _OBSERVATION_TIMEOUT_SECONDS
    while not observation._jo.future().isCompleted():
        if time.monotonic() > deadline:
            return {}
        time.sleep(0.005)
    return observation.get if observation._jo.getRow().size() else {}


def quantity_ledger(
    spark: SparkSession, stages: Mapping[str, StageTotals]
) -> DataFrame:
    """Build a DataFrame of stage totals, numbering the stages in the order given."""
    rows = [
        (stage_no, stage, *totals)
        for stage_no, (stage, totals) in enumerate(stages.items(), start=1)
    ]
    table = pa.Table.from_pylist(
        [dict(zip(_LEDGER_SCHEMA.names, row)) for row in rows], _LEDGER_SCHEMA
    )
    return spark.createDataFrame(table).coalesce(1)
