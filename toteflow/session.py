"""Spark session setup, shared scratch space, and helpers to materialize and cache intermediate results."""

import math
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from toteflow.sources.folder import Folder

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A 1 MB partition of narrow rows can take seconds to process or span dozens of buckets: too much for one core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # A run or batch generates more classes than the default cache size of 100, so the next would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The jobs add no artifacts. Isolation would give each session and stream its own class loader, forcing recompiles.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Below this size range a table isn't worth repartitioning; above it, it already has several row groups.
_SPREAD_BYTES = range(1 << 20, 128 << 20)

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ROWS_PER_TASK = 250_000
_FEWEST_ROWS_PER_FILE = 2_000
_MOST_ROWS_SORTED = 2_000_000
# Spark sizes tasks by compressed bytes, and the warehouse's repetitive rows are about 30x larger in memory.
_TASK_SIZE_CONF = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.files.openCostInBytes": 256 << 10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 32 << 20,
}
# A skewed join partition is split only if it also exceeds the median partition size by this factor.
_SKEW_FACTOR = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
_MOST_SKEW = 2.0

_scope_cleanup: ContextVar[ExitStack | None] = ContextVar("scope_cleanup", default=None)
# Maps each session to its original config and the row counts of its active ``bounded_tasks`` blocks.
_bounded_sessions: dict[SparkSession, tuple[dict[str, str], list[int]]] = {}
_bounded_sessions_lock = threading.Lock()


def build_session(
    name: str = "toteflow", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with defaults tuned for the jobs. Cluster sizing is left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**DEFAULT_SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(rows: int) -> int:
    """Estimate how many tasks a row count needs so that each task can sort its partition in memory."""
    return math.ceil(rows / _ROWS_PER_TASK)


@contextmanager
def bounded_tasks(spark: SparkSession, rows: int = 0) -> Iterator[None]:
    """Cap task sizes within a block and scale the shuffle partitions to the row count ``rows``.

    Settings that already give smaller tasks are kept. Blocks may nest and overlap across threads;
    the session's original config is restored when the last one exits.
    """
    with _bounded_sessions_lock:
        if spark not in _bounded_sessions:
            original_conf = {
                key: spark.conf.get(key)
                for key in (_SHUFFLE_PARTITIONS_KEY, _SKEW_FACTOR, *_TASK_SIZE_CONF)
            }
            parse_bytes = getattr(
                spark._jvm, "org.apache.spark.network.util.JavaUtils"
            ).byteStringAsBytes
            for key, max_bytes in _TASK_SIZE_CONF.items():
                spark.conf.set(key, min(parse_bytes(original_conf[key]), max_bytes))
            spark.conf.set(
                _SKEW_FACTOR, str(min(float(original_conf[_SKEW_FACTOR]), _MOST_SKEW))
            )
            _bounded_sessions[spark] = original_conf, []
        original_conf, active_row_counts = _bounded_sessions[spark]
        active_row_counts.append(rows)
        spark.conf.set(
            _SHUFFLE_PARTITIONS_KEY,
            max(get_shuffle_partitions(spark), estimate_task_count(rows)),
        )
    try:
        yield
    finally:
        with _bounded_sessions_lock:
            active_row_counts.remove(rows)
            if active_row_counts:
                spark.conf.set(
                    _SHUFFLE_PARTITIONS_KEY,
                    max(
                        int(original_conf[_SHUFFLE_PARTITIONS_KEY]),
                        estimate_task_count(max(active_row_counts)),
                    ),
                )
            else:
                del _bounded_sessions[spark]
                for key, value in original_conf.items():
                    spark.conf.set(key, value)


def repartition_if_small(rows: DataFrame, key: str | None = None) -> DataFrame:
    """Repartition a small single-file table across all cores before expensive per-row work. Others are unchanged.

    With a ``key``, partition by that key, so the shuffle is one the caller needs later anyway.
    """
    spark = rows.sparkSession
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if size_bytes not in _SPREAD_BYTES or len(rows.inputFiles()) != 1:
        return rows
    if key:
        return rows.repartition(get_shuffle_partitions(spark), key)
    return rows.repartition(spark.sparkContext.defaultParallelism)


def meets_min_file_size(rows: int, file_count: int) -> bool:
    """Return whether the row count gives files large enough to skip a compacting shuffle before the write."""
    return estimate_task_count(rows) > 1 and rows >= file_count * _FEWEST_ROWS_PER_FILE


def is_clustered_by(rows: DataFrame, key: Column | str) -> bool:
    """Return whether the tasks that read ``rows`` can each write one file per ``key`` without a shuffle.

    Scans the key once to check if the files would be too small, or a partition too large to sort.
    The output of a shuffle join is never considered clustered.
    """
    if re.search(
        "SortMergeJoin|ShuffledHashJoin",
        rows._jdf.queryExecution().sparkPlan().toString(),
    ):
        return False
    rows_per_file = (
        rows.select(spark_partition_id(), key)
        .toDF("task", "key")
        .groupBy("task", "key")
        .count()
    )
    task_stats = rows_per_file.groupBy("task").agg(
        F.sum("count").alias("size"), count("*").alias("files")
    )
    total_rows, max_task_rows, file_count = task_stats.agg(
        F.sum("size"), F.max("size"), F.sum("files")
    ).first()
    return (
        bool(total_rows)
        and max_task_rows <= _MOST_ROWS_SORTED
        and meets_min_file_size(total_rows, file_count)
    )


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory shared by all executors, deleted when the ``scratch_scope`` or the application ends.

    It is created under ``spark.checkpoint.dir``. Only a local session may leave that unset, because a
    node's local temp directory is not shared and does not survive the loss of the node.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.gettempdir()
    path, remove = Folder(spark, root).create_temporary(f"toteflow-{uuid.uuid4().hex}")
    if cleanup := _scope_cleanup.get():
        cleanup.callback(remove)
    return path


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch directories created within a block when it exits.

    Yields a variant of ``materialize`` for results that must outlive the block.
    """
    outer_context = copy_context()
    with ExitStack() as cleanup:
        cleanup.callback(_scope_cleanup.reset, _scope_cleanup.set(cleanup))
        yield lambda rows: outer_context.copy().run(materialize, rows)


def materialize(rows: DataFrame, row_group_bytes: int | None = None) -> DataFrame:
    """Write ``rows`` to shared scratch space and read them back.

    The result has no lineage, survives executor loss, and gives the optimizer accurate size statistics.
    A small ``row_group_bytes`` lets many tasks read a single task's output in parallel.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    writer = (
        rows.write.option("parquet.block.size", row_group_bytes)
        if row_group_bytes
        else rows.write
    )
    writer.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_in_buckets(
    rows: DataFrame, key: str, buckets: int | None = None
) -> DataFrame:
    """Like ``materialize``, but bucket the result so that a join on ``key`` does not shuffle it.

    Each task writes one file per bucket that it has rows for, so ``rows`` should be either clustered by
    the key or repartitioned by it into ``buckets`` partitions (by default ``get_shuffle_partitions``).
    """
    spark = rows.sparkSession
    table_name = f"spark_catalog.default.toteflow_{uuid.uuid4().hex}"
    writer = rows.write.option("compression", "zstd").bucketBy(
        buckets or get_shuffle_partitions(spark), key
    )
    writer.saveAsTable(
        table_name, format="parquet", path=f"{create_scratch_dir(spark)}/rows"
    )
    try:
        return spark.table(table_name)
    finally:
        # Bucketing requires a catalog entry. The resolved DataFrame no longer needs it, and the drop keeps the files.
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on the executors for the duration of a block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def with_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Override a session setting for the duration of a block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results once all have finished."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
