"""DataFrame plumbing that the corpus operators share."""

import gc
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    regexp_replace,
    split,
    struct,
)

from toteflow.session import scratch_scope, get_shuffle_partitions, with_setting

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SOURCE_BYTES_PER_FILE = 16 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Hand Python 2 MB at a time, unless the session has chosen a size. Kernels need some 30 times their input.

    The setting stays, since it is read when a result is computed and not when it is defined.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, _BATCH_BYTES)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A ``scratch_scope`` in which each step also frees its shuffle files once its table is written."""
    _release_memory()
    with with_setting(spark, _SHUFFLE_CLEANUP_KEY, "true"), scratch_scope() as keep:
        yield keep


def coalesce_for_write(rows: DataFrame, source: DataFrame) -> DataFrame:
    """Merge the partitions of ``rows``, which a shuffle has condensed from ``source``, before they are written.

    A session that is sized for its largest shuffle would spread a small table over as many tiny files.
    One is left per 16 MB of the source, and at least one per core. A source of unknown size merges nothing.
    """
    spark = rows.sparkSession
    size = source._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    files = max(
        size // _SOURCE_BYTES_PER_FILE + 1, spark.sparkContext.defaultParallelism
    )
    return rows.coalesce(files) if files < get_shuffle_partitions(spark) else rows


def frees_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Make a function over a task's batches give its memory back to the system when it ends.

    Python workers outlive their tasks, and their allocators hold on to what they once needed. That
    would be missing when the executor's own heap fills in a later stage.
    """

    @wraps(task)
    def run(batches):
        yield from task(batches)
        _release_memory()

    return run


def map_batches(rows: DataFrame, kernel: Callable, schema: str) -> DataFrame:
    """Turn each Arrow batch of ``rows`` into one batch of the given schema."""
    use_small_batches(rows.sparkSession)

    def run(batches: Iterator) -> Iterator:
        return map(kernel, batches)

    run.__name__ = kernel.__name__
    return rows.mapInArrow(frees_memory(run), schema)


def split_words(text: Column) -> Column:
    """The words of a text, found in the JVM. Splitting at one character is far cheaper than matching each word."""
    return array_remove(
        split(regexp_replace(coalesce(text, lit("")), r"[\t-\r]", " "), " "), ""
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as it takes to differ from every column."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def expand_struct(rows: DataFrame, record: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any of the same name."""
    name = unique_column_name(rows, "record")
    packed = rows.withColumn(name, record)
    return packed.withColumns(
        {field: col(name)[field] for field in packed.schema[name].dataType.names}
    ).drop(name)


def attach(
    rows: DataFrame, keys: Sequence[Column], table: DataFrame, name: str
) -> DataFrame:
    """Add the row of ``table`` whose first columns equal ``keys`` as the struct ``name``; null if there is none.

    Nulls match. Spark broadcasts the table if it is small, and otherwise splits the partitions of hot keys.
    """
    same_keys = [
        key.eqNullSafe(col(name)[column]) for key, column in zip(keys, table.columns)
    ]
    return rows.join(table.select(struct("*").alias(name)), same_keys, "left")


def _release_memory() -> None:
    gc.collect(1)
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
