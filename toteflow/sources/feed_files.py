"""Readers for the receiving system's responses, which a fetcher lands as one file per response::

    FOLDER/warehouse_code=FC01/fetch_date=2025-12-20/054540-1073.json

The file name holds the fetch time (``HHmmss``, with optional fractional seconds) and the response id.
A high-volume fetcher writes *logs* instead: ``.json`` or ``.jsonl`` files in JSON Lines format, where
each line holds one raw response and the other columns of ``stock_payloads``.

The landing folder may contain arbitrary files, which must never fail a job, so both readers add a
corrupt record column, ``damage``. It is null for a valid response. For a misnamed file or a malformed
line it holds the ``file``, the ``reason`` and any ``raw_text``, and all other columns are null. Misnamed
files are never opened. Spark skips empty files and those whose names start with a dot or an underscore.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from toteflow.functions import with_pushdown_barrier
from toteflow.functions.json_text import parse_strict_json
from toteflow.functions.text import first_matching_rule, percent_decode
from toteflow.schemas import TABLES
from toteflow.sources.folder import Folder

CORRUPT_RECORD_COLUMN = "damage"

_PAYLOAD_SCHEMA = TABLES["stock_payloads"]
_RESPONSE_PATH_PATTERN = r"\Awarehouse_code=([^/]+)/fetch_date=(\d{4}-\d\d-\d\d)/(\d\d)(\d\d)(\d\d(?:\.\d{1,6})?)-(\d+)\.json\z"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_LOG_NAME_PATTERN = r"\A[\w.-]+\.jsonl?\z"


def read_feed_files(
    spark: SparkSession,
    folder: str,
    dates: Sequence[date] | None = None,
    streaming: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the response files as a ``stock_payloads`` table or stream, with a ``damage`` column.

    A file whose path lacks a warehouse, a valid timestamp or an id is reported as a ``misnamed_file``.
    Files outside ``dates``, or for warehouses excluded by a downstream filter, are pruned from the scan.
    """
    path = Folder(spark, folder).path_of_scanned_file()
    payload_id = regexp_extract(path, _RESPONSE_PATH_PATTERN, 6).try_cast("long")
    fetched_at = regexp_replace(path, _RESPONSE_PATH_PATTERN, "$2 $3:$4:$5").try_cast(
        "timestamp_ntz"
    )
    is_valid_path = payload_id.isNotNull() & fetched_at.isNotNull()
    files, misnamed_files = _split_by_path_validity(
        spark,
        folder,
        is_valid_path,
        streaming,
        maxFilesPerTrigger=files_per_batch,
        wholetext=True,
    )
    if dates is not None:
        files = files.where(fetched_at.cast("date").isin(list(dates)))
    # The warehouse code is percent-encoded twice: once in the folder name and again in the file's URL.
    warehouse = percent_decode(
        percent_decode(regexp_extract(path, _RESPONSE_PATH_PATTERN, 1))
    )
    responses = files.select(payload_id, warehouse, fetched_at, "value").toDF(
        *_PAYLOAD_SCHEMA.names
    )
    return responses.unionByName(misnamed_files, allowMissingColumns=True)


def stream_feed_logs(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the logs under ``folder`` as a ``stock_payloads`` stream, with a ``damage`` column.

    A line that isn't exactly one JSON record matching the schema is a ``damaged_record``, and one that
    lacks its id, warehouse or timestamp is an ``incomplete_record``. Blank lines are skipped. A file that
    isn't named like a log, such as ``7.jsonl.tmp`` or ``7 (copy).jsonl``, is a ``misnamed_file``.
    """
    is_valid_path = col("_metadata.file_name").rlike(_LOG_NAME_PATTERN)
    lines, misnamed_files = _split_by_path_validity(
        spark, folder, is_valid_path, streaming=True, maxFilesPerTrigger=files_per_batch
    )
    parsed = lines.where(col("value").rlike(r"\S")).select(
        Folder(spark, folder).path_of_scanned_file().alias("file"),
        "value",
        with_pushdown_barrier(
            parse_strict_json("value", _PAYLOAD_SCHEMA.simpleString())
        ).alias("record"),
    )
    is_corrupt = expr(
        "record.payload_id IS NULL OR record.warehouse_code IS NULL OR record.fetched_at IS NULL"
    )
    reason = first_matching_rule(
        damaged_record=isnull("record"), incomplete_record=is_corrupt
    )
    records = parsed.select(
        *[
            when(~is_corrupt, col("record")[name]).alias(name)
            for name in _PAYLOAD_SCHEMA.names
        ],
        when(
            is_corrupt,
            _build_corrupt_record(col("file"), reason, make_valid_utf8("value")),
        ).alias(CORRUPT_RECORD_COLUMN),
    )
    return records.unionByName(misnamed_files, allowMissingColumns=True)


def select_valid_responses(raw_feed: DataFrame) -> DataFrame:
    """Filter out corrupt records and drop the ``damage`` column. Input without that column is returned unchanged."""
    return (
        raw_feed.where(isnull(CORRUPT_RECORD_COLUMN)).drop(CORRUPT_RECORD_COLUMN)
        if CORRUPT_RECORD_COLUMN in raw_feed.columns
        else raw_feed
    )


def select_corrupt_records(raw_feed: DataFrame) -> DataFrame:
    """Return the ``file``, ``reason`` and ``raw_text`` of each corrupt record, including misnamed files."""
    return raw_feed.where(isnotnull(CORRUPT_RECORD_COLUMN)).select(
        f"{CORRUPT_RECORD_COLUMN}.*"
    )


def filter_by_warehouses(raw_feed: DataFrame, warehouses: Sequence[str]) -> DataFrame:
    """Filter responses to the given warehouses. Corrupt records have no warehouse and are always kept."""
    is_corrupt = (
        isnotnull(CORRUPT_RECORD_COLUMN)
        if CORRUPT_RECORD_COLUMN in raw_feed.columns
        else lit(False)
    )
    return raw_feed.where(col("warehouse_code").isin(list(warehouses)) | is_corrupt)


def _split_by_path_validity(
    spark: SparkSession,
    folder: str,
    is_valid_path: Column,
    streaming: bool,
    **options: object,
) -> tuple[DataFrame, DataFrame]:
    """Return the text of the files with valid paths, and one corrupt record for each misnamed file."""

    def build_reader():
        reader_options = {name: value for name, value in options.items() if value}
        return (spark.readStream if streaming else spark.read).options(
            recursiveFileLookup=True, **reader_options
        )

    # A misnamed file may be a temporary file that is deleted before its batch runs.
    file_listing = (
        build_reader()
        .schema(_BINARY_FILE_SCHEMA)
        .load(folder, format="binaryFile", ignoreMissingFiles=True)
    )
    corrupt_record = _build_corrupt_record(
        Folder(spark, folder).path_of_scanned_file(),
        lit("misnamed_file"),
        lit(None).cast("string"),
    )
    return build_reader().load(folder, format="text").where(
        is_valid_path
    ), file_listing.where(~is_valid_path).select(
        corrupt_record.alias(CORRUPT_RECORD_COLUMN)
    )


def _build_corrupt_record(file: Column, reason: Column, raw_text: Column) -> Column:
    return struct(
        percent_decode(file).alias("file"),
        reason.alias("reason"),
        raw_text.alias("raw_text"),
    )
