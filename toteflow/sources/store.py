"""Atomic publishing of a job's output tables.

Overwriting a directory deletes the old rows before the new ones are durable, and is not atomic across
tables. Instead, each write goes to a new directory, and a small version file, created last, commits
the list of directories that make up each table::

    ROOT/_versions/0000000007.json
    ROOT/manifest/load=3f2a.../part-00000.parquet
    ROOT/stock_feed/load=9c41.../delivery_date=2025-12-20/part-00000.parquet
    ROOT/pick_plan/load=77b0.../work_date=2025-12-20/bucket=3/part-00000.parquet

An interrupted job leaves only unreferenced directories. This module never deletes anything;
``Store.unused_folders`` lists what a cleanup job may remove. A store supports one writer at a time.
"""

import copy
import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, rtrim, xxhash64
from pyspark.sql.types import StructType

from toteflow.session import create_scratch_dir
from toteflow.sources.folder import Folder

Days = Iterable[date | str | None]
DayBuckets = Iterable[tuple[str | None, int]]
"""Pairs of a day and the number of one of its buckets."""

_BUCKET_COLUMN = "bucket"
_FOLDERS_PER_MERGE = 16
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
}


@dataclass(frozen=True)
class BucketSpec:
    """Table layout that partitions by ``day``, then into ``count`` buckets by a hash of the ``code`` column.

    Updating the rows of one code rewrites only one bucket. Trailing spaces in a code are ignored.
    """

    day: str
    code: str
    count: int

    @property
    def number(self) -> Column:
        """Column expression for a row's bucket number."""
        return pmod(xxhash64(rtrim(self.code)), lit(self.count))

    def touched_by(self, rows: DataFrame) -> list[tuple[str | None, int]]:
        """Collect the distinct (day, bucket) pairs in ``rows``: at most ``count`` per day, regardless of row count."""
        return list(
            map(
                tuple,
                rows.select(col(self.day).cast("string"), self.number)
                .distinct()
                .collect(),
            )
        )


class Store:
    """Versioned store of the tables published under one output directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._versions = Folder(spark, f"{self.folder.path}/_versions")
        self._seen = {"number": 0, "tables": {}, "marks": {}}

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Store":
        """Create an empty store in shared scratch space that lasts for the lifetime of the application."""
        return cls(spark, create_scratch_dir(spark))

    def tables(self) -> list[str]:
        """Return the names of the published tables."""
        return sorted(self._latest()["tables"])

    def read(self, name: str, days: Days | None = None) -> DataFrame:
        """Read the latest version of a table. A date-partitioned table can be pruned to ``days``."""
        metadata = self._latest()["tables"][name]
        folders = (
            metadata["folders"]
            if days is None
            else _filter_partitions_by_day(metadata["folders"], days)
        )
        return _scan_partitions(self, name, {**metadata, "folders": folders})

    def buckets(self, name: str) -> BucketSpec | None:
        """Return a table's bucket spec, or None if the table is not bucketed or does not exist."""
        return _get_bucket_spec(self._latest()["tables"].get(name, {}))

    def read_buckets(self, name: str, buckets: DayBuckets) -> DataFrame:
        """Read the given buckets from the latest version of a table without listing any other directory."""
        metadata = self._latest()["tables"][name]
        return _scan_partitions(
            self,
            name,
            {
                **metadata,
                "folders": _filter_partitions_by_bucket(metadata["folders"], buckets),
            },
        )

    def paths(self, name: str) -> list[str]:
        """Return a table's data directories, for non-Spark readers."""
        return [
            f"{self.folder.path}/{name}/{folder}"
            for folder in self._latest()["tables"][name]["folders"]
        ]

    def mark(self, key: str, default=None):
        """Return a progress marker that was committed together with the tables."""
        return self._latest()["marks"].get(key, default)

    @contextmanager
    def publish(self) -> Iterator["Publication"]:
        """Stage writes and commit them atomically when the block exits without an error."""
        version = copy.deepcopy(self._latest())
        yield Publication(self, version)
        version["number"] += 1
        self._versions.create_text(
            _version_file_name(version["number"]), json.dumps(version)
        )

    def unused_folders(self) -> list[str]:
        """List replaced or uncommitted load, day and bucket directories, safe to delete once no job uses the store."""
        referenced = {
            f"{name}/{path}"
            for name, table in self._latest()["tables"].items()
            for path in table["folders"]
        }
        referenced_parents = {
            folder.rsplit("/", depth)[0] for folder in referenced for depth in (1, 2)
        }

        def find_unreferenced(parent: str, name_filter: str = "=") -> Iterator[str]:
            for folder in (
                f"{parent}/{child}"
                for child in self.folder.names(parent)
                if name_filter in child
            ):
                if folder in referenced_parents:
                    yield from find_unreferenced(folder)
                elif folder not in referenced:
                    yield f"{self.folder.path}/{folder}"

        return [
            folder
            for name in self.folder.names()
            for folder in find_unreferenced(name, "load=")
        ]

    def _latest(self) -> dict:
        """Return and cache the latest version. Once one is cached, probe forward from it instead of listing files."""
        cached = self._seen
        number = cached["number"] or int(
            (self._versions.last_name("[0-9]*.json") or "0").removesuffix(".json")
        )
        while self._versions.exists(_version_file_name(number + 1)):
            number += 1
        if number != cached["number"]:
            self._seen = cached = json.loads(
                self._versions.read_text(_version_file_name(number))
            )
        return cached


class Publication:
    """The uncommitted changes of one ``Store.publish`` block.

    Writes run eagerly. Table-level and day-level writes return the written rows, so downstream steps
    can reuse them without recomputation. Different tables may be written from different threads.

    Rows are shuffled into a few files per date partition, unless ``in_place`` is set to skip the
    shuffle. Use it for rows that satisfy ``is_clustered_by`` or ``meets_min_file_size``.
    """

    def __init__(self, store: Store, version: dict):
        self.store = store
        self._version = version

    def replace(
        self,
        name: str,
        rows: DataFrame,
        by_day: str | None = None,
        in_place: bool = False,
    ) -> DataFrame:
        """Overwrite the table with ``rows``. ``by_day`` names a date column to partition by."""
        return self._write(name, rows, by_day, kept=[], in_place=in_place)

    def append(
        self,
        name: str,
        rows: DataFrame,
        by_day: str | None = None,
        in_place: bool = False,
    ) -> DataFrame:
        """Append ``rows`` to the table, periodically compacting earlier appends to limit the directory count."""
        written_df = self._write(
            name, rows, by_day, kept=self._folders(name), in_place=in_place
        )
        self._merge_folders(name)
        return written_df

    def replace_days(
        self,
        name: str,
        rows: DataFrame,
        by_day: str,
        days: Days | None,
        in_place: bool = False,
    ) -> DataFrame:
        """Overwrite the partitions for ``days`` (None for all) with ``rows``. A listed day with no rows is emptied.

        A bucketed table keeps its bucketing.
        """
        folders = self._folders(name)
        bucket_spec = _get_bucket_spec(self._version["tables"].get(name, {}))
        replaced = set(
            folders if days is None else _filter_partitions_by_day(folders, days)
        )
        retained = [folder for folder in folders if folder not in replaced]
        return self._write(
            name, rows, bucket_spec or by_day, retained, in_place=in_place
        )

    def replace_buckets(
        self, name: str, rows: DataFrame, by: BucketSpec, buckets: DayBuckets | None
    ) -> None:
        """Overwrite ``buckets`` (None for all) with ``rows``, leaving the files of other buckets untouched."""
        folders = self._folders(name)
        replaced = set(
            folders
            if buckets is None
            else _filter_partitions_by_bucket(folders, buckets)
        )
        self._save(
            name,
            rows,
            by,
            kept=[folder for folder in folders if folder not in replaced],
        )

    def export_json(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with JSON records, preserving null fields. File names sort in row order."""
        return self._write(name, rows, None, kept=[], file_format="json")

    def mark(self, key: str, value) -> None:
        """Set a progress marker so that a rerun can detect that this step has completed."""
        self._version["marks"][key] = value

    def _folders(self, name: str) -> list[str]:
        return self._version["tables"].get(name, {}).get("folders", [])

    def _merge_folders(self, name: str) -> None:
        """Compact a partition's directories into one whenever 16 of them are at the same compaction level.

        This keeps both the directory count and write amplification logarithmic in the number of appends.
        """
        metadata = self._version["tables"][name]
        tiers = defaultdict(list)
        for folder in metadata["folders"]:
            tiers[metadata["merges"].get(folder, 0), folder.partition("/")[2]].append(
                folder
            )
        full_tiers = {
            key: folders
            for key, folders in tiers.items()
            if len(folders) >= _FOLDERS_PER_MERGE
        }
        if not full_tiers:
            return
        min_level, _ = min(full_tiers)
        to_compact = [
            folder
            for (level, _), folders in full_tiers.items()
            if level == min_level
            for folder in folders
        ]
        retained = [
            folder for folder in metadata["folders"] if folder not in to_compact
        ]
        self._save(
            name,
            _scan_partitions(self.store, name, {**metadata, "folders": to_compact}),
            metadata["by_day"],
            retained,
        )
        self._version["tables"][name]["merges"] |= dict.fromkeys(
            self._folders(name)[len(retained) :], min_level + 1
        )
        self._merge_folders(name)

    def _write(
        self,
        name: str,
        rows: DataFrame,
        by: str | BucketSpec | None,
        kept: list[str],
        **options,
    ) -> DataFrame:
        return _scan_partitions(
            self.store, name, self._save(name, rows, by, kept, **options)
        )

    def _save(
        self,
        name: str,
        rows: DataFrame,
        by: str | BucketSpec | None,
        kept: list[str],
        file_format: str = "parquet",
        in_place: bool = False,
    ) -> dict:
        """Write one load, stage it alongside the ``kept`` directories, and return table metadata for that load."""
        normalized_schema = StructType()
        for field in rows.schema.toNullable():
            normalized_schema.add(field.name, field.dataType)
        layout = {
            "schema": normalized_schema.jsonValue(),
            "format": file_format,
            "by_day": by,
            "buckets": None,
        }
        partition_columns = [by] if by else []
        if isinstance(by, BucketSpec):
            layout |= {"by_day": by.day, "buckets": [by.code, by.count]}
            rows, partition_columns = rows.withColumn(_BUCKET_COLUMN, by.number), [
                by.day,
                _BUCKET_COLUMN,
            ]
        if kept and any(
            self._version["tables"][name].get(key) != value
            for key, value in layout.items()
        ):
            raise ValueError(
                f"The new rows of {name!r} differ from the stored ones in columns or layout."
            )

        load_dir = f"load={uuid.uuid4().hex}"
        root = self.store.folder
        # Rebalance to avoid small files while still splitting very large partitions across tasks.
        rows = (
            rows.hint("rebalance", *partition_columns)
            if partition_columns and not in_place
            else rows
        )
        writer = (
            rows.write.partitionBy(partition_columns)
            if partition_columns
            else rows.write
        )
        writer.save(
            f"{root.path}/{name}/{load_dir}",
            format=file_format,
            **_FORMAT_OPTIONS[file_format],
        )
        new_folders = [load_dir]
        if partition_columns:
            partition_paths = root.glob(
                "/".join(
                    [name, load_dir, *[f"{column}=*" for column in partition_columns]]
                )
            )
            new_folders = [
                folder.removeprefix(f"{name}/") for folder in partition_paths
            ]
        compaction_levels = self._version["tables"].get(name, {}).get("merges", {})
        compaction_levels = {
            folder: compaction_levels[folder]
            for folder in kept
            if folder in compaction_levels
        }
        self._version["tables"][name] = {
            **layout,
            "folders": kept + new_folders,
            "merges": compaction_levels,
        }
        return {**layout, "folders": new_folders}


def collect_distinct_days(rows: DataFrame, column: str) -> list[str | None]:
    """Collect the distinct values of a date column: at most one per calendar day, regardless of row count."""
    return [
        day
        for (day,) in rows.select(column)
        .distinct()
        .select(col(column).cast("string"))
        .collect()
    ]


def _version_file_name(number: int) -> str:
    return f"{number:010d}.json"


def _scan_partitions(store: Store, name: str, metadata: dict) -> DataFrame:
    """Read the directories listed in a table's metadata."""
    schema = StructType.fromJson(metadata["schema"])
    if not metadata["folders"]:
        return store.spark.range(0).select(
            *[lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
    base_path = f"{store.folder.path}/{name}"
    reader = store.spark.read.schema(schema).options(
        basePath=base_path, **_FORMAT_OPTIONS[metadata["format"]]
    )
    return reader.load(
        [f"{base_path}/{path}" for path in metadata["folders"]],
        format=metadata["format"],
    ).to(schema)


def _get_bucket_spec(metadata: dict) -> BucketSpec | None:
    return (
        BucketSpec(metadata["by_day"], *metadata["buckets"])
        if metadata.get("buckets")
        else None
    )


def _filter_partitions_by_day(folders: list[str], days: Days) -> list[str]:
    partition_values = set(map(_format_partition_value, days))
    return [
        folder
        for folder in folders
        if _parse_partition_values(folder)[0] in partition_values
    ]


def _filter_partitions_by_bucket(folders: list[str], buckets: DayBuckets) -> list[str]:
    partition_values = {
        tuple(map(_format_partition_value, bucket)) for bucket in buckets
    }
    return [
        folder
        for folder in folders
        if _parse_partition_values(folder) in partition_values
    ]


def _format_partition_value(value: object) -> str:
    return _NULL_PARTITION if value is None else str(value)


def _parse_partition_values(folder: str) -> tuple[str, ...]:
    """Parse the day and optional bucket from a partition path, skipping the leading load directory."""
    return tuple(segment.partition("=")[2] for segment in folder.split("/")[1:])
