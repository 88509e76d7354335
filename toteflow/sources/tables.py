"""Readers that load the warehouse input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from toteflow.schemas import TABLES

CATALOG_PREFIX = "table:"


def scan_table(spark: SparkSession, name: str, source: str) -> DataFrame:
    """Read warehouse table ``name`` from a Parquet path, or from Spark's catalog if given as ``table:NAME``."""
    if source.startswith(CATALOG_PREFIX):
        return (
            spark.table(source.removeprefix(CATALOG_PREFIX))
            .select(TABLES[name].names)
            .to(TABLES[name])
        )
    return spark.read.schema(TABLES[name]).parquet(source)


def stream_table(
    spark: SparkSession,
    name: str,
    input_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of table ``name`` as they land in ``input_dir``, oldest first."""
    reader = spark.readStream.schema(TABLES[name]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(input_dir)


class Warehouse:
    """Resolves a job's input tables by name: ``Warehouse(spark, folder)["products"]``.

    Tables are read from ``FOLDER/NAME.parquet`` unless a keyword argument overrides the source with a
    DataFrame, a Parquet path or ``table:NAME``.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **sources: DataFrame | str
    ):
        if unknown_tables := sources.keys() - TABLES.keys():
            raise ValueError(
                f"Not warehouse tables: {', '.join(sorted(unknown_tables))}"
            )
        self.spark = spark
        self._folder = folder
        self._sources = sources

    def __getitem__(self, name: str) -> DataFrame:
        source = self._sources.get(name)
        if isinstance(source, DataFrame):
            return source
        if source is None and self._folder is None:
            raise KeyError(f"No source was given for table {name!r}.")
        return scan_table(self.spark, name, source or f"{self._folder}/{name}.parquet")

    def with_defaults(self, **sources: DataFrame | str | None) -> "Warehouse":
        """Return a copy that uses ``sources`` for tables that have no explicit source yet."""
        return Warehouse(self.spark, self._folder, **{**sources, **self._sources})

    def with_tables(self, **sources: DataFrame | str) -> "Warehouse":
        """Return a copy with the given table sources overridden."""
        return Warehouse(self.spark, self._folder, **{**self._sources, **sources})
