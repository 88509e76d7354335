"""Product catalog queries."""

from pyspark.sql import DataFrame, SparkSession

from toteflow.operators import catalog
from toteflow.plans.catalog import CATALOG_TABLE, append_catalog, publish_listing
from toteflow.sources.store import Store
from toteflow.sources.tables import Warehouse


def catalog_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid requests with sequential IDs and return the updated catalog."""
    tables = Warehouse(spark, data_dir)
    store = Store.temporary(spark)
    append_catalog(tables["catalog_entries"], tables["catalog_requests"], store)
    return store.read(CATALOG_TABLE)


def catalog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected catalog requests with their rejection reason."""
    validated_df = catalog.validate_requests(
        Warehouse(spark, data_dir)["catalog_requests"]
    )
    return catalog.get_rejected_requests(validated_df).drop("received_at")


def catalog_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full catalog as JSON records for display, newest entry first."""
    return publish_listing(
        Warehouse(spark, data_dir)["catalog_entries"], Store.temporary(spark)
    )
