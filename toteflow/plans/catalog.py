"""Jobs that append to and export the product catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from toteflow.operators import catalog
from toteflow.session import cached, run_in_parallel
from toteflow.sources.store import Publication, Store

CATALOG_TABLE = "catalog_entries"
REJECTS_TABLE = "catalog_rejects"

_LAST_ID_KEY = "catalog/last_entry_id"


def seed_catalog(entries: DataFrame, store: Store) -> None:
    """Initialize the catalog table from the existing entries, unless the table already exists."""
    if CATALOG_TABLE not in store.tables():
        with store.publish() as out:
            seed_df = out.replace(
                CATALOG_TABLE, entries.withColumn("request_id", lit(None).cast("long"))
            )
            _save_last_id(out, seed_df, otherwise=0)


def append_requests(out: Publication, requests: DataFrame) -> None:
    """Append accepted requests to the stored catalog and rejected ones to ``catalog_rejects``.

    Both tables record the request id, so previously processed requests are skipped.
    """
    store = out.store
    # Request ids increase monotonically, so this filter lets the scan skip nearly all of the stored files.
    is_possible_duplicate = (
        col("request_id") >= requests.agg(F.min("request_id")).first()[0]
    )
    for table_name in sorted(
        {CATALOG_TABLE, REJECTS_TABLE}.intersection(store.tables())
    ):
        requests = requests.join(
            store.read(table_name).where(is_possible_duplicate),
            "request_id",
            "left_anti",
        )
    last_id = store.mark(_LAST_ID_KEY)
    with cached(catalog.validate_requests(requests)) as validated_df:
        run_in_parallel(
            requests.sparkSession,
            lambda: _save_last_id(
                out,
                out.append(
                    CATALOG_TABLE, catalog.build_new_entries(validated_df, last_id)
                ),
                last_id,
            ),
            lambda: out.append(
                REJECTS_TABLE, catalog.get_rejected_requests(validated_df)
            ),
        )


def append_catalog(entries: DataFrame, requests: DataFrame, store: Store) -> None:
    """Publish ``catalog_entries`` with the accepted requests appended under the next sequential ids."""
    seed_catalog(entries, store)
    with store.publish() as out:
        append_requests(out, requests)


def publish_listing(entries: DataFrame, store: Store) -> DataFrame:
    """Publish and return ``catalog_listing``: the catalog as JSON records for display, newest entry first."""
    with store.publish() as out:
        return out.export_json("catalog_listing", catalog.list_catalog(entries))


def _save_last_id(out: Publication, new_entries: DataFrame, otherwise: int) -> None:
    """Commit the maximum id as a high-water mark with the entries, so the next load avoids a catalog scan."""
    out.mark(
        _LAST_ID_KEY,
        new_entries.agg(coalesce(F.max("entry_id"), lit(otherwise))).first()[0],
    )
