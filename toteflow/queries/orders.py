"""Queries on staged orders and master data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from toteflow.operators import archive, audits, masters, orders
from toteflow.plans import split
from toteflow.session import materialize
from toteflow.sources.store import Store
from toteflow.sources.tables import Warehouse


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed order lines, excluding headers, invalid dates or quantities, and withheld products."""
    tables = Warehouse(spark, data_dir)
    return orders.clean_order_lines(tables["order_staging"], tables["store_routes"])


def order_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows rejected from small-tote packing, with their rejection reason."""
    validated_df = split.validate_staged_rows(Warehouse(spark, data_dir))
    with Store.temporary(spark).publish() as writer:
        rejected_df = writer.replace(
            "order_rejects", orders.get_rejected_order_rows(validated_df)
        )
    return rejected_df.select(
        "line_id", "reason", "file_name", "col4", "col6", "col9", "col17"
    )


def unpackable_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose missing or invalid master data blocks packing, with the reason and affected totals."""
    return audits.find_unpackable_products(
        split.validate_staged_rows(Warehouse(spark, data_dir))
    )


def register_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert ordered products that are missing from the product master and return the new rows."""
    products_df = Warehouse(spark, data_dir)["products"]
    new_products_df = materialize(
        masters.build_new_products(products_df, clean_order_lines(spark, data_dir))
    )
    with Store.temporary(spark).publish() as writer:
        split.write_product_master(writer, products_df, new_products_df)
    return new_products_df.select(
        "product_row",
        "product_code",
        "product_name",
        "weight_g",
        "barcode",
        "category",
        "po",
    )


def assign_zone_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each shelf's SKU from its latest staged row and return the old and new values."""
    tables = Warehouse(spark, data_dir)
    assignments_df = materialize(
        masters.assign_zone_skus(tables["shelf_zones"], tables["order_staging"])
    )
    with Store.temporary(spark).publish() as writer:
        split.write_shelf_zones(writer, assignments_df)
    return assignments_df


def store_name_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one name per store from the order files, with the store's distinct name count."""
    return orders.store_names(clean_order_lines(spark, data_dir))


def select_run_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run date and work date range of each order file."""
    tables = Warehouse(spark, data_dir)
    return orders.get_run_dates(
        orders.validate_order_rows(tables["order_staging"], tables["store_routes"])
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the master tables and staged orders."""
    tables = Warehouse(spark, data_dir)
    tables = tables.with_tables(
        order_staging=orders.drop_header_rows(tables["order_staging"])
    )
    unique_keys = {
        "products": ["product_code"],
        "pick_locations": ["product_code"],
        "store_routes": ["store_id"],
        "shelf_zones": ["shelf_location"],
        "order_staging": ["col6", "col4", "col9", "col7", "col17"],
    }
    duplicate_dfs = [
        audits.find_duplicate_keys(tables[table_name], key_columns).select(
            lit(table_name).alias("table_name"), "*"
        )
        for table_name, key_columns in unique_keys.items()
    ]
    return reduce(DataFrame.unionByName, duplicate_dfs)


def master_weight_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with no master weight, or whose order file weight differs from it by more than 10%."""
    return audits.find_master_weight_mismatches(
        clean_order_lines(spark, data_dir), Warehouse(spark, data_dir)["products"]
    )


def unusual_order_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines that exceed five times the product's median quantity per delivery."""
    picks_df = archive.picks(Warehouse(spark, data_dir)["tote_history"])
    return audits.find_order_quantity_outliers(
        clean_order_lines(spark, data_dir), picks_df
    )
