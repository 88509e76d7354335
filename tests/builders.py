"""Builders for small warehouse tables. Rows have default values that tests can override per column."""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from toteflow.schemas import ORDER_FIELDS, TABLES
from toteflow.sources.tables import Warehouse

_ORDER_DEFAULTS = dict(
    shift="1",
    shift_name="EARLY",
    route="101",
    store="42",
    store_name="Corner Shop",
    day="23/12/68",
    line_no="1",
    shelf="A01-01",
    code="0200001",
    name="Tea",
    size="1x6",
    note=" ",
    grams="100",
    width="1",
    length="2",
    height="3",
    qty="1",
)


def make_staging_row(
    line_id, file_name="a.txt", loaded_at=datetime(2025, 12, 22, 18), **fields
):
    values = {**_ORDER_DEFAULTS, **fields}
    positional_fields = dict(zip(ORDER_FIELDS, values.values(), strict=True))
    return dict(
        line_id=line_id, file_name=file_name, loaded_at=loaded_at, **positional_fields
    )


def product(row, code="0200001", grams="100", per_small=10, category="2", **overrides):
    weight = None if grams is None else Decimal(grams)
    values = dict(
        product_row=row,
        product_code=code,
        weight_g=weight,
        units_per_small=per_small,
        category=category,
    )
    return {**values, **overrides}


def make_history_row(kg="1", m3="0.001", **columns):
    """Build a history row. Also usable as a pending manifest row, where ``archived_at`` is ignored."""
    defaults = dict(
        work_date="20/12/2025",
        shift_no="1",
        route_no="101",
        tote_id="DC2000042012",
        box_label="1/1",
        store_id="42",
        store_name="Corner Shop",
        category="2",
        product_code="0200001",
        product_name="Tea",
        pick_qty=1,
        unit_weight_kg=kg and Decimal(kg),
        unit_volume_m3=m3 and Decimal(m3),
        archived_at=datetime(2025, 12, 19, 21),
    )
    return {**defaults, **columns}


def make_plan_row(row_id, qty=10, **columns):
    defaults = dict(
        plan_row_id=row_id,
        work_date=date(2025, 12, 20),
        batch_no="04",
        store_id="42",
        tote_id=f"T{row_id:03}",
        product_code="0200001",
        pick_qty=qty,
        product_size_od="",
    )
    return {**defaults, **columns}


def element(received_qty, **overrides):
    return {
        "BatchNo": 4,
        "ProductCode": "0200001",
        "StoreID": "42",
        "ReceiveQTY": received_qty,
        **overrides,
    }


def payload(
    payload_id, content, fetched_at=datetime(2025, 12, 20, 6), warehouse_code="FC01"
):
    """Build a response payload row from a list of detail elements or from raw text."""
    body = (
        json.dumps({"status": "ok", "detail": content})
        if isinstance(content, list)
        else content
    )
    return dict(
        payload_id=payload_id,
        warehouse_code=warehouse_code,
        fetched_at=fetched_at,
        payload=body,
    )


def make_catalog_entry(entry_id, price="12.50", **columns):
    return {
        "entry_id": entry_id,
        "entry_name": "Blend",
        "origin": "Hills",
        "price": Decimal(price),
        **columns,
    }


def make_catalog_request(request_id, **overrides):
    body = json.dumps({"name": "Roast", "origin": "Valley", "price": 9.5, **overrides})
    return dict(
        request_id=request_id,
        received_at=datetime(2025, 12, 20, 9, 0, 0, 123456),
        request_body=body,
    )


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name]))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])


def make_df(spark: SparkSession, columns: str, rows: list[tuple]) -> DataFrame:
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def warehouse(spark: SparkSession, **rows: list[dict]) -> Warehouse:
    """Build an in-memory warehouse. Omitted tables are empty."""
    return Warehouse(
        spark, **{name: table(spark, name, rows.get(name, [])) for name in TABLES}
    )


def write_warehouse(output_dir: Path, **rows: list[dict]) -> str:
    """Write the warehouse tables to ``output_dir`` as Parquet and return its path. Omitted tables are empty."""
    output_dir.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, nulls first. Return scalar values if exactly one column is requested."""
    rows = [tuple(row) for row in df.select(*columns or ["*"]).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [value for (value,) in rows] if len(columns) == 1 else rows
