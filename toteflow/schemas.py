"""Explicit schemas for the warehouse tables. Reading with them avoids a schema inference pass."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
ID = LongType()
TIMESTAMP_NTZ = TimestampNTZType()
WEIGHT = DecimalType(18, 3)
LENGTH = DecimalType(18, 2)
VOLUME = DecimalType(18, 7)
QUANTITY = DecimalType(18, 2)
PRICE = DecimalType(10, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ORDER_FIELDS = [f"col{position}" for position in range(1, 18)]

ORDER_STAGING = _build_schema(
    line_id=ID,
    file_name=TEXT,
    loaded_at=TIMESTAMP_NTZ,
    **dict.fromkeys(ORDER_FIELDS, TEXT),
)

PRODUCTS = _build_schema(
    product_row=ID,
    product_code=TEXT,
    product_name=TEXT,
    weight_g=WEIGHT,
    width_cm=LENGTH,
    length_cm=LENGTH,
    height_cm=LENGTH,
    barcode=TEXT,
    units_per_small=INT,
    units_per_large=INT,
    category=TEXT,
    bin_seq=TEXT,
    po=INT,
)

PENDING_MANIFEST = _build_schema(
    work_date=TEXT,
    shift_no=TEXT,
    route_no=TEXT,
    tote_id=TEXT,
    box_label=TEXT,
    store_id=TEXT,
    store_name=TEXT,
    category=TEXT,
    product_code=TEXT,
    product_name=TEXT,
    pick_qty=INT,
    unit_weight_kg=WEIGHT,
    unit_volume_m3=VOLUME,
)

TOTE_HISTORY = StructType(
    [*PENDING_MANIFEST, StructField("archived_at", TIMESTAMP_NTZ)]
)

PICK_PLAN = _build_schema(
    plan_row_id=ID,
    work_date=DateType(),
    batch_no=TEXT,
    store_id=TEXT,
    tote_id=TEXT,
    product_code=TEXT,
    pick_qty=INT,
    product_size_od=TEXT,
)

TABLES = {
    "order_staging": ORDER_STAGING,
    "products": PRODUCTS,
    "store_routes": _build_schema(store_id=TEXT, store_type=TEXT, channel=TEXT),
    "pick_locations": _build_schema(product_code=TEXT, pick_loc=TEXT, pick_zone=INT),
    "shelf_zones": _build_schema(shelf_location=TEXT, sku=TEXT),
    "shelf_positions": _build_schema(
        shelf_id=ID, shelf_location=TEXT, x_cm=INT, y_cm=INT
    ),
    "product_cases": _build_schema(case_row=ID, product_code=TEXT, units_per_case=INT),
    "tote_history": TOTE_HISTORY,
    "pending_manifest": PENDING_MANIFEST,
    "pick_plan": PICK_PLAN,
    "stock_payloads": _build_schema(
        payload_id=ID, warehouse_code=TEXT, fetched_at=TIMESTAMP_NTZ, payload=TEXT
    ),
    "catalog_entries": _build_schema(
        entry_id=ID,
        entry_name=TEXT,
        origin=TEXT,
        price=PRICE,
        image_url=TEXT,
        created_at=TIMESTAMP_NTZ,
    ),
    "catalog_requests": _build_schema(
        request_id=ID, received_at=TIMESTAMP_NTZ, request_body=TEXT
    ),
}
