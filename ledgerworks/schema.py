"""Declared schemas of the stored ledger tables and of the raw incoming batches.

Parquet does not enforce keys, defaults, domains or references, so the rules
that a relational store would apply row by row are written down here and
checked by set-based Spark jobs (see ``plans.loading`` and ``plans.audits``).
"""

from __future__ import annotations

from pyspark.sql import types as T


def struct(**columns: T.DataType) -> T.StructType:
    """A schema of nullable columns, for bookkeeping tables."""
    return T.StructType([T.StructField(name, kind) for name, kind in columns.items()])


WAREHOUSES = T.StructType([
    T.StructField("warehouse_id", T.LongType(), False),
    T.StructField("warehouse_name", T.StringType(), False),
    T.StructField("city", T.StringType(), True),
])

SUPPLIERS = T.StructType([
    T.StructField("supplier_id", T.LongType(), False),
    T.StructField("supplier_name", T.StringType(), False),
    T.StructField("country", T.StringType(), True),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType(), False),
    T.StructField("product_code", T.StringType(), False),
    T.StructField("product_name", T.StringType(), False),
    T.StructField("category", T.StringType(), True),
    T.StructField("unit_price", T.DecimalType(10, 2), False),
    T.StructField("reorder_level", T.IntegerType(), False),
])

# The seven original ledger columns; older ledger files hold only these.
MOVEMENT_BASE_COLUMNS = [
    "movement_id", "product_id", "warehouse_id", "movement_type",
    "quantity", "movement_date", "reference_note",
]

STOCK_MOVEMENTS = T.StructType([
    T.StructField("movement_id", T.LongType(), False),
    T.StructField("product_id", T.LongType(), False),
    T.StructField("warehouse_id", T.LongType(), False),
    T.StructField("movement_type", T.StringType(), False),
    T.StructField("quantity", T.IntegerType(), False),
    T.StructField("movement_date", T.DateType(), False),
    T.StructField("reference_note", T.StringType(), True),
    T.StructField("unit_cost_at_movement", T.DecimalType(10, 2), True),
    T.StructField("supplier_id", T.LongType(), True),
])

INCOMING_MOVEMENTS = T.StructType([
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("product_id", T.StringType(), True),
    T.StructField("warehouse_id", T.StringType(), True),
    T.StructField("movement_type", T.StringType(), True),
    T.StructField("quantity", T.StringType(), True),
    T.StructField("movement_date", T.StringType(), True),
    T.StructField("reference_note", T.StringType(), True),
    T.StructField("unit_cost_at_movement", T.StringType(), True),
    T.StructField("supplier_id", T.StringType(), True),
])

INCOMING_PRODUCTS = T.StructType([
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("payload", T.StringType(), False),
])

INCOMING_WAREHOUSES = T.StructType([
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("warehouse_name", T.StringType(), True),
    T.StructField("city", T.StringType(), True),
])

STORED_TABLES = {
    "warehouses": WAREHOUSES,
    "products": PRODUCTS,
    "stock_movements": STOCK_MOVEMENTS,
    "suppliers": SUPPLIERS,
}

INCOMING_TABLES = {
    "incoming_movements": INCOMING_MOVEMENTS,
    "incoming_products": INCOMING_PRODUCTS,
    "incoming_warehouses": INCOMING_WAREHOUSES,
}

ALL_TABLES = {**STORED_TABLES, **INCOMING_TABLES}

# Load rules (declared by the relational model, enforced by our jobs).
RECEIPT = "IN"
ISSUE = "OUT"
MOVEMENT_TYPES = (RECEIPT, ISSUE)
DEFAULT_REORDER_LEVEL = 10

# Maximum text lengths in characters.
MAX_WAREHOUSE_NAME = 100
MAX_CITY = 100
MAX_PRODUCT_CODE = 20
MAX_PRODUCT_NAME = 150
MAX_CATEGORY = 50
MAX_REFERENCE_NOTE = 200

# Movement columns that may never be null.
MOVEMENT_REQUIRED = ["product_id", "warehouse_id", "movement_type", "quantity", "movement_date"]

# A DECIMAL(10,2) holds magnitudes below 10^8.
PRICE_LIMIT = 10 ** 8
