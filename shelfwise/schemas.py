"""Declared schemas of the source and published tables.  Nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


STORES = _struct(
    ("store_id", StringType()), ("store_name", StringType()),
    ("region", StringType()), ("store_type", StringType()),
)

SUPPLIERS = _struct(
    ("supplier_id", StringType()), ("supplier_name", StringType()),
    ("category", StringType()), ("avg_lead_time_days", LongType()),
    ("reliability_score", DoubleType()),
)

PRODUCTS = _struct(
    ("product_id", StringType()), ("product_name", StringType()),
    ("category", StringType()), ("unit_cost", MONEY), ("unit_price", MONEY),
    ("supplier_id", StringType()),
)

# The ledger export: fourteen text columns in export order.
LEDGER_COLUMNS = [
    "store_id", "product_id", "category", "week_start", "opening_stock",
    "units_received", "spoilage_units", "units_sold", "closing_stock",
    "stockout_flag", "lost_sales_units", "reorder_point", "safety_stock",
    "supplier_id",
]
RAW_LEDGER = _struct(*[(c, StringType()) for c in LEDGER_COLUMNS])

# Count columns of the ledger, in the order cleaning validates them.
LEDGER_COUNTS = [
    "opening_stock", "units_received", "spoilage_units", "units_sold",
    "closing_stock", "stockout_flag", "lost_sales_units", "reorder_point",
    "safety_stock",
]

ORDER_LINES = _struct(
    ("order_id", StringType()), ("order_date", DateType()),
    ("week_start", DateType()), ("store_id", StringType()),
    ("product_id", StringType()), ("quantity", LongType()),
    ("catalog_unit_price", MONEY), ("transaction_unit_price", MONEY),
    ("revenue", MONEY), ("synthetic_flag", IntegerType()),
    ("ingested_at", TimestampType()),
)

PURCHASE_ORDERS = _struct(
    ("po_id", LongType()), ("supplier_id", StringType()), ("store_id", StringType()),
    ("product_id", StringType()), ("ordered_on", DateType()), ("promised_on", DateType()),
    ("units_ordered", LongType()),
)

GOODS_RECEIPTS = _struct(
    ("receipt_id", LongType()), ("po_id", LongType()), ("store_id", StringType()),
    ("product_id", StringType()), ("received_on", DateType()), ("units_received", LongType()),
)

SALES_COLUMNS = [f.name for f in ORDER_LINES.fields if f.name != "ingested_at"]

CLEAN_INVENTORY_COLUMNS = [
    "store_id", "product_id", "category", "week_start", "opening_stock",
    "units_received_raw", "units_received_missing_flag", "units_received_clean",
    "spoilage_units", "units_sold", "closing_stock", "stockout_flag",
    "lost_sales_units", "reorder_point", "safety_stock", "supplier_id",
]

LENIENT_LEDGER = _struct(
    ("store_id", StringType()), ("product_id", StringType()),
    ("category", StringType()), ("week_start", DateType()),
    ("opening_stock", LongType()), ("units_received", LongType()),
    ("spoilage_units", LongType()), ("units_sold", LongType()),
    ("closing_stock", LongType()), ("stockout_flag", LongType()),
    ("lost_sales_units", LongType()), ("reorder_point", LongType()),
    ("safety_stock", LongType()), ("supplier_id", StringType()),
)

__all__ = [
    "BooleanType", "MONEY", "STORES", "SUPPLIERS", "PRODUCTS", "RAW_LEDGER",
    "LEDGER_COLUMNS", "LEDGER_COUNTS", "ORDER_LINES", "SALES_COLUMNS",
    "PURCHASE_ORDERS", "GOODS_RECEIPTS",
    "CLEAN_INVENTORY_COLUMNS", "LENIENT_LEDGER",
]
