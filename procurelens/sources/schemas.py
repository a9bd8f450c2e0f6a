"""Declared schemas of the five raw procurement tables.

Every column is nullable so that the quality checks, not the reader, decide
what a bad row is.  ``purchase_orders.contract_id`` arrives as a float (the
upstream export writes whole ids such as ``3.0``); :data:`ORDERS` is the
typed shape after :func:`procurelens.sources.raw.typed_orders`.
"""

from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SUPPLIERS = _schema(
    ("supplier_id", LongType()),
    ("supplier_name", StringType()),
    ("country", StringType()),
    ("lead_time_days", IntegerType()),
    ("quality_score", DoubleType()),
)

CONTRACTS = _schema(
    ("contract_id", LongType()),
    ("supplier_id", LongType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("committed_value", LongType()),
    ("currency", StringType()),
)

RAW_ORDERS = _schema(
    ("order_id", LongType()),
    ("supplier_id", LongType()),
    ("order_date", DateType()),
    ("qty_ordered", LongType()),
    ("unit_price", DoubleType()),
    ("contract_id", DoubleType()),
    ("loaded_at", TimestampNTZType()),
)

ORDERS = _schema(
    ("order_id", LongType()),
    ("supplier_id", LongType()),
    ("order_date", DateType()),
    ("qty_ordered", LongType()),
    ("unit_price", DoubleType()),
    ("contract_id", LongType()),
    ("loaded_at", TimestampNTZType()),
)

SHIPMENTS = _schema(
    ("shipment_id", StringType()),
    ("order_id", LongType()),
    ("supplier_id", LongType()),
    ("shipped_date", DateType()),
    ("delivered_date", DateType()),
    ("qty_delivered", LongType()),
    ("defect_units", LongType()),
    ("loaded_at", TimestampNTZType()),
)

INVENTORY = _schema(
    ("date", DateType()),
    ("sku", StringType()),
    ("on_hand", LongType()),
    ("backorder", LongType()),
)

# Raw table name -> declared schema, in processing order.
RAW_TABLES = {
    "suppliers": SUPPLIERS,
    "contracts": CONTRACTS,
    "purchase_orders": RAW_ORDERS,
    "shipments": SHIPMENTS,
    "inventory": INVENTORY,
}
