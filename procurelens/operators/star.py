"""Star schema: three dimensions and three facts.

Dimensions keep whole distinct rows (two different rows with one id both
stay).  Facts keep every row, repeats included.  The calendar spans every
day from the first to the last order date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.functions import exprs

SUPPLIER_COLUMNS = ["supplier_id", "supplier_name", "country", "lead_time_days", "quality_score"]
CONTRACT_COLUMNS = ["contract_id", "supplier_id", "start_date", "end_date",
                    "committed_value", "currency"]
ORDER_COLUMNS = ["order_id", "supplier_id", "order_date", "qty_ordered", "unit_price",
                 "contract_id"]
SHIPMENT_COLUMNS = ["shipment_id", "order_id", "supplier_id", "shipped_date",
                    "delivered_date", "qty_delivered", "defect_units"]
INVENTORY_COLUMNS = ["date", "sku", "on_hand", "backorder"]

STAR_TABLES = ["dim_supplier", "dim_contract", "dim_date", "fact_order", "fact_shipment",
               "fact_inventory"]


def dim_supplier(suppliers: DataFrame) -> DataFrame:
    """Distinct whole supplier rows."""
    return suppliers.select(*SUPPLIER_COLUMNS).distinct()


def dim_contract(contracts: DataFrame) -> DataFrame:
    """Distinct whole contract rows."""
    return contracts.select(*CONTRACT_COLUMNS).distinct()


def date_bounds(df: DataFrame, column: str) -> DataFrame:
    """One row: the minimum and maximum non-NULL value of ``column``."""
    return df.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))


def calendar(bounds: DataFrame) -> DataFrame:
    """Every day from ``lo`` to ``hi`` inclusive, with year, month and key.

    The calendar holds one row per day of the span, so its size depends on
    the time range only, never on the number of orders.
    """
    days = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    return days.select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        exprs.month_key("date").alias("year_month"),
    )


def dim_date(orders: DataFrame) -> DataFrame:
    """Calendar from the first to the last order date."""
    return calendar(date_bounds(orders, "order_date"))


def fact_order(orders: DataFrame) -> DataFrame:
    """Every order row with its unrounded ``order_value``."""
    return orders.select(*ORDER_COLUMNS, exprs.order_value().alias("order_value"))


def fact_shipment(shipments: DataFrame) -> DataFrame:
    """Every shipment row, seven columns."""
    return shipments.select(*SHIPMENT_COLUMNS)


def fact_inventory(inventory: DataFrame) -> DataFrame:
    """Every inventory snapshot row."""
    return inventory.select(*INVENTORY_COLUMNS)


def build_star(suppliers: DataFrame, contracts: DataFrame, orders: DataFrame,
               shipments: DataFrame, inventory: DataFrame) -> dict[str, DataFrame]:
    """All six star tables, keyed by table name."""
    return {
        "dim_supplier": dim_supplier(suppliers),
        "dim_contract": dim_contract(contracts),
        "dim_date": dim_date(orders),
        "fact_order": fact_order(orders),
        "fact_shipment": fact_shipment(shipments),
        "fact_inventory": fact_inventory(inventory),
    }


# Equivalent SQL (DuckDB, over the raw tables) for the star tables.
DISTINCT_SUPPLIERS_SQL = """
SELECT DISTINCT supplier_id, supplier_name, country, lead_time_days, quality_score
FROM suppliers
"""

DISTINCT_CONTRACTS_SQL = """
SELECT DISTINCT contract_id, supplier_id, start_date, end_date, committed_value, currency
FROM contracts
"""

ORDER_CALENDAR_SQL = """
SELECT date, year(date)::INTEGER AS year, month(date)::INTEGER AS month,
       left(date::VARCHAR, 7) AS year_month
FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS date
      FROM purchase_orders)
"""

ORDER_FACT_SQL = """
SELECT order_id, supplier_id, order_date, qty_ordered, unit_price,
       CAST(contract_id AS BIGINT) AS contract_id,
       CAST(qty_ordered AS DOUBLE) * unit_price AS order_value
FROM purchase_orders
"""

SHIPMENT_FACT_SQL = """
SELECT shipment_id, order_id, supplier_id, shipped_date, delivered_date, qty_delivered,
       defect_units
FROM shipments
"""

INVENTORY_FACT_SQL = "SELECT date, sku, on_hand, backorder FROM inventory"
