"""A tiny procurement data set with boundary cases, written as raw CSV files.

All rows are made up for the tests.  Supplier 2 is an exact repeat;
supplier 3 has no orders and zero lead time and quality; orders 1 and 2
sit on the ends of their contract term and order 3 one day past it; order
5 names an unknown contract; order 7 makes zero denominators; shipment
``98-1`` has no order.
"""

from __future__ import annotations

import os

SUPPLIERS = """supplier_id,supplier_name,country,lead_time_days,quality_score
1,Acme,US,3,0.9
2,Borealis,DE,5,0.8
2,Borealis,DE,5,0.8
3,Cobalt,MX,0,0.0
"""

CONTRACTS = """contract_id,supplier_id,start_date,end_date,committed_value,currency
10,1,2024-01-10,2024-01-31,1000,USD
11,2,2024-01-01,2024-12-31,0,USD
12,3,2024-01-01,2024-12-31,500,USD
"""

PURCHASE_ORDERS = """order_id,supplier_id,order_date,qty_ordered,unit_price,contract_id,loaded_at
1,1,2024-01-10,10,10.0,10.0,2024-01-10T08:00:00
2,1,2024-01-31,30,10.0,10.0,2024-01-31T08:00:00
3,1,2024-02-01,10,20.0,10.0,2024-02-01T08:00:00
4,2,2024-01-15,20,5.0,,2024-01-15T08:00:00
5,2,2024-02-10,10,5.0,99.0,2024-02-10T08:00:00
6,2,2024-02-20,30,5.0,11.0,2024-02-20T08:00:00
7,2,2024-04-01,0,5.0,,2024-04-01T08:00:00
"""

SHIPMENTS = """shipment_id,order_id,supplier_id,shipped_date,delivered_date,qty_delivered,defect_units,loaded_at
1-1,1,1,2024-01-12,2024-01-15,6,0,2024-01-15T09:00:00
1-2,1,1,2024-01-12,2024-01-16,4,1,2024-01-16T09:00:00
2-1,2,1,2024-02-02,2024-02-03,30,3,2024-02-03T09:00:00
3-1,3,1,2024-03-01,2024-03-02,10,0,2024-03-02T09:00:00
4-1,4,2,2024-02-05,2024-02-10,20,2,2024-02-10T09:00:00
98-1,98,2,2024-02-01,2024-02-20,10,0,2024-02-20T09:00:00
"""

INVENTORY = """date,sku,on_hand,backorder
2024-01-10,SKU-001,500,30
2024-01-10,SKU-002,0,0
"""

FILES = {"suppliers": SUPPLIERS, "contracts": CONTRACTS, "purchase_orders": PURCHASE_ORDERS,
         "shipments": SHIPMENTS, "inventory": INVENTORY}


def write_csvs(folder: str, overrides: dict[str, str] | None = None) -> str:
    """Write the five tables as ``<name>.csv`` files into ``folder``."""
    os.makedirs(folder, exist_ok=True)
    for name, text in {**FILES, **(overrides or {})}.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8") as fh:
            fh.write(text)
    return folder
