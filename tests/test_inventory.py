"""Day-by-SKU grid and monthly stock-out counts on made-up snapshots."""

import datetime as dt

from procurelens.operators import inventory

SCHEMA = "date date, sku string, on_hand bigint, backorder bigint"


def test_grid_and_stockouts(spark):
    d = dt.date
    rows = [(d(2024, 1, 30), "A", 5, 0), (d(2024, 1, 30), "A", 5, 0),   # exact repeat
            (d(2024, 1, 31), "A", 0, 3), (d(2024, 2, 2), "A", -1, 0),
            (d(2024, 2, 1), "B", None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    grid = {(r["date"], r["sku"]): r["snapshot_rows"]
            for r in inventory.inventory_daily_grid(df).collect()}
    assert len(grid) == 4 * 2 and grid[(d(2024, 1, 30), "A")] == 2
    assert grid[(d(2024, 2, 1), "A")] == 0
    got = {(r["sku"], r["year_month"]): tuple(r)[2:]
           for r in inventory.inventory_stockout_days(df).collect()}
    assert got == {("A", "2024-01"): (2, 2, 1, 1, 0), ("A", "2024-02"): (2, 1, 1, 0, 1),
                   ("B", "2024-01"): (2, 0, 0, 0, 2), ("B", "2024-02"): (2, 1, 0, 0, 1)}
