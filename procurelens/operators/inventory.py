"""Inventory snapshots on a complete day-by-SKU grid.

The grid is generated per SKU by expanding the snapshot span into its days
(no cross join): each distinct SKU row yields its own days, so the work
spreads over the partitions of the SKU set.  Snapshots are counted per day
and SKU before they are joined to the grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_span(inventory: DataFrame):
    """First and last snapshot day, two scalars collected to the Spark driver."""
    row = inventory.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    return row["lo"], row["hi"]


def inventory_daily_grid(inventory: DataFrame) -> DataFrame:
    """Every day of the span for every SKU, with the snapshot (if any) of that day."""
    lo, hi = snapshot_span(inventory)
    if lo is None:
        return inventory.where(F.lit(False)).select(
            "date", "sku", F.lit(0).cast("bigint").alias("snapshot_rows"), "on_hand",
            "backorder")
    days = F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 DAY"))
    grid = inventory.select("sku").distinct().select(F.explode(days).alias("date"), "sku")
    snaps = (inventory.groupBy("date", "sku")
             .agg(F.count(F.lit(1)).alias("snapshot_rows"),
                  F.max("on_hand").alias("on_hand"), F.max("backorder").alias("backorder")))
    return (grid.join(snaps, ["date", "sku"], "left")
            .select("date", "sku",
                    F.coalesce("snapshot_rows", F.lit(0)).cast("bigint").alias("snapshot_rows"),
                    "on_hand", "backorder"))


def inventory_stockout_days(inventory: DataFrame) -> DataFrame:
    """Per SKU and month of the snapshot span: covered, stock-out and missing days.

    ``days`` counts the month's days inside the span, ``snapshot_days`` the
    distinct days with a snapshot, ``stockout_days`` those with nothing on
    hand (``on_hand <= 0``), ``backorder_days`` those with units on back order,
    and ``missing_days`` the days without a snapshot.  The grid is SKU by
    month, not by day, so it stays small; snapshots are reduced to one row
    per day and SKU before they are counted.
    """
    lo, hi = snapshot_span(inventory)
    if lo is None:
        return inventory.where(F.lit(False)).select(
            "sku", F.lit(None).cast("string").alias("year_month"),
            *[F.lit(0).cast("bigint").alias(c) for c in
              ("days", "snapshot_days", "stockout_days", "backorder_days", "missing_days")])
    first = F.trunc(F.lit(lo), "month")
    months = F.sequence(first, F.lit(hi), F.expr("INTERVAL 1 MONTH"))
    month_start = F.col("month_start")
    span_days = (F.datediff(F.least(F.last_day(month_start), F.lit(hi)),
                            F.greatest(month_start, F.lit(lo))) + 1)
    grid = (inventory.select("sku").distinct()
            .select("sku", F.explode(months).alias("month_start"))
            .select("sku", F.date_format("month_start", "yyyy-MM").alias("year_month"),
                    span_days.cast("bigint").alias("days")))
    per_day = (inventory.groupBy("date", "sku")
               .agg(F.max("on_hand").alias("on_hand"), F.max("backorder").alias("backorder")))
    counts = (per_day.groupBy("sku", F.date_format("date", "yyyy-MM").alias("year_month"))
              .agg(F.count(F.lit(1)).alias("snapshot_days"),
                   F.sum(F.when(F.col("on_hand") <= 0, 1).otherwise(0)).alias("stockout_days"),
                   F.sum(F.when(F.col("backorder") > 0, 1).otherwise(0))
                   .alias("backorder_days")))
    joined = grid.join(counts, ["sku", "year_month"], "left")
    snap = F.coalesce("snapshot_days", F.lit(0))
    return joined.select(
        "sku", "year_month", "days",
        snap.cast("bigint").alias("snapshot_days"),
        F.coalesce("stockout_days", F.lit(0)).cast("bigint").alias("stockout_days"),
        F.coalesce("backorder_days", F.lit(0)).cast("bigint").alias("backorder_days"),
        (F.col("days") - snap).cast("bigint").alias("missing_days"))


# Equivalent SQL (DuckDB, over the raw table).
INVENTORY_DAILY_GRID_SQL = """
WITH b AS (SELECT min(date) AS lo, max(date) AS hi FROM inventory),
d AS (SELECT CAST(t.d AS DATE) AS date FROM b,
      range(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY)
      t(d)),
s AS (SELECT DISTINCT sku FROM inventory),
c AS (SELECT date, sku, count(*) AS n, max(on_hand) AS on_hand, max(backorder) AS backorder
      FROM inventory GROUP BY 1, 2)
SELECT d.date, s.sku, CAST(coalesce(c.n, 0) AS BIGINT) AS snapshot_rows, c.on_hand,
       c.backorder
FROM d CROSS JOIN s LEFT JOIN c ON c.date = d.date AND c.sku = s.sku
"""

INVENTORY_STOCKOUT_DAYS_SQL = """
WITH b AS (SELECT min(date) AS lo, max(date) AS hi FROM inventory),
d AS (SELECT CAST(t.d AS DATE) AS date FROM b,
      range(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY)
      t(d)),
m AS (SELECT strftime(date, '%Y-%m') AS year_month, count(*) AS days FROM d GROUP BY 1),
s AS (SELECT DISTINCT sku FROM inventory),
p AS (SELECT date, sku, max(on_hand) AS on_hand, max(backorder) AS backorder
      FROM inventory GROUP BY 1, 2),
c AS (SELECT sku, strftime(date, '%Y-%m') AS year_month, count(*) AS snapshot_days,
             sum(CASE WHEN on_hand <= 0 THEN 1 ELSE 0 END) AS stockout_days,
             sum(CASE WHEN backorder > 0 THEN 1 ELSE 0 END) AS backorder_days
      FROM p GROUP BY 1, 2)
SELECT s.sku, m.year_month, CAST(m.days AS BIGINT) AS days,
       CAST(coalesce(c.snapshot_days, 0) AS BIGINT) AS snapshot_days,
       CAST(coalesce(c.stockout_days, 0) AS BIGINT) AS stockout_days,
       CAST(coalesce(c.backorder_days, 0) AS BIGINT) AS backorder_days,
       CAST(m.days - coalesce(c.snapshot_days, 0) AS BIGINT) AS missing_days
FROM s CROSS JOIN m LEFT JOIN c ON c.sku = s.sku AND c.year_month = m.year_month
"""
