"""Deliveries matched to orders first in, first out.

All ordered units of a supplier form one line, all delivered units another.  Every
order and every lot covers a stretch of its line, found by running sums, and units
at equal places belong together.  Walking along both lines at once, a new match
begins wherever an order or a lot begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelens.operators.upsert import latest_per_key

# A supplier's line is cut into sections that begin about this many orders and lots.
ROWS_PER_SECTION = 200_000
_ENDLESS = 2 ** 62


def _movements(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Current orders and delivered lots with their day and units, as one list."""
    ordered = latest_per_key(orders.select("order_id", "supplier_id", "order_date", "qty_ordered", "loaded_at"),
                             "order_id").select(
        "supplier_id", F.lit(True).alias("is_order"), F.col("order_date").alias("day"), "order_id",
        F.lit(None).cast("string").alias("shipment_id"), F.col("qty_ordered").alias("units"))
    delivered = latest_per_key(shipments.select("shipment_id", "supplier_id", "delivered_date", "qty_delivered",
                                                "loaded_at"), "shipment_id").select(
        "supplier_id", F.lit(False).alias("is_order"), F.col("delivered_date").alias("day"),
        F.lit(None).cast("bigint").alias("order_id"), "shipment_id", F.col("qty_delivered").alias("units"))
    return ordered.unionByName(delivered).where(
        "supplier_id is not null and day is not null and units > 0")


def _placed(movements: DataFrame, rows_per_section: int) -> DataFrame:
    """Start and end of every movement on its supplier's line, and the line's section width.

    Sums of days are added up first, so even a supplier with a large share of all
    rows is never sorted in one task: its rows meet only within one day.  Each line
    ends with an open stretch without an id, the partner of units left over.
    """
    side = ["supplier_id", "is_order"]
    earlier = Window.partitionBy(*side).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    supplier = Window.partitionBy("supplier_id")
    days = (movements.groupBy(*side, "day").agg(F.sum("units").alias("day_units"), F.count("*").alias("moves"))
            .withColumn("before", F.coalesce(F.sum("day_units").over(earlier), F.lit(0)))
            .withColumn("width", F.expr(
                f"sum(day_units) over (partition by supplier_id) div"
                f" ceil(sum(moves) over (partition by supplier_id) / {rows_per_section}) + 1")))
    same_day = (Window.partitionBy(*side, "day").orderBy("order_id", "shipment_id")
                .rowsBetween(Window.unboundedPreceding, 0))
    end = F.col("before") + F.sum("units").over(same_day)
    placed = (movements.join(days, [*side, "day"])
              .withColumn("end", end).withColumn("start", F.col("end") - F.col("units")))
    lines = days.groupBy("supplier_id", "width").agg(
        F.coalesce(F.sum(F.when(F.col("is_order"), F.col("day_units"))), F.lit(0)).alias("ordered"),
        F.coalesce(F.sum(F.when(~F.col("is_order"), F.col("day_units"))), F.lit(0)).alias("delivered"))
    open_ends = lines.select("supplier_id", "width", F.expr(
        "inline(array(struct(true as is_order, ordered as start), struct(false as is_order, delivered as start)))")).withColumn(
        "end", F.lit(_ENDLESS))
    columns = ["supplier_id", "width", "is_order", "start", "end"]
    return placed.select(*columns, "day", "order_id", "shipment_id").unionByName(
        open_ends.select(*columns), allowMissingColumns=True)


def allocate_deliveries(orders: DataFrame, shipments: DataFrame,
                        rows_per_section: int = ROWS_PER_SECTION) -> DataFrame:
    """Which delivered units filled which ordered units, and how long they took.

    Of re-sent orders and lots the latest arrival counts.  Orders queue by date and
    id, lots by delivery date and id.  One row per order and lot that share units;
    units without a partner give a row whose other id is null.
    """
    placed = _placed(_movements(orders, shipments), rows_per_section)
    here = F.struct("start", "end", "day", "order_id", "shipment_id")
    cuts = placed.select(
        "supplier_id", "is_order", "start", F.expr("start div width").alias("section"),
        F.when(F.col("is_order"), here).alias("order"), F.when(~F.col("is_order"), here).alias("lot"))
    # What is running when a section begins: the latest start in the sections before it.
    before = Window.partitionBy("supplier_id").orderBy("section").rowsBetween(Window.unboundedPreceding, -1)
    running = (cuts.groupBy("supplier_id", "section").agg(F.max("order").alias("order"), F.max("lot").alias("lot"))
               .select("supplier_id", "section", F.max("order").over(before).alias("order_before"),
                       F.max("lot").over(before).alias("lot_before")))
    so_far = Window.partitionBy("supplier_id", "section").orderBy("start").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    matched = (cuts.withColumn("order_here", F.max("order").over(so_far))
               .withColumn("lot_here", F.max("lot").over(so_far)).join(running, ["supplier_id", "section"])
               .select("supplier_id", "is_order", "start", F.coalesce("order_here", "order_before").alias("o"),
                       F.coalesce("lot_here", "lot_before").alias("l")))
    # An order and a lot that start together make one match, not two.
    return (matched.where("(is_order or o.start < start) and (o.order_id is not null or l.shipment_id is not null)")
            .select("supplier_id", "o.order_id", "l.shipment_id",
                    (F.least("o.end", "l.end") - F.col("start")).alias("units"),
                    F.datediff("l.day", "o.day").alias("wait_days")))
