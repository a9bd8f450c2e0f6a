"""Orders against their shipment lots, now and as months closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.functions import exprs
from procurelens.operators.upsert import latest_per_key

GRACE_DAYS = 5


def order_fulfilment(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Each current order with what was delivered, is on its way and is still open.

    Of re-sent orders and lots only the latest arrival counts.  Lots are summed
    per order before the join, so an order with very many lots costs no more.
    """
    current = latest_per_key(orders.select("order_id", "supplier_id", "order_date", "qty_ordered",
                                           "loaded_at"), "order_id")
    lots = latest_per_key(shipments.select("shipment_id", "order_id", "delivered_date",
                                           "qty_delivered", "loaded_at"), "shipment_id")
    delivered = F.col("delivered_date").isNotNull()
    sums = lots.groupBy("order_id").agg(
        F.count("*").alias("lots"), F.sum(F.when(delivered, F.col("qty_delivered"))).alias("delivered"),
        F.sum(F.when(~delivered, F.col("qty_delivered"))).alias("in_transit"),
        F.max("delivered_date").alias("last_delivered"))
    none = F.lit(0).cast("bigint")
    return (current.join(sums, "order_id", "left")
            .withColumn("lots", F.coalesce("lots", none))
            .withColumn("qty_delivered", F.coalesce("delivered", none))
            .withColumn("qty_in_transit", F.coalesce("in_transit", none))
            .select("order_id", "supplier_id", "order_date", "qty_ordered", "lots", "qty_delivered",
                    "qty_in_transit", (F.col("qty_ordered") - F.col("qty_delivered")
                                       - F.col("qty_in_transit")).alias("qty_open"), "last_delivered"))


def _versions(rows: DataFrame, key: str, date: str, quantity: str, side: str,
              grace_days: int) -> DataFrame:
    """Units of each version that was current when its month closed, or is now."""
    versions = rows.select(key, "supplier_id", F.col(date).alias("date"), F.col(quantity).alias("qty"),
                           "loaded_at").dropDuplicates([key, "loaded_at"])
    following = F.lead("loaded_at").over(Window.partitionBy(key).orderBy("loaded_at"))
    closing = F.date_add(F.add_months(F.trunc("date", "month"), 1), grace_days).cast("timestamp_ntz")
    at_close = (F.col("loaded_at") < closing) & (
        F.col("next").isNull() | (F.col("next") >= closing))

    def units(counts: Column) -> Column:
        return F.when(counts, F.col("qty"))

    return (versions.withColumn("next", following).where("date is not null")
            .select("supplier_id", exprs.month_key("date").alias("year_month"),
                    F.lit(side).alias("side"), units(at_close).alias("at_close"),
                    units(F.col("next").isNull()).alias("now")))


def fill_rate_restatement(orders: DataFrame, shipments: DataFrame,
                          grace_days: int = GRACE_DAYS) -> DataFrame:
    """Supplier months whose ordered or delivered units changed after closing.

    A month closes ``grace_days`` days into the next one.  Its figures at close
    use the versions that had arrived by then, the present ones the latest.
    """
    sides = (_versions(orders, "order_id", "order_date", "qty_ordered", "ordered", grace_days)
             .unionByName(_versions(shipments, "shipment_id", "delivered_date", "qty_delivered",
                                    "delivered", grace_days)))
    sums = sides.groupBy("supplier_id", "year_month").agg(*[
        F.coalesce(F.sum(F.when(F.col("side") == side, F.col(when))), F.lit(0).cast("bigint"))
        .alias(f"{side}_{when}") for side in ("ordered", "delivered") for when in ("at_close", "now")])
    changed = sums.where("ordered_at_close <> ordered_now or delivered_at_close <> delivered_now")
    return (changed.withColumn("fill_rate_at_close", exprs.ratio("delivered_at_close", "ordered_at_close"))
            .withColumn("fill_rate_now", exprs.ratio("delivered_now", "ordered_now")))
