"""Order prices compared with what the same supplier charged before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelens.operators.upsert import latest_per_key


def price_changes(orders: DataFrame) -> DataFrame:
    """Every current order with the supplier's last price from an earlier day.

    Of several priced orders on that day, the one with the greatest id counts.  Each
    supplier day is reduced to that one price before days are put in order, so the
    orders themselves only meet their own day.  Orders without a supplier or date
    have no earlier price.
    """
    current = latest_per_key(orders.select("order_id", "supplier_id", "order_date", "unit_price", "loaded_at"),
                             "order_id").drop("loaded_at")
    day = ["supplier_id", "order_date"]
    last = F.max(F.when(F.col("unit_price").isNotNull(), F.struct("order_id", "unit_price")))
    earlier = Window.partitionBy("supplier_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    days = (current.where("supplier_id is not null and order_date is not null").groupBy(*day)
            .agg(last.alias("last"))
            .select(*day, F.lit(0).cast("bigint").alias("spread"),
                    F.last("last", ignorenulls=True).over(earlier).alias("previous")))
    # Orders without a key match nothing; their ids spread them over the tasks of the join.
    spread = F.when(F.col("supplier_id").isNull() | F.col("order_date").isNull(), F.col("order_id")).otherwise(0)
    price = F.col("previous.unit_price")
    return current.withColumn("spread", spread).join(days, [*day, "spread"], "left").select(
        "order_id", *day, "unit_price", F.col("previous.order_id").alias("previous_order_id"),
        price.alias("previous_price"),
        F.when(price != 0, F.col("unit_price") / price - 1).alias("price_change"))
