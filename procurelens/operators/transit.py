"""Transit times: how long lots stay on their way, and summaries that can be merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelens.functions import exprs
from procurelens.operators.upsert import latest_per_key

# Size of a quantile sketch.  The error in rank stays near 0.2 % of the lots, merged or not.
SKETCH_SIZE = 2048
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def current_lots(shipments: DataFrame) -> DataFrame:
    """The latest arrival of every shipment, with what transit times need."""
    return latest_per_key(shipments.select("shipment_id", "supplier_id", "shipped_date", "delivered_date",
                                           "loaded_at"), "shipment_id")


def delivery_time_survival(shipments: DataFrame) -> DataFrame:
    """Share of each supplier's lots still on their way after so many days (Kaplan-Meier).

    Lots without a delivery count as unfinished after the days they have been on
    their way, up to the latest arrival of any row.  Lots with a negative time are
    left out.  One row per supplier and number of days on which a lot was delivered.
    """
    today = shipments.agg(F.max("loaded_at").cast("date").alias("today"))  # one row
    arrived = F.col("delivered_date").isNotNull()
    ended = F.coalesce("delivered_date", "today")
    times = (current_lots(shipments).crossJoin(F.broadcast(today))
             .groupBy("supplier_id", exprs.transit_days(ended, "shipped_date").alias("transit_days"))
             .agg(F.count("*").alias("lots"), F.count_if(arrived).alias("delivered"))
             .where("transit_days >= 0"))
    by_days = Window.partitionBy("supplier_id").orderBy("transit_days")
    at_risk = F.sum("lots").over(by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    stays = 1 - F.col("delivered") / F.col("at_risk")
    return (times.withColumn("at_risk", at_risk).where("delivered > 0")
            .select("supplier_id", "transit_days", "at_risk", "delivered",
                    F.product(stays).over(by_days.rowsBetween(Window.unboundedPreceding, 0)).alias("still_open")))


def write_transit_summaries(shipments: DataFrame, path: str) -> None:
    """Store one quantile sketch per supplier and delivery month, replacing earlier ones."""
    days = exprs.transit_days("delivered_date", "shipped_date").cast("bigint")
    (current_lots(shipments).where("delivered_date is not null")
     .groupBy("supplier_id", F.trunc("delivered_date", "month").alias("month"))
     .agg(F.count("*").alias("lots"), F.kll_sketch_agg_bigint(days, F.lit(SKETCH_SIZE)).alias("sketch"))
     .write.mode("overwrite").parquet(path))


def transit_quantiles(summaries: DataFrame, *by: Column) -> DataFrame:
    """Lots and their transit quantiles for any grouping of stored summaries.

    Filter ``summaries`` by month for any range of months; no shipments are read.
    """
    merged = summaries.groupBy(*by).agg(
        F.sum("lots").alias("lots"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    return merged.select(*[c for c in merged.columns if c != "sketch"], *[
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).cast("int").alias(name)
        for name, rank in QUANTILES.items()])


def quarterly_transit(spark: SparkSession, path: str) -> DataFrame:
    """Transit quantiles per supplier and calendar quarter, from the summaries at ``path``."""
    quarter = F.concat(F.year("month"), F.lit("-Q"), F.quarter("month"))
    return transit_quantiles(spark.read.parquet(path), F.col("supplier_id"), quarter.alias("quarter"))
