"""Looking ahead: demand forecasts per supplier and alerts on falling service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelens.operators.reports import DEFAULT_TARGET
from procurelens.operators.upsert import latest_per_key
from procurelens.session import path_exists

TENTHS = range(1, 11)  # smoothing factors tried, in tenths
TIE = 0.001  # squared errors this close to the least count as equal

RECENT_ROWS = 6
FEWEST_ROWS = 3
SPREADS = 2
ALERT_KEY = ["metric", "supplier_id", "supplier_name", "year_month"]


def monthly_demand(orders: DataFrame) -> DataFrame:
    """Units ordered from each supplier in every month from its first order to the last full month.

    The month of the latest order is still running and left out.  ``units`` is an
    array with one value per calendar month.
    """
    current = (latest_per_key(orders.select("order_id", "supplier_id", "order_date", "qty_ordered", "loaded_at"),
                              "order_id").where("supplier_id is not null and order_date is not null"))
    months = (current.groupBy("supplier_id", F.trunc("order_date", "month").alias("month"))
              .agg(F.coalesce(F.sum("qty_ordered"), F.lit(0)).cast("double").alias("units")))
    running = months.agg(F.max("month").alias("forecast_month"))  # one row
    series = (months.crossJoin(F.broadcast(running)).where("month < forecast_month")
              .groupBy("supplier_id", "forecast_month")
              .agg(F.min("month").alias("first"),
                   F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("by_month")))
    calendar = F.sequence("first", F.add_months("forecast_month", -1), F.expr("interval 1 month"))
    return series.select("supplier_id", "forecast_month", F.transform(
        calendar, lambda month: F.coalesce(F.col("by_month")[month], F.lit(0.0))).alias("units"))


def _smoothed(units: Column, alpha: float) -> Column:
    """Last level of simple exponential smoothing, with the errors of its one-month forecasts."""
    start = F.struct(units[0].alias("level"), F.lit(0.0).alias("squares"), F.lit(0.0).alias("misses"))

    def step(state: Column, value: Column) -> Column:
        error = value - state["level"]
        return F.struct((alpha * value + (1 - alpha) * state["level"]).alias("level"),
                        (state["squares"] + error * error).alias("squares"),
                        (state["misses"] + F.abs(error)).alias("misses"))

    return F.aggregate(F.slice(units, 2, F.size(units)), start, step, lambda state: F.struct(
        F.lit(alpha).alias("alpha"), state["level"].alias("level"), state["squares"].alias("squares"),
        state["misses"].alias("misses")))


def demand_forecast(orders: DataFrame) -> DataFrame:
    """Units each supplier will be asked for in the running month.

    The smoothing factor is the one that would have forecast the supplier's past
    months best; ``mean_abs_error`` is how far it was off on average then.
    """
    units = F.col("units")
    tried = monthly_demand(orders).withColumn("fits", F.array(*[_smoothed(units, n / 10) for n in TENTHS]))
    least = F.array_min(F.transform("fits", lambda fit: fit["squares"]))
    best = F.filter("fits", lambda fit: fit["squares"] <= F.col("least") + TIE)[0]
    errors = F.size(units) - 1
    return (tried.withColumn("least", least).withColumn("best", best)
            .select("supplier_id", F.size(units).alias("months"), F.col("best.alpha").alias("alpha"),
                    "forecast_month", F.col("best.level").alias("forecast_units"),
                    F.when(errors > 0, F.col("best.misses") / errors).alias("mean_abs_error")))


def service_alerts(on_time: DataFrame, fill: DataFrame, target: float = DEFAULT_TARGET) -> DataFrame:
    """Months in which a rate fell below its target and far below the supplier's recent level.

    Recent are up to six rows before the month, three at least; far below means by more
    than two standard deviations.  Only earlier months count, so alerts never change later.
    """
    rates = (on_time.distinct().withColumn("metric", F.lit("on_time")).withColumnRenamed("on_time_rate", "rate")
             .unionByName(fill.distinct().withColumn("metric", F.lit("fill_rate"))
                          .withColumnRenamed("fill_rate", "rate"))
             .where("year_month is not null and rate is not null"))
    before = (Window.partitionBy("metric", "supplier_id", "supplier_name").orderBy("year_month", "rate")
              .rowsBetween(-RECENT_ROWS, -1))
    floor = F.col("expected") - SPREADS * F.col("spread")
    return (rates.withColumns({"expected": F.avg("rate").over(before), "spread": F.stddev_pop("rate").over(before),
                               "known": F.count("rate").over(before)})
            .where((F.col("known") >= FEWEST_ROWS) & (F.round("rate", 9) < target)
                   & (F.round("rate", 9) < F.round(floor, 9)))
            .select(*ALERT_KEY, "rate", "expected"))


def log_alerts(spark: SparkSession, alerts: DataFrame, path: str) -> DataFrame:
    """Append the alerts that the log at ``path`` lacks and return the whole log."""
    if path_exists(spark, path):
        known = spark.read.parquet(path).select(*[F.col(name).alias(f"known_{name}") for name in ALERT_KEY])
        same = [F.col(name).eqNullSafe(F.col(f"known_{name}")) for name in ALERT_KEY]
        alerts = alerts.join(known, same, "left_anti")
    alerts.write.mode("append").parquet(path)
    return spark.read.parquet(path)
