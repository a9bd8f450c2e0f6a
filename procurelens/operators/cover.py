"""Stretches of days in which suppliers are, and are not, under contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelens.functions import exprs
from procurelens.operators import star


def covered_runs(contracts: DataFrame) -> DataFrame:
    """Disjoint runs of covered days per supplier: supplier_id, from_date, to_date.

    Overlapping and adjoining terms make one run.  Terms with a missing date, or
    that end before they start, cover nothing.  Terms are reduced to one per start
    day first, so a supplier's window is never longer than its calendar.
    """
    terms = (contracts.where("start_date <= end_date").groupBy("supplier_id", "start_date")
             .agg(F.max("end_date").alias("end_date")))
    by_start = Window.partitionBy("supplier_id").orderBy("start_date")
    reach = F.max("end_date").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reach.isNull() | (F.col("start_date") > F.date_add(reach, 1)), 1).otherwise(0)
    return (terms.withColumn("opens", opens).withColumn("run", F.sum("opens").over(by_start))
            .groupBy("supplier_id", "run").agg(F.min("start_date").alias("from_date"),
                                               F.max("end_date").alias("to_date")).drop("run"))


def latest_run(days: DataFrame, runs: DataFrame, date: str) -> DataFrame:
    """Add ``run``, the run (from_date, to_date) of the same supplier that began last by ``date``.

    Runs and days are walked together in date order instead of being compared pair
    by pair.  ``days`` should hold few rows per supplier and date, such as daily sums.
    """
    marks = days.withColumn("on", F.col(date)).withColumn("is_day", F.lit(True)).unionByName(
        runs.select("supplier_id", F.col("from_date").alias("on"), F.struct("from_date", "to_date").alias("began"),
                    F.lit(False).alias("is_day")), allowMissingColumns=True)
    so_far = Window.partitionBy("supplier_id").orderBy("on").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    return marks.withColumn("run", F.max("began").over(so_far)).where("is_day").select(*days.columns, "run")


def contract_cover(suppliers: DataFrame, contracts: DataFrame, orders: DataFrame) -> DataFrame:
    """Each supplier's calendar as runs of covered and uncovered days, with the spend of each.

    The calendar reaches from the first to the last order date.  Spend counts all of
    the supplier's orders dated in a run, whatever contract they name.
    """
    span = star.date_bounds(orders, "order_date").where("lo is not null")
    known = suppliers.select("supplier_id").distinct().crossJoin(F.broadcast(span))  # one row of bounds
    covered = (covered_runs(contracts).join(known, "supplier_id")
               .select("supplier_id", "lo", F.greatest("from_date", "lo").alias("from_date"),
                       F.least("to_date", "hi").alias("to_date")).where("from_date <= to_date"))
    # An empty run after the last day: before every run, this one too, lies a gap or nothing.
    end = known.select("supplier_id", "lo", F.date_add("hi", 1).alias("from_date"), F.col("hi").alias("to_date"))
    previous = F.lag("to_date").over(Window.partitionBy("supplier_id").orderBy("from_date"))
    runs = (covered.unionByName(end)
            .withColumn("gap_from", F.coalesce(F.date_add(previous, 1), F.col("lo")))
            .select("supplier_id", F.expr(
                "inline(array(struct(gap_from as from_date, date_sub(from_date, 1) as to_date, false as covered),"
                " struct(from_date, to_date, true as covered)))")).where("from_date <= to_date"))
    daily = (orders.where("order_date is not null").groupBy("supplier_id", "order_date")
             .agg(F.sum(exprs.exact_order_value()).alias("amount")))
    spend = (latest_run(daily, runs, "order_date").groupBy("supplier_id", F.col("run.from_date").alias("from_date"))
             .agg(F.sum("amount").alias("amount")))
    return runs.join(spend, ["supplier_id", "from_date"], "left").select(
        "supplier_id", "from_date", "to_date", (F.datediff("to_date", "from_date") + 1).alias("days"), "covered",
        F.coalesce(exprs.as_money("amount"), F.lit(0.0)).alias("spend"))
