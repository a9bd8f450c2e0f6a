"""All KPIs with all subtotals by country, supplier and month in one report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.functions import exprs
from procurelens.operators import kpis
from procurelens.operators.joins import left_join_nullable_key


def _order_months(orders: DataFrame, contracts: DataFrame) -> DataFrame:
    matched = left_join_nullable_key(
        orders.where("order_date is not null").select(
            "supplier_id", "contract_id", "order_date", "qty_ordered", exprs.exact_order_value().alias("amount")),
        kpis._contract_terms(contracts), "contract_id")
    outside = exprs.in_active_contract("contract_id", "order_date", "start_date", "end_date") == 0
    return matched.groupBy("supplier_id", exprs.month_key("order_date").alias("year_month")).agg(
        F.sum("qty_ordered").alias("qty_ordered"), F.sum("amount").alias("amount"),
        F.sum(F.when(outside, F.col("amount"))).alias("leaked"))


def _delivery_months(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Delivered units per month, and the shipments of dated orders by days in transit."""
    delivered = shipments.where("delivered_date is not null")
    units = kpis.monthly_delivered(delivered)
    return units.unionByName(kpis.on_time_counts(delivered, orders), allowMissingColumns=True)


def kpi_cube(suppliers: DataFrame, contracts: DataFrame, orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Units, fill rate, on-time rate, spend and leakage for every subtotal.

    ``level`` says whether a row is of one supplier, one country or all; ``period``
    whether of one month or all.  A supplier counts once, with its longest lead time
    and its first country.  A null country in a supplier's or country's row means that
    it is unknown.  Facts are summed per supplier and month before they are grouped
    in all six ways at once.
    """
    known = suppliers.where("supplier_id is not null").groupBy("supplier_id").agg(
        F.min(F.upper(F.trim("country"))).alias("country"), F.max("lead_time_days").alias("lead_time_days"))
    facts = _order_months(orders, contracts).unionByName(
        _delivery_months(shipments, orders), allowMissingColumns=True).join(known, "supplier_id")
    on_time = F.col("transit_days") <= F.col("lead_time_days")
    groups = [["country", "supplier_id", "year_month"], ["country", "supplier_id"], ["country", "year_month"],
              ["country"], ["year_month"], []]
    sums = facts.groupingSets([[F.col(c) for c in group] for group in groups],
                              "country", "supplier_id", "year_month").agg(
        F.grouping("country").alias("all_countries"), F.grouping("supplier_id").alias("all_suppliers"),
        F.grouping("year_month").alias("all_months"),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name)
          for name in ("qty_ordered", "qty_delivered", "amount", "leaked")],
        F.sum("shipments").alias("shipments"), F.sum(F.when(on_time, F.col("shipments")).otherwise(
            F.when(F.col("shipments").isNotNull(), 0))).alias("on_time"), F.count("*").alias("facts"))
    return sums.where("facts > 0").select(
        F.when(F.col("all_suppliers") == 0, "supplier").when(F.col("all_countries") == 0, "country")
        .otherwise("all").alias("level"),
        F.when(F.col("all_months") == 0, "month").otherwise("all").alias("period"),
        "country", "supplier_id", "year_month", "qty_ordered", "qty_delivered",
        exprs.ratio("qty_delivered", "qty_ordered").alias("fill_rate"),
        exprs.ratio("on_time", "shipments").alias("on_time_rate"), exprs.as_money("amount").alias("spend"),
        exprs.ratio(exprs.as_money("leaked"), exprs.as_money("amount")).alias("leakage_rate"))
