"""Further procurement analytics built from the same facts as the KPIs.

A supplier scorecard combining delivery and fill rates, leakage per
ordering supplier, contract term breaches, month-by-month contract burn and
monthly defect rates.  Facts are reduced by aggregation before they meet
the contract or supplier dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelens.functions import exprs
from procurelens.operators import kpis, star
from procurelens.operators.cover import covered_runs, latest_run
from procurelens.operators.joins import left_join_nullable_key


def supplier_month_scorecard(on_time: DataFrame, fill: DataFrame) -> DataFrame:
    """On-time (delivery months) and fill rate (order months) side by side.

    Rows match on equal supplier id, name and month; a NULL in any key never
    matches, so such rows stay apart, with NULL for the absent rate.
    """
    keys = ["supplier_id", "supplier_name", "year_month"]
    a = on_time.select(*[F.col(k).alias(f"a_{k}") for k in keys], "on_time_rate")
    b = fill.select(*[F.col(k).alias(f"b_{k}") for k in keys], "fill_rate")
    cond = [F.col(f"a_{k}") == F.col(f"b_{k}") for k in keys]
    joined = a.join(b, cond, "full")
    return joined.select(*[F.coalesce(f"a_{k}", f"b_{k}").alias(k) for k in keys],
                         "on_time_rate", "fill_rate")


def leakage_by_supplier(orders: DataFrame, contracts: DataFrame) -> DataFrame:
    """Spend inside and outside active contracts per ordering supplier and month."""
    return kpis.leakage_sums(kpis.order_spend_terms(orders, contracts),
                             "supplier_id", "year_month")


def _contract_day_spend(orders: DataFrame) -> DataFrame:
    """Order count and exact spend per named contract and order day."""
    return (orders.where(F.col("contract_id").isNotNull())
            .groupBy("contract_id", "order_date")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum(exprs.exact_order_value()).alias("amount")))


def contract_term_breaches(contracts: DataFrame, orders: DataFrame) -> DataFrame:
    """Per contract: orders naming it, those outside its term, and their spend."""
    dim = star.dim_contract(contracts)
    joined = dim.join(_contract_day_spend(orders), "contract_id", "left")
    outside = F.col("orders").isNotNull() & ~F.coalesce(
        F.col("order_date").between(F.col("start_date"), F.col("end_date")), F.lit(False))
    sums = (joined.groupBy(*star.CONTRACT_COLUMNS)
            .agg(F.coalesce(F.sum("orders"), F.lit(0)).alias("orders_named"),
                 F.coalesce(F.sum(F.when(outside, F.col("orders"))), F.lit(0))
                 .alias("out_of_term_orders"),
                 F.coalesce(F.sum(F.when(outside, F.col("amount"))), F.lit(0))
                 .alias("out_amount")))
    return sums.select("contract_id", "supplier_id",
                       F.col("orders_named").cast("bigint").alias("orders_named"),
                       F.col("out_of_term_orders").cast("bigint").alias("out_of_term_orders"),
                       exprs.as_money("out_amount").alias("out_of_term_spend"))


def contract_monthly_burn(contracts: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly spend per contract with cumulative spend and utilization; terms ignored.

    The running sum is a window over one contract's months, so each window
    partition holds at most one row per month of the order span.
    """
    monthly = (orders.where(F.col("contract_id").isNotNull() & F.col("order_date").isNotNull())
               .groupBy("contract_id", exprs.month_key("order_date").alias("year_month"))
               .agg(F.coalesce(F.sum(exprs.exact_order_value()), F.lit(0)).alias("amount")))
    dim = star.dim_contract(contracts).select("contract_id", "committed_value")
    joined = monthly.join(dim, "contract_id")
    w = (Window.partitionBy("contract_id", "committed_value").orderBy("year_month")
         .rowsBetween(Window.unboundedPreceding, 0))
    cumulative = exprs.as_money(F.sum("amount").over(w))
    return joined.select(
        "contract_id", "year_month",
        exprs.as_money("amount").alias("month_spend"),
        cumulative.alias("cumulative_spend"),
        exprs.ratio(cumulative, "committed_value").alias("cumulative_ratio"))


def supplier_monthly_defect_rate(shipments: DataFrame) -> DataFrame:
    """Defective over delivered units per supplier and delivery month."""
    sums = (shipments.groupBy("supplier_id",
                              exprs.month_key("delivered_date").alias("year_month"))
            .agg(F.sum("qty_delivered").alias("qty_delivered"),
                 F.sum("defect_units").alias("defect_units")))
    return sums.withColumn("defect_rate", exprs.ratio("defect_units", "qty_delivered"))


def supplier_lead_time_drift(shipments: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Monthly mean transit days of delivered lots against the agreed lead time.

    Per supplier row and delivery month: delivered lots, mean transit days
    (delivered minus shipped), the agreed lead time, the mean slack (lead time
    minus mean transit) and the change of mean transit from the supplier's
    previous delivery month (NULL for its first).  Lots are reduced to exact
    per-month sums before the supplier join; the window sees one row per month.
    """
    sums = (shipments.where(F.col("delivered_date").isNotNull())
            .groupBy("supplier_id", exprs.month_key("delivered_date").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("delivered"),
                 F.sum(exprs.transit_days("delivered_date", "shipped_date")).alias("transit")))
    dim = kpis._supplier_dim(suppliers, "supplier_id", "supplier_name", "lead_time_days")
    # The change is taken per supplier, before one id can meet several supplier rows.
    w = Window.partitionBy("supplier_id").orderBy("year_month")
    mean = F.col("transit").cast("double") / F.col("delivered")
    joined = (sums.withColumn("mean_transit_days", mean)
              .withColumn("transit_change", mean - F.lag(mean).over(w))
              .join(dim, "supplier_id"))
    return joined.select(
        "supplier_id", "supplier_name", "lead_time_days", "year_month",
        F.col("delivered").cast("bigint").alias("delivered"), "mean_transit_days",
        (F.col("lead_time_days") - F.col("mean_transit_days")).alias("mean_slack_days"),
        "transit_change")


def avoidable_leakage(orders: DataFrame, contracts: DataFrame) -> DataFrame:
    """Spend outside contracts that a contract of the same supplier could have covered.

    Orders are summed per supplier and day, and the supplier's terms merged into
    disjoint runs, before both are walked in date order.
    """
    matched = left_join_nullable_key(
        orders.select("supplier_id", "contract_id", "order_date",
                      exprs.exact_order_value().alias("amount")),
        kpis._contract_terms(contracts), "contract_id")
    active = exprs.in_active_contract("contract_id", "order_date", "start_date", "end_date")
    days = (matched.where(active == 0).groupBy("supplier_id", "order_date")
            .agg(F.count("*").alias("orders"), F.sum("amount").alias("amount")))
    tested = (latest_run(days, covered_runs(contracts), "order_date")
              .withColumn("covered", F.coalesce(F.col("order_date") <= F.col("run.to_date"), F.lit(False))))
    sums = (tested.groupBy("supplier_id", exprs.month_key("order_date").alias("year_month"))
            .agg(F.sum("orders").alias("outside_orders"),
                 F.coalesce(F.sum(F.when(F.col("covered"), F.col("orders"))), F.lit(0))
                 .alias("avoidable_orders"),
                 F.coalesce(exprs.as_money(F.sum("amount")), F.lit(0.0)).alias("spend_outside"),
                 F.coalesce(exprs.as_money(F.sum(F.when(F.col("covered"), F.col("amount")))),
                            F.lit(0.0)).alias("spend_avoidable")))
    return sums.withColumn("avoidable_share", exprs.ratio("spend_avoidable", "spend_outside"))


EXPIRY_HORIZON_DAYS = 60


def contract_expiry_watch(contracts: DataFrame, orders: DataFrame,
                          horizon_days: int = EXPIRY_HORIZON_DAYS) -> DataFrame:
    """Contracts ending within ``horizon_days`` after the last order date.

    The reference day is the latest non-NULL order date.  Per distinct
    contract row whose end date falls on or after it and at most
    ``horizon_days`` later: days left, committed value, spend of all orders
    naming it (terms ignored, as for utilization) and the remaining
    committed value (NULL without a commitment).
    """
    as_of = orders.agg(F.max("order_date").alias("d")).first()["d"]
    if as_of is None:
        return star.dim_contract(contracts).where(F.lit(False)).select(
            "contract_id", "supplier_id", "end_date",
            F.lit(None).cast("int").alias("days_left"), "committed_value",
            F.lit(None).cast("double").alias("actual_spend"),
            F.lit(None).cast("double").alias("remaining_value"))
    days_left = F.datediff(F.col("end_date"), F.lit(as_of))
    ending = star.dim_contract(contracts).where(days_left.between(0, horizon_days))
    joined = ending.join(kpis.contract_spend(orders), "contract_id", "left")
    spend = F.coalesce(exprs.as_money("spend_amount"), F.lit(0.0))
    return joined.select(
        "contract_id", "supplier_id", "end_date", days_left.alias("days_left"),
        "committed_value", spend.alias("actual_spend"),
        (F.col("committed_value").cast("double") - spend).alias("remaining_value"))


# Equivalent SQL (DuckDB, over the raw tables).
SUPPLIER_MONTH_SCORECARD_SQL = f"""
SELECT coalesce(a.supplier_id, b.supplier_id) AS supplier_id,
       coalesce(a.supplier_name, b.supplier_name) AS supplier_name,
       coalesce(a.year_month, b.year_month) AS year_month,
       a.on_time_rate, b.fill_rate
FROM ({kpis.MONTHLY_ON_TIME_RATE_SQL}) a
FULL OUTER JOIN ({kpis.MONTHLY_FILL_RATE_SQL}) b
  ON a.supplier_id = b.supplier_id AND a.supplier_name = b.supplier_name
 AND a.year_month = b.year_month
"""

LEAKAGE_BY_SUPPLIER_SQL = kpis.leakage_sums_sql("supplier_id", "year_month")

_CENTS = "CAST(o.qty_ordered AS HUGEINT) * CAST(round(o.unit_price * 100) AS HUGEINT)"

CONTRACT_TERM_BREACHES_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM contracts),
j AS (
  SELECT c.*, o.order_id IS NOT NULL AS named,
         o.order_id IS NOT NULL
           AND NOT coalesce(o.order_date BETWEEN c.start_date AND c.end_date, false) AS outside,
         {_CENTS} AS cents
  FROM c LEFT JOIN purchase_orders o ON CAST(o.contract_id AS BIGINT) = c.contract_id)
SELECT contract_id, supplier_id,
       CAST(count(*) FILTER (WHERE named) AS BIGINT) AS orders_named,
       CAST(count(*) FILTER (WHERE outside) AS BIGINT) AS out_of_term_orders,
       CAST(coalesce(sum(cents) FILTER (WHERE outside), 0) AS DOUBLE) / 100.0
         AS out_of_term_spend
FROM j
GROUP BY contract_id, supplier_id, start_date, end_date, committed_value, currency
"""

CONTRACT_MONTHLY_BURN_SQL = f"""
WITH m AS (
  SELECT CAST(o.contract_id AS BIGINT) AS contract_id,
         strftime(o.order_date, '%Y-%m') AS year_month,
         coalesce(sum({_CENTS}), 0) AS cents
  FROM purchase_orders o
  WHERE o.contract_id IS NOT NULL AND o.order_date IS NOT NULL GROUP BY 1, 2),
j AS (SELECT m.*, c.committed_value FROM m
      JOIN (SELECT DISTINCT contract_id, committed_value FROM
            (SELECT DISTINCT * FROM contracts)) c USING (contract_id)),
w AS (SELECT *, sum(cents) OVER (PARTITION BY contract_id, committed_value
                                 ORDER BY year_month) AS cum FROM j)
SELECT contract_id, year_month, CAST(cents AS DOUBLE) / 100.0 AS month_spend,
       CAST(cum AS DOUBLE) / 100.0 AS cumulative_spend,
       CASE WHEN committed_value <> 0
            THEN (CAST(cum AS DOUBLE) / 100.0) / CAST(committed_value AS DOUBLE) END
         AS cumulative_ratio
FROM w
"""

SUPPLIER_MONTHLY_DEFECT_RATE_SQL = """
SELECT supplier_id, strftime(delivered_date, '%Y-%m') AS year_month,
       CAST(sum(qty_delivered) AS BIGINT) AS qty_delivered,
       CAST(sum(defect_units) AS BIGINT) AS defect_units,
       CASE WHEN sum(qty_delivered) <> 0
            THEN CAST(sum(defect_units) AS DOUBLE) / CAST(sum(qty_delivered) AS DOUBLE) END
         AS defect_rate
FROM shipments GROUP BY 1, 2
"""

SUPPLIER_LEAD_TIME_DRIFT_SQL = """
WITH m AS (
  SELECT supplier_id, strftime(delivered_date, '%Y-%m') AS year_month, count(*) AS delivered,
         sum(date_diff('day', shipped_date, delivered_date)) AS transit
  FROM shipments WHERE delivered_date IS NOT NULL GROUP BY 1, 2),
means AS (
  SELECT supplier_id, year_month, delivered, transit / delivered AS mean_transit_days,
         mean_transit_days - lag(mean_transit_days) OVER (
           PARTITION BY supplier_id ORDER BY year_month) AS transit_change
  FROM m)
SELECT supplier_id, supplier_name, lead_time_days, year_month,
       CAST(delivered AS BIGINT) AS delivered, mean_transit_days,
       lead_time_days - mean_transit_days AS mean_slack_days,
       transit_change
FROM means JOIN (SELECT DISTINCT supplier_id, supplier_name, lead_time_days FROM suppliers)
  USING (supplier_id)
"""

CONTRACT_EXPIRY_WATCH_SQL = f"""
WITH a AS (SELECT max(order_date) AS as_of FROM purchase_orders),
spend AS (
  SELECT CAST(o.contract_id AS BIGINT) AS contract_id, sum({_CENTS}) AS cents
  FROM purchase_orders o WHERE o.contract_id IS NOT NULL GROUP BY 1),
c AS (SELECT DISTINCT * FROM contracts)
SELECT c.contract_id, c.supplier_id, c.end_date,
       CAST(date_diff('day', a.as_of, c.end_date) AS INTEGER) AS days_left,
       c.committed_value,
       coalesce(CAST(sp.cents AS DOUBLE) / 100.0, 0.0) AS actual_spend,
       CAST(c.committed_value AS DOUBLE) - coalesce(CAST(sp.cents AS DOUBLE) / 100.0, 0.0)
         AS remaining_value
FROM c CROSS JOIN a LEFT JOIN spend sp ON sp.contract_id = c.contract_id
WHERE date_diff('day', a.as_of, c.end_date) BETWEEN 0 AND {EXPIRY_HORIZON_DAYS}
"""
