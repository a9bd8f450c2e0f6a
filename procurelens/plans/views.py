"""SQL views of the four KPIs over the published star tables.

The views are stored as SQL text, so every read resolves the star tables
afresh and reflects their current contents.  Each view computes exactly
what the corresponding DataFrame operator in :mod:`procurelens.operators.kpis`
computes; money is summed in exact decimals as there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_AMOUNT = "CAST(qty_ordered AS DECIMAL(14,0)) * CAST(unit_price AS DECIMAL(20,8))"

ON_TIME_VIEW = """
WITH s AS (
  SELECT sh.supplier_id, date_format(sh.delivered_date, 'yyyy-MM') AS year_month,
         datediff(sh.delivered_date, sh.shipped_date) AS transit_days, count(1) AS shipments
  FROM {ns}.fact_shipment sh
  LEFT SEMI JOIN (SELECT order_id FROM {ns}.fact_order WHERE order_date IS NOT NULL) o
    ON sh.order_id = o.order_id
  GROUP BY 1, 2, 3)
SELECT s.supplier_id, ds.supplier_name, s.year_month,
       sum(s.shipments * CASE WHEN s.transit_days <= ds.lead_time_days THEN 1.0D ELSE 0.0D END)
         / CAST(sum(s.shipments) AS DOUBLE) AS on_time_rate
FROM s JOIN {ns}.dim_supplier ds ON s.supplier_id = ds.supplier_id
GROUP BY s.supplier_id, ds.supplier_name, s.year_month
"""

# Orders and deliveries are stacked, so one exchange sums both sides of a month.
FILL_RATE_VIEW = """
SELECT supplier_id, supplier_name, year_month,
       CAST(sent AS DOUBLE) / CAST(nullif(wanted, 0) AS DOUBLE) AS fill_rate
FROM (SELECT supplier_id, year_month, sum(wanted) AS wanted,
             coalesce(sum(sent) FILTER (WHERE year_month IS NOT NULL), 0) AS sent
      FROM (SELECT supplier_id, date_format(order_date, 'yyyy-MM') AS year_month,
                   qty_ordered AS wanted, NULL AS sent, true AS is_order
            FROM {ns}.fact_order
            UNION ALL
            SELECT supplier_id, date_format(delivered_date, 'yyyy-MM'), NULL, qty_delivered, false
            FROM {ns}.fact_shipment)
      GROUP BY supplier_id, year_month HAVING bool_or(is_order))
JOIN {ns}.dim_supplier USING (supplier_id)
"""

UTILIZATION_VIEW = f"""
SELECT contract_id, supplier_id, supplier_name, committed_value, spent AS actual_spend,
       spent / nullif(committed_value, 0) AS utilization_ratio
FROM (SELECT c.*, CAST(coalesce((SELECT sum({_AMOUNT}) FROM {{ns}}.fact_order o
                                 WHERE o.contract_id = c.contract_id), 0) AS DOUBLE) AS spent
      FROM {{ns}}.dim_contract c)
JOIN {{ns}}.dim_supplier USING (supplier_id)
"""

# Spend is summed per contract and day before terms join, so orders without a
# contract come to one row a day.
LEAKAGE_VIEW = f"""
SELECT year_month, double(sum(kept)) AS spend_in_contract, double(sum(leaked)) AS spend_outside_contract,
       double(sum(spent)) AS total_spend, double(sum(leaked)) / nullif(double(sum(spent)), 0) AS leakage_rate
FROM (SELECT date_format(order_date, 'yyyy-MM') AS year_month, spent,
             if(order_date >= start_date AND order_date <= end_date, spent, 0) AS kept,
             if(order_date >= start_date AND order_date <= end_date, 0, spent) AS leaked
      FROM (SELECT contract_id, order_date, sum({_AMOUNT}) AS spent
            FROM {{ns}}.fact_order GROUP BY contract_id, order_date)
      LEFT JOIN {{ns}}.dim_contract USING (contract_id))
GROUP BY year_month
"""

# View name -> SQL text over the star namespace ``{ns}``.
KPI_VIEWS = {
    "v_kpi_supplier_ontime": ON_TIME_VIEW,
    "v_kpi_supplier_fillrate": FILL_RATE_VIEW,
    "v_kpi_contract_utilization": UTILIZATION_VIEW,
    "v_kpi_spend_leakage": LEAKAGE_VIEW,
}


def register_kpi_views(spark: SparkSession, namespace: str) -> list[str]:
    """Store the four KPI views in ``namespace``, beside the star tables they read.

    Other sessions over the same catalog query them by qualified name; this one
    also by their plain names.
    """
    for name, sql in KPI_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS {sql.format(ns=namespace)}")
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM {namespace}.{name}")
    return list(KPI_VIEWS)


def monthly_overview(spark: SparkSession, namespace: str) -> DataFrame:
    """Delivery and spend of every month, from the views stored in ``namespace``."""
    on_time = spark.table(f"{namespace}.v_kpi_supplier_ontime").select("year_month", "on_time_rate")
    fill = spark.table(f"{namespace}.v_kpi_supplier_fillrate").select("year_month", "fill_rate")
    spend = (spark.table(f"{namespace}.v_kpi_spend_leakage")
             .select("year_month", "total_spend", "leakage_rate"))
    return (on_time.unionByName(fill, allowMissingColumns=True)
            .unionByName(spend, allowMissingColumns=True)
            .where("year_month is not null").groupBy("year_month")
            .agg(F.avg("on_time_rate").alias("on_time_rate"), F.avg("fill_rate").alias("fill_rate"),
                 F.max("total_spend").alias("total_spend"),
                 F.max("leakage_rate").alias("leakage_rate")))
