"""Fulfilment, restated months and avoidable leakage against plain SQL."""

import duckdb
import pytest

from procurelens.plans import jobs, stages
from procurelens.sources.raw import load_raw
from tests.oracle import assert_same_rows

# Lots as stored by their last arrival, joined to orders likewise.
FULFILMENT_SQL = """
WITH lot AS (SELECT * FROM shipments QUALIFY row_number() OVER (
               PARTITION BY shipment_id ORDER BY loaded_at DESC) = 1),
ord AS (SELECT * FROM purchase_orders QUALIFY row_number() OVER (
          PARTITION BY order_id ORDER BY loaded_at DESC) = 1)
SELECT o.order_id, o.supplier_id, o.order_date, o.qty_ordered, count(l.shipment_id) AS lots,
       coalesce(sum(l.qty_delivered) FILTER (l.delivered_date IS NOT NULL), 0)::BIGINT AS qty_delivered,
       coalesce(sum(l.qty_delivered) FILTER (l.delivered_date IS NULL), 0)::BIGINT AS qty_in_transit,
       o.qty_ordered - coalesce(sum(l.qty_delivered), 0)::BIGINT AS qty_open,
       max(l.delivered_date) AS last_delivered
FROM ord o LEFT JOIN lot l USING (order_id) GROUP BY 1, 2, 3, 4
"""

# The versions known at each month's closing are looked up month by month.
RESTATEMENT_SQL = """
WITH v AS (SELECT DISTINCT 'o' AS side, order_id::VARCHAR AS id, supplier_id, order_date AS d,
                  qty_ordered AS q, loaded_at FROM purchase_orders
           UNION ALL SELECT DISTINCT 'd', shipment_id, supplier_id, delivered_date, qty_delivered,
                  loaded_at FROM shipments),
closing AS (SELECT DISTINCT date_trunc('month', d)::DATE AS m,
                   date_trunc('month', d) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS closes
            FROM v WHERE d IS NOT NULL),
picked AS (
  SELECT m, 'close' AS moment, side, id, arg_max({'s': supplier_id, 'd': d, 'q': q}, loaded_at) AS r
  FROM v JOIN closing ON loaded_at < closes GROUP BY ALL
  UNION ALL
  SELECT m, 'now', side, id, arg_max({'s': supplier_id, 'd': d, 'q': q}, loaded_at)
  FROM v, closing GROUP BY ALL),
s AS (
  SELECT r.s AS supplier_id, strftime(m, '%Y-%m') AS year_month,
         coalesce(sum(r.q) FILTER (side = 'o' AND moment = 'close'), 0)::BIGINT AS oc,
         coalesce(sum(r.q) FILTER (side = 'o' AND moment = 'now'), 0)::BIGINT AS onow,
         coalesce(sum(r.q) FILTER (side = 'd' AND moment = 'close'), 0)::BIGINT AS dc,
         coalesce(sum(r.q) FILTER (side = 'd' AND moment = 'now'), 0)::BIGINT AS dnow
  FROM picked WHERE date_trunc('month', r.d) = m GROUP BY ALL)
SELECT supplier_id, year_month, oc AS ordered_at_close, onow AS ordered_now,
       dc AS delivered_at_close, dnow AS delivered_now, dc / nullif(oc, 0) AS fill_rate_at_close,
       dnow / nullif(onow, 0) AS fill_rate_now
FROM s WHERE oc <> onow OR dc <> dnow
"""

AVOIDABLE_SQL = """
WITH o AS (
  SELECT supplier_id, strftime(order_date, '%Y-%m') AS year_month,
         qty_ordered * unit_price::DECIMAL(18,2) AS value,
         EXISTS (FROM contracts c WHERE c.supplier_id = p.supplier_id
                 AND p.order_date BETWEEN c.start_date AND c.end_date) AS avoidable
  FROM purchase_orders p
  WHERE NOT EXISTS (FROM contracts c WHERE c.contract_id = p.contract_id
                    AND p.order_date BETWEEN c.start_date AND c.end_date))
SELECT supplier_id, year_month, count(*) AS outside_orders,
       count(*) FILTER (avoidable) AS avoidable_orders,
       coalesce(sum(value), 0)::DOUBLE AS spend_outside,
       coalesce(sum(value) FILTER (avoidable), 0)::DOUBLE AS spend_avoidable,
       spend_avoidable / nullif(spend_outside, 0) AS avoidable_share
FROM o GROUP BY ALL
"""


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (jobs.order_fulfilment, FULFILMENT_SQL), (jobs.fill_rate_restatement, RESTATEMENT_SQL),
    (jobs.avoidable_leakage, AVOIDABLE_SQL)], ids=["fulfilment", "restatement", "avoidable"])
def test_matches_plain_sql(spark, data_root, scale, job, sql):
    data_dir = f"{data_root}/{scale}"
    rows = job(spark, data_dir).collect()
    assert rows
    assert_same_rows(rows, sql, data_dir)


def test_a_refused_delivery_leaves_the_curated_tables(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/sf0.001"
    report = {r.table_name: r for r in stages.curate_raw_tables(
        spark, data_dir, scratch_dir, deliveries=("clean_", "")).collect()}
    assert len(report) == 10 and report["clean_suppliers"].gate_passed
    assert not report["suppliers"].gate_passed and report["suppliers"].rows_written == 0
    clean = duckdb.sql(f"SELECT count(*) FROM '{data_dir}/clean_purchase_orders.parquet'").fetchall()[0][0]
    assert load_raw(spark, f"{scratch_dir}/curated").orders.count() == clean


def test_whole_run_on_a_clean_delivery(spark, data_root, scratch_dir):
    rows = stages.end_to_end_run(spark, f"{data_root}/sf0.001", scratch_dir, "whole_run", "clean_").collect()
    assert [r.status for r in rows] == ["ok"] * 6
