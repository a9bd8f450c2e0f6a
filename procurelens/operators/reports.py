"""Report series behind the KPI dashboard.

Supplier selection or roll-up, monthly trends (clip, then trailing
smoothing over rows), headline cards and the utilization table.  Trend
windows run over KPI tables that hold at most one row per month (per
selected supplier), so their size is set by the calendar, not the facts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.functions import exprs
from procurelens.operators import kpis, star

ALL = "All"
DEFAULT_WINDOW = 3
WINDOW_RANGE = (1, 6)
DEFAULT_TARGET = 0.95
TARGET_RANGE = (0.5, 1.0)
CARDS = ["on_time_latest", "fill_rate_latest", "utilization_mean", "leakage_latest"]


def parse_selection(picked: Iterable[object] | object | None) -> list[int | str] | None:
    """Supplier ids and picker labels of a selection, or None when it means "all suppliers"."""
    if picked is None or isinstance(picked, (str, int)):
        picked = [] if picked is None else [picked]
    texts = {str(entry) for entry in picked}
    if not texts or any(text.strip() == ALL for text in texts):
        return None
    return sorted((int(text) if re.fullmatch(r"\s*-?\d+\s*", text) else text for text in texts), key=str)


def is_picked(chosen: list[int | str]) -> Column:
    """Whether a row's supplier is among the ids or, by id and name, among the labels."""
    return (F.col("supplier_id").isin([c for c in chosen if isinstance(c, int)])
            | exprs.supplier_label("supplier_id", "supplier_name").isin([c for c in chosen if isinstance(c, str)]))


def _check_params(n: int, target: float | None) -> None:
    lo, hi = WINDOW_RANGE
    if not lo <= n <= hi:
        raise ValueError(f"smoothing window must be {lo}..{hi} rows, got {n}")
    if target is not None and not TARGET_RANGE[0] <= target <= TARGET_RANGE[1]:
        raise ValueError(f"target must be within {TARGET_RANGE}, got {target}")


def rollup_suppliers(kpi: DataFrame, rate: str) -> DataFrame:
    """Unweighted mean of the suppliers' monthly rates, one row per month."""
    return (kpi.where(F.col("year_month").isNotNull())
            .groupBy("year_month").agg(F.avg(rate).alias(rate))
            .select(F.lit(ALL).alias("supplier_id"), "year_month", rate))


def resolve_selection(picked, suppliers: DataFrame) -> list[int] | None:
    """Ids of the known suppliers among the picked ids and labels, else None (roll up)."""
    chosen = parse_selection(picked)
    if chosen is None:
        return None
    ids = suppliers.where(is_picked(chosen)).select("supplier_id").distinct().collect()
    return sorted(row["supplier_id"] for row in ids) or None


def select_suppliers(kpi: DataFrame, rate: str, ids, suppliers: DataFrame) -> DataFrame:
    """The chosen suppliers' rows, or the roll-up when the choice selects nobody."""
    chosen = resolve_selection(ids, suppliers)
    if chosen is None:
        return rollup_suppliers(kpi, rate)
    return (kpi.where(F.col("supplier_id").isin(chosen))
            .select(F.col("supplier_id").cast("string").alias("supplier_id"),
                    "year_month", rate))


def _trend(source: DataFrame, rate: str, n: int, clip: bool, order: list) -> DataFrame:
    w = (Window.partitionBy("supplier_id").orderBy(*order).rowsBetween(1 - n, 0))
    series = source.where(F.col("year_month").isNotNull()).withColumns({
        "month_start": exprs.month_start("year_month"),
        "rate": exprs.clip_rate(rate, clip),
    })
    return series.withColumn("smooth", F.avg("rate").over(w))


def rollup_trend(kpi: DataFrame, rate: str, n: int = DEFAULT_WINDOW, clip: bool = True,
                 target: float = DEFAULT_TARGET) -> DataFrame:
    """All-supplier trend: month start, clipped rate, trailing mean and target."""
    _check_params(n, target)
    series = _trend(rollup_suppliers(kpi, rate), rate, n, clip, [F.col("year_month")])
    return series.select("supplier_id", "month_start", "rate", "smooth",
                         F.lit(float(target)).alias("target"))


def supplier_trend(kpi: DataFrame, rate: str, ids, n: int = DEFAULT_WINDOW,
                   clip: bool = True, target: float = DEFAULT_TARGET) -> DataFrame:
    """Per-supplier trend for the chosen ids or labels (month order, then name, NULL last)."""
    _check_params(n, target)
    chosen = parse_selection(ids) or []
    rows = kpi.where(is_picked(chosen)) if chosen else kpi.where(F.lit(False))
    series = _trend(rows, rate, n, clip,
                    [F.col("year_month"), F.col("supplier_name").asc_nulls_last()])
    return series.select(F.col("supplier_id").cast("string").alias("supplier_id"),
                         "month_start", "rate", "smooth",
                         F.lit(float(target)).alias("target"))


def trend_for_selection(kpi: DataFrame, rate: str, ids, suppliers: DataFrame,
                        n: int = DEFAULT_WINDOW, clip: bool = True,
                        target: float = DEFAULT_TARGET) -> DataFrame:
    """The by-supplier trend when ids select suppliers, else the roll-up trend."""
    chosen = resolve_selection(ids, suppliers)
    if chosen is None:
        return rollup_trend(kpi, rate, n, clip, target)
    return supplier_trend(kpi, rate, chosen, n, clip, target)


def leakage_trend(leakage: DataFrame, n: int = DEFAULT_WINDOW, clip: bool = True) -> DataFrame:
    """Monthly leakage: clipped rate and trailing mean; no filter, no target."""
    _check_params(n, None)
    w = Window.orderBy("year_month").rowsBetween(1 - n, 0)
    series = leakage.where(F.col("year_month").isNotNull()).withColumns({
        "month_start": exprs.month_start("year_month"),
        "rate": exprs.clip_rate("leakage_rate", clip),
    })
    return series.select("month_start", "rate", F.avg("rate").over(w).alias("smooth"))


def trend_report(on_time: DataFrame, fill_rate: DataFrame, leakage: DataFrame,
                 suppliers: DataFrame, labels=None, n: int = DEFAULT_WINDOW, clip: bool = True,
                 on_time_target: float = DEFAULT_TARGET,
                 fill_rate_target: float = DEFAULT_TARGET) -> DataFrame:
    """On-time, fill-rate and leakage trends in one table, told apart by ``metric``."""
    ids = resolve_selection(labels, suppliers)
    parts = {
        "on_time": trend_for_selection(on_time, "on_time_rate", ids, suppliers, n, clip,
                                       on_time_target),
        "fill_rate": trend_for_selection(fill_rate, "fill_rate", ids, suppliers, n, clip,
                                         fill_rate_target),
        "leakage": leakage_trend(leakage, n, clip).withColumns({
            "supplier_id": F.lit(ALL), "target": F.lit(None).cast("double")}),
    }
    on_time, fill_rate, leakage = (
        part.select(F.lit(metric).alias("metric"), "supplier_id", "month_start", "rate", "smooth",
                    "target") for metric, part in parts.items())
    return on_time.unionByName(fill_rate).unionByName(leakage)


def _latest(selection: DataFrame, rate: str) -> F.Column:
    """Rate of the latest month's row, ties to the greatest supplier id, NULL kept."""
    sid = F.col("supplier_id")
    sid_order = F.when(sid == ALL, F.lit(None).cast("bigint")).otherwise(sid.cast("bigint"))
    keyed = F.when(F.col("year_month").isNotNull(),
                   F.struct(F.col("year_month"), sid_order, F.col(rate)))
    return F.max_by(F.col(rate), keyed)


def _card(df: DataFrame, name: str, value: F.Column) -> DataFrame:
    return df.agg(value.cast("double").alias("value")).select(
        F.lit(name).alias("card"), "value", exprs.percent_text("value").alias("text"))


def kpi_cards(on_time_selection: DataFrame, fill_rate_selection: DataFrame,
              utilization: DataFrame, leakage: DataFrame) -> DataFrame:
    """Latest on-time and fill rate of the selection, mean utilization, latest leakage."""
    latest_leak = F.max_by(F.col("leakage_rate"),
                           F.when(F.col("year_month").isNotNull(), F.col("year_month")))
    return (_card(on_time_selection, CARDS[0], _latest(on_time_selection, "on_time_rate"))
            .unionByName(_card(fill_rate_selection, CARDS[1],
                               _latest(fill_rate_selection, "fill_rate")))
            .unionByName(_card(utilization, CARDS[2], F.avg("utilization_ratio")))
            .unionByName(_card(leakage, CARDS[3], latest_leak)))


def utilization_table(utilization: DataFrame) -> DataFrame:
    """Every contract with its ratio shown as percentage text."""
    return utilization.select("contract_id", "supplier_id", "supplier_name", "committed_value",
                              "actual_spend",
                              exprs.percent_text("utilization_ratio").alias("utilization_pct"))


def supplier_options(suppliers: DataFrame) -> DataFrame:
    """Picker entries: id, name and ``"<id> — <name>"``, ordered by id."""
    return (star.dim_supplier(suppliers)
            .select("supplier_id", "supplier_name",
                    exprs.supplier_label("supplier_id", "supplier_name").alias("label"))
            .orderBy(F.col("supplier_id").asc_nulls_last(),
                     F.col("supplier_name").asc_nulls_last()))


# Equivalent SQL builders (DuckDB) over a KPI's SQL.
def rollup_sql(kpi_sql: str, rate: str) -> str:
    return f"""
SELECT 'All' AS supplier_id, year_month, avg({rate}) AS {rate}
FROM ({kpi_sql}) WHERE year_month IS NOT NULL GROUP BY year_month
"""


def selection_sql(kpi_sql: str, rate: str, ids: list[int]) -> str:
    id_list = ", ".join(str(int(i)) for i in ids)
    known = f"EXISTS (SELECT 1 FROM suppliers WHERE supplier_id IN ({id_list}))"
    return f"""
SELECT CAST(supplier_id AS VARCHAR) AS supplier_id, year_month, {rate}
FROM ({kpi_sql}) WHERE supplier_id IN ({id_list}) AND {known}
UNION ALL
SELECT * FROM ({rollup_sql(kpi_sql, rate)}) WHERE NOT {known}
"""


def rollup_trend_sql(kpi_sql: str, rate: str, n: int = DEFAULT_WINDOW,
                     target: float = DEFAULT_TARGET) -> str:
    return f"""
WITH s AS ({rollup_sql(kpi_sql, rate)}),
c AS (SELECT supplier_id, year_month,
             CASE WHEN {rate} < 0 THEN 0.0 WHEN {rate} > 1 THEN 1.0 ELSE {rate} END AS rate
      FROM s)
SELECT supplier_id, CAST(strptime(year_month || '-01', '%Y-%m-%d') AS DATE) AS month_start,
       rate,
       avg(rate) OVER (ORDER BY year_month ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)
         AS smooth,
       CAST({target} AS DOUBLE) AS target
FROM c
"""


def supplier_trend_sql(kpi_sql: str, rate: str, ids: list[int], n: int = DEFAULT_WINDOW,
                       target: float = DEFAULT_TARGET) -> str:
    id_list = ", ".join(str(int(i)) for i in ids)
    return f"""
WITH c AS (SELECT supplier_id, supplier_name, year_month,
                  CASE WHEN {rate} < 0 THEN 0.0 WHEN {rate} > 1 THEN 1.0 ELSE {rate} END AS rate
           FROM ({kpi_sql}) WHERE supplier_id IN ({id_list}) AND year_month IS NOT NULL)
SELECT CAST(supplier_id AS VARCHAR) AS supplier_id,
       CAST(strptime(year_month || '-01', '%Y-%m-%d') AS DATE) AS month_start, rate,
       avg(rate) OVER (PARTITION BY supplier_id ORDER BY year_month, supplier_name NULLS LAST
                       ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS smooth,
       CAST({target} AS DOUBLE) AS target
FROM c
"""


def leakage_trend_sql(leakage_sql: str, n: int = DEFAULT_WINDOW) -> str:
    return f"""
WITH c AS (SELECT year_month,
                  CASE WHEN leakage_rate < 0 THEN 0.0 WHEN leakage_rate > 1 THEN 1.0
                       ELSE leakage_rate END AS rate
           FROM ({leakage_sql}) WHERE year_month IS NOT NULL)
SELECT CAST(strptime(year_month || '-01', '%Y-%m-%d') AS DATE) AS month_start, rate,
       avg(rate) OVER (ORDER BY year_month ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)
         AS smooth
FROM c
"""


def percent_text_sql(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN '—' ELSE "
            f"CAST(CAST(round_even({x} * 100.0 * 10.0, 0) / 10.0 AS DECIMAL(38,1)) AS VARCHAR)"
            f" || '%' END")


def kpi_cards_sql(on_time_sel_sql: str, fill_sel_sql: str, utilization_sql: str,
                  leakage_sql: str) -> str:
    def latest(sql, rate):
        return f"""(SELECT {rate} FROM ({sql}) WHERE year_month IS NOT NULL
            ORDER BY year_month DESC,
                     CASE WHEN supplier_id = 'All' THEN NULL
                          ELSE CAST(supplier_id AS BIGINT) END DESC NULLS LAST,
                     {rate} DESC NULLS LAST LIMIT 1)"""
    return f"""
WITH v AS (
  SELECT 'on_time_latest' AS card, CAST({latest(on_time_sel_sql, 'on_time_rate')} AS DOUBLE)
         AS value
  UNION ALL SELECT 'fill_rate_latest', CAST({latest(fill_sel_sql, 'fill_rate')} AS DOUBLE)
  UNION ALL SELECT 'utilization_mean',
         (SELECT avg(utilization_ratio) FROM ({utilization_sql}))
  UNION ALL SELECT 'leakage_latest',
         (SELECT leakage_rate FROM ({leakage_sql}) WHERE year_month IS NOT NULL
          ORDER BY year_month DESC LIMIT 1))
SELECT card, value, {percent_text_sql('value')} AS text FROM v
"""


def utilization_table_sql(utilization_sql: str) -> str:
    return f"""
SELECT contract_id, supplier_id, supplier_name, committed_value, actual_spend,
       {percent_text_sql('utilization_ratio')} AS utilization_pct
FROM ({utilization_sql})
"""


SUPPLIER_OPTIONS_SQL = """
SELECT supplier_id, supplier_name,
       CAST(supplier_id AS VARCHAR) || ' — ' || supplier_name AS label
FROM (SELECT DISTINCT * FROM suppliers)
"""


ON_TIME_ROLLUP_SQL = rollup_sql(kpis.MONTHLY_ON_TIME_RATE_SQL, "on_time_rate")
FILL_RATE_ROLLUP_SQL = rollup_sql(kpis.MONTHLY_FILL_RATE_SQL, "fill_rate")
ON_TIME_TREND_SQL = rollup_trend_sql(kpis.MONTHLY_ON_TIME_RATE_SQL, "on_time_rate")
FILL_RATE_TREND_SQL = rollup_trend_sql(kpis.MONTHLY_FILL_RATE_SQL, "fill_rate")
LEAKAGE_TREND_SQL = leakage_trend_sql(kpis.MONTHLY_SPEND_LEAKAGE_SQL)
KPI_CARDS_SQL = kpi_cards_sql(ON_TIME_ROLLUP_SQL, FILL_RATE_ROLLUP_SQL,
                              kpis.CONTRACT_UTILIZATION_SQL, kpis.MONTHLY_SPEND_LEAKAGE_SQL)
UTILIZATION_TABLE_SQL = utilization_table_sql(kpis.CONTRACT_UTILIZATION_SQL)
