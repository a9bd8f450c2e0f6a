"""Months in which a supplier's on-time rate moved to a new level."""

from __future__ import annotations

from math import log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.functions import exprs
from procurelens.operators import kpis, star

TIE = 1e-9
_RUNS = ("supplier_id long, supplier_name string, from_month string, to_month string, lots long, "
         "on_time_rate double, change double")


def split_levels(lots: list[int], on_time: list[int]) -> list[int]:
    """Where runs of one level begin, so that their total cost is least.

    A run costs how badly one rate explains its months, plus a fixed price, the
    logarithm of all lots.  Of splits that cost the same, fewer runs win, then the
    earlier first differing cut.  Works from the last month back, over all first
    runs of every rest of the series.
    """
    def misfit(part: int, whole: int) -> float:
        return -part * log(part / whole) if part else 0.0

    price, months = log(sum(lots)), len(lots)
    best: list[tuple[float, int, int]] = [(0.0, 0, 0)] * (months + 1)  # cost, runs, end of the first run
    for start in range(months - 1, -1, -1):
        n = k = 0
        chosen = None
        for end in range(start + 1, months + 1):
            n, k = n + lots[end - 1], k + on_time[end - 1]
            cost = price + misfit(k, n) + misfit(n - k, n) + best[end][0]
            runs = 1 + best[end][1]
            if chosen is None or cost < chosen[0] - TIE or (cost <= chosen[0] + TIE and runs < chosen[1]):
                chosen = (cost, runs, end)
        best[start] = chosen
    starts, at = [], 0
    while at < months:
        starts.append(at)
        at = best[at][2]
    return starts


def _runs(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("year_month")
    starts = split_levels(series["lots"].tolist(), series["on_time"].tolist())
    rows, previous = [], None
    for start, end in zip(starts, [*starts[1:], len(series)]):
        run = series.iloc[start:end]
        lots = int(run["lots"].sum())
        rate = int(run["on_time"].sum()) / lots
        rows.append((run["supplier_id"].iloc[0], run["supplier_name"].iloc[0], run["year_month"].iloc[0],
                     run["year_month"].iloc[-1], lots, rate, None if previous is None else rate - previous))
        previous = rate
    return pd.DataFrame(rows, columns=[column.split()[0] for column in _RUNS.split(", ")])


def on_time_shifts(shipments: DataFrame, orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Runs of months with one level of on-time rate, per supplier row.

    A steady supplier has one run.  ``change`` is the step from the run before.  The
    search gets one row per supplier and month, never shipments.
    """
    dim = star.dim_supplier(suppliers).select("supplier_id", "supplier_name", "lead_time_days")
    on_time = exprs.on_time_from_transit("transit_days", "lead_time_days").cast("long")
    months = (kpis.on_time_counts(shipments, orders).where("year_month is not null").join(dim, "supplier_id")
              .groupBy("supplier_id", "supplier_name", "year_month")
              .agg(F.sum("shipments").alias("lots"), F.sum(F.col("shipments") * on_time).alias("on_time")))
    return months.groupBy("supplier_id", "supplier_name").applyInPandas(_runs, _RUNS)
