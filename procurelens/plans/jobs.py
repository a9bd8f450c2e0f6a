"""Ready-to-run queries: each takes a session and the folder of raw tables.

These are the entry points a scheduler or notebook calls.  Each reads the
raw tables it needs with their declared schemas.  KPI, feature, quality and
report jobs return a lazy DataFrame; model jobs checkpoint the features and
fit eagerly, and current-state jobs run their merges before returning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.operators import (allocation, analytics, calibration, changes, cover, cube, dependencies,
                                  duplicates, features, fulfilment, inventory, kpis, model, outlook, prices,
                                  quality, reports, shifts, star, transit, upsert)
from procurelens.session import fresh_work_path, materialize, work_path
from procurelens.sources.raw import load_raw


# -- star schema --------------------------------------------------------------

def supplier_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_supplier(load_raw(spark, data_dir).suppliers)


def contract_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_contract(load_raw(spark, data_dir).contracts)


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_date(load_raw(spark, data_dir).orders)


def order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.fact_order(load_raw(spark, data_dir).orders)


def shipment_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.fact_shipment(load_raw(spark, data_dir).shipments)


def inventory_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.fact_inventory(load_raw(spark, data_dir).inventory)


# -- KPIs ---------------------------------------------------------------------

def shipment_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_raw(spark, data_dir)
    return kpis.shipment_on_time(t.shipments, t.suppliers)


def order_contract_status(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_raw(spark, data_dir)
    return kpis.order_contract_status(t.orders, t.contracts)


def monthly_on_time_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_raw(spark, data_dir)
    return kpis.on_time_rate(t.shipments, t.orders, t.suppliers)


def monthly_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_raw(spark, data_dir)
    return kpis.fill_rate(t.orders, t.shipments, t.suppliers)


def contract_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_raw(spark, data_dir)
    return kpis.contract_utilization(t.contracts, t.orders, t.suppliers)


def monthly_spend_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_raw(spark, data_dir)
    return kpis.spend_leakage(t.orders, t.contracts)


# -- supplier-day features ----------------------------------------------------

def daily_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_raw(spark, data_dir)
    return features.daily_deliveries(t.shipments, t.suppliers)


def daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.daily_orders(load_raw(spark, data_dir).orders)


def supplier_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_raw(spark, data_dir)
    return features.supplier_daily_activity(t.orders, t.shipments, t.suppliers)


def late_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.late_label(supplier_daily_activity(spark, data_dir))


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.rolling_features(supplier_daily_activity(spark, data_dir))


def supplier_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_raw(spark, data_dir)
    return features.supplier_features(t.orders, t.shipments, t.suppliers)


# -- late-shipment model ------------------------------------------------------

def stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier features, checkpointed because every model step re-reads them."""
    return materialize(supplier_features(spark, data_dir))


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.temporal_split(stored_features(spark, data_dir))


def _labelled(spark: SparkSession, data_dir: str, feats: DataFrame | None = None) -> DataFrame:
    feats = stored_features(spark, data_dir) if feats is None else feats
    return model.label_fallback(model.temporal_split(feats))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(spark, data_dir).select("supplier_id", "date", "split", "cut_date")


def approx_temporal_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.approx_temporal_cut(stored_features(spark, data_dir))


def label_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labelled(spark, data_dir).select("supplier_id", "date", "split", "label",
                                             "fallback")


def approx_fallback_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.approx_split_medians(_split(spark, data_dir))


def _fitted(spark: SparkSession, data_dir: str, feats: DataFrame | None = None):
    labelled = _labelled(spark, data_dir, feats)
    fitted = model.fit_late_model(labelled.where(F.col("split") == "train"))
    return labelled, fitted


def late_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fitted = _fitted(spark, data_dir)
    return model.coefficients(spark, fitted)


def _test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled, fitted = _fitted(spark, data_dir)
    return model.score(fitted, labelled.where(F.col("split") == "test"))


def late_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _test_scores(spark, data_dir).select("supplier_id", "date", "label", "probability",
                                                "prediction")


def model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.roc_auc(_test_scores(spark, data_dir))


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.classification_report(_test_scores(spark, data_dir))


def _fixed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    test = _labelled(spark, data_dir).where(F.col("split") == "test")
    risk = model.fixed_risk_score()
    return test.withColumns({
        "probability": risk,
        "prediction": F.when(risk >= model.DECISION_THRESHOLD, F.lit(1)).otherwise(F.lit(0)),
    })


def fixed_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.roc_auc(_fixed_scores(spark, data_dir), require_two_classes=False)


def fixed_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.classification_report(_fixed_scores(spark, data_dir))


def model_save_reload(spark: SparkSession, data_dir: str,
                      model_path: str | None = None) -> DataFrame:
    labelled, fitted = _fitted(spark, data_dir)
    path = model_path or work_path(spark, "models", "late_shipment")
    model.save_model(fitted, path)
    reloaded = model.load_model(path)
    return (model.score(reloaded, labelled.where(F.col("split") == "test"))
            .select("supplier_id", "date", "probability"))


def latest_supplier_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = stored_features(spark, data_dir)
    _, fitted = _fitted(spark, data_dir, feats)
    return (model.score(fitted, model.latest_supplier_rows(feats))
            .select("supplier_id", "date", "probability", "prediction"))


def late_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the model, refitted every month, ranks the month that follows."""
    path = fresh_work_path(spark, "backtest")
    model.with_label_date(supplier_features(spark, data_dir)).write.parquet(path)
    return model.monthly_backtest(spark.read.parquet(path))


def calibrated_late_risk(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Calibrate the model on later months, store it with every test row's scores, and judge both."""
    path = out_dir or fresh_work_path(spark, "calibrated-risk")
    train, later, test = calibration.split_three_ways(stored_features(spark, data_dir))
    fitted = calibration.fit_calibrated(train, later)
    model.save_model(fitted, f"{path}/model")
    calibration.score_calibrated(fitted, test).write.mode("overwrite").parquet(f"{path}/scores")
    return calibration.compare_stages(spark.read.parquet(f"{path}/scores"))


# -- data quality -------------------------------------------------------------

def table_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns identify a row and which ones fix others, in every raw table."""
    return dependencies.table_dependencies(load_raw(spark, data_dir).as_dict())


def delivery_diff(spark: SparkSession, data_dir: str, changes_dir: str | None = None,
                  prefix: str = "clean_") -> DataFrame:
    """What the delivery whose files start with ``prefix`` would change in the published tables."""
    return changes.store_changes(load_raw(spark, data_dir).as_dict(),
                                 load_raw(spark, data_dir, prefix=prefix).as_dict(),
                                 changes_dir or fresh_work_path(spark, "delivery-diff"))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_counts(load_raw(spark, data_dir).suppliers)


def negative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.negative_counts(load_raw(spark, data_dir).as_dict())


def orphan_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_raw(spark, data_dir)
    return quality.orphan_suppliers(t.orders, t.suppliers)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_report(load_raw(spark, data_dir).as_dict())


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gate's decision row; :func:`quality.enforce_quality_gate` raises instead."""
    return quality.quality_gate(load_raw(spark, data_dir).as_dict())


def violation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.violation_sample(load_raw(spark, data_dir).as_dict())


def typed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_raw(spark, data_dir).orders


# -- reports ------------------------------------------------------------------

def on_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rollup_suppliers(monthly_on_time_rate(spark, data_dir), "on_time_rate")


def fill_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rollup_suppliers(monthly_fill_rate(spark, data_dir), "fill_rate")


def on_time_selection(spark: SparkSession, data_dir: str, ids=None) -> DataFrame:
    """On-time KPI of the chosen supplier ids, or the roll-up when none is chosen."""
    t = load_raw(spark, data_dir)
    return reports.select_suppliers(kpis.on_time_rate(t.shipments, t.orders, t.suppliers),
                                    "on_time_rate", ids, t.suppliers)


def fill_rate_selection(spark: SparkSession, data_dir: str, ids=None) -> DataFrame:
    """Fill-rate KPI of the chosen supplier ids, or the roll-up when none is chosen."""
    t = load_raw(spark, data_dir)
    return reports.select_suppliers(kpis.fill_rate(t.orders, t.shipments, t.suppliers),
                                    "fill_rate", ids, t.suppliers)


def on_time_trend(spark: SparkSession, data_dir: str, n: int = reports.DEFAULT_WINDOW,
                  clip: bool = True, target: float = reports.DEFAULT_TARGET) -> DataFrame:
    return reports.rollup_trend(monthly_on_time_rate(spark, data_dir), "on_time_rate", n,
                                clip, target)


def on_time_trend_by_supplier(spark: SparkSession, data_dir: str, ids=(),
                              n: int = reports.DEFAULT_WINDOW, clip: bool = True,
                              target: float = reports.DEFAULT_TARGET) -> DataFrame:
    return reports.supplier_trend(monthly_on_time_rate(spark, data_dir), "on_time_rate", ids,
                                  n, clip, target)


def fill_rate_trend(spark: SparkSession, data_dir: str, n: int = reports.DEFAULT_WINDOW,
                    clip: bool = True, target: float = reports.DEFAULT_TARGET) -> DataFrame:
    return reports.rollup_trend(monthly_fill_rate(spark, data_dir), "fill_rate", n, clip,
                                target)


def fill_rate_trend_by_supplier(spark: SparkSession, data_dir: str, ids=(),
                                n: int = reports.DEFAULT_WINDOW, clip: bool = True,
                                target: float = reports.DEFAULT_TARGET) -> DataFrame:
    return reports.supplier_trend(monthly_fill_rate(spark, data_dir), "fill_rate", ids, n,
                                  clip, target)


def leakage_trend(spark: SparkSession, data_dir: str, n: int = reports.DEFAULT_WINDOW,
                  clip: bool = True) -> DataFrame:
    return reports.leakage_trend(monthly_spend_leakage(spark, data_dir), n, clip)


def kpi_cards(spark: SparkSession, data_dir: str, ids=None) -> DataFrame:
    return reports.kpi_cards(on_time_selection(spark, data_dir, ids),
                             fill_rate_selection(spark, data_dir, ids),
                             contract_utilization(spark, data_dir),
                             monthly_spend_leakage(spark, data_dir))


def utilization_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.utilization_table(contract_utilization(spark, data_dir))


def supplier_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.supplier_options(load_raw(spark, data_dir).suppliers)


# -- further analytics ----------------------------------------------------------

def supplier_month_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.supplier_month_scorecard(monthly_on_time_rate(spark, data_dir),
                                              monthly_fill_rate(spark, data_dir))


def leakage_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_raw(spark, data_dir)
    return analytics.leakage_by_supplier(t.orders, t.contracts)


def contract_term_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_raw(spark, data_dir)
    return analytics.contract_term_breaches(t.contracts, t.orders)


def contract_monthly_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_raw(spark, data_dir)
    return analytics.contract_monthly_burn(t.contracts, t.orders)


def supplier_monthly_defect_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.supplier_monthly_defect_rate(load_raw(spark, data_dir).shipments)


def inventory_daily_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.inventory_daily_grid(load_raw(spark, data_dir).inventory)


def inventory_stockout_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.inventory_stockout_days(load_raw(spark, data_dir).inventory)


def contract_expiry_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_raw(spark, data_dir)
    return analytics.contract_expiry_watch(t.contracts, t.orders)


def supplier_lead_time_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_raw(spark, data_dir)
    return analytics.supplier_lead_time_drift(t.shipments, t.suppliers)


# -- incremental current-state tables -------------------------------------------

def current_orders(spark: SparkSession, data_dir: str, target_path: str | None = None,
                   batches: int = 4) -> DataFrame:
    """Replay purchase orders in arrival windows into a latest-version-per-order table."""
    path = target_path or fresh_work_path(spark, "current_orders")
    return upsert.upsert_by_arrival(spark, load_raw(spark, data_dir).orders, path, "order_id",
                                    "loaded_at", batches)


def current_shipments(spark: SparkSession, data_dir: str, target_path: str | None = None,
                      batches: int = 4) -> DataFrame:
    """Replay shipments in arrival windows into a latest-version-per-shipment table."""
    path = target_path or fresh_work_path(spark, "current_shipments")
    return upsert.upsert_by_arrival(spark, load_raw(spark, data_dir).shipments, path,
                                    "shipment_id", "loaded_at", batches)


def order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was delivered, is on its way and is still open, per current order."""
    t = load_raw(spark, data_dir)
    return fulfilment.order_fulfilment(t.orders, t.shipments)


def fill_rate_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier months that changed after closing, with the fill rate before and after."""
    t = load_raw(spark, data_dir)
    return fulfilment.fill_rate_restatement(t.orders, t.shipments)


def avoidable_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend outside contracts that a contract could have covered, per supplier."""
    t = load_raw(spark, data_dir)
    return analytics.avoidable_leakage(t.orders, t.contracts)


# -- deliveries, contracts and prices over time -----------------------------------

def order_delivery_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which delivered units filled which order, first in, first out."""
    t = load_raw(spark, data_dir)
    return allocation.allocate_deliveries(t.orders, t.shipments)


def contract_cover_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each supplier was and was not under contract, and what was spent then."""
    t = load_raw(spark, data_dir)
    return cover.contract_cover(t.suppliers, t.contracts, t.orders)


def price_change_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order's price against the last one the supplier charged before."""
    return prices.price_changes(load_raw(spark, data_dir).orders)


def delivery_time_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each supplier's lots still on their way after so many days."""
    return transit.delivery_time_survival(load_raw(spark, data_dir).shipments)


def transit_quantiles(spark: SparkSession, data_dir: str, summary_path: str | None = None) -> DataFrame:
    """Store monthly transit summaries, then answer every calendar quarter from them."""
    path = summary_path or fresh_work_path(spark, "transit-summaries")
    transit.write_transit_summaries(load_raw(spark, data_dir).shipments, path)
    return transit.quarterly_transit(spark, path)


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """All KPIs with all subtotals by country, supplier and month."""
    t = load_raw(spark, data_dir)
    return cube.kpi_cube(t.suppliers, t.contracts, t.orders, t.shipments)


def on_time_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of months in which a supplier's on-time rate kept one level."""
    t = load_raw(spark, data_dir)
    return shifts.on_time_shifts(t.shipments, t.orders, t.suppliers)


def supplier_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of suppliers whose names are at most two edits apart."""
    return duplicates.supplier_duplicates(load_raw(spark, data_dir).suppliers)


# -- looking ahead ----------------------------------------------------------------

def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units each supplier will be asked for in the running month."""
    return outlook.demand_forecast(load_raw(spark, data_dir).orders)


def supply_risk_alerts(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Log each fall of a supplier's on-time or fill rate once, and return the log."""
    alerts = outlook.service_alerts(monthly_on_time_rate(spark, data_dir), monthly_fill_rate(spark, data_dir))
    return outlook.log_alerts(spark, alerts, log_path or fresh_work_path(spark, "alerts"))
