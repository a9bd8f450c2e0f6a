"""Multi-stage jobs: curation, star build, KPI views, feature store, model, exports.

Every stage replaces its own outputs, so a run stopped anywhere and started
again ends with the same outputs as an uninterrupted run.  Output folders
default to locations below the shared checkpoint folder of the session
(see :mod:`procurelens.session`); callers can pass their own.
"""

from __future__ import annotations

import logging
from functools import reduce
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, LongType, StringType,
                               StructField, StructType)

from procurelens.operators import features, kpis, model, quality, reports, star
from procurelens.plans import views
from procurelens.session import work_path
from procurelens.sources import curated
from procurelens.sources.raw import RawTables, load_raw, table_path

LOG = logging.getLogger(__name__)
DEFAULT_NAMESPACE = "analytics"
# Facts are bucketed by order id: the KPI views join shipments to orders on it
# every time they are read.  A bucket holds about this much of the larger fact.
BUCKET_BYTES = 128 << 20
STAGES = ["validate", "curate", "star", "kpis", "features", "model"]


def _paths(spark: SparkSession, out_dir: str | None) -> dict[str, str]:
    root = (out_dir or work_path(spark, "outputs")).rstrip("/")
    return {"root": root, "curated": f"{root}/curated", "warehouse": f"{root}/warehouse",
            "features": f"{root}/feature_store/supplier_daily_features",
            "model": f"{root}/models/late_shipment", "exports": f"{root}/exports",
            "dashboard": f"{root}/dashboard"}


def _frame(spark: SparkSession, rows: list[tuple], fields: list[tuple[str, object]]) -> DataFrame:
    return spark.createDataFrame(rows, StructType([StructField(n, t) for n, t in fields]))


# -- validate and curate --------------------------------------------------------

def gate_decision(tables: RawTables) -> tuple[bool, str | None]:
    """Whether every rule passes, else the first failing rule's name."""
    row = quality.quality_gate(tables.as_dict()).first()
    return bool(row["passed"]), row["failed_rule"]


def curate(spark: SparkSession, tables: RawTables, curated_dir: str,
           gate: tuple[bool, str | None] | None = None) -> DataFrame:
    """Gate the raw tables, then write curated copies only if every rule passes."""
    passed, failed_rule = gate or gate_decision(tables)
    frames = tables.as_dict()
    read = {name: df.count() for name, df in frames.items()}
    written = {name: 0 for name in frames}
    if passed:
        # A contract id that is no whole number fails here, before anything is replaced.
        tables.orders.agg(F.max("contract_id")).first()
        curated.write_curated(frames, curated_dir)
        back = curated.read_curated(spark, curated_dir, register_views=False).as_dict()
        written = {name: df.count() for name, df in back.items()}
    rows = [(name, read[name], written[name], passed, failed_rule) for name in frames]
    return _frame(spark, rows, [("table_name", StringType()), ("rows_read", LongType()),
                                ("rows_written", LongType()), ("gate_passed", BooleanType()),
                                ("failed_rule", StringType())])


def curate_raw_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      deliveries: tuple[str, ...] = ("",)) -> DataFrame:
    """Declared-schema read, quality gate, and curated copies when the gate passes.

    ``deliveries`` are the file name prefixes of the deliveries in ``data_dir``;
    they are curated in turn into the same place.  A refused one changes nothing.
    """
    curated_dir = _paths(spark, out_dir)["curated"]
    reports = [curate(spark, load_raw(spark, data_dir, prefix=prefix), curated_dir)
               .withColumn("table_name", F.concat(F.lit(prefix), "table_name"))
               for prefix in deliveries]
    return reduce(DataFrame.unionByName, reports)


def quarantine_raw_tables(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Curate the rows that break no rule; store the others whole, with their faults.

    Returns one row per quarantined row and column at fault.
    """
    paths = _paths(spark, out_dir)
    tables = load_raw(spark, data_dir).as_dict()
    marked = quality.mark_faults(tables)
    sound = tables | {name: df.where(F.size("faults") == 0).drop("faults")
                      for name, df in marked.items()}
    quality.enforce_quality_gate(sound)
    curate(spark, RawTables(*sound.values()), paths["curated"], gate=(True, None))
    found = []
    for name, df in marked.items():
        path = table_path(f"{paths['root']}/quarantine", name)
        df.where(F.size("faults") > 0).write.mode("overwrite").parquet(path)
        found.append(spark.read.schema(df.schema).parquet(path).select(
            F.lit(name).alias("table_name"),
            F.col(quality.SAMPLE_KEYS[name][0]).cast("string").alias("record_id"),
            F.inline("faults")))
    return reduce(DataFrame.unionByName, found)


def import_csv_delivery(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Store a delivery of CSV files as typed tables and profile every column.

    Every value is read once before anything is written, so a malformed one fails the
    import without leaving any files.
    """
    folder = f"{_paths(spark, out_dir)['root']}/imported"
    delivered = load_raw(spark, data_dir, fmt="csv").as_dict()
    for table in delivered.values():
        table.write.format("noop").mode("overwrite").save()
    curated.write_curated(delivered, folder)
    tables = curated.read_curated(spark, folder, register_views=False).as_dict()
    return reduce(DataFrame.unionByName,
                  [quality.column_profile(table, name) for name, table in tables.items()])


def _fingerprint(df: DataFrame) -> tuple:
    """Number of rows and sum of their hashes, whatever their order."""
    return tuple(df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first())


def curated_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the raw tables to curated storage, read them back as ``stg_*`` views.

    ``same_rows`` compares the read-back rows with the input as multisets, by
    their number and the sum of their hashes.
    """
    tables = load_raw(spark, data_dir)
    curated_dir = f"{_paths(spark, out_dir)['root']}/roundtrip"
    curated.write_curated(tables.as_dict(), curated_dir)
    curated.read_curated(spark, curated_dir, register_views=True)
    rows = []
    for name, df in tables.as_dict().items():
        view = curated.STAGING_VIEWS[name]
        back = spark.table(view)
        (n_in, sum_in), (n_back, sum_back) = _fingerprint(df), _fingerprint(back)
        same = (n_in, sum_in, df.dtypes) == (n_back, sum_back, back.dtypes)
        rows.append((view, n_back, same))
    return _frame(spark, rows, [("view_name", StringType()), ("row_count", LongType()),
                                ("same_rows", BooleanType())])


# -- star schema and KPI views ----------------------------------------------------

def publish_star(spark: SparkSession, tables: RawTables, warehouse: str,
                 namespace: str = DEFAULT_NAMESPACE, fact_buckets: int | None = None
                 ) -> DataFrame:
    """Build the six star tables and replace them in ``namespace``.

    ``fact_order`` and ``fact_shipment`` are bucketed alike by ``order_id``, by
    default into as many buckets as their input size calls for.
    """
    if fact_buckets is None:
        size = max(int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
                   for df in (tables.orders, tables.shipments))
        fact_buckets = 1 + size // BUCKET_BYTES
    built = star.build_star(tables.suppliers, tables.contracts, tables.orders,
                            tables.shipments, tables.inventory)
    buckets = {"fact_order": ("order_id", fact_buckets),
               "fact_shipment": ("order_id", fact_buckets)}
    curated.publish_tables(spark, built, namespace, f"{warehouse}/{namespace}.db", buckets)
    rows = [(name, spark.table(f"{namespace}.{name}").count()) for name in star.STAR_TABLES]
    return _frame(spark, rows, [("table_name", StringType()), ("row_count", LongType())])


def build_star_schema(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Star tables from the tables in ``data_dir`` (raw or curated), published."""
    return publish_star(spark, load_raw(spark, data_dir), _paths(spark, out_dir)["warehouse"],
                        namespace)


def kpi_view_counts(spark: SparkSession, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Register the KPI views and count the rows a full read of each returns."""
    names = views.register_kpi_views(spark, namespace)
    rows = [(name, spark.table(name).count()) for name in names]
    return _frame(spark, rows, [("view_name", StringType()), ("row_count", LongType())])


def register_kpi_views(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Publish the star from ``data_dir`` and register the four KPI views over it."""
    build_star_schema(spark, data_dir, out_dir, namespace)
    return kpi_view_counts(spark, namespace)


def monthly_kpi_overview(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Store the star and its KPI views, then answer the overview from a new session."""
    build_star_schema(spark, data_dir, out_dir, namespace)
    views.register_kpi_views(spark, namespace)
    return views.monthly_overview(spark.newSession(), namespace)


# -- features and model -------------------------------------------------------------

def refresh_features(spark: SparkSession, tables: RawTables, path: str) -> DataFrame:
    """Compute the feature table, replace the stored copy, return it as read back."""
    feats = features.supplier_features(tables.orders, tables.shipments, tables.suppliers)
    feats.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def refresh_feature_store(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    return refresh_features(spark, load_raw(spark, data_dir), _paths(spark, out_dir)["features"])


METRIC_ORDER = ["auc", "accuracy", "precision_0", "recall_0", "f1_0", "support_0",
                "precision_1", "recall_1", "f1_1", "support_1", "macro_f1", "weighted_f1"]


def train_from_features(spark: SparkSession, feats: DataFrame, model_path: str) -> DataFrame:
    """Split, repair labels, fit, score the test split, save the model, report metrics."""
    labelled = model.label_fallback(model.temporal_split(feats))
    train = labelled.where(F.col("split") == "train")
    test = labelled.where(F.col("split") == "test")
    fitted = model.fit_late_model(train)
    scored = model.score(fitted, test)
    auc = model.roc_auc(scored).first()["auc"]
    report = {r["entry"]: r for r in model.classification_report(scored).collect()}
    model.save_model(fitted, model_path)
    values = {"auc": auc, "accuracy": report["accuracy"]["f1"],
              "macro_f1": report["macro avg"]["f1"], "weighted_f1": report["weighted avg"]["f1"]}
    for c in ("0", "1"):
        for m in ("precision", "recall", "f1"):
            values[f"{m}_{c}"] = report[c][m]
        values[f"support_{c}"] = float(report[c]["support"])
    rows = [(m, float(values[m])) for m in METRIC_ORDER]
    return _frame(spark, rows, [("metric", StringType()), ("value", DoubleType())])


def train_late_risk_model(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Feature store refresh, then split, fallback, fit, score, evaluate and save."""
    paths = _paths(spark, out_dir)
    feats = refresh_features(spark, load_raw(spark, data_dir), paths["features"])
    return train_from_features(spark, feats, paths["model"])


# -- dashboard and exports ------------------------------------------------------------

@dataclass(frozen=True)
class Dashboard:
    cards: DataFrame
    on_time_trend: DataFrame
    fill_rate_trend: DataFrame
    leakage_trend: DataFrame
    utilization: DataFrame
    kpis: tuple[DataFrame, ...] = ()


def dashboard(tables: RawTables, ids=None, n: int = reports.DEFAULT_WINDOW, clip: bool = True,
              on_time_target: float = reports.DEFAULT_TARGET,
              fill_rate_target: float = reports.DEFAULT_TARGET,
              persist: bool = False) -> Dashboard:
    """Cards, trend series and utilization table for one supplier selection.

    With ``persist`` the four KPI results (one row per supplier and month or
    per contract, small) are kept in memory so the five outputs do not each
    recompute them from the facts; the caller unpersists them.
    """
    on_time = kpis.on_time_rate(tables.shipments, tables.orders, tables.suppliers)
    fill = kpis.fill_rate(tables.orders, tables.shipments, tables.suppliers)
    util = kpis.contract_utilization(tables.contracts, tables.orders, tables.suppliers)
    leak = kpis.spend_leakage(tables.orders, tables.contracts)
    if persist:
        on_time, fill, util, leak = (df.persist(StorageLevel.MEMORY_AND_DISK)
                                     for df in (on_time, fill, util, leak))
    sup = tables.suppliers
    cards = reports.kpi_cards(reports.select_suppliers(on_time, "on_time_rate", ids, sup),
                              reports.select_suppliers(fill, "fill_rate", ids, sup), util, leak)
    return Dashboard(
        cards=cards,
        on_time_trend=reports.trend_for_selection(on_time, "on_time_rate", ids, sup, n, clip,
                                                  on_time_target),
        fill_rate_trend=reports.trend_for_selection(fill, "fill_rate", ids, sup, n, clip,
                                                    fill_rate_target),
        leakage_trend=reports.leakage_trend(leak, n, clip),
        utilization=reports.utilization_table(util),
        kpis=(on_time, fill, util, leak))


DASHBOARD_OUTPUTS = ["cards", "on_time_trend", "fill_rate_trend", "leakage_trend",
                     "utilization"]


def dashboard_refresh(spark: SparkSession, data_dir: str, ids=None, out_dir: str | None = None,
                      n: int = reports.DEFAULT_WINDOW, clip: bool = True,
                      on_time_target: float = reports.DEFAULT_TARGET,
                      fill_rate_target: float = reports.DEFAULT_TARGET) -> DataFrame:
    """Write the dashboard's cards, series and table; return the stored cards."""
    board = dashboard(load_raw(spark, data_dir), ids, n, clip, on_time_target,
                      fill_rate_target, persist=True)
    folder = _paths(spark, out_dir)["dashboard"]
    try:
        for name in DASHBOARD_OUTPUTS:
            getattr(board, name).write.mode("overwrite").parquet(f"{folder}/{name}")
    finally:
        for df in board.kpis:
            df.unpersist()
    return spark.read.parquet(f"{folder}/cards")


def supplier_report_run(spark: SparkSession, data_dir: str, labels=None,
                        out_dir: str | None = None, n: int = reports.DEFAULT_WINDOW,
                        clip: bool = True, on_time_target: float = reports.DEFAULT_TARGET,
                        fill_rate_target: float = reports.DEFAULT_TARGET) -> DataFrame:
    """Write the trend report for the suppliers behind the given picker labels."""
    t = load_raw(spark, data_dir)
    report = reports.trend_report(
        kpis.on_time_rate(t.shipments, t.orders, t.suppliers),
        kpis.fill_rate(t.orders, t.shipments, t.suppliers), kpis.spend_leakage(t.orders, t.contracts),
        t.suppliers, labels, n, clip, on_time_target, fill_rate_target)
    path = f"{_paths(spark, out_dir)['root']}/supplier_report"
    report.write.mode("overwrite").parquet(path)
    return spark.read.schema(report.schema).parquet(path)


EXPORTS = ["on_time", "fill_rate", "leakage"]


def kpi_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the on-time, fill-rate and leakage KPIs as sorted, headered CSV folders."""
    t = load_raw(spark, data_dir)
    folder = _paths(spark, out_dir)["exports"]
    month_then_supplier = [F.col("year_month").asc_nulls_last(),
                           F.col("supplier_id").asc_nulls_last()]
    sources = {
        "on_time": (kpis.on_time_rate(t.shipments, t.orders, t.suppliers)
                    .select("supplier_id", "year_month", "on_time_rate"), month_then_supplier),
        "fill_rate": (kpis.fill_rate(t.orders, t.shipments, t.suppliers)
                      .select("supplier_id", "year_month", "fill_rate"), month_then_supplier),
        "leakage": (kpis.spend_leakage(t.orders, t.contracts),
                    [F.col("year_month").asc_nulls_last()]),
    }
    rows = []
    for name in EXPORTS:
        df, order = sources[name]
        curated.export_csv(df, f"{folder}/{name}", order)
        rows.append((name, curated.read_csv_export(spark, f"{folder}/{name}").count()))
    return _frame(spark, rows, [("export_name", StringType()), ("row_count", LongType())])


# -- whole run ----------------------------------------------------------------------------

def end_to_end_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   namespace: str = DEFAULT_NAMESPACE, prefix: str = "") -> DataFrame:
    """Validate, curate, build the star, register views, refresh features, train.

    A failing stage stops the run and later stages are reported as skipped.
    """
    paths = _paths(spark, out_dir)
    raw = load_raw(spark, data_dir, prefix=prefix)
    state: dict[str, object] = {}

    def validate():
        quality.enforce_quality_gate(raw.as_dict())
        return 0

    def curate_stage():
        out = curate(spark, raw, paths["curated"], gate=(True, None))
        state["curated"] = curated.read_curated(spark, paths["curated"])
        return int(out.agg(F.sum("rows_written")).first()[0])

    def star_stage():
        out = publish_star(spark, state["curated"], paths["warehouse"], namespace)
        return int(out.agg(F.sum("row_count")).first()[0])

    def kpi_stage():
        return int(kpi_view_counts(spark, namespace).agg(F.sum("row_count")).first()[0])

    def feature_stage():
        state["features"] = refresh_features(spark, state["curated"], paths["features"])
        return state["features"].count()

    def model_stage():
        metrics = train_from_features(spark, state["features"], paths["model"])
        return int(metrics.where(F.col("metric").isin("support_0", "support_1"))
                   .agg(F.sum("value")).first()[0])

    steps = [validate, curate_stage, star_stage, kpi_stage, feature_stage, model_stage]
    rows, failed = [], False
    for name, step in zip(STAGES, steps):
        if failed:
            rows.append((name, "skipped", 0))
            continue
        try:
            rows.append((name, "ok", int(step())))
        except quality.QualityGateError as err:
            LOG.warning("stage %s failed: %s; later stages are skipped", name, err)
            failed = True
            rows.append((name, "failed", 0))
        except Exception:
            LOG.exception("stage %s failed; later stages are skipped", name)
            failed = True
            rows.append((name, "failed", 0))
    return _frame(spark, rows, [("stage", StringType()), ("status", StringType()),
                                ("rows_out", LongType())])


# Equivalent SQL (DuckDB, over the raw tables) for the stage reports.
MONTHLY_OVERVIEW_SQL = f"""
SELECT year_month, on_time_rate, fill_rate, total_spend, leakage_rate
FROM ({reports.ON_TIME_ROLLUP_SQL})
FULL JOIN ({reports.FILL_RATE_ROLLUP_SQL}) USING (year_month)
FULL JOIN (SELECT * FROM ({kpis.MONTHLY_SPEND_LEAKAGE_SQL}) WHERE year_month IS NOT NULL)
  USING (year_month)
"""


def _count_rows_sql(named: list[tuple[str, str]], label: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS {label}, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"
        for name, sql in named)


_RAW_COUNTS = _count_rows_sql([(t, f"SELECT * FROM {t}") for t in curated.STAGING_VIEWS],
                              "table_name")
_STAR_SQL = [("dim_supplier", star.DISTINCT_SUPPLIERS_SQL),
             ("dim_contract", star.DISTINCT_CONTRACTS_SQL),
             ("dim_date", star.ORDER_CALENDAR_SQL), ("fact_order", star.ORDER_FACT_SQL),
             ("fact_shipment", star.SHIPMENT_FACT_SQL),
             ("fact_inventory", star.INVENTORY_FACT_SQL)]
_VIEW_SQL = [("v_kpi_supplier_ontime", kpis.MONTHLY_ON_TIME_RATE_SQL),
             ("v_kpi_supplier_fillrate", kpis.MONTHLY_FILL_RATE_SQL),
             ("v_kpi_contract_utilization", kpis.CONTRACT_UTILIZATION_SQL),
             ("v_kpi_spend_leakage", kpis.MONTHLY_SPEND_LEAKAGE_SQL)]

CURATION_REPORT_SQL = f"""
WITH g AS ({quality.QUALITY_GATE_SQL}), c AS ({_RAW_COUNTS})
SELECT c.table_name, c.row_count AS rows_read,
       CAST(CASE WHEN g.passed THEN c.row_count ELSE 0 END AS BIGINT) AS rows_written,
       g.passed AS gate_passed, g.failed_rule
FROM c, g
"""

STAGING_ROUNDTRIP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{view}' AS view_name, CAST(count(*) AS BIGINT) AS row_count, true AS same_rows "
    f"FROM {table}" for table, view in curated.STAGING_VIEWS.items())

STAR_TABLE_COUNTS_SQL = _count_rows_sql(_STAR_SQL, "table_name")
KPI_VIEW_COUNTS_SQL = _count_rows_sql(_VIEW_SQL, "view_name")
CSV_EXPORT_COUNTS_SQL = _count_rows_sql(
    [("on_time", kpis.MONTHLY_ON_TIME_RATE_SQL), ("fill_rate", kpis.MONTHLY_FILL_RATE_SQL),
     ("leakage", kpis.MONTHLY_SPEND_LEAKAGE_SQL)], "export_name")

END_TO_END_SQL = f"""
WITH g AS ({quality.QUALITY_GATE_SQL}),
n AS (
  SELECT 'curate' AS stage, (SELECT sum(row_count) FROM ({_RAW_COUNTS})) AS rows_ok, 2 AS pos
  UNION ALL SELECT 'star', (SELECT sum(row_count) FROM ({STAR_TABLE_COUNTS_SQL})), 3
  UNION ALL SELECT 'kpis', (SELECT sum(row_count) FROM ({KPI_VIEW_COUNTS_SQL})), 4
  UNION ALL SELECT 'features', (SELECT count(*) FROM ({features.SUPPLIER_FEATURES_SQL})), 5
  UNION ALL SELECT 'model', (SELECT count(*) FROM ({model.TEMPORAL_SPLIT_SQL})
                             WHERE split = 'test'), 6)
SELECT 'validate' AS stage, CASE WHEN g.passed THEN 'ok' ELSE 'failed' END AS status,
       CAST(0 AS BIGINT) AS rows_out FROM g
UNION ALL
SELECT n.stage, CASE WHEN g.passed THEN 'ok' ELSE 'skipped' END,
       CAST(CASE WHEN g.passed THEN n.rows_ok ELSE 0 END AS BIGINT)
FROM n, g
"""
