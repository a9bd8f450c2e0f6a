"""Stages run in order, stop on a failed gate and are safe to rerun."""

import os

import pytest

from procurelens.plans import stages
from tests.worked_example import SUPPLIERS, write_csvs


def csv_to_parquet(spark, folder):
    from procurelens.sources.raw import load_raw
    tables = load_raw(spark, folder, fmt="csv").as_dict()
    out = f"{folder}/parquet"
    for name, df in tables.items():
        if name == "purchase_orders":
            df = df.withColumn("contract_id", df["contract_id"].cast("double"))
        df.write.mode("overwrite").parquet(f"{out}/{name}.parquet")
    return out


@pytest.fixture()
def clean_dir(spark, scratch_dir):
    return csv_to_parquet(spark, write_csvs(f"{scratch_dir}/in"))


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_end_to_end_on_clean_input_is_idempotent(spark, clean_dir, scratch_dir):
    out = f"{scratch_dir}/out"
    first = stages.end_to_end_run(spark, clean_dir, out)
    assert as_dict(first, "stage", "status") == {s: "ok" for s in stages.STAGES}
    rows = as_dict(first, "stage", "rows_out")
    assert rows["curate"] == 4 + 3 + 7 + 6 + 2 and rows["features"] == 11
    second = stages.end_to_end_run(spark, clean_dir, out)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    assert os.path.exists(f"{out}/models/late_shipment/metadata")


def test_failed_gate_writes_nothing(spark, scratch_dir):
    # Deliberately corrupted for the test: one supplier loses its name.
    folder = write_csvs(f"{scratch_dir}/in", {"suppliers": SUPPLIERS.replace("Cobalt", "")})
    src = csv_to_parquet(spark, folder)
    out = f"{scratch_dir}/out"
    report = stages.curate_raw_tables(spark, src, out)
    assert {r["failed_rule"] for r in report.collect()} == {"null_check"}
    assert {r["rows_written"] for r in report.collect()} == {0}
    assert not os.path.exists(f"{out}/curated")
    run = as_dict(stages.end_to_end_run(spark, src, out), "stage", "status")
    assert run["validate"] == "failed" and run["model"] == "skipped"


def test_views_reflect_tables_at_read_time(spark, clean_dir, scratch_dir):
    out = f"{scratch_dir}/out"
    counts = as_dict(stages.register_kpi_views(spark, clean_dir, out, namespace="vt"),
                     "view_name", "row_count")
    assert counts == {"v_kpi_supplier_ontime": 4, "v_kpi_supplier_fillrate": 5,
                      "v_kpi_contract_utilization": 3, "v_kpi_spend_leakage": 3}
    spark.sql("INSERT INTO vt.dim_contract SELECT 13, 1, NULL, NULL, 5, 'USD'")
    assert spark.table("v_kpi_contract_utilization").count() == 4


def test_csv_exports_are_sorted(spark, clean_dir, scratch_dir):
    out = f"{scratch_dir}/out"
    counts = as_dict(stages.kpi_csv_export(spark, clean_dir, out), "export_name", "row_count")
    assert counts == {"on_time": 4, "fill_rate": 5, "leakage": 3}
    text = spark.read.option("header", True).csv(f"{out}/exports/fill_rate").collect()
    keys = [(r["year_month"], int(r["supplier_id"])) for r in text]
    assert keys == sorted(keys)
