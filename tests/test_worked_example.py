"""Exact values on a hand-checked example: boundaries, NULLs, zero denominators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from procurelens.operators import  model, quality, star
from procurelens.sources.raw import load_raw
from tests.worked_example import write_csvs


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = write_csvs(str(tmp_path_factory.mktemp("worked")))
    return load_raw(spark, folder, fmt="csv")


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def approx(values, places=4):
    return [tuple(round(v, places) if isinstance(v, float) else v for v in r) for r in values]


def test_csv_read_keeps_contract_ids(tables):
    got = rows(tables.orders, "order_id", "contract_id")
    assert got == [(1, 10), (2, 10), (3, 10), (4, None), (5, 99), (6, 11), (7, None)]


def test_fractional_contract_id_fails_the_read(spark, tmp_path):
    from tests.worked_example import PURCHASE_ORDERS
    # Deliberately corrupted for the test: a contract id that is not whole.
    bad = PURCHASE_ORDERS.replace("10,10.0,10.0,", "10,10.0,10.5,", 1)
    t = load_raw(spark, write_csvs(str(tmp_path), {"purchase_orders": bad}), fmt="csv")
    with pytest.raises(Exception, match="not a whole number"):
        t.orders.collect()


def test_dimensions(tables):
    assert star.dim_supplier(tables.suppliers).count() == 3
    cal = star.dim_date(tables.orders)
    assert cal.count() == 83
    first = cal.orderBy("date").first()
    assert (first["date"], first["year"], first["month"], first["year_month"]) == (
        dt.date(2024, 1, 10), 2024, 1, "2024-01")


EXPECTED_FEATURES = [
    (1, dt.date(2024, 1, 10), 10, 100.0, 0, 0, 0.0, 1, 0.0, 0.0, 0.0, 0.0, 0.0),
    (1, dt.date(2024, 1, 15), 0, 0.0, 6, 0, 1.0, 1, 0.0, 0.0, 0.5, 0.0, 0.0),
    (1, dt.date(2024, 1, 16), 0, 0.0, 4, 1, 0.0, 1, 0.25, 0.0, 0.3333, 0.0833, 0.0),
    (1, dt.date(2024, 1, 31), 30, 300.0, 0, 0, 0.0, 1, 0.0, 0.0, 0.25, 0.0625, 0.0),
    (1, dt.date(2024, 2, 1), 10, 200.0, 0, 0, 0.0, 0, 0.0, 0.0, 0.2, 0.05, 0.0),
    (1, dt.date(2024, 2, 3), 0, 0.0, 30, 3, 1.0, 0, 0.1, 0.0, 0.3333, 0.0583, 0.0),
    (1, dt.date(2024, 3, 2), 0, 0.0, 10, 0, 1.0, 0, 0.0, 0.0, 0.4286, 0.05, 0.0),
    (2, dt.date(2024, 1, 15), 20, 100.0, 0, 0, 0.0, 1, 0.0, 0.0, 0.0, 0.0, 0.0),
    (2, dt.date(2024, 2, 10), 10, 50.0, 20, 2, 1.0, 0, 0.1, 2.0, 0.5, 0.05, 1.0),
    (2, dt.date(2024, 2, 20), 30, 150.0, 10, 0, 0.0, 0, 0.0, 0.3333, 0.3333, 0.0333, 0.7778),
    (2, dt.date(2024, 4, 1), 0, 0.0, 0, 0, 0.0, 0, 0.0, 0.0, 0.25, 0.025, 0.5833),
]


def test_metrics_on_fixed_scores(spark):
    scored = spark.createDataFrame(
        [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.4), (1, 0.9)], "label int, probability double"
    ).withColumn("prediction", F.when(F.col("probability") >= 0.5, 1).otherwise(0))
    assert model.roc_auc(scored).first()["auc"] == pytest.approx(0.75)
    rep = {r["entry"]: r for r in model.classification_report(scored).collect()}
    assert rep["0"]["precision"] == pytest.approx(0.5) and rep["0"]["f1"] == pytest.approx(0.5)
    assert rep["1"]["recall"] == pytest.approx(2 / 3) and rep["1"]["support"] == 3
    assert rep["accuracy"]["f1"] == pytest.approx(0.6) and rep["accuracy"]["precision"] is None
    assert rep["macro avg"]["f1"] == pytest.approx(7 / 12)
    assert rep["weighted avg"]["f1"] == pytest.approx(0.6)


def test_quality_gate_passes_and_fails(spark, tables, tmp_path):
    assert quality.quality_gate(tables.as_dict()).first()["passed"]
    from tests.worked_example import SUPPLIERS
    # Deliberately corrupted for the test: one supplier loses its name.
    folder = write_csvs(str(tmp_path), {"suppliers": SUPPLIERS.replace("Cobalt", "")})
    bad = load_raw(spark, folder, fmt="csv").as_dict()
    nulls = dict(rows(quality.null_counts(bad["suppliers"]), "column_name", "null_count"))
    assert nulls == {"supplier_id": 0, "supplier_name": 1}
    gate = quality.quality_gate(bad).first()
    assert (gate["passed"], gate["failed_rule"], gate["failed_column"], gate["bad_count"]) == (
        False, "null_check", "supplier_name", 1)
    with pytest.raises(quality.QualityGateError, match="null_check"):
        quality.enforce_quality_gate(bad)


def test_negative_prices_fail_with_a_key_ordered_sample(spark, tmp_path):
    from tests.worked_example import PURCHASE_ORDERS
    lines = PURCHASE_ORDERS.splitlines()
    # Deliberately corrupted for the test: every price becomes negative.
    negated = [lines[0]] + [",".join(p if i != 4 else "-1.0" for i, p in enumerate(l.split(",")))
                            for l in lines[1:]]
    folder = write_csvs(str(tmp_path), {"purchase_orders": "\n".join(negated) + "\n"})
    bad = load_raw(spark, folder, fmt="csv").as_dict()
    gate = quality.quality_gate(bad).first()
    assert (gate["failed_rule"], gate["failed_column"], gate["bad_count"]) == (
        "negative_check", "unit_price", 7)
    sample = quality.violation_sample(bad).where("column_name = 'unit_price'")
    assert [r["row_key"] for r in sample.orderBy("row_key").collect()] == ["1", "2", "3", "4", "5"]


def test_orphans_include_null_supplier(spark, tmp_path):
    from tests.worked_example import PURCHASE_ORDERS
    # Made up for the test: orders of an unknown and of a missing supplier.
    extra = PURCHASE_ORDERS + ("8,9,2024-03-01,5,1.0,,2024-03-01T08:00:00\n"
                               "9,,2024-03-02,5,1.0,,2024-03-02T08:00:00\n")
    t = load_raw(spark, write_csvs(str(tmp_path), {"purchase_orders": extra}), fmt="csv")
    got = rows(quality.orphan_suppliers(t.orders, t.suppliers).fillna(-1), "supplier_id",
               "order_rows")
    assert got == [(-1, 1), (9, 1)]
