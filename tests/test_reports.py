"""Trend reports by picker label, the monthly backtest and job settings."""

import datetime as dt

import pytest

from procurelens.__main__ import main, setting
from procurelens.operators import model
from procurelens.plans import jobs, stages


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_report_holds_the_trends_of_the_labelled_supplier(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/sf0.001"
    label = jobs.supplier_options(spark, data_dir).where("supplier_id = 1000042").first()["label"]
    report = stages.supplier_report_run(spark, data_dir, [label], scratch_dir, n=6, clip=False,
                                        on_time_target=0.9)
    trend = jobs.on_time_trend_by_supplier(spark, data_dir, [1000042], 6, False, 0.9)
    assert rows(report.where("metric = 'on_time'").drop("metric")) == rows(trend)
    leakage = report.where("metric = 'leakage'").select("month_start", "rate", "smooth")
    assert rows(leakage) == rows(jobs.leakage_trend(spark, data_dir, 6, False))


def test_unknown_label_and_all_roll_up(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/sf0.001"
    every = rows(jobs.fill_rate_trend(spark, data_dir))
    for labels in (["nobody"], "All", None):
        report = stages.supplier_report_run(spark, data_dir, labels, scratch_dir)
        assert rows(report.where("metric = 'fill_rate'").drop("metric")) == every


def test_settings_out_of_range_fail(spark, data_root, scratch_dir):
    with pytest.raises(ValueError, match="smoothing window"):
        stages.supplier_report_run(spark, f"{data_root}/sf0.001", None, scratch_dir, n=7)


def test_settings_on_the_command_line(spark, data_root, scratch_dir):
    assert setting("n=6") == ("n", 6) and setting("labels=7 — A=B") == ("labels", "7 — A=B")
    main(["supplier_report_run", f"{data_root}/sf0.001", "--set", f"out_dir={scratch_dir}",
          "--set", "n=1", "--set", "labels=All"])
    report = spark.read.parquet(f"{scratch_dir}/supplier_report")
    assert report.where("smooth <> rate").count() == 0 < report.count()
    with pytest.raises(SystemExit):
        main(["supplier_report_run", f"{data_root}/sf0.001", "--set", "smoothing=3"])


def test_backtest_trains_only_on_labels_known_before_the_month(spark):
    # Made-up rows: two suppliers, one row a day; the second is late from day 20 on.
    start = dt.date(2024, 1, 1)
    days = [(s, start + dt.timedelta(d), s * d % 5 / 5.0, int(s == 2 and d >= 20))
            for s in (1, 2) for d in range(60)]
    feats = spark.createDataFrame(days, "supplier_id long, date date, on_time double, target_late int")
    for name in {"qty_delivered", "qty_ordered", "order_value", "defect_units", *model.MODEL_INPUTS}:
        if name not in feats.columns:
            feats = feats.withColumn(name, feats.on_time * feats.supplier_id)
    got = {r.month_start: r for r in model.monthly_backtest(model.with_label_date(feats)).collect()}
    january, february = got[start], got[dt.date(2024, 2, 1)]
    assert (january.train_rows, january.test_rows, january.auc) == (0, 62, None)
    # The seventh following day must lie before February: days 0 to 23 of each supplier.
    assert (february.train_rows, february.test_rows, february.late_share) == (48, 58, 0.5)
    train = model.with_label_date(feats).where("known_on < '2024-02-01'")
    test = model.with_label_date(feats).where("date >= '2024-02-01' and date < '2024-03-01'")
    expected = model.roc_auc(model.score(model.fit_late_model(train, "target_late"), test), "target_late")
    assert february.auc == pytest.approx(expected.first()["auc"])


def test_months_are_fitted_together_like_one_by_one(spark, data_root, monkeypatch):
    rows = model.with_label_date(jobs.supplier_features(spark, f"{data_root}/sf0.001")).cache()
    months = [dt.date(2024, 6, 1), dt.date(2025, 6, 1)]
    for month, weights in zip(months, model.fit_late_models(rows, months)):
        alone = model.fit_late_model(rows.where(rows.known_on < month), "target_late")
        expected = [r.coefficient for r in model.coefficients(spark, alone).collect()]
        assert weights.tolist() == pytest.approx(expected, rel=1e-4, abs=1e-7)

    def fit_alone(*args):
        raise AssertionError("a fit of its own for a month reads all earlier rows again")

    monkeypatch.setattr(model, "fit_late_model", fit_alone)
    assert model.monthly_backtest(rows).where("auc is not null").count() > 1
    rows.unpersist()


def test_views_serve_other_sessions(spark, data_root, scratch_dir):
    stages.monthly_kpi_overview(spark, f"{data_root}/sf0.001", scratch_dir, "shared_views")
    assert spark.newSession().table("shared_views.v_kpi_spend_leakage").count() > 0
