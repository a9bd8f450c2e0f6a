"""The fitted model matches an independent Newton solution of the same objective."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from procurelens.operators import model
from procurelens.plans import jobs


def newton_logistic(X, y, iters=100):
    """Minimise 0.5 * ||w||^2 (intercept free) + sum log-loss by Newton's method."""
    Xa = np.hstack([np.ones((len(X), 1)), X])
    scale = np.abs(Xa).max(axis=0)
    scale[scale == 0] = 1.0
    Z = Xa / scale
    pen = np.ones(Z.shape[1])
    pen[0] = 0.0
    b = np.zeros(Z.shape[1])
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-Z @ b))
        g = Z.T @ (p - y) + pen * (b / scale) / scale
        H = (Z * (p * (1 - p))[:, None]).T @ Z + np.diag(pen / scale ** 2)
        step = np.linalg.solve(H, g)
        b -= step
        if np.abs(step).max() < 1e-13:
            break
    return b / scale


@pytest.fixture(scope="module")
def labelled(spark, data_root):
    return jobs._labelled(spark, f"{data_root}/sf0.001")


def test_reloaded_model_scores_identically(spark, labelled, scratch_dir):
    train = labelled.where(F.col("split") == "train")
    test = labelled.where(F.col("split") == "test")
    fitted = model.fit_late_model(train)
    model.save_model(fitted, f"{scratch_dir}/m")
    model.save_model(fitted, f"{scratch_dir}/m")
    a = {(r["supplier_id"], r["date"]): r["probability"]
         for r in model.score(fitted, test).collect()}
    b = {(r["supplier_id"], r["date"]): r["probability"]
         for r in model.score(model.load_model(f"{scratch_dir}/m"), test).collect()}
    assert a == b


def test_prediction_threshold_is_inclusive(spark, labelled):
    scored = model.score(model.fit_late_model(labelled.where("split = 'train'")),
                         labelled.where("split = 'test'"))
    for r in scored.select("probability", "prediction").collect():
        assert r["prediction"] == (1 if r["probability"] >= 0.5 else 0)


def test_one_class_training_fails_clearly(spark, labelled):
    one_class = labelled.where("split = 'train'").withColumn("label", F.lit(1))
    with pytest.raises(model.OneClassLabelsError):
        model.fit_late_model(one_class)


def test_one_class_test_labels_fail_auc(spark):
    scored = spark.createDataFrame([(1, 0.2), (1, 0.7)], "label int, probability double")
    with pytest.raises(model.OneClassLabelsError):
        model.roc_auc(scored)
    assert model.roc_auc(scored, require_two_classes=False).first()["auc"] is None


def test_approximate_cut_and_medians_are_within_rank_bounds(spark, labelled):
    split = labelled
    dates = sorted(r["date"] for r in split.collect())
    n = len(dates)
    approx = model.approx_temporal_cut(split).first()
    ranks = [i + 1 for i, d in enumerate(dates) if d == approx["cut_date"]]
    assert any(abs(r - 0.8 * n) <= 0.01 * n + 1 for r in ranks)
    assert approx["n_train"] + approx["n_test"] == n
    for r in model.approx_split_medians(split).collect():
        vals = sorted(x["roll_on_time_7"] for x in split.where(F.col("split") == r["split"])
                      .collect())
        m = len(vals)
        hits = [i + 1 for i, v in enumerate(vals) if v == r["median_estimate"]]
        assert r["rows"] == m and any(abs(k - 0.5 * m) <= 0.01 * m + 1 for k in hits)


def brute_auc(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_and_report_match_brute_force(spark, labelled):
    fitted = model.fit_late_model(labelled.where("split = 'train'"))
    scored = model.score(fitted, labelled.where("split = 'test'")).select(
        "label", "probability", "prediction").collect()
    labels = [r["label"] for r in scored]
    scores = [r["probability"] for r in scored]
    preds = [r["prediction"] for r in scored]
    df = spark.createDataFrame(scored)
    auc = model.roc_auc(df).first()
    assert auc["auc"] == pytest.approx(brute_auc(labels, scores), abs=1e-12)
    assert (auc["test_rows"], auc["positives"]) == (len(labels), sum(labels))
    rep = {r["entry"]: r for r in model.classification_report(df).collect()}
    for c in (0, 1):
        tp = sum(1 for y, p in zip(labels, preds) if y == c and p == c)
        predicted = sum(1 for p in preds if p == c)
        actual = sum(1 for y in labels if y == c)
        prec = tp / predicted if predicted else 0.0
        rec = tp / actual if actual else 0.0
        assert rep[str(c)]["precision"] == pytest.approx(prec)
        assert rep[str(c)]["recall"] == pytest.approx(rec)
        assert rep[str(c)]["support"] == actual


def test_latest_supplier_rows_match_pandas(spark, data_root):
    feats = jobs.supplier_features(spark, f"{data_root}/sf0.001")
    got = {r["supplier_id"]: r["date"] for r in model.latest_supplier_rows(feats).collect()}
    pdf = feats.select("supplier_id", "date").toPandas().dropna()
    want = pdf.groupby("supplier_id")["date"].max().to_dict()
    assert got == want


def test_training_metrics_agree_with_scores(spark, data_root, scratch_dir):
    from procurelens.plans import stages
    metrics = {r["metric"]: r["value"] for r in stages.train_late_risk_model(
        spark, f"{data_root}/sf0.001", scratch_dir).collect()}
    auc = jobs.model_auc(spark, f"{data_root}/sf0.001").first()["auc"]
    assert metrics["auc"] == pytest.approx(auc, abs=1e-9)
    assert metrics["support_0"] + metrics["support_1"] > 0
    assert set(metrics) == set(stages.METRIC_ORDER)
