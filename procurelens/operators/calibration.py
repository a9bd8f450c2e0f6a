"""Probabilities for the late-shipment model, fitted on later months than the model itself."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.operators import model

MODEL_UNTIL = 0.6
CALIBRATED_UNTIL = 0.8


def fit_calibrated(train: DataFrame, later: DataFrame, label: str = "target_late") -> PipelineModel:
    """The late-shipment model of ``train`` and a calibration of its scores on ``later``, as one model.

    The calibration is the non-decreasing function of the score with the least
    squared error, so it never reverses the order of two rows.
    """
    if later.isEmpty():
        raise ValueError("no rows to calibrate on")
    fitted = model.fit_late_model(train, label)
    isotonic = IsotonicRegression(featuresCol="probability", featureIndex=1, labelCol=label,
                                  predictionCol="calibrated")
    scored = fitted.transform(later).withColumn(label, F.col(label).cast("double"))
    return PipelineModel([*fitted.stages, isotonic.fit(scored)])


def split_three_ways(features: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Dated rows for the model, for its calibration and for the test, in order of time."""
    dated = features.where("date is not null")
    first, second = (model.date_cut(features, share) for share in (MODEL_UNTIL, CALIBRATED_UNTIL))
    if first is None:
        raise ValueError("no feature row has a date")
    day = F.unix_date("date")
    return (dated.where(day <= first), dated.where((day > first) & (day <= second)), dated.where(day > second))


def score_calibrated(fitted: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the model's ``raw`` score and the ``calibrated`` one."""
    return (fitted.transform(rows).withColumn("raw", vector_to_array("probability")[1])
            .select("supplier_id", "date", "target_late", "raw", "calibrated"))


def compare_stages(scores: DataFrame) -> DataFrame:
    """How close raw and calibrated scores come to the labels, and how well they rank."""
    def figures(stage: str) -> DataFrame:
        miss = F.col(stage) - F.col("target_late")
        auc = model.roc_auc(scores, "target_late", stage, require_two_classes=False).first()["auc"]
        return scores.agg(F.count("*").alias("test_rows"), F.avg("target_late").alias("late_share"),
                          F.avg(stage).alias("mean_score"), F.avg(miss * miss).alias("brier")).select(
            F.lit(stage).alias("stage"), "*", F.lit(auc).cast("double").alias("auc"))

    return reduce(DataFrame.unionByName, [figures("raw"), figures("calibrated")])
