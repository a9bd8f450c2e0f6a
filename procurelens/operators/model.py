"""Late-shipment risk model: temporal split, label repair, fit, score, evaluate.

The split uses one date cut for all suppliers, the exact 0.8 quantile of
the feature rows' dates (one value per row).  A split whose labels hold a
single class falls back to a below-median rolling on-time rule.  The model
is MLlib's logistic regression configured to minimise
``0.5 * ||w||^2 + sum(log-loss)`` on unscaled inputs (intercept not
penalised), i.e. ``regParam = 1 / n_train`` on MLlib's mean-loss objective.
Every aggregate runs on the executors; only scalars (the cut, class counts,
a median, a metric) and the seven coefficients reach the Spark driver.  The
date cut uses Spark's exact percentile, whose state is one count per distinct
day; the fallback median of a double column uses distributed selection.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from multiprocessing.pool import ThreadPool

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField,
                               StructType)

from procurelens.functions import exprs
from procurelens.operators.features import (HORIZON, LABEL_DECIMALS, MODEL_INPUTS,
                                            SUPPLIER_FEATURES_SQL, supplier_order)
from procurelens.operators.selection import exact_median

SPLIT_QUANTILE = 0.8
DECISION_THRESHOLD = 0.5
MAX_ITER = 1000
TOLERANCE = 1e-9
# Accuracy of percentile_approx: rank error at most 1/APPROX_ACCURACY of n.
APPROX_ACCURACY = 10_000


class OneClassLabelsError(ValueError):
    """A split's labels hold a single class, so the step is undefined."""


def _day_number(c: str = "date"):
    return F.unix_date(F.col(c))


def date_cut(features: DataFrame, quantile: float = SPLIT_QUANTILE) -> float | None:
    """Exact, linearly interpolated quantile of the non-NULL dates, as a day number."""
    row = (features.where(F.col("date").isNotNull())
           .agg(F.percentile(_day_number(), F.lit(quantile)).alias("cut")).first())
    return None if row is None else row["cut"]


def split_at(features: DataFrame, cut: float | None) -> DataFrame:
    """Rows with a date, tagged ``train`` (date <= cut) or ``test``, with the cut date."""
    dated = features.where(F.col("date").isNotNull())
    if cut is None:
        return dated.where(F.lit(False)).withColumns({
            "split": F.lit(None).cast("string"), "cut_date": F.lit(None).cast("date")})
    return dated.withColumns({
        "split": F.when(_day_number() <= F.lit(float(cut)), F.lit("train"))
                  .otherwise(F.lit("test")),
        "cut_date": F.date_from_unix_date(F.lit(int(cut // 1))),
    })


def temporal_split(features: DataFrame, quantile: float = SPLIT_QUANTILE) -> DataFrame:
    """Feature rows split into train and test at one date cut for all suppliers."""
    return split_at(features, date_cut(features, quantile))


def approx_temporal_cut(features: DataFrame, quantile: float = SPLIT_QUANTILE,
                        accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate cut (rank error <= n / accuracy) with the train and test sizes.

    The quantile sketch is one aggregation; the sizes come from a per-day
    histogram, so no row-level data is shuffled in either pass.
    """
    dated = features.where(F.col("date").isNotNull())
    row = dated.agg(F.percentile_approx(_day_number(), quantile, accuracy).alias("cut")).first()
    cut_day = None if row is None else row["cut"]
    days = dated.groupBy(_day_number().alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    is_train = F.col("day") <= F.lit(cut_day)
    return days.agg(
        F.date_from_unix_date(F.lit(cut_day)).alias("cut_date"),
        F.coalesce(F.sum(F.when(is_train, F.col("rows"))), F.lit(0)).cast("bigint")
        .alias("n_train"),
        F.coalesce(F.sum(F.when(~is_train, F.col("rows"))), F.lit(0)).cast("bigint")
        .alias("n_test"))


def _rounded(c):
    return F.round(c, LABEL_DECIMALS)


def label_fallback(split: DataFrame, label_col: str = "target_late") -> DataFrame:
    """Add ``label`` and ``fallback``: a one-class split is relabelled per row.

    In such a split, label = 1 when roll_on_time_7 is below the split's exact
    median (both rounded), else 0.  The decision is taken per split; the
    median is found by distributed selection, only for splits that need it.
    """
    stats = split.groupBy("split").agg(F.countDistinct(label_col).alias("classes")).collect()
    fallback_splits = sorted(r["split"] for r in stats if r["classes"] < 2)
    label = F.col(label_col).cast("int")
    for name in fallback_splits:
        m = exact_median(split.where(F.col("split") == name), "roll_on_time_7")
        below = _rounded(F.col("roll_on_time_7")) < _rounded(F.lit(m))
        label = F.when(F.col("split") == name,
                       F.when(below, F.lit(1)).otherwise(F.lit(0))).otherwise(label)
    return split.withColumns({
        "label": label,
        "fallback": F.col("split").isin(fallback_splits) if fallback_splits else F.lit(False),
    })


def approx_split_medians(split: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate median roll_on_time_7 of each split with the split size."""
    return (split.groupBy("split")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.percentile_approx("roll_on_time_7", 0.5, accuracy)
                 .cast("double").alias("median_estimate")))


def _check_two_classes(df: DataFrame, label_col: str, what: str) -> tuple[int, int]:
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.coalesce(F.sum(F.col(label_col)), F.lit(0)).alias("pos")).first()
    n, pos = int(row["n"]), int(row["pos"])
    if pos == 0 or pos == n:
        raise OneClassLabelsError(
            f"{what} labels hold one class only ({n} rows, {pos} positive)")
    return n, pos


def fit_late_model(train: DataFrame, label_col: str = "label",
                   max_iter: int = MAX_ITER, tol: float = TOLERANCE) -> PipelineModel:
    """Logistic regression on the six unscaled inputs with the C = 1 penalty.

    The narrowed training rows are persisted (memory, spilling to disk) for
    the optimizer's repeated passes and released afterwards.
    """
    data = (train.select(*MODEL_INPUTS, F.col(label_col).cast("double").alias(label_col))
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        n, _ = _check_two_classes(data, label_col, "training")
        assembler = VectorAssembler(inputCols=MODEL_INPUTS, outputCol="features",
                                    handleInvalid="error")
        lr = LogisticRegression(featuresCol="features", labelCol=label_col,
                                family="binomial", fitIntercept=True, standardization=False,
                                elasticNetParam=0.0, regParam=1.0 / n,
                                maxIter=max_iter, tol=tol)
        return Pipeline(stages=[assembler, lr]).fit(data)
    finally:
        data.unpersist()


def coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per term: intercept and the six input weights."""
    lr = model.stages[-1]
    rows = [("intercept", float(lr.intercept))]
    rows += [(name, float(w)) for name, w in zip(MODEL_INPUTS, lr.coefficients.toArray())]
    schema = StructType([StructField("term", StringType()),
                         StructField("coefficient", DoubleType())])
    return spark.createDataFrame(rows, schema)


def score(model: PipelineModel, df: DataFrame,
          threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """Add the class-1 ``probability`` and ``prediction`` (1 when >= threshold)."""
    scored = model.transform(df)
    return (scored.withColumn("probability", vector_to_array("probability")[1])
            .drop("features", "rawPrediction", "prediction")
            .withColumn("prediction",
                        F.when(F.col("probability") >= threshold, F.lit(1)).otherwise(F.lit(0))))


def roc_auc(scored: DataFrame, label_col: str = "label", score_col: str = "probability",
            require_two_classes: bool = True) -> DataFrame:
    """Exact ROC AUC (ties count half, no binning) with the row and positive counts.

    MLlib's binary metrics sort the distinct scores across the cluster and
    accumulate the curve per partition, so no single task sees all rows.
    """
    spark = scored.sparkSession
    data = (scored.select(F.col(score_col).cast("double").alias("score"),
                          F.col(label_col).cast("double").alias("label"))
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        counts = data.agg(F.count(F.lit(1)).alias("n"),
                          F.coalesce(F.sum("label"), F.lit(0.0)).alias("pos")).first()
        n, pos = int(counts["n"]), int(counts["pos"])
        auc = None
        if 0 < pos < n:
            evaluator = BinaryClassificationEvaluator(rawPredictionCol="score",
                                                      labelCol="label",
                                                      metricName="areaUnderROC", numBins=0)
            auc = float(evaluator.evaluate(data))
    finally:
        data.unpersist()
    if auc is None and require_two_classes:
        raise OneClassLabelsError(f"test labels hold one class only ({n} rows, {pos} positive)")
    schema = StructType([StructField("auc", DoubleType()), StructField("test_rows", LongType()),
                         StructField("positives", LongType())])
    return spark.createDataFrame([(auc, n, pos)], schema)


def with_label_date(features: DataFrame) -> DataFrame:
    """Dated model rows with ``known_on``, the day of the last row their label looks at."""
    return (features.withColumn("known_on", F.lead("date", HORIZON).over(supplier_order()))
            .where("date is not null").select("date", "known_on", "target_late", *MODEL_INPUTS))


def fit_late_models(rows: DataFrame, months: list[dt.date], label_col: str = "target_late",
                    max_iter: int = MAX_ITER, tol: float = TOLERANCE) -> np.ndarray:
    """The intercept and weights that :func:`fit_late_model` finds, for many months at once.

    A month's model is trained on the rows with ``known_on`` before it, which must hold
    both classes.  Newton's method needs the loss, gradient and curvature of each model;
    one pass over ``rows`` adds them up for all months, and a handful of passes suffice.
    """
    data = rows.where("known_on is not null").select(
        F.unix_date("known_on").alias("known_on"), F.col(label_col).cast("double"),
        *[F.col(name).cast("double") for name in MODEL_INPUTS])
    first_days = np.array([(month - dt.date(1970, 1, 1)).days for month in months])
    size = len(MODEL_INPUTS) + 1
    upper = np.triu_indices(size)
    penalty = np.diag([0.0] + [1.0] * (size - 1))

    def totals(models: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Per model: loss, gradient and the upper half of the curvature, without penalty."""
        starts = first_days[models]

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(starts), 1 + size + len(upper[0])))
            for batch in batches:
                known, late, *inputs = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
                order = np.argsort(known, kind="stable")
                late, x = late[order], np.stack([np.ones(len(late)), *inputs])[:, order]
                products = x[upper[0]] * x[upper[1]]
                for sums, own, end in zip(total, weights, np.searchsorted(known[order], starts)):
                    margin = own @ x[:, :end]
                    odds = 1.0 + np.exp(-np.maximum(margin, -700.0))
                    chance = 1.0 / odds
                    sums[0] += np.log(odds).sum() + (1.0 - late[:end]) @ margin
                    sums[1:1 + size] += x[:, :end] @ (chance - late[:end])
                    sums[1 + size:] += products[:, :end] @ (chance - chance * chance)
            place = np.indices(total.shape, np.int32).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([*map(pa.array, place), pa.array(total.ravel())],
                                             names=["model", "term", "value"])

        result = np.zeros((len(starts), 1 + size + len(upper[0])))
        for place, term, value in (data.mapInArrow(add_up, "model int, term int, value double")
                                   .groupBy("model", "term").agg(F.sum("value")).collect()):
            result[place, term] = value
        if not np.isfinite(result).all():
            raise ValueError("model inputs and labels must be finite numbers")
        return result

    fitted, steps = np.zeros((len(months), size)), np.zeros((len(months), size))
    least = np.full(len(months), np.inf)
    open_models = np.arange(len(months))
    for _ in range(max_iter):
        if not len(open_models):
            break
        tried = fitted[open_models] + steps[open_models]
        unfinished = []
        for k, weights, total in zip(open_models, tried, totals(open_models, tried)):
            loss = total[0] + 0.5 * weights @ penalty @ weights
            if loss > least[k]:
                steps[k] /= 2
                unfinished.append(k)
                continue
            gradient = total[1:1 + size] + penalty @ weights
            curvature = np.zeros((size, size))
            curvature[upper] = total[1 + size:]
            curvature = curvature + np.triu(curvature, 1).T + penalty
            # Inputs differ by orders of magnitude, so the system is solved in units of its diagonal.
            unit = 1.0 / np.sqrt(np.diag(curvature))
            step = -unit * np.linalg.solve(curvature * np.outer(unit, unit), unit * gradient)
            fitted[k], steps[k], least[k] = weights, step, loss
            if -gradient @ step > tol * loss:
                unfinished.append(k)
            else:
                fitted[k] += step
        open_models = np.array(unfinished, int)
    return fitted


def monthly_backtest(rows: DataFrame, parallelism: int = 4) -> DataFrame:
    """Ranking quality of each month's rows under a model fitted on what was known before.

    ``rows`` come from :func:`with_label_date` and are read several times, so they
    should be stored.  All months are fitted and scored together; ``parallelism``
    of them are ranked at a time.
    """
    def by_month(day: str) -> list:
        return (rows.where(F.col(day).isNotNull()).groupBy(F.trunc(day, "month").alias("month"))
                .agg(F.count("*").alias("n"), F.sum("target_late").alias("late"))
                .orderBy("month").collect())

    known, tests = by_month("known_on"), by_month("date")

    def before(month: dt.date) -> tuple[int, int]:
        past = [k for k in known if k["month"] < month]
        return sum(k["n"] for k in past), sum(k["late"] for k in past)

    trained = {t["month"]: before(t["month"]) for t in tests}
    months = [t["month"] for t in tests
              if 0 < trained[t["month"]][1] < trained[t["month"]][0] and 0 < t["late"] < t["n"]]
    models = rows.sparkSession.createDataFrame(
        [(month, *weights.tolist()) for month, weights in zip(months, fit_late_models(rows, months))],
        ", ".join(["month date", "intercept double", *[f"w_{name} double" for name in MODEL_INPUTS]]))
    margin = sum((F.col(f"w_{name}") * F.col(name) for name in MODEL_INPUTS), F.col("intercept"))
    scored = (rows.withColumn("month", F.trunc("date", "month")).join(F.broadcast(models), "month")
              .select("month", "target_late", (1 / (1 + F.exp(-margin))).alias("probability"))
              .persist(StorageLevel.MEMORY_AND_DISK))

    def backtest(test) -> tuple:
        month, auc = test["month"], None
        if month in months:
            auc = roc_auc(scored.where(F.col("month") == month), "target_late").first()["auc"]
        return month, trained[month][0], test["n"], test["late"] / test["n"], auc

    try:
        with ThreadPool(parallelism) as pool:
            results = pool.map(backtest, tests, chunksize=1)
    finally:
        scored.unpersist()
    return rows.sparkSession.createDataFrame(
        results, "month_start date, train_rows long, test_rows long, late_share double, auc double")


def classification_report(scored: DataFrame, label_col: str = "label",
                          pred_col: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and averages.

    One aggregation produces the confusion counts; the report rows are
    expressions over that single row.  An undefined ratio is 0.
    """
    y, p = F.col(label_col), F.col(pred_col)

    def count_if(cond):
        return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0))

    conf = scored.agg(
        count_if((y == 0) & (p == 0)).alias("tp0"), count_if((y == 1) & (p == 1)).alias("tp1"),
        count_if(p == 0).alias("pred0"), count_if(p == 1).alias("pred1"),
        count_if(y == 0).alias("act0"), count_if(y == 1).alias("act1"),
        F.count(F.lit(1)).alias("n"))

    def cls(c):
        prec = exprs.ratio_or_zero(f"tp{c}", f"pred{c}")
        rec = exprs.ratio_or_zero(f"tp{c}", f"act{c}")
        return prec, rec, exprs.ratio_or_zero(2 * prec * rec, prec + rec)

    (p0, r0, f0), (p1, r1, f1) = cls(0), cls(1)
    s0, s1, n = F.col("act0"), F.col("act1"), F.col("n")

    def entry(name, prec, rec, f, support):
        return F.struct(F.lit(name).alias("entry"), prec.cast("double").alias("precision"),
                        rec.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        support.cast("bigint").alias("support"))

    def weighted(a, b):
        return exprs.ratio_or_zero(a * s0 + b * s1, n)

    rows = F.array(
        entry("0", p0, r0, f0, s0),
        entry("1", p1, r1, f1, s1),
        entry("accuracy", F.lit(None), F.lit(None), exprs.ratio_or_zero(
            F.col("tp0") + F.col("tp1"), n), n),
        entry("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        entry("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), n),
    )
    return conf.select(F.explode(rows).alias("r")).select("r.*")


def fixed_risk_score(roll_on_time: str = "roll_on_time_7"):
    """A model-free stand-in risk score: one minus the rolling on-time share."""
    return F.lit(1.0) - F.round(F.col(roll_on_time), 6)


def latest_supplier_rows(features: DataFrame) -> DataFrame:
    """Each non-NULL supplier's feature row with the greatest non-NULL date."""
    dated = features.where(F.col("supplier_id").isNotNull() & F.col("date").isNotNull())
    latest = dated.groupBy("supplier_id").agg(
        F.max_by(F.struct("date", *MODEL_INPUTS), "date").alias("r"))
    return latest.select("supplier_id", "r.*")


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


# Equivalent SQL (DuckDB) built on the feature table's SQL.
def temporal_split_sql(features_sql: str, quantile: float = SPLIT_QUANTILE) -> str:
    return f"""
WITH f AS ({features_sql}),
d AS (SELECT *, date_diff('day', DATE '1970-01-01', date) AS dn FROM f WHERE date IS NOT NULL),
c AS (SELECT quantile_cont(dn, {quantile}) AS cut FROM d)
SELECT d.*, CASE WHEN d.dn <= c.cut THEN 'train' ELSE 'test' END AS split,
       CAST(DATE '1970-01-01' + CAST(floor(c.cut) AS INTEGER) AS DATE) AS cut_date
FROM d, c
"""


def label_fallback_sql(features_sql: str) -> str:
    return f"""
WITH s AS ({temporal_split_sql(features_sql)}),
k AS (SELECT split, count(DISTINCT target_late) AS classes, median(roll_on_time_7) AS m
      FROM s GROUP BY split)
SELECT s.*,
       CASE WHEN k.classes < 2
            THEN CASE WHEN round(s.roll_on_time_7, {LABEL_DECIMALS}) < round(k.m, {LABEL_DECIMALS})
                      THEN 1 ELSE 0 END
            ELSE s.target_late END AS label,
       k.classes < 2 AS fallback
FROM s JOIN k USING (split)
"""


def fixed_score_auc_sql(features_sql: str) -> str:
    return f"""
WITH t AS (SELECT label, 1.0 - round(roll_on_time_7, 6) AS score
           FROM ({label_fallback_sql(features_sql)}) WHERE split = 'test'),
g AS (SELECT score, sum(label) AS pos, sum(1 - label) AS neg FROM t GROUP BY score),
c AS (SELECT pos, neg,
             coalesce(sum(neg) OVER (ORDER BY score
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM g),
tot AS (SELECT count(*) AS n, coalesce(sum(label), 0) AS p FROM t)
SELECT CASE WHEN tot.p > 0 AND tot.p < tot.n
            THEN (SELECT sum(pos * (below + 0.5 * neg)) FROM c)
                 / (CAST(tot.p AS DOUBLE) * CAST(tot.n - tot.p AS DOUBLE)) END AS auc,
       CAST(tot.n AS BIGINT) AS test_rows, CAST(tot.p AS BIGINT) AS positives
FROM tot
"""


def fixed_score_report_sql(features_sql: str) -> str:
    return f"""
WITH t AS (SELECT label,
                  CASE WHEN 1.0 - round(roll_on_time_7, 6) >= {DECISION_THRESHOLD}
                       THEN 1 ELSE 0 END AS pred
           FROM ({label_fallback_sql(features_sql)}) WHERE split = 'test'),
c AS (SELECT count(*) FILTER (WHERE label = 0 AND pred = 0) AS tp0,
             count(*) FILTER (WHERE label = 1 AND pred = 1) AS tp1,
             count(*) FILTER (WHERE pred = 0) AS pred0,
             count(*) FILTER (WHERE pred = 1) AS pred1,
             count(*) FILTER (WHERE label = 0) AS act0,
             count(*) FILTER (WHERE label = 1) AS act1,
             count(*) AS n FROM t),
m AS (SELECT *,
             CASE WHEN pred0 > 0 THEN tp0 / pred0 ELSE 0 END AS p0,
             CASE WHEN act0 > 0 THEN tp0 / act0 ELSE 0 END AS r0,
             CASE WHEN pred1 > 0 THEN tp1 / pred1 ELSE 0 END AS p1,
             CASE WHEN act1 > 0 THEN tp1 / act1 ELSE 0 END AS r1 FROM c),
f AS (SELECT *,
             CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0,
             CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1 FROM m)
SELECT '0' AS entry, p0 AS precision, r0 AS recall, f0 AS f1, act0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, act1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n > 0 THEN (tp0 + tp1) / n ELSE 0 END, n
  FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg',
  CASE WHEN n > 0 THEN (p0 * act0 + p1 * act1) / n ELSE 0 END,
  CASE WHEN n > 0 THEN (r0 * act0 + r1 * act1) / n ELSE 0 END,
  CASE WHEN n > 0 THEN (f0 * act0 + f1 * act1) / n ELSE 0 END, n FROM f
"""


TEMPORAL_SPLIT_SQL = f"""
SELECT supplier_id, date, split, cut_date FROM ({temporal_split_sql(SUPPLIER_FEATURES_SQL)})
"""
LABEL_FALLBACK_SQL = f"""
SELECT supplier_id, date, split, label, fallback
FROM ({label_fallback_sql(SUPPLIER_FEATURES_SQL)})
"""
FIXED_SCORE_AUC_SQL = fixed_score_auc_sql(SUPPLIER_FEATURES_SQL)
FIXED_SCORE_REPORT_SQL = fixed_score_report_sql(SUPPLIER_FEATURES_SQL)
