"""Sparse rule ensemble that scores text quality.

Small regression trees are boosted on labelled text statistics.  Every path
from a root to a node is a conjunction of thresholds, that is, a rule.  A
logistic model with an L1 penalty weighs the rules and drops most of them;
what is left compiles to one Spark column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm.quality_rules import Rule, Threshold, cut_points, rule_covers, rule_expression
from procurelens.llm.samples import fold, labelled_sample
from procurelens.llm.text_stats import SHARES, with_text_stats


@dataclass
class RuleEnsemble:
    """An intercept and weighted rules; the score is the logistic of their sum."""

    intercept: float
    rules: list[tuple[float, Rule]]

    def expression(self) -> Column:
        total = F.lit(float(self.intercept))
        for weight, rule in self.rules:
            total = total + F.when(rule_expression(rule), float(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _split(stats: dict[str, np.ndarray], residual: np.ndarray, live: np.ndarray,
           least: int) -> Threshold | None:
    """The threshold that best explains the residuals of the ``live`` rows."""
    best, found = 1e-9, None
    target = residual[live]
    base = target.sum() ** 2 / len(target)
    for column, values in stats.items():
        cuts = cut_points(values[live], 24)
        if not len(cuts):
            continue
        place = np.searchsorted(cuts, values[live], "left")
        low = np.cumsum(np.bincount(place, target, len(cuts) + 1))[:-1]
        size = np.cumsum(np.bincount(place, minlength=len(cuts) + 1))[:-1]
        rest = len(target) - size
        gain = np.where(np.minimum(size, rest) >= least,
                        low ** 2 / np.maximum(size, 1)
                        + (target.sum() - low) ** 2 / np.maximum(rest, 1) - base, 0)
        if gain.max() > best:
            best, found = gain.max(), Threshold(column, True, float(cuts[gain.argmax()]))
    return found


def _tree_paths(stats: dict[str, np.ndarray], residual: np.ndarray, depth: int,
                least: int) -> list[tuple[Rule, np.ndarray, bool]]:
    """Paths of one tree: the rule, the rows it covers and whether it ends in a leaf."""
    paths, open_nodes = [], [((), np.ones(len(residual), bool))]
    while open_nodes:
        rule, live = open_nodes.pop()
        cut = (_split(stats, residual, live, least)
               if len(rule) < depth and live.sum() >= 2 * least else None)
        if rule:
            paths.append((rule, live, cut is None))
        if cut:
            above = cut.covers(stats)
            open_nodes += [((*rule, cut), live & above),
                           ((*rule, Threshold(cut.column, False, cut.value)), live & ~above)]
    return paths


def _lasso(covers: np.ndarray, good: np.ndarray, penalty: float,
           steps: int = 400) -> tuple[float, np.ndarray]:
    """Logistic weights with an L1 penalty, by accelerated proximal gradient."""
    x = np.column_stack([np.ones(len(good)), covers])
    rate = 4 * len(good) / max(np.linalg.norm(x, 2) ** 2, 1e-9)
    weights = ahead = np.zeros(x.shape[1])
    momentum = 1.0
    for _ in range(steps):
        gradient = x.T @ (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - good) / len(good)
        step = ahead - rate * gradient
        step[1:] = np.sign(step[1:]) * np.maximum(np.abs(step[1:]) - rate * penalty, 0)
        momentum, last = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2, momentum
        ahead, weights = step + (last - 1) / momentum * (step - weights), step
    return float(weights[0]), weights[1:]


def fit_rule_ensemble(stats: dict[str, np.ndarray], good: np.ndarray, trees: int = 12,
                      depth: int = 3, penalty: float = 0.001) -> RuleEnsemble:
    """Fit on labelled statistics; without two classes the score is their constant share."""
    stats = {name: np.asarray(values, float) for name, values in stats.items()}
    good = np.asarray(good, float)
    share = (good.sum() + 0.5) / (len(good) + 1)
    if len(np.unique(good)) < 2:
        return RuleEnsemble(float(np.log(share / (1 - share))), [])
    least, margin, rules = max(2, len(good) // 500), np.zeros(len(good)), {}
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        for rule, live, leaf in _tree_paths(stats, good - chance, depth, least):
            rules[frozenset(rule)] = rule
            if leaf:
                slope = (chance[live] * (1 - chance[live])).sum()
                margin[live] += 0.5 * (good - chance)[live].sum() / (slope + 1)
    covers = np.column_stack([rule_covers(rule, stats) for rule in rules.values()]).astype(float)
    intercept, weights = _lasso(covers, good, penalty)
    return RuleEnsemble(intercept, [(w, r) for w, r in zip(weights, rules.values()) if w])


def score_quality(documents: DataFrame, model: RuleEnsemble, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` of every whole text.

    Null and empty texts are scored as texts without words.  Repeated rows stay
    repeated; columns other than ``doc_id`` and ``text`` are not read.
    """
    scored = with_text_stats(documents, "doc_id").withColumn("score", model.expression())
    return scored.select("doc_id", "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def score_documents(spark: SparkSession, data_dir: str, sample: int = 6000) -> DataFrame:
    """Quality score of every row of ``documents``, learned from ``labels.quality``.

    One fold in five is held out of the fit, which reads at most ``sample``
    labelled documents.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(fold("doc_id", 5) != 0)
    chosen = labelled_sample(documents, labels, "quality", sample)
    rows = with_text_stats(chosen, "doc_id", "label").toPandas().sort_values("doc_id")
    model = fit_rule_ensemble({name: rows[name].to_numpy() for name in SHARES},
                              rows["label"].to_numpy() == 1)
    scored = score_quality(documents, model)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"),
                         "score", "predicted")
