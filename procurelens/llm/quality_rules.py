"""Learned decision list that keeps or rejects documents by their statistics.

Sequential covering learns one rule after another.  A rule is a conjunction of
thresholds such as ``repeat_share > 0.31 AND n_words <= 900``.  It is grown on
two thirds of the labelled rows, one threshold at a time, by information gain;
then its last thresholds are pruned while that does not hurt on the other
third.  Rows that a rule covers leave the set before the next one is learned.
The finished list is a single Spark ``CASE WHEN``, evaluated in order.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm.samples import fold, labelled_sample
from procurelens.llm.text_stats import COUNTS, SHARES, with_text_stats


@dataclass(frozen=True)
class Threshold:
    """``column > value`` or, with ``above`` unset, ``column <= value``."""

    column: str
    above: bool
    value: float

    def covers(self, stats: dict[str, np.ndarray]) -> np.ndarray:
        return (stats[self.column] > self.value) == self.above

    def expression(self) -> Column:
        column = F.col(self.column)
        return column > self.value if self.above else column <= self.value

    def __str__(self) -> str:
        return f"{self.column} {'>' if self.above else '<='} {self.value:.6g}"


Rule = tuple[Threshold, ...]


def rule_covers(rule: Rule, stats: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([t.covers(stats) for t in rule])


def rule_expression(rule: Rule) -> Column:
    expression = rule[0].expression()
    for threshold in rule[1:]:
        expression = expression & threshold.expression()
    return expression


def cut_points(values: np.ndarray, most: int = 48) -> np.ndarray:
    """Midpoints between neighbouring quantiles of ``values``."""
    levels = np.unique(np.quantile(values, np.linspace(0, 1, most + 1)))
    return (levels[1:] + levels[:-1]) / 2


def _grow(stats: dict[str, np.ndarray], bad: np.ndarray, most: int) -> Rule:
    rule: Rule = ()
    live = np.ones(len(bad), bool)
    while len(rule) < most and bad[live].any() and not bad[live].all():
        hits, total = bad[live].sum(), live.sum()
        best, found = 0.0, None
        for column, values in stats.items():
            for cut in cut_points(values[live]):
                upper = live & (values > cut)
                for above, side in ((True, upper), (False, live & ~upper)):
                    p, n = bad[side].sum(), side.sum()
                    gain = p * (math.log(p / n) - math.log(hits / total)) if p else 0.0
                    if gain > best + 1e-9:
                        best, found = gain, (Threshold(column, above, float(cut)), side)
        if found is None:
            break
        rule, live = (*rule, found[0]), found[1]
    return rule


def _worth(rule: Rule, stats: dict[str, np.ndarray], bad: np.ndarray) -> float:
    covered = rule_covers(rule, stats)
    p, n = bad[covered].sum(), (~bad[covered]).sum()
    return (p - n) / (p + n) if p + n else -1.0


def learn_decision_list(stats: dict[str, np.ndarray], bad: np.ndarray, max_rules: int = 12,
                        max_thresholds: int = 4, min_precision: float = 0.9,
                        min_covered: int = 3) -> list[Rule]:
    """Rules that cover the ``bad`` rows, best first; empty when none is precise enough."""
    rules: list[Rule] = []
    stats = {name: np.asarray(values, float) for name, values in stats.items()}
    bad = np.asarray(bad, bool)
    grow_part = np.arange(len(bad)) % 3 != 2
    live = np.ones(len(bad), bool)
    while len(rules) < max_rules and bad[live].any():
        grow, prune = live & grow_part, live & ~grow_part
        rule = _grow({k: v[grow] for k, v in stats.items()}, bad[grow], max_thresholds)
        if not rule:
            break
        held = {k: v[prune] for k, v in stats.items()}
        while len(rule) > 1 and _worth(rule[:-1], held, bad[prune]) >= _worth(rule, held, bad[prune]):
            rule = rule[:-1]
        covered = live & rule_covers(rule, stats)
        if covered.sum() < min_covered or bad[covered].mean() < min_precision:
            break
        rules.append(rule)
        live &= ~covered
    return rules


def verdict(rules: list[Rule]) -> Column:
    """1-based number of the first rule that rejects the row, null when none does."""
    if not rules:
        return F.lit(None).cast("int")
    expression = F.when(rule_expression(rules[0]), 1)
    for number, rule in enumerate(rules[1:], 2):
        expression = expression.when(rule_expression(rule), number)
    return expression


def fit_quality_rules(documents: DataFrame, labels: DataFrame, sample: int = 6000) -> list[Rule]:
    """Learn the list from ``labels.quality`` of at most ``sample`` labelled documents."""
    chosen = labelled_sample(documents, labels, "quality", sample)
    rows = with_text_stats(chosen, "doc_id", "label").toPandas().sort_values("doc_id")
    return learn_decision_list({name: rows[name].to_numpy() for name in SHARES},
                               rows["label"].to_numpy() == 0)


def apply_quality_rules(documents: DataFrame, rules: list[Rule], min_words: int = 10,
                        max_repeat_percent: int = 20) -> DataFrame:
    """One row per document: its counts, the fixed base test and the learned verdict.

    ``base_failed`` marks texts of fewer than ``min_words`` words, or with more
    than ``max_repeat_percent`` percent of their words in repeated five-word
    windows.  ``kept`` is false for those and for texts that a learned rule
    rejects; ``rejected_by`` then holds the rule's number.  Null and empty
    texts have no words and fail the base test.  Repeated rows stay repeated;
    columns other than ``doc_id`` and ``text`` are not read.
    """
    stats = with_text_stats(documents, "doc_id")
    return (stats
            .withColumn("base_failed", (F.col("n_words") < min_words)
                        | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
            .withColumn("rejected_by", verdict(rules))
            .select("doc_id", *COUNTS, "base_failed",
                    (~F.col("base_failed") & F.col("rejected_by").isNull()).alias("kept"),
                    "rejected_by"))


def screen_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or reject every row of ``documents`` by rules learned from ``labels``."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(fold("doc_id", 5) != 0)
    return apply_quality_rules(documents, fit_quality_rules(documents, labels))
