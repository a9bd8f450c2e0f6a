"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """A row's fold: the CRC-32 of its key as text, modulo ``folds`` (0 for a null key)."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, limit: int,
                    key: str = "doc_id") -> DataFrame:
    """``key``, ``text`` and ``label`` of at most ``limit`` labelled documents.

    Rows are chosen by the hash of their key, so a rerun takes the same ones.
    The chosen keys are broadcast: there are never more than ``limit``.  Of documents
    that share a key, the one with the least text stands for all.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
              .select(key, F.col(label).alias("label"))
              .orderBy(F.xxhash64(key), key, "label").limit(limit))
    return (documents.select(key, "text").join(F.broadcast(chosen), key)
            .groupBy(key, "label").agg(F.min("text").alias("text")).select(key, "text", "label"))
