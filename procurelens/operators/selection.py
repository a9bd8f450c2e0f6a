"""Exact order statistics of a numeric column without gathering its values.

Spark's exact ``percentile`` merges a map of every distinct value into one
task, which is unbounded for a double column.  Here each round is one
aggregation returning at most ``buckets`` counts: the values still in play
are cut into equal-width buckets, the bucket holding the wanted rank is
kept, and rows of other buckets are left behind with their counts.  Once
the values in play have few distinct values, their (value, count) pairs
are read and the rank is found exactly.  A value shared by a third of all
rows is just one pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1024
FEW_DISTINCT = 10_000
MAX_ROUNDS = 64


def _kth_in(values: DataFrame, k: int, buckets: int, few: int) -> float:
    """The k-th smallest (0-based) of the single column ``v`` of ``values``."""
    v = F.col("v")
    row = values.agg(F.min(v).alias("lo"), F.max(v).alias("hi"),
                     F.approx_count_distinct(v).alias("d")).first()
    lo, hi = row["lo"], row["hi"]
    for _ in range(MAX_ROUNDS):
        if lo == hi:
            return lo
        if row is not None and row["d"] <= few:
            pairs = (values.groupBy("v").agg(F.count(F.lit(1)).alias("n"))
                     .orderBy("v").collect())
            seen = 0
            for p in pairs:
                seen += p["n"]
                if seen > k:
                    return p["v"]
            raise ValueError("rank beyond the values in play")
        width = (hi - lo) / buckets
        bucket: Column = F.least(F.floor((v - F.lit(lo)) / F.lit(width)).cast("int"),
                                 F.lit(buckets - 1))
        counts = (values.groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("n"))
                  .orderBy("b").collect())
        below = 0
        for c in counts:
            if below + c["n"] > k:
                chosen = c["b"]
                break
            below += c["n"]
        k -= below
        values = values.where(bucket == chosen)
        row = values.agg(F.min(v).alias("lo"), F.max(v).alias("hi"),
                         F.approx_count_distinct(v).alias("d")).first()
        lo, hi = row["lo"], row["hi"]
    raise ValueError("selection did not converge")


def kth_smallest(df: DataFrame, column: str, k: int, buckets: int = BUCKETS,
                 few: int = FEW_DISTINCT) -> float:
    """Exact k-th smallest non-NULL value (0-based) of ``column``."""
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    return _kth_in(values, k, buckets, few)


def exact_median(df: DataFrame, column: str, buckets: int = BUCKETS,
                 few: int = FEW_DISTINCT) -> float | None:
    """Exact median of the non-NULL values: the middle one, or the mean of the two."""
    n = df.where(F.col(column).isNotNull()).count()
    if n == 0:
        return None
    low = kth_smallest(df, column, (n - 1) // 2, buckets, few)
    if n % 2:
        return low
    return (low + kth_smallest(df, column, n // 2, buckets, few)) / 2.0
