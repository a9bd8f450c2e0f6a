"""Exact order statistics by histogram rounds equal the sorted-list answer."""

import random

import pytest

from procurelens.operators.selection import exact_median, kth_smallest


@pytest.mark.parametrize("seed", [1, 2])
def test_kth_smallest_and_median_match_sorting(spark, seed):
    rnd = random.Random(seed)
    values = [rnd.choice([rnd.random(), 1.0, 0.0, rnd.randint(0, 7) / 7]) for _ in range(3001)]
    values += [0.5] * 1500  # one value holding a third of the rows
    df = spark.createDataFrame([(v,) for v in values], "x double")
    ordered = sorted(values)
    for k in (0, 1, 2000, 2250, len(values) - 1):
        assert kth_smallest(df, "x", k, buckets=8, few=16) == ordered[k]
    n = len(ordered)
    want = ordered[n // 2] if n % 2 else (ordered[n // 2 - 1] + ordered[n // 2]) / 2
    assert exact_median(df, "x", buckets=8, few=16) == want
    assert exact_median(df.limit(4500), "x", buckets=8, few=16) is not None


def test_median_of_nothing_is_null(spark):
    assert exact_median(spark.createDataFrame([(None,)], "x double"), "x") is None
