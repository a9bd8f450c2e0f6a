"""Shared-folder handling and size-proven broadcasts."""

from pyspark.sql import functions as F

from procurelens.operators import joins
from procurelens.session import CHECKPOINT_CONF, checkpoint_root, materialize, work_path


def test_checkpoint_folder_comes_from_the_session(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get(CHECKPOINT_CONF).rstrip("/")
    assert work_path(spark, "a", "b") == f"{root}/procurelens/a/b"


def test_materialize_cuts_lineage_and_keeps_rows(spark):
    df = spark.range(100).withColumn("x", F.col("id") * 2)
    kept = materialize(df)
    assert sorted(r["x"] for r in kept.collect()) == [2 * i for i in range(100)]
    assert "Range" not in kept._jdf.queryExecution().optimizedPlan().toString()


