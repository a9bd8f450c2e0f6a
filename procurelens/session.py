"""Session construction and shared storage locations.

Jobs that persist intermediate or final tables write them below the shared
folder the cluster names in ``spark.checkpoint.dir``.  A session started in
local mode without that setting gets a fresh private folder, so tests and
single-machine runs work without configuration; on a cluster the setting is
required, because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Settings every job relies on: adaptive execution re-plans joins and
# coalesces partitions from measured sizes, and splits skewed join
# partitions (one supplier can hold a large share of all shipments).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "procurelens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one locally.

    The folder is read from ``spark.checkpoint.dir`` (or the context's
    checkpoint directory).  Only a local-mode session without either gets a
    new temporary folder; a cluster session without one is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="procurelens-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), "procurelens", *parts])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A path below the checkpoint folder that no earlier run used."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that Spark resolves it to."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Within the block, Spark deletes a query's shuffle files as soon as the query ends.

    For results that are computed once.  Without it these files stay until the Spark
    driver collects garbage, so a job of many steps fills the disks.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def collect_once(df: DataFrame) -> list[Row]:
    """The rows of a small result that is not computed again."""
    with shuffles_dropped(df.sparkSession):
        return df.select("*").collect()


def materialize(df):
    """Cut a DataFrame's lineage with a reliable checkpoint in the shared folder.

    Used before a result is read several times (e.g. features that are split,
    counted, fitted and scored), so executors lost later recompute from the
    checkpoint instead of from the raw tables.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
