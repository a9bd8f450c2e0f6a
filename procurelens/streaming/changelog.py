"""Streaming sources and sinks shared by the maintained KPIs.

Raw tables arrive as Parquet files in a landing folder and are read as a
stream with their declared schema, oldest files first.  Aggregating queries
run in update mode without a watermark, so no row is dropped for lateness:
a row arriving months late still updates its own month.  Each micro-batch's updated
groups are written to ``changelog/batch=<id>``; a replayed batch (after a
failure) overwrites its own folder, which makes the sink exactly-once.
Readers take, per key, the row of the newest batch.  Every sixteenth batch also
stores that state as a snapshot, so later reads start there and their cost does
not grow with the stream's age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from procurelens.operators.upsert import VersionedTable
from procurelens.session import path_exists

BATCH_COLUMN = "batch"
SNAPSHOT_EVERY = 16
BATCH_BYTES = 256 << 20


def read_stream(spark: SparkSession, landing_dir: str, schema: StructType,
                batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream the Parquet files of ``landing_dir`` (oldest first) with ``schema``.

    Files are taken in arrival order, ``batch_bytes`` per micro-batch, so that
    many small files do not cost a micro-batch each few; order within a micro-batch
    does not affect any maintained aggregate.
    """
    return (spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(landing_dir))


class ChangelogWriter:
    """``foreachBatch`` sink writing each micro-batch's rows under its batch id.

    With ``keys``, rows replace earlier ones of the same key and snapshots are kept.
    """

    def __init__(self, state_dir: str, keys: list[str] | None = None):
        self.state_dir, self.keys = state_dir.rstrip("/"), keys

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(
            f"{self.state_dir}/changelog/{BATCH_COLUMN}={batch_id:012d}")
        if self.keys and (batch_id + 1) % SNAPSHOT_EVERY == 0:
            spark = batch.sparkSession
            snapshot = _snapshot(spark, self.state_dir)
            if snapshot.current_version() <= batch_id:
                snapshot.commit(read_latest(spark, self.state_dir, self.keys, batch.schema),
                                batch_id + 1)


def _snapshot(spark: SparkSession, state_dir: str) -> VersionedTable:
    """State after as many batches as its version says."""
    return VersionedTable(spark, f"{state_dir}/snapshot")


def run_until_caught_up(df: DataFrame, state_dir: str, on_batch,
                        output_mode: str = "update") -> None:
    """Process everything available now, keeping progress and state in ``state_dir``.

    Offsets, aggregation state and commits live in ``state_dir/checkpoint``;
    a later call (or a restart after a failure) resumes from there.  Each
    micro-batch goes to ``on_batch(batch, batch_id)``, such as a :class:`ChangelogWriter`.
    """
    query = (df.writeStream.outputMode(output_mode)
             .foreachBatch(on_batch)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_log(spark: SparkSession, state_dir: str, schema: StructType) -> DataFrame:
    """All rows logged so far."""
    path = f"{state_dir}/changelog"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_latest(spark: SparkSession, state_dir: str, keys: list[str],
                schema: StructType) -> DataFrame:
    """Current value of every key: its row from the newest batch that updated it."""
    logged = StructType([*schema.fields, StructField(BATCH_COLUMN, LongType())])
    log = read_log(spark, state_dir, logged)
    snapshot = _snapshot(spark, state_dir)
    stored = snapshot.read()
    if stored is not None:
        log = (log.where(F.col(BATCH_COLUMN) >= snapshot.current_version())
               .unionByName(stored.withColumn(BATCH_COLUMN, F.lit(-1).cast("bigint"))))
    values = [f.name for f in schema.fields if f.name not in keys and f.name != BATCH_COLUMN]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("r"))
    return latest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in values])


def append_stream(stream: DataFrame, target_dir: str, checkpoint_dir: str) -> None:
    """Append a stream to a Parquet table exactly once (file sink with metadata log)."""
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("path", target_dir)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
