"""Keep a current-state table in which each key holds its latest arrived version.

Each merge appends the batch's latest rows as a new Parquet part; readers take
the latest version per key over all complete parts, so a merge costs what its
batch costs.  Every sixteenth part is a snapshot of the whole table, after which
older parts are no longer read.  A merge stopped midway leaves a part without
its ``_SUCCESS`` file, which readers ignore and the rerun overwrites.  Keeping the
latest row per key is idempotent, so replaying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, version: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    ``max_by`` aggregates partially on each partition before the shuffle,
    so a key with many versions never gathers all of them in one task.
    """
    others = [c for c in df.columns if c != key]
    return (df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(version)).alias("r"))
            .select(key, *[F.col(f"r.{c}").alias(c) for c in others]))


class VersionedTable:
    """A Parquet table kept in two alternating slots; the newest complete one is current.

    A commit overwrites the slot that does not hold the current version and
    then writes a small ``_VERSION`` marker into it.  Readers take the slot
    with the highest marked version, so a commit stopped before its marker
    is ignored, and storage stays at two copies of the table however many
    merges run.
    """

    SLOTS = ("slot=0", "slot=1")
    MARKER = "_VERSION"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._jpath = self._Path(self.path)
        self._fs = self._jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _slot_path(self, slot: str) -> str:
        return f"{self.path}/{slot}"

    def _marked_version(self, slot: str) -> int | None:
        base = self._Path(self._slot_path(slot))
        marker = self._Path(base, self.MARKER)
        if not (self._fs.exists(marker) and self._fs.exists(self._Path(base, "_SUCCESS"))):
            return None
        stream = self._fs.open(marker)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream))
            return int(reader.readLine().strip())
        finally:
            stream.close()

    def committed(self) -> list[tuple[int, str]]:
        """(version, slot) of every complete slot, oldest first."""
        found = [(v, slot) for slot in self.SLOTS
                 if (v := self._marked_version(slot)) is not None]
        return sorted(found)

    def current_version(self) -> int:
        done = self.committed()
        return done[-1][0] if done else 0

    def read(self) -> DataFrame | None:
        done = self.committed()
        return self.spark.read.parquet(self._slot_path(done[-1][1])) if done else None

    def commit(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as ``version`` into the slot not holding the current version."""
        done = self.committed()
        current_slot = done[-1][1] if done else self.SLOTS[1]
        target = self.SLOTS[0] if current_slot == self.SLOTS[1] else self.SLOTS[1]
        df.write.mode("overwrite").parquet(self._slot_path(target))
        out = self._fs.create(self._Path(self._slot_path(target), self.MARKER), True)
        try:
            out.write(bytearray(f"{version}\n".encode("ascii")))
        finally:
            out.close()


class LatestTable:
    """Latest version per key, stored as numbered Parquet parts."""

    SNAPSHOT_EVERY = 16

    def __init__(self, spark: SparkSession, path: str, key: str, version_col: str = "loaded_at"):
        self.spark, self.path = spark, path.rstrip("/")
        self.key, self.version_col = key, version_col

    def parts(self) -> list[tuple[int, str]]:
        """Number and path of the complete parts that make up the table."""
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        names = sorted((entry.getPath().getName() for entry in fs.listStatus(root)),
                       key=lambda name: int(name.rpartition("-")[2]))
        done = [name for name in names
                if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}/_SUCCESS"))]
        snapshots = [i for i, name in enumerate(done) if name.startswith("snapshot")]
        return [(int(name.rpartition("-")[2]), f"{self.path}/{name}")
                for name in done[snapshots[-1] if snapshots else 0:]]

    def read(self) -> DataFrame | None:
        parts = self.parts()
        if not parts:
            return None
        return latest_per_key(self.spark.read.parquet(*[path for _, path in parts]),
                              self.key, self.version_col)

    def merged_until(self):
        """The latest version merged so far; None for an empty table."""
        parts = self.parts()
        return (self.spark.read.parquet(*[path for _, path in parts])
                .agg(F.max(self.version_col)).first()[0]) if parts else None

    def merge(self, batch: DataFrame) -> None:
        parts = self.parts()
        number = parts[-1][0] + 1 if parts else 1
        kind = "delta"
        if number % self.SNAPSHOT_EVERY == 0:
            kind, batch = "snapshot", self.read().unionByName(batch)
        (latest_per_key(batch, self.key, self.version_col)
         .write.mode("overwrite").parquet(f"{self.path}/{kind}-{number}"))


def arrival_cuts(source: DataFrame, version_col: str, batches: int) -> list:
    """Upper bounds of ``batches`` arrival windows over ``version_col`` (approximate)."""
    if batches <= 1:
        return []
    qs = [i / batches for i in range(1, batches)]
    row = source.agg(F.percentile_approx(version_col, qs, 10_000).alias("q")).first()
    return sorted(set(row["q"] or []))


def upsert_by_arrival(spark: SparkSession, source: DataFrame, target_path: str, key: str,
                      version_col: str = "loaded_at", batches: int = 4) -> DataFrame:
    """Merge what arrived since the last call into ``target_path``, by ``key``.

    New are all rows of ``source`` from the last merged arrival on.  They are
    merged in up to ``batches`` arrival windows, so a run that stopped goes on
    where it ended, also when the source has grown meanwhile.
    """
    table = LatestTable(spark, target_path, key, version_col)
    done = table.merged_until()
    fresh = source if done is None else source.where(F.col(version_col) >= F.lit(done))
    bounds = [None, *arrival_cuts(fresh, version_col, batches), None]
    for low, high in zip(bounds[:-1], bounds[1:]):
        window = fresh
        if low is not None:
            window = window.where(F.col(version_col) > F.lit(low))
        if high is not None:
            window = window.where(F.col(version_col) <= F.lit(high))
        table.merge(window)
    return table.read()


# Equivalent SQL (DuckDB): the latest arrived version of each key.
LATEST_ORDERS_SQL = """
SELECT order_id, supplier_id, order_date, qty_ordered, unit_price,
       CAST(contract_id AS BIGINT) AS contract_id, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
      FROM purchase_orders)
WHERE rn = 1
"""

LATEST_SHIPMENTS_SQL = """
SELECT shipment_id, order_id, supplier_id, shipped_date, delivered_date, qty_delivered,
       defect_units, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY loaded_at DESC) AS rn
      FROM shipments)
WHERE rn = 1
"""
