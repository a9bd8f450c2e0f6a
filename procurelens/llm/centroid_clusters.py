"""Clusters of vectors around centroids, each vector assigned by a threshold search.

Every dimension keeps its centroids sorted by their value.  The search for one
vector starts at its own value in all of these lists and walks outwards, nearest
entry first.  A centroid met in any list gets its exact distance.  One not met
yet lies behind the frontier in every dimension, so it is at least as far away
as the frontier's summed squared gaps; once that sum exceeds the best exact
distance, the search is over.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm.storage import stored

CLUSTERS = 8
ROUNDS = 10
DIMENSIONS = 64
SCALE = 1024
SEED = 3


class CentroidLists:
    """Centroids with one list per dimension, sorted by their value there."""

    def __init__(self, centroids: list[list[int]]):
        self.centroids = np.array(centroids, np.int64)
        self.order = np.argsort(self.centroids, axis=0, kind="stable")
        self.values = np.take_along_axis(self.centroids, self.order, axis=0)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid, the smaller on a tie."""
        count, dimensions = self.centroids.shape
        reach = max(int(np.abs(vectors).max(initial=0)), int(np.abs(self.centroids).max()))
        width = np.int32 if dimensions * (2 * reach + 1) ** 2 < 2 ** 31 else np.int64
        vectors, centroids = vectors.astype(width), self.centroids.astype(width)
        values, columns = self.values.astype(width), np.arange(dimensions)
        farther = 2 * reach + 1  # beyond every real gap: the end of a list

        number = np.full(len(vectors), count, np.int32)
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        rows, met = np.arange(len(vectors)), np.zeros((len(vectors), count), bool)
        above = np.empty(vectors.shape, np.int32)
        for column in columns:
            above[:, column] = np.searchsorted(values[:, column], vectors[:, column])
        below = above - 1
        while len(rows):
            own = vectors[rows]
            down = np.where(below >= 0, own - values[np.maximum(below, 0), columns], farther)
            up = np.where(above < count, values[np.minimum(above, count - 1), columns] - own, farther)
            descend = down <= up
            entry = np.where(descend, below, above)
            below, above = below - descend, above + ~descend

            fresh = np.zeros_like(met)
            fresh[np.arange(len(rows))[:, None], self.order[entry, columns]] = True
            fresh &= ~met
            met |= fresh
            for centroid in np.flatnonzero(fresh.any(axis=0)):
                at = rows[fresh[:, centroid]]
                gaps = vectors[at] - centroids[centroid]
                distance = np.einsum("ij,ij->i", gaps, gaps).astype(np.int64)
                closer = (distance < best[at]) | ((distance == best[at]) & (centroid < number[at]))
                best[at[closer]], number[at[closer]] = distance[closer], centroid
            gaps = np.minimum(down, up)
            frontier = np.einsum("ij,ij->i", gaps, gaps)
            going = ~((frontier > best[rows]) | met.all(axis=1))
            rows, met, below, above = rows[going], met[going], below[going], above[going]
        return number, best


def _whole_vectors(column: pa.Array, dimensions: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold a vector of finite components, and these as whole numbers."""
    kept = pc.fill_null(pc.equal(pc.list_value_length(column), dimensions), False)
    values = column.filter(kept).flatten().cast(pa.float64())
    values = values.to_numpy(zero_copy_only=False).reshape(-1, dimensions)  # a null becomes NaN
    kept = kept.to_numpy(zero_copy_only=False)
    finite = np.isfinite(values).all(axis=1)
    kept[kept] = finite
    whole = np.floor(values[finite] * scale)
    if dimensions * (2 * np.abs(whole).max(initial=0) + 1) ** 2 >= 2.0 ** 63 or (
            np.abs(whole).max(initial=0) >= 2 ** 31):
        raise ValueError("a vector component is too large for a 64-bit squared distance")
    return kept, whole.astype("<i4")


def whole_number_vectors(vectors: DataFrame, key: str, vector: str, dimensions: int = DIMENSIONS,
                         scale: int = SCALE) -> DataFrame:
    """``key`` and ``components`` (packed integers) of every vector that can be clustered.

    A component x becomes floor(``scale`` * x).  Vectors that are null, have another
    number of components, or hold a null, NaN or infinite one are left out.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, whole = _whole_vectors(batch.column("vector"), dimensions, scale)
            packed = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(4 * dimensions), len(whole), [None, pa.py_buffer(whole.tobytes())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").filter(pa.array(kept)), packed.cast(pa.binary())],
                names=["key", "components"])

    return rows.mapInArrow(convert, f"key {rows.schema['key'].dataType.simpleString()}, components binary")


def _unpack(column: pa.Array) -> np.ndarray:
    joined = b"".join(column.to_pylist())
    return np.frombuffer(joined, "<i4").reshape(len(column), -1).astype(np.int64)


def _sums_by_cluster(vectors: DataFrame, lists: CentroidLists) -> list:
    """Per centroid and dimension, the number and sum of the vectors nearest to it."""
    shape = lists.centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(shape[0], np.int64), np.zeros(shape, np.int64)
        for batch in batches:
            if batch.num_rows:
                own = _unpack(batch.column("components"))
                number, _ = lists.nearest(own)
                counts += np.bincount(number, minlength=shape[0])
                for cluster in np.unique(number):
                    sums[cluster] += own[number == cluster].sum(axis=0)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "cluster": np.repeat(used, shape[1]), "dimension": np.tile(np.arange(shape[1]), len(used)),
            "members": np.repeat(counts[used], shape[1]), "total": sums[used].ravel()})

    parts = vectors.select("components").mapInArrow(
        add, "cluster long, dimension long, members long, total long")
    return parts.groupBy("cluster", "dimension").agg(
        F.sum("members").alias("members"), F.sum("total").alias("total")).collect()


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> list[list[int]]:
    """Components of the vectors whose keys have the least hashes, in hash order."""
    chosen = (vectors.withColumn("hash", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256))
              .orderBy(F.col("hash").asc_nulls_last(), "components").limit(clusters).collect())
    return [np.frombuffer(row.components, "<i4").tolist() for row in chosen]


def improve_centroids(vectors: DataFrame, centroids: list[list[int]], rounds: int) -> list[list[int]]:
    """Move every centroid to its vectors' mean, rounded down, ``rounds`` times.

    Only one number per centroid and dimension comes back from the executors.
    A centroid without vectors stays where it is.
    """
    centroids = [list(centroid) for centroid in centroids]
    for _ in range(rounds):
        for row in _sums_by_cluster(vectors, CentroidLists(centroids)):
            centroids[row.cluster][row.dimension] = row.total // row.members
    return centroids


def assign(vectors: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """``key``, ``cluster`` and squared ``distance`` of every vector."""
    lists = CentroidLists(centroids)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                number, distance = lists.nearest(_unpack(batch.column("components")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), pa.array(number, pa.int32()), pa.array(distance, pa.int64())],
                    names=["key", "cluster", "distance"])

    return vectors.mapInArrow(
        search, f"key {vectors.schema['key'].dataType.simpleString()}, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                    clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
                    scale: int = SCALE, seed: int = SEED) -> DataFrame:
    """Cluster of every usable vector, with the spread of the cluster and of all.

    Columns: ``key``, cluster, distance (squared), cluster_inertia and inertia
    (distances summed over the cluster and over all) and centroid_sha256 (of the
    final centroid's components, joined by commas).  Other columns are not read.

    Unusable vectors (see ``whole_number_vectors``) have no row; without usable
    ones the result is empty, and fewer vectors than ``clusters`` make as many
    centroids.  Rows repeated whole each count; a null key is chosen last as a
    first centroid.  Equal distances go to the smaller cluster number.
    """
    whole = stored(whole_number_vectors(vectors, key, vector, dimensions, scale), "vectors")
    centroids = first_centroids(whole, clusters, seed)
    if not centroids:
        return whole.selectExpr(f"key as `{key}`", "0 as cluster", "0L as distance", "0L as cluster_inertia",
                                "0L as inertia", "'' as centroid_sha256")
    centroids = improve_centroids(whole, centroids, rounds)
    assigned = stored(assign(whole, centroids), "assigned")
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids]
    about = assigned.sparkSession.createDataFrame(
        [(row.cluster, row.total, sum(r.total for r in sums), digests[row.cluster]) for row in sums],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (assigned.join(F.broadcast(about), "cluster")
            .select(F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia",
                    "centroid_sha256"))


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of all vectors in ``embeddings``."""
    return cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
