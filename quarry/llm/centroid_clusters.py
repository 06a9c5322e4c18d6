"""Exact k-means over whole numbers, with a tournament of bisecting planes.

Vectors become whole numbers first, so that sums and comparisons are exact and a
rerun on other machines gives the same clusters.  The points as near to one
centroid as to another form a plane, which a normal and a threshold describe.
These are worked out once for every pair of centroids.  A vector's nearest
centroid is then found in ``k - 1`` tests: the winner so far meets each next
centroid, and the sign of one dot product tells which of the two is nearer.  On the
plane itself the smaller number wins.  Only the last winner's distance is computed.

Each task adds up its own vectors by cluster, so a round shuffles ``k`` rows of
each task, however large a cluster is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.workspace import read_table, scratch_dir, ship_package

DIMENSIONS, SCALE, CLUSTERS, ROUNDS = 64, 64, 16, 3

#: Beyond this size of a component, dot products could leave 64 bits; such batches use Python's integers.
_SMALL = 1 << 24
_LARGEST_LONG = (1 << 63) - 1

_to_integers = np.frompyfunc(int, 1, 1)


def usable(vector: Column, dimensions: int = DIMENSIONS) -> Column:
    """Whether a vector has the right length and only finite components; false for null."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) == dimensions) & finite, F.lit(False))


def whole_numbers(values: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """``floor(scale * x)`` of each component, exact at any size."""
    scaled = np.floor(values.astype(np.float64) * scale)
    return scaled.astype(np.int64) if np.abs(scaled).max(initial=0) < _SMALL else _to_integers(scaled)


class Tournament:
    """Normals and thresholds of the planes between all pairs of centroids; ``k * k`` vectors in memory."""

    def __init__(self, centroids: list[list[int]]):
        small = all(abs(x) < _SMALL for c in centroids for x in c)
        self.centroids = np.array(centroids, np.int64 if small else object)
        squares = (self.centroids**2).sum(axis=1)
        self.normals = 2 * (self.centroids[None, :] - self.centroids[:, None])
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each vector's nearest centroid, and the squared distance."""
        winner = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = (vectors * self.normals[winner, rival]).sum(axis=1) - self.thresholds[winner, rival]
            winner[side > 0] = rival
        return winner, ((vectors - self.centroids[winner]) ** 2).sum(axis=1)


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return whole_numbers(batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1))


def _first_centroids(kept: DataFrame, k: int) -> list[list[int]]:
    """The ``k`` vectors with the least hash of their id; vectors without an id come last."""
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    rows = kept.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()
    return [whole_numbers(np.array(r.vector)).tolist() for r in rows]


def _moved(kept: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid moved to the floor of its vectors' mean; one without vectors stays."""
    shared = kept.sparkSession.sparkContext.broadcast(Tournament(centroids))
    k, dimensions = len(centroids), len(centroids[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts the vectors.
        sums = np.zeros((k, dimensions + 1), object)
        for batch in batches:
            vectors = _vectors(batch)
            winner, _ = shared.value.nearest(vectors)
            for c in np.unique(winner).tolist():
                own = vectors[winner == c]
                sums[c] += np.append(own.sum(axis=0).astype(object), len(own))
        cluster, place = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(map(str, sums[cluster, place]), pa.string())], ["cluster", "place", "total"])

    parts = kept.select("vector").mapInArrow(run, "cluster long, place long, total string")
    found = parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    totals = {(r.cluster, r.place): int(r.total) for r in found}
    size = lambda c: totals.get((c, dimensions), 0)
    return [[totals.get((c, i), 0) // size(c) for i in range(dimensions)] if size(c) else old for c, old in enumerate(centroids)]


def assign(kept: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` of each vector; distances beyond 64 bits become the largest long."""
    shared = kept.sparkSession.sparkContext.broadcast(Tournament(centroids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            winner, distance = shared.value.nearest(_vectors(batch))
            distance = np.minimum(distance, _LARGEST_LONG).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(winner.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return kept.mapInArrow(run, "vec_id long, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, k: int = CLUSTERS, rounds: int = ROUNDS) -> tuple[DataFrame, list[list[int]]]:
    """Assigns each usable row of ``vec_id`` and ``vector`` to one of ``k`` clusters; returns the rows and the centroids.

    With fewer than ``k`` usable vectors there are as many clusters as vectors,
    and none if there is no vector.  Equal vectors share a cluster; rows that
    repeat an id are vectors of their own.
    """
    ship_package(vectors.sparkSession)
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector").where(usable(F.col("vector"), dimensions))
    centroids = _first_centroids(kept, k)
    if not centroids:
        return vectors.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), []
    for _ in range(rounds):
        centroids = _moved(kept, centroids)
    return assign(kept, centroids), centroids


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding with its squared distance, the inertia of the cluster and of all, and the centroid's digest.

    The assignments are stored once, as the inertias need all of them.
    """
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    found, centroids = cluster_vectors(vectors)
    folder = scratch_dir(spark, "clusters") + "/assigned"
    found.write.parquet(folder)
    found = spark.read.parquet(folder)
    digests = spark.createDataFrame([(i, ",".join(map(str, c))) for i, c in enumerate(centroids)], "cluster int, components string")
    total = F.sum(F.col("distance").cast("decimal(38,0)"))
    inertia = found.groupBy("cluster").agg(total.alias("own")).crossJoin(F.broadcast(found.agg(total.alias("every"))))
    # One row for each centroid.
    clusters = inertia.join(digests, "cluster").select(
        "cluster", *(F.least(c, F.lit(_LARGEST_LONG)).cast("long").alias(n) for c, n in (("own", "cluster_inertia"), ("every", "inertia"))),
        F.sha2("components", 256).alias("centroid_sha256"),
    )
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
