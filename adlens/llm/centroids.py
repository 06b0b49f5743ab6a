"""Clusters of vectors around centroids, in whole numbers and so the same on every cluster.

Components become the integers ``floor(scale * x)``. To find its nearest centroid, a
vector passes through a tournament: for each pair of centroids the plane halfway
between them is prepared as an integer normal and a threshold, and one sign
test against it eliminates the farther centroid. With ``k`` centroids that takes ``k - 1``
tests; a vector on the plane stays with the smaller number. Only the distance to the
winner is computed.

Each round sends one row of sums per task and centroid, whatever the number of
vectors. The centroids, and planes for each pair of them, are held by every task: choose ``k``
in the hundreds at most.

Vectors count if they have ``dims`` components, none of them null, infinite or NaN, and
all below 2**19 in size, so that distances fit 64 bits. All others are left out. Rows
that repeat a ``vec_id`` are vectors of their own. With fewer than ``k`` vectors, each
starts a cluster; without any, the result is empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.session import materialize

CLUSTERS = 40
ROUNDS = 5
DIMS = 64
SCALE = 256
LARGEST = float(1 << 19)


class Bisectors:
    """The planes halfway between all pairs of centroids."""

    def __init__(self, centroids: np.ndarray):
        squares = (centroids * centroids).sum(1)
        self.centroids = centroids
        self.normals = 2 * (centroids - centroids[:, None])
        self.thresholds = squares - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Number of each vector's nearest centroid; the smaller one of equally near ones."""
        winner = np.zeros(len(vectors), dtype=np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[winner, rival]) - self.thresholds[winner, rival]
            winner[side > 0] = rival
        return winner


def _matrix(batch: pa.RecordBatch, scale: int) -> np.ndarray:
    values = batch["vector"].flatten().to_numpy(zero_copy_only=False)
    return np.floor(scale * values).astype(np.int64).reshape(len(batch), -1)


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, scale: int) -> Iterator[pa.RecordBatch]:
    """Number and sum of the task's vectors per centroid."""
    planes = Bisectors(centroids)
    count, total = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
    for batch in batches:
        if len(batch):
            vectors = _matrix(batch, scale)
            nearest = planes.nearest(vectors)
            order = np.argsort(nearest, kind="stable")
            met, first, n = np.unique(nearest[order], return_index=True, return_counts=True)
            count[met] += n
            total[met] += np.add.reduceat(vectors[order], first)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(len(count))), pa.array(count), pa.array(list(total), pa.list_(pa.int64()))], ["cluster", "n", "total"]
    )


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, scale: int) -> Iterator[pa.RecordBatch]:
    planes = Bisectors(centroids)
    for batch in batches:
        vectors = _matrix(batch, scale) if len(batch) else np.zeros((0, centroids.shape[1]), np.int64)
        nearest = planes.nearest(vectors)
        distance = ((vectors - centroids[nearest]) ** 2).sum(1)
        yield pa.RecordBatch.from_arrays(
            [batch["vec_id"], pa.array(nearest.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"]
        )


def whole_vectors(table: DataFrame, column: str = "embedding", dims: int = DIMS) -> DataFrame:
    """``vec_id, vector`` of the rows whose vector counts."""
    vector = F.col(column).cast("array<double>")
    sound = (F.size(vector) == dims) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    return table.where(sound).select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))


def first_centroids(vectors: DataFrame, k: int, seed: int, scale: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest digests, which is a random but repeatable choice."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.orderBy(digest.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    return np.floor(scale * np.array([row[0] for row in chosen])).astype(np.int64)


def next_centroids(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """The mean of each centroid's vectors, rounded down; a centroid without any stays."""
    sums = vectors.mapInArrow(lambda b: _sums(b, centroids, scale), "cluster long, n long, total array<long>")
    parts = sums.select("cluster", "n", F.posexplode("total").alias("at", "total")).groupBy("cluster", "at")
    moved = centroids.copy()
    for row in parts.agg(F.sum("n").alias("n"), F.sum("total").alias("total")).where("n > 0").collect():
        moved[row["cluster"], row["at"]] = row["total"] // row["n"]
    return moved


def cluster(
    table: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 2, column: str = "embedding", dims: int = DIMS, scale: int = SCALE
) -> DataFrame:
    """One row per vector: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``.

    ``distance`` is squared; the inertias sum it over the cluster and over all vectors.
    """
    columns = "vec_id long, cluster int, distance long"
    clusters = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    spark = table.sparkSession
    vectors = whole_vectors(table, column, dims)
    centroids = first_centroids(vectors, k, seed, scale)
    if not len(centroids):
        return spark.createDataFrame([], f"{columns}, {clusters.split(', ', 1)[1]}")
    for _ in range(rounds):
        centroids = next_centroids(vectors, centroids, scale)
    assigned = materialize(vectors.mapInArrow(lambda b: _assigned(b, centroids, scale), columns), "clusters")
    inertia = {row[0]: row[1] for row in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    totals = [(c, inertia[c], sum(inertia.values()), digests[c]) for c in inertia]
    return assigned.join(F.broadcast(spark.createDataFrame(totals, clusters)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
