"""Centroid clustering of vectors in whole numbers, by k-means rounds.

Components become integers, so every distance, sum and centroid is exact, and the
result doesn't depend on how rows are spread over tasks.

A vector's nearest centroid is found by an equal-average equal-variance search. The
centroids are sorted by the mean of their components. Each vector starts at the
centroid with the nearest mean and scans outward on both sides. With ``d`` components,
the squared distance of two vectors is at least ``d`` times the square of the difference
of their means, plus the square of the difference of their deviations. Where the first
part alone exceeds the best distance so far, the scan ends on that side; where both do,
the centroid is skipped. Distances to the others are computed in integers.

Every round is one scan. Tasks add up their vectors by centroid, so the shuffle has one
row for each centroid and task, and only the centroids reach the driver.

Vectors take part if they have exactly ``dimensions`` components, none of them null,
infinite or not a number. Scaled components beyond 2**27 in size count as 2**27, so that
distances fit 64 bits. Rows with the same id are separate rows, and a null id is an id
like others. With fewer vectors than clusters, there are as many clusters as vectors.
Other columns are not read. Without vectors the result is empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.arrow import batch_of
from cadence.sources.tables import read_table

LARGEST = float(1 << 27)
#: More than the rounding errors of means and deviations.
SLACK = 1e-9

ASSIGNED_SCHEMA = pa.schema([("vec_id", pa.int64()), ("cluster", pa.int32()), ("distance", pa.int64())])
ASSIGNED_DDL = "vec_id bigint, cluster int, distance bigint"
SUMS_SCHEMA = pa.schema([("cluster", pa.int32()), ("vectors", pa.int64()), ("inertia", pa.int64()),
                         ("sums", pa.list_(pa.int64()))])
SUMS_DDL = "cluster int, vectors bigint, inertia bigint, sums array<bigint>"


def _deviations(vectors: np.ndarray) -> np.ndarray:
    """The square root of each row's summed squared differences from its mean."""
    return np.linalg.norm(vectors - vectors.mean(axis=1, keepdims=True), axis=1)


class NearestCentroid:
    """Finds the nearest of ``centroids`` (rows of integers), the first among equals."""

    def __init__(self, centroids: np.ndarray):
        order = np.argsort(centroids.sum(axis=1), kind="stable")
        self.number = order.astype(np.int32)
        self.centroids = centroids[order]
        self.sums = self.centroids.sum(axis=1)
        self.deviations = _deviations(self.centroids)

    def __call__(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's centroid and squared distance."""
        k, dimensions = self.centroids.shape
        sums, deviations = vectors.sum(axis=1), _deviations(vectors)
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        cluster = np.full(len(vectors), k, np.int32)
        # The next centroid on the left and on the right of each vector's mean.
        right = np.searchsorted(self.sums, sums)
        left = right - 1
        scanning = np.arange(len(vectors))
        while len(scanning):
            a, b = left[scanning], right[scanning]
            to_left = np.where(a >= 0, sums[scanning] - self.sums[a], np.inf)
            to_right = np.where(b < k, self.sums[np.minimum(b, k - 1)] - sums[scanning], np.inf)
            gap = np.minimum(to_left, to_right)
            bar = best[scanning] * (1 + SLACK)
            means = gap * gap / dimensions
            near = means <= bar
            scanning, means, bar = scanning[near], means[near], bar[near]
            here = np.where(to_left <= to_right, a, b)[near]
            left[scanning] -= (to_left <= to_right)[near]
            right[scanning] += (to_left > to_right)[near]
            own, other = deviations[scanning], self.deviations[here]
            apart = np.maximum(np.abs(own - other) - SLACK * (own + other), 0)
            tried = means + apart * apart <= bar
            rows, here = scanning[tried], here[tried]
            difference = vectors[rows] - self.centroids[here]
            distance = np.einsum("ij,ij->i", difference, difference)
            number = self.number[here]
            better = (distance < best[rows]) | ((distance == best[rows]) & (number < cluster[rows]))
            best[rows[better]], cluster[rows[better]] = distance[better], number[better]
            scanning = scanning[(left[scanning] >= 0) | (right[scanning] < k)]
        return cluster, best


def _matrices(batches: Iterator[pa.RecordBatch], dimensions: int, scale: float):
    """The ids and integer vectors of each batch."""
    for batch in batches:
        if batch.num_rows:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
            with np.errstate(over="ignore"):
                scaled = np.floor(values * scale)
            yield batch.column(0), np.clip(scaled, -LARGEST, LARGEST).astype(np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64,
                    scale: float = 64.0, seed: int = 1, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> tuple[DataFrame, list[dict]]:
    """The vectors' clusters, and a list of the clusters by number.

    Components are multiplied by ``scale`` and rounded down. The first centroids are the
    vectors whose ids have the smallest digests with ``seed``. Each of ``rounds`` rounds
    assigns every vector and moves each centroid to its vectors' mean, rounded down; a
    centroid without vectors stays. Then the vectors are assigned once more.

    The DataFrame has ``vec_id``, ``cluster`` and ``distance`` (squared). The list has
    each cluster's ``centroid``, ``vectors`` (their number) and ``inertia`` (their summed
    squared distance).
    """
    vector = vectors[vector_col].cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.select(vectors[id_col].cast("long").alias("id"), vector.alias("vector"))
              .where((F.size(vector) == dimensions) & finite))

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("null"))), 256)
    first = usable.orderBy(draw, "vector").limit(clusters).toArrow()
    centroids = np.concatenate([np.empty((0, dimensions), np.int64),
                                *(m for _, m in _matrices(first.to_batches(), dimensions, scale))])

    def totals(centroids: np.ndarray) -> list:
        """For each centroid with vectors, their number, inertia and sums."""

        def add(batches):
            nearest = NearestCentroid(centroids)
            counts, inertia = np.zeros((2, len(centroids)), np.int64)
            sums = np.zeros_like(centroids)
            for _, own in _matrices(batches, dimensions, scale):
                cluster, distance = nearest(own)
                order = np.argsort(cluster, kind="stable")
                starts = np.flatnonzero(np.diff(cluster[order], prepend=-1))
                found = cluster[order[starts]]
                counts[found] += np.diff(starts, append=len(own))
                inertia[found] += np.add.reduceat(distance[order], starts)
                sums[found] += np.add.reduceat(own[order], starts)
            found = np.flatnonzero(counts)
            yield batch_of(SUMS_SCHEMA, [found, counts[found], inertia[found], sums[found].tolist()])

        return (usable.mapInArrow(add, SUMS_DDL).groupBy("cluster")
                .agg(F.sum("vectors").alias("vectors"), F.sum("inertia").alias("inertia"),
                     F.array(*(F.sum(F.col("sums")[i]) for i in range(dimensions))).alias("sums")).collect())

    if len(centroids):
        for _ in range(rounds):
            for r in totals(centroids):
                centroids[r.cluster] = np.array(r.sums) // r.vectors
        found = {r.cluster: r for r in totals(centroids)}
    described = [{"centroid": c.tolist(), "vectors": found[i].vectors if i in found else 0,
                  "inertia": found[i].inertia if i in found else 0} for i, c in enumerate(centroids)]

    def assign(batches):
        nearest = NearestCentroid(centroids)
        for ids, own in _matrices(batches, dimensions, scale):
            yield batch_of(ASSIGNED_SCHEMA, [ids, *nearest(own)])

    return usable.mapInArrow(assign, ASSIGNED_DDL), described


def embeddings_clustered(spark: SparkSession, tables_root: str) -> DataFrame:
    """The cluster of every embedding, with its cluster's inertia and centroid digest."""
    assigned, clusters = cluster_vectors(read_table(spark, tables_root, "embeddings"))
    digests = [hashlib.sha256(",".join(map(str, c["centroid"])).encode()).hexdigest() for c in clusters]

    def of_cluster(values: list, kind: str):
        return F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))

    return assigned.select(
        "vec_id", "cluster", "distance",
        of_cluster([c["inertia"] for c in clusters], "bigint").alias("cluster_inertia"),
        F.lit(sum(c["inertia"] for c in clusters)).cast("long").alias("inertia"),
        of_cluster(digests, "string").alias("centroid_sha256"))
