"""Clustering against plain k-means over Python integers, on made-up vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from cadence.llm.clustering import NearestCentroid, cluster_vectors, embeddings_clustered


def brute_force(rows: list[tuple[int, list[float]]], clusters: int, rounds: int):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:clusters]]

    def assign():
        found = []
        for i, v in kept:
            distances = [sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids]
            found.append((i, distances.index(min(distances)), min(distances), v))
        return found

    for _ in range(rounds):
        found = assign()
        for c in range(len(centroids)):
            own = [v for _, cluster, _, v in found if cluster == c]
            if own:
                centroids[c] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return sorted(f[:3] for f in assign()), centroids


def test_search_finds_the_nearest_of_many():
    rng = np.random.default_rng(5)
    centroids = rng.integers(-40, 40, (200, 6))
    centroids[100:120] = centroids[:20]
    vectors = np.concatenate([rng.integers(-60, 60, (500, 6)), centroids, np.zeros((3, 6), np.int64)])
    cluster, distance = NearestCentroid(centroids)(vectors)
    exact = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (distance == exact.min(axis=1)).all()
    assert (cluster == exact.argmin(axis=1)).all()


@pytest.mark.parametrize("clusters", [5, 500])
def test_equals_brute_force(spark, clusters):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(240, 8))
    vectors[100:180] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [1.0] * 7), (903, [None] + [1.0] * 7), (904, [float("nan")] * 8),
           (905, [float("inf")] + [1.0] * 7)]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id bigint, embedding array<double>, cluster string")
    got, described = cluster_vectors(df.repartition(7), clusters=clusters, rounds=3, dimensions=8)
    got = sorted(map(tuple, got.collect()))
    expected, centroids = brute_force(rows, clusters, 3)
    assert got == expected
    assert [d["centroid"] for d in described] == centroids
    for c, d in enumerate(described):
        assert d["inertia"] == sum(r[2] for r in expected if r[1] == c)
        assert d["vectors"] == sum(r[1] == c for r in expected)


def test_huge_components_and_repeated_or_null_ids(spark):
    rows = [(1, [1e300, 0.0]), (1, [-1e300, 0.0]), (None, [0.0, 0.5]), (2, [0.0, 0.5])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got, _ = cluster_vectors(df, clusters=2, dimensions=2)
    got = got.collect()
    assert sorted(str(r.vec_id) for r in got) == ["1", "1", "2", "None"]
    assert all(r.distance >= 0 for r in got)


def test_registered_query(spark, sf, tmp_path):
    got = embeddings_clustered(spark, sf).collect()
    vectors = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf}/embeddings.parquet").collect()]
    expected, centroids = brute_force([(i, v) for i, v in vectors if v and len(v) == 64], 16, 3)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == expected
    digest = {c: hashlib.sha256(",".join(map(str, v)).encode()).hexdigest() for c, v in enumerate(centroids)}
    for r in got:
        assert r.centroid_sha256 == digest[r.cluster]
        assert r.cluster_inertia == sum(e[2] for e in expected if e[1] == r.cluster)
        assert r.inertia == sum(e[2] for e in expected)
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    empty.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert embeddings_clustered(spark, str(tmp_path)).count() == 0
