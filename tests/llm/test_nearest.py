"""The block join against all cosines in double precision, on made-up vectors."""

from __future__ import annotations

import numpy as np

from cadence.llm.nearest import nearest


def test_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 8)).astype(np.float32)
    vectors[50:90] = vectors[0]
    vectors[90:95] *= 1e-30
    vectors[95:100] *= 1e30
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(300, None, "x"), (350, [0.0] * 8, "x"), (400, [1.0, None] + [0.0] * 6, "x"), (450, [float("nan")] * 8, "x"),
             (500, [float("inf")] * 8, "x"), (550, [], "x"), (600, [1.0, 2.0], "x"), (601, [2.0, 1.0], "x"), (None, [1.0] * 8, "x")]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, rank string")
    got = nearest(df, df["vec_id"] % 50 == 0, k=5, query_block=3, candidate_block=70).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    exact = vectors.astype(np.float64)
    norms = np.linalg.norm(exact, axis=1)
    for q in range(0, 300, 50):
        cosine = exact @ exact[q] / (norms * norms[q])
        expected = sorted((i for i in range(300) if i != q), key=lambda i: (-round(cosine[i], 12), i))[:5]
        assert [v for v, _ in found.pop(q)] == expected
    assert [v for v, _ in found.pop(600)] == [601]
    assert not found


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert nearest(df, df["vec_id"] % 50 == 0).count() == 0


def test_repeated_query_rows_are_searched_once(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=4).tolist()) for i in range(60)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    twice = df.unionByName(df.where("vec_id = 50"))
    once = [sorted(nearest(d, d["vec_id"] == 50, k=5).collect()) for d in (df, twice)]
    assert once[0] == once[1]
    assert len(once[0]) == 5
