"""Exact nearest neighbours by cosine, as a block matrix join.

Queries and candidates are dealt into blocks, and each pair of blocks is one
tile. Within a tile, vectors are rounded to 8-bit integers. The product of two
blocks of integers gives every cosine up to an error that the rounding bounds.
Only candidates whose cosine could be among the k largest are computed again, in
double precision on the original vectors, and pushed on a heap for each query.

Vectors that are null, zero, or hold a null or non-finite component take no part.
Vectors are only compared with vectors of the same length. Ties go to the smaller
id. A query is not its own neighbour: rows with its id are left out. Of query rows with
the same id, the smallest vector is searched. Candidates with the same id are separate
neighbours. Other columns are not read. Without queries or candidates the result is empty.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.arrow import batch_of
from cadence.sources.tables import read_table

QUERY_BLOCK = 8192
CANDIDATE_BLOCK = 8192
#: Queries and candidates multiplied at once within a tile.
TILE = (512, 4096)

SCHEMA = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
DDL = "query_id bigint, vec_id bigint, score double"


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table.column("id").to_numpy()
    values = table.column("vector").combine_chunks()
    return ids, np.asarray(values.flatten().to_numpy(zero_copy_only=False), np.float64).reshape(len(ids), -1)


class Rounded:
    """Unit vectors as 8-bit integers times a scale, with the norms of what is
    left out. The integers are held as floats, in which their products are exact."""

    def __init__(self, vectors: np.ndarray):
        largest = np.abs(vectors).max(axis=1, keepdims=True)
        scaled = vectors / largest
        unit = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        self.scale = np.abs(unit).max(axis=1) / 127
        whole = np.rint(unit / self.scale[:, None])
        self.error = np.linalg.norm(unit - whole * self.scale[:, None], axis=1)
        self.whole = whole.astype(np.int8)

    def cosines(self, rows: slice, other: Rounded, columns: slice) -> tuple[np.ndarray, np.ndarray]:
        """Cosines of the rounded vectors, and how far the true ones can be off."""
        exact = np.float32 if self.whole.shape[1] <= 1024 else np.float64
        product = self.whole[rows].astype(exact) @ other.whole[columns].astype(exact).T
        a, b = self.error[rows, None], other.error[columns]
        return product * self.scale[rows, None] * other.scale[columns], (a + b) * (1 + np.maximum(a, b)) + 1e-6


def nearest_in_tile(query_ids, queries, vec_ids, vectors, k: int) -> list[tuple[int, int, float]]:
    """``(query id, vector id, cosine)`` of each query's k nearest vectors."""
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    a, b = Rounded(queries), Rounded(vectors)
    norms_a, norms_b = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    for i in range(0, len(query_ids), TILE[0]):
        rows = slice(i, i + TILE[0])
        for j in range(0, len(vec_ids), TILE[1]):
            columns = slice(j, j + TILE[1])
            near, error = a.cosines(rows, b, columns)
            least = near - error
            least[query_ids[rows, None] == vec_ids[columns]] = -np.inf
            if k < least.shape[1]:
                bar = np.partition(least, -k, axis=1)[:, -k]
            else:
                bar = np.full(len(least), -np.inf)
            held = np.array([h[0][0] if len(h) == k else -np.inf for h in heaps[rows]])
            left, right = np.nonzero(near + error >= np.maximum(bar, held)[:, None])
            for at in range(0, len(left), 1 << 16):
                x, y = left[at:at + (1 << 16)] + i, right[at:at + (1 << 16)] + j
                scores = np.einsum("ij,ij->i", queries[x], vectors[y]) / (norms_a[x] * norms_b[y])
                for q, v, score in zip(x.tolist(), vec_ids[y].tolist(), scores.tolist(), strict=True):
                    heap = heaps[q]
                    if v == query_ids[q]:
                        continue
                    if len(heap) < k:
                        heapq.heappush(heap, (score, -v))
                    elif (score, -v) > heap[0]:
                        heapq.heapreplace(heap, (score, -v))
    return [(int(q), -v, score) for q, heap in zip(query_ids, heaps, strict=True) for score, v in heap]


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding", query_block: int = QUERY_BLOCK,
            candidate_block: int = CANDIDATE_BLOCK) -> DataFrame:
    """The ``k`` nearest rows of each row for which ``is_query`` holds:
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the cosine)."""
    vector = vectors[vector_col].cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.select(vectors[id_col].cast("long").alias("id"), vector.alias("vector"),
                             F.coalesce(is_query, F.lit(False)).alias("is_query"))
              .where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)))
    n = usable.agg(F.count("*").alias("rows"), F.count_if("is_query").alias("queries")).first()
    query_blocks = -(-n.queries // query_block) or 1
    candidate_blocks = -(-n.rows // candidate_block) or 1

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row once for every block of the other side."""
        return rows.select("id", "vector", F.size("vector").alias("dimensions"),
                           F.pmod(F.xxhash64("id"), F.lit(own_blocks).cast("long")).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))).alias(other))

    keys = ("dimensions", "query_block", "candidate_block")
    searched = usable.where("is_query").groupBy("id").agg(F.min("vector").alias("vector"))
    queries = dealt(searched, "query_block", query_blocks, "candidate_block", candidate_blocks)
    candidates = dealt(usable, "candidate_block", candidate_blocks, "query_block", query_blocks)

    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            found = nearest_in_tile(*_matrix(left), *_matrix(right), k)
        return pa.Table.from_batches([batch_of(SCHEMA, list(zip(*found, strict=True)) or [[], [], []])])

    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(tile, DDL)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embeddings_nearest(spark: SparkSession, tables_root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth id, searched in all rows."""
    vectors = read_table(spark, tables_root, "embeddings")
    return nearest(vectors, vectors["vec_id"] % 50 == 0)
