"""Shuffled shards: the permutation, its inverse and the law of equal counts."""

from __future__ import annotations

import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cadence.llm.sharding import documents_sharded, number_rows, permute, row_at, shard_rows, write_shards


@pytest.mark.parametrize("rows", [1, 2, 3, 7, 90, 1000])
def test_permutes_and_undoes(spark, rows):
    numbers = spark.range(rows).withColumn("to", F.col("id"))
    there = permute(numbers, "to", rows, seed=4)
    assert sorted(r.to for r in there.collect()) == list(range(rows))
    back = permute(there.withColumn("back", F.col("to")), "back", rows, seed=4, backwards=True)
    assert back.where("back != id").count() == 0


def test_shuffle_is_spread_and_depends_on_seed(spark):
    numbers = spark.range(5000).withColumn("to", F.col("id"))
    moved = {seed: [r.to for r in permute(numbers, "to", 5000, seed).orderBy("id").collect()] for seed in (0, 1)}
    assert moved[0] != moved[1]
    for to in moved.values():
        assert sum(a < b for a, b in zip(to, to[1:])) == pytest.approx(2500, abs=150)
        assert sum(x < 2500 for x in to[:2500]) == pytest.approx(1250, abs=120)


def test_shards_are_reproducible_and_even(spark, tmp_path):
    # Made-up rows: one key has a third of them, and some are null.
    rows = [(None if i % 50 == 0 else 7 if i % 3 == 0 else i, f"text {i}", "mine", i) for i in range(700)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, shard string, row bigint")
    one = shard_rows(df.repartition(3), 9, ["doc_id", "text"]).collect()
    other = shard_rows(df.repartition(11, "text"), 9, ["doc_id", "text"])
    assert sorted(one, key=str) == sorted(other.collect(), key=str)
    slots = defaultdict(list)
    for r in one:
        slots[r.shard].append(r.slot)
    assert len(slots) == 9
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())

    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    for r in one[:3]:
        assert ordered[row_at(spark, 700, 9, r.shard, r.slot)][3] == r.row

    write_shards(other, str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards" / "shard=4")).collect()
    assert sorted(r.row for r in stored) == sorted(r.row for r in one if r.shard == 4)


def test_numbers_follow_the_order(spark):
    df = spark.range(1000).withColumn("key", -F.col("id")).repartition(13)
    assert number_rows(df, ["key"], "n").where("n != 999 - id").count() == 0


def test_empty_table(spark):
    assert shard_rows(spark.createDataFrame([], "doc_id bigint"), 4, ["doc_id"]).count() == 0


def test_registered_query(spark, sf):
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    got = documents_sharded(spark, sf).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts)
    for r in got:
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id]) + 16, zlib.crc32(texts[r.doc_id]))
    counts = [sum(r.shard == s for r in got) for s in range(40)]
    assert max(counts) - min(counts) <= 1
