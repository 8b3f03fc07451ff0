"""Cutting repeated passages against a direct search, on small made-up texts."""

from __future__ import annotations

import random

from cadence.llm import repeated_passages as passages

SCHEMA = "doc_id bigint, text string, strings string"


def brute_force(rows):
    seen, out = set(), []
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        removed = bytearray(len(data))
        for i in range(len(data) - 99):
            string = data[i:i + 100]
            if string in seen:
                removed[i:i + 100] = b"\1" * 100
            seen.add(string)
        kept = bytes(b for b, r in zip(data, removed, strict=True) if not r)
        spans = sum(r and not (i and removed[i - 1]) for i, r in enumerate(removed))
        out.append((doc_id, len(data), sum(removed), spans, kept))
    return out


def made_up_rows():
    rng = random.Random(8)
    vocabulary = ["the ", "of ", "ä", "\n", "word", "ing ", "x", "\U0001f600", ", "]
    def prose(n):
        return "".join(rng.choice(vocabulary) for _ in range(n))
    shared = [prose(n) for n in (20, 30, 40, 60, 200)]
    texts = [None, "", "a" * 99, "a" * 100, "a" * 101, "ab" * 300, "ab" * 300 + "c", "x" * 5000]
    for _ in range(150):
        texts.append("".join(rng.choice([prose(rng.randint(0, 40)), rng.choice(shared)[rng.randint(0, 9):]])
                             for _ in range(rng.randint(1, 6))))
    texts += [texts[20]] * 30
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows


def test_equals_direct_search(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = sorted(tuple(r)[:4] + (bytes(r.kept),) for r in passages.cut_repeated_passages(docs).collect())
    assert got == brute_force(rows)


def test_small_batches_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(passages, "STRINGS_AT_ONCE", 64)
    monkeypatch.setattr(passages, "REMEMBERED_BYTES", 1000)
    rows = made_up_rows()[:120]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = sorted(tuple(r)[:4] + (bytes(r.kept),)
                     for r in passages.cut_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == brute_force(rows)


def test_texts_are_shuffled_once(spark, tmp_path):
    spark.createDataFrame(made_up_rows(), SCHEMA).write.parquet(str(tmp_path / "docs"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cut = passages.cut_repeated_passages(spark.read.parquet(str(tmp_path / "docs")))
        cut.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    final_plan = cut._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in final_plan


def test_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "y" * 100, ""), (5, "y" * 100, "")], SCHEMA)
    assert {r.doc_id: r.n_removed for r in passages.cut_repeated_passages(docs).collect()} == {5: 0, None: 100}
    assert passages.cut_repeated_passages(docs.limit(0)).count() == 0


def test_repeated_and_null_ids_are_separate_documents(spark):
    rng = random.Random(9)
    def prose(n):
        return "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = prose(150)
    rows = [(1, prose(400) + passage, ""), (1, "short", ""), (1, passage, ""), (2, prose(200), ""), (None, prose(300), ""),
            (None, passage + prose(80), ""), (None, prose(500), ""), (7, None, ""), (7, passage, "")]
    got = passages.cut_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    ordered = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] or ""))
    expected = brute_force([(i, text, "") for i, (_, text, _) in enumerate(ordered)])
    assert (sorted((str(r.doc_id), *tuple(r)[1:4], bytes(r.kept)) for r in got)
            == sorted((str(ordered[e[0]][0]), *e[1:]) for e in expected))
