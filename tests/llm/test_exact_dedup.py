"""Exact deduplication against a brute-force version on small made-up rows."""

from __future__ import annotations

import hashlib
import random

from cadence.llm import exact_dedup

SCHEMA = "doc_id bigint, text string, group_size string"


def brute_force(rows):
    groups = {}
    for i, (doc_id, text, _) in enumerate(rows):
        key = "".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")
        groups.setdefault(key, []).append((-len(text or ""), doc_id is None, doc_id or 0, i, doc_id))
    out = []
    for key, members in groups.items():
        keep = min(members)
        digest = hashlib.sha256(key.encode()).hexdigest()
        out += [(m[4], keep[4], len(members), m is keep, digest) for m in members]
    return out


def made_up_rows():
    rng = random.Random(5)
    texts = ["", None, " \t", "a b", "ab", "a b", "é" * 50, "A b", "x" * 100_000]
    texts += ["".join(rng.choice("ab \n") for _ in range(rng.randint(1, 9))) for _ in range(300)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return rows + [(1000 + i, "hot  text", "clash") for i in range(200)] + [(None, "hot text", None), (None, None, None)]


def test_equals_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = [tuple(r) for r in exact_dedup.exact_groups(docs).collect()]
    assert sorted(got, key=repr) == sorted(brute_force(rows), key=repr)


def test_full_tables_spill_and_give_the_same_groups(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = [tuple(r) for r in exact_dedup.exact_groups(docs, table_bytes=40).collect()]
    assert sorted(got, key=repr) == sorted(brute_force(rows), key=repr)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(7, "same", "a"), (7, "same", "a"), (8, "sa me", "b"), (9, "other", "c")], SCHEMA)
    got = exact_dedup.exact_groups(docs).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in got) == [(7, 8, 3), (7, 8, 3), (8, 8, 3), (9, 9, 1)]
    assert sum(r.kept for r in got) == 2
    twice = docs.where("doc_id = 7")
    assert exact_dedup.drop_exact_copies(twice).count() == 1
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [8, 9]
    assert exact_dedup.exact_groups(docs.limit(0)).count() == 0
