"""The similarity join against all pairs, on small made-up texts."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from cadence.llm import near_join

SCHEMA = "doc_id bigint, text string, component string"


def brute_force(rows, k, percent):
    sets = {}
    for doc_id, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()
    top = {i: i for i in sets}

    def find(x):
        while top[x] != x:
            x = top[x]
        return x

    for a in sets:
        for b in sets:
            both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if a < b and both and 100 * both >= percent * either:
                x, y = sorted((find(a), find(b)))
                top[y] = x
    return sorted((i, len(s), find(i)) for i, s in sets.items())


def made_up_rows():
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(60)]
    texts = [None, "", " \n", "one", "One", "one two", "É é", "a b c", "A  b\tC"]
    for _ in range(25):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([8, 12, 20, 40, 90, 300]))]
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 30)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy[rng.randint(0, 2):]))
    return [(i, t, "clash") for i, t in enumerate(texts)] + [(900 + i, texts[20], "clash") for i in range(40)]


@pytest.mark.parametrize(("k", "percent", "cell", "sketched"),
                         [(3, 90, 1 << 20, 2048), (5, 80, 200, 2048), (1, 70, 1 << 20, 3)])
def test_equals_all_pairs(spark, monkeypatch, k, percent, cell, sketched):
    monkeypatch.setattr(near_join, "CELL_SHINGLES", cell)
    monkeypatch.setattr(near_join, "MOST_SKETCHED", sketched)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = near_join.near_components(docs, k, percent).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, k, percent)


def test_sketches_keep_all_links_and_part_common_passages():
    rng = np.random.default_rng(8)
    passage = rng.integers(0, 1 << 60, 50, np.uint64)
    sets = [np.unique(np.concatenate([passage, rng.integers(0, 1 << 60, 60, np.uint64)])) for _ in range(40)]
    # Each of the last 40 differs from one of the first in eight shingles.
    sets += [np.unique(np.concatenate([s[8:], rng.integers(0, 1 << 60, 8, np.uint64)])) for s in sets]
    batch = pa.RecordBatch.from_arrays(
        [pa.array([5] * 80), pa.array(range(80)), pa.array([len(s) for s in sets]),
         pa.array([near_join.sketch(s) for s in sets])], ["key", "node", "n_shingles", "sketch"])
    halves = [batch.slice(0, 30), batch.slice(30)]
    found = [pair for b in near_join._near_sketches(80)(halves) for pair in zip(*b.to_pydict().values(), strict=True)]
    assert sorted(tuple(sorted(pair)) for pair in found) == [(i, i + 40) for i in range(40)]


def test_folded_sketches_bound_the_difference():
    rng = np.random.default_rng(9)
    large = np.unique(rng.integers(0, 1 << 60, 1100, np.uint64))
    small = np.concatenate([large[:900], large[1020:]])
    one, other = near_join.sketch(large), near_join.sketch(small)
    assert len(one) == 2 * len(other)
    differ = np.bitwise_count(np.frombuffer(near_join.folded(one, len(other)), np.uint8) ^ np.frombuffer(other, np.uint8))
    assert 90 < differ.sum() <= 120


def test_regions_connect_what_all_pairs_connect():
    rng = np.random.default_rng(7)
    sets = []
    for _ in range(30):
        base = np.unique(rng.integers(0, 1 << 60, 80, np.uint64))
        for _ in range(20):
            sets.append(np.unique(np.concatenate([base[rng.random(len(base)) > 0.05],
                                                  rng.integers(0, 1 << 60, 2, np.uint64)])))
    def groups(links):
        label = list(range(len(sets)))
        for a, b in links:
            old, new = label[a], label[b]
            label = [new if x == old else x for x in label]
        return {frozenset(i for i, x in enumerate(label) if x == y) for y in set(label)}

    everything = [(i, j) for i in range(len(sets)) for j in range(i)
                  if 100 * (both := len(np.intersect1d(sets[i], sets[j]))) >= 80 * (len(sets[i]) + len(sets[j]) - both)]
    assert groups(near_join.region_links(sets, 80)) == groups(everything)


def test_null_ids_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c", ""), (None, None, ""), (3, "a b c", ""), (2, "a b c", ""), (2, "a b c", "")], SCHEMA)
    got = sorted(map(tuple, near_join.near_components(docs).collect()), key=repr)
    assert got == [(2, 1, 2), (2, 1, 2), (3, 1, 2), (None, 0, None), (None, 1, None)]
    assert near_join.drop_near_copies(docs).count() == 4
    assert near_join.near_components(docs.limit(0)).count() == 0


def test_counting_shingles_takes_little_more_room_than_they_do():
    shingles = np.random.default_rng(4).integers(0, 1 << 21, 1 << 20).astype(np.uint64)
    values, times = np.unique(shingles, return_counts=True)
    tracemalloc.start()
    found, often = near_join.repeated(shingles)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.tolist() == values[times > 2].tolist() and often.tolist() == times[times > 2].tolist()
    assert peak < shingles.nbytes / 2
