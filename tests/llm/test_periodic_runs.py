"""Runs by grammar against a search of every period, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import time

import pytest

from cadence.llm.grammar import compress
from cadence.llm.periodic_runs import periodic_runs, run_digests, text_runs


def brute_force(words: list, min_words: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(min_words, 2 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted(((i, j, q) for (i, j), q in found.items()), key=lambda r: (r[0], r[2]))


def fibonacci(n: int) -> str:
    a, b = "a", "ab"
    while len(b) < n:
        a, b = b, b + a
    return b[:n]


def texts():
    rng = random.Random(8)
    yield from ("", "a", "aaaaaaaaaaa", "a" * 12, "a" * 500, "ab" * 40 + "a", fibonacci(300), "abc" * 4 + "b" + "abc" * 5)
    for _ in range(150):
        size = rng.randrange(1, 120)
        yield "".join(rng.choice("ab" if rng.random() < 0.5 else "abcdefgh") for _ in range(size))
    for _ in range(80):
        word = [chr(97 + rng.randrange(20)) for _ in range(rng.randrange(1, 30))]
        text = word * rng.randrange(1, 6) + word[:rng.randrange(len(word))]
        for _ in range(rng.randrange(3)):
            text[rng.randrange(len(text))] = "z"
        yield "".join([chr(97 + rng.randrange(26)) for _ in range(rng.randrange(9))] + text * rng.randrange(1, 3))


@pytest.mark.parametrize("min_words", [2, 5, 12])
def test_equals_brute_force(min_words):
    for text in texts():
        words = [c.encode() for c in text]
        assert text_runs(words, min_words) == brute_force(words, min_words), text


def test_grammar_derives_its_words():
    rng = random.Random(1)
    for n in (2, 3, 4, 50, 1000):
        words = [rng.randrange(4) for _ in range(n)]
        rules = compress(words)
        derived: list[list[int]] = []
        for pair in rules:
            derived.append([w for s in pair for w in ([s] if s >= 0 else derived[-1 - s])])
        assert derived[-1] == words


def test_long_periodic_text_takes_time_in_proportion():
    started = time.monotonic()
    assert text_runs([b"again"] * 300_000, 12) == [(0, 300_000, 1)]
    assert time.monotonic() - started < 30


def test_rows_of_all_kinds(spark):
    rows = [(1, "stop  go\n" * 7 + "end", "x"), (1, None, "x"), (None, "", "x"), (2, " \t\n", "x"),
            (3, "é b\u00a0É " * 6, "x")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    got = {(r.doc_id, r.n_words): r for r in periodic_runs(df).collect()}
    assert set(got) == {(1, 15), (1, 0), (None, 0), (2, 0), (3, 12)}
    first = got[1, 15]
    assert [tuple(r) for r in first.runs] == [(0, 14, 2)]
    assert first.collapsed == "stop go end"
    assert got[3, 12].collapsed == "é b\u00a0É"
    digests = {(r.doc_id, r.n_runs): r for r in run_digests(periodic_runs(df)).collect()}
    assert tuple(digests[1, 1])[2:6] == (0, 14, 2, 7000)
    assert digests[1, 1].runs_sha256 == hashlib.sha256(b"0,14,2\n").hexdigest()
    assert tuple(digests[1, 0])[2:6] == (None,) * 4
    assert digests[1, 0].collapsed_sha256 == digests[1, 0].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic_runs(df.limit(0)).count() == 0
