"""Finding stretches of text that repeat with a period, such as stuck generators leave.

A run is a stretch of words that equals itself moved by ``q`` words, where ``q`` is its
smallest such period, and that can't be made longer. It has at least ``2 q`` words and at
least ``min_words``.

1. Half of a run's shortest length occurs twice in the text. Words that no repeated
   string of that length covers are in no run, and the text is split there.
2. Each part is compressed by Re-Pair: a grammar whose rules join two neighbours. A rule
   stands for every place where its words occur that way.
3. Every run crosses the boundary between a rule's two halves. For each rule, the runs
   that cross it are found once, from how far its halves agree when moved by each period.
4. They are translated to all places of the rule. Those with the same period that overlap
   by a period are parts of one run, and are merged.

Words are what white space (space, tab, line feed, vertical tab, form feed, carriage
return) separates, as they are written. A null or empty text has no words and no runs.
Rows with repeated or null ids are separate rows. Other columns are not read. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.arrow import batch_of, byte_strings
from cadence.llm.grammar import compress

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(RUN)), ("collapsed", pa.string())])
DDL = "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def repetitive_parts(words: np.ndarray, length: int) -> list[tuple[int, int]]:
    """The stretches of ``words`` that strings of ``length`` words cover which occur more
    than once. Strings are compared by a hash, so a stretch may be too long, never too short."""
    n = len(words) - length + 1
    if n < 2:
        return []
    hashes = np.zeros(n, np.uint64)
    for i in range(length):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n]
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    repeated = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    if not len(repeated):
        return []
    breaks = np.flatnonzero(np.diff(repeated) > length)
    starts, ends = repeated[np.append(0, breaks + 1)], repeated[np.append(breaks, -1)] + length
    return list(zip(starts.tolist(), ends.tolist(), strict=True))


def _agreements(words: list[int]) -> list[int]:
    """For each place, how many words from there on equal those at the beginning."""
    n = len(words)
    found = [0] * n
    left = right = 0
    for i in range(1, n):
        k = 0
        if i < right:
            k = found[i - left]
            if k < right - i:
                found[i] = k
                continue
            k = right - i
        while i + k < n and words[k] == words[i + k]:
            k += 1
        found[i] = k
        if k:
            left, right = i, i + k
    return found


def crossing_runs(left: list[int], right: list[int], min_words: int) -> dict[tuple[int, int], int]:
    """The smallest period of each run ``(start, end)`` of ``left + right`` that has words
    of both."""
    a, b = len(left), len(right)
    if right[0] not in left and left[-1] not in right:
        return {}
    back = left[::-1]
    onward = _agreements([*right, -1, *left, *right])
    behind = _agreements([*back, -1, *right[::-1], *back])
    found: dict[tuple[int, int], int] = {}
    # A run has a whole period of words before the boundary, or after it.
    for q in range(1, a + 1):
        more = onward[b + 1 + a - q]
        if more:
            less = behind[q] if q < a else 0
            if more + less >= q and more + less + q >= min_words:
                found.setdefault((a - q - less, a + more), q)
    for q in range(1, b + 1):
        less = behind[a + 1 + b - q]
        if less:
            more = onward[q] if q < b else 0
            if more + less >= q and more + less + q >= min_words:
                run = (a - less, a + q + more)
                found[run] = min(found.get(run, q), q)
    return found


def runs_of(words: list[int], min_words: int) -> list[tuple[int, int, int]]:
    """``(start, end, period)`` of each run, by the grammar of ``words``."""
    if len(words) < min_words:
        return []
    rules = compress(words)
    lengths: list[int] = []

    def length(symbol: int) -> int:
        return 1 if symbol >= 0 else lengths[-1 - symbol]

    for pair in rules:
        lengths.append(sum(map(length, pair)))
    places: dict[int, list[int]] = {len(rules) - 1: [0]}
    by_period = defaultdict(list)
    # Rules only use earlier ones, so all places of a rule are known when it is reached.
    for rule in range(len(rules) - 1, -1, -1):
        own = places.pop(rule, None)
        if own is None:
            continue
        (a, b), at = rules[rule], own[0]
        middle = at + length(a)
        for symbol, shift in ((a, 0), (b, middle - at)):
            if length(symbol) >= min_words:
                places.setdefault(-1 - symbol, []).extend([i + shift for i in own] if shift else own)
        for (start, end), period in crossing_runs(words[at:middle], words[middle:at + lengths[rule]], min_words).items():
            by_period[period] += [(i + start, i + end) for i in own]
    runs = []
    for period, parts in by_period.items():
        parts.sort()
        start, end = parts[0]
        for i, j in parts:
            if i + period > end:
                runs.append((start, end, period))
                start, end = i, j
            end = max(end, j)
        runs.append((start, end, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def text_runs(words: list[bytes], min_words: int) -> list[tuple[int, int, int]]:
    """``(start, end, period)`` of each run of a text's words, by start and period."""
    first: dict[bytes, int] = {}
    ids = np.fromiter(map(first.setdefault, words, count()), np.uint64, len(words))
    runs = []
    for start, end in repetitive_parts(ids, -(-min_words // 2)):
        runs += [(start + i, start + j, q) for i, j, q in runs_of(ids[start:end].tolist(), min_words)]
    return runs


def _kept(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run repeats: its first period stays."""
    dropped = np.zeros(len(words) + 1, np.int64)
    for start, end, period in runs:
        dropped[start + period] += 1
        dropped[end] -= 1
    return [w for w, d in zip(words, np.cumsum(dropped[:-1]).tolist(), strict=True) if not d]


def periodic_runs(docs: DataFrame, min_words: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` (``start`` from word 0, ``length`` and ``period``,
    by start, then period) and ``collapsed`` for each row of ``docs``: the text's words
    with one space between them, of each run only the first period."""

    def find(batches):
        for batch in batches:
            counts, found, collapsed = [], [], []
            for text in byte_strings(batch.column(1)):
                words = text.split()
                runs = text_runs(words, min_words)
                counts.append(len(words))
                found.append([{"start": i, "length": j - i, "period": q} for i, j, q in runs])
                collapsed.append(b" ".join(_kept(words, runs) if runs else words))
            yield batch_of(SCHEMA, [batch.column(0), counts, found, pa.array(collapsed, pa.binary()).view(pa.string())])

    return docs.select(docs[id_col].cast("long"), docs[text_col].cast("string")).mapInArrow(find, DDL)


def run_digests(found: DataFrame) -> DataFrame:
    """For each row of :func:`periodic_runs`: the number of runs, the longest one (of
    equal ones the first, then the one with the smallest period), and digests of all runs
    and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
