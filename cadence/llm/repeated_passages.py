"""Removing passages that occurred earlier in the corpus.

Texts are UTF-8 bytes. A byte is removed if a string of 100 bytes covers it that also
starts earlier: in a document with a smaller id, or earlier in the same one. Strings
overlap freely, never cross documents, and are judged on the input.

1. Every string of 100 bytes has an anchor, the 32 bytes in it with the smallest
   hash. Equal strings have equal anchors at the same place. Strings that follow
   one another mostly share an anchor, so there is one row for about 35 bytes.
2. Only anchors that occur twice can belong to repeated strings. Their surroundings
   are cut out of the texts. Of equal surroundings, each task passes on the earliest and
   marks the others, so a passage that is everywhere leaves each task once.
3. The surroundings of an anchor are read in the order of the corpus, many anchors at a
   time. Their suffix array, built by linear grouping (see ``suffix_order``), brings
   equal strings of 100 bytes together. All but the first are marked.
4. Each document's marked strings are merged and cut out.

Hashes only choose what is sorted, but for an anchor with more surroundings than a task
sorts at once: its later ones are compared with 64-bit hashes of the earlier. A null text counts as
empty. A null id counts as the largest. Rows with the same id are separate documents, in the
order of their texts. Other columns are not read.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.arrow import batch_of, byte_strings
from cadence.llm.sharding import number_rows
from cadence.llm.suffix_order import string_numbers
from cadence.sources.tables import read_table

LENGTH = 100
ANCHOR = 32
#: Strings of a text that are looked at together.
STRINGS_AT_ONCE = 1 << 20
#: Bytes of surroundings that a task remembers at once.
REMEMBERED_BYTES = 48 << 20
NO_ID = 2**63 - 1

BASE = 0x9E3779B97F4A7C15
PLACE = np.uint64(0xFFFFFF)

STRINGS_DDL = "anchor bigint, id bigint, strings bigint"
SURROUNDINGS_SCHEMA = pa.schema([("anchor", pa.int64()), ("id", pa.int64()), ("strings", pa.int64()),
                                 ("bytes", pa.binary())])
SURROUNDINGS_DDL = f"{STRINGS_DDL}, bytes binary"
RESULT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                           ("n_spans", pa.int64()), ("kept", pa.binary())])
RESULT_DDL = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64, endpoint=False)


@lru_cache(maxsize=4)
def _powers(n: int, base: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def string_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """A hash of each string of ``length`` bytes, from sums of the text's prefixes."""
    size = 1 << int(len(text)).bit_length()
    inverse = pow(BASE, -1, 1 << 64)
    sums = np.cumsum(_byte_values()[text] * _powers(size, inverse)[:len(text)])
    sums = np.concatenate([np.zeros(1, np.uint64), sums])
    hashes = (sums[length:] - sums[:-length]) * _powers(size, BASE)[:len(text) - length + 1]
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def anchored_strings(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchors of a text, and the strings of each: the first one's start times
    256 plus their number."""
    anchors, strings = [], []
    for at in range(0, len(text) - LENGTH + 1, STRINGS_AT_ONCE):
        hashes = string_hashes(text[at:at + STRINGS_AT_ONCE + LENGTH - 1], ANCHOR)
        least = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64)
        width, size = LENGTH - ANCHOR + 1, 1
        while 2 * size <= width:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if size < width:
            least = np.minimum(least[:size - width], least[width - size:])
        places = (least & PLACE).astype(np.int64)
        starts = np.flatnonzero(np.diff(places, prepend=-1))
        anchors.append(hashes[places[starts]].view(np.int64))
        strings.append((starts + at) * 256 + np.diff(starts, append=len(places)))
    if not anchors:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(anchors), np.concatenate(strings)


def _anchors(batches):
    for batch in batches:
        found = [anchored_strings(np.frombuffer(t, np.uint8)) for t in byte_strings(batch.column(1))]
        ids = np.repeat(batch.column(0).to_numpy(), [len(a) for a, _ in found])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([np.empty(0, np.int64), *(f[0] for f in found)])), pa.array(ids),
             pa.array(np.concatenate([np.empty(0, np.int64), *(f[1] for f in found)]))], ["anchor", "id", "strings"])


def _repeated(batches):
    """Of rows ordered by anchor, those whose anchor has another row."""
    held = np.empty((3, 0), np.int64)
    last = None
    for batch in batches:
        rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        if not rows.shape[1]:
            continue
        same = rows[0, 1:] == rows[0, :-1]
        keep = np.concatenate([[rows[0, 0] == last], same]) | np.concatenate([same, [False]])
        # The last row waits for the next batch, unless it is known to be repeated.
        held = rows[:, -1:] if not keep[-1] else held[:, :0]
        last = rows[0, -1] if keep[-1] else None
        yield pa.RecordBatch.from_arrays([pa.array(r) for r in rows[:, keep]], ["anchor", "id", "strings"])


def _surroundings(batches):
    """Cuts out the bytes of each row's strings. Rows that are known to repeat
    earlier ones of the task have none."""
    def emitted(rows):
        return batch_of(SURROUNDINGS_SCHEMA, list(zip(*rows, strict=True)))

    earliest: dict[tuple[int, bytes], tuple[int, int]] = {}
    used, repeats = 0, []
    for batch in batches:
        found = batch.column(2)
        anchors, strings = (found.flatten().field(i).to_pylist() for i in range(2))
        at = 0
        for doc_id, text, n in zip(batch.column(0).to_pylist(), byte_strings(batch.column(1)),
                                   found.value_lengths().to_pylist(), strict=True):
            for anchor, own in zip(anchors[at:at + n], strings[at:at + n], strict=True):
                start, count = divmod(own, 256)
                key, place = (anchor, text[start:start + count + LENGTH - 1]), (doc_id, own)
                other = earliest.setdefault(key, place)
                if other == place:
                    used += count + LENGTH + 250
                    continue
                if place < other:
                    earliest[key], place = place, other
                repeats.append((place[1] ^ place[0], *place, None))
            at += n
            if used > REMEMBERED_BYTES:
                yield emitted([(a, *p, b) for (a, b), p in earliest.items()])
                earliest, used = {}, 0
            if len(repeats) > 50_000:
                yield emitted(repeats)
                repeats = []
    rest = [*repeats, *((a, *p, b) for (a, b), p in earliest.items())]
    for i in range(0, len(rest), 50_000):
        yield emitted(rest[i:i + 50_000])


def _repeats(texts: list[bytes], row: np.ndarray, nth: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each string of a batch occurred earlier in it.

    ``row`` and ``nth`` say where each string is in ``texts``. A part of a text that is
    equal to an earlier part repeats as a whole. The others are cut down to where their
    hashes still repeat, until nothing changes. What is left is sorted.
    """
    repeated = np.zeros(len(row), bool)
    left = np.arange(len(row))
    while len(left):
        starts = np.flatnonzero(np.diff(row[left], prepend=-1))
        rows, low = row[left[starts]], nth[left[starts]]
        high = nth[left[np.append(starts[1:], len(left)) - 1]]
        parts: dict[bytes, int] = {}
        used, shift = 0, np.full(len(texts), -LENGTH * 256)
        for r, i, j in zip(rows.tolist(), low.tolist(), high.tolist(), strict=True):
            part = texts[r][i:j + LENGTH]
            if parts.setdefault(part, used) == used:
                shift[r] = used - i
                used += len(part)
        new = shift[row[left]] > -LENGTH * 256
        repeated[left[~new]] = True
        _, which, times = np.unique(hashes[left[new]], return_inverse=True, return_counts=True)
        often = left[new][times[which] > 1]
        if len(often) == len(left):
            numbers = string_numbers(b"".join(parts), shift[row[left]] + nth[left], LENGTH)
            repeated[left] = True
            repeated[left[np.unique(numbers, return_index=True)[1]]] = False
            break
        left = often
    return repeated


def _seen_before(batches):
    """Of rows ordered by anchor, id and start, the strings that occurred before."""
    last, seen = None, np.empty(0, np.uint64)
    for batch in batches:
        whole = batch.filter(batch.column(3).is_null())
        yield pa.RecordBatch.from_arrays([whole.column(1), whole.column(2)], ["id", "strings"])
        batch = batch.filter(batch.column(3).is_valid())
        if not batch.num_rows:
            continue
        anchors, ids, strings = (batch.column(i).to_numpy() for i in range(3))
        texts = batch.column(3).to_pylist()
        hashes = string_hashes(np.frombuffer(b"".join(texts), np.uint8), LENGTH)
        counts = strings % 256
        ends = np.cumsum(counts)
        row = np.repeat(np.arange(len(counts)), counts)
        nth = np.arange(ends[-1]) - np.repeat(ends - counts, counts)
        hashes = hashes[np.repeat(np.cumsum(counts + LENGTH - 1) - counts - LENGTH + 1, counts) + nth]
        before = _repeats(texts, row, nth, hashes)
        # An anchor can have rows in several batches. Hashes stand for the earlier ones.
        if anchors[0] == last:
            before |= (anchors[row] == last) & np.isin(hashes, seen)
        own = np.unique(hashes[anchors[row] == anchors[-1]])
        seen = np.union1d(seen, own) if anchors[-1] == last else own
        last = anchors[-1]
        # Runs of marked strings of a row.
        edges = np.diff(np.where(before, row, -1), prepend=-1) != 0
        starts = np.flatnonzero(edges & before)
        stops = np.flatnonzero(np.append(edges, True))
        lengths = stops[np.searchsorted(stops, starts, side="right")] - starts
        marked = (strings[row[starts]] // 256 + nth[starts]) * 256 + lengths
        yield pa.RecordBatch.from_arrays([pa.array(ids[row[starts]]), pa.array(marked)], ["id", "strings"])


def _cut(batches):
    for batch in batches:
        out: list[tuple] = []
        marked = batch.column(2)
        flat, at = marked.flatten().to_numpy(zero_copy_only=False), 0
        for doc_id, text, n in zip(batch.column(0).to_pylist(), byte_strings(batch.column(1)),
                                   marked.value_lengths().to_pylist(), strict=True):
            n = n or 0
            own = np.sort(flat[at:at + n])
            at += n
            spans, kept, end = 0, [], 0
            for start, count in zip((own // 256).tolist(), (own % 256).tolist(), strict=True):
                if start > end or not spans:
                    spans += 1
                    kept.append(text[end:start])
                end = max(end, start + count + LENGTH - 1)
            rest = b"".join([*kept, text[end:]])
            out.append((doc_id, len(text), len(text) - len(rest), spans, rest))
        if out:
            yield batch_of(RESULT_SCHEMA, list(zip(*out, strict=True)))


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and
    ``kept`` (the remaining bytes) for each row of ``docs``."""
    documents = docs.select(F.coalesce(docs[id_col].cast("long"), F.lit(NO_ID)).alias("id"),
                            docs[text_col].cast("string").alias("text"), docs[id_col].cast("long").alias("doc_id"))
    if not documents.groupBy("id").count().where("count > 1").isEmpty():
        # Repeated ids can't tell texts apart; numbers in the same order can.
        documents = number_rows(documents, ["id", "text"], "number").select(F.col("number").alias("id"), "text", "doc_id")
    repeated = (documents.select("id", "text").mapInArrow(_anchors, STRINGS_DDL)
                .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_repeated, STRINGS_DDL)
                .groupBy("id").agg(F.collect_list(F.struct("anchor", "strings")).alias("found")))
    # Both joins read the same columns of the documents, so that Spark shuffles the texts only once.
    marked = (documents.join(repeated, "id").select("id", "text", "found", "doc_id")
              .mapInArrow(_surroundings, SURROUNDINGS_DDL)
              .repartition("anchor").sortWithinPartitions("anchor", "id", "strings")
              .mapInArrow(_seen_before, "id bigint, strings bigint")
              .groupBy("id").agg(F.collect_list("strings").alias("marked")))
    return documents.join(marked, "id", "left").select("doc_id", "text", "marked").mapInArrow(_cut, RESULT_DDL)


def documents_repeated_passages(spark: SparkSession, tables_root: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    cut = cut_repeated_passages(read_table(spark, tables_root, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
