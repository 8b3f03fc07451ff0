"""Packing of tokenised documents into as few full-length sequences as possible.

A document is its token ids and an end id. Documents longer than a sequence are
cut into full sequences and a shorter rest; no other document is cut. Bins are
filled by minimum bin slack: for each bin, the longest piece left is combined
with the other lengths that fill it best, found by subset sums held as the bits
of an integer. A combination is used as often as its lengths last.

Only how many pieces there are of each length matters to the filling, so the
plan is made from a table with one row for each length, at most one for each token of a
sequence. Pieces are then numbered within their length, in hashed groups so that
no length is sorted in one task, and each looks up its place.

A null text counts as empty and gives one piece with the end id alone. Repeated
rows and ids are packed like others. Other columns are not read.
"""

from __future__ import annotations

import os
import string
import struct
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from cadence.llm.arrow import batch_of
from cadence.session import scratch_path
from cadence.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Words whose ids a task remembers.
REMEMBERED_WORDS = 1_000_000

PIECES_SCHEMA = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                           ("length", pa.int64()), ("ids_crc32", pa.int64())])
PIECES_DDL = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


class WordIds(dict):
    """The ids of space-separated chunks as little-endian 32-bit integers.

    The tokenizer drops white space and never joins characters across it, so a
    text's ids are those of its chunks in order. It also splits letters from signs
    that follow them. Words of Latin letters need none of the tokenizer's normalising
    and splitting and go straight to its model. Chunks with one of the tokenizer's added
    tokens, such as an end mark, are left whole, as these can contain signs and letters.
    """

    def __init__(self, tokenizer_path: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.model = self.tokenizer.model
        self.added = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {i: as_bytes.pre_tokenize_str(chr(i).lower())[0][0] for i in range(256) if chr(i).isalpha()}

    def __missing__(self, chunk: str) -> bytes:
        word = chunk.rstrip(string.punctuation)
        lower = chunk.lower()
        whole = any(token in lower for token in self.added)
        if "\n" in chunk:
            ids = b"".join(map(self.__getitem__, chunk.split("\n")))
        elif not whole and len(word) < len(chunk) and word[-1:].lower()[-1:].isalpha():
            ids = self[word] + self[chunk[len(word):]]
        else:
            if not whole and chunk.isalpha() and max(chunk) <= "\xff":
                found = [token.id for token in self.model.tokenize(chunk.translate(self.letters))]
            else:
                found = self.tokenizer.encode(chunk, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        if len(self) < REMEMBERED_WORDS and len(chunk) < 40:
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.split(" ")))


@lru_cache(maxsize=2)
def word_ids(tokenizer_path: str) -> WordIds:
    """A worker's tokenizer, with the ids that its task remembers."""
    return WordIds(tokenizer_path)


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The pieces of each document: ``doc_id``, ``piece`` from 0, ``start`` in the
    document's ids, ``length`` and ``ids_crc32``. ``tokenizer_path`` is read by
    the executors."""
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches):
        words = word_ids(tokenizer_path)
        try:
            for batch in batches:
                out: list[tuple] = []
                for doc_id, text in zip(*batch.columns, strict=True):
                    ids = words.encode(text.as_py() or "") + end
                    for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at:at + 4 * capacity]
                        out.append((doc_id.as_py(), k, at // 4, len(part) // 4, zlib.crc32(part)))
                if out:
                    yield batch_of(PIECES_SCHEMA, list(zip(*out, strict=True)))
        finally:
            # The worker stays when its task ends, and would hold the words while others work.
            words.clear()

    return docs.select(docs[id_col].cast("long"), docs[text_col].cast("string")).mapInArrow(pieces, PIECES_DDL)


def fullest_filling(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best, of those in ``counts``.

    Bit s of an integer says whether some pieces have s tokens in all. Lengths
    are added from the longest until the room can be filled exactly.
    """
    sums, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, group = min(counts[length], room // length), 1
        while left:
            group = min(group, left)
            steps.append((length, group, sums))
            sums |= sums << (length * group) & mask
            left -= group
            group *= 2
        if sums >> room & 1:
            break
    total, filling = sums.bit_length() - 1, {}
    for length, group, before in reversed(steps):
        if not before >> total & 1:
            total -= length * group
            filling[length] = filling.get(length, 0) + group
    return filling


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, list[int]]]:
    """Places for all pieces: ``(length, first sequence, sequences, offsets)``, where
    each of the sequences holds a piece of that length at each of the offsets."""
    counts, plan, sequence = dict(counts), [], 0
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        filling = fullest_filling({n: c for n, c in counts.items() if c}, capacity - longest)
        counts[longest] += 1
        filling[longest] = filling.get(longest, 0) + 1
        times = min(counts[n] // used for n, used in filling.items())
        at = 0
        for n, used in sorted(filling.items(), reverse=True):
            plan.append((n, sequence, times, list(range(at, at + n * used, n))))
            at += n * used
            counts[n] -= times * used
            if not counts[n]:
                del counts[n]
        sequence += times
    return plan


def _placed(plan: list[tuple[int, int, int, list[int]]], schema: pa.Schema):
    """Looks up each piece's place by its length and number within the length."""
    filled: dict[int, int] = {}
    rows = []
    for length, sequence, times, offsets in plan:
        first = filled.get(length, 0)
        rows.append((length, first, sequence, len(offsets), offsets[0]))
        filled[length] = first + times * len(offsets)
    lengths, firsts, sequences, uses, starts = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    bounds = np.searchsorted(lengths, np.arange(lengths.max(initial=0) + 2))

    def place(batches):
        for batch in batches:
            length = batch.column("length").to_numpy()
            number = batch.column("number").to_numpy()
            row = np.empty(len(length), np.int64)
            for n in np.unique(length):
                here, own = length == n, slice(bounds[n], bounds[n + 1])
                row[here] = own.start + np.searchsorted(firsts[own], number[here], side="right") - 1
            nth = number - firsts[row]
            yield batch_of(schema, [*batch.columns[:-1], pa.array(sequences[row] + nth // uses[row]),
                                    pa.array(starts[row] + nth % uses[row] * length)])

    return place


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (of :func:`token_pieces`) with ``sequence_id`` and ``offset``."""
    spark = pieces.sparkSession
    path = scratch_path(spark, "token-pieces")
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)).cast("int"))
     .write.parquet(path))
    stored = spark.read.schema(f"{PIECES_DDL}, part int").parquet(path)
    by_part = stored.groupBy("length", "part").count()
    counts = {r.length: r.n for r in by_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_part.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    numbered = (stored.withColumn("number", F.row_number().over(within) - 1)
                .join(firsts, ["length", "part"])
                .select(*PIECES_SCHEMA.names, (F.col("number") + F.col("first")).alias("number")))
    schema = PIECES_SCHEMA.append(pa.field("sequence_id", pa.int64())).append(pa.field("offset", pa.int64()))
    return numbered.mapInArrow(_placed(plan_bins(counts, capacity), schema),
                               f"{PIECES_DDL}, sequence_id bigint, offset bigint")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents_packed(spark: SparkSession, tables_root: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 4096 tokens."""
    return pack(token_pieces(read_table(spark, tables_root, "documents"), default_tokenizer()))
