"""Packing against direct tokenisation, and the bin filling against brute force."""

from __future__ import annotations

import itertools
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cadence.llm import packing

# Made-up texts with white space, accents, apostrophes, digits and punctuation runs.
TEXTS = [None, "", " ", "EVİ. İ, İ.İ! evi̇.", "A b, c.  It's 123!!,,. x́e ÉtÉ ΣΣ.", "tab\tand\nline    end,", "word. " * 700,
         "ẞ.", "a..b,c ,. ,", "it's' don't. A'll' ÀÉß!? x\ny.\n\nz_ 'S 's' ª²½ µm é1! e\u0301. e\u0301", "x" * 5000,
         "<|endoftext|>", "end.<|endoftext|> <|startoftext|>A b <|endoftext|>, <|ENDOFTEXT|>\nc<|endoftext|>\n<|endoftext|>!? |>"]


def test_pieces_and_places(spark):
    path = packing.default_tokenizer()
    rng = random.Random(1)
    texts = TEXTS + [" ".join(["the"] * rng.randint(0, 120)) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, length int")
    capacity = 64
    rows = packing.pack(packing.token_pieces(docs, path, capacity=capacity), capacity).collect()
    tokenizer = Tokenizer.from_file(path)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted(by_doc[i], key=lambda r: r.piece)
        assert [r.start for r in own] == list(range(0, len(ids), capacity))
        for r in own:
            part = np.array(ids[r.start:r.start + capacity], "<u4").tobytes()
            assert (r.length, r.ids_crc32) == (len(part) // 4, zlib.crc32(part))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    least = -(-sum(r.length for r in rows) // capacity)
    assert len(by_sequence) <= 1.02 * least


def test_filling_is_the_fullest():
    rng = random.Random(2)
    for _ in range(200):
        items = [rng.randint(1, 30) for _ in range(rng.randint(0, 8))]
        room = rng.randint(0, 60)
        counts = {n: items.count(n) for n in set(items)}
        filling = packing.fullest_filling(counts, room)
        best = max(sum(c) for k in range(len(items) + 1) for c in itertools.combinations(items, k) if sum(c) <= room)
        assert sum(n * c for n, c in filling.items()) == best
        assert all(counts[n] >= c for n, c in filling.items())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert packing.pack(packing.token_pieces(docs, packing.default_tokenizer())).count() == 0


def test_workers_keep_no_words_after_a_task(spark):
    path = packing.default_tokenizer()
    docs = spark.range(800, numPartitions=8).selectExpr("id as doc_id", "concat('word', id) as text")
    assert packing.token_pieces(docs, path).count() == 800

    def remembered(batches):
        for batch in batches:
            yield packing.batch_of(pa.schema([("words", pa.int64())]), [[len(packing.word_ids(path))] * len(batch)])

    words = spark.range(64, numPartitions=64).mapInArrow(remembered, "words bigint")
    assert {r.words for r in words.collect()} == {0}


def test_default_tokenizer_is_in_the_named_folder():
    assert os.path.dirname(packing.default_tokenizer()) == os.environ["TOKENIZER_DIR"].rstrip("/")
