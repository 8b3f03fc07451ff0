"""Exact deduplication of documents by Grace hashing.

Texts are equal when they are identical after white space (space, tab, line
feed, vertical tab, form feed, carriage return) is deleted. Of equal texts, the
row whose original text has the most code points stays; ties go to the smallest
id.

1. Every task groups the texts that it reads in a hash table and passes on one
   copy of each, so a text that fills a third of the corpus leaves each task
   once.
2. The copies are shuffled by a hash of their content. A task that receives more
   than its memory budget partitions its records to spill files by another hash,
   and each file again, until a bucket's distinct texts fit a table. The tables
   are Python dictionaries: open addressing, comparing complete content.
3. Every row joins the decision on its task's copy.

A null text counts as empty, and empty texts are equal to each other. A null id
loses every tie. Rows with the same id are separate rows. Other columns are not
read. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cadence.llm.arrow import batch_of, byte_strings
from cadence.session import scratch_path
from cadence.sources.tables import read_table

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Bytes of distinct text that a task holds in one table.
TABLE_BYTES = 64 << 20
SPILL_FILES = 16
ROWS_PER_BATCH = 2048

# row_id numbers the rows; in a copy's record it is the preferred row's number.
LOCAL_SCHEMA = pa.schema([("is_copy", pa.bool_()), ("copy_id", pa.int64()), ("row_id", pa.int64()),
                          ("doc_id", pa.int64()), ("n_points", pa.int64()), ("n_rows", pa.int64()),
                          ("content", pa.binary())])
LOCAL_DDL = ("is_copy boolean, copy_id bigint, row_id bigint, doc_id bigint, n_points bigint, n_rows bigint, "
             "content binary")
DECISION_SCHEMA = pa.schema([("copy_id", pa.int64()), ("keep_row", pa.int64()), ("keep_id", pa.int64()),
                             ("group_size", pa.int64()), ("text_sha256", pa.string())])
DECISION_DDL = "copy_id bigint, keep_row bigint, keep_id bigint, group_size bigint, text_sha256 string"


def _preference(n_points: int, doc_id: int | None) -> tuple:
    """The smallest value stays."""
    return (-n_points, doc_id is None, doc_id or 0)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or b"")
        if len(held) >= ROWS_PER_BATCH or size > TABLE_BYTES // 8:
            yield batch_of(schema, list(zip(*held, strict=True)))
            held, size = [], 0
    if held:
        yield batch_of(schema, list(zip(*held, strict=True)))


def _local_copies(table_bytes: int):
    """For each batch its rows, and for each distinct text one copy; the table
    starts anew when it is full."""

    def rows(batches):
        copy_id = row_id = TaskContext.get().partitionId() << 36
        table: dict[bytes, list] = {}
        used = 0
        for batch in batches:
            ids = batch.column(0).to_pylist()
            points = pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_pylist()
            for doc_id, n, text in zip(ids, points, byte_strings(batch.column(1)), strict=True):
                content = text.translate(None, WHITE_SPACE)
                entry = table.get(content)
                if entry is None:
                    if used > table_bytes:
                        yield from ((True, *e, c) for c, e in table.items())
                        table, used = {}, 0
                    table[content] = entry = [copy_id, row_id, doc_id, n, 0]
                    copy_id += 1
                    used += len(content) + 200
                elif _preference(n, doc_id) < _preference(entry[3], entry[2]):
                    entry[1:4] = row_id, doc_id, n
                entry[4] += 1
                yield (False, entry[0], row_id, doc_id, n, 1, None)
                row_id += 1
        yield from ((True, *e, c) for c, e in table.items())

    return lambda batches: _batches(rows(batches), LOCAL_SCHEMA)


def grace_groups(records: Iterator[tuple], table_bytes: int, level: int = 0) -> Iterator[tuple[bytes, list]]:
    """Each distinct content with its records ``(content, ...)``.

    Records go into one table while its contents fit ``table_bytes``; beyond
    that, they and the rest are partitioned to spill files, which are grouped in
    turn. The files have no name and go when they are closed.
    """
    table: dict[bytes, list] = {}
    used = 0
    files = None
    for record in records:
        content = record[0]
        if files is None:
            if content in table:
                table[content].append(record[1:])
                continue
            if not table or used + len(content) <= table_bytes:
                table[content] = [record[1:]]
                used += len(content)
                continue
            files = [tempfile.TemporaryFile() for _ in range(SPILL_FILES)]
            for old, entries in table.items():
                for entry in entries:
                    pickle.dump((old, *entry), files[xxh3_64_intdigest(old, level) % SPILL_FILES])
            table = {}
        pickle.dump(record, files[xxh3_64_intdigest(content, level) % SPILL_FILES])
    yield from table.items()
    for file in files or ():
        with file:
            file.seek(0)
            yield from grace_groups(_spilled(file), table_bytes, level + 1)


def _spilled(file) -> Iterator[tuple]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _decide(table_bytes: int):
    def records(batches):
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

    def rows(batches):
        for content, copies in grace_groups(records(batches), table_bytes):
            _, keep_row, keep_id, _, _ = min(copies, key=lambda c: _preference(c[3], c[2]))
            digest, size = hashlib.sha256(content).hexdigest(), sum(c[4] for c in copies)
            for copy_id, *_ in copies:
                yield (copy_id, keep_row, keep_id, size, digest)

    return lambda batches: _batches(rows(batches), DECISION_SCHEMA)


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` (of the text without white space)."""
    spark = docs.sparkSession
    path = scratch_path(spark, "exact-dedup")
    (docs.select(docs[id_col].cast("long"), docs[text_col].cast("string"))
     .mapInArrow(_local_copies(table_bytes), LOCAL_DDL)
     .write.partitionBy("is_copy").parquet(path))
    local = spark.read.schema(LOCAL_DDL).parquet(path)
    decisions = (local.where("is_copy").select("content", "copy_id", "row_id", "doc_id", "n_points", "n_rows")
                 .repartition(F.xxhash64("content"))
                 .mapInArrow(_decide(table_bytes), DECISION_DDL))
    rows = local.where("not is_copy").select("copy_id", "row_id", "doc_id")
    return rows.join(decisions, "copy_id").select(
        "doc_id", "keep_id", "group_size", (F.col("row_id") == F.col("keep_row")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns. Of rows that have
    both the id and the text of one that stays, one is returned."""
    kept = (exact_groups(docs, id_col, text_col).where("kept")
            .select(F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_text")))
    digest = F.sha2(F.translate(F.coalesce(docs[text_col], F.lit("")), WHITE_SPACE.decode(), ""), 256)
    rows = docs.withColumn("_text_sha256", digest)
    return (rows.join(kept, rows[id_col].eqNullSafe(F.col("_kept_id"))
                      & (rows["_text_sha256"] == F.col("_kept_text")), "left_semi")
            .dropDuplicates([id_col, "_text_sha256"]).drop("_text_sha256"))


def documents_exact_dedup(spark: SparkSession, tables_root: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    return exact_groups(read_table(spark, tables_root, "documents"))
