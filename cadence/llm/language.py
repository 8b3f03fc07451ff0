"""Identifying the language of texts with a string-kernel classifier.

The classifier (:mod:`cadence.llm.spectrum`) is fitted on a sample of rows whose
language is known, and scores every whole text. Texts that are null or have no
letter, and all texts if no language is known, are ``und`` with score 0. Rows with
repeated or null ids are separate rows. Other columns are not read.
"""

from __future__ import annotations

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import spectrum
from cadence.llm.arrow import batch_of, byte_strings
from cadence.llm.samples import draw
from cadence.sources.tables import read_table

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
SCHEMA = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("lang_pred", pa.string()), ("score", pa.float64())])
DDL = "doc_id bigint, held_out boolean, lang_pred string, score double"


def identify_languages(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` (0 to 1). Languages are
    learned from rows that aren't ``held_out``."""
    rows = docs.select(docs[id_col].cast("long").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       docs[text_col].cast("string").alias("text"), docs[lang_col].alias("label"))
    known = rows.where("not held_out and label is not null and text is not null")
    languages, matrix = spectrum.fit_on(draw(known, spectrum.SAMPLE))

    def predict(batches):
        for batch in batches:
            found, scores = [], []
            texts = byte_strings(batch.column(2))
            for text, row in zip(batch.column(2).to_pylist(), spectrum.scores(texts, matrix), strict=True):
                known = bool(languages and text and LETTER.search(text))
                best = int(row.argmax()) if known else 0
                found.append(languages[best] if known else UNKNOWN)
                scores.append(min(1.0, max(0.0, float(row[best]))) if known else 0.0)
            yield batch_of(SCHEMA, [batch.column(0), batch.column(1), found, scores])

    return rows.select("id", "held_out", "text").mapInArrow(predict, DDL)


def documents_language(spark: SparkSession, tables_root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, tables_root, "documents")
    return identify_languages(docs, F.crc32(docs["doc_id"].cast("string")) % 4 == 2)
