"""Prepares the documents table for training a language model, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written
as Parquet and read again for the next stage. All but the last return the columns of
``docs``:

* ``toxicity`` drops documents that a classifier trained on the labels table rejects;
* ``exact_dedup`` keeps one document of each text;
* ``near_dedup`` keeps one document of each group whose five-word shingles are 80 per
  cent the same;
* ``mixing`` drops part of the low-quality text if it has over a tenth of the tokens;
* ``packing`` gives each document's tokens their place in sequences of 4096.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import exact_dedup, mixing, near_join, packing, toxicity
from cadence.session import scratch_path
from cadence.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    scores = toxicity.score_toxicity(docs, read_table(spark, sf_dir, "labels"), F.lit(False))
    toxic = scores.where("predicted = 1").select(F.col("doc_id").alias("_toxic_id"))
    return docs.join(toxic, docs["doc_id"].eqNullSafe(F.col("_toxic_id")), "left_anti")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_join.drop_near_copies(docs)


def mix_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = mixing.quality_labels(read_table(spark, sf_dir, "labels"))
    mixed = mixing.mix(docs, labels, mixing.QUALITY_TARGETS, most_uses=1.0, limited=[0])
    return mixing.use_by_rate(docs, mixed)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack(packing.token_pieces(docs, packing.default_tokenizer()))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_by_quality),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
