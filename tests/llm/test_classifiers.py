"""Language, toxicity and mixing on small made-up texts. The insults are made up."""

from __future__ import annotations

import random
import tracemalloc

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cadence.llm import language, mixing, toxicity

ENGLISH = "the of and water house people with from other which their about would these thing".split()
GERMAN = "der und nicht wasser haus menschen mit auch andere welche ihre würde diese sache schön".split()
INSULTS = ["grumblehead", "slimewit", "dungface"]


def prose(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n)) + "."


def test_language(spark):
    rng = random.Random(9)
    rows = [(i, prose(rng, (ENGLISH, GERMAN)[i % 2], rng.randint(3, 40)), ("en", "de")[i % 2], "x") for i in range(300)]
    rows += [(300, None, "en", "x"), (301, "", "de", "x"), (302, "12 !", "en", "x"), (None, "the water", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score string")
    found = {r.doc_id: r for r in language.identify_languages(docs, F.col("doc_id") % 4 == 2).collect()}
    assert len(found) == len(rows)
    held_out = [r for i, r in found.items() if i is not None and i < 300 and r.held_out]
    assert sum(r.lang_pred == ("en", "de")[r.doc_id % 2] for r in held_out) >= 0.97 * len(held_out) > 50
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (300, 301, 302))
    assert found[None].lang_pred == "en"
    unknown = language.identify_languages(docs.withColumn("lang", F.lit(None).cast("string")), F.lit(False))
    assert {r.lang_pred for r in unknown.collect()} == {"und"}


def test_toxicity_with_disguised_insults(spark):
    rng = random.Random(10)
    rows, labels = [], []
    for i in range(400):
        words = [rng.choice(ENGLISH) for _ in range(rng.randint(10, 60))]
        if i % 4 == 0:
            for insult in rng.sample(INSULTS, 2):
                words.insert(rng.randrange(len(words)), insult)
        rows.append((i, " ".join(words), "x"))
        labels.append((i, int(i % 4 == 0)))
    rows += [(1000, "the grum-blehead of water and slimxewit people", "x"), (1001, None, "x"), (1002, "", "x"),
             (1003, "s l i m e w i t and d.u.n.g.f.a.c.e with people", "x"), (None, "the water", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score string")
    table = spark.createDataFrame([*labels, (1, None), (2000, 1)], "doc_id bigint, toxic int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, table, F.col("doc_id") % 5 == 0).collect()}
    assert len(found) == len(rows)
    held_out = [found[i] for i, _ in labels if i % 5 == 0]
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held_out) >= 0.95 * len(held_out)
    assert (found[1000].predicted, found[1001].predicted, found[1002].predicted, found[None].predicted) == (1, 0, 0, 0)
    assert found[1003].predicted == 1
    assert {r.score for r in toxicity.score_toxicity(docs, table.limit(0), F.lit(False)).collect()} == {0.0}


def test_training_for_toxicity_needs_little_memory():
    rng = random.Random(12)
    # Random letters, made up for the test.
    words = ["\1" + "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(5, 11))) for _ in range(4000)]
    tracemalloc.start()
    try:
        toxicity._word_model({w: 5 for w in words[:toxicity.TOXIC_WORDS]}, {w: 3 for w in words[toxicity.TOXIC_WORDS:]})
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 150 << 20


def test_mixing_meets_targets(spark):
    rng = random.Random(11)
    rows = [(i, prose(rng, GERMAN if i % 3 == 0 else ENGLISH, rng.randint(5, 60)), "x") for i in range(600)]
    rows += [(700, None, "x"), (None, "the water", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, rate string")
    labelled = spark.createDataFrame([(i, "de" if i % 3 == 0 else "en") for i in range(0, 600, 2)], "doc_id bigint, domain string")
    mixed = mixing.mix(docs, labelled, {"en": 0.5, "de": 0.5})
    assert mixed.count() == len(rows)
    totals = mixed.select(*(F.sum(F.col("n_tokens") * F.col("rate") * F.col("domains")[d]).alias(d) for d in ("en", "de"))).first()
    assert totals.en == pytest.approx(totals.de, rel=0.02)
    assert mixed.where("rate < 0 or abs(copies - rate) >= 1").count() == 0
    used = mixing.use_by_rate(docs, mixed)
    assert used.columns == docs.columns
    assert used.count() == mixed.agg(F.sum("copies")).first()[0]


def test_mixing_without_labels_and_without_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id bigint, text string")
    labelled = spark.createDataFrame([], "doc_id bigint, domain int")
    assert {r.rate for r in mixing.mix(docs, labelled, {1: 1.0}).collect()} == {1.0}
    assert mixing.mix(docs.limit(0), labelled, {1: 1.0}).count() == 0


@pytest.mark.parametrize("low_of_100", [3, 40])
def test_pipeline_mixing_drops_only_excess_low_quality_text(spark, tmp_path, low_of_100):
    rng = random.Random(12)
    rows = [(i, prose(rng, GERMAN if i % 100 < low_of_100 else ENGLISH, 40)) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 100 >= low_of_100)) for i in range(1000)], "doc_id bigint, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    kept = [r.doc_id for r in corpus_pipeline.mix_by_quality(spark, docs, str(tmp_path)).collect()]
    low = sum(i % 100 < low_of_100 for i in kept)
    assert len(kept) - low >= 0.995 * 10 * (100 - low_of_100)
    if low_of_100 == 3:
        assert len(kept) == len(rows)
    else:
        assert 0.07 < low / len(kept) < 0.13


def test_mixing_meets_targets_of_scarce_domains(spark):
    # A two-hundredth of the tokens is German.
    rng = random.Random(13)
    rows = [(i, prose(rng, GERMAN if i % 200 == 0 else ENGLISH, 30)) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labelled = spark.createDataFrame([(i, "de" if i % 200 == 0 else "en") for i in range(2000)], "doc_id bigint, domain string")
    mixed = mixing.mix(docs, labelled, {"en": 0.7, "de": 0.3})
    totals = mixed.select(*(F.sum(F.col("n_tokens") * F.col("rate") * F.col("domains")[d]).alias(d) for d in ("en", "de"))).first()
    assert totals.de / (totals.de + totals.en) == pytest.approx(0.3, rel=0.01)


@pytest.mark.parametrize("insults", [["vub", "zq"], ["vub", "zq", "grumblehead"]])
def test_toxicity_learns_short_insults(insults):
    rng = random.Random(14)
    texts = [prose(rng, ENGLISH, 30) + (f" {insults[i // 4 % len(insults)]}!" if i % 4 == 0 else "") for i in range(400)]
    model = toxicity.train(texts, [int(i % 4 == 0) for i in range(400)])
    found = model.scores(["the water of people and Vub, with the house", "the zq of water", "the water of vubs and house", ""])
    assert list(found >= 0.5) == [True, True, False, False]


def test_toxicity_is_the_same_with_repeated_texts_and_learns_rare_forms(spark):
    # Every made-up insult begins alike and ends differently.
    rng = random.Random(15)
    texts = [prose(rng, ENGLISH, 40) + (f" snurg{prose(rng, ENGLISH, 1)}" if i % 4 == 0 else "") for i in range(600)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "id long, toxic int")
    found = []
    for copies in (1, 5):
        repeated = rows.crossJoin(spark.range(copies).select(F.col("id").alias("copy")))
        docs = repeated.select((F.col("id") + 1000 * F.col("copy")).alias("doc_id"), "text")
        known = labels.crossJoin(spark.range(copies).select(F.col("id").alias("copy")))
        known = known.select((F.col("id") + 1000 * F.col("copy")).alias("doc_id"), "toxic")
        scores = toxicity.score_toxicity(docs, known, F.pmod("doc_id", F.lit(1000)) % 5 == 0)
        found.append({r.doc_id: r.score for r in scores.where("doc_id < 1000").collect()})
    assert found[0] == pytest.approx(found[1])
    assert all((found[0][i] >= 0.5) == (i % 4 == 0) for i in range(0, 600, 5))


def test_registered_toxicity_uses_no_held_out_labels(spark, tmp_path):
    rng = random.Random(16)
    rows = [(i, prose(rng, ENGLISH, 40) + (" grumblehead" if i % 3 == 0 else "")) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    found = []
    for name, own in (("right", labels), ("other", labels.withColumn("toxic", F.when(held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))))):
        docs.write.parquet(str(tmp_path / name / "documents.parquet"))
        own.write.parquet(str(tmp_path / name / "labels.parquet"))
        found.append(sorted(toxicity.documents_toxicity(spark, str(tmp_path / name)).collect()))
    assert found[0] == found[1]
    assert all(r.predicted == (r.doc_id % 3 == 0) for r in found[0])
