"""Finding personal data by weak supervision, in SQL functions only.

Base spans are e-mail addresses, IPv4 addresses, payment card numbers and
international phone numbers that match a pattern and pass its check. They always
count. Looser forms (``name (at) host (dot) com``, ``(212) 555-0123``) are only
candidates. Three labelers vote on every span, for, against or not at all:

* pattern: a base span passes; a loose form passes if it stands free of letters
  and digits;
* gazetteer: known top-level domains, card issuers, calling and area codes, and
  public address ranges;
* context: words shortly before the span that name its kind, or name numbers that
  aren't personal, such as an order or a version.

Expectation maximisation estimates from the counts of vote patterns how reliable
each labeler is, and how likely each pattern is personal data. A logistic
classifier is then trained on these likelihoods and decides on the loose forms.
Both see one row for each kind and vote pattern, at most 162, whatever the size of
the corpus.

Offsets are code points, the end exclusive. Null texts count as empty, rows with
repeated or null ids are separate rows, and other columns are not read.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.session import scratch_path
from cadence.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = "[A-Za-z0-9._%+-]"
# Runs are matched possessively, and an address is only looked for where its run begins,
# which finds the same spans in linear time.
BASE_PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE_PATTERNS = {
    "email": (rf"(?:\G|(?<!{LOCAL})){LOCAL}++(?:\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++(?:\x20?[\[(]dot[\])]\x20?|\.)"
              r"|\x20at\x20[A-Za-z0-9-]++\x20dot\x20)[A-Za-z]{2,}+"),
    "phone": r"(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
}
CONTEXT = {
    "email": r"mail|contact|write|reach|schreib|correo|courriel",
    "ip": r"\bip\b|address|server|host|client|login",
    "card": r"card|visa|master|amex|pay|karte|carte|tarjeta",
    "phone": r"phone|call|tel\b|tel\.|mobile|fax|anruf|llama|appel",
}
OTHER_NUMBERS = r"order|version|isbn|invoice|serial|page|part no"
GAZETTEER = {
    "email": r"(?i)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu|us|ca|ch|at|it|nl)$",
    "ip": r"^(?!0|10\.|127\.|192\.168\.|169\.254\.|2[2-5][4-9]\.|2[3-5][0-9]\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|35|6)",
    "phone": r"^(?:\+[1-9]|\(?[2-9])",
}
LABELERS = ("pattern", "gazetteer", "context")
CONTEXT_POINTS = 40
BLOCK = 256


def _running_totals(lengths: Column) -> Column:
    """Sums of an array up to and with each element, by blocks, so that an array
    of n takes about n steps times the block size."""
    def total(a: Column) -> Column:
        return F.aggregate(a, F.lit(0).cast("long"), lambda s, x: s + x)

    n_blocks = F.ceil(F.size(lengths) / F.lit(BLOCK)).cast("int")
    blocks = F.transform(F.filter(F.sequence(F.lit(0), n_blocks), lambda b: b < n_blocks),
                         lambda b: total(F.slice(lengths, b * BLOCK + 1, F.lit(BLOCK))))
    return F.transform(lengths, lambda _, i: (
        total(F.slice(blocks, F.lit(1), F.floor(i / BLOCK).cast("int")))
        + total(F.slice(lengths, F.floor(i / BLOCK).cast("int") * BLOCK + 1, i % BLOCK + 1))))


def _matches(text: Column, pattern: str) -> Column:
    """Each match with the length of the text from the end of the one before."""
    pieces = F.regexp_extract_all(text, F.lit(rf"\G(?s:.*?)(?:{pattern})"), F.lit(0))
    found = F.transform(pieces, lambda p: F.struct(p.alias("piece"), F.regexp_substr(p, F.lit(pattern)).alias("match")))
    return F.transform(found, lambda f: F.struct(
        F.char_length(f["piece"]).cast("long").alias("advance"), f["match"].alias("match"),
        F.right(F.substring(f["piece"], F.lit(1), F.char_length(f["piece"]) - F.char_length(f["match"])),
                F.lit(CONTEXT_POINTS)).alias("before")))


def _passes(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.char_length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.char_length(digits).between(9, 15)
    return F.lit(True)


def _spans(matches: Column, kind: str, base: bool) -> Column:
    """The matches that pass, with their place and votes."""
    def span(m: Column, end: Column) -> Column:
        before = F.lower(m["before"])
        free = ~m["before"].rlike("[A-Za-z0-9]$")
        context = F.when(before.rlike(CONTEXT[kind]), 1).when(before.rlike(OTHER_NUMBERS), -1).otherwise(0)
        return F.struct(
            (end - F.char_length(m["match"])).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
            F.lit(base).alias("base"), (F.lit(1) if base else F.when(free, 1).otherwise(-1)).alias("pattern"),
            F.when(m["match"].rlike(GAZETTEER[kind]), 1).otherwise(-1).alias("gazetteer"), context.alias("context"),
            (_passes(kind, m["match"]) if base else F.lit(True)).alias("passes"))

    return F.filter(F.zip_with(matches, _running_totals(F.transform(matches, lambda m: m["advance"])), span),
                    lambda s: s["passes"])


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the ``base`` spans of each row, and its ``loose`` spans that
    overlap none of them, by start and kind."""
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    patterns = {**{(k, True): p for k, p in BASE_PATTERNS.items()}, **{(k, False): p for k, p in LOOSE_PATTERNS.items()}}
    names = {key: f"{key[0]}_{'base' if key[1] else 'loose'}" for key in patterns}
    matches = docs.select(docs[id_col].alias("doc_id"), *(_matches(text, p).alias(names[k]) for k, p in patterns.items()))
    spans = {base: F.array_sort(F.concat(*(_spans(F.col(names[k]), k[0], base) for k in patterns if k[1] == base)))
             for base in (True, False)}
    both = matches.select("doc_id", spans[True].alias("base"), spans[False].alias("loose"))
    return both.withColumn("loose", F.filter("loose", lambda s: ~F.exists(
        "base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))))


def estimate_reliability(patterns: dict[tuple, int], rounds: int = 100) -> dict[tuple, float]:
    """How likely each vote pattern ``(kind, *votes)`` is personal data.

    Expectation maximisation over two classes: given the class, labelers vote
    independently, each with its own chances of voting for, against or not.
    """
    likely = {p: 0.5 + 0.45 * sum(p[1:]) / len(LABELERS) for p in patterns}
    for _ in range(rounds):
        total = {c: 1.0 for c in (0, 1)}
        votes = {(c, i, v): 1 / 3 for c in (0, 1) for i in range(len(LABELERS)) for v in (-1, 0, 1)}
        for p, n in patterns.items():
            for c, weight in ((1, n * likely[p]), (0, n * (1 - likely[p]))):
                total[c] += weight
                for i, v in enumerate(p[1:]):
                    votes[c, i, v] += weight
        for p in patterns:
            odds = {c: math.log(total[c]) + sum(math.log(votes[c, i, v] / total[c]) for i, v in enumerate(p[1:]))
                    for c in (0, 1)}
            likely[p] = 1 / (1 + math.exp(max(-50.0, min(50.0, odds[0] - odds[1]))))
    return likely


def train_classifier(patterns: dict[tuple, int], likely: dict[tuple, float], steps: int = 500) -> list[float]:
    """Weights of a logistic classifier: a bias, one for each labeler's vote."""
    weights = [0.0] * (1 + len(LABELERS))
    rows = sum(patterns.values()) or 1
    for _ in range(steps):
        slope = [0.001 * w for w in weights]
        for p, n in patterns.items():
            features = (1, *p[1:])
            score = 1 / (1 + math.exp(-sum(w * x for w, x in zip(weights, features, strict=True))))
            for i, x in enumerate(features):
                slope[i] += (score - likely[p]) * x * n / rows
        weights = [w - s for w, s in zip(weights, slope, strict=True)]
    return weights


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the ``base`` spans of each row and all its ``spans``: arrays of
    structs with ``start``, ``kind`` (its place in ``KINDS``) and ``end``."""
    spark = docs.sparkSession
    path = scratch_path(spark, "personal-data")
    candidates = find_candidates(docs, id_col, text_col)
    candidates.write.parquet(path)
    stored = spark.read.schema(candidates.schema).parquet(path)
    votes = stored.select(F.inline(F.concat("base", "loose"))).groupBy("kind", *LABELERS).count().collect()
    patterns = {(r.kind, *(r[x] for x in LABELERS)): r["count"] for r in votes}
    bias, *weights = train_classifier(patterns, estimate_reliability(patterns))
    found = F.filter("loose", lambda s: F.lit(bias) + sum(
        (F.lit(w) * s[x] for w, x in zip(weights, LABELERS, strict=True)), F.lit(0.0)) > 0)
    return stored.select("doc_id", "base", F.array_sort(F.concat("base", found)).alias("spans"))


def span_list(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def documents_personal_data(spark: SparkSession, tables_root: str) -> DataFrame:
    """Per document, the number of base spans of each kind, a digest of their list,
    and the list of all spans."""
    found = personal_spans(read_table(spark, tables_root, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(span_list("base"), 256).alias("base_sha256"),
                        span_list("spans").alias("spans"))
