"""Mixing documents to target weights of domains, with soft membership.

A classifier trained on labelled documents gives every document a probability for
each domain. Each document gets a rate, the expected number of times that it is
used. Rates are fitted by least squares, so that the expected tokens of each domain,
over all documents and probabilities, match its target share. Projected gradient
steps start from a rate of 1 and keep rates at 0 or more, and at ``most_uses`` or less.
They end when the projected gradient is near zero. Misses are measured by how much the
rates would have to change to make up for them, so a scarce domain takes no more steps
than others, and each step carries on part of the last one's change.

Probabilities are rounded, so documents with equal ones have equal rates, and a
gradient needs one row for each different set of probabilities. Spark sums these rows;
only one total for each domain leaves it. A document's copies are its rate's whole
part, and one more if a hash of its id falls below the rest.

The tokens to aim for are as many as the targets allow without using the scarcest
domain more than once. A domain can also be limited: its target is then an upper bound.
If no bound is exceeded, all rates are 1, and otherwise the tokens to aim for don't
depend on how scarce the limited domains are. Tokens are words between white space. A null text counts as
empty and gets the probabilities of an empty text. Rows with repeated ids count and are
used alike. Other columns are not read. Without labelled documents, all rates are 1.
"""

from __future__ import annotations

import json
from collections.abc import Collection

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import spectrum
from cadence.llm.arrow import byte_strings
from cadence.llm.samples import draw
from cadence.session import scratch_path
from cadence.sources.tables import read_table

#: Shares of the tokens by the labelled quality of documents.
QUALITY_TARGETS = {1: 0.9, 0: 0.1}
#: Decimals of probabilities.
DECIMALS = 2
#: The projected gradient counts as zero when a step moves less than this share of each domain's tokens.
CLOSE = 1e-4


def _memberships(rows: DataFrame, labelled: DataFrame) -> tuple[list, DataFrame]:
    """The domains, and ``doc_id``, ``n_tokens`` and the ``domains``' probabilities of
    each row ``(id, text)``."""
    known = labelled.where("domain is not null").groupBy(F.col("doc_id").alias("id")).agg(F.min("domain").alias("label"))
    # The sample is a few hundred rows for each domain.
    domains, matrix = spectrum.fit_on(rows.join(F.broadcast(draw(known, spectrum.SAMPLE)), "id"))

    def predict(batches):
        for batch in batches:
            texts = byte_strings(batch.column(1))
            scores = np.array(list(spectrum.scores(texts, matrix))).reshape(len(texts), -1)
            own = np.maximum(scores, 10.0 ** -DECIMALS)
            own = np.round(own / own.sum(axis=1, keepdims=True), DECIMALS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t.split()) for t in texts], pa.int64()), pa.array(list(own), pa.list_(pa.float64()))],
                ["doc_id", "n_tokens", "domains"])

    return domains, rows.mapInArrow(predict, "doc_id bigint, n_tokens bigint, domains array<double>")


def _after(domains: Column, steps: list[tuple[float, list[float]]], most_uses: float) -> Column:
    """A document's ``rate`` after the steps, and where the last one started ``from``.
    A step has the part of the last change to carry on, and a number for each domain."""
    state = F.struct(F.lit(1.0).alias("rate"), F.lit(0.0).alias("change"), F.lit(1.0).alias("from"))
    if not steps:
        return state
    # One constant, as thousands of literals would take longer to plan than to use.
    taken = F.from_json(F.lit(json.dumps([{"carried": c, "step": s} for c, s in steps])), "array<struct<carried double, step array<double>>>")

    def move(last, own):
        start = last["rate"] + own["carried"] * last["change"]
        down = F.aggregate(F.zip_with(own["step"], domains, lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
        rate = F.least(F.lit(most_uses), F.greatest(F.lit(0.0), start - down))
        return F.struct(rate.alias("rate"), (rate - last["rate"]).alias("change"), start.alias("from"))

    return F.aggregate(taken, state, move)


def fit_rates(members: DataFrame, targets: list[float], most_uses: float,
              limited: list[bool] | None = None) -> list[tuple[float, list[float]]]:
    """The gradient steps that fit the rates of ``members(domains, n_tokens)``. Targets
    of ``limited`` domains are upper bounds."""
    groups = members.groupBy("domains").agg(F.sum("n_tokens").cast("double").alias("tokens"))
    path = scratch_path(members.sparkSession, "domain-groups")
    groups.write.parquet(path)
    groups = members.sparkSession.read.schema(groups.schema).parquet(path)
    n = len(targets)
    at = [F.col("domains")[i] for i in range(n)]
    sums = groups.agg(*(F.sum(F.col("tokens") * a * b) for a in at for b in at), *(F.sum(F.col("tokens") * a) for a in at)).first()
    if sums[0] is None:
        return []
    there = np.array(sums[n * n:])
    # The small addition keeps domains apart that all documents have in the same proportion.
    scale = np.linalg.pinv(np.array(sums[:n * n]).reshape(n, n) + 1e-6 * np.diag(there), hermitian=True)
    share = np.array(targets) / sum(targets)
    bound = np.array(limited or [False] * n)
    if bound.any() and (there <= share * there.sum())[bound].all():
        return []
    goal = share * min((t / s for t, s, b in zip(there, share, bound, strict=True) if s and not b), default=0)
    steps: list[tuple[float, list[float]]] = []
    near, change, pace, moved = CLOSE * there, np.zeros(n), 1.0, there
    while (moved > near).any():
        next_pace = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        carried = (pace - 1) / next_pace
        step = scale @ (there + carried * change - goal)
        steps.append((carried, step.tolist()))
        after = _after(F.col("domains"), steps, most_uses)
        found = (groups.select("domains", "tokens", after.alias("after"))
                 .agg(*(F.sum(F.col("tokens") * F.col("after.rate") * a) for a in at),
                      *(F.sum(F.col("tokens") * F.abs(F.col("after.rate") - F.col("after.from")) * a) for a in at)).first())
        change, there, moved = np.array(found[:n]) - there, np.array(found[:n]), np.array(found[n:])
        # A change uphill went too far, so the next step starts afresh.
        pace = 1.0 if step @ change > 0 else next_pace
    return steps


def mix(docs: DataFrame, labelled: DataFrame, targets: dict, most_uses: float = float("inf"), id_col: str = "doc_id",
        text_col: str = "text", limited: Collection = ()) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``domains`` (a map of probabilities), ``rate`` and
    ``copies`` for each row of ``docs``. ``labelled`` has ``doc_id`` and ``domain``;
    ``targets`` has each domain's share of the tokens, 0 if it has none. Those of the
    ``limited`` domains are upper bounds."""
    spark = docs.sparkSession
    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text"))
    domains, members = _memberships(rows, labelled)
    path = scratch_path(spark, "domain-members")
    members.write.parquet(path)
    members = spark.read.schema(members.schema).parquet(path)
    steps = fit_rates(members, [targets.get(d, 0.0) for d in domains], most_uses, [d in limited for d in domains]) if domains else []
    rated = members.withColumn("rate", _after(F.col("domains"), steps, most_uses)["rate"])
    part = F.pmod(F.xxhash64(F.lit("copies"), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    names = F.array(*map(F.lit, domains)) if domains else F.array().cast("array<string>")
    return rated.select("doc_id", "n_tokens", F.map_from_arrays(names, "domains").alias("domains"), "rate",
                        (F.floor("rate") + (part < F.col("rate") - F.floor("rate")).cast("long")).alias("copies"))


def use_by_rate(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` as often as ``mixed`` (of :func:`mix`) says."""
    copies = mixed.groupBy(F.col("doc_id").alias("_mixed_id")).agg(F.max("copies").cast("int").alias("_copies"))
    return (docs.join(copies, docs[id_col].eqNullSafe(F.col("_mixed_id")))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies"))))
            .select(*(docs[c] for c in docs.columns)))


def quality_labels(labels: DataFrame) -> DataFrame:
    return labels.select("doc_id", F.col("quality").alias("domain"))


def documents_mixed(spark: SparkSession, tables_root: str) -> DataFrame:
    """How often to use every document, for nine tenths of good text."""
    return mix(read_table(spark, tables_root, "documents"), quality_labels(read_table(spark, tables_root, "labels")),
               QUALITY_TARGETS)
