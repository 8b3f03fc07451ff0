"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.session import ensure_checkpoint_dir


def _stars(edges: DataFrame) -> DataFrame:
    """Links every id to the smallest of its neighbours, first the larger ones and
    then the smaller ones. Components stay as they are."""
    both = edges.unionByName(edges.select(F.col("a").alias("b"), F.col("b").alias("a")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    least = larger.groupBy("a").agg(F.min("b").alias("least"))
    return (larger.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b"))).distinct())


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest id that links lead to) for each id
    of ``edges(a, b)``, except those that are the smallest themselves.

    Every round shortens the paths to the smallest ids; a few rounds are enough
    for any size. Each is checkpointed to the shared folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = (edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if found == state or not found[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state, edges = found, _stars(edges).checkpoint()
