"""Bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def draw(rows: DataFrame, size: int) -> DataFrame:
    """About ``size`` of the rows ``(id, label, ...)`` of each label, or all if there
    are fewer, drawn by a hash of the id. Rows without a label are left out."""
    counts = rows.where("label is not null").groupBy("label").count().collect()
    if not counts:
        return rows.limit(0)
    share = F.create_map(*(F.lit(x) for r in counts for x in (r.label, min(1.0, size / r["count"]))))
    return rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < F.try_element_at(share, F.col("label")) * (1 << 30))
