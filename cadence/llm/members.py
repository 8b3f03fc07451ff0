"""A test for ids that spares most rows a shuffle before an exact join."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter that goes to all tasks: 4 MB, however many ids there are.
FILTER_BITS = 1 << 25


def member_test(ids: DataFrame) -> Callable[[Column], Column]:
    """A test that holds for all ids in the one column of ``ids`` and for few others.

    The more ids there are, the more others pass, so an exact join has to follow.
    """
    def place(column: Column) -> Column:
        return F.pmod(F.xxhash64(column.cast("long")), F.lit(FILTER_BITS))

    words = (ids.select(place(F.col(ids.columns[0])).alias("place"))
             .groupBy(F.expr("shiftright(place, 6)").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, int(place & 63))")).alias("bits")).toArrow())
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[words.column("word").to_numpy()] = words.column("bits").to_numpy()

    def held(places: pd.Series) -> pd.Series:
        at = places.to_numpy()
        return pd.Series((table[at >> 6] >> (at & 63)) & 1 == 1)

    test = F.pandas_udf(held, "boolean")
    return lambda column: test(place(column))
