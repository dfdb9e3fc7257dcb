"""A bit table of keys that keeps most rows without a partner out of a join's shuffle."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The table has a fixed size (4 MB), whatever the number of keys.
BITS = 1 << 25


def key_sieve(keys: DataFrame) -> Callable[[Column], Column]:
    """A condition that is true for every key in the only column of ``keys``, and for few others.

    The more keys, the more others pass; a join has to follow for the exact answer.
    """
    def bit(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(BITS))

    place = bit(F.col(keys.columns[0]))
    found = (keys.select(F.floor(place / 8).alias("byte"), F.call_function("shiftleft", F.lit(1), (place % 8).cast("int")).alias("bit"))
             .groupBy("byte").agg(F.bit_or("bit").alias("bits")).toPandas())
    table = np.zeros(BITS // 8, np.uint8)
    table[found["byte"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)

    @F.pandas_udf("boolean")
    def holds(at: pd.Series) -> pd.Series:
        b = at.to_numpy(np.int64)
        return pd.Series((table[b >> 3] >> (b & 7).astype(np.uint8)) & 1 == 1)

    return lambda key: holds(bit(key.cast(keys.dtypes[0][1])))
