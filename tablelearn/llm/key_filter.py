"""A bitmap of fixed size that tells tasks which keys a table can't hold.

Rows whose partner can't exist are dropped before a join shuffles them. The bitmap never takes a key
that the table holds for absent; the more keys there are, the fewer others it can rule out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 8 MB, at any number of keys.
BITS = 1 << 26
#: Spark's bitmap functions cut the positions into parts of this size.
PART_BITS = 1 << 15


def may_be_in(ids: DataFrame, column: str) -> Column:
    """False only where ``column`` has a value that isn't in the same column of ``ids``. Wide rows
    without a partner then stay where they are instead of being shuffled for a join."""
    known = KeyFilter(ids.select(F.xxhash64(column).alias("key")), "key")

    @F.pandas_udf("boolean")
    def held(keys: pd.Series) -> pd.Series:
        return pd.Series(known.may_hold(keys.to_numpy()))

    return held(F.xxhash64(column))


class KeyFilter:
    """Made from the 64-bit hashes in column ``key`` of a table; for use in Python functions."""

    def __init__(self, table: DataFrame, key: str):
        place = F.col(key).bitwiseAND(F.lit(BITS - 1)) + 1
        parts = table.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
        bitmap = np.zeros(BITS // 8, dtype=np.uint8)
        for part, bits in parts:
            start = (part - 1) * PART_BITS // 8
            bitmap[start:start + len(bits)] = np.frombuffer(bits, dtype=np.uint8)
        self._bitmap = table.sparkSession.sparkContext.broadcast(bitmap)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        place = keys.view(np.uint64) & np.uint64(BITS - 1)
        return (self._bitmap.value[place >> np.uint64(3)] >> (place & np.uint64(7))) & 1 > 0
