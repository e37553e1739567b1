"""A bit set of fixed size that thins out rows before a join.

It never rejects a value it was built from, so the join that follows stays exact; with more
values than bits it merely lets more rows through.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BITS = 24


class BitFilter:
    """The set of the longs in ``column``; at most 2**18 words of it reach the driver."""

    def __init__(self, df: DataFrame, column: str):
        value = F.col(column)
        bit = (value.bitwiseXOR(F.shiftrightunsigned(value, BITS))
               .bitwiseXOR(F.shiftrightunsigned(value, 2 * BITS)).bitwiseAND((1 << BITS) - 1))
        words = (df.select(bit.alias("bit"))
                 .groupBy(F.shiftright("bit", 6).alias("word"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("bits")).toPandas())
        self.words = np.zeros(1 << BITS - 6, np.int64)
        self.words[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)

    def may_hold(self, values: np.ndarray) -> np.ndarray:
        value = values.astype(np.int64).view(np.uint64)
        bit = (value ^ value >> np.uint64(BITS) ^ value >> np.uint64(2 * BITS)) & np.uint64((1 << BITS) - 1)
        word = self.words.view(np.uint64)[(bit >> np.uint64(6)).astype(np.int64)]
        return (word >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)

    def column(self, value: Column) -> Column:
        @F.pandas_udf(T.BooleanType())
        def held(values: pd.Series) -> pd.Series:
            return pd.Series(self.may_hold(values.to_numpy()))

        return held(value)
