"""Filters of fixed size that tell which ids cannot be in a set, however large the set is."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 27


def filter_of(ids: DataFrame) -> np.ndarray:
    """A bitmap of ``2**FILTER_BITS`` places for the column ``id``.

    Its size is fixed. The more ids it holds, the more others pass too: these
    are counted for nothing, but never change a result.
    """
    place = F.shiftrightunsigned("id", 64 - FILTER_BITS)
    bits = ids.groupBy(F.shiftright(place, 6).alias("slot")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(id, {64 - FILTER_BITS}) & 63 as int))")).alias("bits"))
    found = bits.toArrow()
    made = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    made[found.column("slot").to_numpy()] = found.column("bits").to_numpy()
    return made.view(np.uint64)


def in_filter(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether a filter may hold each id; it never denies one that it holds."""
    place = ids >> np.uint64(64 - FILTER_BITS)
    return (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def may_be_in(ids: DataFrame, id_column: Column) -> Column:
    """Whether a value's hash may be among the hashes in column ``id`` of ``ids``; false means that it is not."""
    shared = ids.sparkSession.sparkContext.broadcast(filter_of(ids))

    @F.pandas_udf("boolean")
    def held(values: pd.Series) -> pd.Series:
        return pd.Series(in_filter(shared.value, values.to_numpy(np.int64).view(np.uint64)))

    return held(id_column)
