"""A filter of fixed size that tells which keys may be in a table.

The filter is an array of bits, one of which each key's hash sets. It has the same
size however many keys there are, so it can go to every task. It never misses a
key; keys that only look like one must be sorted out by a join afterwards, or by
further filters if all keys that will be asked for are known.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType

from sightline.llm.shingles import mixed

#: 2 to this power bits: eight megabytes.
FILTER_BITS = 26


def bit_filter(keys: DataFrame, key: str) -> np.ndarray:
    """Set a bit for each hash in the long column ``key``. The hashes must be evenly spread."""
    bit: Column = F.shiftrightunsigned(key, 64 - FILTER_BITS)
    words = (keys.where(F.col(key).isNotNull())
             .groupBy(F.shiftrightunsigned(bit, 6).cast("int").alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned({key}, {64 - FILTER_BITS}) & 63 as int))")).alias("bits"))
             .toArrow())
    bits = np.zeros(1 << (FILTER_BITS - 6), dtype=np.uint64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bits


def may_contain(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each unsigned 64-bit hash, whether the filter has its bit."""
    place = hashes >> np.uint64(64 - FILTER_BITS)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def is_in(bits: np.ndarray, hashes: Column) -> Column:
    """For each hash in a long column, whether the filter has its bit."""
    @F.pandas_udf(BooleanType())
    def check(batch: pd.Series) -> pd.Series:
        return pd.Series(may_contain(bits, batch.to_numpy(np.int64).view(np.uint64)))

    return check(hashes)


def exact_filters(members: DataFrame, others: DataFrame, key: str) -> list[np.ndarray]:
    """Filters that together tell the keys of ``members`` from those of ``others``.

    Each filter holds the keys that the one before it lets through by mistake, until
    there are none. ``others`` may leave out keys that the first filter stops.
    """
    filters: list[np.ndarray] = []
    while True:
        hashed = _column_at_level(F.col(key), len(filters))
        filters.append(bit_filter(members.select(hashed.alias(key)), key))
        mistaken = others.where(is_in(filters[-1], hashed))
        if mistaken.isEmpty():
            return filters
        members, others = mistaken, members


def is_member(filters: list[np.ndarray], hashes: np.ndarray) -> np.ndarray:
    """For each unsigned 64-bit hash, whether it is a member by the filters of ``exact_filters``."""
    inside, member = np.ones(len(hashes), dtype=bool), np.zeros(len(hashes), dtype=bool)
    for level, bits in enumerate(filters):
        inside &= may_contain(bits, _at_level(hashes, level))
        member ^= inside
    return member


def _at_level(hashes: np.ndarray, level: int) -> np.ndarray:
    return mixed(hashes, level) if level else hashes


def _column_at_level(hashes: Column, level: int) -> Column:
    @F.pandas_udf(LongType())
    def spread(batch: pd.Series) -> pd.Series:
        return pd.Series(_at_level(batch.to_numpy(np.int64).view(np.uint64), level).view(np.int64))

    return spread(hashes)
