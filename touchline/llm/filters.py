"""A filter of fixed size that tells which integer keys may be in a table, however large the table is."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter: 16 MB.
BITS = 27


def key_filter(table: DataFrame, key: Column) -> np.ndarray:
    """One bit for the low bits of each key; a key that isn't there passes seldom, one that is always."""
    place = key.cast("long").bitwiseAND((1 << BITS) - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(31).cast("int"))
    words = table.select(F.shiftright(place, 5).alias("at"), bit.alias("bit")).groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(1 << (BITS - 5), np.uint32)
    out[words["at"].to_numpy()] = words["bits"].to_numpy().astype(np.uint32)
    return out


def may_contain(filled: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & ((1 << BITS) - 1)
    return ((filled[place >> 5] >> (place & 31).astype(np.uint32)) & 1).astype(bool)
