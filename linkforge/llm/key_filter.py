"""A bit for every 64-bit key of a table, small enough to send to every task.

A filter has about eight bits per key, so that one in eight other keys passes too.
Whoever uses it must give right results for those as well.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sizes of a filter as powers of two: 8 kB to 256 MB. A table with more than
#: 2**28 keys gets the largest one, which lets more keys pass.
LEAST_BITS, MOST_BITS = 16, 31
_PART = 1 << 15  # bits of one bitmap


def key_filter(keys: DataFrame, count: int, column: str = "key") -> np.ndarray:
    """The filter of ``count`` keys. Tasks put its bitmaps together; the driver only joins them."""
    size = min(max(math.ceil(math.log2(8 * max(count, 1))), LEAST_BITS), MOST_BITS)
    slot = F.shiftrightunsigned(column, 64 - size) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bits = np.zeros(((1 << size) // _PART, _PART // 8), np.uint8)
    for r in parts.toLocalIterator():
        bits[r["part"] - 1] = np.frombuffer(r["bits"], np.uint8)
    return bits.ravel()


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the table."""
    slot = keys >> np.uint64(64 - int(len(bits)).bit_length() - 2)
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
