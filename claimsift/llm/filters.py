"""A bit filter of fixed size that tells tasks which rows can matter, so that a join ships fewer of them.

The join that follows stays exact: a full filter lets rows through in vain, it never loses one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 25
_BUCKET_BYTES = 4096  # bytes that one bitmap of Spark's bitmap functions has


def spot(*columns: Column | str) -> Column:
    """The filter's bit for a row's values."""
    return F.pmod(F.xxhash64(*columns), F.lit(FILTER_BITS))


def filter_bits(rows: DataFrame, *columns: str) -> np.ndarray:
    """The bits of all the rows' values, as bytes."""
    place = spot(*columns) + 1  # Spark's bitmaps count from 1
    bits = np.zeros((FILTER_BITS // 8 // _BUCKET_BYTES, _BUCKET_BYTES), np.uint8)
    for bucket, part in (rows.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place"))
                         .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place"))).toLocalIterator()):
        bits[bucket - 1] = np.frombuffer(bytes(part), np.uint8)
    return bits.ravel()


def passes(bits: np.ndarray, spots: np.ndarray) -> np.ndarray:
    """Which of the spots have their bit set."""
    return (bits[spots >> 3] >> (spots & 7) & 1).astype(bool)
