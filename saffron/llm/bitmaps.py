"""A bitmap of 64-bit keys of bounded size, to leave out most rows that a join would drop anyway."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BITS = 1 << 28
_SHIFTS = (0, 17, 34)


def key_bitmap(keys: DataFrame, column: str) -> np.ndarray:
    """Three bits for each key, in a bitmap of at least 32 bits a key and at most 32 MB.

    Past that size more rows without a partner reach the join; none is lost.
    """
    bits, n = 1 << 16, keys.count()
    while bits < min(32 * n, MOST_BITS):
        bits *= 2
    bit = F.explode(F.array(*[F.shiftrightunsigned(column, s).bitwiseAND(bits - 1) for s in _SHIFTS]))
    words = (keys.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("set")).toArrow())
    bitmap = np.zeros(bits // 64, np.int64)
    bitmap[np.asarray(words.column("word"))] = np.asarray(words.column("set"))
    return bitmap.view(np.uint64)


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether all bits of each key are set; later bits are read only where the earlier ones were."""
    passed, mask = np.zeros(len(keys), bool), np.uint64(len(bitmap) * 64 - 1)
    left = np.arange(len(keys))
    for shift in _SHIFTS:
        bit = (keys[left] >> np.uint64(shift)) & mask
        left = left[(bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1]
    passed[left] = True
    return passed
