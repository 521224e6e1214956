"""A bit set of fixed size that rules out most rows before a join.

It lets through every hash it was built from and a few others, so the exact
join that follows decides. Its 2 MB do not grow with the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 24


def hash_filter(hashes: DataFrame, column: str):
    """Broadcast bit set of the low bits of all values of a bigint column."""
    spot = F.col(column).bitwiseAND(F.lit((1 << BITS) - 1))
    bit = F.expr(f"shiftleft(1L, cast({column} & 63 as int))")
    words = hashes.groupBy(F.shiftright(spot, 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    bits = np.zeros(1 << (BITS - 6), np.int64)
    for row in words.collect():
        bits[row["word"]] = row["bits"]
    return hashes.sparkSession.sparkContext.broadcast(bits.view(np.uint64))


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes the bit set lets through."""
    spot = hashes.view(np.uint64) & np.uint64((1 << BITS) - 1)
    return (bits[spot >> np.uint64(6)] >> (spot & np.uint64(63))) & np.uint64(1) != 0
