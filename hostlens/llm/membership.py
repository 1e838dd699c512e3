"""A filter of fixed size that tells which 64-bit digests can't be in a table.

It is small enough to go to every task, whatever the size of the table: a
larger table only lets more foreign digests through, so whatever uses the
filter must check what it lets through.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of the largest filter, 16 MB.
MAX_BITS = 1 << 27


def digest_filter(digests: DataFrame, max_bits: int = MAX_BITS) -> np.ndarray:
    """The filter of ``digests (digest long)``: one bit is set for each, in 64-bit words."""
    size = digests.count()
    bits = min(max_bits, 1 << max(12, (64 * size).bit_length()))
    low = digests.select(F.col("digest").bitwiseAND(F.lit(bits - 1)).alias("low"))
    set_bits = low.selectExpr("shiftright(low, 6) AS word", "shiftleft(1L, cast(low & 63 AS int)) AS bit")
    found = set_bits.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    words = np.zeros(bits // 64, np.uint64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return words


def may_hold(filter_words: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """False for digests (uint64) that are not in the filter's table."""
    low = digests & np.uint64(64 * len(filter_words) - 1)
    return (filter_words[low >> np.uint64(6)] >> (low & np.uint64(63))) & np.uint64(1) == 1
