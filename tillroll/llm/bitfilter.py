"""A filter of fixed size that tells which 64-bit hashes cannot be in a table.

It keeps most rows of a large side out of a join. What passes is joined in full, so the
result never depends on the filter; only the number of rows that are shuffled does.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2**26 bits are 8 MB, whatever the size of the table.
BITS = 26


def hash_filter(table: DataFrame, column: str) -> np.ndarray:
    """The filter of a column of hashes (long, evenly spread), put together by Spark."""
    hashes = F.col(column)
    bit = F.explode(F.array(F.shiftrightunsigned(hashes, 64 - BITS), hashes.bitwiseAND(F.lit((1 << BITS) - 1))))
    cells = table.select(bit.alias("bit")).groupBy(F.shiftright("bit", 5).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 31 as int))")).alias("bits")).toArrow()
    filled = np.zeros(1 << BITS - 5, np.uint32)
    filled[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy().astype(np.uint32)
    return filled


def may_hold(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False where a hash (uint64) is certainly not in the table."""
    found = np.ones(len(hashes), bool)
    for bit in (hashes >> np.uint64(64 - BITS), hashes & np.uint64((1 << BITS) - 1)):
        found &= (known[(bit >> np.uint64(5)).astype(np.int64)] >> (bit & np.uint64(31)).astype(np.uint32)) & 1 == 1
    return found
