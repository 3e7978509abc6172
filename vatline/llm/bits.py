"""Sets of 64-bit hashes as bit tables of a fixed size.

Tasks use them to discard most rows before a shuffle.  A full table lets more
rows through, but never loses one, so results do not depend on its size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bit_table(hashes: DataFrame, bits: int) -> np.ndarray:
    """The table of a one-column frame of longs: 2**bits bits, in unsigned 64-bit integers."""
    slot = F.shiftrightunsigned(F.col(hashes.columns[0]), 64 - bits)
    filled = hashes.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("place")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(slot & 63 AS INT))")).alias("value")).toArrow()
    table = np.zeros(1 << (bits - 6), np.uint64)
    table[filled["place"].to_numpy()] = filled["value"].to_numpy().view(np.uint64)
    return table


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False for hashes that the table's set does not hold."""
    slots = hashes >> np.uint64(58 - (len(table).bit_length() - 1))
    return (table[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1
