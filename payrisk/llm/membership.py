"""A bit map that tells tasks which values may occur in a table.

Its size is fixed, so it can be sent to every task however large the table
is.  It only spares rows that a join would drop anyway; the join still decides.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def bit_map(values: DataFrame, column: str, bits: int = BITS) -> Broadcast:
    """Mark each value of a bigint column by its remainder; the map, and what is collected for it, has ``bits`` / 8 bytes."""
    place = values.select((F.pmod(column, F.lit(bits)) + 1).alias("place"))
    parts = place.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    marks = np.zeros((bits // 32_768, 4096), np.uint8)
    for row in parts.collect():
        marks[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return values.sparkSession.sparkContext.broadcast(marks.reshape(-1))


def may_hold(marks: np.ndarray, values: np.ndarray, bits: int = BITS) -> np.ndarray:
    """For each value, False if the table surely lacks it."""
    place = values.astype(np.int64) % bits
    return (marks[place // 8] >> (place % 8).astype(np.uint8)) & 1 > 0
