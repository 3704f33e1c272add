"""Small summaries of tables for all tasks: broadcasts and filters of known size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Places of a filter: 2 MB on its way to the driver, 16 MB in a task.
FILTER_BITS = 24


def broadcast_if_small(table: DataFrame, rows: int) -> DataFrame:
    """``table``, marked for broadcast when it has at most ``rows`` rows.

    The rows are counted, so pass a written table.  A larger one is joined by
    shuffling, with the same result."""
    return F.broadcast(table) if table.count() <= rows else table


def hash_filter(table: DataFrame, column: str) -> np.ndarray:
    """A table of fixed size that says which 64-bit hashes may be in a column,
    by their lowest bits.  The more there are, the more others pass."""
    slot = F.col(column).bitwiseAND((1 << FILTER_BITS) - 1)
    parts = (table.select(F.bitmap_bucket_number(slot + 1).alias("part"), F.bitmap_bit_position(slot + 1).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    out = np.zeros(1 << FILTER_BITS, bool)
    for row in parts:
        bits = np.unpackbits(np.frombuffer(bytes(row.bits), np.uint8), bitorder="little")
        at = (row.part - 1) * len(bits)
        out[at:at + len(bits)] |= bits[:len(out) - at].astype(bool)
    return out
