"""Bitmaps of hash buckets: a filter of fixed size for rows whose key is, or may be, wanted."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bucket_bitmap(rows: DataFrame, buckets: int) -> np.ndarray:
    """A bit for every value from 0 to ``buckets`` - 1, set where ``rows`` (bucket) has it."""
    parts = rows.groupBy(F.expr("bucket div 64").alias("place")).agg(
        F.expr("bit_or(shiftleft(1L, cast(bucket % 64 AS int)))").alias("bits")).toArrow()
    bitmap = np.zeros(-(-buckets // 64), dtype=np.int64)
    bitmap[parts["place"].to_numpy()] = parts["bits"].to_numpy()
    return bitmap.view(np.uint8)


def in_bitmap(bits: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """Which of the buckets (unsigned 64-bit values) are set."""
    return (bits[bucket >> np.uint64(3)] >> (bucket & np.uint64(7)).astype(np.uint8)) & 1 == 1
