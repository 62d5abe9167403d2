"""Bitmaps that tell rows apart where they lie, so that only doubtful ones have to move.

A key falls into a slot by its hash.  A set bit says that the slot may hold a
key that is looked for, a clear one that it holds none.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Bits of a bitmap: 16 for each key, but never more than 128 MB to broadcast.
# With over 10^8 keys more rows are doubtful; what is decided stays exact.
LEAST, MOST = 1 << 20, 1 << 30
# Bytes of the bitmaps that Spark builds.
PAGE = 4096


def bits_for(keys: int) -> int:
    """Size of a bitmap for so many keys."""
    return min(MOST, max(LEAST, 1 << (16 * keys).bit_length()))


def slot(key: Column, bits: int, probe: int = 0) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(probe)), F.lit(bits))


def bitmap(slots: DataFrame, bits: int) -> np.ndarray:
    """Bytes in which bit s % 8 of byte s // 8 is set for every ``slot`` s of the rows."""
    # Spark's bitmap functions count positions and pages from 1.
    place = F.col("slot") + 1
    pages = slots.groupBy(F.bitmap_bucket_number(place).alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros((bits // 8 // PAGE, PAGE), np.uint8)
    for page, part in pages.toLocalIterator():
        out[page - 1] = np.frombuffer(part, np.uint8)
    return out.reshape(-1)


def marked(spark: SparkSession, bits: np.ndarray) -> Callable[[Column], Column]:
    """Column function: whether a slot's bit is set."""
    shared = spark.sparkContext.broadcast(bits)

    @F.arrow_udf("boolean")
    def of(slots: pa.Array) -> pa.Array:
        s = slots.to_numpy(zero_copy_only=False)
        return pa.array((shared.value[s >> 3] >> (s & 7).astype(np.uint8) & 1).astype(bool))

    return of


def without(rows: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is not in ``dropped``, which has that column alone and is saved.

    Rows move only if the bitmap of dropped keys has their bit.
    """
    bits = bits_for(dropped.count())
    own = slot(F.col(key), bits)
    hit = marked(rows.sparkSession, bitmap(dropped.select(own.alias("slot")), bits))(own)
    return rows.where(~hit).unionByName(rows.where(hit).join(dropped, key, "left_anti").select(rows.columns))
