"""Integer vectors from embedding columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Components are kept below this size, so that sums of squares fit 64 bits.
LARGEST = 1 << 26


def components(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All components of a list array as doubles (null as NaN), and where each list starts, with the end added.

    A null list counts as an empty one.
    """
    flat = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return flat, np.concatenate([[0], np.cumsum(sizes)])


def scaled(vector: Column, scale: int, size: int | None = None) -> Column:
    """Each component x as the integer floor(scale * x), null for vectors that can't be used.

    Those are null, have another number of components than ``size`` (if given),
    or hold a component that is null, not finite or too large to add up.
    """

    @F.arrow_udf("array<int>")
    def of(lists: pa.Array) -> pa.Array:
        flat, starts = components(lists)
        with np.errstate(over="ignore", invalid="ignore"):
            x = np.floor(flat * scale)
            bad = np.concatenate([[0], np.cumsum(~(np.abs(x) < LARGEST))])
        unusable = bad[starts[1:]] > bad[starts[:-1]]
        if size is not None:
            unusable |= np.diff(starts) != size
        unusable |= lists.is_null().to_numpy(zero_copy_only=False)
        keep = np.repeat(~unusable, np.diff(starts))
        ends = np.concatenate([[0], np.cumsum(np.where(unusable, 0, np.diff(starts)))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x[keep].astype(np.int32)), mask=pa.array(unusable))

    return of(vector)


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of integers without nulls as rows of one width, short ones filled up with zeros."""
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    if len(flat) == len(sizes) * width and (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width), flat.dtype)
    out[np.arange(width) < sizes[:, None]] = flat
    return out
