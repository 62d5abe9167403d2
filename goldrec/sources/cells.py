"""Wide-column cell tables.

A cell table holds one row per stored cell:
``row_key STRING, family STRING, qualifier STRING, ts BIGINT, value BINARY``,
with ``ts`` in epoch milliseconds.  An export of a wide-column store lands in
this shape as Parquet; a live connector can produce the same DataFrame.

The scan operators are plain filters, so Catalyst pushes them into the
Parquet reader (``PushedFilters``) and, on files sorted by ``row_key``, row
groups outside a key range are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELL_COLUMNS = ("row_key", "family", "qualifier", "ts", "value")


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read a cell table stored as Parquet."""
    return spark.read.parquet(path).select(*CELL_COLUMNS)


def scan_cells(cells: DataFrame, family: str, qualifiers: Sequence[str] = ()) -> DataFrame:
    """Cells of one column family, restricted to ``qualifiers`` when given.

    Names compare exactly and case-sensitively; an empty list keeps every
    qualifier of the family.  A cell of another family never passes, even
    when its qualifier is in the list.
    """
    cond = F.col("family") == F.lit(family)
    if qualifiers:
        cond = cond & F.col("qualifier").isin(list(qualifiers))
    return cells.where(cond)


def key_range(cells: DataFrame, start: str | None = None, stop: str | None = None) -> DataFrame:
    """Cells whose row key lies in ``[start, stop)``.

    Keys compare as UTF-8 bytes (Spark's string order), never as numbers:
    ``'1000000000'`` lies inside ``['1', '110900230')`` and ``'2'`` does not.
    An empty or missing bound is open.
    """
    out = cells
    if start:
        out = out.where(F.col("row_key") >= F.lit(start))
    if stop:
        out = out.where(F.col("row_key") < F.lit(stop))
    return out


def time_range(cells: DataFrame, min_ts: int | None = None, max_ts: int | None = None) -> DataFrame:
    """Cells whose version time lies in ``[min_ts, max_ts)``, epoch ms.

    Apply it before picking newest versions, so that it acts as a snapshot
    bound: a version written after ``max_ts`` cannot hide an older one.
    """
    out = cells
    if min_ts is not None:
        out = out.where(F.col("ts") >= F.lit(int(min_ts)))
    if max_ts is not None:
        out = out.where(F.col("ts") < F.lit(int(max_ts)))
    return out
