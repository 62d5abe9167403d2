"""Operators over cell tables: newest versions, status, history, compaction."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goldrec.functions.text import decode_utf8, utf8_valid
from goldrec.sinks.work import checkpoint_dir
from goldrec.sources.cells import CELL_COLUMNS, scan_cells


def latest_cells(
    cells: DataFrame,
    qualifiers: Mapping[str, str] | Sequence[str],
    family: str = "ri",
    decode: bool = True,
) -> DataFrame:
    """One row per row key with the newest value of each selected qualifier.

    ``qualifiers`` maps qualifier names to output column names (a plain list
    keeps the names).  A key gets a row when it has at least one selected
    cell; a qualifier it lacks is NULL.  The newest version is the one with the
    greatest ``ts``, whatever the file order; stored copies are equal, so they
    cannot change the pick.

    Plan: the family and qualifier filters reach the Parquet scan, then one
    sort aggregate on ``row_key``.  ``max_by`` is combined map-side, so a
    record rewritten millions of times sends one row per task to the shuffle.
    """
    if not isinstance(qualifiers, Mapping):
        qualifiers = {q: q for q in qualifiers}
    scanned = scan_cells(cells, family, list(qualifiers))
    aggs = []
    for q, name in qualifiers.items():
        hit = F.col("qualifier") == F.lit(q)
        aggs.append(F.max_by(F.when(hit, F.col("value")), F.when(hit, F.col("ts"))).alias(name))
    out = scanned.groupBy("row_key").agg(*aggs)
    if decode:
        out = out.select("row_key", *[decode_utf8(F.col(n)).alias(n) for n in qualifiers.values()])
    return out


def drop_deleted(df: DataFrame, status: str = "status", value: str = "Deleted") -> DataFrame:
    """Drop rows whose status equals ``value`` exactly; NULL status is kept."""
    return df.where(~F.col(status).eqNullSafe(F.lit(value)))


def decoded_cells(cells: DataFrame) -> DataFrame:
    """Every cell with its value as text and a UTF-8 validity flag."""
    return cells.select(
        "row_key", "family", "qualifier", "ts",
        decode_utf8(F.col("value")).alias("text"),
        utf8_valid(F.col("value")).alias("valid"),
    )


def version_profile(cells: DataFrame, family: str = "ri") -> DataFrame:
    """Per (row_key, qualifier): distinct versions, first and last ts."""
    return (
        scan_cells(cells, family)
        .groupBy("row_key", "qualifier")
        .agg(
            F.count_distinct("ts").alias("versions"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def ordered_versions(df: DataFrame, keys: list[str], order: str, value: str, partitions: int | None = None) -> DataFrame:
    """Rank rows by ``order`` within each ``keys`` group, with the previous value.

    Adds ``version`` (1-based, ascending ``order``), ``previous`` (``value`` of
    the row before, NULL for the first) and ``versions`` (rows in the group).
    ``order`` must be unique within a group.

    A window partitioned by ``keys`` would put a whole group in one task, and
    one record may hold a third of all rows.  Instead the rows are range
    partitioned on ``keys + [order]``, which cuts a hot group into contiguous
    slices; ranks are taken inside each slice (bounded by the partition size),
    and a summary with one row per slice (count, last value) supplies each
    slice's offset and the value just before it.  The summary is small: its
    rows number the groups plus the partitions.
    """
    checkpoint_dir(df.sparkSession)
    # Without a count, adaptive execution sizes the range partitions; merging
    # neighbours keeps every partition a contiguous key range.
    ranged = df.repartitionByRange(partitions, *keys, order) if partitions else df.repartitionByRange(*keys, order)
    part = ranged.withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = Window.partitionBy("_pid", *keys).orderBy(order)
    ranked = part.select(
        "*",
        F.row_number().over(local).alias("_local"),
        F.lag(value).over(local).alias("_lag"),
    )
    slices = part.groupBy("_pid", *keys).agg(
        F.count(F.lit(1)).alias("_n"), F.max_by(F.col(value), F.col(order)).alias("_last")
    )
    across = Window.partitionBy(*keys).orderBy("_pid")
    offsets = slices.select(
        "_pid", *keys,
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lag("_last").over(across).alias("_before"),
        F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("versions"),
    )
    joined = ranked.join(offsets, ["_pid", *keys])
    return joined.select(
        *[c for c in df.columns],
        (F.col("_local") + F.col("_offset")).cast("int").alias("version"),
        F.when(F.col("_local") == 1, F.col("_before")).otherwise(F.col("_lag")).alias("previous"),
        "versions",
    )


def status_history(cells: DataFrame, family: str = "ri", qualifier: str = "status") -> DataFrame:
    """Each status version of each record in ts order, with the one before it.

    Stored copies count once (a dedup combined map-side); ranking splits hot
    records across tasks (:func:`ordered_versions`).
    """
    scoped = scan_cells(cells, family, [qualifier]).select("row_key", "ts", "value")
    one = scoped.dropDuplicates(["row_key", "ts"])
    ranked = ordered_versions(one, ["row_key"], "ts", "value")
    return ranked.select(
        "row_key",
        "ts",
        "version",
        decode_utf8(F.col("value")).alias("status"),
        decode_utf8(F.col("previous")).alias("previous_status"),
    )


def compact(cells: DataFrame, max_versions: int = 3) -> DataFrame:
    """Drop stored copies and keep the newest ``max_versions`` per cell.

    A cell is a (row_key, family, qualifier) coordinate; ``ts`` is unique
    within one, so ranking by ``ts`` is exact.  Only coordinates and times are
    ranked, which gives each cell's oldest ``ts`` to keep.  The values then meet
    those limits in a join, whose large partitions Spark can split, and move
    once more into ranges of (row_key, ts), where copies lie side by side.
    """
    coord = ["row_key", "family", "qualifier"]
    versions = cells.select(*coord, "ts").distinct()
    ranked = ordered_versions(versions, coord, "ts", "ts")
    oldest = ranked.where(F.col("versions") - F.col("version") < max_versions).groupBy(*coord).agg(F.min("ts").alias("_oldest"))
    kept = cells.join(oldest, coord).where(F.col("ts") >= F.col("_oldest")).select(*CELL_COLUMNS)
    return kept.repartitionByRange("row_key", "ts").dropDuplicates([*coord, "ts"])
