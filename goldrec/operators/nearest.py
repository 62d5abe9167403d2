"""Nearest neighbours on the globe, found by descending a grid.

Points are put on the unit sphere, in cells of a cubic grid that gets finer
level by level.  Each cell that holds a target also names one of them.  A query
point starts with the whole sphere and looks at the occupied parts of its
cells: the named targets bound how far the nearest one can be, and parts that
lie beyond that bound are dropped.  So a query point follows a few cells per
level, however many targets there are and however far away they lie.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldrec.sinks.work import saved

EARTH_KM = 6371.0088
AXES = ("x", "y", "z")
# Cells have sides of 2 ** (1 - level); the finest are about 200 m wide.
LEVELS = range(2, 17, 2)
# A grid this coarse has at most 16 ** 3 cells, few enough to send to every task.
COARSE = 4
# Far above the rounding errors of a distance, far below the coordinates' own precision.
SLACK = 1e-12


def on_sphere(latitude: Column, longitude: Column) -> Column:
    """Point of the unit sphere as a struct of x, y, z."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return F.struct((F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))


def _length(parts: list[Column]) -> Column:
    return F.sqrt(reduce(Column.__add__, (p * p for p in parts)))


def arc_km(a: Column, b: Column) -> Column:
    """Great-circle distance of two points of the unit sphere, accurate for near and for opposite ones."""
    return 2 * EARTH_KM * F.atan2(_length([a[i] - b[i] for i in AXES]), _length([a[i] + b[i] for i in AXES]))


def _cell(point: Column, level: int) -> Column:
    """Cell of a point: its three grid positions in one number."""
    last = (1 << level) - 1
    at = [F.least(F.floor((point[i] + 1) * 2.0 ** (level - 1)), F.lit(last)) for i in AXES]
    return (at[0] * (1 << 2 * level) + at[1] * (1 << level) + at[2]).cast("long")


def _distance_to_cell(point: Column, cell: Column, level: int) -> Column:
    """Straight distance from a point to the nearest place in a cell."""
    side, last = 2.0 ** (1 - level), (1 << level) - 1
    gaps = []
    for i, axis in enumerate(AXES):
        low = F.shiftright(cell, level * (2 - i)).bitwiseAND(F.lit(last)) * side - 1
        gaps.append(F.greatest(low - point[axis], F.lit(0.0), point[axis] - low - side))
    return _length(gaps)


def nearest(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """``point``, ``target`` and ``distance_km`` for each distinct ``point`` of the queries.

    ``targets`` has ``point`` and ``target``, any orderable value; of targets at
    the same point the smallest counts.  Without targets the result is empty.
    """
    targets = saved(targets.groupBy("point").agg(F.min("target").alias("target")), "targets")
    front = queries.select("point").distinct().withColumn("cell", F.lit(0).cast("long"))
    above = 0
    for level in LEVELS:
        parts = targets.groupBy(_cell(F.col("point"), level).alias("part")).agg(F.min("point").alias("named"))
        parts = parts.withColumn("cell", _cell(F.col("named"), above) if above else F.lit(0).cast("long"))
        if level <= COARSE:
            parts = F.broadcast(parts)
        straight = _length([F.col("point")[i] - F.col("named")[i] for i in AXES])
        bound = F.min(straight).over(Window.partitionBy("point"))
        seen = front.join(parts, "cell").withColumn("bound", bound)
        front = seen.where(_distance_to_cell(F.col("point"), F.col("part"), level) <= F.col("bound") + SLACK)
        front, above = front.select("point", F.col("part").alias("cell")), level
    there = targets.select(_cell(F.col("point"), above).alias("cell"), F.col("point").alias("place"), "target")
    found = front.join(there, "cell").withColumn("distance_km", arc_km(F.col("point"), F.col("place")))
    best = found.groupBy("point").agg(F.min(F.struct("distance_km", "target")).alias("best"))
    return best.select("point", "best.target", "best.distance_km")
