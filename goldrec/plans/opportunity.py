"""Relational extract: the opportunity table copied to Parquet.

The source is whatever DataFrame the database read produces
(:func:`goldrec.sources.jdbc.read_jdbc`); the query functions use the
``opportunity`` table of a tables folder as that source.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldrec.plans.tables import table
from goldrec.sinks.work import checkpoint_dir, exists, new_path
from goldrec.sinks.files import counted, register_external, write_parquet

SOURCE = "opportunity"
KEY = "opportunity_id"
# Key ranges counted at a time when an increment's end is looked for.
RANGES = 1000

# Counts per status reason, as the extract reports them.
STATUS_COUNTS_SQL = "SELECT status_reason_cd, count(*) AS n FROM opportunity GROUP BY status_reason_cd"


def status_counts(spark: SparkSession, source: DataFrame, view: str = SOURCE) -> DataFrame:
    """Register ``source`` under ``view`` and count rows per status reason."""
    source.createOrReplaceTempView(view)
    return spark.sql(STATUS_COUNTS_SQL.replace("FROM opportunity", f"FROM {view}"))


def opportunity_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per status_reason_cd, NULL and case or space variants as their own groups."""
    return status_counts(spark, table(spark, tables_dir, SOURCE))


def opportunity_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Twenty rows of the table, in no stated order."""
    return table(spark, tables_dir, SOURCE).limit(n)


def run_extract(spark: SparkSession, source: DataFrame, out_dir: str, show: bool = True) -> dict:
    """Copy ``source`` unchanged to Parquet at ``out_dir`` (fails if it exists).

    The source is registered for SQL under the name ``opportunity``.  Counts per
    status reason and the total describe exactly the rows that were written;
    the counts are read from the written files.
    """
    source.createOrReplaceTempView(SOURCE)
    copy, obs = counted(spark.table(SOURCE), "extract")
    write_parquet(copy, out_dir)
    counts = status_counts(spark, spark.read.parquet(out_dir), view=f"{SOURCE}_copy")
    if show:
        counts.show(truncate=False)
    return {"total": obs.get["rows"], "counts": counts}


def opportunity_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Parquet copy of the opportunity table, read back."""
    out = new_path(spark, "opportunity_extract")
    run_extract(spark, table(spark, tables_dir, SOURCE), out)
    return spark.read.parquet(out)


def opportunity_external_table(spark: SparkSession, tables_dir: str, name: str = "opportunity_ext") -> DataFrame:
    """Write the table to Parquet, declare an external table over the folder,
    and select everything from it by name."""
    out = new_path(spark, "opportunity_parquet")
    write_parquet(table(spark, tables_dir, SOURCE), out)
    register_external(spark, name, out)
    return spark.table(name)


# ---------------------------------------------------------------------------
# Incremental copy keyed on the primary key.


def _marks(spark: SparkSession, state_dir: str) -> list[dict]:
    """Finished increments; none before the first.  A failed read stops the job."""
    if not exists(spark, f"{state_dir}/marks"):
        return []
    return [json.loads(r.value) for r in spark.read.text(f"{state_dir}/marks").collect()]


def high_water(spark: SparkSession, state_dir: str) -> int | None:
    """Highest key of every finished increment, or None before the first."""
    marks = _marks(spark, state_dir)
    return max((m["high"] for m in marks), default=None)


def increment_end(todo: DataFrame, key: str, max_rows: int) -> int | None:
    """A key such that at most about ``max_rows`` rows lie at or below it; None without rows.

    Rows are counted in equal ranges of the integer key, and only the range in
    which the limit falls is looked at more closely, so the driver sees RANGES
    counts at a time and no task sorts the table.  The result is at least the
    smallest key, and leaves less than half of ``max_rows`` unused unless the
    next key alone has too many rows.
    """
    low, high = todo.agg(F.min(key), F.max(key)).first()
    taken, end = 0, None
    while low is not None:
        width = (high - low) // RANGES + 1
        place = F.floor((F.col(key) - F.lit(low)) / F.lit(width)).cast("long")
        counts = todo.where(F.col(key).between(low, high)).groupBy(place.alias("place")).count().collect()
        for at, n in sorted(map(tuple, counts)):
            if taken + n > max_rows:
                low, high = low + at * width, min(high, low + (at + 1) * width - 1)
                break
            taken, end = taken + n, min(high, low + (at + 1) * width - 1)
        else:
            return end
        if width == 1:
            return low if end is None else end
        if 2 * taken >= max_rows:
            return end
    return None


def run_increment(spark: SparkSession, source: DataFrame, out_dir: str, max_rows: int | None = None,
                  key: str = KEY) -> int:
    """Copy the next increment: rows with ``key`` above the high-water mark.

    With ``max_rows``, the increment stops at the key that
    :func:`increment_end` finds.  The rows go to
    ``<out_dir>/data/from=<mark>``, overwritten if an earlier attempt died
    there, and only then is the new mark appended under ``<out_dir>/state``.
    A stop at any point therefore loses nothing and duplicates nothing: a
    rerun repeats the unfinished increment in the same folder.  Returns the
    number of rows copied.
    """
    state = f"{out_dir}/state"
    mark = high_water(spark, state)
    todo = source if mark is None else source.where(F.col(key) > F.lit(mark))
    if max_rows is not None:
        top = increment_end(todo, key, max_rows)
        if top is None:
            return 0
        todo = todo.where(F.col(key) <= F.lit(top))
    part = f"{out_dir}/data/from={'start' if mark is None else mark}"
    todo, obs = counted(todo, "increment")
    todo.write.mode("overwrite").parquet(part)
    n = obs.get["rows"]
    if n == 0:
        return 0
    high = spark.read.parquet(part).agg(F.max(key)).first()[0]
    entry = json.dumps({"low": mark, "high": int(high), "rows": n, "part": part})
    spark.createDataFrame([(entry,)], "value string").write.mode("append").text(f"{state}/marks")
    return n


def read_copy(spark: SparkSession, out_dir: str) -> DataFrame:
    """The finished increments of a copy, as one table."""
    marks = _marks(spark, f"{out_dir}/state")
    if not marks:
        raise ValueError("no finished increment")
    return spark.read.parquet(*[m["part"] for m in marks])


def opportunity_incremental_copy(spark: SparkSession, tables_dir: str, increments: int = 4) -> DataFrame:
    """Copy the table in several increments and read the copy back."""
    checkpoint_dir(spark)
    source = table(spark, tables_dir, SOURCE)
    total = source.count()
    step = max(1, -(-total // increments))
    out = new_path(spark, "opportunity_copy")
    while run_increment(spark, source, out, max_rows=step):
        pass
    return read_copy(spark, out)
