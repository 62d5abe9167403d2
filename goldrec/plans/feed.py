"""Delimited feed to Parquet.

The feed is headerless pipe-delimited text.  Its column count is the first
line's field count; lines with another count are dropped from the Parquet
copy and reported on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldrec.plans.tables import table
from goldrec.sinks.files import counted, write_parquet
from goldrec.sinks.work import new_path, released, saved
from goldrec.sources.delimited import first_width, malformed_rows, parse_lines, read_delimited, well_formed_rows

FEED = "opportunity_feed"
SEP = "|"


def feed_rows(lines: DataFrame, column: str = "line", sep: str = SEP) -> DataFrame:
    """Parse a line column: the first line fixes the column count."""
    return well_formed_rows(lines, first_width(lines, sep, column), sep, column)


def delimited_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the feed with the first line's field count, all strings."""
    return feed_rows(table(spark, tables_dir, FEED))


def delimited_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank feed lines whose field count differs from the first line's."""
    lines = table(spark, tables_dir, FEED)
    return malformed_rows(lines, first_width(lines, SEP), SEP)


def run_delimited_to_parquet(spark: SparkSession, input_path: str, output_dir: str, sep: str = SEP,
                             preview_rows: int = 20, n_fields: int | None = None) -> DataFrame:
    """Convert delimited text files to Parquet at ``<output_dir>/parquet``.

    ``n_fields`` fixes the column count; else the first line of the first file
    by name does.  Shows a preview of ``preview_rows`` rows, then overwrites the Parquet
    folder.  Returns the written table, read back.
    """
    rows = read_delimited(spark, input_path, sep, n_fields)
    rows.show(preview_rows, truncate=False)
    rows.write.mode("overwrite").parquet(f"{output_dir}/parquet")
    return spark.read.parquet(f"{output_dir}/parquet")


# Columns of an opportunity in the order of the feed's fields, with what their
# text must look like once outer spaces are gone; None: any text, unchanged.
OPPORTUNITY = {
    "opportunity_id": ("long", "-?[0-9]+"),
    "status_reason_cd": ("string", None),
    "stage_cd": ("string", None),
    "amount": ("decimal(18,2)", r"-?[0-9]+(\.[0-9]{1,2})?"),
    "feed_dt": ("date", "[0-9]{4}-[0-9]{2}-[0-9]{2}"),
    "owner_id": ("long", "-?[0-9]+"),
    "note": ("string", None),
}


def typed_opportunities(lines: DataFrame, column: str = "line", sep: str = SEP) -> DataFrame:
    """Typed columns, ``line`` and ``reason`` of every non-blank line.

    ``reason`` is NULL for a line that can be loaded, else ``field_count``,
    ``no_id``, ``bad_value`` or ``conflict``: another line has the same id and
    other values.
    """
    parsed = parse_lines(lines, len(OPPORTUNITY), sep, column)
    values, bad = [], F.lit(False)
    for i, (name, (kind, pattern)) in enumerate(OPPORTUNITY.items()):
        text = F.col(f"_c{i}")
        if pattern:
            text = F.nullif(F.trim(text), F.lit(""))
            value = F.when(text.rlike(rf"\A({pattern})\z"), text).try_cast(kind)
            bad = bad | (text.isNotNull() & value.isNull())
            text = value
        values.append(text.alias(name))
    reason = (
        F.when(F.col("fields") != len(OPPORTUNITY), "field_count").when(bad, "bad_value")
        .when(F.nullif(F.trim("_c0"), F.lit("")).isNull(), "no_id")
    )
    rows = saved(parsed.select(*values, "line", reason.alias("reason")), "feed")
    key = "opportunity_id"
    whole = F.xxhash64(F.to_json(F.struct(*OPPORTUNITY)))
    unlike = rows.where("reason IS NULL").groupBy(key).agg(F.min(whole).alias("a"), F.max(whole).alias("b")).where("a <> b")
    unlike = unlike.select(F.col(key).alias("id"), F.lit("conflict").alias("conflict"))
    return rows.join(unlike, (F.col(key) == F.col("id")) & F.col("reason").isNull(), "left").select(
        *OPPORTUNITY, "line", F.coalesce("reason", "conflict").alias("reason")
    )


def run_feed_load(spark: SparkSession, lines: DataFrame, out_dir: str) -> dict:
    """Write one typed row per opportunity to ``<out_dir>/opportunities`` and the
    rejected lines with their reasons to ``<out_dir>/quarantine``, which
    appear together; fails if ``out_dir`` exists.  Returns counts of lines and rows."""
    rows = saved(typed_opportunities(lines), "feed")
    good = rows.where("reason IS NULL").select(*OPPORTUNITY)
    loaded, obs = counted(good.dropDuplicates(["opportunity_id"]), "loaded")
    rejected, qobs = counted(rows.where("reason IS NOT NULL").select("line", "reason"), "rejected")
    with released(spark, out_dir) as folder:
        write_parquet(loaded, f"{folder}/opportunities")
        write_parquet(rejected, f"{folder}/quarantine")
    read = rows.count()
    loaded, rejected = obs.get["rows"], qobs.get["rows"]
    return {"read": read, "loaded": loaded, "rejected": rejected, "repeated": read - loaded - rejected}


def opportunity_feed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed as a table with one row per opportunity."""
    out = new_path(spark, "opportunity_feed")
    run_feed_load(spark, table(spark, tables_dir, FEED), out)
    return spark.read.parquet(f"{out}/opportunities")
