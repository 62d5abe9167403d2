"""Sinks: text lines, Parquet, quoted CSV and external tables.

Every writer defaults to failing when the target exists, so a job never
silently mixes two runs' output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def write_lines(df: DataFrame, path: str, column: str = "line", mode: str = "errorifexists") -> None:
    """Write one text line per row, values unescaped."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)


def write_quoted_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV with a header where every value is quoted.

    Quoting every field keeps '|', ',', quotes, newlines and edge spaces
    intact, and writes '' as ``""`` so that it reads back as '' rather than
    NULL.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


# A value no XML text can hold (U+0000), used so that nothing reads back as NULL.
NEVER = "\u0000"


def read_quoted_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read back what :func:`write_quoted_csv` wrote, all columns as strings.

    Empty values read back as '', never as NULL.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", NEVER)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach a row counter that is filled by whatever action runs ``df``.

    The count comes from the same pass that writes, so it always matches
    what was written and costs no second scan.
    """
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def register_external(spark: SparkSession, name: str, path: str) -> None:
    """Declare a table over a Parquet folder without copying data.

    Dropping the table later leaves the files in place.
    """
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    escaped = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE `{name}` USING parquet LOCATION '{escaped}'")
