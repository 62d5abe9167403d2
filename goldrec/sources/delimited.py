"""Headerless delimited text.

One tokenizer (:func:`fields`) serves parsing and counting.  Fields end at the
separator.  A field wrapped in double quotes may hold the separator and loses
its quotes, and a doubled quote inside it stands for one; a quote anywhere else
is an ordinary character, and so is a backslash.  An empty field is NULL, and
nothing is trimmed.  The column count is the first line's field count unless
the caller gives one; a line with more or fewer fields is malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'


def columns(n: int) -> list[str]:
    return [f"_c{i}" for i in range(n)]


def _unended(line: Column) -> Column:
    """The line without one carriage return ending it."""
    return F.regexp_replace(line, r"\r\z", "")


def _blank(line: Column) -> Column:
    """Blank: nothing left after removing U+0000..U+0020 at both ends."""
    return F.regexp_replace(line, r"\A[\x00-\x20]+|[\x00-\x20]+\z", "") == ""


def fields(line: Column, sep: str = "|") -> Column:
    """The fields of a line as ``array<string>``, empty ones as NULL."""
    if len(sep) != 1 or sep in "\"^]\\":
        raise ValueError(f"not a separator: {sep!r}")
    ended = F.regexp_extract_all(F.concat(line, F.lit(sep)), F.lit(f"(?s){_QUOTED}[{sep}]|[^{sep}]*+[{sep}]"), F.lit(0))

    def value(part: Column) -> Column:
        text = F.substring(part, F.lit(1), F.length(part) - 1)
        inner = F.replace(F.substring(text, F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(text.rlike(rf"(?s)\A{_QUOTED}\z"), inner).otherwise(text), F.lit(""))

    return F.transform(ended, value)


def non_blank(lines: DataFrame, column: str = "line") -> DataFrame:
    """Column ``line``: the non-blank lines without their endings."""
    return lines.select(_unended(F.col(column)).alias("line")).where(~_blank(F.col("line")))


def first_width(lines: DataFrame, sep: str = "|", column: str = "line", fmt: str = "parquet") -> int:
    """Field count of the first non-blank line of the first input file by name.

    ``fmt`` is the format of the files that ``lines`` reads.  A DataFrame that
    reads no files counts its own first line.
    """
    spark = lines.sparkSession
    files = sorted(lines.inputFiles())
    for part in (spark.read.format(fmt).load(f) for f in files) if files else [lines]:
        row = non_blank(part, column if column in part.columns else part.columns[0]).select(F.size(fields(F.col("line"), sep))).first()
        if row:
            return row[0]
    raise ValueError("no non-blank line")


def parse_lines(lines: DataFrame, n_fields: int, sep: str = "|", column: str = "line") -> DataFrame:
    """``_c0.._c{n-1}``, ``line`` and ``fields``, the line's own field count, per non-blank line.

    Columns beyond a short line's fields are NULL; further fields of a long
    line are left out.
    """
    split = non_blank(lines, column).select("line", fields(F.col("line"), sep).alias("f"))
    return split.select(
        *[F.get("f", F.lit(i)).alias(c) for i, c in enumerate(columns(n_fields))], "line", F.size("f").alias("fields")
    )


def well_formed_rows(lines: DataFrame, n_fields: int, sep: str = "|", column: str = "line") -> DataFrame:
    """Rows of the lines whose field count is ``n_fields``."""
    return parse_lines(lines, n_fields, sep, column).where(F.col("fields") == n_fields).select(*columns(n_fields))


def malformed_rows(lines: DataFrame, n_fields: int, sep: str = "|", column: str = "line") -> DataFrame:
    """Non-blank lines whose field count differs: ``line``, ``fields``."""
    return parse_lines(lines, n_fields, sep, column).where(F.col("fields") != n_fields).select("line", "fields")


def read_delimited(spark: SparkSession, path: str, sep: str = "|", n_fields: int | None = None) -> DataFrame:
    """Read headerless delimited files, dropping malformed lines.

    Files are read as lines, split in parallel like any text input.  Without
    ``n_fields`` the first line of the first file by name decides.
    """
    lines = spark.read.text(path)
    if n_fields is None:
        n_fields = first_width(lines, sep, "value", "text")
    return well_formed_rows(lines, n_fields, sep, "value")
