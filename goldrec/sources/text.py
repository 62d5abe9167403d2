"""Text files read line by line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """One row per line of the text files at ``path``, in a ``line`` column.

    Spark splits large files across tasks, so a single big file is still
    read in parallel.
    """
    return spark.read.text(path).select(F.col("value").alias(column))


def read_xml_lines(spark: SparkSession, path: str) -> DataFrame:
    """A file of XML documents, one per line (see
    :func:`goldrec.plans.provider.line_payloads` for stripping and checks)."""
    return read_lines(spark, path)
