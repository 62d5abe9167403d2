"""Where the jobs find their input tables.

A tables folder holds one Parquet data set per table, named
``<table>.parquet``.  Jobs take the folder as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from goldrec.sources.cells import read_cells

PARTY = "party_cells"
PROVIDER = "provider_cells"

# Payload qualifier of each cell table.
PAYLOAD_QUALIFIER = {PARTY: "rawXml", PROVIDER: "rawMsg"}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def cells(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_cells(spark, table_path(tables_dir, name))
