"""Relational tables read over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 10,
    fetch_size: int = 1000,
) -> DataFrame:
    """Read a table over JDBC, in parallel when a partition column is given.

    Without ``partition_column`` Spark reads through a single connection, so
    for a large table pass a numeric, evenly spread column and its bounds:
    Spark then issues ``num_partitions`` range queries.  The bounds only
    shape the ranges; rows outside them are still read.  Credentials belong
    in ``properties`` supplied by the caller, never in code.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partition column needs lower and upper bounds")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


# The greatest value of each of n groups of equally many rows, in SQL that databases share.
GROUP_ENDS_SQL = """
SELECT MAX({column}) AS group_end
FROM (SELECT {column}, NTILE({n}) OVER (ORDER BY {column}) AS part FROM {table} WHERE {column} IS NOT NULL) ranked
GROUP BY part
"""


def range_predicates(column: str, ends: list[int]) -> list[str]:
    """Conditions that cut a table at the given values; every row, also one without a value, meets exactly one.

    Values in more than one group, such as a key that holds a third of all rows,
    give one range of their own.
    """
    cuts = sorted(set(ends))[:-1]
    if not cuts:
        return ["1 = 1"]
    between = [f"{column} > {low} AND {column} <= {high}" for low, high in zip(cuts, cuts[1:])]
    return [f"{column} <= {cuts[0]} OR {column} IS NULL", *between, f"{column} > {cuts[-1]}"]


def read_balanced(
    spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None, num_partitions: int = 10, fetch_size: int = 1000
) -> DataFrame:
    """Read a table over JDBC in ranges of an integer column that hold about equally many rows.

    The database ranks the column once to find where the ranges end.  Equal
    ranges of the values, as :func:`read_jdbc` makes them, leave most rows to
    one task if keys are skewed or have gaps.
    """
    query = GROUP_ENDS_SQL.format(column=column, n=num_partitions, table=table)
    ends = [int(r[0]) for r in read_jdbc(spark, url, f"({query}) group_ends", properties).collect()]
    options = {k: str(v) for k, v in (properties or {}).items()} | {"fetchsize": str(fetch_size)}
    return spark.read.jdbc(url, table, predicates=range_predicates(column, ends), properties=options)
