"""Which identifier each source system had for a provider on any day."""

from __future__ import annotations

import sys
from itertools import groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from goldrec.operators import provider as prov
from goldrec.plans import provider
from goldrec.plans.links import calendar_date

# Identifiers without a cancel date stay valid to this day.
OPEN_END = "9999-12-31"


def winning_periods(spans: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Periods in which one value wins, from (first day, last day, value) in document order.

    The latest start wins, among equal ones the earliest in the document.
    Spans are stacked by start, so the top of the stack that has not ended is
    the winner, and each span is stacked and removed once.
    """
    out: list[tuple[int, int, str]] = []
    stack: list[tuple[int, int, str]] = []

    def win_until(stop: float) -> None:
        """Days before ``stop`` go to the spans on the stack."""
        nonlocal day
        while stack and day < stop:
            _, last, value = stack[-1]
            if last < day:
                stack.pop()
                continue
            end = min(last, stop - 1)
            if out and out[-1][2] == value and out[-1][1] == day - 1:
                out[-1] = (out[-1][0], end, value)
            else:
                out.append((day, end, value))
            day = end + 1

    day = 0
    # Of equal starts the first in the document comes last, on top.
    for span in sorted(reversed([s for s in spans if s[0] <= s[1]]), key=lambda s: s[0]):
        win_until(span[0])
        day = span[0]
        stack.append(span)
    win_until(float("inf"))
    return out


PERIODS = ArrayType(
    StructType().add("source", StringType()).add("valid_from", IntegerType()).add("valid_to", IntegerType()).add("source_id", StringType())
)


@F.arrow_udf(PERIODS)
def _periods(records: pa.Array) -> pa.Array:
    """Periods by source for each record's identifiers, days counted from 1970."""
    rows = []
    for ids in records.to_pylist():
        found = []
        for source, own in groupby(sorted(ids or (), key=lambda i: i["source"]), key=lambda i: i["source"]):
            spans = [(i["first"], i["last"], i["source_id"]) for i in own]
            found += [dict(source=source, valid_from=a, valid_to=b, source_id=v) for a, b, v in winning_periods(spans)]
        rows.append(found)
    return pa.array(rows, to_arrow_type(PERIODS))


def identifier_periods(identifiers: DataFrame) -> DataFrame:
    """``row_key``, ``source``, ``valid_from``, ``valid_to`` and ``source_id``; both days are included.

    ``identifiers``: ``row_key`` and ``ids``, each record's own identifiers as
    :func:`prov.identifier_history` gives them.  One without source, value or a
    real start date counts for nothing.  A record's periods never overlap
    within one source, so joining on source and day finds at most one.
    """
    ids = F.transform("ids", lambda i: F.struct(
        i["sourcename"].alias("source"), i["sourceid"].alias("source_id"),
        F.unix_date(calendar_date(i["neweffstrtdate"])).alias("first"),
        F.unix_date(F.coalesce(calendar_date(i["neweffenddate"]), F.lit(OPEN_END).cast("date"))).alias("last"),
    ))
    usable = F.filter(ids, lambda i: (i["source"] != "") & (i["source_id"] != "") & i["first"].isNotNull())
    rows = identifiers.select("row_key", F.inline(_periods(usable)))
    day = F.date_from_unix_date
    return rows.select("row_key", "source", day("valid_from").alias("valid_from"), day("valid_to").alias("valid_to"), "source_id")


def provider_identifier_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of every provider's identifiers; nothing is carried from one identifier to the next."""
    records = provider.records(spark, tables_dir, cuts=("ids",))
    return identifier_periods(records.select("row_key", prov.identifier_history(F.col("cut_ids"), carry_forward=False).alias("ids")))


# Python workers get this module's functions by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
