"""Individual records for analysts, with nobody in them identifiable.

Row keys become pseudonyms, and birth years and areas are shown only as
precisely as several persons share them.
"""

from __future__ import annotations

import hmac
import os
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldrec.functions.text import NO_DATE
from goldrec.operators import individual as ind
from goldrec.plans import individual
from goldrec.sinks.work import discard, saved

# What each round shows, from the most precise to nothing.
ROUNDS = (("birth_year", "zip3"), ("birth_year", "state"), ("birth_year",), ())
SHOWN = ("birth_year", "zip3", "state")


def pseudonym(key: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text in hexadecimal digits.

    The secret travels inside the function, not as a literal, which query
    plans and event logs would show.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")

    @F.arrow_udf("string")
    def token(keys: pa.Array) -> pa.Array:
        return pa.array([None if k is None else hmac.digest(secret.encode(), k.encode(), "sha256").hex() for k in keys.to_pylist()], pa.string())

    return token(key)


def generalised(records: DataFrame, k: int = 5) -> DataFrame:
    """``records`` with the values of ``SHOWN`` only as far as ``k`` persons share them.

    ``records`` also has ``person``.  Each round publishes the records left over
    whose shown values at least ``k`` persons among them have; the other values
    become NULL.  What no round takes is left out.
    """
    rest, published = saved(records, "unpublished"), None
    for shown in ROUNDS:
        known = rest.dropna(subset=list(shown)) if shown else rest
        if shown:
            # Persons are counted after each task has merged its own, so a very common value makes no task large.
            common = known.groupBy(*shown).agg(F.count_distinct("person").alias("persons")).where(F.col("persons") >= k).select(*shown)
            taken, left = known.join(common, list(shown), "left_semi"), saved(rest.join(common, list(shown), "left_anti"), "unpublished")
        else:
            enough = known.agg(F.count_distinct("person")).first()[0] >= k
            taken, left = known.where(F.lit(enough)), None
        hidden = {c: F.lit(None).cast(records.schema[c].dataType) for c in SHOWN if c not in shown}
        taken = saved(taken.select(records.columns).withColumns(hidden) if hidden else taken, "published")
        published = taken if published is None else published.unionByName(taken)
        discard(rest)
        rest = left
    return published


def deidentified(records: DataFrame, secret: str, k: int = 5) -> DataFrame:
    """``record_token``, ``status``, ``birth_year``, ``zip3`` and ``state`` of the records that may be published.

    ``records``: ``row_key``, ``status``, ``person``, ``birth_date``, ``zip`` and ``state``.
    """
    born = F.when(F.col("birth_date").rlike(r"^\d{4}-\d{2}-\d{2}\z") & (F.col("birth_date") != NO_DATE), F.col("birth_date").try_cast("date"))
    area = F.trim("zip")
    values = records.select(
        "row_key", "status", "person", F.year(born).alias("birth_year"),
        F.when(area.rlike("^[0-9]{5}"), F.substring(area, 1, 3)).alias("zip3"), F.nullif(F.trim("state"), F.lit("")).alias("state"),
    )
    return generalised(values, k).select(pseudonym(F.col("row_key"), secret).alias("record_token"), "status", *SHOWN)


def individual_deidentified_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that are not deleted, without identities; the secret is the environment variable PSEUDONYM_SECRET.

    Records of one cluster of shared source keys or SSNs count as one person.
    """
    secret = os.environ["PSEUDONYM_SECRET"]
    alive = individual.records(spark, tables_dir, without_status="Deleted")
    fields = ind.with_fields(alive, ["birth_date", "zip", "state"])
    persons = individual.individual_shared_key_clusters(spark, tables_dir).select("row_key", F.col("cluster_id").alias("person"))
    return deidentified(fields.join(persons, "row_key"), secret)


# Python workers get this module's functions by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
