"""Provider records that likely describe the same person."""

from __future__ import annotations

import sys
import unicodedata

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from goldrec.operators.matching import best_matches
from goldrec.plans import provider
from goldrec.plans.links import calendar_date, ssn_digits

FIELDS = ("first_name", "last_name", "birth_date", "ssn", "npi_id")
# Whoever agrees on one of these is compared.
CANDIDATES = (("ssn",), ("npi_id",), ("last_name", "birth_date"))


@F.arrow_udf(StringType())
def folded(names: pa.Array) -> pa.Array:
    """Names without outer spaces, case and differences of Unicode composition; NULL if nothing is left."""

    def fold(name: str | None) -> str | None:
        return unicodedata.normalize("NFC", unicodedata.normalize("NFD", name or "").casefold()).strip() or None

    return pa.array(map(fold, names.to_pylist()), pa.string())


def likely_duplicates(people: DataFrame) -> DataFrame:
    """Each record's likeliest duplicate; ``people`` has ``row_key`` and the fields as they were extracted."""
    comparable = people.select(
        "row_key", folded("first_name").alias("first_name"), folded("last_name").alias("last_name"),
        calendar_date(F.col("birth_date")).cast("string").alias("birth_date"), ssn_digits(F.col("ssn")).alias("ssn"),
        F.nullif("npi_id", F.lit("")).alias("npi_id"),
    )
    return best_matches(comparable, FIELDS, CANDIDATES)


def provider_likely_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each provider record the other one most likely to be the same person, and how likely that is."""
    return likely_duplicates(provider.provider_identity(spark, tables_dir))


# Python workers get this module's functions by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
