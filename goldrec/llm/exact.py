"""Exact duplicates: equal texts, found without shuffling the texts or most rows.

Each text is reduced to its SHA-256.  A first pass over the digests counts how
often each slot of a Bloom filter is hit; a digest can only be repeated if all
its slots were hit more than once.  The second pass sends those rows through a
shuffle on the full digest; all others are known to be alone and pass straight
through.  A false alarm costs a shuffled row, never a wrong answer.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from goldrec.llm.sieve import bitmap, bits_for, marked, slot
from goldrec.sinks.work import saved

# Slots that a digest falls into.
PROBES = 2


@F.arrow_udf(BinaryType())
def text_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of UTF-8 texts with A-Z lower-cased; null counts as empty."""
    return pa.array([hashlib.sha256((t.as_py() or b"").lower()).digest() for t in texts], pa.binary())


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which row of each group of equal texts stays: the one with the largest id.

    Texts are equal when identical after lower-casing A-Z only; null counts as
    empty.  Returns for every row ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``.  A null id only stays if its group has no
    other.
    """
    spark = docs.sparkSession
    rows = saved(
        docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col).cast("binary")).alias("digest")), "digests"
    )
    bits = bits_for(rows.count() * PROBES)
    slots = [slot(F.col("digest"), bits, i) for i in range(PROBES)]
    hit = rows.select(F.explode(F.array(*slots)).alias("slot")).groupBy("slot").count().where("count > 1")
    hit_again = marked(spark, bitmap(hit, bits))
    rows = rows.select("doc_id", "digest", F.forall(F.array(*map(hit_again, slots)), lambda x: x).alias("again"))
    alone = rows.where(~F.col("again")).select("doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    maybe = rows.where("again").select("doc_id", "digest")
    groups = maybe.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    shared = maybe.join(groups, "digest").select("doc_id", "digest", "keep_id", "group_size")
    return alone.unionByName(shared).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies in the documents table."""
    return exact_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
