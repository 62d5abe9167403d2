"""Documents to training data: clean, drop copies, mix sources, encode.

Each stage takes the documents that the one before it left, and its result is
written as Parquet before the next one starts.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldrec.llm.encoding import MODEL, encode
from goldrec.llm.exact import exact_duplicates
from goldrec.llm.mixing import copies, mixing_plan, with_plan, word_count
from goldrec.llm.quality import judged
from goldrec.llm.sieve import without
from goldrec.llm.simhash import near_duplicates
from goldrec.sinks.work import discard, saved


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their failing lines."""
    columns = [F.col(f"doc.{c}") for c in docs.columns if c not in ("text", "n_chars")]
    rows = docs.select(F.struct("*").alias("doc"), judged(F.col("text")).alias("quality")).where("quality.kept")
    text = F.col("quality.cleaned")
    return rows.select(*columns, text.alias("text"), F.length(text).cast("long").alias("n_chars")).select(docs.columns)


def _placed(docs: DataFrame) -> DataFrame:
    """Each document as ``doc``, with its place in the files as ``row``, as ids may be null or repeated.

    A place is the same whenever the files are read, so whole texts need not be
    saved with it.  Documents that don't come from files are saved first.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = saved(docs, "documents")
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    return docs.select(F.struct(*docs.columns).alias("doc"), place.alias("row"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    rows = _placed(docs)
    # The largest id stays, and null is the smallest.
    keyed = rows.select(F.struct("doc.doc_id", "row").alias("doc_id"), "doc.text")
    dropped = saved(exact_duplicates(keyed).where("NOT kept").select("doc_id.row"), "copies")
    return without(rows, dropped, "row").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    rows = _placed(docs)
    # The smallest id stays, so documents without one come last.
    keyed = rows.select(F.struct(F.col("doc.doc_id").isNull().alias("nameless"), "doc.doc_id", "row").alias("doc_id"), "doc.text")
    dropped = saved(near_duplicates(keyed).where("doc_id.row <> component_id.row").select("doc_id.row"), "near-copies")
    return without(rows, dropped, "row").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source has its target share of words."""
    # Drawn by id and text: reruns place rows differently, and one id may stand for many texts.
    drawn = F.concat_ws(" ", F.col("doc_id").cast("string"), F.xxhash64("text").cast("string")).alias("drawn")
    plan = mixing_plan(saved(docs.select("source", word_count(F.col("text")).alias("size"), drawn), "sizes"))
    rows = with_plan(docs.select("source", F.struct(*docs.columns).alias("doc"), drawn), plan)
    times = copies(F.col("seed"), F.col("drawn")).cast("int")
    return rows.select("doc", F.explode(F.array_repeat(F.lit(0), times)).alias("copy")).select("doc.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document of the mix."""
    return encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


STAGES = [
    ("quality rules", clean),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; the result of each is written and read again, and removed after the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        before, docs = docs, saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        discard(before)
    return docs
