"""Mixing sources to target weights by repeating or thinning their documents.

Words are summed per source, each source gets a target, and target over size
is the rate at which its documents repeat.  A document appears floor(rate)
times, plus once more with the probability left over, decided by a hash of its
id and its source's seed, so reruns agree and no document needs to know about
another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldrec.sinks.work import saved

WEIGHTS = (5.0, 2.0, 1.0)
SHARE, MOST = 1.5, 2.0
# Seeds tried for each source.
SEEDS = 64


def word_count(text: Column) -> Column:
    """Number of words; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def numbered(sources: DataFrame) -> DataFrame:
    """Add ``place``: the position of each source by code point from 0, null last.

    Ranges of sources are numbered apart and shifted by the sizes of the ranges
    before them, so no task sees all sources.
    """
    dealt = sources.repartitionByRange(F.col("source").asc_nulls_last())
    dealt = saved(dealt.withColumn("range", F.spark_partition_id()), "sources")
    sizes = dealt.groupBy("range").count()
    # One row per range, whatever the number of sources.
    before = F.coalesce(F.sum("count").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("range", before.alias("start"))
    within = F.row_number().over(Window.partitionBy("range").orderBy(F.col("source").asc_nulls_last()))
    return dealt.withColumn("nth", within).join(starts, "range").select(
        "source", "source_size", (F.col("start") + F.col("nth") - 1).alias("place")
    )


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST
) -> DataFrame:
    """Add ``target`` to ``source``, ``source_size``.

    Sources take the weights in turn, in code point order with null last.
    Targets are proportional to the weights and add up to ``share`` times all
    words, but none is above ``most`` times its source's size; what is above
    goes to the others by weight.  ``share`` may not exceed ``most``.
    """
    if share > most:
        raise ValueError("share may not exceed most")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    rows = saved(numbered(sizes).select("source", "source_size", weight.alias("weight")), "weights")
    limit = F.col("source_size") * most
    # Words per unit of weight.  Each pass caps the sources that would get too
    # much and deals the rest anew; the level only rises, so it settles.
    level = 0.0
    while True:
        capped = limit <= F.col("weight") * level
        full, total, free = rows.agg(
            F.sum(F.when(capped, limit).otherwise(0.0)), F.sum("source_size"), F.sum(F.when(capped, 0.0).otherwise(F.col("weight")))
        ).first()
        now = (share * total - full) / free if free else level
        if now <= level:
            break
        level = now
    return rows.select("source", "source_size", F.least(limit, F.col("weight") * level).cast("double").alias("target"))


def _draw(seed: Column, drawn: Column) -> Column:
    """53 bits of a hash, as a fraction from 0 to below 1."""
    return F.shiftrightunsigned(F.xxhash64(seed, drawn.cast("string")), 11) * F.lit(2.0**-53)


def copies(seed: Column, drawn: Column) -> Column:
    """How often the mix repeats a document whose source has the columns ``rate`` and ``seed`` of :func:`mixing_plan`."""
    rest = F.col("rate") - F.floor("rate")
    return F.floor("rate") + F.when(_draw(seed, drawn) < rest, 1).otherwise(0)


def mixing_plan(
    sized: DataFrame, seed: int = 42, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST
) -> DataFrame:
    """``source``, ``source_size``, ``target``, ``rate`` and ``seed`` of every source.

    ``sized`` has ``source``, ``size`` and ``drawn`` for each document, and is
    saved.  The words that each of SEEDS seeds would take are added up in one
    pass, and the seed that comes nearest to the source's target is used: a few
    long documents would otherwise leave it far off.
    """
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    rates = saved(targets.withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))), "rates")
    rows = with_plan(sized, rates)
    taken = [F.sum(copies(F.lit(seed + i), F.col("drawn")) * F.col("size")).alias(f"t{i}") for i in range(SEEDS)]
    tried = rows.groupBy("source", "source_size", "target", "rate").agg(*taken)
    off = F.array(*[F.abs(F.col(f"t{i}") - F.col("target")) for i in range(SEEDS)])
    return saved(tried.select("source", "source_size", "target", "rate", (F.array_position(off, F.array_min(off)) - 1 + seed).cast("int").alias("seed")), "plan")


def with_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Documents with the columns of their ``source`` in the plan; a hot source is split, as nothing is grouped."""
    own = plan.withColumnRenamed("source", "planned")
    return docs.join(own, docs["source"].eqNullSafe(own["planned"])).drop("planned")


def mix(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 42,
    weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST,
) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` of each row.

    ``copies`` is how often the mix repeats the document, ``taken`` the words
    that makes.  Documents without words have size 0, and a source without words
    has target 0 and leaves the mix.  Rows with equal ids are decided alike.
    """
    sized = saved(docs.select(F.col(id_col).alias("doc_id"), F.col(id_col).cast("string").alias("drawn"), F.col(source_col).alias("source"),
                              word_count(F.col(text_col)).alias("size")), "sizes")
    rows = with_plan(sized, mixing_plan(sized, seed, weights, share, most)).withColumn("copies", copies(F.col("seed"), F.col("drawn")))
    return rows.select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all sources in the documents table."""
    return mix(spark.read.parquet(f"{tables_dir}/documents.parquet"))
