"""Centroid clustering of integer vectors with lookup tables.

Vectors hold few different integers, so a round needs no arithmetic per vector
and centroid.  For each dimension, the squared difference of every integer that
occurs there to every centroid is tabulated once; a vector's distances are the
sum of one table row per dimension.  All figures are integers, so reruns agree
to the last digit, however Spark deals the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldrec.llm.vectors import matrix, scaled
from goldrec.sinks.work import saved


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every vector to every centroid."""
    out = np.zeros((len(vectors), len(centroids)), np.int64)
    for column, centres in zip(vectors.T, centroids.T):
        occurring, place = np.unique(column, return_inverse=True)
        table = (occurring[:, None].astype(np.int64) - centres) ** 2
        out += table[place]
    return out


def _sums(centroids: np.ndarray):
    """Per task, the sum of each cluster's vectors in every dimension and their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, size = centroids.shape
        totals, counts = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            vectors = matrix(batch.column(0), size)
            nearest = distances(vectors, centroids).argmin(axis=1)
            counts += np.bincount(nearest, minlength=k)
            order = np.argsort(nearest, kind="stable")
            clusters, first = np.unique(nearest[order], return_index=True)
            if len(clusters):
                totals[clusters] += np.add.reduceat(vectors[order].astype(np.int64), first, axis=0)
        columns = np.repeat(np.arange(k), size), np.tile(np.arange(size), k), totals.ravel(), np.repeat(counts, size)
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int64(), pa.int64()))],
                              names=["cluster", "dimension", "total", "n"])

    return run


def _nearest(centroids: np.ndarray):
    @F.arrow_udf("cluster int, distance long")
    def of(vectors: pa.Array) -> pa.Array:
        far = distances(matrix(vectors, centroids.shape[1]), centroids)
        nearest = far.argmin(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(nearest, pa.int32()), pa.array(far[np.arange(len(far)), nearest], pa.int64())], ["cluster", "distance"]
        )

    return of.asNondeterministic()


def cluster(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", size: int = 64, scale: int = 64, k: int = 16, rounds: int = 3, seed: int = 1
) -> tuple[DataFrame, DataFrame]:
    """The cluster of every usable vector after ``rounds`` of moving the centroids, and the clusters.

    Usable vectors have ``size`` components, all finite; each component x counts
    as floor(scale * x).  The first centroids are the ``k`` vectors whose
    ``seed:id`` has the smallest SHA-256, so any run picks the same.  A vector
    belongs to the nearest centroid, or the first of several; a centroid moves
    to the floor of its vectors' mean, and stays if it has none.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared) of each vector, and
    ``cluster``, ``inertia`` (its distances added up) and ``centroid`` of each
    cluster.  Rows that repeat an id are clustered one by one, and those without
    an id come last as first centroids.  With fewer than ``k`` vectors there are
    fewer clusters, but always one.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), scaled(F.col(vector_col), scale, size).alias("vector")).where("vector IS NOT NULL")
    rows = saved(rows, "integer-vectors")
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.select("vector", key.alias("key")).orderBy(F.col("key").asc_nulls_last(), "vector").limit(k).collect()
    centroids = np.array([r.vector for r in first] or [[0] * size], np.int64)
    for _ in range(rounds):
        sums = rows.select("vector").mapInArrow(_sums(centroids), "cluster int, dimension int, total long, n long")
        # As many rows as the centroids have components.
        means = sums.groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0")
        for r in means.collect():
            centroids[r.cluster, r.dimension] = r.total // r.n
    members = saved(rows.select("vec_id", _nearest(centroids)("vector").alias("a")).select("vec_id", "a.*"), "members")
    inertia = dict(map(tuple, members.groupBy("cluster").agg(F.sum("distance")).collect()))
    return members, vectors.sparkSession.createDataFrame(
        [(i, inertia.get(i, 0), c) for i, c in enumerate(centroids.tolist())], "cluster int, inertia long, centroid array<long>"
    )


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen clusters of the embeddings table, each vector with its cluster's figures and a digest of its centroid."""
    members, clusters = cluster(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    figures = clusters.select(
        "cluster", F.col("inertia").alias("cluster_inertia"), F.sum("inertia").over(Window.partitionBy()).alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"),
    )
    return members.join(F.broadcast(figures), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
