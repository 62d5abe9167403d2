import hashlib
import math

import pytest

from goldrec.llm.centroids import cluster, embedding_clusters

SCHEMA = "vec_id long, embedding array<double>, cluster string, vector int, key int"


def plain(rows, size, scale, k, rounds, seed=1):
    """The same clustering, one vector and centroid after the other."""
    kept = [(i, [math.floor(x * scale) for x in v]) for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    hashed = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in hashed[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    return [(i, nearest(v)[1], nearest(v)[0]) for i, v in kept], centroids


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "c", 1, 2) for i, v in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("size, k", [(1, 2), (3, 4), (5, 40)])
def test_against_one_by_one_clustering(spark, size, k):
    rows = [(i, [math.sin(i * (j + 1)) * (i % 4) for j in range(size)]) for i in range(60)]
    rows += [(60, None), (61, []), (62, [0.5] * (size + 1)), (63, [None] * size), (64, [math.nan] * size), (65, [math.inf] * size)]
    rows += [(7, [0.25] * size), (7, [0.25] * size), (8, [-0.01] * size), (None, [1.0] * size)]
    members, clusters = cluster(vectors(spark, rows), size=size, scale=8, k=k)
    want, centroids = plain(rows, size, 8, k, 3)
    assert sorted(map(tuple, members.collect()), key=lambda r: (r[0] or -1, r[1:])) == sorted(want, key=lambda r: (r[0] or -1, r[1:]))
    figures = {r.cluster: r for r in clusters.collect()}
    assert [figures[i].centroid for i in range(len(figures))] == centroids
    assert all(r.inertia == sum(d for _, c, d in want if c == i) for i, r in figures.items())


def test_no_usable_vectors(spark):
    assert cluster(vectors(spark, []))[0].count() == 0
    assert cluster(vectors(spark, [(1, None), (2, [1.0])]))[0].count() == 0


def test_clusters_of_a_table(spark, small_dir):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()]
    want, centroids = plain(rows, 64, 64, 16, 3)
    got = {r.vec_id: r for r in embedding_clusters(spark, small_dir).collect()}
    assert len(got) == len(want)
    for i, c, far in want:
        r = got[i]
        assert (r.cluster, r.distance, r.inertia) == (c, far, sum(w[2] for w in want))
        assert r.cluster_inertia == sum(w[2] for w in want if w[1] == c)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()
