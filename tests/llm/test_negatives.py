import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from goldrec.llm import negatives
from goldrec.llm.negatives import Anchors, encode, hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, id string, anchor string, vector int"


def plain(rows, every, scale=256):
    """The same search, one pair after the other."""
    kept = [(i, y, [math.floor(x * scale) for x in v]) for i, v, y in rows
            if i is not None and y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, y, v in kept:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, z) for j, z, w in kept if j != i)
        for p, j, _ in [s for s in scored if s[2] == y][:5]:
            fits = [(n, k) for n, k, z in scored if z != y and 50 * -p <= 100 * -n <= 95 * -p]
            out += [(i, j, rank, k, -p, -n) for rank, (n, k) in enumerate(fits[:3], 1)]
    return sorted(out)


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, y, "i", "a", 1) for i, v, y in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("size, labels", [(3, 2), (64, 4), (70, 30)])
def test_against_a_search_of_all_pairs(spark, monkeypatch, size, labels):
    rng = random.Random(size)
    rows = [(i, [rng.gauss(0, 1) for _ in range(size)], rng.randrange(labels)) for i in range(150)]
    # Copies, ties, a zero vector, short and unusable ones.
    rows += [(i + 150, rows[i][1], rows[i + 1][2]) for i in range(20)]
    rows += [(200, [0.0] * size, 0), (205, [1.0], 1), (210, [], 1), (201, None, 1), (202, [math.nan] * size, 1), (203, [None] * size, 1),
             (204, [1.0] * size, None), (None, [1.0] * size, 1), (10, rows[10][1], rows[10][2]), (11, rows[11][1], rows[11][2])]
    want = plain(rows, 5)
    assert len(want) > 100
    table = vectors(spark, rows)
    assert sorted(map(tuple, hard_negatives(table, F.col("vec_id") % 5 == 0).collect())) == want
    # The same through several blocks of anchors.
    monkeypatch.setattr(negatives, "BLOCK_BYTES", 16 * size * 4)
    if size == 64:
        assert sorted(map(tuple, hard_negatives(table, F.col("vec_id") % 5 == 0).collect())) == want


def test_nothing_to_find(spark):
    assert hard_negatives(vectors(spark, []), F.col("vec_id") % 5 == 0).count() == 0
    assert hard_negatives(vectors(spark, [(1, [1.0], 1), (5, None, 1)]), F.col("vec_id") % 5 == 0).count() == 0
    assert hard_negatives(vectors(spark, [(5, [1.0], 1), (6, [1.0], 1)]), F.col("vec_id") % 5 == 0).count() == 0


@pytest.mark.parametrize("width", [64, 1024])
def test_intervals_hold_and_are_narrow(width):
    rng = np.random.default_rng(1)
    x = np.concatenate([rng.normal(0, 200, (300, width)), np.eye(width)[:50] * 9999, np.zeros((1, width))]).astype(np.int32)
    anchors = Anchors(np.arange(len(x)), np.zeros(len(x)), x)
    estimate, off = anchors.interval(slice(0, len(x)), *encode(x))
    true = x.astype(np.int64) @ x.T.astype(np.int64)
    assert (np.abs(true - estimate) <= off).all()
    lengths = np.linalg.norm(x[:300].astype(float), axis=1)
    assert (off[:300, :300] / np.outer(lengths, lengths)).mean() < 0.3
