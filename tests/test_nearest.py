"""Nearest neighbours on the globe against all distances."""

import math
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from goldrec.operators.nearest import nearest, on_sphere


def haversine(a, b):
    (la, lo), (lb, lp) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h)))


def table(spark, places):
    rows = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(places)], "target long, lat double, lon double")
    return rows.select("target", on_sphere(F.col("lat"), F.col("lon")).alias("point"))


@pytest.mark.parametrize("spread", [180, 0.01])
def test_against_all_distances(spark, spread):
    rng = random.Random(spread)

    def place():
        return rng.uniform(-1, 1) * min(spread, 90), rng.uniform(-1, 1) * spread

    targets = [place() for _ in range(300)] + [(0, 180), (90, 0), (-90, 7)]
    queries = [place() for _ in range(200)] + targets[:3] + [(0, -179.9), (89.9, 100), (-89, -170), (0, 0), (0, 90)]
    asked = table(spark, queries)
    found = {r.target: r for r in asked.join(nearest(asked, table(spark, targets)).withColumnRenamed("target", "t"), "point").collect()}
    assert len(found) == len(queries)
    for i, q in enumerate(queries):
        want = min(haversine(q, t) for t in targets)
        assert found[i].distance_km == pytest.approx(want, abs=1e-6)
        assert haversine(q, targets[found[i].t]) == pytest.approx(want, abs=1e-6)


def test_one_far_target_and_none(spark):
    asked = table(spark, [(10, 10), (10, 10), (-10, -170)])
    rows = nearest(asked, table(spark, [(-10, -170)])).collect()
    assert sorted(r.distance_km for r in rows) == pytest.approx([0, math.pi * 6371.0088])
    assert nearest(asked, table(spark, [(0, 0)]).where("false")).count() == 0


def usable(latitude, longitude):
    out = []
    for text, most in ((latitude, 90), (longitude, 180)):
        text = (text or "").strip(" ")
        if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) or abs(float(text)) > most:
            return None
        out.append(float(text))
    return tuple(out)
