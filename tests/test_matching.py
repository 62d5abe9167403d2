"""Record linkage by groups, against all pairs of small tables."""

import os
import random
from collections import Counter
from itertools import permutations
from math import exp

import pytest

from goldrec.operators import matching
from goldrec.plans import duplicates, provider

FIELDS = ["a", "b", "c"]
SCHEMA = "row_key string, a string, b string, c string"


def compared(x, y):
    agreed = sum(1 << i for i in range(3) if x[i + 1] is not None and x[i + 1] == y[i + 1])
    return agreed, sum(1 << i for i in range(3) if None in (x[i + 1], y[i + 1]))


def likelihood(w, agreed, missing):
    odds = w.prior + sum(w.agree[i] if agreed >> i & 1 else 0 if missing >> i & 1 else w.differ[i] for i in range(3))
    return 1 / (1 + exp(-odds))


@pytest.fixture(scope="module")
def records():
    pick = random.Random(3)
    # One value is on a third of all rows.
    values = [None, "common", "common", *"uvwxyz"]
    return [(str(i), *(pick.choice(values) for _ in FIELDS)) for i in range(80)]


def test_pairs_counted_through_groups(spark, records):
    groups = matching.agreement_groups(spark.createDataFrame(records, SCHEMA), FIELDS)
    found = matching.comparisons(groups, 3)
    want = Counter(compared(x, y) for x, y in permutations(records, 2))
    assert {(s, u): int(found[s, u]) for s in range(8) for u in range(8) if found[s, u]} == want


def test_best_match_among_all_candidates(spark, records):
    df = spark.createDataFrame(records, SCHEMA)
    weights = matching.learn(matching.comparisons(matching.agreement_groups(df, FIELDS), 3), 3)
    assert all(a >= 0 >= d for a, d in zip(weights.agree, weights.differ))
    got = {r.row_key: r for r in matching.best_matches(df, FIELDS, [["a"], ["b", "c"]]).collect()}
    assert len(got) == len(records)
    for x in records:
        likely = {y[0]: likelihood(weights, *compared(x, y)) for y in records if y is not x and (compared(x, y)[0] & 1 or compared(x, y)[0] & 6 == 6)}
        r = got[x[0]]
        assert r.candidates == len(likely)
        if likely:
            assert r.probability == pytest.approx(max(likely.values())) == pytest.approx(likely[r.match_row_key])
        else:
            assert r.match_row_key is None and r.probability is None


def test_tables_without_pairs(spark):
    for rows in ([], [("1", "x", None, "y")], [("1", None, None, None), ("2", None, None, None)]):
        found = matching.best_matches(spark.createDataFrame(rows, SCHEMA), FIELDS, [["a"]]).collect()
        assert [tuple(r) for r in sorted(found)] == [(r[0], None, None, 0) for r in rows]


def test_names_are_folded(spark):
    # Made-up names.
    rows = [("1", " José ", "DÍAZ"), ("2", "josé", "díaz"), ("3", "  ", None)]
    found = spark.createDataFrame(rows, "k string, a string, b string").select(duplicates.folded("a"), duplicates.folded("b")).collect()
    assert found[0] == found[1] and tuple(found[2]) == (None, None)


def test_matches_share_the_enterprise_id(spark, small_dir):
    d = f"{os.path.dirname(small_dir)}/sf0.01"
    entity = {r.row_key: r.entity_id for r in provider.provider_identity(spark, d).collect()}
    rows = duplicates.provider_likely_duplicates(spark, d).collect()
    assert {r.row_key for r in rows} == set(entity) and len(rows) == len(entity)
    known = [r for r in rows if r.match_row_key and not {entity[r.row_key], entity[r.match_row_key]} & {"", "NA"}]
    likely = {r.row_key for r in known if r.probability >= 0.5}
    same = {r.row_key for r in known if entity[r.row_key] == entity[r.match_row_key]}
    assert len(likely & same) >= 0.9 * max(len(likely), len(same)) > 0
