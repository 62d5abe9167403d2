"""Probabilistic record linkage without pairs of records.

Two records either agree or differ in a field, or one of them lacks it.  How
likely they are to describe one thing follows from the fields' weights in the
way of Fellegi and Sunter, and the weights are learned from the table itself by
expectation maximisation.

Records that agree on a set of fields form a group.  A group keeps only how many
of its members lack which other fields, and two of their keys.  That is enough
to count all pairs of the table by how they compare, and to find each record's
best match, so a value that a third of all records share costs one small row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldrec.sinks.work import discard, saved

ROUNDS = 200
# Shares of agreeing pairs stay this far from 0 and 1.
MARGIN = 1e-12


@dataclass(frozen=True)
class Weights:
    """Logarithms of the odds: of any two records, and what agreeing or differing in each field adds."""

    prior: float
    agree: tuple[float, ...]
    differ: tuple[float, ...]

    def probability(self, agreed: Column, missing: Column) -> Column:
        """That two records are the same, for bit sets of the fields they agree on and of those unknown."""
        odds = F.lit(self.prior)
        for i, (same, other) in enumerate(zip(self.agree, self.differ)):
            bit = 1 << i
            odds += F.when(agreed.bitwiseAND(bit) != 0, same).when(missing.bitwiseAND(bit) != 0, 0.0).otherwise(other)
        return 1 / (1 + F.exp(-odds))


def _by_agreement(rows: DataFrame, fields: Sequence[str], sets: Sequence[int]) -> DataFrame:
    """Each record once for every set of fields that it has: ``agreed``, ``value``, ``missing`` and ``row_key``."""
    missing = reduce(Column.__add__, [F.when(F.col(f).isNull(), 1 << i).otherwise(0) for i, f in enumerate(fields)])

    def member(agreed: int) -> Column:
        own = [f for i, f in enumerate(fields) if agreed >> i & 1]
        has = F.struct(F.lit(agreed).alias("agreed"), F.concat_ws("\u0001", *own).alias("value"))
        return F.when(F.col("missing").bitwiseAND(agreed) == 0, has)

    marked = rows.select("row_key", *fields, missing.alias("missing"))
    return marked.select("row_key", "missing", F.inline(F.array_compact(F.array(*map(member, sets)))))


def agreement_groups(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Groups of two or more records that agree on a set of fields.

    ``agreed``, ``value``, ``size`` and ``members``: for every set of missing
    fields the number of records and their smallest and largest key.
    """
    members = _by_agreement(rows, fields, range(1 << len(fields))).groupBy("agreed", "value", "missing").agg(
        F.count(F.lit(1)).alias("n"), F.min("row_key").alias("low"), F.max("row_key").alias("high")
    )
    return members.groupBy("agreed", "value").agg(
        F.sum("n").alias("size"), F.collect_list(F.struct("missing", "n", "low", "high")).alias("members")
    ).where("size > 1")


def comparisons(groups: DataFrame, fields: int) -> np.ndarray:
    """Number of ordered pairs of records by the exact set they agree on and the set unknown.

    The result has one row for each set of fields, whatever the size of the table.
    """
    pairs = groups.select("agreed", "members", F.explode("members").alias("a")).select("agreed", "a", F.explode("members").alias("b"))
    itself = F.when(F.col("a.missing") == F.col("b.missing"), F.col("a.n")).otherwise(0)
    number = F.col("a.n").cast("decimal(19,0)") * F.col("b.n").cast("decimal(18,0)") - itself
    counted = pairs.groupBy("agreed", F.col("a.missing").bitwiseOR(F.col("b.missing")).alias("missing")).agg(F.sum(number).alias("pairs"))
    out = np.zeros((1 << fields, 1 << fields), object)
    for agreed, missing, n in counted.collect():
        out[agreed, missing] = int(n)
    # So far pairs agree on at least the set; those that agree on one more field are taken off.
    for bit in (1 << i for i in range(fields)):
        for agreed in range(1 << fields):
            if not agreed & bit:
                out[agreed] -= out[agreed | bit]
    return out.astype(float)


def learn(pairs: np.ndarray, fields: int) -> Weights:
    """Weights from the numbers of pairs by comparison.

    Nearly all pairs of a table are different things, so the share of all pairs
    that agree on a field is taken for those; the share among pairs of the same
    thing is found in rounds, and is never the lower one.  One agreeing and one
    differing pair are added there, so that few pairs don't make a field certain.
    """
    agreed, missing = np.nonzero(pairs > 0)
    n = pairs[agreed, missing]
    bits = 1 << np.arange(fields)
    same, known = (agreed[:, None] & bits) != 0, (missing[:, None] & bits) == 0
    total = np.maximum(n @ known, 1)
    chance = np.clip(n @ same / total, MARGIN, 1 - MARGIN)
    match = np.maximum(np.full(fields, 0.9), chance)
    share = 1 / np.sqrt(max(n.sum(), 4))
    for _ in range(ROUNDS):
        gain = np.where(same, np.log(match / chance), np.where(known, np.log((1 - match) / (1 - chance)), 0)).sum(axis=1)
        likely = n / (1 + np.exp(-np.clip(np.log(share / (1 - share)) + gain, -500, 500)))
        share = np.clip(likely.sum() / max(n.sum(), 1), 1e-30, 0.5)
        match = np.maximum((likely @ same + 1) / (likely @ known + 2), chance)
    agree, differ = np.log(match / chance), np.log((1 - match) / (1 - chance))
    return Weights(float(np.log(share / (1 - share))), tuple(agree.tolist()), tuple(differ.tolist()))


def best_matches(rows: DataFrame, fields: Sequence[str], candidates: Sequence[Sequence[str]]) -> DataFrame:
    """``row_key``, ``match_row_key``, ``probability`` and ``candidates`` of every record.

    ``rows``: unique ``row_key`` and the fields as texts, NULL where unknown.
    Candidates of a record agree with it on all fields of one of the lists in
    ``candidates``; ``candidates`` is their number, and the match is the likeliest
    of them.  Without any, match and probability are NULL.
    """
    rows = saved(rows.select("row_key", *fields), "compared")
    groups = saved(agreement_groups(rows, fields), "agreements")
    weights = learn(comparisons(groups, len(fields)), len(fields))

    keys = [sum(1 << fields.index(f) for f in c) for c in candidates]
    # Those who agree on one list or another: single lists added, overlaps taken off.
    signs: dict[int, int] = {}
    for k in range(1, len(keys) + 1):
        for some in combinations(keys, k):
            signs[reduce(or_, some)] = signs.get(reduce(or_, some), 0) - (-1) ** k
    sets = [s for s in range(1 << len(fields)) if any(s & k == k for k in keys)]
    sign = reduce(lambda c, s: c.when(F.col("agreed") == s, signs[s]), signs, F.when(F.lit(False), 0)).otherwise(0)

    def other(m: Column) -> Column:
        """The likelihood of a group's members with the same fields, and one that is not the record itself."""
        who = F.when(m["low"] != F.col("row_key"), m["low"]).when(m["high"] != F.col("row_key"), m["high"])
        how = weights.probability(F.col("agreed"), F.col("missing").bitwiseOR(m["missing"]))
        return F.when(who.isNotNull(), F.struct(how.alias("probability"), who.alias("key")))

    # A pair that also agrees elsewhere is rated too low here, but rightly in the group of all it agrees on.
    met = _by_agreement(rows, fields, sets).join(groups, ["agreed", "value"])
    best = met.select("row_key", F.array_max(F.transform("members", other)).alias("best"), (sign * (F.col("size") - 1)).alias("more"))
    found = saved(best.groupBy("row_key").agg(F.max("best").alias("best"), F.sum("more").alias("candidates")), "matches")
    out = rows.select("row_key").join(found, "row_key", "left").select(
        "row_key", F.col("best.key").alias("match_row_key"), F.col("best.probability").alias("probability"),
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
    )
    discard(groups)
    return out
