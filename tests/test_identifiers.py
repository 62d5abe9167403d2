"""Identifier periods, day by day and against the documents."""

import random
from datetime import date

import pytest
from goldrec.plans import identifiers
from test_links import day

END = date(9999, 12, 31)


def winner(spans, at):
    valid = [(first, -i, value) for i, (first, last, value) in enumerate(spans) if first <= at <= last]
    return max(valid)[2] if valid else None


def test_winning_periods_day_by_day():
    pick = random.Random(7)
    for _ in range(3000):
        starts = [pick.randint(-5, 15) for _ in range(pick.randint(0, 6))]
        spans = [(a, a + pick.randint(-2, 12), pick.choice("xyz")) for a in starts]
        found = identifiers.winning_periods(spans)
        days = {d: v for first, last, v in found for d in range(first, last + 1)}
        assert [days.get(d) for d in range(-8, 30)] == [winner(spans, d) for d in range(-8, 30)]
        # Periods are in order, and touching ones differ.
        assert all(a[1] < b[0] and (a[1] + 1 < b[0] or a[2] != b[2]) for a, b in zip(found, found[1:]))


def test_many_identifiers_of_one_source():
    n = 100_000
    spans = [(i, 2 * n - i, str(i)) for i in range(n)]
    assert len(identifiers.winning_periods(spans)) == 2 * n - 1
