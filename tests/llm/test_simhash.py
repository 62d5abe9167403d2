import random

import numpy as np
import pytest
import xxhash

from goldrec.llm import simhash


def fingerprint(text):
    """Bit by bit, from the definition."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(codes, radius):
    """Smallest id reachable over pairs within the radius, by comparing all pairs."""
    best = {i: i for i in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if (codes[a] ^ codes[b]).bit_count() <= radius and best[b] < best[a]:
                    best[a], changed = best[b], True
    return best


def test_documents_match_all_pairs(documents):
    texts = {r.doc_id: r.text for r in documents.collect()}
    codes = {i: fingerprint(t) for i, t in texts.items()}
    want = groups(codes, 3)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(documents).collect()}
    assert got == {i: (f"{codes[i]:016x}", want[i]) for i in texts}
    assert codes[4] == codes[5] == codes[6] == 0 and want[6] == 4


@pytest.mark.parametrize("codes", [0, 10**6, 10**9, 10**12])
def test_fingerprints_within_the_radius_share_a_shard(codes):
    rng = random.Random(codes)
    for radius in (0, 1, 3, 6):
        masks = simhash._bands(radius, codes)
        for _ in range(300):
            apart = sum(1 << b for b in rng.sample(range(64), radius))
            assert any(not apart & m for m in masks)


@pytest.mark.parametrize("expected", [400, 10**9])
def test_trees_find_links_of_chains_and_clusters(spark, monkeypatch, expected):
    bands = simhash._bands
    monkeypatch.setattr(simhash, "_bands", lambda radius, codes: bands(radius, expected))
    rng = random.Random(5)
    codes = []
    for _ in range(30):
        code = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 40])):  # each a few bits from the one before
            codes.append(code)
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                code ^= 1 << bit
    codes = list(dict.fromkeys(codes))
    want = groups(dict(enumerate(codes)), 3)
    signed = [c - (c >> 63 << 64) for c in codes]
    links = simhash.linked_fingerprints(spark.createDataFrame([(c,) for c in signed], "code long"), 3).collect()
    place = {c: i for i, c in enumerate(signed)}
    parent = np.arange(len(codes))
    pairs = np.array([(place[r.a], place[r.b]) for r in links])
    assert all((codes[a] ^ codes[b]).bit_count() <= 64 for a, b in pairs)
    simhash._merge(parent, pairs[:, 0], pairs[:, 1])
    assert parent.tolist() == [want[i] for i in range(len(codes))]


def test_no_rows_and_no_ids(nothing, nameless):
    assert simhash.near_duplicates(nothing).count() == 0
    rows = simhash.near_duplicates(nameless).collect()
    assert len(rows) == 4 and {r.component_id for r in rows if r.fingerprint != "0" * 16} == {7}
