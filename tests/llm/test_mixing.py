import pytest

from goldrec.llm import mixing
from goldrec.llm.mixing import mix, source_targets


def targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Deal out by weight, cap, and deal out what is left over, until nothing is."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    left, out, open_ = share * sum(sizes.values()), {}, set(sizes)
    while open_:
        per = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if per * weight[s] > most * sizes[s]}
        if not full:
            return out | {s: per * weight[s] for s in open_}
        for s in full:
            out[s] = most * sizes[s]
            left -= out[s]
        open_ -= full
    return out


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 1, "b": 5_000, "c": 7, None: 300, "é": 12, "z": 0}, {None: 9}, {"only": 4},
    {f"s{i:03}": (i * 37) % 101 for i in range(200)},
])
def test_targets(spark, sizes):
    rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in rows} == pytest.approx(targets(sizes))


def test_mix_meets_targets_and_repeats_itself(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "repeat('w ', cast(10 + id % 7 AS int)) AS text", "if(id % 3 = 0, 'hot', concat('s', id % 4)) AS source")
    rows = mix(docs).collect()
    assert sorted(rows) == sorted(mix(docs.repartition(5)).collect())
    taken, target = {}, {}
    for r in rows:
        assert r.taken == r.copies * r.size <= 2 * r.size
        taken[r.target, r.source_size] = taken.get((r.target, r.source_size), 0) + r.taken
        target[r.target, r.source_size] = r.target
    assert taken == pytest.approx(target, rel=0.08)


def test_odd_rows(documents, nothing, nameless):
    rows = {r.doc_id: r for r in mix(documents).collect()}
    assert len(rows) == documents.count()
    assert rows[5].size == 0 and rows[5].taken == 0 and rows[9].size == 2
    assert mix(nothing).count() == 0
    assert mix(nameless.selectExpr("*", "cast(NULL AS string) AS source")).count() == 4


def test_few_documents_use_the_best_seed(spark, monkeypatch):
    """Ten documents a source, one of them very long: every source is as near its target as its best seed."""
    sizes = [(i, f"s{i % 4}", 900 if i < 4 else 20 + i) for i in range(40)]
    docs = spark.createDataFrame([(i, "w " * n, s) for i, s, n in sizes], "doc_id long, text string, source string")

    def apart(rows):
        off = {s: 0 for _, s, _ in sizes}
        for r in rows:
            off[sizes[r.doc_id][1]] += r.taken - r.target / 10
        return {s: round(abs(x), 6) for s, x in off.items()}

    rows = mix(docs).collect()
    assert sorted(rows) == sorted(mix(docs.repartition(7)).collect())
    best = apart(rows)
    monkeypatch.setattr(mixing, "SEEDS", 1)
    single = [apart(mix(docs, seed=seed).collect()) for seed in range(42, 46)]
    assert all(best[s] <= one[s] for one in single for s in best)
    assert sum(best.values()) < 0.5 * min(sum(one.values()) for one in single)
