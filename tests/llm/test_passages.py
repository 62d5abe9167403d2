import hashlib
import random
from collections import Counter

import pytest

from goldrec.llm import passages


def left_over(texts, size=35):
    """Every window compared with every other."""
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    out = []
    for w in words:
        gone = {i + k for i in range(len(w) - size + 1) if seen[tuple(w[i : i + size])] > 1 for k in range(size)}
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


def made_up(seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["é", "😀", "a.b"]
    shared = [rng.choices(words, k=k) for k in (34, 35, 36, 60, 200)]
    texts = []
    for _ in range(60):
        parts = [rng.choices(words, k=rng.randint(0, 50)) for _ in range(3)]
        texts.append(rng.choice([" ", "\n", "  \t"]).join(parts[0] + rng.choice(shared) + parts[1] + rng.choice(shared)[rng.randint(0, 9) :] + parts[2]))
    return texts


@pytest.mark.parametrize("shard_bytes", [1 << 24, 9_000])
def test_all_windows(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(passages, "SHARD_BYTES", shard_bytes)
    texts = made_up(shard_bytes) + ["x " * 100, "one two " * 40]
    rows = passages.remove_repeated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == dict(enumerate(left_over(texts)))


def test_odd_rows(documents, nothing, nameless):
    texts = {r.doc_id: r.text for r in documents.collect()}
    rows = passages.remove_repeated(documents).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == dict(zip(texts, left_over(texts.values())))
    assert passages.remove_repeated(nothing).count() == 0
    assert passages.remove_repeated(nameless).count() == 4


@pytest.mark.parametrize("kind", ["smallint", "decimal(10,2)", "date", "binary", "string"])
def test_ids_of_any_type(spark, kind):
    value = "date_add(date'2020-01-01', cast(id AS int))" if kind == "date" else f"cast(cast(id AS string) AS {kind})"
    docs = spark.range(3).selectExpr(f"{value} AS doc_id", "if(id < 2, concat_ws(' ', transform(sequence(1, 40), x -> concat('w', x))), 'other') AS text")
    rows = passages.remove_repeated(docs).collect()
    assert {str(r.doc_id): r.n_removed for r in rows} == {str(r.doc_id): 0 if r.text == "other" else 40 for r in docs.collect()}


def test_digests_of_a_table(spark, scratch):
    texts = made_up(5) + [None, "", "é"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    want = {i: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, (n, gone, kept) in enumerate(left_over(texts))}
    assert {r.doc_id: tuple(r)[1:] for r in passages.document_passages(spark, scratch).collect()} == want
