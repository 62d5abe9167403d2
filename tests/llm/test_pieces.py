"""Encoding and token counts against the library that the models were made for."""

import os
import random
import sys
import tracemalloc

import pyarrow as pa
import pytest
import sentencepiece

from goldrec.llm import encoding
from goldrec.llm.encoding import MODEL, Matcher, answers, encode, encode_batch
from goldrec.llm.pieces import read_pieces
from goldrec.llm.token_counts import CountingTrie, count_batch, count_tokens

MODEL_FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), MODEL)
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL_FILE), reason="needs TOKENIZER_DIR")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL_FILE)


@pytest.fixture(scope="module")
def pieces():
    return read_pieces(MODEL_FILE)


def test_random_pieces_in_a_row(library, pieces):
    rng = random.Random(1)
    known = sorted(pieces.ids)
    texts = ["".join(rng.choices(known, k=rng.randint(1, 40))) for _ in range(400)]
    texts += ["".join(rng.choices("aeinrst ", k=60)) for _ in range(200)]
    want = [library.encode(t) for t in texts]
    flat, starts = encode_batch(pieces, Matcher(pieces), texts)
    assert [flat[a:b].tolist() for a, b in zip(starts, starts[1:])] == want
    assert count_batch(CountingTrie(pieces), texts).tolist() == list(map(len, want))


def test_documents(library, documents, nothing):
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    rows = encode(documents, MODEL_FILE).collect()
    assert {r.doc_id: r.piece_ids for r in rows} == {i: library.encode(t) for i, t in texts.items()}
    # The space mark itself is the one character that doesn't come back.
    assert all(r.restored == ("▁" not in texts[r.doc_id]) for r in rows)
    counts = {r.doc_id: r.n_tokens for r in count_tokens(documents, MODEL_FILE).collect()}
    assert counts == {r.doc_id: r.n_pieces for r in rows}
    assert encode(nothing, MODEL_FILE).count() == count_tokens(nothing, MODEL_FILE).count() == 0


def test_long_words_and_unknown_characters(library, pieces):
    """Made-up words of very different lengths: many are encoded side by side, the rest of the longest on their own."""
    rng = random.Random(2)
    texts = ["".join(rng.choices("aeinrst日é😀\x00", k=2 ** rng.randint(0, 12))) for _ in range(300)]
    parts = answers(Matcher(pieces), [pa.array(texts), pa.array([None, *texts]), pa.array([], pa.string())])
    rows = [row for part in parts for row in part.to_pylist()]
    assert [r["piece_ids"] for r in rows] == [library.encode(t) for t in [*texts, "", *texts]]
    assert all(r["restored"] for r in rows)


def test_memory_of_a_batch(pieces, write, monkeypatch):
    """A batch of many texts takes hardly more memory than a share of it, as it is answered in parts."""
    monkeypatch.setattr(encoding, "TOGETHER", 100_000)
    batch, matcher = pa.array([write(i % 50) for i in range(3000)]), Matcher(pieces)

    def peak(texts):
        tracemalloc.start()
        rows = sum(map(len, answers(matcher, [texts])))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert rows == len(texts)
        return most

    peak(batch.slice(0, 50))
    assert peak(batch) < 2 * peak(batch.slice(0, 100))


def test_new_words_are_encoded_side_by_side(pieces, monkeypatch):
    """Python runs fewer lines than the words have characters, once it is known which pieces follow each other."""
    monkeypatch.setattr(encoding, "REMEMBERED", 0)
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("aeinrst", k=8)) for _ in range(100)) for _ in range(50)]
    matcher, lines, tracing = Matcher(pieces), 0, sys.gettrace()
    encode_batch(pieces, matcher, texts)

    def count(frame, event, arg):
        nonlocal lines
        lines += event == "line"
        return count

    sys.settrace(count)
    try:
        encode_batch(pieces, matcher, texts)
    finally:
        sys.settrace(tracing)
    assert lines < sum(map(len, texts))
