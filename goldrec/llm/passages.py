"""Substring dedup: words of passages that occur elsewhere are removed.

A passage is a window of so many words.  It is repeated if the same words in
the same order start anywhere else, in another document or the same one.

1. Phrases: of the few-word phrases in each window, the one with the smallest
   hash stands for it.  Equal windows pick equal phrases, so a repeated window
   always holds a recurring phrase, and only about one position in sixteen has
   to be counted.
2. Documents are dealt into shards of bounded size.  Each shard gets the
   recurring phrases that its own documents hold and compiles them into an
   Aho-Corasick automaton.  All documents stream through their shard's
   automaton, which locates every occurrence of those phrases.
3. The windows around the occurrences are confirmed by counting their hashes
   over all shards.  Each shard gets back those that are repeated and removes
   the words they cover.

Every phrase and window hash reaches a shard once, however many documents hold
it, so a passage in a third of all documents makes no task larger.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType

WINDOW, PHRASE = 35, 5
# Bytes of text in a shard, on average.
SHARD_BYTES = 16 << 20
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, given the words' hashes."""
    out = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size if len(out) else 0):
        out *= FACTOR
        out += words[i : i + len(out)]
    return out


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def standing_phrases(words: list[bytes], window: int = WINDOW, phrase: int = PHRASE) -> np.ndarray:
    """Positions of the phrases that stand for at least one window."""
    if len(words) < window:
        return np.zeros(0, np.int64)
    hashes = run_hashes(word_hashes(words), phrase)
    views = np.lib.stride_tricks.sliding_window_view(hashes, window - phrase + 1)
    return np.unique(views.argmin(axis=1) + np.arange(len(views)))


def _covered(n: int, starts: np.ndarray, size: int) -> np.ndarray:
    """Which of n places lie in a stretch of ``size`` from one of the starts."""
    steps = np.zeros(n + size + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + size, -1)
    return np.cumsum(steps)[:n] > 0


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(shard, phrase, n) for every phrase that stands for a window, counted in each batch."""
    for batch in batches:
        found: Counter = Counter()
        for shard, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = (text.as_py() or b"").split()
            for at in standing_phrases(words).tolist():
                found[shard, b" ".join(words[at : at + PHRASE])] += 1
        shards, phrases = zip(*found) if found else ((), ())
        yield pa.record_batch(
            [pa.array(shards, pa.int32()), pa.array(phrases, pa.binary()), pa.array(found.values(), pa.int64())],
            names=["shard", "phrase", "n"],
        )


def compile_phrases(phrases: list[bytes]) -> ahocorasick.Automaton:
    """Automaton that finds the phrases as whole words in a text with single spaces around its words."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for phrase in phrases:
        automaton.add_word(f" {phrase.decode('utf-8', 'surrogateescape')} ")
    automaton.make_automaton()
    return automaton


def windows_near(automaton: ahocorasick.Automaton, words: list[bytes]) -> np.ndarray:
    """Hashes of all windows that hold a phrase of the automaton."""
    if len(words) < WINDOW or not len(automaton):
        return np.zeros(0, np.uint64)
    text = f" {b' '.join(words).decode('utf-8', 'surrogateescape')} "
    ends = np.fromiter((end for end, _ in automaton.iter(text)), np.int64)
    if not len(ends):
        return np.zeros(0, np.uint64)
    # The space that ends a match is the one after the phrase's last word.
    spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32) == 32)
    after = np.searchsorted(spaces, ends)
    starts = np.maximum(after - WINDOW, 0)
    near = _covered(len(words) - WINDOW + 1, starts, WINDOW - PHRASE + 1)
    return run_hashes(word_hashes(words), WINDOW)[near]


@F.arrow_udf(BinaryType())
def packed_words(texts: pa.Array) -> pa.Array:
    """The words of UTF-8 texts with single spaces between them, compressed for the way to their shard."""
    pack = zstandard.ZstdCompressor(level=1).compress
    return pa.array([pack(b" ".join((t.as_py() or b"").split())) for t in texts], pa.binary())


def _by_shard(handle: Callable[[int, list, Iterator], Iterator[pa.RecordBatch]]):
    """Rows come sorted by shard, first those with a ``given`` value, then documents.

    Calls ``handle`` with each shard's given values and an iterator over its
    documents, which are never held together.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                yield row

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, unpack = rows(batches), zstandard.ZstdDecompressor().decompress
        row = next(source, None)
        while row:
            shard, given = row[0], []
            while row and row[0] == shard and row[1] is not None:
                given.append(row[1])
                row = next(source, None)

            def documents() -> Iterator[tuple]:
                nonlocal row
                while row and row[0] == shard:
                    yield row[2], unpack(row[3]).split()
                    row = next(source, None)

            yield from handle(shard, given, documents())

    return run


def _candidates(shard: int, phrases: list[bytes], documents: Iterator) -> Iterator[pa.RecordBatch]:
    automaton = compile_phrases(phrases)
    found = [np.zeros(0, np.uint64), *(windows_near(automaton, words) for _, words in documents)]
    hashes, counts = np.unique(np.concatenate(found), return_counts=True)
    yield pa.record_batch(
        [pa.array(np.full(len(hashes), shard, np.int32)), pa.array(hashes.view(np.int64)), pa.array(counts.astype(np.int64))],
        names=["shard", "window", "n"],
    )


def _pack_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Window hashes of the same shard, put together in one value per batch."""
    for batch in batches:
        shard, window = (c.to_numpy() for c in batch.columns)
        order = np.argsort(shard, kind="stable")
        shards, first = np.unique(shard[order], return_index=True)
        parts = [p.tobytes() for p in np.split(window[order], first[1:])] if len(shards) else []
        yield pa.record_batch([pa.array(shards, pa.int32()), pa.array(parts, pa.binary())], names=["shard", "given"])


def repeated_words(words: list[bytes], repeated: np.ndarray) -> np.ndarray:
    """Which words lie in a window whose hash is in the sorted array ``repeated``."""
    hashes = run_hashes(word_hashes(words), WINDOW) if len(repeated) else np.zeros(0, np.uint64)
    at = np.minimum(np.searchsorted(repeated, hashes), len(repeated) - 1)
    return _covered(len(words), np.flatnonzero(repeated[at] == hashes) if len(hashes) else np.zeros(0, np.int64), WINDOW)


def _remove(kind: pa.DataType):
    def handle(shard: int, given: list[bytes], documents: Iterator) -> Iterator[pa.RecordBatch]:
        repeated = np.unique(np.frombuffer(b"".join(given), np.uint64))
        out, size = [], 0
        schema = pa.schema([("doc_id", kind), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.binary())])
        for doc_id, words in documents:
            gone = repeated_words(words, repeated)
            removed = int(gone.sum())
            kept = b" ".join(w for w, g in zip(words, gone.tolist()) if not g) if removed else b" ".join(words)
            out.append((doc_id, len(words), removed, kept))
            size += len(kept) + 100
            if size > SHARD_BYTES:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
                out, size = [], 0
        if out:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    return handle


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the words left with single spaces between them.

    All windows are judged on the input.  Null and empty texts have no words;
    texts shorter than a window lose none.
    """
    kind = docs.schema[id_col].dataType
    text = F.col(text_col).cast("binary")
    total = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    shards = total // SHARD_BYTES + 1
    shard = F.pmod(F.xxhash64(F.col(id_col), F.octet_length(text)), F.lit(shards)).cast("int").alias("shard")
    rows = docs.select(shard, F.lit(None).cast("binary").alias("given"), F.col(id_col).alias("doc_id"), text.alias("text"))
    packed = rows.withColumn("text", packed_words("text"))

    def meet(given: DataFrame) -> DataFrame:
        """Shards with what they are given first."""
        given = given.select("shard", "given", F.lit(None).cast(kind).alias("doc_id"), F.lit(None).cast("binary").alias("text"))
        return given.unionByName(packed).repartition("shard").sortWithinPartitions("shard", F.col("given").isNull())

    phrases = rows.select("shard", "text").mapInArrow(_phrases, "shard int, phrase binary, n long")
    held = phrases.groupBy("phrase").agg(F.sum("n").alias("n"), F.collect_set("shard").alias("shards")).where("n > 1")
    near = meet(held.select(F.explode("shards").alias("shard"), F.col("phrase").alias("given"))).mapInArrow(
        _by_shard(_candidates), "shard int, window long, n long"
    )
    # At most one row per shard and window.
    times = F.sum("n").over(Window.partitionBy("window"))
    repeated = near.withColumn("times", times).where("times > 1").select("shard", "window").mapInArrow(_pack_windows, "shard int, given binary")
    return meet(repeated).mapInArrow(_by_shard(_remove(to_arrow_type(kind))), f"doc_id {kind.simpleString()}, n_words long, n_removed long, kept_text binary").withColumn(
        "kept_text", F.col("kept_text").cast("string")
    )


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every row of the documents table, as counts and a digest."""
    left = remove_repeated(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
