"""Token counts per document without encoding every word of it.

The distinct pre-tokens of a batch go into a trie.  Walking down from the root,
each node gets the state of the encoding up to its prefix: the last piece and
the number of pieces so far, which is one more than at the node where that
piece starts.  Pre-tokens with a common prefix share that work, and the count
at a pre-token's last node is its number of tokens.
"""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldrec.llm.pieces import Pieces, read_pieces

MODEL = "piece_bpe_32k.model"


class CountingTrie:
    """Trie of sorted pre-tokens, visited depth first.

    In sorted order, what a pre-token shares with those before it is its common
    prefix with the last one.  So the nodes on the path to the last pre-token
    are all that has to be kept: their forward states stand in ``last`` (the
    last piece, -1 for none) and ``counts``.
    """

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        # All endings of pieces: the id where the ending is a piece itself, else -1.
        self.endings = {t[i:]: -1 for t in pieces.ids for i in range(1, len(t))} | pieces.ids
        self.word, self.last, self.counts = "", [-1], [0]

    def add(self, word: str) -> int:
        """Number of tokens of a pre-token, computed from where it leaves the path."""
        shared = 0
        for a, b in zip(self.word, word):
            if a != b:
                break
            shared += 1
        self.word = word
        last, counts, endings, pieces = self.last, self.counts, self.endings, self.pieces
        del last[shared + 1 :], counts[shared + 1 :]
        known, size = pieces.known, len(pieces.texts)
        for end in range(shared + 1, len(word) + 1):
            found, start = [], end - 1
            while start >= 0 and (piece := endings.get(word[start:end])) is not None:
                if piece >= 0:
                    found.append((piece, start))
                start -= 1
            for piece, start in reversed(found):
                fits = known.get((last[start] + 1) * size + piece)
                if fits or fits is None and pieces.follows(last[start], piece):
                    last.append(piece)
                    counts.append(counts[start] + 1)
                    break
            else:
                last.append(-1)
                counts.append(counts[end - 1] + len(pieces.spell(word[end - 1])))
        return counts[-1]


def count_batch(trie: CountingTrie, texts: list[str | None]) -> np.ndarray:
    """Number of tokens of each text."""
    numbers: dict[str, int] = defaultdict(count().__next__)
    used = [np.fromiter(map(numbers.__getitem__, trie.pieces.words(t or "")), np.int32) for t in texts]
    sizes = np.zeros(len(numbers), np.int64)
    for word in sorted(numbers):
        sizes[numbers[word]] = trie.add(word)
    return np.array([sizes[words].sum() for words in used], np.int64)


def token_count(spark: SparkSession, text: Column, pieces: Pieces) -> Column:
    """Column of token counts of a text column; null and empty texts have none."""
    shared = spark.sparkContext.broadcast(pieces)

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(count_batch(CountingTrie(shared.value), texts.to_pylist()), pa.int64())

    return of(text)


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row, as many as encoding its whole text would give."""
    n = token_count(docs.sparkSession, F.col(text_col), read_pieces(model_file))
    return docs.select(F.col(id_col).alias("doc_id"), n.alias("n_tokens"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of the documents table with the model in the folder TOKENIZER_DIR."""
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
