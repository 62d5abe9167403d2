"""Hard negatives: for each anchor and positive, the most similar vectors of other labels that are not too similar.

Similarity is the inner product of integer vectors.  Most pairs are ruled out
by one-bit codes.  A vector is rotated at random and reduced to its signs, kept
with its alignment: the length of its part along those signs.  What is left
over is rotated and coded again, a few times.  The codes and an anchor cut into
bit planes give an estimate of the inner product with a few popcounts.  By the
Cauchy-Schwarz inequality, the rest of the vector adds no more than its length
times the anchor's, so the true value lies in a known interval, always.  Only
pairs whose interval reaches what is still sought are multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldrec.llm.vectors import matrix, scaled
from goldrec.sinks.work import saved

CODES, PLANES = 3, 6
# Bytes of anchor vectors that go to every task at once: the anchors are dealt into blocks of this size.
BLOCK_BYTES = 16 << 20
# Anchors and vectors compared at once, and pairs multiplied out at once.
TILE, PAIRS = (128, 2048), 1 << 15
# Share of the lengths' product that rounding can never reach.
SLACK = 1e-4
NONE = np.iinfo(np.int64).min // 2


def _rotations(width: int) -> np.ndarray:
    return np.random.default_rng(width).choice([-1.0, 1.0], (CODES, width))


def rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rows with the given signs flipped and a Hadamard rotation; lengths and inner products stay."""
    n, step, x = x.shape[1], 1, x * signs
    while step < n:
        x = x.reshape(-1, n // (2 * step), 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        step *= 2
    return x.reshape(-1, n) / np.sqrt(n)


def _packed(bits: np.ndarray) -> np.ndarray:
    """Bits along the last axis as 64-bit words."""
    return np.packbits(bits, axis=-1).view(np.uint64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes (row, code, word) of vectors, and their alignments with the length of what is left, slack included."""
    left = vectors.astype(np.float64)
    codes, align = [], []
    for signs in _rotations(vectors.shape[1]):
        left = rotate(left, signs)
        codes.append(_packed(left >= 0))
        align.append(np.abs(left).mean(axis=1))
        left -= np.where(left >= 0, 1, -1) * align[-1][:, None]
    rest = np.linalg.norm(left, axis=1) + SLACK * np.linalg.norm(vectors.astype(np.float64), axis=1)
    return np.stack(codes, axis=1), np.column_stack([*align, rest]).astype(np.float32)


class Anchors:
    """A block of anchors, with the bit planes that estimate their inner products."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        turned = vectors.astype(np.float64)
        # Per anchor and code: planes, their step, and factors of the code's alignment in the estimate and in its error.
        self.planes, self.step, linear, error = [], [], [], []
        for signs in _rotations(vectors.shape[1]):
            turned = rotate(turned, signs)
            low = turned.min(axis=1, keepdims=True)
            step = np.maximum((turned.max(axis=1, keepdims=True) - low) / (2**PLANES - 1), 1e-9)
            level = np.rint((turned - low) / step)
            self.planes.append(np.stack([_packed(level.astype(np.int64) >> j & 1) for j in reversed(range(PLANES))], axis=1))
            self.step.append((2 * step).astype(np.float32))
            linear += [low[:, 0], -(step * level).sum(axis=1, keepdims=True)[:, 0]]
            error.append(np.abs(turned - low - step * level).sum(axis=1))
        self.linear = np.column_stack(linear).astype(np.float32)
        self.error = np.column_stack([*error, np.linalg.norm(vectors.astype(np.float64), axis=1)]).astype(np.float32)

    def interval(self, rows: slice, codes: np.ndarray, align: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products of some anchors with coded vectors, and how far they may be off."""
        width = self.vectors.shape[1]
        set_bits = np.bitwise_count(codes).sum(axis=2, dtype=np.int64)
        terms = [t for k in range(CODES) for t in (align[:, k] * (2 * set_bits[:, k] - width), align[:, k])]
        estimate = self.linear[rows] @ np.stack(terms).astype(np.float32)
        for k in range(CODES):
            total = np.zeros(estimate.shape, np.uint16 if width << PLANES <= 1 << 16 else np.uint32)
            for j in range(PLANES):
                total <<= 1
                for word in range(codes.shape[2]):
                    total += np.bitwise_count(self.planes[k][rows, j, word, None] & codes[None, :, k, word])
            estimate += total * self.step[k][rows] * align[:, k]
        return estimate, self.error[rows] @ align.T


class Best:
    """The ``size`` greatest scores of each slot, ties by smaller id."""

    def __init__(self, slots: int, size: int):
        self.scores = np.full((slots, size), NONE)
        self.ids = np.zeros((slots, size), np.int64)

    def add(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.scores[slots, -1]
        slots, size = slots[good], self.scores.shape[1]
        old = np.unique(slots)
        slots = np.concatenate([slots, np.repeat(old, size)])
        scores = np.concatenate([scores[good], self.scores[old].ravel()])
        ids = np.concatenate([ids[good], self.ids[old].ravel()])
        order = np.lexsort((ids, -scores, slots))
        slots, scores, ids = slots[order], scores[order], ids[order]
        rank = np.arange(len(slots)) - np.searchsorted(slots, slots)
        first = rank < size
        self.scores[slots[first], rank[first]] = scores[first]
        self.ids[slots[first], rank[first]] = ids[first]


def _blocks(anchors: np.ndarray, vectors: np.ndarray, same: bool) -> Iterator[tuple[slice, slice]]:
    """Tiles of sorted labels to compare: all of them, or those where the labels are the ``same``."""
    spans = [(0, len(anchors), 0, len(vectors))]
    if same:
        labels = np.intersect1d(anchors, vectors)
        spans = zip(*(np.searchsorted(x, labels, side).tolist() for x in (anchors, vectors) for side in ("left", "right")))
    for a, a_end, v, v_end in spans:
        for i in range(a, a_end, TILE[0]):
            for j in range(v, v_end, TILE[1]):
                yield slice(i, min(i + TILE[0], a_end)), slice(j, min(j + TILE[1], v_end))


def _search(shared, windows, same: bool, size: int):
    """Per task, the ``size`` best vectors of the same or of other labels for every anchor and window of scores."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors: Anchors = shared.value
        low, high = windows.value
        best, slots = Best(low.size, size), np.arange(low.size).reshape(low.shape)
        ceiling = high.max(axis=1)
        for batch in batches:
            ids, labels = (batch.column(i).to_numpy() for i in (0, 1))
            order = np.argsort(labels, kind="stable")
            ids, labels, vectors = ids[order], labels[order], matrix(batch.column(2), anchors.vectors.shape[1])[order]
            codes, align = (np.frombuffer(b"".join(batch.column(i).to_pylist()), t) for i, t in ((3, np.uint64), (4, np.float32)))
            codes, align = codes.reshape(len(ids), CODES, -1)[order], align.reshape(len(ids), -1)[order]
            for a, v in _blocks(anchors.labels, labels, same):
                # What a score must reach to enter any of the anchor's windows.
                floor = np.where(low[a] <= high[a], np.maximum(low[a], best.scores[slots[a], -1]), -NONE).min(axis=1)
                estimate, off = anchors.interval(a, codes[v], align[v])
                hit = (estimate + off >= floor[:, None]) & (estimate - off <= ceiling[a, None])
                hit &= anchors.ids[a, None] != ids[v]
                if not same:
                    hit &= anchors.labels[a, None] != labels[v]
                rows, columns = np.nonzero(hit)
                rows, columns = rows + a.start, columns + v.start
                for i in range(0, len(rows), PAIRS):
                    r, c = rows[i : i + PAIRS], columns[i : i + PAIRS]
                    scores = np.einsum("ij,ij->i", anchors.vectors[r], vectors[c], dtype=np.int64)
                    fits, window = np.nonzero((low[r] <= scores[:, None]) & (scores[:, None] <= high[r]))
                    best.add(slots[r[fits], window], scores[fits], ids[c[fits]])
        slot, rank = np.nonzero(best.scores > NONE)
        columns = slot // low.shape[1], slot % low.shape[1], best.ids[slot, rank], best.scores[slot, rank]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int64(), pa.int64()))],
                              names=["anchor", "window", "id", "score"])

    return run


def _coded(width: int):
    @F.arrow_udf("codes binary, align binary")
    def of(vectors: pa.Array) -> pa.Array:
        parts = encode(matrix(vectors, width))
        return pa.StructArray.from_arrays([pa.array([x.tobytes() for x in p], pa.binary()) for p in parts], ["codes", "align"])

    return of.asNondeterministic()


def hard_negatives(
    vectors: DataFrame, anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", scale: int = 256,
    positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
) -> DataFrame:
    """Hard negatives of the rows for which ``anchor`` is true.

    Each component x counts as floor(scale * x), and scores are inner products.
    An anchor's positives are its best ``positives`` rows of the same label, and
    a positive's negatives the best ``negatives`` rows of other labels that
    score between ``least`` and ``most`` percent of it.  Ties go to the smaller
    id.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``; a positive
    without negatives has no row.

    Rows without id, label or vector take no part, nor do those with a
    component that is null, not finite or too large to add up.  Shorter vectors
    count as filled up with zeros.  An anchor never meets rows of its own id;
    rows that repeat an id otherwise count one by one.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        scaled(F.col(vector_col), scale).alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor"),
    ).dropna()
    rows = saved(rows, "integer-vectors")
    longest, anchors = rows.agg(F.max(F.size("vector")), F.count_if("anchor")).first()
    width = max(64, 1 << ((longest or 1) - 1).bit_length())
    coded = rows.withColumn("c", _coded(width)("vector"))
    coded = saved(coded.select("id", "label", "vector", "c.codes", "c.align", "anchor", F.monotonically_increasing_id().alias("row")), "codes")
    blocks = anchors * width * 4 // BLOCK_BYTES + 1
    found = [_mined(spark, coded, F.col("anchor") & (F.pmod(F.xxhash64("row"), F.lit(blocks)) == i), width, positives, negatives, least, most)
             for i in range(blocks)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _mined(spark: SparkSession, coded: DataFrame, block: Column, width: int, positives: int, negatives: int, least: int, most: int) -> DataFrame:
    """Hard negatives of one block of anchors, whose number is bounded."""
    chosen = coded.where(block).select("id", "label", "vector").orderBy("label").toArrow().combine_chunks()
    ids, labels = (chosen[c].to_numpy() for c in ("id", "label"))
    lists = chosen["vector"].combine_chunks()
    shared = spark.sparkContext.broadcast(Anchors(ids, labels, matrix(lists, width)))
    search = coded.select("id", "label", "vector", "codes", "align")

    def best(low: np.ndarray, high: np.ndarray, same: bool, size: int) -> DataFrame:
        """Rows ``anchor`` and ``window`` (places in the arrays), ``id``, ``score`` and ``rank``."""
        windows = spark.sparkContext.broadcast((low, high))
        partial = search.mapInArrow(_search(shared, windows, same, size), "anchor int, window int, id long, score long")
        order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
        return saved(partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size), "nearest")

    anything = np.full((len(ids), 1), NONE + 1), np.full((len(ids), 1), -NONE)
    near = best(*anything, True, positives)
    low, high = np.ones((len(ids), positives), np.int64), np.zeros((len(ids), positives), np.int64)
    # A few rows for each anchor of the block.
    table = near.select("anchor", "rank", "score").toArrow()
    at, nth, score = (table[c].to_numpy() for c in ("anchor", "rank", "score"))
    low[at, nth - 1], high[at, nth - 1] = -(-least * score // 100), most * score // 100
    hard = best(low, high, False, negatives)
    names = spark.createDataFrame(pa.table({"anchor": pa.array(np.arange(len(ids)), pa.int32()), "anchor_id": ids}))
    near = near.select("anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(near, ["anchor", "window"]).join(names, "anchor").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
