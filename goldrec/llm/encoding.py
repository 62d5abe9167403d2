"""SentencePiece encoding by suffix-array matching, and decoding.

The distinct words of a batch are put one after another, and a suffix array
indexes that text to the depth of the longest piece.  A binary search finds the
range of suffixes that start with each piece, so all occurrences of all pieces
are known at once.  They are the edges of a lattice; sorted by where they end,
they are relaxed in one pass that leaves one last piece for each position.  The
words don't depend on each other, so the pass goes through all of them side by side.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldrec.llm.pieces import Pieces, read_pieces

MODEL = "piece_bpe_32k.model"
# Characters indexed together, unless one word is longer.
INDEXED = 100_000
# Bytes of text that are encoded, checked and answered together, unless one text is longer: bounds the memory of a task.
TOGETHER = 4_000_000
# Words of at most SHORT bytes whose ids a Python worker remembers between batches and tasks.
REMEMBERED, SHORT = 500_000, 40
# Words are relaxed side by side as long as so many of them have characters left.
ABREAST = 64
# Decisions about pairs of pieces at hand: 2 to the power of JUDGED.
JUDGED = 20
# Character codes packed into one number, of BITS each.
PACKED, BITS = 4, 16


class Matcher:
    """Finds every occurrence of every piece in a text, and remembers the ids of frequent words."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        # Remembered words, all their ids in a row, and the number of ids of each.
        self.words, self.flat, self.counts = pa.array([], pa.string()), np.zeros(0, np.int32), np.zeros(0, np.int64)
        # Pairs of pieces, each at a place that follows from the pair, with the decision as the last bit.
        self.judged = np.full(1 << JUDGED, -1)
        texts = sorted(pieces.ids, key=pieces.ids.get)
        alphabet = sorted(set("".join(texts)))
        # 0 stands for characters that occur in no piece, and for what is past the end.
        self.codes = np.zeros(0x110000, np.uint16)
        self.codes[[ord(c) for c in alphabet]] = np.arange(1, len(alphabet) + 1)
        self.ids = np.array([pieces.ids[t] for t in texts])
        self.sizes = np.array([len(t) for t in texts])
        self.width = -(-pieces.longest // PACKED)
        padded = np.zeros((len(texts), self.width * PACKED), np.uint64)
        for i, t in enumerate(texts):
            padded[i, : len(t)] = self.codes[[ord(c) for c in t]]
        self.low = self._pack(padded)
        padded[np.arange(padded.shape[1]) >= self.sizes[:, None]] = (1 << BITS) - 1
        self.high = self._pack(padded)

    def __reduce__(self):
        """Python workers get the vocabulary and build their own matcher, which starts without memories."""
        return Matcher, (self.pieces,)

    def remember(self, words: pa.StringArray, flat: np.ndarray, counts: np.ndarray) -> None:
        """Keep the ids of new words while there is room: the first words to come are mostly the frequent ones."""
        room = REMEMBERED - len(self.words)
        if room > 0:
            kept = pc.binary_length(words).to_numpy() <= SHORT
            kept &= np.cumsum(kept) <= room
            self.words = pa.concat_arrays([self.words, words.filter(pa.array(kept))])
            self.flat = np.concatenate([self.flat, flat[np.repeat(kept, counts)]])
            self.counts = np.concatenate([self.counts, counts[kept]])

    def follow(self, before: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """:meth:`Pieces.follows` for many pairs."""
        size = len(self.pieces.texts)
        keys = (before + 1) * size + ids
        held = self.judged[self._places(keys)]
        new = np.flatnonzero(held >> 1 != keys)
        if len(new):
            pairs, where = np.unique(keys[new], return_inverse=True)
            fits = [self.pieces.follows(k // size - 1, k % size) for k in pairs.tolist()]
            pairs = pairs << 1 | np.array(fits)
            self.judged[self._places(pairs >> 1)] = pairs
            held[new] = pairs[where]
        return (held & 1).astype(bool)

    @staticmethod
    def _places(keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - JUDGED)).astype(np.int64)

    def _pack(self, codes: np.ndarray) -> np.ndarray:
        """Columns of PACKED characters each, the first one leading."""
        parts = codes.reshape(len(codes), self.width, PACKED)
        return sum(parts[:, :, i] << np.uint64(BITS * (PACKED - 1 - i)) for i in range(PACKED))

    def edges(self, text: np.ndarray) -> np.ndarray:
        """Sorted numbers of all occurrences: (end, longest first, piece id), packed by 1, 6 and 20 bits."""
        n = len(text)
        code = np.zeros(n + self.width * PACKED + PACKED, np.uint64)
        code[:n] = self.codes[text]
        # First PACKED characters of each suffix; further ones are those of later suffixes.
        head = sum(code[i : len(code) - PACKED + i] << np.uint64(BITS * (PACKED - 1 - i)) for i in range(PACKED))
        order = self._suffixes(head, n)

        heads = head[order]
        first = np.searchsorted(heads, self.low[:, 0], "left")
        after = np.searchsorted(heads, self.high[:, 0], "right")
        long = np.flatnonzero((self.sizes > PACKED) & (first < after))
        first[long], after[long] = (
            self._bound(head, order, keys[long], first[long], after[long], above)
            for keys, above in ((self.low, False), (self.high, True))
        )
        count = after - first
        total = int(count.sum())
        at = np.arange(total) - np.repeat(np.cumsum(count) - count - first, count)
        size = np.repeat(self.sizes, count)
        found = (order[at] + size) << 6 | (63 - size)
        return np.sort(found << 20 | np.repeat(self.ids, count))

    def _bound(self, head: np.ndarray, order: np.ndarray, keys: np.ndarray, lo: np.ndarray, hi: np.ndarray, above: bool) -> np.ndarray:
        """Where each key belongs among suffixes that share its first column: before equals, or ``above`` them."""
        while (open_ := lo < hi).any():
            mid = (lo + hi) >> 1
            at = order[np.minimum(mid, len(order) - 1)]
            less, same = np.zeros(len(keys), bool), np.ones(len(keys), bool)
            for c in range(1, self.width):
                have = head[at + c * PACKED]
                less |= same & (have < keys[:, c])
                same &= have == keys[:, c]
            right = open_ & (less | same if above else less)
            lo, hi = np.where(right, mid + 1, lo), np.where(open_ & ~right, mid, hi)
        return lo

    def _suffixes(self, head: np.ndarray, n: int) -> np.ndarray:
        """Suffix array to the depth of the longest piece, by doubling the compared length."""
        order = np.argsort(head[:n])
        key, depth = head[:n], PACKED
        while depth < self.width * PACKED:
            ranked = key[order]
            rank = np.zeros(n + depth, np.uint64)
            rank[order] = np.cumsum(np.r_[True, ranked[1:] != ranked[:-1]])
            key = rank[:n] << np.uint64(32) | rank[depth : n + depth]
            order = np.argsort(key)
            depth *= 2
        return order


def relax(matcher: Matcher, starts: np.ndarray, sizes: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position the last piece of the encoding up to it (-1: an unknown character) and where that starts.

    ``starts`` and ``sizes`` say where the words are.  An unknown character
    joins no piece, so whatever follows it is encoded as at the start.  Exactly
    one of the edges that end at a position is the last piece there, so the
    shortest needs no test once the longer ones have failed.
    """
    n = int((starts + sizes).max(initial=0))
    last, back = np.full(n + 1, -1), np.arange(-1, n)
    ends, ids = edges >> 26, edges & 0xFFFFF
    begins = ends - 63 + (edges >> 20 & 63)
    upto = np.cumsum(np.bincount(ends, minlength=n + 1))
    longest_first = np.argsort(-sizes)
    starts, sizes = starts[longest_first], sizes[longest_first]
    # Number of words with more characters than each depth.
    left = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes.max(initial=0)), "right")
    depth = 0
    while depth < len(left) and left[depth] >= ABREAST:
        at = starts[: left[depth]] + depth + 1
        edge, shortest = upto[at - 1], upto[at] - 1
        found = edge <= shortest
        open_ = np.flatnonzero(edge < shortest)
        while len(open_):
            tried = edge[open_]
            open_ = open_[~matcher.follow(last[begins[tried]], ids[tried])]
            edge[open_] += 1
            open_ = open_[edge[open_] < shortest[open_]]
        at, edge = at[found], edge[found]
        last[at], back[at] = ids[edge], begins[edge]
        depth += 1
    if depth < len(left):
        for start, size in zip(starts[: left[depth]].tolist(), sizes.tolist()):
            _relax_rest(matcher.pieces, last[start : start + size + 1], back[start : start + size + 1], start, depth, upto, begins, ids)
    return last, back


def _relax_rest(pieces: Pieces, last: np.ndarray, back: np.ndarray, start: int, depth: int, upto: np.ndarray, begins: np.ndarray, ids: np.ndarray) -> None:
    """The rest of one long word, from ``depth`` on."""
    first = upto[start + depth]
    after = (upto[start + depth + 1 : start + len(last)] - first).tolist()
    begins, ids = (begins[first : first + after[-1]] - start).tolist(), ids[first : first + after[-1]].tolist()
    done, known, size, i = last.tolist(), pieces.known, len(pieces.texts), 0
    for end, stop in enumerate(after, depth + 1):
        if i < stop:
            while i < stop - 1:
                before = done[begins[i]]
                fits = known.get((before + 1) * size + ids[i])
                if fits or fits is None and pieces.follows(before, ids[i]):
                    break
                i += 1
            done[end], back[end] = ids[i], start + begins[i]
            i = stop
    last[:] = done


def encode_words(pieces: Pieces, matcher: Matcher, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words in a row, and the number of ids of each word."""
    parts, counts, at = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], 0
    while at < len(words):
        size, upto = 0, at
        while upto < len(words) and (upto == at or size + len(words[upto]) <= INDEXED):
            size += len(words[upto]) + 1
            upto += 1
        # NUL is in no piece, so no match crosses from one word into the next.
        text = np.frombuffer("\0".join(words[at:upto]).encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.fromiter(map(len, words[at:upto]), np.int64, upto - at)
        ends = np.cumsum(sizes + 1) - 1
        last, back = relax(matcher, ends - sizes, sizes, matcher.edges(text))
        # From the end of each word back to its start, piece by piece.
        is_start, passed = np.zeros(len(last), bool), np.zeros(len(last), bool)
        is_start[ends - sizes] = True
        here = ends
        while len(here := here[~is_start[here]]):
            passed[here] = True
            here = back[here]
        passed = np.flatnonzero(passed)
        ids, n = last[passed], np.ones(len(passed), np.int64)
        unknown = np.flatnonzero(ids < 0)
        if len(unknown):
            spelled = [pieces.spell(chr(c)) for c in text[passed[unknown] - 1].tolist()]
            n[unknown] = list(map(len, spelled))
            is_unknown = np.repeat(ids < 0, n)
            ids = np.repeat(ids, n)
            ids[is_unknown] = [i for s in spelled for i in s]
        total = np.r_[0, np.cumsum(n)][np.searchsorted(passed, ends, "right")]
        parts.append(ids.astype(np.int32))
        counts.append(np.diff(total, prepend=0))
        at = upto
    return np.concatenate(parts), np.concatenate(counts)


def split_words(texts: pa.StringArray, prefix: bool) -> tuple[pa.StringArray, np.ndarray]:
    """The words of all texts in a row, cut as :meth:`Pieces.words` does, and where each text's words start, with the end added."""
    texts = pc.replace_substring(pc.fill_null(texts, ""), "▁", " ")
    if prefix:
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    space, line = data == ord(" "), data == ord("\n")
    begins = line.copy()
    begins[1:] |= line[:-1] | space[1:] & ~space[:-1]
    begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    at = np.flatnonzero(begins)
    words = pa.StringArray.from_buffers(len(at), pa.py_buffer(np.r_[at, len(data)].astype(np.int32)), pa.py_buffer(data))
    return words, np.searchsorted(at, offsets)


def encode_batch(pieces: Pieces, matcher: Matcher, texts: pa.StringArray | list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and where each text's ids start, with the end added.

    A word that several texts hold, or that the matcher remembers, is encoded once.
    """
    words, firsts = split_words(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), pieces.prefix)
    words = words.dictionary_encode()
    held = pc.index_in(words.dictionary, value_set=matcher.words)
    new = words.dictionary.filter(held.is_null())
    flat, counts = encode_words(pieces, matcher, new.to_pylist())
    # Where each distinct word stands among the remembered ones with the new ones after them.
    place = pc.fill_null(held, -1).to_numpy().copy()
    place[place < 0] = np.arange(len(new)) + len(matcher.words)
    all_flat, all_counts = np.concatenate([matcher.flat, flat]), np.concatenate([matcher.counts, counts])
    matcher.remember(new, flat, counts)
    used = place[words.indices.to_numpy()]
    n = all_counts[used]
    upto = np.r_[0, np.cumsum(n)]
    shift = (np.cumsum(all_counts) - all_counts)[used] - upto[:-1]
    return all_flat[np.arange(upto[-1]) + np.repeat(shift, n)], upto[firsts]


def answers(matcher: Matcher, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """``piece_ids`` and ``restored`` for Arrow batches of texts, in parts of a batch.

    So a worker never holds the words and ids of a whole batch, which take much more room than its texts.
    """
    pieces = matcher.pieces
    for batch in batches:
        part = np.cumsum(pc.fill_null(pc.binary_length(batch), 0).to_numpy(), dtype=np.int64) // TOGETHER
        cuts = (np.flatnonzero(np.diff(part)) + 1).tolist()
        for a, b in zip([0, *cuts], [*cuts, len(batch)]):
            texts = batch.slice(a, b - a).cast(pa.string())
            flat, offsets = encode_batch(pieces, matcher, texts)
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int32()))
            restored = pc.equal(pieces.decode_lists(ids), pc.fill_null(texts, "").cast(pa.binary()))
            yield pa.StructArray.from_arrays([ids, restored], ["piece_ids", "restored"])


def encoded(spark: SparkSession, text: Column, pieces: Pieces) -> Column:
    """Column of ``piece_ids`` and ``restored`` for a text column: the ids, and whether decoding them gives the text back.

    Null and empty texts have no pieces.
    """
    # What the matcher remembers lasts as long as a worker holds this broadcast, over all tasks of a job.
    shared = spark.sparkContext.broadcast(Matcher(pieces))

    @F.arrow_udf("piece_ids array<int>, restored boolean")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return answers(shared.value, batches)

    # One evaluation per row, however many of its fields are used.
    return of.asNondeterministic()(text)


def decoded(spark: SparkSession, ids: Column, pieces: Pieces) -> Column:
    """Column of texts for a column of piece ids; null for null.

    Gives back what was encoded, but for U+2581, which the models take for a space.
    """
    shared = spark.sparkContext.broadcast(pieces)

    @F.arrow_udf("string")
    def of(lists: pa.Array) -> pa.Array:
        own, flat = shared.value, lists.values.to_numpy(zero_copy_only=False)
        spans = zip(lists.offsets.to_pylist(), lists.offsets[1:].to_pylist(), lists.is_valid().to_pylist())
        return pa.array((own.decode(flat[a:b].tolist()) if valid else None for a, b, valid in spans), pa.string())

    return of(ids)


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_pieces``, ``piece_ids`` and ``restored``: whether decoding gives the text back.

    A null text is encoded like an empty one, as no pieces.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), encoded(docs.sparkSession, F.col(text_col), read_pieces(model_file)).alias("e"))
    return rows.select("doc_id", F.size("e.piece_ids").alias("n_pieces"), "e.piece_ids", "e.restored")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table as piece ids of the model in the folder TOKENIZER_DIR."""
    return encode(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
