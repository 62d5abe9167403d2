"""Vocabulary of a SentencePiece model and the rule by which its pieces follow each other.

The models read here merge pieces pairwise, best score first.  That has a
handy property: the last piece of a text's encoding depends only on what ends
there.  A piece that ends at some position is the last one exactly if merging
the text of the piece before it and its own text leaves those two pieces.  So a
lattice or a trie can be walked from left to right with one piece remembered
for each position, and gives the same pieces as merging the whole text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
# Remembered decisions about pairs of pieces; older ones are dropped beyond it.
REMEMBERED = 1_000_000
# Rank of neighbours that make no piece.
NEVER = float("inf")


@dataclass
class Pieces:
    """``ids`` and ``ranks`` by text (a space for the model's space mark), ``texts`` by id, in bytes."""

    ids: dict[str, int]
    ranks: dict[str, float]
    texts: list[bytes]
    byte_ids: list[int]
    prefix: bool
    known: dict[int, bool] = field(default_factory=dict)
    steps: dict[int, list] = field(default_factory=dict)

    def __post_init__(self):
        self.longest = max(map(len, self.ids), default=1)
        self.by_id = {i: t for t, i in self.ids.items()}

    def __getstate__(self):
        return self.__dict__ | {"known": {}, "steps": {}}

    def merging(self, piece: int) -> list[tuple[float, str, str]]:
        """How a piece's own text merges: before each merge its rank, the first part and the last one.

        The neighbours with the best piece merge first, the leftmost of equals.
        Empty if they don't end as this one piece.
        """
        steps = self.steps.get(piece)
        if steps is None:
            parts, steps = list(self.by_id[piece]), []
            while True:
                ranks = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
                best = min(ranks, default=NEVER)
                steps.append((best, parts[0], parts[-1]))
                if best == NEVER:
                    break
                i = ranks.index(best)
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self.steps[piece] = steps = steps if len(parts) == 1 else []
        return steps

    def _apart(self, before: int, piece: int) -> bool:
        """Whether no merge crosses from one piece into the next while both of their texts merge."""
        left, right = self.merging(before), self.merging(piece)
        if not left or not right:
            return False
        i = j = 0
        while True:
            (a, _, last), (b, first, _) = left[i], right[j]
            across = self.ranks.get(last + first, NEVER)
            if across < a and across <= b:
                return False
            if a == b == NEVER:
                return True
            if a <= b:
                i += 1
            else:
                j += 1

    def follows(self, before: int, piece: int) -> bool:
        """Whether ``piece`` stays whole right after ``before`` (-1: the start or an unknown character)."""
        key = (before + 1) * len(self.texts) + piece
        fits = self.known.get(key)
        if fits is None:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            fits = self.known[key] = bool(self.merging(piece)) if before < 0 else self._apart(before, piece)
        return fits

    def spell(self, char: str) -> list[int]:
        """Ids of a character that is no piece: one for each UTF-8 byte."""
        return [self.byte_ids[b] for b in char.encode("utf-8", "replace")]

    def words(self, text: str) -> list[str]:
        """The text in stretches that no piece crosses: spaces with what follows them, and line breaks."""
        if not text:
            return []
        text = text.replace("▁", " ")
        return re.findall(r" +[^ \n]*|[^ \n]+|\n", " " + text if self.prefix else text)

    def decode(self, ids: list[int]) -> str:
        """Text of a list of ids."""
        text = b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text[:1] == " " else text

    def decode_lists(self, lists: pa.ListArray) -> pa.BinaryArray:
        """UTF-8 texts of many lists of ids, none of them null."""
        parts = pa.array(self.texts, pa.binary()).take(lists.values)
        starts = np.frombuffer(parts.buffers()[1], np.int32)[lists.offsets.to_numpy()]
        data = np.frombuffer(parts.buffers()[2] or b"", np.uint8)
        if self.prefix:
            first = starts[:-1][starts[:-1] < starts[1:]]
            added = first[data[first] == ord(" ")]
            data, starts = np.delete(data, added), starts - np.searchsorted(added, starts).astype(np.int32)
        return pa.BinaryArray.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(starts), pa.py_buffer(data)])


def read_pieces(model_file: str) -> Pieces:
    """Vocabulary of a model of the merging kind, without text normalisation and with byte pieces."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    with open(model_file, "rb") as f:
        model.ParseFromString(f.read())
    norm = model.normalizer_spec
    if model.trainer_spec.model_type != 2 or norm.precompiled_charsmap or norm.remove_extra_whitespaces:
        raise ValueError("only merging models without text normalisation are supported")
    ids, ranks, texts, byte_ids = {}, {}, [], [0] * 256
    for i, p in enumerate(model.pieces):
        text = p.piece.replace("▁", " ")
        if p.type == BYTE:
            byte_ids[int(p.piece[1:-1], 16)] = i
            texts.append(bytes([int(p.piece[1:-1], 16)]))
        elif p.type in (NORMAL, USER_DEFINED):
            ids[text], ranks[text] = i, -p.score
            texts.append(text.encode())
        else:
            texts.append(b"")
    if not all(byte_ids):
        raise ValueError("the model has no byte pieces")
    if any(" " in t.lstrip(" ") or "\n" in t for t in ids):
        raise ValueError("the model has pieces that cross words")
    return Pieces(ids, ranks, texts, byte_ids, norm.add_dummy_prefix)
