"""Licence scans: notices and identifier tags in texts, and how freely each text may be reused.

One Aho-Corasick automaton finds notice phrases and tags such as
``SPDX-License-Identifier:`` in the words of a text.  What follows a tag is a
licence expression; a shunting-yard parser turns it into postfix order, and its
freedom is that of its licences: the least of those joined by ``and``, the
greatest of those joined by ``or``, and somewhat more with an exception.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Phrases that count wherever they stand, even inside a longer notice.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# How freely works under a family of licences may be reused: 1 without conditions, 0 not at all.
FREEDOM = {
    "cc0": 1.0, "unlicense": 1.0, "0bsd": 1.0, "wtfpl": 1.0, "public-domain": 1.0,
    "mit": 0.9, "apache": 0.9, "bsd": 0.9, "isc": 0.9, "zlib": 0.9, "bsl": 0.9, "psf": 0.9, "python": 0.9, "artistic": 0.9, "cc-by": 0.9,
    "lgpl": 0.6, "mpl": 0.6, "epl": 0.6, "cddl": 0.6, "eupl": 0.6, "cc-by-sa": 0.6, "ofl": 0.6,
    "gpl": 0.4, "agpl": 0.4, "osl": 0.4, "odbl": 0.4, "gfdl": 0.4, "sspl": 0.2, "busl": 0.2,
    "cc-by-nc": 0.2, "cc-by-nc-sa": 0.2, "cc-by-nd": 0.2, "cc-by-nc-nd": 0.1,
    "all-rights-reserved": 0.0,
}
# Added where an exception to a licence applies.
EXCEPTION = 0.1

# Names that notices use for one licence.
NAMES = {
    "mit": ("the mit license", "mit licensed", "permission is hereby granted free of charge to any person obtaining a copy"),
    "bsd": ("bsd license", "redistribution and use in source and binary forms with or without modification are permitted"),
    "bsd-2-clause": ("bsd 2 clause", "2 clause bsd", "simplified bsd license"),
    "bsd-3-clause": ("bsd 3 clause", "3 clause bsd", "new bsd license", "modified bsd license"),
    "isc": ("isc license", "permission to use copy modify and or distribute this software for any purpose"),
    "apache": ("apache license", "apache software license"),
    "cc0": ("cc0", "creative commons zero", "no copyright reserved"),
    "public-domain": ("dedicated to the public domain", "released into the public domain"),
    "unlicense": ("the unlicense", "this is free and unencumbered software released into the public domain"),
    "cc-by": ("cc by", "creative commons attribution"),
    "cc-by-sa": ("cc by sa", "creative commons attribution sharealike", "creative commons attribution share alike"),
    "cc-by-nd": ("cc by nd", "creative commons attribution noderivatives", "creative commons attribution noderivs"),
    "cc-by-nc": ("creative commons attribution noncommercial", "creative commons attribution non commercial"),
    "cc-by-nc-sa": ("cc by nc sa", "creative commons attribution noncommercial sharealike"),
    "cc-by-nc-nd": ("cc by nc nd", "creative commons attribution noncommercial noderivatives"),
    "gfdl": ("gnu free documentation license",),
    "all-rights-reserved": ("all rights reserved",),
}
# Names that a version may follow, with the versions there are.
VERSIONED = {
    "gpl": (("gnu general public license", "gnu gpl"), ("2", "3")),
    "lgpl": (("gnu lesser general public license", "gnu library general public license", "gnu lgpl"), ("2", "2.1", "3")),
    "agpl": (("gnu affero general public license", "gnu agpl"), ("3",)),
    "mpl": (("mozilla public license",), ("1.1", "2")),
    "epl": (("eclipse public license",), ("1", "2")),
    "apache": (("apache license", "apache software license"), ("2",)),
}
# Tags that a licence expression follows; any identifier may follow the first, known ones the rest.
SPDX = "spdx license identifier"
TAGS = (SPDX, "license expression", "license", "licence")

ASCII = bytes(range(128))
FOLD = bytes.maketrans(ASCII, bytes(c if chr(c).isalnum() else 32 for c in ASCII.lower()))
RANK = {"or": 1, "and": 2, "with": 3}
TOKEN = re.compile(r"""\s*([()]|[A-Za-z0-9][A-Za-z0-9.+:-]*)""")
AFTER_TAG = re.compile(r"""["']?[\x20\t]*[:=][\x20\t]*["']?""")


def notices() -> dict[str, str]:
    """Notice phrases and their labels."""
    out = {name: label for label, names in NAMES.items() for name in names}
    for family, (names, versions) in VERSIONED.items():
        for name in names:
            out.setdefault(name, family)
            for version in versions:
                words = version.replace(".", " ")
                out |= {f"{name} {form}{words}": f"{family}-{version}" for form in ("version ", "v", "v ", "")}
    return out


def label_of(identifier: str) -> str:
    """A licence identifier as a label: ``GPL-3.0-or-later`` is ``gpl-3``."""
    return re.sub(r"(\.0)?(\+|-only|-or-later)?$", "", identifier.lower(), count=1)


def freedom_of(label: str) -> float | None:
    """Freedom of the label's family, the longest name it starts with; None for an unknown one."""
    while label not in FREEDOM:
        label, dash, _ = label.rpartition("-")
        if not dash:
            return None
    return FREEDOM[label]


def postfix(tokens: Iterator[str]) -> list[str]:
    """A licence expression in postfix order, read up to the first token that doesn't fit.

    An operator left without its right side is dropped, an open bracket ends
    with the expression.
    """
    out, held, operand = [], [], True
    for token in tokens:
        if operand and token == "(":
            held.append(token)
        elif operand and token != ")" and token not in RANK:
            out.append(token)
            operand = False
        elif not operand and token in RANK:
            while held and held[-1] != "(" and RANK[held[-1]] >= RANK[token]:
                out.append(held.pop())
            held.append(token)
            operand = True
        elif not operand and token == ")" and "(" in held:
            while (top := held.pop()) != "(":
                out.append(top)
        else:
            break
    while operand and held and held.pop() == "(":
        pass
    return out + [t for t in reversed(held) if t != "("]


def evaluate(expression: list[str]) -> tuple[list[str], float]:
    """Labels of the licences in a postfix expression, and its freedom; unknown licences allow nothing."""
    labels, values = [], []
    for token in expression:
        if token not in RANK:
            # An exception names no licence, and stands just before its operator.
            label = label_of(token)
            labels.append(label)
            values.append(freedom_of(label) or 0.0)
            continue
        right, left = values.pop(), values.pop()
        if token == "with":
            labels.pop()
            values.append(min(1.0, left + EXCEPTION))
        else:
            values.append((min if token == "and" else max)(left, right))
    return labels, values[0] if values else 0.0


def tokens(text: str, known: bool) -> Iterator[str]:
    """Tokens at the start of a text, on one line unless a bracket is open; with ``known``, up to the first unknown licence."""
    at, depth, before = 0, 0, ""
    while m := TOKEN.match(text, at):
        token = m[1].rstrip(".:") if m[1] not in "()" else m[1]
        low = token.lower()
        if not depth and "\n" in text[at : m.start(1)]:
            return
        if known and token not in "()" and low not in RANK and before != "with" and freedom_of(label_of(token)) is None:
            return
        yield low if low in RANK else token
        depth += (token == "(") - (token == ")")
        before, at = low, m.end() - len(m[1]) + len(token)


class Scanner:
    """Finds the given phrases, other notices and tags in texts."""

    def __init__(self, phrases: Mapping[str, str]):
        self.automaton = ahocorasick.Automaton()
        kinds = {t: ("tag", t) for t in TAGS} | {n: ("notice", label) for n, label in notices().items()}
        for text, (kind, label) in (kinds | {p: ("phrase", label) for p, label in phrases.items()}).items():
            self.automaton.add_word(f" {text} ", (kind, label, len(text), text.count(" ") + 1))
        self.automaton.make_automaton()

    def scan(self, raw: bytes) -> tuple[int, list[tuple]]:
        """Number of words of a UTF-8 text, and what was found: (kind, first word, labels, freedom)."""
        words = raw.translate(FOLD).split()
        line = f" {b' '.join(words).decode('utf-8', 'surrogateescape')} "
        found, spaces, upto = [], 0, 0
        for end, (kind, label, size, n) in self.automaton.iter(line):
            spaces += line.count(" ", upto, end)
            upto = end
            found.append((spaces - n, n, kind, label))
        # A notice or tag inside a longer find is part of that one.
        found.sort(key=lambda f: (f[0], -f[1]))
        kept, reach = [], 0
        for first, n, kind, label in found:
            if kind == "phrase" or first + n > reach:
                kept.append((first, n, kind, label))
            reach = max(reach, first + n)
        return len(words), self._read(raw, kept)

    def _read(self, raw: bytes, found: list[tuple]) -> list[tuple]:
        """Evaluates what follows the tags; notices inside an expression have no freedom of their own."""
        out, reach, ends = [], 0, None
        for first, n, kind, label in found:
            if kind != "tag":
                out.append((kind, first, [label], freedom_of(label) if first >= reach else None))
                continue
            if ends is None:
                letters = np.frombuffer(raw.translate(FOLD) + b" ", np.uint8) != 32
                ends = np.flatnonzero(letters[:-1] & ~letters[1:]) + 1
            rest = raw[ends[first + n - 1] :].decode("utf-8", "replace") if first + n < len(ends) else ""
            colon = AFTER_TAG.match(rest)
            expression = postfix(tokens(rest[colon.end() :], label != SPDX)) if colon else []
            if expression:
                labels, freedom = evaluate(expression)
                out.append(("expression", first, labels, freedom))
                reach = first + n + sum(len(t.encode().translate(FOLD).split()) for t in expression)
        return out


FOUND = "n_words long, found array<struct<kind string, word long, labels array<string>, freedom double>>"
FOUND_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("word", pa.int64()), ("labels", pa.list_(pa.string())), ("freedom", pa.float64())]))


def scanned(text: Column, phrases: Mapping[str, str] = PHRASES) -> Column:
    """Column of ``n_words`` and ``found`` for a text column."""
    phrases = dict(phrases)
    made: list[Scanner] = []

    @F.arrow_udf(FOUND)
    def of(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(Scanner(phrases))
        counts, found = [], []
        for t in texts:
            n, here = made[0].scan(t.as_py() or b"")
            counts.append(n)
            found.append([dict(zip(("kind", "word", "labels", "freedom"), f)) for f in here])
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(found, FOUND_TYPE)], ["n_words", "found"])

    # One evaluation per row, however many of its fields are used.
    return of.asNondeterministic()(text.cast("binary"))


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """``doc_id``, ``n_words``, ``found`` and ``freedom`` of every row.

    A word is a run of ASCII letters and digits and of all other characters
    beyond ASCII, with A-Z lower-cased.  ``found`` lists the given phrases
    (``phrase``), other notices (``notice``) and evaluated tags
    (``expression``) with their first word, from 0, and their labels.
    ``freedom`` is the least of all that was found, as every notice binds; a
    text without any, or a null one, has 0: nothing permits its reuse.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), scanned(F.col(text_col), phrases).alias("s"))
    freedom = F.coalesce(F.array_min(F.transform("s.found", lambda f: f["freedom"])), F.lit(0.0))
    return rows.select("doc_id", "s.n_words", "s.found", freedom.alias("freedom"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the licence phrases stand in each row of the documents table, its labels, and how freely it may be reused."""
    rows = find_licences(spark.read.parquet(f"{tables_dir}/documents.parquet"))

    def joined(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.flatten(F.transform(found, lambda f: f["labels"])))), ",")

    base = F.filter("found", lambda f: f["kind"] == "phrase")
    starts = F.transform(base, lambda f: f["word"])
    return rows.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.col("found")).alias("labels"), F.col("freedom").alias("score"),
    )
