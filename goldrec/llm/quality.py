"""Line-first cleaning: bad lines go, and then documents that lost too much.

A line fails if it is

* navigation: many separators such as ``|`` or ``>`` between its words;
* markup or noise: symbols make up much of it;
* shouting: nearly all its letters are capitals, over several words;
* repetition: a few words over and over.

Other lines only lose the sentences that are

* boilerplate: with a phrase of cookie notices, licences and the like;
* unpunctuated: several words, but no sentence punctuation at the end.

What is left is the cleaned text.  A document is rejected if what was removed
held more than a given share of its words, or if basic counts already rule it
out: too few words, or too many in three-word runs that repeat.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
SEPARATORS = frozenset("| > < » « › ‹ • · / \\ ::".split())
# Marks that end a sentence before a space: general, Armenian and right-to-left; Indic and Tibetan; Burmese, Ethiopic, Khmer and others.
STOPS = (
    r".!?…‼‽\u2047-\u2049\u0589\u061d-\u061f\u06d4\u0700-\u0702\u07f9"
    r"\u0964\u0965\u0f0d\u0f0e"
    r"\u104a\u104b\u1362\u1367\u1368\u17d4\u17d5\u1803\u1809\u1b5a\u1b5b\u1b5e\u1b5f\u1c3b\u1c3c\u1c7e\u1c7f\ua9c8\ua9c9\uabeb"
)
# Chinese and Japanese marks, which no space follows.
WIDE_STOPS = "。！？．｡"
CLOSERS = r"""["'”’»)\]*_」』）】》]*+"""
# Thai and Lao end sentences without a mark, so a line may end in their letters.
ENDS = re.compile(rf"[{STOPS}{WIDE_STOPS}:;：；؛฀-໿]{CLOSERS}$")
# Initials, "e.g." and titles don't end a sentence.
SENTENCE = re.compile(
    rf".+?(?:(?<!\b[A-Za-z])(?<!\b[DM]r)(?<!\bMs)(?<!\bSt)(?<!\bMrs)[{STOPS}]{CLOSERS}\s+|[{WIDE_STOPS}]{CLOSERS}\s*|\Z)", re.S
)
BOILERPLATE = re.compile(
    r"all rights reserved|accept (all )?cookies|uses? cookies|privacy policy|terms of (use|service)|"
    r"enable javascript|sign up for our newsletter|click here|licen[cs]ed under|copyright \(c\)|©",
    re.I,
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules; shares are of words, letters or bytes."""

    separators: float = 0.2
    symbols: float = 0.1
    capitals: float = 0.8
    shouted_words: int = 4
    distinct: float = 0.3
    repeated_words: int = 10
    unpunctuated_words: int = 6
    lost: float = 0.3


def _noise(line: str, rules: LineRules) -> bool:
    """Whether a line breaks a rule that holds for all of it."""
    words = line.split()
    n = len(words)
    if sum(map(SEPARATORS.__contains__, words)) > rules.separators * n:
        return True
    raw = line.encode("utf-8", "replace")
    if len(raw) - len(raw.translate(None, SYMBOLS)) > rules.symbols * len(raw):
        return True
    if n >= rules.shouted_words and not line[1:].islower():
        upper, lower = sum(map(str.isupper, line)), sum(map(str.islower, line))
        if upper > rules.capitals * (upper + lower):
            return True
    return n >= rules.repeated_words and len(set(words)) < rules.distinct * min(n, 100)


def _sentence_fails(text: str, rules: LineRules) -> bool:
    return bool(not ENDS.search(text.rstrip()) and len(text.split()) >= rules.unpunctuated_words or BOILERPLATE.search(text))


def passing(line: str, rules: LineRules = LineRules()) -> str:
    """What the rules leave of a line with at least one word: all, some sentences or nothing."""
    if _noise(line, rules):
        return ""
    if not _sentence_fails(line, rules):
        return line
    return "".join(s for s in SENTENCE.findall(line) if not _sentence_fails(s, rules)).rstrip()


def line_fails(line: str, rules: LineRules = LineRules()) -> bool:
    """Whether nothing is left of a line with at least one word."""
    return not passing(line, rules)


def repeated_run_words(words: list, run: int = 3) -> int:
    """Words that lie in a run of ``run`` words found twice or more in the list."""
    n = len(words) - run + 1
    if n < 2:
        return 0
    ids: dict = {}
    word = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    key = word[:n]
    for i in range(1, run):
        key = np.unique(key * len(ids) + word[i : n + i], return_inverse=True)[1]
    again = np.bincount(key)[key] > 1
    covered = np.zeros(len(words), bool)
    for i in range(run):
        covered[i : n + i] |= again
    return int(covered.sum())


COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, lost_words long, kept boolean, cleaned string"
)


def judge(text: bytes | None, rules: LineRules = LineRules()) -> tuple:
    """Counts, verdict and cleaned text of one UTF-8 document, in the order of COLUMNS."""
    raw = text or b""
    words = raw.split()
    n = len(words)
    flat = b"".join(words)
    symbols = len(flat) - len(flat.translate(None, SYMBOLS))
    # Code points are the bytes that don't continue one.
    chars = int((np.frombuffer(flat, np.uint8) & 0xC0 != 0x80).sum())
    seen, left, copies, lost = set(), [], 0, 0
    for line in raw.split(b"\n"):
        size = len(line.split())
        if size:
            copies += line in seen
            seen.add(line)
            text = line.decode("utf-8", "replace")
            rest = passing(text, rules)
            if rest != text:
                line = rest.encode()
                lost += size - len(line.split())
                if not rest:
                    continue
        left.append(line)
    repeats = repeated_run_words(words)
    failed = n < 50 or 100 * repeats > 50 * n
    kept = not failed and lost <= rules.lost * n
    return n, chars, symbols, copies, repeats, failed, lost, kept, b"\n".join(left)


def judged(text, rules: LineRules = LineRules()):
    """Column of :func:`judge` results for a text column."""

    @F.arrow_udf(COLUMNS)
    def of(texts: pa.Array) -> pa.Array:
        rows: Iterable = zip(*(judge(t.as_py(), rules) for t in texts))
        kinds = [pa.int64()] * 5 + [pa.bool_(), pa.int64(), pa.bool_(), pa.binary()]
        columns = [pa.array(c, k) for c, k in zip(rows, kinds)] if len(texts) else [pa.array([], k) for k in kinds]
        columns[-1] = columns[-1].cast(pa.string(), safe=False)
        return pa.StructArray.from_arrays(columns, [c.split()[0] for c in COLUMNS.split(", ")])

    # One evaluation per row, however many of its fields are used.
    return of.asNondeterministic()(text.cast("binary"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every row of the documents table; a null text has no words and fails."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    rows = docs.select("doc_id", judged(F.col("text")).alias("q"))
    return rows.select("doc_id", *(f"q.{c.split()[0]}" for c in COLUMNS.split(", ")[:-1]))
