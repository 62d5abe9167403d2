"""Scalar text functions, all built from Spark's JVM functions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel birth date written when a date is absent or too short.
NO_DATE = "2999-01-01"

# Characters U+0000 to U+0020, the set a line is stripped of at both ends.
_EDGE = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def decode_utf8(value: Column) -> Column:
    """Bytes to text; each maximal invalid UTF-8 sequence becomes one U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def utf8_valid(value: Column) -> Column:
    """Whether the bytes are valid UTF-8."""
    return F.is_valid_utf8(value.cast("string"))


def strip_edges(text: Column) -> Column:
    """Remove every character from U+0000 to U+0020 at both ends."""
    return F.regexp_replace(text, _EDGE, "")


def date_or_sentinel(text: Column, width: int = 10, sentinel: str = NO_DATE) -> Column:
    """First ``width`` characters, or ``sentinel`` when NULL or shorter."""
    return (
        F.when(text.isNotNull() & (F.length(text) >= width), F.substring(text, 1, width))
        .otherwise(F.lit(sentinel))
    )


def postal_code(part1: Column, part2: Column) -> Column:
    """``part1-part2`` with absent parts as ''; the hyphen is always written."""
    return F.concat(F.coalesce(part1, F.lit("")), F.lit("-"), F.coalesce(part2, F.lit("")))


def to_line(cols: Sequence[Column | str], sep: str = "|") -> Column:
    """Join fields with ``sep``, NULL as '' so that fields never shift.

    Separators and newlines inside values are written as they are.
    """
    return F.concat_ws(sep, *[F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")) for c in cols])


def relabel(source: Column, mapping: Mapping[str, str]) -> Column:
    """Map source names to labels; names outside ``mapping`` give NULL."""
    out = None
    for k, v in mapping.items():
        out = F.when(source == F.lit(k), F.lit(v)) if out is None else out.when(source == F.lit(k), F.lit(v))
    return out if out is not None else F.lit(None).cast("string")


def carry_forward(values: Column) -> Column:
    """Fill missing items of an array from the previous item.

    ``values`` is ``array<string>``; an item is missing when it is NULL.  The
    first items stay '' until a value is seen.  Runs inside one row as a
    single left fold, so it costs one pass over the array and no shuffle.
    """
    init = F.struct(F.lit("").alias("cur"), F.array().cast("array<string>").alias("acc"))

    def merge(state, x):
        nxt = F.coalesce(x, state["cur"])
        return F.struct(nxt.alias("cur"), F.concat(state["acc"], F.array(nxt)).alias("acc"))

    return F.aggregate(values, init, merge, lambda s: s["acc"])
