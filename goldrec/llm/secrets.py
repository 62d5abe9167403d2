"""Secret scans: regular expressions, helped by a trigram inverted index.

From each rule's expression a Boolean trigram query is derived: every match
must hold all trigrams of at least one of a few literal strings.  The index
holds, for every trigram that some query asks for, the documents it occurs in.
Intersecting postings gives the candidates of a rule, and only those are
searched with its expression.  A rule without mandatory trigrams scans all
documents.  All of it runs as DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as kinds
from re import _parser as regex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched from left to right without overlap; a match
    counts if its ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


# Lengths stand in the pattern where a shorter run can't hide another match.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("code_host", r"(ghp|gho|ghs|ghr)_[A-Za-z0-9]{36,}"),
    Rule("chat_app", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
# More alternative strings than this are not told apart in a query.
ALTERNATIVES = 64
# Matches of one text whose positions are summed up together.
BLOCK = 128


def _literals(items) -> tuple[set[str] | None, set[str] | None]:
    """Of a parsed expression: all strings it matches, if few, and strings of which every match holds one."""
    runs: list[set[str]] = []
    here: set[str] | None = {""}
    for op, arg in items:
        found: set[str] | None = None
        if op is kinds.LITERAL:
            found = {chr(arg)}
        elif op is kinds.SUBPATTERN:
            found, inner = _literals(arg[-1])
            runs += [inner] if inner else []
        elif op is kinds.BRANCH:
            parts = [_literals(x) for x in arg[1]]
            if all(whole is not None for whole, _ in parts):
                found = set().union(*(whole for whole, _ in parts))
            elif all(inner for _, inner in parts):
                runs.append(set().union(*(inner for _, inner in parts)))
        elif op is kinds.MAX_REPEAT and arg[1] == 1:
            found = _literals(arg[2])[0]
            found = found and found | {""}
        elif op is kinds.IN and all(k is kinds.LITERAL for k, _ in arg):
            found = {chr(c) for _, c in arg}
        if here is not None and found is not None and len(here) * len(found) <= ALTERNATIVES:
            here = {a + b for a, b in product(here, found)}
        else:
            runs.append(here or set())
            here = found if found is not None else {""}
            if found is None:
                runs.append(set())
    whole = here if not runs else None
    runs.append(here or set())
    useful = [r for r in runs if r and min(map(len, r)) >= 3]
    return whole, max(useful, key=lambda r: min(map(len, r)), default=None)


def trigram_query(pattern: str) -> list[list[str]]:
    """Trigrams in lower case, of which a match holds all of one list; empty if none are mandatory."""
    strings = _literals(regex.parse(pattern))[1] or ()
    lists = {tuple(sorted({s[i : i + 3].lower() for i in range(len(s) - 2)})) for s in strings}
    return sorted(map(list, lists))


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings ``trigram``, ``doc_id`` of the given trigrams; ``docs`` has ``doc_id`` and ``text``."""
    low = F.lower("text")
    held = F.array_compact(F.array(*[F.when(F.contains(low, F.lit(t)), F.lit(t)) for t in trigrams]))
    return docs.select("doc_id", F.explode(held).alias("trigram")).select("trigram", "doc_id").distinct()


def candidates(index: DataFrame, rules: list[Rule]) -> DataFrame:
    """``doc_id`` and ``kinds``, the rules whose trigram query the document meets."""
    held = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))

    def meets(rule: Rule) -> Column:
        every = [F.size(F.array_except(F.array(*map(F.lit, q)), "held")) == 0 for q in trigram_query(rule.pattern)]
        return F.when(reduce(Column.__or__, every), F.lit(rule.kind))

    met = F.array_compact(F.array(*map(meets, rules)))
    return held.select("doc_id", met.alias("kinds")).where(F.size("kinds") > 0)


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Array of (start, order, end, kind) of the rule's matches, in code points.

    Positions are running sums.  Each step of a fold copies the list it adds to,
    so matches are summed in blocks, and a text with very many stays cheap.
    """
    pattern = F.lit(rule.pattern)
    gaps = F.split(text, rule.pattern, -1)
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.arrays_zip(
        F.slice(gaps, 1, F.size(hits)).alias("gap"), hits.alias("hit"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"),
    )
    sizes = F.transform(parts, lambda x: F.struct(
        F.length(x["gap"]).alias("gap"), F.length(x["hit"]).alias("hit"), (F.length(x["part"]) >= rule.least).alias("counts")
    ))

    def block(sizes: Column, first: Column) -> Column:
        items = F.slice(sizes, first + 1, BLOCK)
        return F.struct(F.aggregate(items, F.lit(0), lambda n, x: n + x["gap"] + x["hit"]).alias("length"), items.alias("items"))

    def place(acc: Column, b: Column) -> Column:
        one = F.struct(acc["at"].alias("at"), b["items"].alias("items"))
        return F.struct((acc["at"] + b["length"]).alias("at"), F.array_append(acc["found"], one).alias("found"))

    def step(acc: Column, x: Column) -> Column:
        first = acc["at"] + x["gap"]
        last = first + x["hit"]
        one = F.struct(first.alias("start"), F.lit(order).alias("rank"), last.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(last.alias("at"), F.when(x["counts"], F.array_append(acc["found"], one)).otherwise(acc["found"]).alias("found"))

    def start(at: Column, kind: str) -> Column:
        return F.struct(at.alias("at"), F.array().cast(f"array<struct<{kind}>>").alias("found"))

    def spans(sizes: Column) -> Column:
        firsts = F.sequence(F.lit(0), F.greatest(F.size(sizes) - 1, F.lit(0)), F.lit(BLOCK))
        blocks = F.transform(firsts, lambda i: block(sizes, i))
        placed = F.aggregate(blocks, start(F.lit(0), "at:int,items:array<struct<gap:int,hit:int,counts:boolean>>"), place, lambda acc: acc["found"])
        none = "start:int,rank:int,end:int,kind:string"
        return F.flatten(F.transform(placed, lambda b: F.aggregate(b["items"], start(b["at"], none), step, lambda acc: acc["found"])))

    # Named by a function of one item, the sizes are found once and not for each block.
    return F.flatten(F.transform(F.array(sizes), spans))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``doc_id`` and ``spans`` (start, rank, end, kind) of every row, by start and then rule order.

    Positions count code points from 0, ends are exclusive, and spans cover the
    whole match.  A null text has none.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = [r for r in rules if queries[r.kind]]
    trigrams = sorted({t for q in queries.values() for x in q for t in x})
    if indexed:
        found = candidates(trigram_index(rows, trigrams), indexed)
        found = found.select(F.col("doc_id").alias("id"), "kinds")
        rows = rows.join(found, F.col("doc_id").eqNullSafe(F.col("id")), "left").select("doc_id", "text", "kinds")
    spans = [
        F.when(F.array_contains("kinds", r.kind) if queries[r.kind] else F.regexp_like("text", F.lit(r.pattern)), _spans(F.col("text"), r, i))
        for i, r in enumerate(rules)
    ]
    return rows.select("doc_id", F.array_sort(F.flatten(F.array_compact(F.array(*spans)))).alias("spans"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per base rule and all spans, written ``kind:start:end``, for every row of the documents table."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    base = [r.kind for r in BASE_RULES]

    def line(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, base),
        F.sha2(line(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        line(F.col("spans")).alias("spans"),
    )
