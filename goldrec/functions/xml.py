"""XML column functions.

Field extraction runs in the JVM through Spark's ``xpath_*`` functions.
Element names are matched by local name, so a prefix such as ``msg:`` never
changes a result: :func:`prepared` strips element prefixes from a checked
payload once, with one regular-expression pass, and every XPath then uses
plain names.  Several fields are pulled from one document with a single
``xpath_string`` call whose expression is an XPath ``concat`` of the fields
separated by U+0001, a character XML 1.0 cannot carry, so each document is
parsed once per call instead of once per field.

:func:`scanned`, an Arrow-batched UDF, covers what the built-ins cannot, in one
parse per document:

* whether a payload is one well-formed XML 1.0 document.  ``xpath_*`` aborts the
  whole job on a bad payload, so every extraction filters on this flag first;
* the verbatim source text of each element on given paths, in document order,
  so that repeated groups (roles, name blocks, identifiers) become arrays whose
  items are again read with ``xpath_string``.

It parses with expat, with namespaces off and external entities never read.
:func:`well_formed` gives the flag alone.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from goldrec.functions.xmlscan import parse_steps, scan, well_formed_series

# Field separator inside one combined XPath result; illegal in XML 1.0 text.
SEP = "\u0001"

_NAME = re.compile(r"[A-Za-z_][\w.\-]*")


# Element prefixes, outside CDATA sections and comments.  In a well-formed
# document a literal '<' only opens a tag, a comment, a CDATA section, a
# processing instruction or a DOCTYPE, so only tag names are touched; a name
# loses everything up to its last ':'.
_PREFIX = r"(<!\[CDATA\[[\s\S]*?\]\]>|<!--[\s\S]*?-->)|(</?)[^\s/>\"'=<!?]+:(?=[^\s/>:])"


def strip_prefixes(payload: Column) -> Column:
    """Drop namespace prefixes from element names: ``<d:a>`` becomes ``<a>``."""
    return F.regexp_replace(payload, _PREFIX, "$1$2")


def prepared(payload: Column, ok: Column) -> Column:
    """The payload ready for XPath: NULL unless ``ok``, prefixes stripped.

    ``xpath_*`` aborts the job on an ill-formed document, and Catalyst may
    move a filter on an extracted field below the filter on ``ok``; a NULL
    payload is never parsed, so the guard holds whatever the plan order.  A
    byte-order mark in front is dropped: it is part of the encoding, not of the
    document, but the JVM's parser rejects it in a decoded text.
    """
    return strip_prefixes(F.regexp_replace(F.when(ok, payload), r"\A\uFEFF", ""))


def step(name: str) -> str:
    """One XPath step that matches an element by (prefix-free) name."""
    if not _NAME.fullmatch(name):
        raise ValueError(f"not an element name: {name!r}")
    return name


def xp(path: str) -> str:
    """Translate a path of element names into XPath with the same node set.

    ``//`` is any depth and ``/`` a direct child.  A chain such as
    ``//A//B/C//D`` is written ``//D[ancestor::C[parent::B[ancestor::A]]]``:
    the same elements in document order, but found with one walk down the
    document and short walks up from each candidate, where the literal chain
    walks the whole subtree again at every ``//`` step.  A path starting with
    ``/`` and made of child steps only (the usual fragment path) is kept as
    written; so is a leading ``.``.
    """
    rest = path
    lead = ""
    if rest.startswith("."):
        lead, rest = ".", rest[1:]
    steps = re.findall(r"(//|/)([^/]+)", rest)
    if not steps or "".join(a + b for a, b in steps) != rest:
        raise ValueError(f"bad path: {path!r}")
    for _, name in steps:
        step(name)
    deep = [i for i, (axis, _) in enumerate(steps) if axis == "//"]
    if lead or not deep or deep[-1] == 0:
        return lead + "".join(a + b for a, b in steps)
    j = deep[-1]
    # Innermost predicate first: step 0, then each later step wraps it.
    cond = "[not(parent::*)]" if steps[0][0] == "/" else ""
    for i in range(j):
        axis = "ancestor" if steps[i + 1][0] == "//" else "parent"
        cond = f"[{axis}::{steps[i][1]}{cond}]"
    tail = "".join(a + b for a, b in steps[j + 1:])
    return f"//{steps[j][1]}{cond}{tail}"


def literal(text: str) -> str:
    """An XPath string literal."""
    if "'" not in text:
        return f"'{text}'"
    if '"' not in text:
        return f'"{text}"'
    raise ValueError("literal holds both quote kinds")


def first(path: str) -> str:
    """String value of the first match in document order.

    XPath's ``string()`` of a node set is the string value of its first node
    in document order, so no positional filter is needed.
    """
    return f"string({path})"


def last(path: str) -> str:
    """String value of the last match in document order."""
    return f"string(({path})[last()])"


def exists(path: str) -> str:
    """'true' or 'false' as text, whether the path matches anything."""
    return f"string(boolean({path}))"


def count(path: str) -> str:
    return f"count({path})"


def tagged(parent: str, field: str, tag: str, value: str) -> str:
    """``parent/field`` elements whose nearest earlier sibling ``tag`` has text ``value``.

    A tag that comes after the field among its siblings does not qualify it.
    """
    return (
        f"{parent}/{step(field)}"
        f"[preceding-sibling::{step(tag)}[1] = {literal(value)}]"
    )


# The JDK's XPath compiler refuses an expression with more than 100
# operators.  It counts one for each run of '/', function call, grouping
# parenthesis, predicate, comparison, '*' and axis; names, numbers and
# string literals are free.  Calls are packed up to a budget that leaves a
# margin below the limit.
OP_LIMIT = 100
OP_BUDGET = 90

_LITERAL = re.compile(r"'[^']*'|\"[^\"]*\"")


def _ops(expr: str) -> int:
    """XPath operators ``expr`` adds to a combined call, as the JDK counts them."""
    bare = _LITERAL.sub("", expr)
    calls = len(re.findall(r"[\w-]\(", bare))
    return (
        len(re.findall(r"/+", bare))
        + calls
        + (bare.count("(") - calls)
        + bare.count("[")
        + bare.count("=")
        + bare.count("*")
        + bare.count("::")
    )


def _chunks(names: list[str], exprs: Mapping[str, str]) -> list[list[str]]:
    out: list[list[str]] = []
    cur: list[str] = []
    used = 0
    for n in names:
        cost = _ops(exprs[n])
        if cur and 1 + used + cost > OP_BUDGET:
            out.append(cur)
            cur, used = [], 0
        cur.append(n)
        used += cost
    if cur:
        out.append(cur)
    return out


def xpath_fields(payload: Column, exprs: Mapping[str, str]) -> Column:
    """Evaluate several XPath string expressions with as few parses as possible.

    Fields are packed into ``concat`` calls separated by U+0001, as many per
    call as the XPath compiler accepts.  The result is a struct of the split
    call results (``_c0``, ``_c1``, ...), so each call appears exactly once
    in the plan; read the named fields with :func:`unpack`.
    """
    names = list(exprs)
    arrays = []
    for k, group in enumerate(_chunks(names, exprs)):
        if len(group) == 1:
            arrays.append(F.array(F.xpath_string(payload, F.lit(exprs[group[0]]))).alias(f"_c{k}"))
            continue
        parts = []
        for i, n in enumerate(group):
            if i:
                parts.append(literal(SEP))
            parts.append(exprs[n])
        raw = F.xpath_string(payload, F.lit("concat(" + ", ".join(parts) + ")"))
        arrays.append(F.split(raw, SEP, -1).alias(f"_c{k}"))
    return F.struct(*arrays)


def unpack(x: Column, exprs: Mapping[str, str]) -> Column:
    """Named fields of a :func:`xpath_fields` result, as a struct."""
    names = list(exprs)
    out = []
    for k, group in enumerate(_chunks(names, exprs)):
        out += [x[f"_c{k}"].getItem(i).alias(n) for i, n in enumerate(group)]
    return F.struct(*out)


# ---------------------------------------------------------------------------
# Python side: Arrow-batched UDFs over the expat helpers.


# Marked nondeterministic only so that Catalyst never copies the call into
# several operators; the result depends on the payload alone.
well_formed = pandas_udf(well_formed_series, BooleanType()).asNondeterministic()
well_formed.__doc__ = "Whether each payload is one well-formed XML 1.0 document."


_GROUPED = ArrayType(
    StructType([StructField("grp", IntegerType()), StructField("xml", StringType())])
)


# Documents whose elements a Python worker holds at a time.
PART = 100


def scanner(cuts: Mapping[str, tuple[str, int | None]]) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """The work of :func:`scanned` on Arrow batches of payloads.

    Answers come in parts of a batch, so a worker never holds the fragments of a
    whole batch, which can take more room than its texts.
    """
    paths, part = list(cuts.values()), PART
    kinds = [pa.string() if group is None else pa.struct([("grp", pa.int32()), ("xml", pa.string())]) for _, group in paths]

    def answer(payloads: pa.Array) -> pa.Array:
        found = [scan(t.as_py(), paths) for t in payloads]
        columns = [pa.array([f is not None for f in found], pa.bool_())]
        for i, (kind, (_, group)) in enumerate(zip(kinds, paths)):
            lists = (f and f[i] for f in found)
            if group is not None:
                lists = (x and [{"grp": g, "xml": t} for g, t in x] for x in lists)
            columns.append(pa.array(list(lists), pa.list_(kind)))
        return pa.StructArray.from_arrays(columns, ["ok", *cuts])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for payloads in batches:
            for at in range(0, len(payloads), part):
                yield answer(payloads.slice(at, part))

    return run


def scanned(payload: Column, cuts: dict[str, tuple[str, int | None]]) -> Column:
    """The well-formedness check and all element fragments of a payload, from one parse.

    ``cuts`` maps names to ``(path, group)`` (see
    :func:`goldrec.functions.xmlscan.scan`).  Returns a struct of ``ok`` and one
    array per name: ``array<string>``, or ``array<struct<grp, xml>>`` with a
    group; all are NULL for an unusable payload.
    """
    for path, _ in cuts.values():
        parse_steps(path)
    ddl = [ArrayType(StringType()) if group is None else _GROUPED for _, group in cuts.values()]
    result = StructType([StructField("ok", BooleanType()), *(StructField(n, d) for n, d in zip(cuts, ddl))])
    # Nondeterministic only to stop Catalyst copying the call (for example
    # into a filter it infers from an explode); the result is deterministic.
    return F.arrow_udf(scanner(cuts), result).asNondeterministic()(payload)


def prepared_fragments(frags: Column, ok: Column, grouped: bool = False) -> Column:
    """Fragments ready for XPath: NULL unless ``ok``, prefixes stripped."""
    if grouped:
        fixed = F.transform(frags, lambda it: F.struct(it["grp"].alias("grp"), strip_prefixes(it["xml"]).alias("xml")))
    else:
        fixed = F.transform(frags, strip_prefixes)
    return F.when(ok, fixed)


def relative(path: str) -> str:
    """XPath for a path below the root element of a fragment: ``/a/b`` -> ``/*/a/b``."""
    return "/*" + xp(path) if path else "/*"


def parse_xml(payload: Column, schema: str) -> Column:
    """Parse a payload into a struct with Spark's ``from_xml``, for callers
    that declare the document layout.

    Namespace prefixes are ignored and text is kept untrimmed.  This route
    parses once for any number of fields but needs the layout (fixed depth)
    and cannot see the order of differently named siblings, so the rules in
    :mod:`goldrec.operators` use XPath instead.
    """
    return F.from_xml(payload, schema, {"ignoreNamespace": "true", "ignoreSurroundingSpaces": "false"})
