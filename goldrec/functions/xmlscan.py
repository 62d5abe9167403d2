"""Well-formedness check and element cutting with expat.

This module needs only the standard library.  It runs inside Spark's Python
workers through the UDFs of :mod:`goldrec.functions.xml`, and it is
registered with cloudpickle to travel by value, so executors need no
installed copy of the package.
"""

from __future__ import annotations

import re
import sys
from xml.parsers import expat

from pyspark import cloudpickle

_NAME = re.compile(r"[A-Za-z_][\w.\-]*")


def _parser() -> expat.XMLParserType:
    p = expat.ParserCreate(encoding="UTF-8")
    p.SetParamEntityParsing(expat.XML_PARAM_ENTITY_PARSING_NEVER)
    return p


class _ExternalDtd(Exception):
    pass


def _refuse_external_dtd(name, sysid, pubid, has_internal_subset):
    if sysid or pubid:
        raise _ExternalDtd()


def parse_steps(path: str) -> list[tuple[bool, str]]:
    """``//a/b`` -> [(True, 'a'), (False, 'b')]; True means any depth."""
    steps = [(sep == "//", name) for sep, name in re.findall(r"(//|/)([^/]+)", path)]
    if not steps or "".join(("//" if d else "/") + n for d, n in steps) != path:
        raise ValueError(f"bad path: {path!r}")
    for _, n in steps:
        if n != "*" and not _NAME.fullmatch(n):
            raise ValueError(f"not an element name: {n!r}")
    return steps


def _tag_end(data: bytes, start: int) -> int:
    """Index just past the '>' closing the tag that starts at ``start``."""
    quote = 0
    i = start
    n = len(data)
    while i < n:
        c = data[i]
        if quote:
            if c == quote:
                quote = 0
        elif c in (0x22, 0x27):
            quote = c
        elif c == 0x3E:
            return i + 1
        i += 1
    return n


def _masks(steps: list[tuple[bool, str]]):
    """Bit masks for the path matcher: bit ``i`` stands for step ``i``."""
    by_name: dict[str, int] = {}
    wild = 0
    child = deep = 0
    for i, (is_deep, name) in enumerate(steps):
        bit = 1 << i
        if is_deep:
            deep |= bit
        else:
            child |= bit
        if name == "*":
            wild |= bit
        else:
            by_name[name] = by_name.get(name, 0) | bit
    for name in by_name:
        by_name[name] |= wild
    return by_name, wild, child, deep


class _Cutter:
    """Collects the source text of the elements on one path while a document is parsed.

    Keeps, per open element, a bit set of the path prefixes that end at it and
    the union over its ancestors, so each element costs a few integer
    operations.
    """

    def __init__(self, path: str, group: int | None):
        steps = parse_steps(path)
        self.by_name, self.wild, self.child, self.deep = _masks(steps)
        self.full = 1 << len(steps)
        self.group = (1 << group) if group is not None else 0
        # Per open element: (states, reach, start, group ordinal, matched).
        # Bit 0 of the document node's sets is "no step matched yet".
        self.stack = [(1, 1, 0, 0, False)]
        self.out: list = []
        self.slots: list[int] = []
        self.seen = 0

    def start(self, name: str, parser: expat.XMLParserType) -> None:
        states, reach, _, ordinal, _ = self.stack[-1]
        states = (((states & self.child) | (reach & self.deep)) & self.by_name.get(name, self.wild)) << 1
        if not states:
            self.stack.append((0, reach, 0, ordinal, False))
            return
        if states & self.group:
            self.seen += 1
            ordinal = self.seen
        matched, at = bool(states & self.full), 0
        if matched:
            at = parser.CurrentByteIndex
            self.slots.append(len(self.out))
            self.out.append(None)
        self.stack.append((states, reach | states, at, ordinal, matched))

    def end(self, data: bytes, entities: list[str], parser: expat.XMLParserType) -> None:
        _, _, begin, ordinal, matched = self.stack.pop()
        if not matched:
            return
        head = _tag_end(data, begin)
        stop = head if data[head - 2 : head] == b"/>" else _tag_end(data, parser.CurrentByteIndex)
        text = data[begin:stop].decode("utf-8")
        if entities and "&" in text:
            text = "<!DOCTYPE x [" + "".join(entities) + "]>" + text
        self.out[self.slots.pop()] = (ordinal, text) if self.group else text


def scan(text: str | None, cuts: list[tuple[str, int | None]]) -> list[list] | None:
    """Elements on several paths, from one parse; None for an unusable payload.

    ``cuts`` are ``(path, group)`` pairs.  A path is absolute, made of ``/name``
    (child) and ``//name`` (any depth) steps matched by local name; ``*``
    matches any element.  Each element's source text is returned once, in
    document order, even when several routes reach it.  With ``group`` set to a
    step number (1-based), each item is ``(ordinal, text)`` where ordinal is
    the 1-based document-order rank, among all elements matching the first
    ``group`` steps, of the nearest such ancestor.

    A document that declares entities in its own DTD has those declarations put
    in front of every element that refers to one.  A document that names an
    external DTD counts as unusable: nothing here ever fetches it, and the
    JVM's XPath parser refuses such documents.
    """
    if text is None or text == "":
        return None
    data = text.encode("utf-8")
    p = _parser()
    cutters = [_Cutter(path, group) for path, group in cuts]
    entities: list[str] = []

    def start(name, attributes):
        name = name[name.rfind(":") + 1 :]
        for c in cutters:
            c.start(name, p)

    def end(name):
        for c in cutters:
            c.end(data, entities, p)

    def entity(name, is_parameter, value, base, system_id, public_id, notation):
        if value is not None and not is_parameter:
            # References to characters are already resolved in the value, so what
            # would be read as one, or end the declaration, is written anew.
            safe = value.replace("&#", "&#38;#").replace("%", "&#37;").replace('"', "&#34;")
            entities.append(f'<!ENTITY {name} "{safe}">')

    p.StartDoctypeDeclHandler = _refuse_external_dtd
    if cutters:
        p.StartElementHandler = start
        p.EndElementHandler = end
        p.EntityDeclHandler = entity
    try:
        p.Parse(data, True)
    except (expat.ExpatError, _ExternalDtd):
        return None
    finally:
        # The parser and its handlers refer to each other, which would keep the document until a garbage collection.
        p.StartElementHandler = p.EndElementHandler = p.EntityDeclHandler = None
    return [c.out for c in cutters]


def is_well_formed(text: str | None) -> bool:
    """True when ``text`` is one well-formed XML 1.0 document without an external DTD."""
    return scan(text, []) is not None


def cut_elements(text: str | None, path: str, group: int | None = None) -> list | None:
    """Source text of every element on one path (see :func:`scan`)."""
    found = scan(text, [(path, group)])
    return found and found[0]


def well_formed_series(payload):
    """:func:`is_well_formed` over a pandas Series, as a nullable boolean Series."""
    return payload.map(is_well_formed).astype("boolean")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
