"""Extraction rules for healthcare-provider records.

``PROV`` is ``//ProvMasterMsg//body//provider`` and ``PRO`` is
``PROV//professional``.  Elements match by local name, case-sensitively, so
``OtherID`` (under a role) and ``otherID`` (under ``hCPIDObj``) stay apart.
Roles are ``PRO//hCPRole`` elements in document order, empty ones included.
Payload columns must be prepared by :func:`goldrec.functions.xml.prepared`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldrec.functions.text import postal_code
from goldrec.functions.xml import (
    exists,
    first,
    last,
    literal,
    relative,
    step,
    unpack,
    xp,
    xpath_fields,
)

PROV = "//ProvMasterMsg//body//provider"
PRO = PROV + "//professional"
ROLE = PRO + "//hCPRole"
ROLE_STEP = 5  # hCPRole is the fifth step of ROLE
ROLE_OTHER_ID = ROLE + "/hCPRoleIDObj/OtherID"
ID_HISTORY = PRO + "//hCPIDObj//otherID"

# Repeated elements, as (path, group) pairs for
# :func:`goldrec.operators.payload.record_payloads`: roles; role-level
# identifiers tagged with their role; the children of those identifiers
# tagged with their identifier; the identifier history.
CUTS = {
    "roles": (ROLE, None),
    "role_ids": (ROLE_OTHER_ID, ROLE_STEP),
    "role_id_parts": (ROLE_OTHER_ID + "/*", 7),
    "ids": (ID_HISTORY, None),
}

IDENTITY = ("entity_id", "first_name", "middle_name", "last_name", "birth_date", "ssn")

# Role-level sources kept as current keys, and their output labels.
CURRENT_SOURCES = {"MPIN": "NDB", "PULSE PROV CODE": "PULSE"}

LOC = "/serviceProviderPracticeLocation"
# Output column -> path below a practice location, in output order.
LOCATION_FIELDS = {
    "address_line_1": "/locationName",
    "city": "/city",
    "state": "/state",
    "county": "/countyCode",
    "country": "/country/code",
    "latitude": "/latLong/lat",
    "longitude": "/latLong/long",
}
ADDRESS_ORDER = ("address_line_1", "city", "zip", "state", "county", "country", "latitude", "longitude")

ORG_ID = "/ServiceProviderIDObj/relationshipOwner/realtedTINOwner/organizationId/value"
ORG_NAME = "/ServiceProviderIDObj/relationshipOwner/relatedSPOwner/organizationNames/name"
TAX_TYPE = "/ServiceProviderIDObj/taxID/name"
TAX_ID = "/ServiceProviderIDObj/taxID/value"


def identity_exprs(npi: bool = False, collapsed_location: bool = False, tax_ssn: bool = False) -> dict[str, str]:
    exprs = {
        "_has_id": exists(xp(PROV + "//providerIDObj//enterpriseID//value")),
        "_id": first(xp(PROV + "//providerIDObj//enterpriseID//value")),
        "first_name": first(xp(PRO + "//name//firstName")),
        "middle_name": first(xp(PRO + "//name//middleName")),
        "last_name": first(xp(PRO + "//name//lastName")),
        "birth_date": first(xp(PRO + "//dateOfBirth")),
        "ssn": first(xp(PRO + "//hCPIDObj//ssn//value")),
    }
    if npi:
        exprs["npi_id"] = first(xp(PRO + "//hCPIDObj//nonValidatedNPI//value"))
    if collapsed_location:
        base = xp(ROLE + LOC)
        for k, p in LOCATION_FIELDS.items():
            exprs[k] = last(base + xp(p))
        exprs["_part1"] = last(base + xp("/postalCode/part1"))
        exprs["_part2"] = last(base + xp("/postalCode/part2"))
    if tax_ssn:
        exprs["tax_ssn"] = tax_ssn_expr()
    return exprs


def tax_ssn_expr() -> str:
    """Last ``value`` child of a role's ``taxID`` whose nearest earlier ``name``
    sibling reads exactly 'SSN'."""
    tax = xp(ROLE + "//ServiceProviderIDObj//taxID")
    return last(f"{tax}/{step('value')}[preceding-sibling::{step('name')}[1] = {literal('SSN')}]")


def file_line_exprs() -> dict[str, str]:
    """Fields of a provider line file: the whole ``enterpriseID`` text and the
    SSN from the roles' tax identifiers."""
    return {
        "_has_id": exists(xp(PROV + "//providerIDObj//enterpriseID")),
        "_id": first(xp(PROV + "//providerIDObj//enterpriseID")),
        "first_name": first(xp(PRO + "//name//firstName")),
        "middle_name": first(xp(PRO + "//name//middleName")),
        "last_name": first(xp(PRO + "//name//lastName")),
        "birth_date": first(xp(PRO + "//dateOfBirth")),
        "ssn": tax_ssn_expr(),
    }


def with_fields(df: DataFrame, exprs: dict[str, str], payload: str = "payload") -> DataFrame:
    """Add the XPath fields of ``exprs`` (one parse per row) as columns.

    ``_has_id``/``_id`` become ``entity_id`` ('NA' when absent);
    ``_part1``/``_part2`` become ``zip`` with the hyphen always written;
    other names starting with ``_`` are dropped.
    """
    keep = [c for c in df.columns if c != payload]
    tmp = df.select(*keep, xpath_fields(F.col(payload), exprs).alias("_x"))
    x = unpack(F.col("_x"), exprs)
    cols = []
    for name in exprs:
        if name == "_id":
            cols.append(F.when(x["_has_id"] == "true", x["_id"]).otherwise(F.lit("NA")).alias("entity_id"))
        elif name == "_part1":
            cols.append(postal_code(x["_part1"], x["_part2"]).alias("zip"))
        elif not name.startswith("_"):
            cols.append(x[name].alias(name))
    return tmp.select(*keep, *cols)


def _struct_ddl(names) -> str:
    return "array<struct<" + ",".join(f"{n}:string" for n in names) + ">>"


def role_structs(frags: Column, with_ids: bool = False, carry_forward: bool = True) -> Column:
    """``array<struct>``, one per role in document order, from the prepared
    ``roles`` fragments of :data:`CUTS`.

    Fields: ``organization_name`` (carried forward from earlier roles when a
    role has none), the location fields (each the last present among the
    role's practice locations, '' when absent) and ``zip`` ('' without a
    ``postalCode``, else last ``part1``, '-', last ``part2``).  With
    ``with_ids``, also ``organization_id``, ``tax_type`` and ``tax_id``.
    Without ``carry_forward``, a role that has no organisation name has ''.
    """
    exprs = {k: last(relative(LOC + p)) for k, p in LOCATION_FIELDS.items()}
    exprs["_has_postal"] = exists(relative(LOC + "/postalCode"))
    exprs["_part1"] = last(relative(LOC + "/postalCode/part1"))
    exprs["_part2"] = last(relative(LOC + "/postalCode/part2"))
    exprs["_has_org"] = exists(relative(ORG_NAME))
    exprs["_org"] = last(relative(ORG_NAME))
    if with_ids:
        exprs["organization_id"] = last(relative(ORG_ID))
        exprs["tax_type"] = last(relative(TAX_TYPE))
        exprs["tax_id"] = last(relative(TAX_ID))
    parsed = F.transform(frags, lambda f: xpath_fields(f, exprs))
    names = (["organization_id"] if with_ids else []) + ["organization_name", *ADDRESS_ORDER]
    names += ["tax_type", "tax_id"] if with_ids else []

    # One left fold builds the structs and carries the organisation name, so
    # each role is parsed once and the array is walked once.
    def step_role(st, x):
        s = unpack(x, exprs)
        org = F.when(s["_has_org"] == "true", s["_org"]).otherwise(st["org"] if carry_forward else F.lit(""))
        zip_code = F.when(s["_has_postal"] == "true", postal_code(s["_part1"], s["_part2"])).otherwise(F.lit(""))
        vals = {"organization_name": org, "zip": zip_code}
        row = F.struct(*[(vals[n] if n in vals else s[n]).alias(n) for n in names])
        return F.struct(org.alias("org"), F.concat(st["acc"], F.array(row)).alias("acc"))

    init = F.struct(F.lit("").alias("org"), F.array().cast(_struct_ddl(names)).alias("acc"))
    return F.aggregate(parsed, init, step_role, lambda st: st["acc"])


def role_count(payload: Column) -> Column:
    return F.xpath_int(payload, F.lit(f"count({xp(ROLE)})"))


def role_source_ids(items: Column) -> Column:
    """Every ``OtherID`` under a role's ``hCPRoleIDObj``, in document order.

    ``items`` are the prepared ``role_ids`` fragments of :data:`CUTS`, each
    tagged with its role's ordinal.  Returns
    ``array<struct<role_pos, name, value, eff_start_date, has_eff_date>>``;
    fields are the first child of their name, NULL when absent.
    """
    exprs = {
        "_name?": exists(relative("/name")),
        "name": first(relative("/name")),
        "_value?": exists(relative("/value")),
        "value": first(relative("/value")),
        "_eff_start_date?": exists(relative("/EffDate/effStartDate")),
        "eff_start_date": first(relative("/EffDate/effStartDate")),
        "has_eff_date": exists(relative("/EffDate")),
    }

    parsed = F.transform(items, lambda it: F.struct(it["grp"].alias("grp"), xpath_fields(it["xml"], exprs).alias("x")))

    def one(it):
        s = unpack(it["x"], exprs)
        return F.struct(
            it["grp"].alias("role_pos"),
            *[F.when(s[f"_{k}?"] == "true", s[k]).alias(k) for k in ("name", "value", "eff_start_date")],
            (s["has_eff_date"] == "true").alias("has_eff_date"),
        )

    return F.transform(parsed, one)


# Fragment shapes: the element name after '<'; an empty element; a leaf whose
# content has no markup, entity reference or carriage return (so its text
# needs no parsing), with no quotes in the start tag.
_TAG_NAME = r"^<([^\s/>]+)"
_EMPTY_LEAF = r"^<[^>\"']*/>$"
_PLAIN_LEAF = r"^<[^>\"']*>([^<&\r]*)</[^>]*>$"


def current_source_keys(items: Column) -> Column:
    """The current identifier of each tracked source, as the role walk picks it.

    Walks, in document order, the children of every ``OtherID`` under a
    role's ``hCPRoleIDObj``.  A ``name`` child sets the source, which carries
    over to later identifiers and roles; a ``value`` child sets the code and
    an ``EffDate`` child's last ``effStartDate`` the date, both reset at each
    identifier.  At each ``EffDate`` the (code, date) replaces the source's
    best when that best has an empty date or an earlier one (text order).
    ``items`` are the prepared ``role_id_parts`` fragments of :data:`CUTS`
    (each child of each identifier, tagged with the identifier's ordinal).
    Returns ``array<struct<key_chain, key_value>>`` with PULSE before NDB and
    only sources whose final code is not empty.
    """
    exprs = {
        "_has_start": exists(relative("/effStartDate")),
        "start": last(relative("/effStartDate")),
    }

    def child(it):
        frag = it["xml"]
        kind = F.regexp_extract(frag, _TAG_NAME, 1)
        # A leaf with plain text needs no parse: its string value is exactly
        # the characters between its tags.  Anything else goes to XPath.
        text = (
            F.when(frag.rlike(_EMPTY_LEAF), F.lit(""))
            .when(frag.rlike(_PLAIN_LEAF), F.regexp_extract(frag, _PLAIN_LEAF, 1))
            .otherwise(F.xpath_string(frag, F.lit("string(/*)")))
        )
        eff = F.when(kind == "EffDate", xpath_fields(frag, exprs))
        return F.struct(it["grp"].alias("grp"), kind.alias("kind"), text.alias("text"), eff.alias("eff"))

    kids = F.transform(items, child)
    empty = F.lit("")
    init = F.struct(
        F.lit(0).alias("grp"), empty.alias("src"), empty.alias("code"), empty.alias("date"),
        empty.alias("mpin_code"), empty.alias("mpin_date"), empty.alias("pulse_code"), empty.alias("pulse_date"),
    )

    def walk(st, it):
        x = unpack(it["eff"], exprs)
        fresh = it["grp"] != st["grp"]
        code0 = F.when(fresh, empty).otherwise(st["code"])
        date0 = F.when(fresh, empty).otherwise(st["date"])
        kind = it["kind"]
        src = F.when(kind == "name", it["text"]).otherwise(st["src"])
        code = F.when(kind == "value", it["text"]).otherwise(code0)
        date = F.when((kind == "EffDate") & (x["_has_start"] == "true"), x["start"]).otherwise(date0)
        at_eff = kind == "EffDate"

        def better(best_date):
            return at_eff & ((best_date == "") | (date > best_date))

        take_m = better(st["mpin_date"]) & (src == "MPIN")
        take_p = better(st["pulse_date"]) & (src == "PULSE PROV CODE")
        return F.struct(
            it["grp"].alias("grp"), src.alias("src"), code.alias("code"), date.alias("date"),
            F.when(take_m, code).otherwise(st["mpin_code"]).alias("mpin_code"),
            F.when(take_m, date).otherwise(st["mpin_date"]).alias("mpin_date"),
            F.when(take_p, code).otherwise(st["pulse_code"]).alias("pulse_code"),
            F.when(take_p, date).otherwise(st["pulse_date"]).alias("pulse_date"),
        )

    def finish(st):
        pulse = F.struct(F.lit(CURRENT_SOURCES["PULSE PROV CODE"]).alias("key_chain"), st["pulse_code"].alias("key_value"))
        ndb = F.struct(F.lit(CURRENT_SOURCES["MPIN"]).alias("key_chain"), st["mpin_code"].alias("key_value"))
        return F.filter(F.array(pulse, ndb), lambda k: k["key_value"] != "")

    return F.aggregate(kids, init, walk, finish)


# Fields of an identifier, by their path below it.
IDENTIFIER_FIELDS = {
    "sourcename": "/name",
    "sourceid": "/value",
    "neweffstrtdate": "/EffDate/effStartDate",
    "neweffenddate": "/EffDate/effCancelDate",
}
CARRIED_ROLE_FIELDS = {"organization_name": ORG_NAME}


def own_values(df: DataFrame, frags: str, name: str, paths: dict[str, str]) -> DataFrame:
    """``row_key``, ``list``, ``pos``, ``field`` and ``value`` of each item of a fragment column.

    ``value`` is the item's own last element on the field's path, NULL if it has none.
    """
    exprs = {}
    for k, p in paths.items():
        exprs[f"_{k}?"] = exists(relative(p))
        exprs[k] = last(relative(p))
    items = df.select("row_key", F.posexplode(frags).alias("at", "xml")).select("row_key", "at", xpath_fields(F.col("xml"), exprs).alias("_x"))
    x = unpack(F.col("_x"), exprs)
    fields = F.array(*[F.struct(F.lit(k).alias("field"), F.when(x[f"_{k}?"] == "true", x[k]).alias("value")) for k in paths])
    return items.select("row_key", F.lit(name).alias("list"), (F.col("at") + 1).cast("int").alias("pos"), F.inline(fields))


def identifier_history(frags: Column, carry_forward: bool = True) -> Column:
    """Every ``otherID`` under ``PRO//hCPIDObj``, in document order.

    Fields are the last child of their name (``EffDate/effStartDate`` and
    ``EffDate/effCancelDate`` across all ``EffDate`` children).  A field the
    identifier lacks is carried from the previous identifier, '' before any
    and '' always without ``carry_forward``.
    ``array<struct<sourcename, sourceid, neweffstrtdate, neweffenddate>>``.
    """
    paths = IDENTIFIER_FIELDS
    exprs = {}
    for k, p in paths.items():
        exprs[f"_{k}?"] = exists(relative(p))
        exprs[k] = last(relative(p))
    parsed = F.transform(frags, lambda f: xpath_fields(f, exprs))

    def step_id(st, x):
        s = unpack(x, exprs)
        cur = F.struct(*[F.when(s[f"_{k}?"] == "true", s[k]).otherwise(st["cur"][k] if carry_forward else F.lit("")).alias(k) for k in paths])
        return F.struct(cur.alias("cur"), F.concat(st["acc"], F.array(cur)).alias("acc"))

    init = F.struct(
        F.struct(*[F.lit("").alias(k) for k in paths]).alias("cur"),
        F.array().cast(_struct_ddl(paths)).alias("acc"),
    )
    return F.aggregate(parsed, init, step_id, lambda st: st["acc"])
