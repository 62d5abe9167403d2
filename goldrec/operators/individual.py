"""Extraction rules for individual (person) records.

Every rule reads a payload column prepared by
:func:`goldrec.functions.xml.prepared` (checked, element prefixes removed).  Elements match by local
name, case-sensitively; a value is all text inside an element, untrimmed.
Scalars come from one ``xpath_string`` call; repeated blocks are cut into
fragments (see :mod:`goldrec.functions.xml`) and read one by one inside a
higher-order function, so nothing leaves the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldrec.functions.text import date_or_sentinel
from goldrec.functions.xml import exists, first, last, relative, step, tagged, unpack, xp, xpath_fields

NAME_BLOCK = "//TCRMPersonNameBObj"
ID_BLOCK = "//TCRMPartyIdentificationBObj"
ADDRESS_BLOCK = "//TCRMPartyAddressBObj"
KEY_BLOCK = "//TCRMAdminContEquivBObj"

# Tag values that qualify a block.
PREFERRED = "Preferred"
SSN_KIND = "Social Security Number"
MAILING = "Mailing"

CORE = ("entity_id", "first_name", "middle_name", "last_name", "birth_date", "ssn")

# Output column -> child element of an address, in output order.
ADDRESS_FIELDS = {
    "address_line_1": "AddressLineOne",
    "address_line_2": "AddressLineTwo",
    "city": "City",
    "zip": "ZipPostalCode",
    "state": "ProvinceStateValue",
    "county": "CountyCode",
    "country": "CountryValue",
    "latitude": "LatitudeDegrees",
    "longitude": "LongitudeDegrees",
}

NAME_FIELDS = {"first_name": "GivenNameOne", "middle_name": "GivenNameTwo", "last_name": "LastName"}


def _preferred(field: str) -> str:
    return last(tagged(xp(NAME_BLOCK), field, "NameUsageValue", PREFERRED))


def _ssn() -> str:
    return last(tagged(xp(ID_BLOCK), "IdentificationNumber", "IdentificationValue", SSN_KIND))


def _mailing(field: str) -> str:
    blocks = tagged(xp(ADDRESS_BLOCK), "TCRMAddressBObj", "AddressUsageValue", MAILING)
    return last(f"{blocks}/{step(field)}")


def _field_exprs(name: str) -> dict[str, str]:
    if name == "entity_id":
        return {"_has_id": exists(xp("//EntityId")), "_id": first(xp("//EntityId"))}
    if name in NAME_FIELDS:
        return {name: _preferred(NAME_FIELDS[name])}
    if name == "birth_date":
        return {"_has_bd": exists(xp("//BirthDate")), "_bd": first(xp("//BirthDate"))}
    if name == "birth_date_text":
        return {"_has_bt": exists(xp("//BirthDate")), "_bt": first(xp("//BirthDate"))}
    if name == "ssn":
        return {"ssn": _ssn()}
    if name in ADDRESS_FIELDS:
        return {name: _mailing(ADDRESS_FIELDS[name])}
    raise ValueError(f"unknown individual field: {name}")


def _field_value(x: Column, name: str) -> Column:
    if name == "entity_id":
        return F.when(x["_has_id"] == "true", x["_id"]).otherwise(F.lit("NA"))
    if name == "birth_date":
        return date_or_sentinel(F.when(x["_has_bd"] == "true", x["_bd"]))
    if name == "birth_date_text":
        return F.when(x["_has_bt"] == "true", x["_bt"])
    return x[name]


def with_fields(df: DataFrame, fields=CORE, payload: str = "payload") -> DataFrame:
    """Replace the payload column by extracted individual fields.

    ``fields`` is any selection of :data:`CORE` and :data:`ADDRESS_FIELDS`:

    * ``entity_id``: first ``//EntityId``, 'NA' when absent ('' when empty);
    * ``first_name``, ``middle_name``, ``last_name``: each separately from the
      last ``GivenNameOne`` / ``GivenNameTwo`` / ``LastName`` child of a name
      block whose nearest earlier ``NameUsageValue`` sibling is 'Preferred';
    * ``birth_date``: the first ``//BirthDate`` cut to ten characters, else
      '2999-01-01';
    * ``birth_date_text``: the whole first ``//BirthDate``, NULL when absent;
    * ``ssn``: the last ``IdentificationNumber`` tagged 'Social Security
      Number' the same way;
    * address fields: the last such child of a ``TCRMAddressBObj`` tagged
      'Mailing' by its nearest earlier ``AddressUsageValue`` sibling.

    All fields come from one XPath evaluation per row, held in its own
    projection and read from there.
    """
    exprs: dict[str, str] = {}
    for f in fields:
        exprs.update(_field_exprs(f))
    keep = [c for c in df.columns if c != payload]
    tmp = df.select(*keep, xpath_fields(F.col(payload), exprs).alias("_x"))
    x = unpack(F.col("_x"), exprs)
    return tmp.select(*keep, *[_field_value(x, f).alias(f) for f in fields])


def _opt(s: Column, name: str) -> Column:
    """A child's text, or NULL when the child is absent."""
    return F.when(s[f"_{name}?"] == "true", s[name])


# Repeated blocks, as (path, group) pairs for :func:`goldrec.operators.payload.record_payloads`.
CUTS = {"keys": (KEY_BLOCK, None), "names": (NAME_BLOCK, None), "addresses": (ADDRESS_BLOCK, None)}


def key_blocks(frags: Column) -> Column:
    """``array<struct<admin_system, admin_party_id>>`` of source-key blocks.

    One item per ``//TCRMAdminContEquivBObj`` with at least one child node
    (text counts), in document order; each field is the text of the block's
    last ``AdminSystemValue`` / ``AdminPartyId`` child, NULL when absent.
    ``frags`` holds the prepared ``//TCRMAdminContEquivBObj`` fragments.
    """
    fields = {
        "_node": exists("/*/node()"),
        "_admin_system?": exists(relative("/AdminSystemValue")),
        "admin_system": last(relative("/AdminSystemValue")),
        "_admin_party_id?": exists(relative("/AdminPartyId")),
        "admin_party_id": last(relative("/AdminPartyId")),
    }
    parsed = F.transform(frags, lambda f: xpath_fields(f, fields))
    named = F.transform(parsed, lambda x: unpack(x, fields))
    kept = F.filter(named, lambda s: s["_node"] == "true")
    return F.transform(
        kept,
        lambda s: F.struct(_opt(s, "admin_system").alias("admin_system"), _opt(s, "admin_party_id").alias("admin_party_id")),
    )


def key_chain_text(blocks: Column) -> Column:
    """``system:id,system:id`` in document order; '' when two characters or fewer."""
    pairs = F.transform(
        blocks,
        lambda b: F.concat(F.coalesce(b["admin_system"], F.lit("")), F.lit(":"), F.coalesce(b["admin_party_id"], F.lit(""))),
    )
    joined = F.array_join(pairs, ",")
    return F.when(F.length(joined) <= 2, F.lit("")).otherwise(joined)


def name_blocks(frags: Column) -> Column:
    """``array<struct<usage, given_name_one, given_name_two, last_name>>``.

    One item per ``//TCRMPersonNameBObj`` in document order; each field is the
    first child of that name, NULL when absent, '' when empty.
    """
    kids = {"usage": "NameUsageValue", "given_name_one": "GivenNameOne",
            "given_name_two": "GivenNameTwo", "last_name": "LastName"}
    return _block_fields(frags, {k: f"/{v}" for k, v in kids.items()})


def address_blocks(frags: Column) -> Column:
    """One item per ``//TCRMPartyAddressBObj``: usage tag and address fields.

    ``usage`` is the first ``AddressUsageValue`` child; the other fields come
    from the first child of their name inside the first ``TCRMAddressBObj``
    child.  NULL when absent, '' when empty.
    """
    paths = {"usage": "/AddressUsageValue"}
    for k, v in ADDRESS_FIELDS.items():
        paths[k] = f"/TCRMAddressBObj[1]/{v}"
    return _block_fields(frags, paths)


def _first_rel(path: str) -> tuple[str, str]:
    """XPath (exists, first) for a fragment path that may hold ``[1]`` steps."""
    parts = []
    for seg in path.strip("/").split("/"):
        if seg.endswith("[1]"):
            parts.append(step(seg[:-3]) + "[1]")
        else:
            parts.append(step(seg))
    p = "/*/" + "/".join(parts)
    return exists(p), first(p)


def _block_fields(frags: Column, paths: dict[str, str]) -> Column:
    exprs = {}
    for k, p in paths.items():
        e, v = _first_rel(p)
        exprs[f"_{k}?"] = e
        exprs[k] = v
    parsed = F.transform(frags, lambda f: xpath_fields(f, exprs))

    def build(x):
        s = unpack(x, exprs)
        return F.struct(*[_opt(s, k).alias(k) for k in paths])

    return F.transform(parsed, build)
