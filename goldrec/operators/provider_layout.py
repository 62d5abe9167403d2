"""Provider records read in one parse, for documents that keep to the usual layout.

Spark's ``from_xml`` reads a whole document at once, where XPath parses it anew
for every few fields.  But it only finds elements at declared places, and takes
names in any letter case.  :func:`fits` tells from a document's tags whether it
holds the elements in question at those places only, so that both routes must
agree.  Any other document goes the way of :mod:`goldrec.operators.provider`.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from goldrec.operators.provider import ADDRESS_ORDER, IDENTIFIER_FIELDS, LOC, LOCATION_FIELDS, ORG_ID, ORG_NAME, TAX_ID, TAX_TYPE

# Below the root ProvMasterMsg.  Groups and leaves are lists where the rules look at each of several.
LAYOUT = """body struct<provider: struct<
    providerIDObj: struct<enterpriseID: struct<value: array<string>>>,
    professional: struct<
        name: struct<firstName: string, middleName: string, lastName: string>, dateOfBirth: string,
        hCPIDObj: struct<ssn: struct<value: array<string>>, nonValidatedNPI: struct<value: array<string>>,
            otherID: array<struct<name: string, value: string, EffDate: array<struct<effStartDate: string, effCancelDate: string>>>>>,
        hCPRole: array<struct<
            ServiceProviderIDObj: array<struct<
                taxID: array<struct<name: string, value: string>>,
                relationshipOwner: array<struct<
                    realtedTINOwner: array<struct<organizationId: array<struct<value: string>>>>,
                    relatedSPOwner: array<struct<organizationNames: array<struct<name: string>>>>>>>>,
            serviceProviderPracticeLocation: array<struct<
                locationName: string, city: string, state: string, countyCode: string,
                postalCode: array<struct<part1: string, part2: string>>,
                latLong: array<struct<lat: string, `long`: string>>, country: array<struct<code: string>>>>>>>>>"""

# Elements that the rules find at any depth; in a fitting document each stands at its declared place.
ANYWHERE = ("body", "provider", "providerIDObj", "enterpriseID", "professional", "firstName", "middleName", "lastName", "dateOfBirth",
            "hCPIDObj", "ssn", "nonValidatedNPI", "hCPRole", "otherID")
# Element names of the layout; OtherID is another element, which only counts where otherID may stand.
NAMES = sorted({w for w in "".join(c if c.isalnum() else " " for c in LAYOUT).split() if w not in ("struct", "array", "string", "otherID")})
ROOT = r"\A\s*(<\?xml[^>]*\?>\s*)?<ProvMasterMsg[\s>]"
# Comments, CDATA, instructions, and names that differ from the layout's in letter case.
UNUSUAL = rf"<(?:!|\?(?!xml\s)|(?!/|(?:{'|'.join(NAMES)})[\s/>])(?i:{'|'.join(NAMES)})[\s/>])"


PROVIDER = "body.provider"
PRO = PROVIDER + ".professional"
IDENTITY_FIELDS = {
    "entity_id": PROVIDER + ".providerIDObj.enterpriseID.value[0]", "first_name": PRO + ".name.firstName", "middle_name": PRO + ".name.middleName",
    "last_name": PRO + ".name.lastName", "birth_date": PRO + ".dateOfBirth", "ssn": PRO + ".hCPIDObj.ssn.value[0]",
    "npi_id": PRO + ".hCPIDObj.nonValidatedNPI.value[0]",
}


# Expressions are SQL texts, which Spark parses at once; as Column objects they would take seconds to put together.


def fits(payload: str, x: str) -> Column:
    """Whether the rules of any depth find the same in the column ``payload`` as in ``x``, the struct that :data:`LAYOUT` gives of it."""
    single = ["body", PROVIDER, PROVIDER + ".providerIDObj", PRO, PRO + ".hCPIDObj", *IDENTITY_FIELDS.values()]
    found = [f"int({x}.{path} IS NOT NULL)" for path in single]
    found += [f"coalesce(size({x}.{path}), 0)" for path in (PRO + ".hCPRole", PRO + ".hCPIDObj.otherID")]
    tags = F.regexp_count(payload, F.lit(rf"<(?:{'|'.join(ANYWHERE)})[\s/>]"))
    usual = F.col(payload).rlike(ROOT) & ~F.col(payload).rlike(UNUSUAL)
    return F.coalesce(usual & (tags == F.expr(" + ".join(found))), F.lit(False))


def _last(item: str, path: str) -> str:
    """Last element on a path of child steps below a struct; NULL if there is none."""
    *groups, leaf = (f"`{step}`" for step in path.strip("/").split("/"))
    for i, step in enumerate(groups):
        item = f"flatten(array_compact({item}.{step}))" if i else f"{item}.{step}"
    return f"try_element_at(array_compact({item}.{leaf}), -1)" if groups else f"{item}.{leaf}"


def _struct(fields: dict[str, str]) -> str:
    return f"named_struct({', '.join(f"'{name}', {value}" for name, value in fields.items())})"


def _filled(items: str, fields: Iterable[str], carried: Collection[str]) -> str:
    """Structs without NULLs: the ``carried`` fields come from the struct before, others are ''."""
    none = f"CAST(array() AS array<struct<{','.join(f'{f}:string' for f in fields)}>>)"
    row = _struct({f: f"coalesce(item.{f}, {f'try_element_at(done, -1).{f}, ' if f in carried else ''}'')" for f in fields})
    return f"coalesce(aggregate({items}, {none}, (done, item) -> array_append(done, {row})), {none})"


def golden_record(x: str, carry_forward: bool = True) -> Column:
    """Struct of the full nested record, like :func:`goldrec.plans.provider.golden_records` gives it."""
    order = ["organization_id", "organization_name", *ADDRESS_ORDER, "tax_type", "tax_id"]
    paths = {"organization_id": ORG_ID, "organization_name": ORG_NAME, "tax_type": TAX_TYPE, "tax_id": TAX_ID}
    role = {k: _last("r", p) for k, p in (paths | {k: LOC + p for k, p in LOCATION_FIELDS.items()}).items()}
    part1, part2 = (f"coalesce({_last('r', f'{LOC}/postalCode/{p}')}, '')" for p in ("part1", "part2"))
    postal = f"size(flatten(array_compact(r.{LOC.strip('/')}.postalCode))) > 0"
    role["zip"] = f"CASE WHEN {postal} THEN concat({part1}, '-', {part2}) END"
    roles = f"transform({x}.{PRO}.hCPRole, r -> {_struct(role)})"
    ids = f"transform({x}.{PRO}.hCPIDObj.otherID, i -> {_struct({k: _last('i', p) for k, p in IDENTIFIER_FIELDS.items()})})"
    record = {k: f"coalesce({x}.{p}, '{'NA' if k == 'entity_id' else ''}')" for k, p in IDENTITY_FIELDS.items()}
    record["address"] = f"reverse({_filled(roles, order, ('organization_name',) if carry_forward else ())})"
    record["key_chain"] = f"reverse({_filled(ids, IDENTIFIER_FIELDS, IDENTIFIER_FIELDS if carry_forward else ())})"
    return F.expr(_struct(record))
