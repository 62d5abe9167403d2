"""The directory of organisations, against the provider jobs it is defined by."""

from collections import Counter, defaultdict

from goldrec.plans import organizations, provider


def test_directory_against_role_rows(spark, odd_dir, scratch):
    rows = defaultdict(dict)
    for job in (provider.provider_role_organizations, provider.provider_role_tax_ids, provider.provider_role_locations):
        for r in job(spark, odd_dir).collect():
            rows[r.row_key, r.role_pos] |= r.asDict()
    # Names taken from an earlier role don't count; that job numbers roles from the first as well.
    for r in provider.provider_inherited_values(spark, odd_dir).where("list = 'address'").collect():
        rows[r.row_key, r.pos]["organization_name"] = ""
    alive = {r.row_key for r in provider.records(spark, odd_dir).where("status IS NULL OR status <> 'Deleted'").collect()}
    by_id = defaultdict(list)
    for r in rows.values():
        if r["organization_id"] and r["row_key"] in alive:
            by_id[r["organization_id"]].append(r)
    want, roster = {}, set()
    for i, own in by_id.items():
        names = Counter(r["organization_name"] for r in own if r["organization_name"])
        places = {tuple(r[f] for f in organizations.LOCATION) for r in own} - {("",) * 5}
        keys = {r["row_key"] for r in own}
        taxes = {r["tax_id"] for r in own if r["tax_id"] and r["tax_type"] != "SSN"}
        want[i] = (min(names, key=lambda n: (-names[n], n.encode()), default=None), len(names), sorted(taxes, key=str.encode), len(keys), len(places))
        roster |= {(i, k) for k in keys}
    counts = organizations.run_organization_directory(spark, odd_dir, f"{scratch}/out")
    got = {r[0]: tuple(r[1:]) for r in spark.read.parquet(f"{scratch}/out/organizations").collect()}
    assert got == want and counts == {"organizations": len(want), "roster": len(roster)}
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/out/roster").collect()} == roster
