"""Hand-made documents and cells with their expected results.

All values below are made up for the tests.
"""

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from goldrec.functions.xml import prepared, prepared_fragments, scanned, scanner
from goldrec.functions.xmlscan import cut_elements, is_well_formed
from goldrec.operators import individual as ind
from goldrec.operators import provider as prov
from goldrec.operators.cells import drop_deleted, latest_cells
from goldrec.operators.payload import record_payloads, usable
from goldrec.plans import individual as iplan
from goldrec.plans import provider as pplan
from goldrec.sources.cells import key_range, time_range

CELL_DDL = "row_key string, family string, qualifier string, ts bigint, value binary"

I1 = """<Party>
  <EntityId>E1</EntityId>
  <BirthDate>1980-02-03 00:00:00.0</BirthDate>
  <TCRMPersonNameBObj><NameUsageValue>Preferred</NameUsageValue><GivenNameOne>Al</GivenNameOne><GivenNameTwo>Q</GivenNameTwo><LastName>Doe</LastName></TCRMPersonNameBObj>
  <TCRMPersonNameBObj><NameUsageValue>Preferred</NameUsageValue><GivenNameOne>Alex</GivenNameOne></TCRMPersonNameBObj>
  <TCRMPersonNameBObj><NameUsageValue>Legal</NameUsageValue><GivenNameOne>Alexis</GivenNameOne><LastName>Old</LastName></TCRMPersonNameBObj>
  <TCRMPartyIdentificationBObj><IdentificationValue>Social Security Number</IdentificationValue><IdentificationNumber>000-00-0001</IdentificationNumber></TCRMPartyIdentificationBObj>
  <TCRMPartyIdentificationBObj><IdentificationValue>Passport</IdentificationValue><IdentificationNumber>X9</IdentificationNumber></TCRMPartyIdentificationBObj>
  <TCRMPartyAddressBObj><AddressUsageValue>Mailing</AddressUsageValue>
    <TCRMAddressBObj><AddressLineOne>1 Main St</AddressLineOne><AddressLineTwo>Unit 2</AddressLineTwo><City>Springfield</City><ZipPostalCode>00001</ZipPostalCode><ProvinceStateValue>ZZ</ProvinceStateValue><CountyCode>001</CountyCode><CountryValue>Freedonia</CountryValue><LatitudeDegrees>1.5</LatitudeDegrees><LongitudeDegrees>-2.5</LongitudeDegrees></TCRMAddressBObj>
  </TCRMPartyAddressBObj>
  <TCRMPartyAddressBObj><AddressUsageValue>Billing</AddressUsageValue><TCRMAddressBObj><City>Elsewhere</City></TCRMAddressBObj></TCRMPartyAddressBObj>
  <TCRMAdminContEquivBObj><AdminSystemValue>SYSA</AdminSystemValue><AdminPartyId>1</AdminPartyId></TCRMAdminContEquivBObj>
  <TCRMAdminContEquivBObj><AdminPartyId>2</AdminPartyId><AdminSystemValue>SYSB</AdminSystemValue></TCRMAdminContEquivBObj>
</Party>"""
I2 = "<Party/>"
I3 = """<Party><EntityId/><BirthDate>1980-2-3</BirthDate>
  <TCRMPersonNameBObj><GivenNameOne>Early</GivenNameOne><NameUsageValue>Preferred</NameUsageValue><LastName>Late</LastName></TCRMPersonNameBObj>
  <TCRMPartyIdentificationBObj><IdentificationNumber>000-00-0003</IdentificationNumber><IdentificationValue>Social Security Number</IdentificationValue></TCRMPartyIdentificationBObj>
</Party>"""
I4 = "<a><b><EntityId> E4 </EntityId></b><EntityId>E5</EntityId><BirthDate>12:34,5678X</BirthDate></a>"

V1 = """<msg:ProvMasterMsg xmlns:msg="urn:example:msg" xmlns:demo="urn:example:demo" xmlns:pdemo="urn:example:pdemo">
<msg:body><msg:provider>
  <msg:providerIDObj><msg:enterpriseID><value>V1</value></msg:enterpriseID></msg:providerIDObj>
  <msg:professional>
    <demo:name><demo:firstName>Sam</demo:firstName><demo:middleName>T</demo:middleName><demo:lastName>Roe</demo:lastName></demo:name>
    <demo:dateOfBirth>1970-05-06</demo:dateOfBirth>
    <hCPIDObj>
      <ssn><value>000-00-0001</value></ssn>
      <nonValidatedNPI><value>N1</value></nonValidatedNPI>
      <otherID><name>SRC1</name><value>A1</value><EffDate><effStartDate>2010-01-01</effStartDate><effCancelDate>2011-01-01</effCancelDate></EffDate></otherID>
      <otherID><name>SRC2</name><value>B2</value><EffDate><effStartDate>2012-01-01</effStartDate></EffDate></otherID>
    </hCPIDObj>
    <msg:hCPRole>
      <pdemo:ServiceProviderIDObj>
        <pdemo:taxID><name>SSN</name><value>000-00-0002</value></pdemo:taxID>
        <relationshipOwner>
          <realtedTINOwner><organizationId><value>O1</value></organizationId></realtedTINOwner>
          <relatedSPOwner><organizationNames><name>Alpha Clinic</name></organizationNames></relatedSPOwner>
        </relationshipOwner>
      </pdemo:ServiceProviderIDObj>
      <serviceProviderPracticeLocation>
        <locationName>1 Main St</locationName><city>Springfield</city><state>ZZ</state><countyCode>001</countyCode>
        <postalCode><part1>00001</part1><part2>1111</part2></postalCode>
        <latLong><lat>1.5</lat><long>-2.5</long></latLong><country><code>FD</code></country>
      </serviceProviderPracticeLocation>
      <hCPRoleIDObj>
        <OtherID><name>MPIN</name><value>M1</value><EffDate><effStartDate>2015-01-01</effStartDate></EffDate></OtherID>
        <OtherID><name>PULSE PROV CODE</name><value>C1</value><EffDate><effStartDate>2016-01-01</effStartDate></EffDate></OtherID>
      </hCPRoleIDObj>
    </msg:hCPRole>
    <msg:hCPRole>
      <pdemo:ServiceProviderIDObj><pdemo:taxID><name>TIN</name><value>00-0000009</value></pdemo:taxID></pdemo:ServiceProviderIDObj>
      <serviceProviderPracticeLocation><locationName>2 Side St</locationName><city>Shelbyville</city><postalCode><part1>00002</part1></postalCode></serviceProviderPracticeLocation>
      <hCPRoleIDObj>
        <OtherID><name>MPIN</name><value>M2</value><EffDate><effStartDate>2017-01-01</effStartDate></EffDate></OtherID>
        <OtherID><name>MPIN</name><value>M3</value><EffDate><effStartDate>2017-01-01</effStartDate></EffDate></OtherID>
      </hCPRoleIDObj>
    </msg:hCPRole>
    <msg:hCPRole/>
  </msg:professional>
</msg:provider></msg:body>
</msg:ProvMasterMsg>"""
V2 = "<ProvMasterMsg/>"


def docs(spark, *texts, cuts=None):
    """Usable payloads (and cut fragments) as the jobs hand them to the extractors."""
    raw = spark.createDataFrame([(f"k{i}", t) for i, t in enumerate(texts, 1)], "row_key string, payload string")
    ok = F.lit(True)
    extra = [
        prepared_fragments(scanned(F.col("payload"), {"x": (path, group)})["x"], ok, group is not None).alias(f"cut_{name}")
        for name, (path, group) in (cuts or {}).items()
    ]
    return raw.select("row_key", prepared(F.col("payload"), ok).alias("payload"), *extra)


def test_cells_latest_and_ranges(spark):
    cells = spark.createDataFrame([
        ("k1", "ri", "rawXml", 100, b"old"), ("k1", "ri", "rawXml", 200, b"new"),
        ("k1", "ri", "status", 100, b"Active"), ("k2", "ri", "rawXml", 150, b"x"),
        ("k2", "ri", "status", 150, b"Deleted"), ("k3", "ri", "rawXml", 100, b"y"),
        ("k4", "zz", "rawXml", 100, b"other"),
    ], CELL_DDL)
    got = sorted(tuple(r) for r in latest_cells(cells, ["status", "rawXml"]).collect())
    assert got == [("k1", "Active", "new"), ("k2", "Deleted", "x"), ("k3", None, "y")]
    got = sorted(tuple(r) for r in latest_cells(time_range(cells, 100, 200), ["status", "rawXml"]).collect())
    assert got == [("k1", "Active", "old"), ("k2", "Deleted", "x"), ("k3", None, "y")]
    kept = sorted(r.row_key for r in drop_deleted(latest_cells(cells, ["status", "rawXml"])).collect())
    assert kept == ["k1", "k3"]
    keys = ["09", "1", "10", "1000000000", "11", "110900229", "110900230", "12", "2"]
    kd = spark.createDataFrame([(k, "ri", "status", 1, b"") for k in keys], CELL_DDL)
    assert sorted(r.row_key for r in key_range(kd, "1", "110900230").collect()) == [
        "1", "10", "1000000000", "11", "110900229"]


def test_individual_golden_lines(spark):
    df = ind.with_fields(docs(spark, I1, I2, I3, I4), ind.CORE)
    got = {r.row_key: "|".join(r[c] for c in ind.CORE) for r in df.collect()}
    assert got == {
        "k1": "E1|Alex|Q|Doe|1980-02-03|000-00-0001",
        "k2": "NA||||2999-01-01|",
        "k3": "|||Late|2999-01-01|",
        "k4": " E4 ||||12:34,5678|",
    }
    full = iplan.full_lines(docs(spark, I1, cuts=ind.CUTS)).first().line
    assert full == "E1|Alex|Q|Doe|1980-02-03|000-00-0001|1 Main St|Unit 2|Springfield|00001|ZZ|001|Freedonia|1.5|-2.5|SYSA:1,SYSB:2"


def test_key_chain_rules(spark):
    # Made-up blocks: empty, one field missing, neither field, fields reversed.
    doc = ("<r><TCRMAdminContEquivBObj/><TCRMAdminContEquivBObj><AdminPartyId>7</AdminPartyId></TCRMAdminContEquivBObj>"
           "<TCRMAdminContEquivBObj><x/></TCRMAdminContEquivBObj></r>")
    short = "<r><TCRMAdminContEquivBObj><AdminSystemValue>A</AdminSystemValue></TCRMAdminContEquivBObj></r>"
    df = docs(spark, doc, short, "<r/>", cuts=ind.CUTS).select(
        "row_key", ind.key_chain_text(ind.key_blocks(F.col("cut_keys"))).alias("k"))
    assert {r.row_key: r.k for r in df.collect()} == {"k1": ":7,:", "k2": "", "k3": ""}


def test_provider_golden(spark):
    lines = pplan.snapshot_lines(docs(spark, V1, V2))
    assert {r.row_key: r.line for r in lines.collect()} == {
        "k1": "V1|Sam|T|Roe|1970-05-06|000-00-0001|2 Side St|Shelbyville|00002-1111|ZZ|001|FD|1.5|-2.5",
        "k2": "NA||||||||-|||||",
    }
    recs = {r.row_key: r for r in pplan.golden_records(docs(spark, V1, V2, cuts=prov.CUTS)).collect()}
    v1 = recs["k1"]
    assert v1.npi_id == "N1"
    addr = [tuple(a) for a in v1.address]
    assert addr == [
        ("", "Alpha Clinic", "", "", "", "", "", "", "", "", "", ""),
        ("", "Alpha Clinic", "2 Side St", "Shelbyville", "00002-", "", "", "", "", "", "TIN", "00-0000009"),
        ("O1", "Alpha Clinic", "1 Main St", "Springfield", "00001-1111", "ZZ", "001", "FD", "1.5", "-2.5", "SSN",
         "000-00-0002"),
    ]
    assert [tuple(k) for k in v1.key_chain] == [
        ("SRC2", "B2", "2012-01-01", "2011-01-01"), ("SRC1", "A1", "2010-01-01", "2011-01-01")]
    assert recs["k2"].address == [] and recs["k2"].key_chain == [] and recs["k2"].entity_id == "NA"
    keys = {r.row_key: [tuple(k) for k in r.key_chain] for r in pplan.current_keys(docs(spark, V1, V2, cuts=prov.CUTS)).collect()}
    assert keys == {"k1": [("PULSE", "C1"), ("NDB", "M2")], "k2": []}


def test_file_lines_golden(spark):
    one_line = V1.replace("\n", "")
    lines = spark.createDataFrame([("\t" + one_line + " \x00",), (V2,), ("   ",), ("<a><b></a>",)], "line string")
    assert sorted(r.line for r in pplan.file_lines(lines).collect()) == sorted(
        ["V1|Sam|T|Roe|1970-05-06|000-00-0002", "NA|||||"])


def _walk(spark, candidates):
    """Current MPIN code for one role holding the given (code, start) candidates."""
    ids = "".join(
        f"<OtherID><name>MPIN</name><value>{c}</value><EffDate><effStartDate>{s}</effStartDate></EffDate></OtherID>"
        for c, s in candidates)
    doc = (f"<ProvMasterMsg><body><provider><professional><hCPRole><hCPRoleIDObj>{ids}</hCPRoleIDObj>"
           "</hCPRole></professional></provider></body></ProvMasterMsg>")
    got = pplan.current_keys(docs(spark, doc, cuts=prov.CUTS)).first().key_chain
    return [k.key_value for k in got]


def test_latest_by_source(spark):
    assert _walk(spark, [("a", "2015"), ("b", "2017"), ("c", "2016")]) == ["b"]
    assert _walk(spark, [("a", "2017"), ("b", "2017")]) == ["a"]
    assert _walk(spark, [("a", ""), ("b", "")]) == ["b"]
    assert _walk(spark, [("a", "2015"), ("b", "")]) == ["a"]
    assert _walk(spark, [("a", "9/1/2015"), ("b", "10/1/2016")]) == ["a"]
    assert _walk(spark, [("a", "2015"), ("", "2017")]) == []


def test_bad_payloads_are_quarantined(spark):
    cells = spark.createDataFrame([
        ("a", "ri", "rawXml", 1, b""), ("b", "ri", "rawXml", 1, b"<r><a></r>"),
        ("c", "ri", "rawXml", 1, b"<r><a>1</a></r><junk"), ("d", "ri", "status", 1, b"Active"),
        ("e", "ri", "rawXml", 1, b"<d:r><d:x>\xe9</d:x></d:r>"),
    ], CELL_DDL)
    p = record_payloads(cells, "rawXml")
    got = {r.row_key: (r.reason, r.utf8_valid) for r in p.collect()}
    assert got == {"a": ("empty", True), "b": ("ill_formed", True), "c": ("ill_formed", True),
                   "d": ("missing", None), "e": (None, False)}
    fields = ind.with_fields(usable(p).select("row_key", "payload"), ["entity_id"]).collect()
    assert [(r.row_key, r.entity_id) for r in fields] == [("e", "NA")]


def test_element_cutting():
    doc = '<m:R xmlns:m="u"><m:P><m:r a="x>y"/><m:r><x>1</x><m:r>in</m:r></m:r></m:P><q><r>z</r></q></m:R>'
    assert cut_elements(doc, "//r") == ['<m:r a="x>y"/>', "<m:r><x>1</x><m:r>in</m:r></m:r>", "<m:r>in</m:r>", "<r>z</r>"]
    assert cut_elements(doc, "//P/r/x", group=2) == [(2, "<x>1</x>")]
    assert cut_elements("<a><b/></a>", "//b") == ["<b/>"]
    assert cut_elements("<a>", "//a") is None
    assert is_well_formed("<d:a>x</d:a>")
    assert not is_well_formed("<a></a><b/>")
    assert not is_well_formed("")
    # External entities are never read; an external DTD makes a document unusable.
    assert is_well_formed('<!DOCTYPE a [<!ENTITY e SYSTEM "file:///nonexistent">]><a>&e;</a>')
    assert not is_well_formed('<!DOCTYPE a SYSTEM "http://example.invalid/a.dtd"><a/>')


def test_fragments_of_a_batch_are_not_held_together():
    docs = [f"<a><b>{i:01000}</b></a>" for i in range(4000)]
    batch, rows = pa.array(docs), 0
    tracemalloc.start()
    try:
        for part in scanner({"b": ("//b", None)})(iter([batch])):
            assert part.field("b")[0].as_py() == [f"<b>{rows:01000}</b>"]
            rows += len(part)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == len(docs) and peak < sum(map(len, docs)) / 5


def test_fragments_stay_with_their_rows(spark):
    ids = spark.range(0, 1050, 1, 1)
    text = F.when(F.col("id") % 7 > 0, F.format_string("<a><b>%d</b></a>", "id"))
    got = ids.select("id", scanned(text, {"b": ("//b", None)}).alias("s")).collect()
    assert [(r.id, r.s.ok, r.s.b) for r in got] == [(i, i % 7 > 0, [f"<b>{i}</b>"] if i % 7 else None) for i in range(1050)]


def test_one_python_pass_per_record(spark, small_dir, capsys):
    iplan.individual_snapshot_lines(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1
    assert "PushedFilters: [IsNotNull(family), EqualTo(family,ri), In(qualifier, [rawXml,status])]" in plan
    assert plan.count("Exchange") == 1


def test_ranking_splits_a_hot_record(spark):
    from goldrec.operators.cells import status_history

    # One made-up record with 2000 status versions next to small ones.
    rows = [("hot", "ri", "status", t, f"s{t % 7}".encode()) for t in range(2000)]
    rows += [(f"k{i}", "ri", "status", t, b"Active") for i in range(50) for t in range(3)]
    rows += [("hot", "ri", "status", 5, b"s5")]  # a stored copy
    cells = spark.createDataFrame(rows, CELL_DDL)
    got = {(r.row_key, r.ts): (r.version, r.status, r.previous_status) for r in status_history(cells).collect()}
    assert len(got) == 2000 + 150
    for t in range(2000):
        assert got[("hot", t)] == (t + 1, f"s{t % 7}", None if t == 0 else f"s{(t - 1) % 7}")
    assert got[("k3", 2)] == (3, "Active", "Active")


def test_fail_mode_and_layout_route(spark):
    import pytest
    from goldrec.functions.text import carry_forward, relabel
    from goldrec.functions.xml import parse_xml
    from goldrec.operators.payload import require_usable

    cells = spark.createDataFrame([("a", "ri", "rawXml", 1, b"<r><a></r>")], CELL_DDL)
    with pytest.raises(Exception, match="ill_formed"):
        require_usable(record_payloads(cells, "rawXml"), on_error="fail").collect()
    row = spark.createDataFrame([("<d:r xmlns:d='u'><d:a> x </d:a></d:r>",)], "x string").select(
        parse_xml(F.col("x"), "a string").alias("s")).first()
    assert row.s.a == " x "
    df = spark.createDataFrame([(["a", None, "b", None],)], "v array<string>")
    assert df.select(carry_forward(F.col("v"))).first()[0] == ["a", "a", "b", "b"]
    lab = spark.createDataFrame([("MPIN",), ("X",)], "s string").select(relabel(F.col("s"), {"MPIN": "NDB"}).alias("l"))
    assert [r.l for r in lab.collect()] == ["NDB", None]


def test_packed_xpath_calls_compile(spark):
    from goldrec.functions.xml import OP_LIMIT, _chunks, _ops, xpath_fields

    sets = [
        prov.identity_exprs(npi=True, collapsed_location=True, tax_ssn=True),
        prov.file_line_exprs(),
        {k: v for f in [*ind.CORE, *ind.ADDRESS_FIELDS] for k, v in ind._field_exprs(f).items()},
    ]
    one = spark.createDataFrame([("<a/>",)], "x string")
    for exprs in sets:
        for chunk in _chunks(list(exprs), exprs):
            assert 1 + sum(_ops(exprs[n]) for n in chunk) <= OP_LIMIT
        one.select(xpath_fields(F.col("x"), exprs)).collect()
    # A call one operator over the limit is refused, so the count is not loose.
    over = "concat(" + ", ".join(["1=1"] * OP_LIMIT) + ")"
    import pytest
    with pytest.raises(Exception):
        one.select(F.xpath_string("x", F.lit(over))).collect()


def test_components_with_a_hot_group(spark):
    from goldrec.operators.clusters import connected_components, with_sizes

    # Made-up graph: 3000 records share one identifier, plus a chain of pairs
    # and some loners.
    links = [(f"h{i:05d}", "hot") for i in range(3000)]
    links += [(f"c{i:03d}", f"p{i}") for i in range(200)] + [(f"c{i + 1:03d}", f"p{i}") for i in range(200)]
    links += [("h00007", "bridge"), ("c150", "bridge")]
    nodes = sorted({n for n, _ in links} | {f"solo{i}" for i in range(10)})
    df_nodes = spark.createDataFrame([(n,) for n in nodes], "node string")
    df_links = spark.createDataFrame(links, "node string, grp string")
    got = {r.node: (r.cluster_id, r.cluster_size)
           for r in with_sizes(connected_components(df_nodes, df_links)).collect()}
    big = [n for n in nodes if not n.startswith("solo")]
    first = min(big, key=str.encode)
    assert all(got[n] == (first, len(big)) for n in big)
    assert all(got[f"solo{i}"] == (f"solo{i}", 1) for i in range(10))


def test_components_of_long_chains(spark):
    from goldrec.operators.clusters import components

    # Ids that fall away from the smallest one, and a long line of shuffled ones.
    order = [(i * 7919) % 601 + 1000 for i in range(600)]
    pairs = [(500 - i, 499 - i) for i in range(499)] + list(zip(order, order[1:]))
    got = {r.node: r.cluster_id for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 501)} | {i: min(order) for i in order}


def test_byte_order_marks_and_entities(spark):
    """Made-up provider with a mark in front and an entity declared in the document."""
    doc = (
        '\ufeff<!DOCTYPE ProvMasterMsg [<!ENTITY co "A &#38;#38; B">]><ProvMasterMsg><body><provider><professional>'
        "<name><firstName>&co;</firstName></name><hCPIDObj><otherID><name>&co;</name><value>1</value></otherID></hCPIDObj>"
        "<hCPRole><serviceProviderPracticeLocation><city>&co;</city></serviceProviderPracticeLocation></hCPRole>"
        "</professional></provider></body></ProvMasterMsg>"
    )
    cells = spark.createDataFrame([("k", "ri", "rawMsg", 1, doc.encode())], CELL_DDL)
    good = usable(record_payloads(cells, "rawMsg", cuts={c: prov.CUTS[c] for c in pplan.GOLDEN_CUTS})).drop("status")
    row = pplan.golden_records(good).first()
    assert (row.first_name, row.key_chain[0].sourcename, row.address[0].city) == ("A & B",) * 3
    lines = spark.createDataFrame([(doc,)], "line string")
    assert [r.line for r in pplan.file_lines(lines).collect()] == ["NA|A & B||||"]


def test_record_with_thousands_of_identifiers(spark):
    """Made-up provider: every third identifier lacks its name."""
    n = 6000
    ids = "".join(f"<otherID>{'' if i % 3 == 1 else f'<name>S{i}</name>'}<value>{i}</value></otherID>" for i in range(n))
    doc = f"<ProvMasterMsg><body><provider><professional><hCPIDObj>{ids}</hCPIDObj></professional></provider></body></ProvMasterMsg>"
    cells = spark.createDataFrame([("k", "ri", "rawMsg", 1, doc.encode())], CELL_DDL)
    good = usable(record_payloads(cells, "rawMsg", cuts={"ids": prov.CUTS["ids"]}))
    items = good.select(prov.identifier_history(F.col("cut_ids")).alias("h")).first().h
    assert [(i.sourcename, i.sourceid) for i in items] == [(f"S{i - (i % 3 == 1)}", str(i)) for i in range(n)]


def test_ranking_offsets_across_slices(spark):
    from goldrec.operators.cells import ordered_versions

    # Made-up versions: one key with 1000 rows forced over 8 range slices.
    rows = [("hot", t, f"v{t}") for t in range(1000)] + [(f"k{i}", t, "x") for i in range(20) for t in range(2)]
    df = spark.createDataFrame(rows, "row_key string, ts bigint, value string")
    out = ordered_versions(df, ["row_key"], "ts", "value", partitions=8)
    got = {(r.row_key, r.ts): (r.version, r.previous, r.versions) for r in out.collect()}
    assert len({r._pid for r in df.repartitionByRange(8, "row_key", "ts").withColumn("_pid", F.spark_partition_id())
                .where("row_key = 'hot'").select("_pid").distinct().collect()}) > 1
    for t in range(1000):
        assert got[("hot", t)] == (t + 1, None if t == 0 else f"v{t - 1}", 1000)
    assert got[("k5", 1)] == (2, "x", 2)


def test_scan_defaults(spark):
    from goldrec.sources.cells import scan_cells

    cells = spark.createDataFrame([
        ("1", "ri", "rawXml", 1, b"a"), ("2", "ri", "srcSystem", 1, b"b"), ("3", "au", "rawXml", 1, b"c"),
        ("9", "ri", "status", 1, b"d"),
    ], CELL_DDL)
    assert sorted(r.row_key for r in scan_cells(cells, "ri", []).collect()) == ["1", "2", "9"]
    assert sorted(r.row_key for r in scan_cells(cells, "ri", ["rawXml"]).collect()) == ["1"]
    assert sorted(r.row_key for r in key_range(cells, "2", "").collect()) == ["2", "3", "9"]
    assert sorted(r.row_key for r in key_range(cells, None, "2").collect()) == ["1"]


def test_changes_between_instants(spark):
    def doc(eid, first):
        return (f"<p><EntityId>{eid}</EntityId><TCRMPersonNameBObj><NameUsageValue>Preferred</NameUsageValue>"
                f"<GivenNameOne>{first}</GivenNameOne></TCRMPersonNameBObj></p>").encode()

    # Made-up cells around two instants, t1 = 100 and t2 = 200.
    cells = spark.createDataFrame([
        ("same", "ri", "rawXml", 50, doc("S", "Sam")),
        ("changed", "ri", "rawXml", 50, doc("C", "Cy")), ("changed", "ri", "rawXml", 150, doc("C2", "Cy")),
        ("added", "ri", "rawXml", 150, doc("A", "Al")),
        ("removed", "ri", "rawXml", 50, doc("R", "Ro")), ("removed", "ri", "rawXml", 150, b"<p><broken>"),
        ("late", "ri", "rawXml", 250, doc("L", "Lu")),
    ], CELL_DDL)
    got = {r.row_key: (r.change, list(r.changed_fields)) for r in iplan.changes_between(cells, 100, 200).collect()}
    assert got == {"changed": ("changed", ["entity_id"]), "added": ("added", []), "removed": ("removed", [])}
