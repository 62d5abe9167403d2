"""Cell-table, line-file and feed jobs against plain-Python versions."""

import csv
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from goldrec.plans import cells, feed

DIRS = ["small_dir", "odd_dir"]
EDGE = "".join(chr(c) for c in range(0x21))


@pytest.fixture(params=DIRS)
def d(request):
    return request.getfixturevalue(request.param)


def table(d, name):
    return pq.read_table(f"{d}/{name}.parquet").to_pylist()


def newest(rows, quals, before=None):
    best = defaultdict(dict)
    for r in rows:
        if r["family"] != "ri" or r["qualifier"] not in quals or (before is not None and r["ts"] >= before):
            continue
        cur = best[r["row_key"]].get(r["qualifier"])
        if cur is None or r["ts"] > cur[0]:
            best[r["row_key"]][r["qualifier"]] = (r["ts"], r["value"])
    return {k: {q: v[1].decode("utf-8", "replace") for q, v in qs.items()} for k, qs in best.items()}


def test_latest_cells_family(spark, d):
    rows = table(d, "party_cells")
    want = sorted((k, v.get("status"), v.get("rawXml")) for k, v in newest(rows, {"status", "rawXml"}).items())
    assert sorted(tuple(r) for r in cells.latest_cells(spark, d).collect()) == want
    kept = sorted(x for x in want if x[1] != "Deleted")
    assert sorted(tuple(r) for r in cells.records_not_deleted(spark, d).collect()) == kept
    prows = table(d, "provider_cells")
    want = sorted((k, v.get("status"), v.get("rawMsg"))
                  for k, v in newest(prows, {"status", "rawMsg"}, before=1704067200000).items())
    assert sorted(tuple(r) for r in cells.latest_cells_as_of(spark, d).collect()) == want


def test_cell_text_decoded(spark, d):
    def valid(b):
        try:
            b.decode("utf-8")
            return True
        except UnicodeDecodeError:
            return False

    want = sorted((r["row_key"], r["family"], r["qualifier"], r["ts"], r["value"].decode("utf-8", "replace"),
                   valid(r["value"])) for r in table(d, "provider_cells"))
    assert sorted(tuple(r) for r in cells.cell_text_decoded(spark, d).collect()) == want


def test_delimited(spark, d):
    lines = [r["line"] for r in table(d, "opportunity_feed")]
    lines = [x[:-1] if x.endswith("\r") else x for x in lines]
    kept = [x for x in lines if x.strip(EDGE)]
    width = len(next(csv.reader([kept[0]], delimiter="|", quotechar='"')))
    good, bad = [], []
    for x in kept:
        fields = next(csv.reader([x], delimiter="|", quotechar='"'))
        if len(fields) == width:
            good.append(tuple(f if f != "" else None for f in fields))
        else:
            bad.append((x, len(fields)))
    assert Counter(tuple(r) for r in feed.delimited_to_parquet(spark, d).collect()) == Counter(good)
    assert Counter((r.line, r.fields) for r in feed.delimited_malformed_lines(spark, d).collect()) == Counter(bad)


def test_size_quantiles(spark, d):
    got = cells.approx_payload_size_quantiles(spark, d).collect()
    for name, q in [("party_cells", "rawXml"), ("provider_cells", "rawMsg")]:
        best = {}
        for r in table(d, name):
            if r["family"] == "ri" and r["qualifier"] == q and (r["row_key"] not in best or r["ts"] > best[r["row_key"]][0]):
                best[r["row_key"]] = (r["ts"], len(r["value"]))
        sizes = sorted(v[1] for v in best.values())
        n = len(sizes)
        for r in [g for g in got if g.table_name == name]:
            assert r.max_bytes == sizes[-1]
            lo = sum(1 for s in sizes if s < r.payload_bytes)
            hi = sum(1 for s in sizes if s <= r.payload_bytes)
            assert r.payload_bytes in sizes
            assert lo - 0.01 * n - 1 <= r.q * n <= hi + 0.01 * n + 1
