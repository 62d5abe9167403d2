import gzip
import hashlib
from collections import Counter

from goldrec.llm import warc

LONG = "long enough to be stored once " * 5
PAGES = [
    (3, "http://a/", LONG), (1, "http://b/", LONG), (2, None, LONG), (4, "http://c/ \r\nX: y", "short"), (5, "http://d/", "short"),
    (6, "http://e/", None), (7, "http://f/", ""), (8, "http://g/", "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 3), (9, "http://h/", "é😀\x00" * 60),
]


def test_round_trip(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(2)
    warc.write_archives(pages, f"{scratch}/warc")
    rows = {r.metadata.fields.split("\r\n")[0]: r for r in warc.assemble(warc.read_records(spark, f"{scratch}/warc")).collect()}
    assert len(rows) == len(PAGES)
    for page_id, url, html in PAGES:
        r, payload = rows[f"capture: {page_id}"], (html or "").encode()
        assert r.response.payload_digest == hashlib.sha256(payload).hexdigest()
        if page_id in (2, 3):
            assert (r.response.record_type, r.response.refers_to, r.response.payload) == ("revisit", rows["capture: 1"].capture_id, None)
        else:
            assert (r.response.record_type, bytes(r.response.payload)) == ("response", payload)
        assert r.request.fields.startswith("GET ") and "\n" not in r.response.target_uri
        assert f"payload-bytes: {len(payload)}\r\n" in r.metadata.fields


def test_null_and_repeated_page_ids(spark, scratch):
    pages = [(1, "http://a/", LONG), (1, "http://a/", LONG), (1, "http://b/", "short"), (None, "http://c/", LONG), (None, "http://d/", "other"), (None, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2).write.parquet(f"{scratch}/pages.parquet")
    rows = warc.page_archive(spark, scratch).collect()
    size = len(LONG)
    assert Counter((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in rows) == Counter([
        (1, size, "response", None), (1, size, "revisit", 1), (1, 5, "response", None),
        (None, size, "revisit", 1), (None, 5, "response", None), (None, 0, "response", None),
    ])


def test_archives_of_others():
    record = b"WARC/1.0\r\nWARC-Type: metadata\r\nWARC-Record-ID: <urn:x>\r\nContent-Length: 3\r\n\r\na:b\r\n\r\n"
    for archive in (record * 2, gzip.compress(record * 2), gzip.compress(record) + gzip.compress(record)):
        assert [r[:2] for r in warc.parse(archive)] == [("urn:x", "metadata")] * 2


def _record(kind, name, body, *more):
    lines = [b"WARC/1.0", b"WARC-Type: " + kind, b"WARC-Record-ID: <" + name + b">", *more, b"Content-Length: %d" % len(body)]
    return b"\r\n".join(lines) + b"\r\n\r\n" + body + b"\r\n\r\n"


def test_transactions_of_others(spark, scratch):
    """Made-up archive: links in both directions, two metadata records, a response that isn't HTTP, and broken records."""
    archive = b"".join([
        _record(b"request", b"q1", b"GET /"), _record(b"response", b"r1", b"HTTP/1.1 200 OK\r\n\r\npage", b"WARC-Concurrent-To: <q1>", b"WARC-Concurrent-To: <m1>"),
        _record(b"metadata", b"m1", b"a: 1\r\n"), _record(b"metadata", b"m2", b"b: 2\r\n", b"WARC-Concurrent-To: <r1>"),
        _record(b"response", b"r2", b"example. IN A 192.0.2.1\r\n\r\n"), b"WARC/1.0\r\nWARC-Type: response\r\n\r\n",
        _record(b"response", b"r3", b"HTTP/1.1 200 OK\r\n\r\ncut off")[:-9],
    ])
    with open(f"{scratch}/a.warc", "wb") as f:
        f.write(archive)
    with open(f"{scratch}/b.warc.gz", "wb") as f:
        f.write(gzip.compress(_record(b"response", b"r4", b"x"))[:30] + b"broken")
    records = warc.read_records(spark, scratch)
    assert records.where(f"record_type = '{warc.UNREADABLE}'").count() >= 2
    rows = {r.capture_id: r for r in warc.assemble(records).collect()}
    assert set(rows) == {"r1", "r2"} and warc.assemble(records).count() == 2
    assert (rows["r1"].request.fields, rows["r1"].metadata.fields, bytes(rows["r1"].response.payload)) == ("GET /", "a: 1\r\nb: 2\r\n", b"page")
    assert (rows["r2"].request, bytes(rows["r2"].response.payload)) == (None, b"example. IN A 192.0.2.1\r\n\r\n")


def test_no_rows(spark, scratch):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/warc")
    assert warc.assemble(warc.read_records(spark, f"{scratch}/warc")).count() == 0
