"""WARC archives: page captures written as transactions and assembled again.

A capture is three records: the request, the response and metadata.  Request
and metadata name the response in ``WARC-Concurrent-To``.  A payload that an
earlier capture already holds is not stored again: a revisit record with its
digest refers to that response.  Reading joins the records of each transaction
into one nested row.

Archives are written by Spark's text writer, one record per row, each followed
by the two line breaks that end a record, and compressed with gzip.  They are
read whole, one archive per row, so they are kept small.
"""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldrec.sinks.work import discard, new_path, saved

# Payloads below this many bytes are always stored.
REVISIT_BYTES = 100
RECORDS_PER_FILE = 15_000
BREAK = "\r\n"
RECORD = (
    "record_id string, record_type string, concurrent_to array<string>, refers_to string, target_uri string, "
    "payload_digest string, payload_bytes long, fields string, payload binary"
)
UNREADABLE = "unreadable"
BROKEN = (None, UNREADABLE, [], *[None] * 6)


def _header(kind: Column, record_id: Column, length: Column, *more: Column) -> Column:
    lines = [
        F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: <"), record_id, F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.col("date")), F.concat(F.lit("WARC-Target-URI: "), F.col("uri")),
        *more, F.concat(F.lit("Content-Length: "), length.cast("string")), F.lit(BREAK),
    ]
    return F.concat_ws(BREAK, *lines)


def _named(name: str, value: Column) -> Column:
    """A header line, or null, which leaves it out, if the value is null."""
    return F.concat(F.lit(f"{name}: "), value)


def captures(pages: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """Rows to write, saved with the record id of each: page id, text payload and its digest."""
    payload = F.coalesce(F.col(html_col), F.lit(""))
    return saved(pages.select(
        # Page ids may be null or repeated, so they can't name records.
        F.concat(F.lit("urn:uuid:"), F.expr("uuid()")).alias("name"), F.col(id_col).alias("id"),
        # White space and control characters can't stand in a header.
        F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"[\x00-\x20\x7F]", "%20").alias("uri"),
        payload.alias("payload"), F.octet_length(payload).alias("size"), F.sha2(payload, 256).alias("digest"),
    ), "captures")


def with_first(rows: DataFrame) -> DataFrame:
    """Add ``refers``, the ``name`` and ``id`` of the capture that already holds the payload, if any, to :func:`captures` rows."""
    order = F.struct(F.col("id").isNull().alias("nameless"), "id", "name")
    repeated = (
        rows.where(F.col("size") >= REVISIT_BYTES).groupBy("digest")
        .agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first")
    )
    # Saved for its real size: payloads are only shuffled if many of them repeat.
    known = rows.join(saved(repeated, "repeated"), "digest", "left")
    return known.withColumn("refers", F.when(F.col("first.name") != F.col("name"), F.col("first"))).drop("first")


def write_archives(pages: DataFrame, target: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Write every row of ``pages`` as one capture into gzipped WARC files below ``target``.

    A null URL or page counts as empty.  Of equal payloads of at least
    REVISIT_BYTES bytes, the one with the smallest id is the response.  Each
    capture has a record id of its own; the page's id is a field of the
    metadata, left out if it is null, and may be repeated.
    """
    numbered = captures(pages, id_col, url_col, html_col)
    rows = with_first(numbered).withColumn("date", F.lit(date))
    stored = F.col("refers").isNull()
    name = F.col("name")
    http = F.lit("HTTP/1.1 200 OK" + BREAK + "Content-Type: text/html; charset=utf-8" + BREAK * 2)
    body = F.when(stored, F.concat(http, F.col("payload"))).otherwise(http)
    ask = F.concat(F.lit("GET "), F.col("uri"), F.lit(" HTTP/1.1" + BREAK * 2))
    facts = F.concat(F.concat_ws(
        BREAK, _named("capture", F.col("id").cast("string")), _named("payload-bytes", F.col("size").cast("string")),
        _named("first-capture", F.col("refers.id").cast("string")),
    ), F.lit(BREAK))
    partner = _named("WARC-Concurrent-To", F.concat(F.lit("<"), name, F.lit(">")))
    records = F.array(
        F.concat(_header(F.lit("request"), F.concat(name, F.lit(":request")), F.octet_length(ask), partner), ask),
        F.concat(_header(
            F.when(stored, "response").otherwise("revisit"), name, F.octet_length(body),
            _named("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
            _named("WARC-Refers-To", F.concat(F.lit("<"), F.col("refers.name"), F.lit(">"))),
        ), body),
        F.concat(_header(F.lit("metadata"), F.concat(name, F.lit(":metadata")), F.octet_length(facts), partner), facts),
    )
    out = rows.select(F.explode(records).alias("value"))
    out.write.option("lineSep", BREAK * 2).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(target)
    discard(numbered)


def parse(archive: bytes, payloads: bool = True) -> Iterator[tuple]:
    """Records of a WARC file, gzipped whole, by record or not at all, in the order of RECORD.

    Lengths come from the headers, so a payload may hold anything.  The digest
    and size of stored payloads are computed from what was read.  A response
    that isn't HTTP is all payload.  A record that is cut off, damaged or
    without id, type or length gives a row of type UNREADABLE.
    """
    parts = []
    while archive[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        try:
            parts.append(member.decompress(archive))
        except zlib.error:
            yield BROKEN
            break
        archive = member.unused_data
    data = memoryview(b"".join(parts) if parts else archive)
    whole, at = data.obj, 0
    while (at := whole.find(b"WARC/1.", at)) >= 0:
        end = whole.find(b"\r\n\r\n", at)
        head: dict[str, list[str]] = defaultdict(list)
        for name, _, value in (x.partition(":") for x in whole[at:end].decode("utf-8", "replace").split(BREAK)[1:]):
            head[name.strip().lower()].append(value.strip().strip("<>"))
        one = {k: v[0] for k, v in head.items()}
        length, start = one.get("content-length", ""), end + 4
        if end < 0 or not length.isdecimal() or start + int(length) > len(whole) or not {"warc-record-id", "warc-type"} <= one.keys():
            yield BROKEN
            at += 7
            continue
        at = start + int(length)
        kind, payload, digest, size, fields = one["warc-type"], None, one.get("warc-payload-digest"), None, None
        if kind == "response":
            http = whole.find(b"\r\n\r\n", start, at) if whole.startswith(b"HTTP/", start) else -1
            body = data[http + 4 if http >= 0 else start : at]
            size, digest = len(body), "sha256:" + hashlib.sha256(body).hexdigest()
            payload = bytes(body) if payloads else None
        elif kind != "revisit":
            fields = whole[start:at].decode("utf-8", "replace")
        yield (
            one["warc-record-id"], kind, head.get("warc-concurrent-to", []), one.get("warc-refers-to"), one.get("warc-target-uri"),
            digest and digest.removeprefix("sha256:"), size, fields, payload,
        )


def read_records(spark: SparkSession, source: str, payloads: bool = True) -> DataFrame:
    """One row per record of all WARC files below ``source``; without ``payloads`` that column is null."""
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string(), "array<string>": pa.list_(pa.string())}
    schema = pa.schema([(n, kinds[t]) for n, t in (c.split() for c in RECORD.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for row in parse(content.as_py(), payloads):
                    rows.append(row)
                    size += len(row[-1] or b"") + 500
                    if size > 1 << 24:
                        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return spark.read.format("binaryFile").load(source).select("content").mapInArrow(run, RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture_id``, ``response``, ``request`` and ``metadata``.

    A capture is a response or revisit record.  ``request`` and ``metadata`` are
    the records that name it in ``WARC-Concurrent-To`` or that it names there,
    null if there are none; the fields of several follow each other by record id.
    """
    captures = records.where(F.col("record_type").isin("response", "revisit"))
    others = records.where(F.col("record_type").isin("request", "metadata"))
    part = F.struct("record_id", "fields").alias("part")
    naming = others.select(F.explode("concurrent_to").alias("capture_id"), "record_type", part)
    named = captures.select(F.col("record_id").alias("capture_id"), F.explode("concurrent_to").alias("other"))
    named = named.join(others.select(F.col("record_id").alias("other"), "record_type", part), "other").select(naming.columns)

    def side(kind: str) -> Column:
        parts = F.array_sort(F.collect_set(F.when(F.col("record_type") == kind, F.col("part"))))
        whole = F.struct(F.get(parts, F.lit(0))["record_id"].alias("record_id"), F.array_join(parts["fields"], "").alias("fields"))
        return F.when(F.size(parts) > 0, whole).alias(kind)

    partners = naming.unionByName(named).groupBy("capture_id").agg(side("request"), side("metadata"))
    main = captures.select(
        F.col("record_id").alias("capture_id"),
        F.struct("record_type", "target_uri", "refers_to", "payload_digest", "payload_bytes", "payload").alias("response"),
    )
    return main.join(partners, "capture_id", "left")


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages table written to WARC archives and read back: one row per page.

    ``refers_to`` is the page id of the capture that holds a revisit's payload.
    """
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    target = new_path(spark, "warc")
    write_archives(pages, target)
    # Read once: the three kinds of records are taken from one pass over the archives.
    records = saved(read_records(spark, target, payloads=False), "warc-records")
    kind = pages.schema["page_id"].dataType

    def fact(name: str) -> Column:
        """A field of the metadata, null if it is not there."""
        fields = F.col("metadata.fields")
        return F.when(fields.rlike(rf"(?m)^{name}: "), F.regexp_extract(fields, rf"(?m)^{name}: (.*?)\r?$", 1))

    return assemble(records).select(
        fact("capture").cast(kind).alias("page_id"),
        F.coalesce("response.payload_bytes", fact("payload-bytes").cast("long")).alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"), F.col("response.record_type").alias("record_type"),
        fact("first-capture").cast(kind).alias("refers_to"),
    )
