"""Streaming jobs over made-up cell and line files landing in a folder."""

import pytest

from goldrec.operators import individual as ind
from goldrec.streaming import files, snapshot

CELL_DDL = "row_key string, family string, qualifier string, ts bigint, value binary"


def doc(eid, first):
    return f"<p><EntityId>{eid}</EntityId><TCRMPersonNameBObj><NameUsageValue>Preferred</NameUsageValue><GivenNameOne>{first}</GivenNameOne></TCRMPersonNameBObj></p>".encode()


def test_snapshot_stream_upserts_across_restarts(spark, scratch):
    # Made-up arrivals, file by file.
    waves = [
        [("a", "ri", "rawXml", 10, doc("A", "Ann")), ("b", "ri", "rawXml", 10, doc("B", "Bo"))],
        [("a", "ri", "rawXml", 30, doc("A", "Anna")), ("a", "ri", "status", 31, b"Active")],
        [("a", "ri", "rawXml", 20, doc("A", "Late")), ("b", "ri", "rawXml", 40, b"<p><broken>")],
        [("c", "ri", "status", 5, b"Deleted"), ("c", "ri", "rawXml", 5, doc("C", "Cy"))],
        [("c", "ri", "status", 50, b"Active"), ("a", "ri", "rawXml", 30, doc("A", "Anna"))],
    ]
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    fields = list(ind.CORE)

    def run():
        stream = snapshot.read_cell_stream(spark, landing, files_per_batch=1)
        q = snapshot.start_snapshot_stream(stream, "rawXml", lambda g: ind.with_fields(g, ind.CORE), fields, out, ckpt,
                                           compact_every=2)
        q.awaitTermination()
        assert q.exception() is None

    for i, wave in enumerate(waves):
        spark.createDataFrame(wave, CELL_DDL).coalesce(1).write.mode("append").parquet(landing)
        if i in (1, 4):
            run()
    got = {r.row_key: (r.status, r.entity_id, r.first_name) for r in snapshot.read_snapshot(spark, out, fields).collect()}
    assert got == {"a": ("Active", "A", "Anna"), "c": ("Active", "C", "Cy")}
    bad = {(r.row_key, r.reason) for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert bad == {("b", "ill_formed")}


def test_feed_stream_exactly_once(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    # Made-up feed lines: good, short, quoted separator, carriage return, blank.
    waves = [["1|a|b", "2|a", '3|"x|y"|z'], ["4|c|d\r", "", "5|e|f|g"], ["6|h|i"]]
    for i, wave in enumerate(waves):
        spark.createDataFrame([(x,) for x in wave], "line string").coalesce(1).write.mode("append").parquet(landing)
        q = files.start_feed_stream(files.read_line_stream(spark, landing, fmt="parquet"), out, ckpt, n_fields=3)
        q.awaitTermination()
    rows = sorted(tuple(r) for r in files.read_feed(spark, out, 3).collect())
    assert rows == [("1", "a", "b"), ("3", "x|y", "z"), ("4", "c", "d"), ("6", "h", "i")]


def test_provider_lines_stream_quarantines_bad_lines(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    # Made-up provider lines: a good document with padding, a truncated one, a blank one.
    good = ("\t<m:ProvMasterMsg xmlns:m='u'><m:body><m:provider><m:providerIDObj><m:enterpriseID><value>7</value>"
            "</m:enterpriseID></m:providerIDObj><m:professional><m:name><m:firstName>Al</m:firstName></m:name>"
            "</m:professional></m:provider></m:body></m:ProvMasterMsg> ")
    waves = [[good, "<ProvMasterMsg><body>"], ["   ", good]]
    for wave in waves:
        spark.createDataFrame([(x,) for x in wave], "line string").coalesce(1).write.mode("append").parquet(landing)
        q = files.start_provider_lines_stream(files.read_line_stream(spark, landing, fmt="parquet"), out, ckpt)
        q.awaitTermination()
    assert sorted(r.line for r in files.read_provider_lines(spark, out).collect()) == ["7|Al||||"] * 2
    assert [r.payload for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["<ProvMasterMsg><body>"]


def test_replay_after_a_recorded_base(spark, scratch, monkeypatch):
    """The job stops after a base is recorded and before its batch is committed."""
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    fields = list(ind.CORE)

    def run():
        stream = snapshot.read_cell_stream(spark, landing, files_per_batch=1)
        q = snapshot.start_snapshot_stream(stream, "rawXml", lambda g: ind.with_fields(g, ind.CORE), fields, out, ckpt, compact_every=1)
        q.awaitTermination()

    def land(*rows):
        spark.createDataFrame(rows, CELL_DDL).coalesce(1).write.mode("append").parquet(landing)

    land(("a", "ri", "rawXml", 1, "\ufeff".encode() + doc("A", "Ann")), ("b", "ri", "rawXml", 1, doc("B", "Bo")))
    run()
    land(("a", "ri", "rawXml", 2, doc("A", "Anna")))
    fold = snapshot.compact_log

    def stop(*args):
        fold(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(snapshot, "compact_log", stop)
    with pytest.raises(Exception):
        run()
    monkeypatch.setattr(snapshot, "compact_log", fold)
    run()
    land(("c", "ri", "rawXml", 1, doc("C", "Cy")))
    run()
    got = {r.row_key: r.first_name for r in snapshot.read_snapshot(spark, out, fields).collect()}
    assert got == {"a": "Anna", "b": "Bo", "c": "Cy"}


def test_split_feed_stream_keeps_every_line(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    for wave in (["1|a|b", "2|a", "2|a"], ["", "3|\"x|y\"|z|4\r", "5|c|d"]):  # made-up lines
        spark.createDataFrame([(x,) for x in wave], "line string").coalesce(1).write.mode("append").parquet(landing)
        files.start_split_feed_stream(files.read_line_stream(spark, landing, fmt="parquet"), out, ckpt, n_fields=3).awaitTermination()
    assert sorted(tuple(r) for r in files.read_malformed(spark, out).collect()) == [("2|a", 2), ("2|a", 2), ('3|"x|y"|z|4', 4)]
    assert sorted(r._c0 for r in spark.read.parquet(f"{out}/rows").collect()) == ["1", "5"]
