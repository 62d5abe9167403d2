"""Jobs that write: round trips, fail-if-exists, restarts."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from goldrec.operators import individual as ind
from goldrec.plans import cells, feed, individual, opportunity, provider
from goldrec.sinks.files import read_quoted_csv, write_quoted_csv
from goldrec.sinks.work import released


def test_snapshot_lines_job(spark, small_dir, scratch):
    out = f"{scratch}/job"
    counts = individual.run_snapshot_lines(spark, small_dir, out)
    lines = sorted(r.value for r in spark.read.text(f"{out}/lines").collect())
    want = sorted(r.line for r in individual.individual_snapshot_lines(spark, small_dir).collect())
    assert lines == want
    bad = spark.read.parquet(f"{out}/quarantine")
    assert set(bad.columns) == {"row_key", "reason", "utf8_valid"}
    assert counts["written"] + counts["quarantined"] == counts["scanned"]
    with pytest.raises(Exception):
        individual.run_snapshot_lines(spark, small_dir, out)


def test_key_bounds(spark, small_dir):
    inside = individual.individual_snapshot_lines(spark, small_dir, start="1", stop="2")
    assert all("1" <= r.row_key < "2" for r in inside.collect())


def test_provider_jobs(spark, small_dir, scratch):
    counts = provider.run_current_keys(spark, small_dir, f"{scratch}/nested")
    back = spark.read.parquet(f"{scratch}/nested/records")
    assert "row_key" not in back.columns and back.count() == counts["written"]
    g = provider.run_current_keys(spark, small_dir, f"{scratch}/golden", golden=True)
    assert spark.read.parquet(f"{scratch}/golden/records").count() == g["written"]
    lines = spark.read.parquet(f"{small_dir}/provider_lines.parquet")
    c = provider.run_file_lines(spark, lines, f"{scratch}/file")
    assert spark.read.text(f"{scratch}/file/lines").count() == c["written"]


def _stopped(*args, **kw):
    raise KeyboardInterrupt


@pytest.mark.parametrize("module, job, parts", [
    (individual, "run_snapshot_lines", ["lines", "quarantine"]),
    (provider, "run_current_keys", ["quarantine", "records"]),
    (provider, "run_file_records", ["quarantine", "records"]),
    (feed, "run_feed_load", ["opportunities", "quarantine"]),
])
def test_a_stop_between_two_outputs_leaves_neither(spark, small_dir, scratch, monkeypatch, module, job, parts):
    tables = {"run_file_records": "provider_lines", "run_feed_load": "opportunity_feed"}
    source = spark.read.parquet(f"{small_dir}/{tables[job]}.parquet") if job in tables else small_dir
    write = module.write_parquet

    def only_first(df, path, **kw):
        return _stopped() if path.endswith("/quarantine") else write(df, path, **kw)

    monkeypatch.setattr(module, "write_parquet", only_first)
    with pytest.raises(KeyboardInterrupt):
        getattr(module, job)(spark, source, f"{scratch}/out")
    assert os.listdir(scratch) == []
    monkeypatch.setattr(module, "write_parquet", write)
    getattr(module, job)(spark, source, f"{scratch}/out")
    assert sorted(os.listdir(f"{scratch}/out")) == parts
    with pytest.raises(FileExistsError):
        getattr(module, job)(spark, source, f"{scratch}/out")


def test_outputs_of_a_killed_job_are_not_in_the_way(spark, scratch):
    rows = spark.range(3)
    # What a killed job leaves: its context manager never ends.
    killed = released(spark, f"{scratch}/out")
    rows.write.parquet(f"{killed.__enter__()}/records")
    with released(spark, f"{scratch}/out") as folder:
        rows.write.parquet(f"{folder}/records")
    assert spark.read.parquet(f"{scratch}/out/records").count() == 3
    # Another run was faster: nothing of this one gets into its folder.
    with pytest.raises(Exception):
        killed.__exit__(None, None, None)
    assert os.listdir(f"{scratch}/out") == ["records"] and os.listdir(scratch) == ["out"]


def test_quoted_csv_round_trip(spark, scratch):
    # Made-up values that break unquoted lines.
    vals = [("k1", "a|b", "c,d", 'say "hi"', "two\nlines", " pad ", "")]
    cols = ["row_key", *ind.CORE]
    df = spark.createDataFrame(vals, ", ".join(f"{c} string" for c in cols))
    write_quoted_csv(df, f"{scratch}/csv")
    assert [tuple(r) for r in read_quoted_csv(spark, f"{scratch}/csv", cols).collect()] == vals
    with pytest.raises(Exception):
        write_quoted_csv(df, f"{scratch}/csv")


def test_snapshot_csv(spark, small_dir, scratch):
    back = individual.individual_snapshot_csv(spark, small_dir, f"{scratch}/snap")
    want = individual.core_records(spark, small_dir).drop("status")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_extract_and_external_table(spark, small_dir, scratch):
    src = spark.read.parquet(f"{small_dir}/opportunity.parquet")
    res = opportunity.run_extract(spark, src, f"{scratch}/extract", show=False)
    assert res["total"] == src.count()
    assert spark.read.parquet(f"{scratch}/extract").exceptAll(src).count() == 0
    ext = opportunity.opportunity_external_table(spark, small_dir)
    assert ext.schema == src.schema and ext.exceptAll(src).count() == 0
    location = spark.sql("DESCRIBE TABLE EXTENDED opportunity_ext").where("col_name = 'Location'").first().data_type
    spark.sql("DROP TABLE opportunity_ext")
    assert spark.read.parquet(location).count() == src.count()


def test_incremental_copy_resumes(spark, small_dir, scratch):
    src = spark.read.parquet(f"{small_dir}/opportunity.parquet")
    out = f"{scratch}/copy"
    total = src.count()
    first = total // 3
    assert opportunity.run_increment(spark, src, out, max_rows=first) == first
    # A run that dies after writing its rows but before recording them.
    mark = opportunity.high_water(spark, f"{out}/state")
    src.where(F.col("opportunity_id") > mark).limit(7).write.parquet(f"{out}/data/from={mark}")
    while opportunity.run_increment(spark, src, out, max_rows=max(1, total // 4)):
        pass
    copy = opportunity.read_copy(spark, out)
    assert copy.count() == total
    assert copy.exceptAll(src).count() == 0 and src.exceptAll(copy).count() == 0


def test_delimited_file_job(spark, small_dir, scratch):
    lines = spark.read.parquet(f"{small_dir}/opportunity_feed.parquet")
    lines.coalesce(1).write.text(f"{scratch}/feed")
    back = feed.run_delimited_to_parquet(spark, f"{scratch}/feed", scratch)
    parsed = feed.delimited_to_parquet(spark, small_dir)
    assert back.exceptAll(parsed).count() == 0 and parsed.exceptAll(back).count() == 0
    bad = feed.delimited_malformed_lines(spark, small_dir).count()
    blank = sum(1 for x in pq.read_table(f"{small_dir}/opportunity_feed.parquet").column("line").to_pylist()
                if not x.strip("".join(chr(c) for c in range(0x21))))
    assert bad + parsed.count() + blank == lines.count()


def test_compaction_keeps_newest(spark, odd_dir, scratch):
    party = spark.read.parquet(f"{odd_dir}/party_cells.parquet")
    # So small a table would otherwise end up in one file.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        cells.run_compaction(spark, party, f"{scratch}/compact")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    compacted = spark.read.parquet(f"{scratch}/compact")
    from goldrec.operators.cells import latest_cells
    before = latest_cells(party, ["status", "rawXml"])
    after = latest_cells(compacted, ["status", "rawXml"])
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
    per = compacted.groupBy("row_key", "family", "qualifier").count()
    assert per.where("count > 3").count() == 0
    files = [f for f in os.listdir(f"{scratch}/compact") if f.endswith(".parquet")]
    spans = []
    for f in files:
        keys = pq.read_table(f"{scratch}/compact/{f}", columns=["row_key"]).column("row_key").to_pylist()
        assert keys == sorted(keys, key=lambda k: k.encode())
        if keys:
            spans.append((keys[0].encode(), keys[-1].encode()))
    # Files follow each other, so a key range touches few of them.
    spans.sort()
    assert len(spans) > 3 and all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_ranking_for_compaction_moves_no_values(spark, small_dir):
    from goldrec.operators.cells import compact

    plan = compact(spark.read.parquet(f"{small_dir}/party_cells.parquet"))._jdf.queryExecution().optimizedPlan().toString()
    ranking = plan[plan.index("Aggregate", plan.index("Join")) :]
    assert "value#" not in ranking


def test_increments_end_between_keys(spark, scratch):
    # Made-up keys: two dense clusters far apart, and negative ones.
    keys = [*range(-5, 40), *range(10**12, 10**12 + 300), 10**17]
    src = spark.createDataFrame([(k,) for k in keys], "opportunity_id long")
    sizes = []
    while n := opportunity.run_increment(spark, src, f"{scratch}/copy", max_rows=50):
        sizes.append(n)
    assert sum(sizes) == len(keys) and max(sizes) <= 50 and len(sizes) <= 2 * len(keys) / 50 + 1
    assert sorted(r[0] for r in opportunity.read_copy(spark, f"{scratch}/copy").collect()) == keys
    with open(next(f"{scratch}/copy/state/marks/{f}" for f in os.listdir(f"{scratch}/copy/state/marks") if f.startswith("part")), "w") as f:
        f.write("not a mark")
    with pytest.raises(Exception):
        opportunity.run_increment(spark, src, f"{scratch}/copy")


def test_full_and_provider_line_jobs(spark, small_dir, scratch):
    individual.run_snapshot_lines(spark, small_dir, f"{scratch}/full", full=True)
    want = sorted(r.line for r in individual.individual_full_lines(spark, small_dir).collect())
    assert sorted(r.value for r in spark.read.text(f"{scratch}/full/lines").collect()) == want
    counts = provider.run_snapshot_lines(spark, small_dir, f"{scratch}/provider")
    want = sorted(r.line for r in provider.provider_snapshot_lines(spark, small_dir).collect())
    assert sorted(r.value for r in spark.read.text(f"{scratch}/provider/lines").collect()) == want
    assert counts["scanned"] == counts["written"] + counts["quarantined"]


def test_file_records_job(spark, small_dir, scratch):
    lines = spark.read.parquet(f"{small_dir}/provider_lines.parquet")
    counts = provider.run_file_records(spark, lines, f"{scratch}/out")
    joined = sorted("|".join(r) for r in spark.read.parquet(f"{scratch}/out/records").collect())
    assert joined == sorted(r.line for r in provider.provider_file_lines(spark, small_dir).collect())
    flagged = provider.provider_line_payloads(spark, small_dir)
    assert counts == {"written": flagged.where("well_formed").count(), "quarantined": flagged.where("NOT well_formed").count()}
    with pytest.raises(Exception):
        provider.run_file_records(spark, lines, f"{scratch}/out")


def test_payload_validity_reasons(spark, odd_dir):
    v = cells.payload_validity(spark, odd_dir)
    reasons = {r.reason for r in v.select("reason").distinct().collect()}
    assert reasons <= {None, "missing", "empty", "ill_formed"}
    assert v.groupBy("table_name", "row_key").count().where("count > 1").count() == 0


def test_active_records_and_quarantine_jobs(spark, small_dir, scratch):
    n = individual.run_active_records(spark, small_dir, f"{scratch}/active")
    back = spark.read.parquet(f"{scratch}/active")
    assert back.count() == n and back.where("status = 'Deleted'").count() == 0
    with pytest.raises(Exception):
        individual.run_active_records(spark, small_dir, f"{scratch}/active")
    q = cells.run_payload_validity(spark, small_dir, f"{scratch}/quarantine")
    bad = spark.read.parquet(f"{scratch}/quarantine")
    assert bad.count() == q and bad.where("reason IS NULL").count() == 0
    assert "payload" not in bad.columns


def test_line_file_source(spark, small_dir, scratch):
    from goldrec.sources.text import read_xml_lines

    lines = spark.read.parquet(f"{small_dir}/provider_lines.parquet")
    lines.select(F.col("line").alias("value")).write.text(f"{scratch}/lines")
    from_files = provider.file_lines(read_xml_lines(spark, f"{scratch}/lines"))
    direct = provider.provider_file_lines(spark, small_dir)
    assert from_files.exceptAll(direct).count() == 0 and direct.exceptAll(from_files).count() == 0


def test_preview_rows_are_source_rows(spark, small_dir):
    src = spark.read.parquet(f"{small_dir}/opportunity.parquet")
    rows = opportunity.opportunity_preview(spark, small_dir).collect()
    assert len(rows) == min(20, src.count())
    assert len({r.opportunity_id for r in rows}) == len(rows)
    picked = spark.createDataFrame(rows, src.schema)
    assert picked.exceptAll(src).count() == 0


def test_jdbc_partitioning_needs_bounds(spark):
    from goldrec.sources.jdbc import read_jdbc

    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:none://unused", "t", partition_column="id")
