"""Jobs over individual (person) records held in a cell table.

Each record's newest ``ri:rawXml`` document is decoded, checked, and read
with the rules of :mod:`goldrec.operators.individual`.  Records whose
payload is missing, empty or ill-formed go to quarantine; nothing fails the
job.  Query functions take ``(spark, tables_dir)`` and return a DataFrame;
``run_*`` functions also write their outputs.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldrec.functions.text import decode_utf8, to_line
from goldrec.functions.xml import prepared, well_formed
from goldrec.operators import individual as ind
from goldrec.operators.cells import ordered_versions
from goldrec.operators.payload import quarantine, record_payloads, usable
from goldrec.plans.tables import PARTY, cells
from goldrec.sinks.files import counted, read_quoted_csv, write_lines, write_parquet, write_quoted_csv
from goldrec.sinks.work import new_path, released, saved
from goldrec.sources.cells import scan_cells

PAYLOAD = "rawXml"


def payloads(
    spark: SparkSession,
    tables_dir: str,
    start: str | None = None,
    stop: str | None = None,
    before_ts: int | None = None,
    cuts: tuple[str, ...] = (),
    without_status: str | None = None,
) -> DataFrame:
    """Newest payload per individual record, with status and quarantine reason.

    ``cuts`` names repeated blocks of :data:`ind.CUTS` to cut in the same pass.
    """
    return record_payloads(
        cells(spark, tables_dir, PARTY), PAYLOAD, start=start, stop=stop, before_ts=before_ts,
        cuts={c: ind.CUTS[c] for c in cuts}, without_status=without_status,
    )


def records(spark: SparkSession, tables_dir: str, cuts: tuple[str, ...] = (), **kw) -> DataFrame:
    """Usable records: ``row_key``, ``status``, ``payload`` and ``cut_<name>`` per cut."""
    return usable(payloads(spark, tables_dir, cuts=cuts, **kw)).select(
        "row_key", "status", "payload", *[f"cut_{c}" for c in cuts]
    )


def core_records(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """``row_key``, ``status`` and the six core fields of every usable record."""
    return ind.with_fields(records(spark, tables_dir, **kw), ind.CORE)


def _fields(spark: SparkSession, tables_dir: str, fields) -> DataFrame:
    df = records(spark, tables_dir).select("row_key", "payload")
    return ind.with_fields(df, fields)


def individual_entity_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity id of each record: first ``//EntityId`` text, 'NA' when absent."""
    return _fields(spark, tables_dir, ["entity_id"])


def individual_preferred_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preferred first, middle and last name, each from the last block tagged Preferred."""
    return _fields(spark, tables_dir, list(ind.NAME_FIELDS))


def individual_birth_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Birth date cut to ten characters, or 2999-01-01."""
    return _fields(spark, tables_dir, ["birth_date"])


def individual_ssns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SSN from identification blocks tagged Social Security Number."""
    return _fields(spark, tables_dir, ["ssn"])


def individual_mailing_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mailing address fields, each from the last qualifying block that has it."""
    return _fields(spark, tables_dir, list(ind.ADDRESS_FIELDS))


def individual_source_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per non-empty source-key block, in document order."""
    df = records(spark, tables_dir, cuts=("keys",)).select("row_key", ind.key_blocks(F.col("cut_keys")).alias("k"))
    return df.select("row_key", F.posexplode("k").alias("p", "b")).select(
        "row_key",
        (F.col("p") + 1).cast("int").alias("position"),
        F.col("b.admin_system").alias("admin_system"),
        F.col("b.admin_party_id").alias("admin_party_id"),
    )


def individual_key_chain_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source-system keys joined as ``system:id,system:id``."""
    df = records(spark, tables_dir, cuts=("keys",))
    return df.select("row_key", ind.key_chain_text(ind.key_blocks(F.col("cut_keys"))).alias("key_chain"))


def individual_name_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name block with its usage tag, one row per block."""
    df = records(spark, tables_dir, cuts=("names",)).select("row_key", ind.name_blocks(F.col("cut_names")).alias("k"))
    return df.select("row_key", F.posexplode("k").alias("p", "b")).select(
        "row_key", (F.col("p") + 1).cast("int").alias("pos"), "b.*"
    )


def individual_address_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every address block with its usage tag, one row per block."""
    df = records(spark, tables_dir, cuts=("addresses",)).select(
        "row_key", ind.address_blocks(F.col("cut_addresses")).alias("k"))
    return df.select("row_key", F.posexplode("k").alias("p", "b")).select(
        "row_key", (F.col("p") + 1).cast("int").alias("pos"), "b.*"
    )


def individual_snapshot_lines(spark: SparkSession, tables_dir: str, start=None, stop=None) -> DataFrame:
    """Six core fields joined by '|' per usable record."""
    df = core_records(spark, tables_dir, start=start, stop=stop)
    return df.select("row_key", to_line(list(ind.CORE)).alias("line"))


def full_lines(df: DataFrame) -> DataFrame:
    """Sixteen-field lines from usable payloads with their ``cut_keys``
    fragments: core, mailing address, key chain."""
    withkeys = df.select(
        "row_key", "payload", ind.key_chain_text(ind.key_blocks(F.col("cut_keys"))).alias("key_chain")
    )
    fields = ind.with_fields(withkeys, [*ind.CORE, *ind.ADDRESS_FIELDS])
    return fields.select("row_key", to_line([*ind.CORE, *ind.ADDRESS_FIELDS, "key_chain"]).alias("line"))


def individual_full_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen-field lines: core fields, mailing address and joined source keys."""
    return full_lines(records(spark, tables_dir, cuts=("keys",)).select("row_key", "payload", "cut_keys"))


def individual_active_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core fields of usable records whose newest status is not exactly 'Deleted'."""
    return core_records(spark, tables_dir, without_status="Deleted")


def extraction_default_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per core field, how many usable records got the default value or ''."""
    df = core_records(spark, tables_dir)
    defaults = {"entity_id": "NA", "birth_date": "2999-01-01"}
    aggs = [F.count(F.lit(1)).alias("total")]
    for f in ind.CORE:
        aggs.append(F.count_if(F.col(f) == F.lit(defaults.get(f, ""))).alias(f"d_{f}"))
        aggs.append(F.count_if(F.col(f) == F.lit("")).alias(f"e_{f}"))
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"d_{f}").alias("defaulted"), F.col(f"e_{f}").alias("empty"))
        for f in ind.CORE
    ])
    return wide.select(F.inline(rows), "total")


def shared_ssn_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SSNs used by two or more distinct entity ids."""
    df = _fields(spark, tables_dir, ["entity_id", "ssn"]).where(F.col("ssn") != "")
    return (
        df.groupBy("ssn")
        .agg(F.count_distinct("entity_id").alias("entities"), F.count(F.lit(1)).alias("row_keys"))
        .where(F.col("entities") >= 2)
    )


def individual_changes_between(spark: SparkSession, tables_dir: str, t1: int = 1640995200000,
                               t2: int = 1704067200000) -> DataFrame:
    """Records whose core snapshot differs between two instants.

    A snapshot at ``t`` uses only cells with ``ts < t``.  Both snapshots come
    from one scan: each aggregate keeps the newest payload before each
    instant, so the table is read and shuffled once.
    """
    cells_df = scan_cells(cells(spark, tables_dir, PARTY), "ri", ["status", PAYLOAD])
    return changes_between(cells_df, t1, t2)


def changes_between(cells_df: DataFrame, t1: int, t2: int) -> DataFrame:
    """Compare each record's core fields at two instants, one row per record.

    One aggregation keeps the newest payload before each instant side by
    side, and both are checked and read in that same row, so the plan has a
    single shuffle (on ``row_key``) and no regrouping.
    """
    is_p = F.col("qualifier") == F.lit(PAYLOAD)

    def newest_before(t):
        hit = is_p & (F.col("ts") < F.lit(t))
        return F.max_by(F.when(hit, F.col("value")), F.when(hit, F.col("ts")))

    both = (
        cells_df.where(F.col("ts") < F.lit(max(t1, t2)))
        .groupBy("row_key")
        .agg(newest_before(t1).alias("_a"), newest_before(t2).alias("_b"))
    )
    decoded = both.select("row_key", decode_utf8(F.col("_a")).alias("pa"), decode_utf8(F.col("_b")).alias("pb"))

    def good(c):
        return F.col(c).isNotNull() & (F.col(c) != "") & well_formed(F.col(c))

    checked = decoded.select("row_key", "pa", "pb", good("pa").alias("oka"), good("pb").alias("okb"))
    ready = checked.where(F.col("oka") | F.col("okb")).select(
        "row_key", "oka", "okb",
        prepared(F.col("pa"), F.col("oka")).alias("pa"),
        prepared(F.col("pb"), F.col("okb")).alias("pb"),
    )
    fa = ind.with_fields(ready, ind.CORE, payload="pa").select(
        "row_key", "oka", "okb", "pb", F.struct(*ind.CORE).alias("a"))
    fb = ind.with_fields(fa, ind.CORE, payload="pb").select(
        "row_key", "oka", "okb", "a", F.struct(*ind.CORE).alias("b"))
    diff = F.filter(
        F.array(*[F.when(F.col("a")[f] != F.col("b")[f], F.lit(f)) for f in ind.CORE]),
        lambda x: x.isNotNull(),
    )
    change = (
        F.when(~F.col("oka"), F.lit("added"))
        .when(~F.col("okb"), F.lit("removed"))
        .when(F.size(diff) > 0, F.lit("changed"))
    )
    empty = F.array().cast("array<string>")
    return (
        fb.select("row_key", change.alias("change"),
                  F.when(change == "changed", diff).otherwise(empty).alias("changed_fields"))
        .where(F.col("change").isNotNull())
    )


def individual_snapshot_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the core snapshot as quoted CSV and read it back.

    Writes to ``out_dir`` (failing if it exists), or to a new folder under the
    session's checkpoint folder.
    """
    out_dir = out_dir or new_path(spark, "individual_snapshot_csv")
    df = core_records(spark, tables_dir).drop("status")
    write_quoted_csv(df, out_dir)
    return read_quoted_csv(spark, out_dir, ["row_key", *ind.CORE])


def record_history(versions: DataFrame) -> DataFrame:
    """Periods in which each record's core fields stayed the same.

    ``versions``: ``row_key``, ``ts`` and the core fields, one row per document
    version.  Versions are compared with the one before them across ranges of
    (row_key, ts), so a record with very many versions is spread over tasks.
    """
    tagged = versions.withColumn("tag", F.to_json(F.struct(*ind.CORE)))
    ranked = ordered_versions(tagged, ["row_key"], "ts", "tag")
    starts = ranked.where(F.col("previous").isNull() | (F.col("previous") != F.col("tag"))).select(
        "row_key", "ts", *ind.CORE, (-F.col("ts")).alias("back"), F.col("version").alias("nth"),
        F.col("versions").alias("total"), F.struct("ts", F.col("version").alias("nth")).alias("start"),
    )
    # Backwards in time, the row before a period's start is the start of the next one.
    ended = ordered_versions(starts, ["row_key"], "back", "start")
    after = F.coalesce(F.col("previous.nth"), F.col("total") + 1)
    return ended.select(
        "row_key", F.col("ts").alias("valid_from"), F.col("previous.ts").alias("valid_to"), *ind.CORE,
        (after - F.col("nth")).cast("long").alias("versions"),
    )


def individual_record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core fields of every record over time, from all stored document versions."""
    documents = scan_cells(cells(spark, tables_dir, PARTY), "ri", [PAYLOAD]).select("row_key", "ts", "value")
    decoded = documents.dropDuplicates(["row_key", "ts"]).select("row_key", "ts", decode_utf8(F.col("value")).alias("payload"))
    checked = decoded.withColumn("ok", well_formed(F.col("payload"))).where("ok")
    ready = checked.select("row_key", "ts", prepared(F.col("payload"), F.col("ok")).alias("payload"))
    return record_history(saved(ind.with_fields(ready, ind.CORE), "versions"))


def merged_records(members: DataFrame) -> DataFrame:
    """One record per cluster, each field from the most recently updated member that has it.

    ``members``: ``cluster_id``, ``cluster_size``, ``row_key``, ``updated_ts``
    and the core fields.  A default is no value; among members updated at the
    same time the smallest row key decides.
    """
    defaults = {"entity_id": "NA", "birth_date": "2999-01-01"}

    def latest(field: str) -> Column:
        empty = defaults.get(field, "")
        has = ~F.col(field).isin("", empty)
        order = F.struct(-F.col("updated_ts"), F.col("row_key"))
        return F.coalesce(F.min_by(F.when(has, F.col(field)), F.when(has, order)), F.lit(empty)).alias(field)

    return members.groupBy("cluster_id").agg(
        F.max("cluster_size").alias("cluster_size"), F.max("updated_ts").alias("updated_ts"), *map(latest, ind.CORE)
    )


def individual_merged_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of likely duplicates, each merged into one record."""
    documents = scan_cells(cells(spark, tables_dir, PARTY), "ri", [PAYLOAD])
    updated = documents.groupBy("row_key").agg(F.max("ts").alias("updated_ts"))
    members = core_records(spark, tables_dir).join(updated, "row_key").join(individual_shared_key_clusters(spark, tables_dir), "row_key")
    return merged_records(members)


def individual_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that the snapshot sets aside, as written beside it."""
    out = new_path(spark, "individual_snapshot")
    run_snapshot_lines(spark, tables_dir, out)
    return spark.read.parquet(f"{out}/quarantine")


# ---------------------------------------------------------------------------
# Jobs that write their results.


def run_snapshot_lines(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    start: str | None = None,
    stop: str | None = None,
    full: bool = False,
) -> dict:
    """Write each usable record as one pipe-joined line, without its row key.

    Scans family ``ri``, qualifiers ``status`` and ``rawXml`` within the key
    bounds; writes ``<out_dir>/lines`` (text) and ``<out_dir>/quarantine``
    (row key and reason, no payload), which appear together; fails if
    ``out_dir`` exists.  Returns the number of records scanned, written and quarantined.  The payloads are
    kept on executor disks while both outputs are written, so the cells are
    scanned and shuffled once; a lost block is recomputed from the scan.
    """
    p = payloads(spark, tables_dir, start=start, stop=stop, cuts=("keys",) if full else ())
    p = p.persist(StorageLevel.DISK_ONLY)
    try:
        good = usable(p).drop("status")
        lines = full_lines(good) if full else ind.with_fields(good, ind.CORE).select(
            "row_key", to_line(list(ind.CORE)).alias("line"))
        lines, obs = counted(lines, "lines")
        bad, qobs = counted(quarantine(p), "quarantine")
        with released(spark, out_dir) as folder:
            write_lines(lines, f"{folder}/lines")
            write_parquet(bad, f"{folder}/quarantine")
        scanned = p.count()
    finally:
        p.unpersist()
    return {"scanned": scanned, "written": obs.get["rows"], "quarantined": qobs.get["rows"]}


def run_active_records(spark: SparkSession, tables_dir: str, out_dir: str) -> int:
    """Write the non-deleted core snapshot as Parquet; fails if the path exists."""
    df, obs = counted(individual_active_records(spark, tables_dir), "active")
    write_parquet(df, out_dir)
    return obs.get["rows"]


def individual_shared_key_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records grouped into components linked by shared source keys or SSNs.

    A source key links only when both its system and id are non-empty.
    """
    from goldrec.operators.clusters import connected_components, with_sizes
    from goldrec.sinks.work import checkpoint_dir

    checkpoint_dir(spark)
    recs = records(spark, tables_dir, cuts=("keys",)).select(
        "row_key", "payload", ind.key_blocks(F.col("cut_keys")).alias("keys")
    )
    recs = ind.with_fields(recs, ["ssn"]).checkpoint()
    key_links = recs.select("row_key", F.explode("keys").alias("k")).where(
        (F.col("k.admin_system") != "") & (F.col("k.admin_party_id") != "")
    ).select(
        F.col("row_key").alias("node"),
        F.concat(F.lit("key\u0001"), F.col("k.admin_system"), F.lit("\u0001"), F.col("k.admin_party_id")).alias("grp"),
    )
    ssn_links = recs.where(F.col("ssn") != "").select(
        F.col("row_key").alias("node"), F.concat(F.lit("ssn\u0001"), F.col("ssn")).alias("grp")
    )
    comps = connected_components(recs.select(F.col("row_key").alias("node")), key_links.unionByName(ssn_links))
    return with_sizes(comps).select(F.col("node").alias("row_key"), "cluster_id", "cluster_size")
