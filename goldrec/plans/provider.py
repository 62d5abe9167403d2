"""Jobs over healthcare-provider records: cell table and line files.

The cell-table jobs read each record's newest ``ri:rawMsg`` document; the
line-file jobs read one document per text line.  Unusable payloads go to
quarantine.  Query functions take ``(spark, tables_dir)``; ``run_*``
functions also write their outputs.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldrec.functions.text import strip_edges, to_line
from goldrec.functions.xml import parse_xml, prepared, scanned, well_formed
from goldrec.operators import provider as prov
from goldrec.operators import provider_layout as layout
from goldrec.operators.payload import quarantine, record_payloads, usable
from goldrec.plans.tables import PROVIDER, cells, table
from goldrec.sinks.files import counted, write_lines, write_parquet
from goldrec.sinks.work import new_path, released

PAYLOAD = "rawMsg"
LINES = "provider_lines"

SNAPSHOT_ORDER = ("entity_id", "first_name", "middle_name", "last_name", "birth_date", "ssn",
                  "address_line_1", "city", "zip", "state", "county", "country", "latitude", "longitude")


def payloads(spark: SparkSession, tables_dir: str, start=None, stop=None, before_ts=None,
             cuts: tuple[str, ...] = ()) -> DataFrame:
    """Newest payload per provider record, with status and quarantine reason.

    ``cuts`` names repeated elements of :data:`prov.CUTS` to cut in the same pass.
    """
    return record_payloads(cells(spark, tables_dir, PROVIDER), PAYLOAD, start=start, stop=stop, before_ts=before_ts,
                           cuts={c: prov.CUTS[c] for c in cuts})


def records(spark: SparkSession, tables_dir: str, cuts: tuple[str, ...] = (), **kw) -> DataFrame:
    """Usable records: ``row_key``, ``status``, ``payload`` and ``cut_<name>`` per cut."""
    return usable(payloads(spark, tables_dir, cuts=cuts, **kw)).select(
        "row_key", "status", "payload", *[f"cut_{c}" for c in cuts]
    )


def identity(df: DataFrame) -> DataFrame:
    """Enterprise id, name, birth date, SSN and NPI of usable payloads."""
    return prov.with_fields(df, prov.identity_exprs(npi=True))


def provider_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity fields of every usable provider record."""
    return identity(records(spark, tables_dir).select("row_key", "payload"))


def provider_tax_ssns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SSN from the roles' tax identifiers named SSN."""
    df = records(spark, tables_dir).select("row_key", "payload")
    return prov.with_fields(df, {"ssn": prov.tax_ssn_expr()})


def provider_collapsed_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One practice location per record, each field the last value across roles."""
    df = records(spark, tables_dir).select("row_key", "payload")
    base = prov.xp(prov.ROLE + prov.LOC)
    exprs = {k: prov.last(base + prov.xp(p)) for k, p in prov.LOCATION_FIELDS.items()}
    exprs["_part1"] = prov.last(base + prov.xp("/postalCode/part1"))
    exprs["_part2"] = prov.last(base + prov.xp("/postalCode/part2"))
    out = prov.with_fields(df, exprs)
    return out.select("row_key", *prov.ADDRESS_ORDER)


def snapshot_lines(df: DataFrame) -> DataFrame:
    """Fourteen-field lines: identity fields and the collapsed location."""
    fields = prov.with_fields(df, prov.identity_exprs(collapsed_location=True))
    return fields.select("row_key", to_line(list(SNAPSHOT_ORDER)).alias("line"))


def provider_snapshot_lines(spark: SparkSession, tables_dir: str, start=None, stop=None) -> DataFrame:
    """Each usable provider record as one fourteen-field pipe-joined line."""
    return snapshot_lines(records(spark, tables_dir, start=start, stop=stop).select("row_key", "payload"))


def _roles(spark: SparkSession, tables_dir: str, with_ids: bool) -> DataFrame:
    df = records(spark, tables_dir, cuts=("roles",)).select(
        "row_key", prov.role_structs(F.col("cut_roles"), with_ids).alias("r"))
    return df.select("row_key", F.posexplode("r").alias("p", "role")).select(
        "row_key", (F.col("p") + 1).cast("int").alias("role_pos"), "role"
    )


def provider_role_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One practice-location row per role, with the composed postal code."""
    return _roles(spark, tables_dir, False).select(
        "row_key", "role_pos", *[F.col(f"role.{k}").alias(k) for k in prov.ADDRESS_ORDER]
    )


def provider_role_organizations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per role: organisation id and (carried-forward) organisation name."""
    return _roles(spark, tables_dir, True).select(
        "row_key", "role_pos", "role.organization_id", "role.organization_name"
    )


def provider_role_tax_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per role: tax identifier type and value."""
    return _roles(spark, tables_dir, True).select("row_key", "role_pos", "role.tax_type", "role.tax_id")


def provider_roles_per_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many records have each number of roles."""
    df = records(spark, tables_dir).select(prov.role_count(F.col("payload")).alias("roles"))
    return df.groupBy("roles").agg(F.count(F.lit(1)).alias("records"))


def provider_role_source_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every role-level source identifier candidate, in document order."""
    df = records(spark, tables_dir, cuts=("role_ids",)).select(
        "row_key", prov.role_source_ids(F.col("cut_role_ids")).alias("ids"))
    return df.select("row_key", F.posexplode("ids").alias("p", "i")).select(
        "row_key", (F.col("p") + 1).cast("int").alias("pos"),
        F.col("i.role_pos").alias("role_pos"), "i.name", "i.value", "i.eff_start_date", "i.has_eff_date",
    )


def provider_current_source_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current identifier of the two tracked source systems, per record."""
    df = records(spark, tables_dir, cuts=("role_id_parts",)).select(
        "row_key", prov.current_source_keys(F.col("cut_role_id_parts")).alias("k"))
    return df.select("row_key", F.inline("k"))


def provider_identifier_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every identifier with carried-forward source, value and dates."""
    df = records(spark, tables_dir, cuts=("ids",)).select(
        "row_key", prov.identifier_history(F.col("cut_ids")).alias("h"))
    return df.select("row_key", F.posexplode("h").alias("p", "i")).select(
        "row_key", (F.col("p") + 1).cast("int").alias("pos"), "i.*"
    )


def provider_source_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifier history counted per source name."""
    h = provider_identifier_history(spark, tables_dir)
    return h.groupBy("sourcename").agg(
        F.count(F.lit(1)).alias("identifiers"),
        F.count_distinct("row_key").alias("records"),
        F.count_if(F.col("neweffenddate") == "").alias("open"),
    )


CURRENT_KEYS_CUTS = ("roles", "role_id_parts")
GOLDEN_CUTS = ("roles", "ids")


def current_keys(df: DataFrame) -> DataFrame:
    """Nested provider records: identity, one address per role (last role
    first), and the current keys of the two tracked sources.  ``df`` holds
    usable payloads with the :data:`CURRENT_KEYS_CUTS` fragments."""
    nested = df.select(
        "row_key", "payload",
        F.reverse(prov.role_structs(F.col("cut_roles"), False)).alias("address"),
        prov.current_source_keys(F.col("cut_role_id_parts")).alias("key_chain"),
    )
    ident = prov.with_fields(nested, prov.identity_exprs())
    return ident.select("row_key", *prov.IDENTITY, "address", "key_chain")


def provider_current_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Providers as nested records with addresses and current source keys."""
    return current_keys(records(spark, tables_dir, cuts=CURRENT_KEYS_CUTS).drop("status"))


def golden_records(df: DataFrame, carry_forward: bool = True) -> DataFrame:
    """Full nested provider records: identity with NPI, one address per role
    with organisation and tax ids, and the identifier history, both lists
    last item first.  ``df`` holds ``row_key`` and usable payloads.  Without
    ``carry_forward``, what a role or identifier lacks is '' instead of the
    value of an earlier one.

    Documents of the usual layout are read in one parse; only the others are
    cut into fragments and read with XPath.
    """
    # Behind explode, the parse is not copied into each expression that uses it.
    parsed = df.select("row_key", "payload", F.explode(F.array(parse_xml(F.col("payload"), layout.LAYOUT))).alias("x"))
    checked = parsed.select("row_key", "payload", "x", layout.fits("payload", "x").alias("fits"))
    read = checked.select(
        "row_key", F.when(F.col("fits"), layout.golden_record("x", carry_forward)).alias("record"), F.when(~F.col("fits"), F.col("payload")).alias("payload")
    )
    cut = read.withColumn("cut", scanned(F.col("payload"), {c: prov.CUTS[c] for c in GOLDEN_CUTS}))
    nested = cut.select(
        "row_key", "record", "payload",
        F.reverse(prov.role_structs(F.col("cut.roles"), True, carry_forward)).alias("address"),
        F.reverse(prov.identifier_history(F.col("cut.ids"), carry_forward)).alias("key_chain"),
    )
    found = prov.with_fields(nested, prov.identity_exprs(npi=True))
    fields = [*prov.IDENTITY, "npi_id", "address", "key_chain"]
    return found.select("row_key", *[F.when(F.col("record").isNotNull(), F.col("record")[f]).otherwise(F.col(f)).alias(f) for f in fields])


def provider_golden_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Providers as full nested records (identity, NPI, roles, identifier history)."""
    return golden_records(records(spark, tables_dir))


def provider_inherited_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that a role or identifier of the nested records takes from an earlier one.

    :func:`golden_records` without ``carry_forward`` gives the records without them.
    """
    df = records(spark, tables_dir, cuts=GOLDEN_CUTS)
    items = prov.own_values(df, "cut_roles", "address", prov.CARRIED_ROLE_FIELDS).unionByName(
        prov.own_values(df, "cut_ids", "key_chain", prov.IDENTIFIER_FIELDS)
    )
    earlier = Window.partitionBy("row_key", "list", "field").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.last(F.when(F.col("value").isNotNull(), F.struct("value", "pos")), ignorenulls=True).over(earlier)
    missing = items.withColumn("seen", seen).where(F.col("value").isNull() & F.col("seen").isNotNull())
    return missing.select("row_key", "list", "pos", "field", "seen.value", F.col("seen.pos").alias("from_pos"))


def shared_npi_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NPIs found with two or more distinct enterprise ids."""
    df = provider_identity(spark, tables_dir).where(F.col("npi_id") != "")
    return (
        df.groupBy("npi_id")
        .agg(F.count_distinct("entity_id").alias("entities"), F.count(F.lit(1)).alias("row_keys"))
        .where(F.col("entities") >= 2)
    )


# ---------------------------------------------------------------------------
# Line files: one XML document per line.


def line_payloads(lines: DataFrame, column: str = "line") -> DataFrame:
    """Non-blank lines stripped of U+0000..U+0020 at both ends, with a
    well-formedness flag: ``payload``, ``well_formed``."""
    stripped = lines.select(strip_edges(F.col(column)).alias("payload")).where(F.col("payload") != "")
    return stripped.select("payload", well_formed(F.col("payload")).alias("well_formed"))


def provider_line_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stripped, non-blank lines of the provider line file, flagged well-formed or not."""
    return line_payloads(table(spark, tables_dir, LINES))


def file_records(lines: DataFrame, column: str = "line") -> DataFrame:
    """Six typed fields per well-formed line (ill-formed lines are dropped)."""
    return flagged_records(line_payloads(lines, column))


def flagged_records(flagged: DataFrame) -> DataFrame:
    """Six typed fields of the well-formed rows of :func:`line_payloads`."""
    good = flagged.where("well_formed").select(prepared(F.col("payload"), F.col("well_formed")).alias("payload"))
    fields = prov.with_fields(good, prov.file_line_exprs())
    return fields.select(*prov.IDENTITY)


def provider_file_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider line file to six typed columns per well-formed line: written as
    Parquet with a quarantine of the other lines, and read back."""
    out = new_path(spark, "provider_file_records")
    run_file_records(spark, table(spark, tables_dir, LINES), out)
    return spark.read.parquet(f"{out}/records")


def file_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    return file_records(lines, column).select(to_line(list(prov.IDENTITY)).alias("line"))


def provider_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider line file to six-field pipe-joined lines."""
    return file_lines(table(spark, tables_dir, LINES))


# ---------------------------------------------------------------------------
# Jobs that write their results.


def run_snapshot_lines(spark: SparkSession, tables_dir: str, out_dir: str, start=None, stop=None) -> dict:
    """Write fourteen-field lines to ``<out_dir>/lines`` and the quarantine to
    ``<out_dir>/quarantine``, which appear
    together; fails if ``out_dir`` exists.  Returns counts."""
    p = payloads(spark, tables_dir, start=start, stop=stop).persist(StorageLevel.DISK_ONLY)
    try:
        lines, obs = counted(snapshot_lines(usable(p).select("row_key", "payload")), "lines")
        bad, qobs = counted(quarantine(p), "quarantine")
        with released(spark, out_dir) as folder:
            write_lines(lines, f"{folder}/lines")
            write_parquet(bad, f"{folder}/quarantine")
        scanned = p.count()
    finally:
        p.unpersist()
    return {"scanned": scanned, "written": obs.get["rows"], "quarantined": qobs.get["rows"]}


def run_current_keys(spark: SparkSession, tables_dir: str, out_dir: str, golden: bool = False,
                     carry_forward: bool = True) -> dict:
    """Write nested provider records (without row key) as Parquet to
    ``<out_dir>/records`` and the quarantine to ``<out_dir>/quarantine``, which
    appear together; fails if ``out_dir`` exists."""
    p = payloads(spark, tables_dir, cuts=() if golden else CURRENT_KEYS_CUTS).persist(StorageLevel.DISK_ONLY)
    try:
        good = usable(p).drop("status")
        recs = golden_records(good, carry_forward) if golden else current_keys(good)
        recs, obs = counted(recs.drop("row_key"), "records")
        bad, qobs = counted(quarantine(p), "quarantine")
        with released(spark, out_dir) as folder:
            write_parquet(recs, f"{folder}/records")
            write_parquet(bad, f"{folder}/quarantine")
        scanned = p.count()
    finally:
        p.unpersist()
    return {"scanned": scanned, "written": obs.get["rows"], "quarantined": qobs.get["rows"]}


def run_file_lines(spark: SparkSession, lines: DataFrame, out_dir: str, column: str = "line") -> dict:
    """Write six-field lines to ``<out_dir>/lines`` and ill-formed lines to
    ``<out_dir>/quarantine``, which appear
    together; fails if ``out_dir`` exists."""
    flagged = line_payloads(lines, column).persist(StorageLevel.DISK_ONLY)
    try:
        good = flagged.where("well_formed").select(prepared(F.col("payload"), F.col("well_formed")).alias("payload"))
        out = prov.with_fields(good, prov.file_line_exprs()).select(to_line(list(prov.IDENTITY)).alias("line"))
        out, obs = counted(out, "lines")
        bad, qobs = counted(flagged.where(~F.col("well_formed")).select("payload"), "quarantine")
        with released(spark, out_dir) as folder:
            write_lines(out, f"{folder}/lines")
            write_parquet(bad, f"{folder}/quarantine")
    finally:
        flagged.unpersist()
    return {"written": obs.get["rows"], "quarantined": qobs.get["rows"]}


def run_file_records(spark: SparkSession, lines: DataFrame, out_dir: str, column: str = "line") -> dict:
    """Write the six fields of each line as typed columns to ``<out_dir>/records``
    and ill-formed lines to ``<out_dir>/quarantine``, which appear
    together; fails if ``out_dir`` exists."""
    flagged = line_payloads(lines, column).persist(StorageLevel.DISK_ONLY)
    try:
        records, obs = counted(flagged_records(flagged), "records")
        bad, qobs = counted(flagged.where(~F.col("well_formed")).select("payload"), "quarantine")
        with released(spark, out_dir) as folder:
            write_parquet(records, f"{folder}/records")
            write_parquet(bad, f"{folder}/quarantine")
    finally:
        flagged.unpersist()
    return {"written": obs.get["rows"], "quarantined": qobs.get["rows"]}


def provider_shared_id_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records grouped into components linked by a shared NPI or SSN."""
    from goldrec.operators.clusters import connected_components, with_sizes
    from goldrec.sinks.work import checkpoint_dir

    checkpoint_dir(spark)
    ids = provider_identity(spark, tables_dir).select("row_key", "npi_id", "ssn").checkpoint()
    links = ids.where(F.col("npi_id") != "").select(
        F.col("row_key").alias("node"), F.concat(F.lit("npi\u0001"), F.col("npi_id")).alias("grp")
    ).unionByName(ids.where(F.col("ssn") != "").select(
        F.col("row_key").alias("node"), F.concat(F.lit("ssn\u0001"), F.col("ssn")).alias("grp")
    ))
    comps = connected_components(ids.select(F.col("row_key").alias("node")), links)
    return with_sizes(comps).select(F.col("node").alias("row_key"), "cluster_id", "cluster_size")
