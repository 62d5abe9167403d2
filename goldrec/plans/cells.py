"""Jobs over the raw cell tables: scans, newest versions, profiles, upkeep.

These read cells only; none parses XML except :func:`payload_validity` and
the entity-id profiles, which reuse the record jobs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldrec.functions.text import decode_utf8
from goldrec.operators.cells import (
    compact,
    decoded_cells,
    drop_deleted,
    latest_cells as newest,
    status_history as history,
    version_profile,
)
from goldrec.operators import provider as provider_rules
from goldrec.operators.payload import record_payloads
from goldrec.plans import individual, provider
from goldrec.plans.tables import PARTY, PAYLOAD_QUALIFIER, PROVIDER, cells
from goldrec.sources.cells import key_range, scan_cells, time_range

TABLES = (PARTY, PROVIDER)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def cells_in_family(spark: SparkSession, tables_dir: str, family: str = "ri",
                    qualifiers=("status", "rawXml")) -> DataFrame:
    """Party cells of one family and qualifier list, stored copies kept."""
    return scan_cells(cells(spark, tables_dir, PARTY), family, list(qualifiers))


CELLS_IN_FAMILY_SQL = """
SELECT row_key, family, qualifier, ts, value FROM party_cells
WHERE family = 'ri' AND qualifier IN ('status', 'rawXml')
"""


def cells_in_key_range(spark: SparkSession, tables_dir: str, start: str = "1", stop: str = "110900230") -> DataFrame:
    """Party cells with ``start <= row_key < stop`` in byte order."""
    return key_range(cells(spark, tables_dir, PARTY), start, stop)


CELLS_IN_KEY_RANGE_SQL = """
SELECT row_key, family, qualifier, ts, value FROM party_cells
WHERE row_key >= '1' AND row_key < '110900230'
"""


def cells_in_time_range(spark: SparkSession, tables_dir: str, min_ts: int = 1577836800000,
                        max_ts: int = 1704067200000) -> DataFrame:
    """Provider cells with ``min_ts <= ts < max_ts``."""
    return time_range(cells(spark, tables_dir, PROVIDER), min_ts, max_ts)


CELLS_IN_TIME_RANGE_SQL = """
SELECT row_key, family, qualifier, ts, value FROM provider_cells
WHERE ts >= 1577836800000 AND ts < 1704067200000
"""


def latest_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest status and rawXml per party record."""
    return newest(cells(spark, tables_dir, PARTY), {"status": "status", "rawXml": "raw_xml"})


def latest_cells_as_of(spark: SparkSession, tables_dir: str, as_of: int = 1704067200000) -> DataFrame:
    """Newest status and rawMsg per provider record among cells before ``as_of``."""
    before = time_range(cells(spark, tables_dir, PROVIDER), None, as_of)
    return newest(before, {"status": "status", "rawMsg": "raw_msg"})


def records_not_deleted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Party records whose newest status is not exactly 'Deleted'."""
    return drop_deleted(latest_cells(spark, tables_dir))


def cell_text_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every provider cell with its value as text and a validity flag."""
    return decoded_cells(cells(spark, tables_dir, PROVIDER))


def cell_scan_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and cells returned by a snapshot scan of each cell table."""
    frames = []
    for t in TABLES:
        scanned = scan_cells(cells(spark, tables_dir, t), "ri", ["status", PAYLOAD_QUALIFIER[t]])
        frames.append(scanned.agg(
            F.lit(t).alias("table_name"),
            F.count_distinct("row_key").alias("records"),
            F.count(F.lit(1)).alias("cells"),
        ))
    return _union(frames)


CELL_SCAN_COUNT_SQL = """
SELECT 'party_cells' AS table_name, count(DISTINCT row_key) AS records, count(*) AS cells
FROM party_cells WHERE family = 'ri' AND qualifier IN ('status', 'rawXml')
UNION ALL
SELECT 'provider_cells', count(DISTINCT row_key), count(*)
FROM provider_cells WHERE family = 'ri' AND qualifier IN ('status', 'rawMsg')
"""


def cell_versions_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions, first and last ts per (table, row_key, qualifier), family ri."""
    return _union([
        version_profile(cells(spark, tables_dir, t)).select(F.lit(t).alias("table_name"), "*") for t in TABLES
    ])


CELL_VERSIONS_PER_KEY_SQL = """
SELECT 'party_cells' AS table_name, row_key, qualifier, count(DISTINCT ts) AS versions,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM party_cells WHERE family = 'ri' GROUP BY row_key, qualifier
UNION ALL
SELECT 'provider_cells', row_key, qualifier, count(DISTINCT ts), min(ts), max(ts)
FROM provider_cells WHERE family = 'ri' GROUP BY row_key, qualifier
"""


def latest_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per newest status in each table; no status is a NULL group."""
    frames = []
    for t in TABLES:
        ri = scan_cells(cells(spark, tables_dir, t), "ri")
        hit = F.col("qualifier") == "status"
        per_key = ri.groupBy("row_key").agg(
            F.max_by(F.when(hit, F.col("value")), F.when(hit, F.col("ts"))).alias("s")
        )
        frames.append(
            per_key.select(decode_utf8(F.col("s")).alias("status"))
            .groupBy("status").agg(F.count(F.lit(1)).alias("records"))
            .select(F.lit(t).alias("table_name"), "status", "records")
        )
    return _union(frames)


LATEST_STATUS_COUNTS_SQL = """
WITH keys AS (
  SELECT 'party_cells' AS table_name, row_key,
         arg_max(CASE WHEN qualifier = 'status' THEN value END,
                 CASE WHEN qualifier = 'status' THEN ts END) AS s
  FROM party_cells WHERE family = 'ri' GROUP BY row_key
  UNION ALL
  SELECT 'provider_cells', row_key,
         arg_max(CASE WHEN qualifier = 'status' THEN value END,
                 CASE WHEN qualifier = 'status' THEN ts END)
  FROM provider_cells WHERE family = 'ri' GROUP BY row_key
)
SELECT table_name, decode(s) AS status, count(*) AS records FROM keys GROUP BY table_name, s
"""


def status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status versions per record in ts order, with the previous status."""
    return _union([
        history(cells(spark, tables_dir, t)).select(F.lit(t).alias("table_name"), "*") for t in TABLES
    ])


STATUS_HISTORY_SQL = """
WITH s AS (
  SELECT DISTINCT 'party_cells' AS table_name, row_key, ts, value FROM party_cells
  WHERE family = 'ri' AND qualifier = 'status'
  UNION ALL
  SELECT DISTINCT 'provider_cells', row_key, ts, value FROM provider_cells
  WHERE family = 'ri' AND qualifier = 'status'
)
SELECT table_name, row_key, ts,
       CAST(row_number() OVER (PARTITION BY table_name, row_key ORDER BY ts) AS INTEGER) AS version,
       decode(value) AS status,
       decode(lag(value) OVER (PARTITION BY table_name, row_key ORDER BY ts)) AS previous_status
FROM s
"""


def cell_table_compaction(spark: SparkSession, tables_dir: str, max_versions: int = 3) -> DataFrame:
    """Party cells without copies, newest ``max_versions`` per cell."""
    return compact(cells(spark, tables_dir, PARTY), max_versions)


CELL_TABLE_COMPACTION_SQL = """
WITH d AS (SELECT DISTINCT row_key, family, qualifier, ts, value FROM party_cells)
SELECT row_key, family, qualifier, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS r FROM d
) WHERE r <= 3
"""


def run_compaction(spark: SparkSession, cells_df: DataFrame, out_dir: str, max_versions: int = 3) -> None:
    """Write the compacted cells as Parquet ordered by row key.

    The cells come in ranges of ``(row_key, ts)``, which spreads even a hot
    record over several files while keeping each file's key span narrow, so
    Parquet min/max statistics let key-range scans skip files and row groups.
    """
    out = compact(cells_df, max_versions).sortWithinPartitions("row_key", "ts")
    out.write.mode("errorifexists").parquet(out_dir)


def payload_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's newest payload classified: usable or why not."""
    frames = []
    for t in TABLES:
        p = record_payloads(cells(spark, tables_dir, t), PAYLOAD_QUALIFIER[t], status_qualifier=None,
                            whole_family=True)
        frames.append(p.select(F.lit(t).alias("table_name"), "row_key", "reason", "utf8_valid"))
    return _union(frames)


def run_payload_validity(spark: SparkSession, tables_dir: str, out_dir: str) -> int:
    """Write the quarantine rows (non-NULL reason, no payload text) as Parquet."""
    bad = payload_validity(spark, tables_dir).where(F.col("reason").isNotNull())
    bad.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir).count()


def _entity_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    party = individual.individual_entity_ids(spark, tables_dir).select(F.lit(PARTY).alias("table_name"), "row_key", "entity_id")
    id_exprs = {k: v for k, v in provider_rules.identity_exprs().items() if k in ("_has_id", "_id")}
    prov = (
        provider_rules.with_fields(provider.records(spark, tables_dir).select("row_key", "payload"), id_exprs)
        .select(F.lit(PROVIDER).alias("table_name"), "row_key", "entity_id")
    )
    return party.unionByName(prov)


def entity_id_row_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity ids stored under two or more row keys, per table."""
    ids = _entity_ids(spark, tables_dir).where(~F.col("entity_id").isin("NA", ""))
    return (
        ids.groupBy("table_name", "entity_id")
        .agg(F.count(F.lit(1)).alias("row_keys"), F.min("row_key").alias("first_row_key"))
        .where(F.col("row_keys") >= 2)
    )


def approx_distinct_entities(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct entity ids per table.

    ``rsd`` 0.01 keeps the estimate well inside 5% of the exact count; the
    sketch is merged map-side, so the cost is one small row per task.
    """
    ids = _entity_ids(spark, tables_dir)
    return ids.groupBy("table_name").agg(
        F.approx_count_distinct("entity_id", rsd).cast("double").alias("distinct_entities"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_payload_size_quantiles(spark: SparkSession, tables_dir: str, qs=(0.5, 0.9, 0.99),
                                  accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of newest payload size per table, and the max.

    ``percentile_approx`` with accuracy 10000 keeps the rank error below
    1/10000 of n, far inside 1%.
    """
    frames = []
    for t in TABLES:
        q = PAYLOAD_QUALIFIER[t]
        # Only the size travels: a fixed-width max_by buffer, hash-aggregated,
        # instead of the payload bytes.
        scanned = scan_cells(cells(spark, tables_dir, t), "ri", [q])
        sizes = scanned.groupBy("row_key").agg(
            F.max_by(F.length("value").cast("long"), F.col("ts")).alias("n")
        ).select("n")
        agg = sizes.agg(
            F.percentile_approx("n", list(qs), accuracy).alias("v"),
            F.max("n").alias("max_bytes"),
        )
        frames.append(agg.select(
            F.lit(t).alias("table_name"),
            F.inline(F.arrays_zip(F.array(*[F.lit(float(x)) for x in qs]).alias("q"), F.col("v").alias("payload_bytes"))),
            "max_bytes",
        ))
    return _union(frames).select("table_name", "q", F.col("payload_bytes").cast("long"), "max_bytes")
