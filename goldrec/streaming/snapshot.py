"""Keep a record snapshot current from a stream of cells.

Plan: a streaming aggregation on ``row_key`` keeps, in the state store, the
newest payload and status cell seen so far (``max_by`` on ``ts``), so a late
old version never replaces a newer one.  In ``update`` mode each micro-batch
emits only the keys it changed; ``foreachBatch`` extracts their fields and
writes them to ``<out>/log/batch_id=<n>``, overwriting that folder, so a
batch replayed after a restart rewrites the same rows instead of adding
more.  A key whose newest payload is unusable gets a tombstone row, and
its row key and reason go to ``<out>/quarantine/batch_id=<n>``.

The snapshot is the newest row per key without a tombstone
(:func:`read_snapshot`).  Every few batches the stream folds the log into a
base table recorded in a manifest (:func:`compact_log`), so a read scans
the newest base plus a bounded number of log folders.  Checkpointed offsets and state make a restart
resume where the last committed batch ended.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from goldrec.functions.text import decode_utf8
from goldrec.functions.xml import prepared, well_formed
from goldrec.sinks.work import exists
from goldrec.sources.cells import CELL_COLUMNS

CELL_SCHEMA = "row_key STRING, family STRING, qualifier STRING, ts BIGINT, value BINARY"


def read_cell_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Cell files (Parquet) landing in ``folder``, as a stream."""
    reader = spark.readStream.schema(CELL_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder).select(*CELL_COLUMNS)


def newest_per_key(cells: DataFrame, payload_qualifier: str, family: str = "ri",
                   status_qualifier: str = "status") -> DataFrame:
    """Streaming aggregate: newest payload and status bytes per row key."""
    scoped = cells.where((F.col("family") == family) & F.col("qualifier").isin(payload_qualifier, status_qualifier))
    is_p = F.col("qualifier") == payload_qualifier
    is_s = F.col("qualifier") == status_qualifier
    return scoped.groupBy("row_key").agg(
        F.max_by(F.when(is_p, F.col("value")), F.when(is_p, F.col("ts"))).alias("payload_bytes"),
        F.max_by(F.when(is_s, F.col("value")), F.when(is_s, F.col("ts"))).alias("status_bytes"),
    )


def _upsert_batch(extract: Callable[[DataFrame], DataFrame], fields: list[str], out: str, compact_every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = batch.select(
            "row_key",
            decode_utf8(F.col("status_bytes")).alias("status"),
            decode_utf8(F.col("payload_bytes")).alias("payload"),
        )
        checked = decoded.select(
            "row_key", "status", "payload",
            (F.col("payload").isNotNull() & (F.col("payload") != "") & well_formed(F.col("payload"))).alias("_ok"),
        # Two outputs are written from these rows.
        ).persist(StorageLevel.DISK_ONLY)
        try:
            _write_batch(checked, extract, fields, out, batch_id)
        finally:
            checked.unpersist()
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_log(batch.sparkSession, out, fields, batch_id)

    return write


def _write_batch(checked: DataFrame, extract: Callable[[DataFrame], DataFrame], fields: list[str], out: str, batch_id: int) -> None:
    """The batch's log and quarantine folders, overwritten if the batch is replayed."""
    # One pass: unusable payloads reach XPath as NULL and leave a tombstone.
    guarded = checked.select("row_key", "status", "_ok", prepared(F.col("payload"), F.col("_ok")).alias("payload"))
    extracted = extract(guarded)
    ok = F.col("_ok")
    rows = extracted.select(
        "row_key",
        F.when(ok, F.col("status")).alias("status"),
        *[F.when(ok, F.col(f)).alias(f) for f in fields],
        (~ok).alias("deleted"),
    )
    rows.write.mode("overwrite").parquet(f"{out}/log/batch_id={batch_id}")
    reason = (
        F.when(F.col("payload").isNull(), F.lit("missing"))
        .when(F.col("payload") == "", F.lit("empty"))
        .otherwise(F.lit("ill_formed"))
    )
    bad = checked.where(~F.col("_ok")).select("row_key", reason.alias("reason"))
    bad.write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")


def _bases(spark: SparkSession, out: str) -> dict[int, str]:
    """Folder of each recorded base by the last batch it holds."""
    if not exists(spark, f"{out}/manifest"):
        return {}
    lines = (json.loads(r.value) for r in spark.read.text(f"{out}/manifest").collect())
    return {x["upto"]: x["folder"] for x in lines}


def compact_log(spark: SparkSession, out: str, fields: list[str], upto: int) -> None:
    """Fold the snapshot as of batch ``upto`` into a new folder under ``<out>/base``.

    The base is written first and then recorded in ``<out>/manifest``; readers
    only trust recorded bases, so a stop at any point leaves a readable
    snapshot.  A replayed batch builds its base again, from older bases and the
    log only and in a folder of its own, so it never writes what it reads.
    """
    current = read_snapshot(spark, out, fields, upto=upto)
    folder = f"upto={upto}-{uuid.uuid4().hex[:12]}"
    current.write.parquet(f"{out}/base/{folder}")
    line = json.dumps({"upto": upto, "folder": folder})
    spark.createDataFrame([(line,)], "value string").write.mode("append").text(f"{out}/manifest")


def start_snapshot_stream(
    cells: DataFrame,
    payload_qualifier: str,
    extract: Callable[[DataFrame], DataFrame],
    fields: list[str],
    out: str,
    checkpoint: str,
    available_now: bool = True,
    compact_every: int = 10,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the upserting snapshot stream over a cell stream.

    ``extract`` maps a frame of usable ``(row_key, status, payload)`` rows to
    one that adds ``fields``.  Every ``compact_every`` micro-batches the log
    is folded into a base table, so reading the snapshot never scans more
    than ``compact_every`` log folders beyond the newest base.

    ``state_partitions`` sets the number of state-store partitions when the
    query first starts (the checkpoint keeps it afterwards); by default the
    session's ``spark.sql.shuffle.partitions`` applies.
    """
    latest = newest_per_key(cells, payload_qualifier)
    writer = (
        latest.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_batch(extract, fields, out, compact_every))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    if not state_partitions:
        return writer.start()
    spark = cells.sparkSession
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def read_snapshot(spark: SparkSession, out: str, fields: list[str], upto: int | None = None) -> DataFrame:
    """The snapshot (as of batch ``upto``, or now): newest row per key from the
    newest recorded base (one from before ``upto``) and the later log folders,
    tombstones removed."""
    cols = ["status", *fields, "deleted"]
    bases = {b: folder for b, folder in _bases(spark, out).items() if upto is None or b < upto}
    log = spark.read.parquet(f"{out}/log")
    if upto is not None:
        log = log.where(F.col("batch_id") <= upto)
    parts = []
    if bases:
        base_id = max(bases)
        log = log.where(F.col("batch_id") > base_id)
        base = spark.read.parquet(f"{out}/base/{bases[base_id]}")
        parts.append(base.select("row_key", *[F.col(c) for c in cols[:-1]], F.lit(False).alias("deleted"),
                                 F.lit(base_id).cast(log.schema["batch_id"].dataType).alias("batch_id")))
    parts.append(log.select("row_key", *cols, "batch_id"))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    newest = rows.groupBy("row_key").agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("r"))
    return newest.where(~F.col("r.deleted")).select("row_key", *[F.col(f"r.{c}").alias(c) for c in ["status", *fields]])


def compact_snapshot(spark: SparkSession, out: str, fields: list[str], target: str) -> None:
    """Write the current snapshot as one table at ``target`` (fails if it exists)."""
    read_snapshot(spark, out, fields).write.mode("errorifexists").parquet(target)
