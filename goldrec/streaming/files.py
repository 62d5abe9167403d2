"""File streams: line files and delimited feeds landing in a folder.

Both run with checkpointed offsets.  The delimited feed uses the Parquet file
sink, whose commit log makes each file's rows appear exactly once.  The
provider line stream writes two outputs per micro-batch (lines and the
quarantine) into folders named by batch id, overwritten on replay, so a
restart neither loses nor repeats a line.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from goldrec.functions.text import to_line
from goldrec.functions.xml import prepared
from goldrec.operators import provider as prov
from goldrec.plans.provider import line_payloads
from goldrec.sources.delimited import columns, parse_lines, well_formed_rows


def read_line_stream(spark: SparkSession, folder: str, fmt: str = "text", column: str = "line",
                     files_per_batch: int | None = None) -> DataFrame:
    """Lines landing in ``folder`` as text files (or Parquet with a ``line`` column)."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "text":
        return reader.text(folder).select(F.col("value").alias(column))
    return reader.schema(f"{column} STRING").format(fmt).load(folder)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def start_feed_stream(lines: DataFrame, out: str, checkpoint: str, n_fields: int = 7, sep: str = "|",
                      available_now: bool = True) -> StreamingQuery:
    """Parse delimited lines with a fixed column count and append them to Parquet."""
    rows = well_formed_rows(lines, n_fields, sep)
    writer = rows.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return _trigger(writer.outputMode("append"), available_now).start()


def start_split_feed_stream(lines: DataFrame, out: str, checkpoint: str, n_fields: int = 7, sep: str = "|",
                            available_now: bool = True) -> StreamingQuery:
    """Like :func:`start_feed_stream`, but keep the dropped lines too.

    Each micro-batch writes its rows to ``<out>/rows`` and its malformed lines,
    with their field counts, to ``<out>/malformed``, in folders named by batch
    id that a replay overwrites.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch, n_fields, sep).persist(StorageLevel.DISK_ONLY)
        fits = F.col("fields") == n_fields
        parsed.where(fits).select(*columns(n_fields)).write.mode("overwrite").parquet(f"{out}/rows/batch_id={batch_id}")
        parsed.where(~fits).select("line", "fields").write.mode("overwrite").parquet(f"{out}/malformed/batch_id={batch_id}")
        parsed.unpersist()

    return _trigger(lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), available_now).start()


def read_malformed(spark: SparkSession, out: str) -> DataFrame:
    """Malformed lines kept by :func:`start_split_feed_stream`."""
    return spark.read.parquet(f"{out}/malformed").select("line", "fields")


def read_feed(spark: SparkSession, out: str, n_fields: int = 7) -> DataFrame:
    return spark.read.parquet(out).select(*columns(n_fields))


def start_provider_lines_stream(lines: DataFrame, out: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """Turn provider XML lines into six-field lines, quarantining bad ones."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # Two outputs are written from these rows.
        flagged = line_payloads(batch).persist(StorageLevel.DISK_ONLY)
        good = flagged.where("well_formed").select(prepared(F.col("payload"), F.col("well_formed")).alias("payload"))
        out_lines = prov.with_fields(good, prov.file_line_exprs()).select(to_line(list(prov.IDENTITY)).alias("line"))
        out_lines.write.mode("overwrite").parquet(f"{out}/lines/batch_id={batch_id}")
        bad = flagged.where(~F.col("well_formed")).select("payload")
        bad.write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        flagged.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now).start()


def read_provider_lines(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/lines").select("line")
