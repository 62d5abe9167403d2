"""Newest XML payload per record, with the quarantine decision.

Every extraction job reads a record's newest payload cell, decodes it, and
sends a record whose payload is missing, empty or ill-formed to quarantine
instead of failing.  The decision is taken here, once, so that extraction
code only ever sees well-formed documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldrec.functions.text import decode_utf8, utf8_valid
from goldrec.functions.xml import prepared, prepared_fragments, scanned
from goldrec.operators.cells import drop_deleted
from goldrec.sources.cells import key_range, scan_cells, time_range

# Quarantine reasons, in the order they are tested.
MISSING, EMPTY, ILL_FORMED = "missing", "empty", "ill_formed"


def record_payloads(
    cells: DataFrame,
    payload_qualifier: str,
    family: str = "ri",
    status_qualifier: str | None = "status",
    start: str | None = None,
    stop: str | None = None,
    before_ts: int | None = None,
    cuts: dict[str, tuple[str, int | None]] | None = None,
    whole_family: bool = False,
    without_status: str | None = None,
) -> DataFrame:
    """One row per row key with a selected cell, and its newest payload.

    Columns: ``row_key``, ``status`` (newest status text or NULL, when a
    status qualifier is given), ``payload`` (decoded text or NULL),
    ``utf8_valid`` (NULL when missing) and ``reason`` (NULL when the payload
    is usable, else ``missing``, ``empty`` or ``ill_formed``).

    Key bounds and ``before_ts`` (a snapshot instant) are applied to the
    cells before the newest version is picked.

    With ``whole_family``, every record with any cell in the family gets a
    row (its payload NULL when it has none), not only records with a
    selected cell.

    Records whose newest status is exactly ``without_status`` are left out
    before their payloads are checked.

    ``cuts`` maps names to ``(path, group)``: each adds a column
    ``cut_<name>`` with the payload's element fragments on that path (see
    :func:`goldrec.functions.xml.scanned`).  They are cut in the same Python pass
    as the well-formedness check, so a payload crosses to Python once.
    """
    quals = [payload_qualifier] + ([status_qualifier] if status_qualifier else [])
    picked = scan_cells(cells, family, [] if whole_family else quals)
    picked = key_range(picked, start, stop)
    if before_ts is not None:
        picked = time_range(picked, None, before_ts)
    is_p = F.col("qualifier") == F.lit(payload_qualifier)
    aggs = [F.max_by(F.when(is_p, F.col("value")), F.when(is_p, F.col("ts"))).alias("_raw")]
    if status_qualifier:
        is_s = F.col("qualifier") == F.lit(status_qualifier)
        aggs.append(F.max_by(F.when(is_s, F.col("value")), F.when(is_s, F.col("ts"))).alias("_status"))
    newest = picked.groupBy("row_key").agg(*aggs)
    cols = [F.col("row_key")]
    if status_qualifier:
        cols.append(decode_utf8(F.col("_status")).alias("status"))
    cols += [
        decode_utf8(F.col("_raw")).alias("payload"),
        utf8_valid(F.col("_raw")).alias("utf8_valid"),
        (F.length(F.col("_raw")) == 0).alias("_empty"),
    ]
    decoded = newest.select(*cols)
    if without_status is not None:
        decoded = drop_deleted(decoded, "status", without_status)
    reason = (
        F.when(F.col("payload").isNull(), F.lit(MISSING))
        .when(F.col("_empty"), F.lit(EMPTY))
        .when(~F.col("_scan.ok"), F.lit(ILL_FORMED))
    )
    extra = [F.col(f"_scan.{name}").alias(f"cut_{name}") for name in cuts or {}]
    found = decoded.withColumn("_scan", scanned(F.col("payload"), cuts or {}))
    return found.select(*decoded.columns, reason.alias("reason"), *extra).drop("_empty")


def usable(payloads: DataFrame) -> DataFrame:
    """Records whose newest payload is a well-formed document.

    The payload comes out ready for XPath (:func:`prepared`): guarded by the
    check and with element prefixes removed.
    """
    ok = F.col("reason").isNull()
    cols = []
    for field in payloads.schema.fields:
        c = field.name
        if c == "payload":
            cols.append(prepared(F.col(c), ok).alias(c))
        elif c.startswith("cut_"):
            grouped = "struct" in field.dataType.simpleString()
            cols.append(prepared_fragments(F.col(c), ok, grouped).alias(c))
        else:
            cols.append(F.col(c))
    return payloads.where(ok).select(*cols)


def require_usable(payloads: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Usable records, with a choice for the rest.

    ``on_error='quarantine'`` drops unusable records (see :func:`quarantine`
    for the side table); ``'fail'`` stops the job at the first one, naming
    the row key and the reason, never the payload.
    """
    if on_error == "quarantine":
        return usable(payloads)
    if on_error != "fail":
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    checked = payloads.withColumn(
        "reason",
        F.when(F.col("reason").isNotNull(),
               F.raise_error(F.concat(F.lit("unusable payload ("), F.col("reason"), F.lit(") for row key "),
                                      F.col("row_key")))),
    )
    return usable(checked)


def quarantine(payloads: DataFrame) -> DataFrame:
    """Records set aside, keyed by row key, with the reason and no payload text."""
    return payloads.where(F.col("reason").isNotNull()).select("row_key", "reason", "utf8_valid")
