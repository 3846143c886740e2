"""Ticket barcodes: bulk issue and scan-log validation.

A barcode is ``<ticket_id>-<checksum>``, the checksum in upper-case hexadecimal without
leading zeros (see :mod:`touchline.functions.checksum`). Validation splits at the last
hyphen, so ids may contain hyphens themselves. Everything is a per-row column expression
(array fold over code points inside whole-stage codegen), no Python in the task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.checksum import barcode_checksum_hex

OK = "OK"
CORRUPTED = "CORRUPTED TICKET"

# Greedy head: everything up to the last hyphen; tail: the rest (may be empty).
_SPLIT = r"^(?s)(.*)-([^-]*)$"


def issue_barcodes(tickets: DataFrame, id_col: str = "ticket_id") -> DataFrame:
    tid = F.col(id_col)
    return tickets.select(tid.alias("ticket_id"),
                          F.concat(tid, F.lit("-"), barcode_checksum_hex(tid)).alias("barcode"))


def validate_barcodes(scans: DataFrame, col: str = "barcode", keep: tuple[str, ...] = ("scan_id",)) -> DataFrame:
    """Adds is_valid, ticket_id (head when valid) and status to every scan."""
    b = F.col(col)
    has_sep = b.contains("-")
    head = F.regexp_extract(b, _SPLIT, 1)
    tail = F.regexp_extract(b, _SPLIT, 2)
    valid = has_sep & (tail == barcode_checksum_hex(head))
    valid = F.coalesce(valid, F.lit(False))
    return scans.select(*keep, valid.alias("is_valid"),
                        F.when(valid, head).alias("ticket_id"),
                        F.when(valid, F.lit(OK)).otherwise(F.lit(CORRUPTED)).alias("status"))


def gate_summary(judged: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per gate: scans, valid, corrupted, valid scans of unissued ids and repeat entries.

    A repeat is a valid scan of an issued ticket that is not the ticket's first valid scan
    (by scanned_at, scan_id) over all gates. Scans are first counted per gate and ticket, so
    every barcode is judged once and only these counts meet the tickets; all corrupted scans
    of a gate are one count. The window then compares the few gates of one ticket.
    """
    visits = judged.groupBy("gate", "ticket_id").agg(
        F.count(F.lit(1)).alias("scans"), F.min(F.struct("scanned_at", "scan_id")).alias("first"))
    issued = tickets.select("ticket_id").distinct().withColumn("issued", F.lit(True))
    ever_first = F.min("first").over(Window.partitionBy("ticket_id"))
    seen = visits.join(issued, "ticket_id", "left").withColumn("entered_here", (F.col("first") == ever_first).cast("long"))
    total = lambda which, scans=F.col("scans"): F.coalesce(F.sum(F.when(which, scans)), F.lit(0))
    valid, known = F.col("ticket_id").isNotNull(), F.col("issued").isNotNull()
    return seen.groupBy("gate").agg(
        F.sum("scans").alias("scans"), total(valid).alias("valid_scans"), total(~valid).alias("corrupted_scans"),
        total(valid & ~known).alias("unissued"), total(known, F.col("scans") - F.col("entered_here")).alias("repeat_scans"))


def gate_counts(judged: DataFrame) -> DataFrame:
    return judged.groupBy("gate").agg(
        F.count(F.lit(1)).alias("scans"), F.count_if("is_valid").alias("valid_scans"),
        F.count_if(~F.col("is_valid")).alias("corrupted_scans"))
