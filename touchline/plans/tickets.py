"""Ticket jobs: bulk barcode issue, scan validation with quarantine, and gate summaries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import tickets as T
from touchline.session import run_folder
from touchline.sources import read_table, write_table


def issue_ticket_barcodes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Attach a checksum barcode to every ticket and write the barcode table."""
    out_dir = out_dir or run_folder(spark, "issue_ticket_barcodes")
    path = write_table(T.issue_barcodes(read_table(spark, data_dir, "tickets")),
                       os.path.join(out_dir, "barcodes"))
    return spark.read.parquet(path)


def _judged(spark: SparkSession, data_dir: str) -> DataFrame:
    scans = read_table(spark, data_dir, "ticket_scans")
    return T.validate_barcodes(scans, keep=("scan_id", "barcode", "gate", "scanned_at"))


def validate_ticket_scans(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Judge every scan; write them all, and the corrupted ones to a quarantine table."""
    out_dir = out_dir or run_folder(spark, "validate_ticket_scans")
    path = write_table(_judged(spark, data_dir), os.path.join(out_dir, "validated"))
    judged = spark.read.parquet(path)
    write_table(judged.filter(~F.col("is_valid")), os.path.join(out_dir, "quarantine"))
    return judged.select("scan_id", "is_valid", "ticket_id", "status")


def gate_scan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gate: scans, valid, corrupted, unissued and repeat entries."""
    return T.gate_summary(_judged(spark, data_dir), read_table(spark, data_dir, "tickets"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB): the checksum folded over the code points with list_reduce.

def _checksum_hex(x: str) -> str:
    return (f"upper(hex(list_reduce(list_transform(regexp_extract_all({x}, '(?s).'), lambda ch: unicode(ch)), "
            f"lambda c, cp: (xor(c << 5, c * 31) + cp) & 4294967295, 5381::BIGINT)))")


ISSUE_TICKET_BARCODES_SQL = f"SELECT ticket_id, ticket_id || '-' || {_checksum_hex('ticket_id')} AS barcode FROM tickets"

_JUDGED_CTE = f"""
split AS (
  SELECT scan_id, gate, scanned_at, barcode, strpos(barcode, '-') > 0 AS has_sep,
         regexp_extract(barcode, '^(?s)(.*)-([^-]*)$', 1) AS head,
         regexp_extract(barcode, '^(?s)(.*)-([^-]*)$', 2) AS tail
  FROM ticket_scans),
judged AS (
  SELECT scan_id, gate, scanned_at, coalesce(has_sep AND tail = {_checksum_hex('head')}, false) AS is_valid,
         head FROM split)"""

VALIDATE_TICKET_SCANS_SQL = f"""WITH {_JUDGED_CTE}
SELECT scan_id, is_valid, CASE WHEN is_valid THEN head END AS ticket_id,
       CASE WHEN is_valid THEN 'OK' ELSE 'CORRUPTED TICKET' END AS status FROM judged"""

GATE_SCAN_SUMMARY_SQL = f"""WITH {_JUDGED_CTE},
v AS (SELECT j.*, head IN (SELECT ticket_id FROM tickets) AS issued FROM judged j WHERE is_valid),
f AS (SELECT *, row_number() OVER (PARTITION BY head ORDER BY scanned_at, scan_id) AS k FROM v WHERE issued),
flags AS (SELECT v.scan_id, NOT v.issued AS unissued, coalesce(f.k > 1, false) AS rep
          FROM v LEFT JOIN f USING (scan_id))
SELECT gate, count(*) AS scans, count_if(is_valid) AS valid_scans, count_if(NOT is_valid) AS corrupted_scans,
       count_if(coalesce(unissued, false)) AS unissued, count_if(coalesce(rep, false)) AS repeat_scans
FROM judged LEFT JOIN flags USING (scan_id) GROUP BY gate"""

GATE_SCAN_COUNTS_SQL = f"""WITH {_JUDGED_CTE}
SELECT gate, count(*) AS scans, count_if(is_valid) AS valid_scans, count_if(NOT is_valid) AS corrupted_scans
FROM judged GROUP BY gate"""

REPEAT_ENTRY_ALERTS_SQL = f"""WITH {_JUDGED_CTE},
v AS (SELECT scan_id, head AS ticket_id, gate, scanned_at FROM judged WHERE is_valid)
SELECT s.scan_id, s.ticket_id, s.gate, s.scanned_at, p.scan_id AS previous_scan_id, p.gate AS previous_gate, p.scanned_at AS previous_scanned_at
FROM v s JOIN v p ON p.ticket_id = s.ticket_id AND p.gate <> s.gate AND (p.scanned_at, p.scan_id) < (s.scanned_at, s.scan_id)
  AND s.scanned_at - p.scanned_at <= INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY s.scan_id ORDER BY p.scanned_at DESC, p.scan_id DESC) = 1"""
