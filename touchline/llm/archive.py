"""Content-addressed web archive: payload bytes once, exact WARC record headers apart.

An archive folder holds two tables. ``payloads`` has every distinct payload once under its
SHA-256 digest. ``records`` has one row per capture with its complete WARC and HTTP header text
and the digest of its payload. Joining both by digest gives back the original records, whose types
and references are read from their headers.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import Workspace, join_sized

CAPTURED = "2025-01-01T00:00:00Z"


def _record_id(page_id: Column) -> Column:
    """A name-based UUID of the page."""
    digest = F.md5(F.concat(F.lit("page:"), F.coalesce(page_id.cast("string"), F.lit("none"))))
    parts = [F.substring(digest, a, n) for a, n in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), parts[0], F.lit("-"), parts[1], F.lit("-3"), parts[2], F.lit("-8"), parts[3],
                    F.lit("-"), parts[4], F.lit(">"))


def _header(captured: str) -> Column:
    """WARC header and HTTP header of a record, up to where its payload begins."""
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"))
    revisit = F.col("record_type") == "revisit"
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.col("record_type")),
             F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"))), F.lit(f"WARC-Date: {captured}"),
             F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")),
             F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
             F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
             F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("refers_to")))),
             F.lit("Content-Type: application/http; msgtype=response"),
             F.concat(F.lit("Content-Length: "), (F.length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))).cast("string"))]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), http)


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 1000, captured: str = CAPTURED) -> None:
    """Archive every row of ``pages`` (``page_id``, ``url``, ``html``) in a new ``folder``.

    The payload is the html in UTF-8; null counts as empty, and a null url leaves its header line
    out. Among records with equal payloads of at least ``least_bytes``, the one with the largest
    ``page_id`` is the response and the others revisit it; smaller payloads are all responses.
    Rows that repeat a ``page_id`` are records of their own and get the same type.
    """
    work = Workspace(pages.sparkSession, "archive")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    captures = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    briefs = work.keep(captures.select("page_id", "url", "digest", F.length("payload").cast("long").alias("payload_bytes"),
                                       F.sha1("payload").alias("payload_digest")), "captures")
    owners = work.keep(briefs.groupBy("digest", "page_id").count().groupBy("digest")
                       .agg(F.max("page_id").alias("owner"), F.max_by("count", F.coalesce("page_id", F.lit(-2**63))).alias("rows")), "owners")

    # The owner's row carries the payload, so only rows that repeat an owner need a shuffle.
    owned = join_sized(captures.select("page_id", "payload", "digest"), owners, ["digest"]).where(F.col("page_id").eqNullSafe(F.col("owner")))
    stored = (owned.where("rows = 1").select("digest", "payload")
              .unionByName(owned.where("rows > 1").select("digest", "payload").dropDuplicates(["digest"])))
    stored.write.parquet(os.path.join(folder, "payloads"))

    again = (F.col("payload_bytes") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("owner"))
    records = (join_sized(briefs, owners, ["digest"])
               .withColumn("record_type", F.when(again, "revisit").otherwise("response"))
               .withColumn("refers_to", F.when(again, F.col("owner"))))
    records.select("page_id", "digest", _header(captured).alias("header")).write.parquet(
        os.path.join(folder, "records"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The original records: page_id, record_type, refers_to, header and full payload of each.

    Every payload is checked against its digest; a damaged one fails the job.
    """
    records = spark.read.parquet(os.path.join(folder, "records"))
    payloads = spark.read.parquet(os.path.join(folder, "payloads"))
    intact = F.unhex(F.sha2("payload", 256)) == F.col("digest")
    checked = payloads.select("digest", F.when(intact, F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.hex("digest")))).alias("payload"))
    field = lambda name: F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)", 1)
    parsed = records.withColumns({"record_type": field("WARC-Type"), "refers": F.nullif(field("WARC-Refers-To"), F.lit(""))})
    targets = parsed.where("record_type = 'response'").select(field("WARC-Record-ID").alias("refers"), F.col("page_id").alias("refers_to")).distinct()
    linked = parsed.where("refers IS NOT NULL").join(targets, "refers", "left")
    whole = linked.unionByName(parsed.where("refers IS NULL").withColumn("refers_to", F.lit(None).cast(dict(records.dtypes)["page_id"])))
    return whole.join(checked, "digest").select("page_id", "record_type", "refers_to", "header", "payload")


def export_warc(spark: SparkSession, folder: str, out: str) -> None:
    """Write an archive as standard WARC files; revisit records carry no payload."""
    records = read_archive(spark, folder)
    body = F.when(F.col("record_type") == "response", F.decode("payload", "UTF-8")).otherwise("")
    records.select(F.concat("header", body).alias("value")).write.option("lineSep", "\r\n\r\n").text(out)
