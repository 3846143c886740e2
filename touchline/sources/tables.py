"""Readers and writers for the tables the jobs use."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet",
               **options) -> DataFrame:
    """Read a known table with its declared schema.

    Parquet is the default; ``fmt='csv'`` reads a header CSV (``encoding`` may be passed,
    e.g. ``windows-1252`` for legacy exports) with the same declared schema.
    """
    schema = SCHEMAS.get(name)
    if fmt == "csv":
        reader = spark.read.option("header", "true")
        for key, value in options.items():
            reader = reader.option(key, value)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.csv(os.path.join(folder, f"{name}.csv"))
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def _cp1252_fix() -> tuple[str, str]:
    """Characters that Latin-1 decoding gives for bytes 0x80-0x9F, and what cp1252 means.

    Built from Python's codecs; bytes cp1252 leaves undefined map to themselves.
    """
    src, dst = [], []
    for b in range(0x80, 0xA0):
        ch = bytes([b]).decode("cp1252", errors="ignore")
        if ch:
            src.append(chr(b))
            dst.append(ch)
    return "".join(src), "".join(dst)


def read_legacy_csv(spark: SparkSession, path: str, columns: list[str] | None = None,
                    schema=None) -> DataFrame:
    """Read a Windows-1252 header CSV (legacy exports), optionally selecting columns.

    The file is decoded as Latin-1, which is byte-for-byte, and the 0x80-0x9F range is then
    mapped to the cp1252 characters (``€`` and friends) in one ``translate`` per text column.
    Quoted fields may hold commas, line breaks and doubled quotes; empty fields are null, all other
    text stays as it is.
    """
    reader = (spark.read.option("header", "true").option("encoding", "ISO-8859-1").option("multiLine", "true").option("lineSep", "\n")
              .option("escape", '"').option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "false")
    df = reader.csv(path)
    if columns:
        df = df.select(*columns)
    src, dst = _cp1252_fix()
    return df.select(*[F.translate(F.nullif(F.col(f.name), F.lit("")), src, dst).alias(f.name)
                       if f.dataType.simpleString() == "string" else F.col(f.name)
                       for f in df.schema.fields])


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet (default) or header CSV and return the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", "true").csv(path)
    else:
        writer.parquet(path)
    return path


def write_summary(spark: SparkSession, summary: dict, path: str) -> str:
    """Write a small nested run summary (counts, ratios, loadings) as one JSON document.

    The summary holds statistics sized by the feature count, never table rows.
    """
    doc = json.dumps(summary, sort_keys=True, default=float)
    spark.createDataFrame([(doc,)], "value STRING").coalesce(1).write.mode("overwrite").text(path)
    return path


def read_summary(spark: SparkSession, path: str) -> dict:
    """Read back a summary written by :func:`write_summary`."""
    row = spark.read.text(path).agg(F.first("value")).first()
    return json.loads(row[0])
