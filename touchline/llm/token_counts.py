"""Document lengths in flat token files, found by scanning for the end-of-document id.

The files hold nothing but ids of a fixed width, one document after the other, without an index.
They are cut into blocks that are searched independently; documents that cross blocks are put
together from a running total over the blocks of each file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.tables import Workspace

BLOCK_TOKENS = 1 << 22


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it (``file:/a``, ``s3a://...``), and the path there.

    A remote store is opened with the credentials that pyarrow finds on the machine, not with Spark's.
    """
    scheme, colon, rest = path.partition(":")
    if not colon or scheme == "file":
        return fs.LocalFileSystem(), "/" + (rest or path).lstrip("/")
    return fs.FileSystem.from_uri(f"{scheme.replace('s3a', 's3')}://{rest.removeprefix('//')}")


def _scan(separator: int, width: int):
    """Rows (path, block, tokens, lengths, tail) of all blocks.

    ``lengths`` are the ids before each separator since the one before it or the block's start,
    ``tail`` those after the last.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = open_store(row["path"])
                with store.open_input_file(path) as file:
                    ids = np.frombuffer(file.read_at(row["size"], row["at"]), f"<u{width}")
                ends = np.flatnonzero(ids == separator)
                lengths = np.diff(np.r_[-1, ends]) - 1
                tail = len(ids) - (int(ends[-1]) + 1 if len(ends) else 0)
                yield pa.record_batch({"path": [row["path"]], "block": [row["block"]],
                                       "lengths": pa.array([lengths.tolist()], pa.list_(pa.int64())), "tail": [tail]})
    return run


def count_tokens(spark: SparkSession, folder: str, separator: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Length of every document in the token files under ``folder``.

    Files hold little-endian unsigned ids of ``width`` bytes; ``separator`` ends a document. Returns
    ``path``, ``document`` (from 0 in each file), and ``n_tokens`` without the separator. Ids after
    the last separator are a document too; two separators in a row enclose an empty one. An empty
    file has no documents; a file whose size isn't a multiple of ``width`` fails.
    """
    work = Workspace(spark, "token_counts")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "length")
    whole = F.when(F.col("length") % width == 0, F.col("length")).otherwise(F.raise_error(F.concat(F.lit("cut id in "), F.col("path"))))
    step = block_tokens * width
    blocks = (files.where("length > 0").withColumn("length", whole)
              .select("path", "length", F.explode(F.expr(f"sequence(0, length - 1, {step})")).alias("at"))
              .select("path", (F.col("at") / step).cast("long").alias("block"), "at", F.least(F.lit(step), F.col("length") - F.col("at")).alias("size")))
    scanned = work.keep(blocks.repartition("path", "block").mapInArrow(
        _scan(separator, width), "path string, block long, lengths array<long>, tail long"), "blocks")

    # What a block inherits: the ids since the last separator, and the documents ended before it.
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("path").orderBy("block")
    totals = (scanned.select("path", "block", F.size("lengths").cast("long").alias("ended"), "tail")
              .withColumn("open_tail", F.sum("tail").over(upto))
              .withColumn("reset", F.when(F.col("ended") > 0, F.col("open_tail") - F.col("tail")))
              .select("path", "block", "ended", "tail", F.coalesce(F.sum("ended").over(earlier), F.lit(0)).alias("first"),
                      (F.coalesce(F.sum("tail").over(earlier), F.lit(0)) - F.coalesce(F.last("reset", True).over(earlier), F.lit(0))).alias("carried"),
                      (F.lead("block").over(upto).isNull()).alias("is_last")))
    # The lists of lengths grow with the documents, so they are never sent to every executor.
    ended = (scanned.hint("merge").join(totals.select("path", "block", "first", "carried"), ["path", "block"])
             .select("path", "first", "carried", F.posexplode("lengths").alias("i", "length"))
             .select("path", (F.col("first") + F.col("i")).alias("document"), (F.col("length") + F.when(F.col("i") == 0, F.col("carried")).otherwise(0)).alias("n_tokens")))
    rest = F.col("tail") + F.when(F.col("ended") == 0, F.col("carried")).otherwise(0)
    unended = totals.where("is_last").select("path", (F.col("first") + F.col("ended")).alias("document"), rest.alias("n_tokens")).where("n_tokens > 0")
    return ended.unionByName(unended)
