"""Stream sources and batch-partitioned result tables for ``foreachBatch`` jobs.

Every micro-batch writes its output to its own partition ``batch=<id>`` with overwrite, so
a micro-batch replayed after a failure replaces exactly what its first attempt wrote and
nothing is counted twice. A keyed table is read as "the rows of the latest batch that
wrote each key". No batch reads the output of another; what has to be remembered is kept in
the query's streaming state.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH = "batch"


def source_path(folder: str, name: str) -> str:
    """Path a file stream source can read for table ``name`` of ``folder``.

    A table stored as a folder of Parquet files is read as that folder (new files are new
    data). A table stored as one file is addressed through a glob matching only that file,
    because the file source needs a folder or a glob.
    """
    path = os.path.join(folder, f"{name}.parquet")
    if os.path.isdir(path):
        return path
    return os.path.join(folder, f"{name}.parque[t]")


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A file stream of Parquet files with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_to_end(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Process everything available now in micro-batches, then stop.

    Progress is kept in ``checkpoint``: a later run with the same folder resumes after the
    last committed batch.
    """
    query = (stream.writeStream.outputMode(mode).foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def append_to_end(stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Append everything available now to a Parquet table, each row exactly once, and return the table.

    The table's own log names the files that count, so files of a failed attempt are never read.
    """
    (stream.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    spark = stream.sparkSession
    return spark.read.schema(stream.schema).parquet(table) if _exists(spark, table) else spark.createDataFrame([], stream.schema)


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own partition, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(os.path.join(table, f"{BATCH}={batch_id}"))


def _exists(spark: SparkSession, table: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(table)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_batches(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All batch rows (with the ``batch`` column)."""
    full = StructType(list(schema.fields)).add(BATCH, "long")
    if not _exists(spark, table):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(table)


def latest_by_key(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of the latest batch that wrote each key (a key may own several rows)."""
    last = batches.groupBy(*keys).agg(F.max(BATCH).alias("_last"))
    return (batches.join(last, list(keys)).filter(F.col(BATCH) == F.col("_last"))
            .drop("_last", BATCH))
