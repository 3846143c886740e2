"""Spark session defaults and the shared working folder for jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def get_spark(app_name: str = "touchline", master: str | None = None,
              shuffle_partitions: int | None = None) -> SparkSession:
    """Return the active session, or build one with sensible analytics defaults.

    On a cluster the session normally exists already and this returns it untouched.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. Only when the setting is absent in a local session
    (as in tests) a fresh private folder is created and recorded in the session, so later
    calls reuse it; on a cluster the setting is required.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="touchline-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared root for one run of ``job``."""
    return os.path.join(shared_root(spark), job, uuid.uuid4().hex)


def spread_evenly(df: DataFrame, key: str, rows_per_task: int = 20_000) -> DataFrame:
    """The rows of ``df`` in partitions of like size, at most one for each core.

    For rows that many short jobs read again and again. A table's own partitions follow its files,
    which may hold nearly all rows in one; more partitions than cores only add tasks and shuffled data.
    ``key`` should be unique or nearly so.
    """
    tasks = min(df.sparkSession.sparkContext.defaultParallelism, df.count() // rows_per_task + 1)
    return df.repartition(tasks, key)


def run_concurrently(tasks: Sequence[Callable[[], object]], max_workers: int = 4) -> list:
    """Run independent Spark actions from several driver threads and return their results.

    Spark schedules jobs submitted from different threads side by side, so independent
    writes (several output tables of one run) share the cluster instead of queueing.
    Exceptions propagate from the first failing task.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
