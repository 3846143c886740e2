"""Reading the corpus tables, intermediate tables, and joins that check a side's size."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.session import run_folder

#: A join side is broadcast only after counting at most this many values in it (about 100 MB as a hash table).
BROADCAST_VALUES = 3_000_000


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


class Workspace:
    """Intermediate tables of one run, in a new folder under the session's shared folder.

    A written table cuts the lineage: losing an executor later costs no recomputation.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder = spark, run_folder(spark, job)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(self.folder, name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def _values(table: DataFrame) -> int:
    """Number of values in all columns, members of arrays included."""
    arrays = [F.sum(F.size(f.name)) for f in table.schema if isinstance(f.dataType, T.ArrayType)]
    rows, *members = table.agg(F.count("*"), *arrays).first()
    return rows * len(table.columns) + 2 * sum(n or 0 for n in members)


def join_sized(large: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
               most: int = BROADCAST_VALUES) -> DataFrame:
    """Join with a written table: broadcast if it has ``most`` values or fewer, else shuffled.

    ``small`` should come from ``Workspace.keep``, so that counting doesn't compute it again.
    """
    return large.join(F.broadcast(small) if _values(small) <= most else small, on, how)
