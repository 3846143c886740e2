"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.tables import Workspace


def _smaller_first(links: DataFrame) -> DataFrame:
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b")


def connect(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """Rows (doc_id, component_id) of every node of ``links`` (a, b) that isn't its group's smallest.

    Each round links every node's larger neighbours, then its smaller ones, to the smallest
    neighbour. Groups shrink to stars in a few rounds, however long their chains are; links stay
    in tables, and the driver only sees whether a round changed them.
    """
    links = work.keep(_smaller_first(links).distinct(), f"{name}_0")
    for round_number in range(1, 100):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("low").alias("a"), "b").where("a < b").distinct()
        lowest = large.groupBy("b").agg(F.min("a").alias("low"))
        small = large.join(lowest, "b")
        small = (small.select(F.col("low").alias("a"), "b")
                 .unionByName(small.select(F.col("low").alias("a"), F.col("a").alias("b"))).where("a < b").distinct())
        after = work.keep(small, f"{name}_{round_number}")
        same = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if same == after.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first():
            return after.select(F.col("b").alias("doc_id"), F.col("a").alias("component_id"))
        links = after
    raise RuntimeError("link contraction did not converge")
