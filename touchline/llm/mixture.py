"""Mixing of sources to target weights, by hierarchical token budgets.

The corpus is a tree, such as domain - language - source. A token budget is handed down from the
root: children share their parent's budget by weight, and a child that has too few tokens leaves
its shortage to its siblings; only what all siblings together can't fill was already given to the
parent's own siblings, as every node's capacity is the sum of what lies below it. Each leaf then
fills its budget with whole documents in a seeded order, epoch after epoch.

Only DataFrame functions run. Budgets are tables of tree nodes, and running totals of tokens are
taken over groups of some thousand documents, so no task sees a whole source.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.tables import Workspace, join_sized

#: Running totals within a leaf are taken over groups of about this many documents.
_GROUP = 4096


def estimated_tokens(text: Column) -> Column:
    """One token per four bytes of UTF-8, rounded up; null has none."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4).cast("long")


def _weight(level: str, weights: Mapping[str, float]) -> Column:
    out = F.lit(float(weights.get("*", 1.0)))
    for name, weight in weights.items():
        if weight < 0:
            raise ValueError(f"negative weight of {level} {name}")
        out = F.when(F.col(level) == name, float(weight)).otherwise(out) if name != "*" else out
    return out


def share_budget(leaves: DataFrame, levels: list[str], weights: Mapping[str, Mapping[str, float]], budget: float) -> DataFrame:
    """Hand ``budget`` down the tree of ``leaves`` (the ``levels`` and ``capacity``); adds ``budget``."""
    parents = None
    for depth, level in enumerate(levels):
        path, above = levels[:depth + 1], levels[:depth]
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").cast("double").alias("room")).withColumn("weight", _weight(level, weights.get(level, {})))
        nodes = nodes.join(parents, above) if above else nodes.withColumn("budget", F.lit(float(budget)))
        siblings = Window.partitionBy(*above, "budget")
        # Fill all siblings evenly by weight; those that are full first come first.
        full_at = F.coalesce(F.try_divide("room", "weight"), F.lit(float("inf")))
        earlier = siblings.orderBy("full_at", level).rowsBetween(Window.unboundedPreceding, -1)
        nodes = nodes.withColumn("full_at", full_at)
        nodes = nodes.withColumn("before", F.coalesce(F.sum("room").over(earlier), F.lit(0.0))).withColumn(
            "open", F.sum("weight").over(siblings) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
        nodes = nodes.withColumn("full", (F.col("weight") > 0) & (F.col("before") + F.col("full_at") * F.col("open") <= F.col("budget")))
        left = F.col("budget") - F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(siblings)
        rest = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(siblings)
        given = F.when(F.col("full"), F.col("room")).otherwise(
            F.least("room", F.coalesce(F.try_divide(left, rest), F.lit(0.0)) * F.col("weight")))
        parents = nodes.withColumn("given", given).select(*path, F.col("given").alias("budget"))
    return leaves.join(parents, levels)


def mix_sources(docs: DataFrame, levels: list[str], weights: Mapping[str, Mapping[str, float]], tokens: str = "n_tokens",
                share: float = 0.75, epochs: int = 1, seed: int = 0) -> DataFrame:
    """Choose documents so that the tokens of every tree node approach its weight.

    ``docs`` needs ``doc_id``, a long column ``tokens`` and the ``levels``, outermost first.
    ``weights`` has, for a level, the weight of its names against their siblings; ``*`` stands for
    all others, 1 by default. The total budget is ``share`` of all tokens, and a document is used
    ``epochs`` times at most.

    Returns the input columns of each chosen row with ``epoch`` (from 0), once per epoch; an input
    column of that name is replaced. Null level names count as ``unknown`` (and are returned so),
    null tokens as 0. Rows equal in id, tokens and levels are chosen together. A leaf without any
    tokens needs no budget: its rows are chosen once. An empty table gives no rows.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "mixture")
    docs = docs.drop("epoch", "row_key").withColumns(
        {level: F.coalesce(F.col(level).cast("string"), F.lit("unknown")) for level in levels} | {tokens: F.coalesce(F.col(tokens), F.lit(0))})
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", tokens, *levels))
    briefs = work.keep(keyed.groupBy("row_key", *levels).agg(F.sum(tokens).alias("size")), "documents")
    leaves = work.keep(briefs.groupBy(*levels).agg(F.sum("size").alias("held"), F.count("*").alias("rows"))
                       .withColumn("capacity", F.col("held") * epochs), "leaves")
    total = leaves.agg(F.sum("held")).first()[0] or 0
    whole = F.least(F.coalesce(F.floor(F.try_divide(F.col("budget") + 1e-6, F.col("held"))), F.lit(1)), F.lit(epochs))
    budgets = work.keep(share_budget(leaves, levels, weights, share * total).withColumn("whole", whole.cast("int")).select(
        *levels, "whole", (F.col("budget") - F.col("whole") * F.col("held")).alias("rest"), (1 + F.floor(F.col("rows") / _GROUP)).alias("groups")), "budgets")

    # The last epoch of a leaf is a prefix of its documents in the order (group, place).
    placed = (join_sized(briefs, budgets, levels).withColumn("place", F.xxhash64(F.lit(seed), "whole", "row_key"))
              .withColumn("group", F.expr("pmod(place, groups)")))
    running = Window.partitionBy(*levels).orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    before = (placed.groupBy(*levels, "group").agg(F.sum("size").alias("sum"))
              .select(*levels, "group", F.coalesce(F.sum("sum").over(running), F.lit(0)).alias("before")))
    in_group = Window.partitionBy(*levels, "group").orderBy("place", "row_key").rowsBetween(Window.unboundedPreceding, 0)
    fits = (F.col("before") + F.sum("size").over(in_group) <= F.col("rest")) & (F.col("whole") < epochs)
    chosen = work.keep(placed.join(before, [*levels, "group"]).select("row_key", (F.col("whole") + fits.cast("int")).alias("times"))
                       .where("times > 0"), "chosen")
    return (join_sized(keyed, chosen, ["row_key"]).withColumn("epoch", F.explode(F.expr("sequence(0, times - 1)")))
            .select(*docs.columns, "epoch"))
