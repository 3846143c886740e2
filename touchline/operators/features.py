"""Group-relative context features for the rating panel.

Features pool train and test rows (label-free), so a row's context depends on the other rows
of its player and match; this is intended and documented. The match-level groupings share
one shuffle: the panel is hash-partitioned by match_id once, which already clusters every
(match_id, ...) window. Window groups are one match (a squad's worth of rows) or one
player's matches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COMPONENTS = ["offensive_contribution", "defensive_contribution", "possession_impact",
              "pressure_resistance", "creativity_score", "consistency_score", "clutch_performance_score"]
LEAKING = ["performance_score"]

CONTEXT_GROUPS = [("player", ["player_id"]), ("match", ["match_id"]),
                  ("match_team", ["match_id", "team"]), ("match_position", ["match_id", "position"])]

#: Up to this many texts of a column, their label sums are copied to every task.
FEW_TEXTS = 10_000


@dataclass(frozen=True)
class ContextSpec:
    """Which columns are averaged per group and which are ranked within match groups."""
    aggregate: list[str]
    ranked: list[str]
    groups: list[tuple[str, list[str]]] = field(default_factory=lambda: list(CONTEXT_GROUPS))
    rank_groups: list[tuple[str, list[str]]] = field(default_factory=lambda: list(CONTEXT_GROUPS[1:]))


# Leakage-free spec: the seven components plus minutes, stamina and market value.
LEAKAGE_FREE_SPEC = ContextSpec(aggregate=COMPONENTS + ["minutes_played", "stamina_score", "market_value_eur"],
                                ranked=COMPONENTS[:4])
# Spec that also uses the leaking performance score (first-generation models).
WITH_PERFORMANCE_SPEC = ContextSpec(
    aggregate=["performance_score"] + COMPONENTS + ["minutes_played", "stamina_score", "market_value_eur"],
    ranked=COMPONENTS[:4])


def pct_rank(c: str, keys: Sequence[str]) -> Column:
    """Ascending average rank within the group divided by its non-null count; null stays null.

    Ties share the mean of their ranks: rank() + (ties - 1) / 2.
    """
    w = Window.partitionBy(*keys)
    ordered = w.orderBy(F.col(c).asc_nulls_last())
    ties = F.count(F.col(c)).over(ordered.rangeBetween(0, 0))
    avg_rank = F.rank().over(ordered) + (ties - 1) / 2.0
    return F.when(F.col(c).isNotNull(), avg_rank / F.count(F.col(c)).over(w))


def _group_means(prefix: str, cols: Sequence[str], window: Window | None = None) -> list[Column]:
    """Mean of each column and the row count of a group, as aggregates or over its window."""
    means = {f"{prefix}_{c}_mean": F.avg(c) for c in cols} | {f"{prefix}_row_count": F.count(F.lit(1))}
    return [(m.over(window) if window is not None else m).alias(name) for name, m in means.items()]


def context_features(panel: DataFrame, spec: ContextSpec = LEAKAGE_FREE_SPEC) -> DataFrame:
    """All panel columns plus the group means, differences, row counts and percentile ranks.

    Means of groups that span matches are aggregations joined back on the group keys (null-safe, so null
    keys form a group): partial aggregation and AQE's skew-join splitting keep a frequent player from
    landing in one task. Everything within a match uses windows over one hash partitioning by match_id.
    While rows are joined, sent and sorted, the columns that no window reads are packed into one.
    """
    out = panel
    for prefix, keys in spec.groups:
        if "match_id" not in keys:
            stats = panel.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys]).agg(*_group_means(prefix, spec.aggregate))
            out = out.join(stats, [out[k].eqNullSafe(stats[f"_k_{k}"]) for k in keys], "left").drop(*[f"_k_{k}" for k in keys])
    within = [(prefix, keys) for prefix, keys in spec.groups if "match_id" in keys]
    read = dict.fromkeys(["match_id", *(k for _, keys in within + spec.rank_groups for k in keys), *spec.aggregate, *spec.ranked])
    rows = out.select(F.struct(*out.columns).alias("_row"), *read).repartition("match_id")
    place = {c: F.col(f"_row.{c}") for c in out.columns}
    for prefix, keys in dict(within + spec.rank_groups).items():
        found = _group_means(prefix, spec.aggregate, Window.partitionBy(*keys)) if (prefix, keys) in within else []
        if (prefix, keys) in spec.rank_groups:
            found += [pct_rank(c, keys).alias(f"{prefix}_{c}_pct_rank") for c in spec.ranked]
        before = rows.columns
        rows = rows.select("*", *found)
        names = rows.columns[len(before):]
        rows = rows.select(*before, F.struct(*names).alias(f"_{prefix}"))
        place |= {c: F.col(f"_{prefix}.{c}") for c in names}
    added = []
    for prefix, _ in spec.groups:
        for c in spec.aggregate:
            mean = place[f"{prefix}_{c}_mean"]
            added += [mean.alias(f"{prefix}_{c}_mean"), (F.col(c) - mean).alias(f"{prefix}_{c}_diff")]
        added.append(place[f"{prefix}_row_count"].alias(f"{prefix}_row_count"))
    ranks = [f"{prefix}_{c}_pct_rank" for prefix, _ in spec.rank_groups for c in spec.ranked]
    return rows.select(*[place[c].alias(c) for c in panel.columns], *added, *[place[c].alias(c) for c in ranks])


def group_pct_ranks(panel: DataFrame, cols: Sequence[str], keys: Sequence[str] = ("match_id",),
                    prefix: str = "match", id_col: str = "Id") -> DataFrame:
    return panel.select(id_col, *[pct_rank(c, keys).alias(f"{prefix}_{c}_pct_rank") for c in cols])


def drop_prohibited(df: DataFrame, names: Sequence[str] = tuple(LEAKING)) -> DataFrame:
    return df.drop(*[n for n in names if n in df.columns])


def derived_names(column: str) -> set[str]:
    """The column itself and every feature name that the context features or category means make from it."""
    context = {f"{prefix}_{column}_{kind}" for prefix, _ in CONTEXT_GROUPS for kind in ("mean", "diff", "pct_rank")}
    return {column, f"{column}_rating", *context}


def _fold(group: str, folds: int) -> Column:
    return F.pmod(F.xxhash64(group), F.lit(folds)).cast("int")


def category_sums(labelled: DataFrame, columns: Sequence[str], label: str, group: str = "player_id", folds: int = 5) -> DataFrame:
    """Per text column and text: sum and number of the labels, in all and in each fold of ``group``."""
    texts = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("text")) for c in columns]))
    in_fold = [F.col("fold") == i for i in range(folds)]
    return labelled.select(F.col(label).alias("label"), _fold(group, folds).alias("fold"), texts).groupBy("column", "text").agg(
        F.sum("label").alias("sum"), F.count("label").alias("rows"),
        F.array(*[F.coalesce(F.sum(F.when(f, F.col("label"))), F.lit(0.0)) for f in in_fold]).alias("fold_sums"),
        F.array(*[F.count(F.when(f, F.col("label"))) for f in in_fold]).alias("fold_rows"))


def category_means(panel: DataFrame, sums: DataFrame, columns: Sequence[str], overall: float, known: Column | None = None,
                   group: str = "player_id", folds: int = 5, smoothing: float = 20.0) -> DataFrame:
    """Add ``{column}_rating`` for text columns: the mean label of the rows with the same text.

    ``sums`` are written ``category_sums``. A ``known`` row, whose label is in them, takes the mean
    over the other folds of ``group``, so never its own label; other rows take the mean over all
    folds. Means are drawn towards the ``overall`` mean by ``smoothing`` rows, which is also the
    value of texts without labels. Every column is treated alike, however many texts it has; only
    where there are few, their means are sent to the rows and not the rows to them.
    """
    few = {r["column"] for r in sums.groupBy("column").count().where(F.col("count") <= FEW_TEXTS).collect()}
    known = F.lit(False) if known is None else F.coalesce(known, F.lit(False))
    rows = panel.withColumns({"_fold": _fold(group, folds), "_known": known})
    for c in columns:
        stats = sums.where(F.col("column") == c).select(F.col("text").alias("_text"), *[F.col(x).alias(f"_{x}") for x in ("sum", "rows", "fold_sums", "fold_rows")])
        stats = F.broadcast(stats) if c in few else stats
        own = lambda name: F.when(F.col("_known"), F.get(name, "_fold")).otherwise(0)
        total = F.coalesce(F.col("_sum") - own("_fold_sums"), F.lit(0.0)) + smoothing * overall
        count = F.coalesce(F.col("_rows") - own("_fold_rows"), F.lit(0)) + smoothing
        rows = (rows.join(stats, F.col(c).eqNullSafe(F.col("_text")), "left").withColumn(f"{c}_rating", total / count)
                .drop("_text", "_sum", "_rows", "_fold_sums", "_fold_rows"))
    return rows.drop("_fold", "_known")


def model_inputs(panel: DataFrame, spec: ContextSpec, sums: DataFrame, columns: Sequence[str], overall: float,
                 known: Column | None = None) -> DataFrame:
    """The panel with its context features, followed by the category means of ``columns``.

    Category means come first, as they may send all rows once for a column: rows are short then.
    """
    rows = context_features(category_means(panel, sums, columns, overall, known), spec)
    means = [f"{c}_rating" for c in columns]
    return rows.select(*[c for c in rows.columns if c not in means], *means)
