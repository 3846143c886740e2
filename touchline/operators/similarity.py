"""Similarity search of one target player against the whole pool.

The target is resolved once (exactly one pool match) and its nine values become literals,
so every metric is column arithmetic over the pool: no join, no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.ranking import global_row_number

METRICS = ["Cosine", "Euclidean", "Manhattan", "Pearson"]
HIGHER_IS_BETTER = {"Cosine": True, "Pearson": True, "Euclidean": False, "Manhattan": False}
EXPERIMENTS = ["Raw", "Standardized"]


def find_target(pool: DataFrame, name: str, name_col: str = "Name"):
    """The single pool row whose name equals ``name`` exactly; raises otherwise."""
    rows = pool.filter(F.col(name_col) == F.lit(name)).limit(2).collect()
    if len(rows) != 1:
        count = pool.filter(F.col(name_col) == F.lit(name)).count()
        raise ValueError(f"target name {name!r} matches {count} pool players, expected exactly 1")
    return rows[0]


def default_target_name(pool: DataFrame, id_col: str = "ID", name_col: str = "Name") -> str:
    """A usable target: the name, unique in the pool, of the player with the smallest id."""
    row = (pool.groupBy(name_col).agg(F.count(F.lit(1)).alias("n"), F.min(id_col).alias("id"))
           .filter("n = 1").orderBy("id").select(name_col).first())
    if row is None:
        raise ValueError("no pool player has a unique name")
    return row[0]


def _sum(terms: Sequence[Column]) -> Column:
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def metric_columns(x: Sequence[Column], t: Sequence[float]) -> dict[str, Column]:
    """Cosine, Euclidean, Manhattan and Pearson of vectors ``x`` against literal ``t``."""
    tl = [F.lit(float(v)) for v in t]
    dot = _sum([a * b for a, b in zip(x, tl)])
    nx = F.sqrt(_sum([a * a for a in x]))
    nt = float(sum(v * v for v in t)) ** 0.5
    cosine = F.when((nx != 0) & F.lit(nt != 0), dot / (nx * F.lit(nt)))
    euclid = F.sqrt(_sum([(a - b) * (a - b) for a, b in zip(x, tl)]))
    manhattan = _sum([F.abs(a - b) for a, b in zip(x, tl)])
    mx = _sum(list(x)) / F.lit(float(len(x)))
    mt = sum(t) / len(t)
    xc = [a - mx for a in x]
    tc = [float(v) - mt for v in t]
    dotc = _sum([a * F.lit(b) for a, b in zip(xc, tc)])
    nxc = F.sqrt(_sum([a * a for a in xc]))
    ntc = float(sum(v * v for v in tc)) ** 0.5
    pearson = F.when((nxc != 0) & F.lit(ntc != 0), dotc / (nxc * F.lit(ntc)))
    return {"Cosine": cosine, "Euclidean": euclid, "Manhattan": manhattan, "Pearson": pearson}


def similarity_scores(vectors: dict[str, tuple[DataFrame, Sequence[str], Sequence[float]]],
                      target_id: int, id_col: str = "ID") -> DataFrame:
    """One row per (Experiment, Metric, pool player other than the target) with Score.

    ``vectors`` maps an experiment name to (frame, feature columns, target values).
    """
    parts = []
    for exp, (df, cols, t) in vectors.items():
        m = metric_columns([F.col(c) for c in cols], t)
        rows = F.array(*[F.struct(F.lit(exp).alias("Experiment"), F.lit(k).alias("Metric"),
                                  m[k].alias("Score")) for k in METRICS])
        parts.append(df.filter(F.col(id_col) != F.lit(target_id))
                     .select(F.col(id_col), F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("Experiment", "Metric", id_col, "Score")


def _order_keys(id_col: str = "ID") -> tuple[Column, Column]:
    """Ascending sort key and tie key that encode each metric's direction."""
    hib = F.col("Metric").isin([m for m, h in HIGHER_IS_BETTER.items() if h])
    key = F.when(hib, -F.col("Score")).otherwise(F.col("Score"))
    tie = F.when(hib, -F.col(id_col)).otherwise(F.col(id_col))
    return key, tie


def top_k(scores: DataFrame, k: int = 5, id_col: str = "ID") -> DataFrame:
    """Best k defined scores per (Experiment, Metric), with Rank.

    ``row_number() <= k`` plans as a WindowGroupLimit, so each task keeps only its local
    top k per group before the shuffle.
    """
    key, tie = _order_keys(id_col)
    w = Window.partitionBy("Experiment", "Metric").orderBy("_key", "_tie")
    return (scores.filter(F.col("Score").isNotNull())
            .withColumns({"_key": key, "_tie": tie})
            .withColumn("Rank", F.row_number().over(w).cast("int"))
            .filter(F.col("Rank") <= k).drop("_key", "_tie"))


def complete_ranks(scores: DataFrame, target_id: int, id_col: str = "ID",
                   n_ranges: int | None = None) -> DataFrame:
    """Full-pool rank 1..n per Metric: defined scores best first, undefined next, target last.

    ``scores`` holds one experiment without the target row; the target gets rank n.
    """
    key, tie = _order_keys(id_col)
    # Undefined scores sort after every defined one: their key becomes +infinity (every
    # defined score is finite), so one ranking pass orders both by (key, tie).
    keyed = scores.select("Metric", id_col,
                          F.coalesce(key, F.lit(float("inf"))).alias("_key"), tie.alias("_tie"))
    ranked = global_row_number(keyed, ["Metric"], "_key", "_tie", n_ranges)
    # One row per metric, broadcast.
    counts = keyed.groupBy("Metric").agg(F.count(F.lit(1)).alias("_all"))
    target = counts.select("Metric", F.lit(target_id).cast("long").alias(id_col),
                           (F.col("_all") + 1).cast("int").alias("rank"))
    cols = ["Metric", id_col, "rank"]
    return ranked.select(*cols).unionByName(target)


def consensus_shortlist(ranks: DataFrame, pool: DataFrame, target_id: int, target_age,
                        k: int = 5, id_col: str = "ID") -> DataFrame:
    """Mean of the four full-pool ranks, then eligibility (age <= target's), best k."""
    wide = (ranks.groupBy(id_col).pivot("Metric", METRICS).agg(F.first("rank"))
            .select(id_col, *[F.col(m).cast("int").alias(f"{m.lower()}_rank") for m in METRICS]))
    wide = wide.withColumn("mean_rank", sum(F.col(f"{m.lower()}_rank") for m in METRICS) / F.lit(4.0))
    if target_age is None:
        eligible = pool.limit(0)
    else:
        eligible = pool.filter(F.col("Age").isNotNull() & (F.col("Age") <= F.lit(float(target_age)))
                               & (F.col(id_col) != F.lit(target_id)))
    joined = eligible.join(wide, id_col, "inner")
    order = [F.asc("mean_rank"), F.asc(id_col)]
    top = joined.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("Recommendation"),
                      id_col, "Name", "Age", "Nationality", "Club", "Position", "Value", "mean_rank",
                      "cosine_rank", "euclidean_rank", "manhattan_rank", "pearson_rank")


def topk_overlap(top: DataFrame, id_col: str = "ID") -> DataFrame:
    """Shared ids of every ordered metric pair per experiment, zeros and diagonal included."""
    a = top.select("Experiment", F.col("Metric").alias("metric_a"), id_col)
    b = top.select("Experiment", F.col("Metric").alias("metric_b"), id_col)
    counts = a.join(b, ["Experiment", id_col]).groupBy("Experiment", "metric_a", "metric_b").agg(
        F.count(F.lit(1)).cast("int").alias("overlap"))
    exps = top.select("Experiment").distinct()
    grid = (exps.crossJoin(F.broadcast(exps.sparkSession.createDataFrame(
        [(x, y) for x in METRICS for y in METRICS], "metric_a STRING, metric_b STRING"))))
    return (grid.join(counts, ["Experiment", "metric_a", "metric_b"], "left")
            .select("Experiment", "metric_a", "metric_b",
                    F.coalesce("overlap", F.lit(0)).cast("int").alias("overlap")))
