"""Player pool, z-scores, covariance and principal components.

Moments and the covariance matrix are distributed aggregates; only statistics sized by the
feature count (p means, p deviations, a p x p matrix) reach the driver, where the p x p
eigen-decomposition runs. Projections are plain column arithmetic with literal loadings,
so scoring stays inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.text import money_to_euros
from touchline.session import run_concurrently

SKILLS = ["Finishing", "ShortPassing", "Dribbling", "SprintSpeed", "Strength", "Stamina",
          "Interceptions", "StandingTackle"]
FEATURES = SKILLS + ["Value"]
POOL_COLUMNS = ["ID", "Name", "Age", "Nationality", "Club", "Position", "Value", *SKILLS]


def normalize_money(players: DataFrame, col: str = "Value", id_col: str = "ID",
                    out_col: str = "value_eur") -> DataFrame:
    return players.select(id_col, money_to_euros(col).alias(out_col))


def player_pool(players: DataFrame) -> DataFrame:
    """Complete cases on Name, Position, Value (euros) and the eight skills."""
    df = players.withColumn("Value", money_to_euros("Value"))
    required = ["Name", "Position", "Value", *SKILLS]
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond).select(*POOL_COLUMNS)


@dataclass(frozen=True)
class Moments:
    n: int
    mean: dict[str, float]
    std_pop: dict[str, float]


def moments(df: DataFrame, cols: Sequence[str]) -> Moments:
    """Count, mean and population std of each column in one aggregation."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return Moments(row["n"], {c: row[f"m_{c}"] for c in cols}, {c: row[f"s_{c}"] for c in cols})


def check_variance(m: Moments, cols: Sequence[str]) -> None:
    zero = [c for c in cols if m.std_pop[c] is None or m.std_pop[c] == 0]
    if zero:
        raise ValueError(f"zero variance in feature(s): {zero}")


def z_columns(m: Moments, cols: Sequence[str], prefix: str = "z_") -> list[Column]:
    return [((F.col(c) - F.lit(m.mean[c])) / F.lit(m.std_pop[c])).alias(f"{prefix}{c}") for c in cols]


def standardize(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ("ID",),
                m: Moments | None = None) -> DataFrame:
    """Population z-scores; raises on a zero-variance column."""
    m = m or moments(df, cols)
    check_variance(m, cols)
    return df.select(*keep, *z_columns(m, cols))


def feature_scales(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Mean and population std per feature, rank 1 = largest std (ties by name)."""
    wide = df.agg(*[F.struct(F.lit(c).alias("feature"), F.avg(c).alias("mean"),
                             F.stddev_pop(c).alias("std_pop")).alias(c) for c in cols])
    long = wide.select(F.inline(F.array(*[F.col(c) for c in cols])))
    w = Window.orderBy(F.desc("std_pop"), F.asc("feature"))
    return long.withColumn("rank", F.row_number().over(w).cast("int"))


def covariance(z: DataFrame, cols: Sequence[str]) -> np.ndarray:
    """C = Z^T Z / (n - 1) as a p x p array, from one aggregation over Z."""
    p = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.sum(F.col(cols[i]) * F.col(cols[j])).alias(f"c_{i}_{j}"))
    row = z.agg(*aggs).first()
    n = row["n"]
    if n < 2:
        raise ValueError("covariance needs at least two rows")
    c = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            c[i, j] = c[j, i] = row[f"c_{i}_{j}"] / (n - 1)
    return c


def matrix_frame(spark, c: np.ndarray, names: Sequence[str]) -> DataFrame:
    rows = [(names[i], names[j], float(c[i, j])) for i in range(len(names)) for j in range(len(names))]
    return spark.createDataFrame(rows, "row_feature STRING, col_feature STRING, covariance DOUBLE")


@dataclass(frozen=True)
class PCAModel:
    features: list[str]
    eigenvalues: np.ndarray       # descending
    components: np.ndarray        # p x p, column k is component k
    moments: Moments
    n: int

    @property
    def explained(self) -> np.ndarray:
        return self.eigenvalues / self.eigenvalues.sum()

    def variance_rows(self) -> list[tuple]:
        cum = np.cumsum(self.explained)
        return [(f"PC{k + 1}", float(self.eigenvalues[k]), float(self.explained[k]), float(cum[k]))
                for k in range(len(self.features))]

    def loading_rows(self) -> list[tuple]:
        return [(f"PC{k + 1}", f, float(self.components[i, k]))
                for k in range(len(self.features)) for i, f in enumerate(self.features)]

    def project_values(self, x: dict[str, float], k: int = 2) -> list[float]:
        z = np.array([(x[f] - self.moments.mean[f]) / self.moments.std_pop[f] for f in self.features])
        return [float(z @ self.components[:, j]) for j in range(k)]


def pca_fit(df: DataFrame, cols: Sequence[str], m: Moments | None = None) -> PCAModel:
    """Standardize, build C = Z^T Z/(n-1), and decompose it (descending, signed)."""
    m = m or moments(df, cols)
    check_variance(m, cols)
    z = df.select(*z_columns(m, cols, prefix=""))
    c = covariance(z, list(cols))
    vals, vecs = np.linalg.eigh(c)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for k in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, k])), k] < 0:
            vecs[:, k] = -vecs[:, k]
    return PCAModel(list(cols), vals, vecs, m, m.n)


def pca_project(df: DataFrame, model: PCAModel, k: int = 2, keep: Sequence[str] = ("ID",)) -> DataFrame:
    """Scores Z W for the first k components as linear column expressions."""
    z = {f: (F.col(f) - F.lit(model.moments.mean[f])) / F.lit(model.moments.std_pop[f])
         for f in model.features}
    scores = []
    for j in range(k):
        expr = None
        for i, f in enumerate(model.features):
            term = z[f] * F.lit(float(model.components[i, j]))
            expr = term if expr is None else expr + term
        scores.append(expr.alias(f"PC{j + 1}"))
    return df.select(*keep, *scores)


def group_alike(z: DataFrame, cols: Sequence[str], k: int, starts: int = 10, id_col: str = "ID") -> DataFrame:
    """Put rows into ``k`` groups by k-means, the best of several random starts.

    Returns ``id_col``, ``archetype`` and ``distance`` to the mean of the group. Groups are numbered
    from 1 by size, ties by their smallest id. With fewer than ``k`` different rows there are fewer.
    """
    points = VectorAssembler(inputCols=list(cols), outputCol="_point").transform(z.select(id_col, *cols)).persist()
    try:
        fit = lambda seed: KMeans(k=k, featuresCol="_point", predictionCol="_group", seed=seed, maxIter=200, tol=1e-6).fit(points)
        models = run_concurrently([lambda s=s: fit(s) for s in range(1, starts + 1)])
        best = min(models, key=lambda m: (-sum(n > 0 for n in m.summary.clusterSizes), m.summary.trainingCost))
        grouped = best.transform(points).drop("_point")
    finally:
        points.unpersist()
    centres = grouped.groupBy("_group").agg(F.count("*").alias("_size"), F.min(id_col).alias("_first"), *[F.avg(c).alias(f"_mean_{c}") for c in cols])
    numbered = centres.withColumn("archetype", F.row_number().over(Window.orderBy(F.desc("_size"), "_first")).cast("int"))
    distance = F.sqrt(sum((F.col(c) - F.col(f"_mean_{c}")) ** 2 for c in cols))
    return grouped.join(F.broadcast(numbered), "_group").select(id_col, "archetype", distance.alias("distance"))
