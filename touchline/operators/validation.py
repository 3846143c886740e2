"""Group-aware validation splits, scoring and closed-form linear models.

Linear models are fitted from sufficient statistics: one Spark aggregation returns n, sums,
cross-products and label products (sized by the feature count squared), and the small
system is solved on the driver. Fold-wise fits reuse one aggregation grouped by fold: the
statistics of "all folds but k" are the totals minus fold k.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.ranking import global_row_number


def group_holdout(df: DataFrame, group_col: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Hold out exactly ceil(fraction * groups) groups, chosen by a seeded hash of the group.

    The choice depends only on the group values and the seed (not on row order or
    partitioning); the exact cut uses the range-partitioned global rank.
    """
    groups = df.select(group_col).distinct().filter(F.col(group_col).isNotNull())
    n = groups.count()
    k = math.ceil(fraction * n)
    keyed = groups.select(group_col, F.xxhash64(F.lit(seed), F.col(group_col)).alias("_h"),
                          F.lit(0).alias("_g"))
    ranked = global_row_number(keyed, ["_g"], "_h", group_col, out_col="_r")
    return ranked.select(group_col, (F.col("_r") <= k).alias("holdout"))


def group_kfold(df: DataFrame, group_col: str, k: int = 5) -> DataFrame:
    """Group-disjoint folds: groups by descending size dealt to folds 0..k-1 in turn.

    Dealing sorted sizes round-robin keeps any two folds within the largest group's size.
    """
    sizes = df.groupBy(group_col).agg(F.count(F.lit(1)).alias("rows"))
    keyed = sizes.withColumns({"_neg": -F.col("rows"), "_g": F.lit(0)})
    ranked = global_row_number(keyed, ["_g"], "_neg", group_col, out_col="_r")
    return ranked.select(group_col, ((F.col("_r") - 1) % k).cast("int").alias("fold"), "rows")


def mse_by_split(df: DataFrame, label: str, prediction: str, split_col: str,
                 splits: Sequence[str], overall: str = "overall") -> DataFrame:
    """rows, MSE and MSE after half-even rounding to one decimal, per split and overall.

    A split without rows has 0 rows and null errors.
    """
    err = F.col(prediction) - F.col(label)
    err_r = F.bround(F.col(prediction), 1) - F.col(label)
    aggs = [F.count(F.lit(1)).alias("rows"), F.avg(err * err).alias("mse"),
            F.avg(err_r * err_r).alias("mse_rounded")]
    per = df.filter(F.col(split_col).isin(*splits)).groupBy(F.col(split_col).alias("split")).agg(*aggs)
    listed = df.sparkSession.createDataFrame([(s,) for s in splits], "split STRING")
    per = listed.join(per, "split", "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    return per.unionByName(df.agg(F.lit(overall).alias("split"), *aggs))


# ---------------------------------------------------------------------------------------
# Closed-form linear models from sufficient statistics.

def _stat_aggs(features: Sequence[Column], label: Column) -> list[Column]:
    p = len(features)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(label).alias("sy"), F.sum(label * label).alias("syy")]
    for i in range(p):
        aggs.append(F.sum(features[i]).alias(f"s{i}"))
        aggs.append(F.sum(features[i] * label).alias(f"sy{i}"))
        for j in range(i, p):
            aggs.append(F.sum(features[i] * features[j]).alias(f"s{i}_{j}"))
    return aggs


@dataclass
class Stats:
    n: float
    s: np.ndarray      # sums of x
    sxx: np.ndarray    # sums of x x'
    sy: float
    sxy: np.ndarray

    @staticmethod
    def from_row(row, p: int) -> "Stats":
        s = np.array([row[f"s{i}"] or 0.0 for i in range(p)], dtype=float)
        sxy = np.array([row[f"sy{i}"] or 0.0 for i in range(p)], dtype=float)
        sxx = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                sxx[i, j] = sxx[j, i] = row[f"s{i}_{j}"] or 0.0
        return Stats(float(row["n"]), s, sxx, float(row["sy"] or 0.0), sxy)

    def __sub__(self, o: "Stats") -> "Stats":
        return Stats(self.n - o.n, self.s - o.s, self.sxx - o.sxx, self.sy - o.sy, self.sxy - o.sxy)


def sufficient_stats(df: DataFrame, features: Sequence[str], label: str,
                     by: str | None = None) -> dict | Stats:
    """One aggregation; with ``by`` a dict from group value to its statistics."""
    cols = [F.col(c).cast("double") for c in features]
    aggs = _stat_aggs(cols, F.col(label).cast("double"))
    if by is None:
        return Stats.from_row(df.agg(*aggs).first(), len(features))
    return {r[by]: Stats.from_row(r, len(features)) for r in df.groupBy(by).agg(*aggs).collect()}


@dataclass
class LinearModel:
    """y = intercept + sum(coef_j * (x_j - mean_j) / scale_j)."""
    features: list[str]
    mean: np.ndarray
    scale: np.ndarray
    coef: np.ndarray
    intercept: float

    def predict(self) -> Column:
        out = F.lit(float(self.intercept))
        for f, m, s, b in zip(self.features, self.mean, self.scale, self.coef):
            out = out + F.lit(float(b)) * ((F.col(f).cast("double") - F.lit(float(m))) / F.lit(float(s)))
        return out

    def terms(self) -> list[tuple[str, float]]:
        return [("intercept", float(self.intercept))] + [(f, float(b)) for f, b in zip(self.features, self.coef)]


def ridge_from_stats(st: Stats, features: Sequence[str], alpha: float) -> LinearModel:
    """Ridge on population z-scores; the intercept is not penalised (it is the label mean)."""
    n = st.n
    mean = st.s / n
    cov = st.sxx / n - np.outer(mean, mean)
    std = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    scale = np.where(std > 0, std, 1.0)
    ybar = st.sy / n
    ztz = n * cov / np.outer(scale, scale)
    zty = (st.sxy - n * mean * ybar) / scale
    coef = np.linalg.solve(ztz + alpha * np.eye(len(features)), zty)
    return LinearModel(list(features), mean, scale, coef, ybar)


def fit_ridge(df: DataFrame, features: Sequence[str], label: str, alpha: float) -> LinearModel:
    return ridge_from_stats(sufficient_stats(df, features, label), features, alpha)


def fit_polynomial(df: DataFrame, col: str, label: str, degree: int) -> tuple[LinearModel, float, float]:
    """Least squares with intercept on powers 1..degree of the standardized column.

    Returns the model over the power columns ``_p1.._pd`` plus the column's mean and std.
    """
    m = df.agg(F.avg(col).alias("m"), F.stddev_pop(col).alias("s")).first()
    mu, sd = float(m["m"]), float(m["s"]) or 1.0
    powers = {f"_p{k}": F.pow((F.col(col) - F.lit(mu)) / F.lit(sd), F.lit(float(k))) for k in range(1, degree + 1)}
    names = list(powers)
    st = sufficient_stats(df.withColumns(powers), names, label)
    n = st.n
    x_mean = st.s / n
    cov = st.sxx / n - np.outer(x_mean, x_mean)
    cxy = st.sxy / n - x_mean * (st.sy / n)
    coef = np.linalg.lstsq(cov, cxy, rcond=None)[0]
    intercept = st.sy / n - float(coef @ x_mean)
    model = LinearModel(names, np.zeros(degree), np.ones(degree), coef, intercept)
    return model, mu, sd


def power_columns(col: str, mu: float, sd: float, degree: int) -> dict[str, Column]:
    return {f"_p{k}": F.pow((F.col(col) - F.lit(mu)) / F.lit(sd), F.lit(float(k))) for k in range(1, degree + 1)}
