"""Rating models as MLlib pipelines: gated training, residual stacking, forests, boosting and blends.

Every learner is fitted on active training rows only (minutes_played > 0); inactive rows
predict exactly 0 and predictions are clipped to 0..10. Fitted pieces are MLlib
``PipelineModel``s, saved with a JSON manifest as the model bundle.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from touchline.functions.numeric import clip
from touchline.operators.boosting import fit_boosted_trees, fit_forest_trees
from touchline.operators.factors import fit_factorizations
from touchline.operators.features import COMPONENTS, derived_names
from touchline.operators.validation import LinearModel, fit_ridge
from touchline.sources import read_summary, write_summary, write_table

LABEL = "player_rating"


def active() -> Column:
    """Rows that played: minutes_played > 0."""
    return F.col("minutes_played") > 0


NOT_FEATURES = {"Id", "player_id", "split", LABEL}
TREES_PER_MODEL = 50


def numeric_features(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    skip = NOT_FEATURES | set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (IntegerType, LongType, DoubleType)) and f.name not in skip]


def text_features(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    skip = NOT_FEATURES | set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in skip]


def gated(pred: Column, clip_it: bool = True) -> Column:
    """0 for inactive rows; otherwise the prediction, clipped to 0..10 unless told not to."""
    return F.when(active(), clip(pred) if clip_it else pred).otherwise(F.lit(0.0))


@dataclass
class GBTConfig:
    rounds: int = 300
    rate: float = 0.03
    depth: int = 4            # 16 leaves
    min_rows: int = 20
    row_share: float = 1.0
    feature_share: str = "all"
    seed: int = 1


@dataclass
class ForestConfig:
    trees: int = 300
    depth: int = 8
    min_rows: int = 5
    bootstrap: bool = True
    feature_share: str = "onethird"
    seed: int = 7


def _assembler(features: Sequence[str], out: str = "features", banned: Sequence[str] = ()) -> VectorAssembler:
    """Model inputs as one vector; fails if an input is, or is derived from, a banned column."""
    refused = set().union(*map(derived_names, banned))
    if found := [f for f in features if f in refused]:
        raise ValueError(f"model inputs reveal the label: {', '.join(found)}")
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep")


def fit_gbt(train: DataFrame, features: Sequence[str], label: str, cfg: GBTConfig,
            banned: Sequence[str] = ()) -> PipelineModel:
    assembler = _assembler(features, banned=banned)
    share = 1.0 if cfg.feature_share == "all" else float(cfg.feature_share)
    return PipelineModel([assembler, fit_boosted_trees(train, features, label, cfg.rounds, cfg.rate, cfg.depth, cfg.min_rows,
                                                       cfg.row_share, share, cfg.seed)])


def fit_forest(train: DataFrame, features: Sequence[str], label: str, cfg: ForestConfig) -> list[PipelineModel]:
    """A forest as several smaller ones of equal size, whose mean is its prediction."""
    assembler, parts = _assembler(features), -(-cfg.trees // TREES_PER_MODEL)
    while cfg.trees % parts:
        parts += 1
    share = {"all": 1.0, "onethird": 1 / 3}.get(cfg.feature_share) or float(cfg.feature_share)
    return [PipelineModel([assembler, m]) for m in fit_forest_trees(train, features, label, cfg.trees, cfg.depth, cfg.min_rows, cfg.bootstrap,
                                                                    share, cfg.seed, parts)]


def fit_smooth(train: DataFrame, features: Sequence[str], label: str, seeds: Sequence[int] = (0, 1, 2, 3),
               factors: int = 8, iters: int = 100) -> list[PipelineModel]:
    """Factorization machines on standardized features, one per seed (averaged at scoring)."""
    assembler = _assembler(features)
    return [PipelineModel([assembler, m]) for m in fit_factorizations(train, features, label, seeds, factors, iters)]


def predict(model: PipelineModel, df: DataFrame, out: str) -> DataFrame:
    """All rows and columns of ``df`` plus the model's prediction as ``out``."""
    return model.transform(df).select(*df.columns, F.col("prediction").alias(out))


@dataclass
class Member:
    """One fitted ensemble member: optional ridge base plus optional learners averaged."""
    name: str
    base: LinearModel | None = None
    learners: list[PipelineModel] = field(default_factory=list)

    def score(self, df: DataFrame) -> DataFrame:
        """All rows and columns of ``df`` plus the member's raw (unclipped, ungated) output under its name."""
        out, learned = df, [f"_learner_{i}" for i in range(len(self.learners))]
        for name, model in zip(learned, self.learners):
            out = predict(model, out, name)
        base = self.base.predict() if self.base is not None else F.lit(0.0)
        mean = sum(F.col(c) for c in learned) / F.lit(float(len(learned))) if learned else F.lit(0.0)
        return out.select(*df.columns, (base + mean).alias(self.name))

    def save(self, path: str) -> dict:
        info = {"name": self.name, "learners": []}
        if self.base is not None:
            info["base"] = {"features": self.base.features, "mean": self.base.mean.tolist(),
                            "scale": self.base.scale.tolist(), "coef": self.base.coef.tolist(),
                            "intercept": float(self.base.intercept)}
        for i, m in enumerate(self.learners):
            name = f"{self.name}_{i}"
            m.write().save(os.path.join(path, name))
            info["learners"].append({"folder": name, "features": m.stages[0].getInputCols()})
        return info

    @classmethod
    def load(cls, path: str, info: dict) -> Member:
        base = info.get("base")
        if base:
            base = LinearModel(base["features"], *[np.array(base[k]) for k in ("mean", "scale", "coef")], base["intercept"])
        return cls(info["name"], base, [PipelineModel.load(os.path.join(path, m["folder"])) for m in info["learners"]])


def ridge_base(train_active: DataFrame, alpha: float = 10.0, features: Sequence[str] = tuple(COMPONENTS)) -> LinearModel:
    return fit_ridge(train_active, list(features), LABEL, alpha)


def residual_frame(train_active: DataFrame, base: LinearModel, label: str = LABEL) -> DataFrame:
    """Training rows with ``_residual`` = label minus the unclipped base prediction."""
    return train_active.withColumn("_residual", F.col(label) - base.predict())


def blend(scored: DataFrame, weights: dict[str, float], offset: float = 0.0,
          clip_members: bool = False, id_col: str = "Id") -> Column:
    """Weighted sum of member columns plus offset; members optionally clipped first."""
    total = F.lit(float(offset))
    for name, w in weights.items():
        c = clip(F.col(name)) if clip_members else F.col(name)
        total = total + F.lit(float(w)) * c
    return total


def save_bundle(spark: SparkSession, path: str, members: Sequence[Member], manifest: dict, category_sums: DataFrame | None = None) -> str:
    """Save every member's fitted models, the label sums behind category features, and a JSON manifest."""
    doc = dict(manifest)
    doc["members"] = [m.save(os.path.join(path, "members")) for m in members]
    if category_sums is not None:
        write_table(category_sums, os.path.join(path, "category_sums"))
    write_summary(spark, json.loads(json.dumps(doc, default=float)), os.path.join(path, "manifest"))
    return path


@dataclass
class Bundle:
    """A saved ensemble as read back from storage; ``category_sums`` is None if it needs none."""

    manifest: dict
    members: list[Member]
    category_sums: DataFrame | None

    def inputs(self) -> set[str]:
        """All feature columns that the members read."""
        return {f for m in self.manifest["members"] for f in [*m.get("base", {}).get("features", []), *(f for x in m["learners"] for f in x["features"])]}

    def predict(self, rows: DataFrame) -> DataFrame:
        """Id and blended, clipped and gated prediction of rows that have all features."""
        if missing := self.inputs() - set(rows.columns):
            raise ValueError(f"rows lack columns that the bundle needs: {', '.join(sorted(missing))}")
        return blended_predictions(rows, self.members, self.manifest["weights"], self.manifest["offset"], self.manifest["clip_members"])


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Read a bundle that ``save_bundle`` wrote, wherever its folder lies now."""
    manifest = read_summary(spark, os.path.join(path, "manifest"))
    sums = spark.read.parquet(os.path.join(path, "category_sums")) if manifest.get("categorical_text") else None
    return Bundle(manifest, [Member.load(os.path.join(path, "members"), m) for m in manifest["members"]], sums)


def blended_predictions(rows: DataFrame, members: Sequence[Member], weights: dict[str, float], offset: float, clip_members: bool,
                        id_col: str = "Id") -> DataFrame:
    """Id and the members' weighted sum, 0 for inactive rows and otherwise clipped to the rating scale."""
    scored = rows
    for m in members:
        scored = m.score(scored)
    return scored.select(id_col, gated(blend(scored, weights, offset, clip_members)).alias(LABEL))
