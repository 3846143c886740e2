"""Rating prediction jobs: group splits, baselines, linear models, learners and ensembles.

Training uses train rows with minutes_played > 0; every prediction job returns one row per
test Id, with exactly 0 for inactive rows and other predictions clipped to 0..10.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.text import strip_ws
from touchline.operators import features as FE
from touchline.operators import models as M
from touchline.operators import profiling as PR
from touchline.operators import validation as V
from touchline.operators.common import assert_unique, checked_join
from touchline.session import run_concurrently, run_folder, spread_evenly
from touchline.sources import read_table, write_table

LABEL = M.LABEL
ID = "Id"
GROUP = "player_id"

BOOSTED = M.GBTConfig(rounds=300, rate=0.03, depth=4, min_rows=20)
SAMPLED = M.GBTConfig(rounds=300, rate=0.02, depth=4, min_rows=50, row_share=0.9, feature_share="0.8", seed=2)
CATEGORICAL = M.GBTConfig(rounds=300, rate=0.05, depth=6, min_rows=20, seed=42)
RESIDUAL_BOOSTED = M.GBTConfig(rounds=300, rate=0.03, depth=4, min_rows=50, seed=1)
FOREST = M.ForestConfig(trees=300, depth=8, min_rows=5, bootstrap=True, feature_share="onethird")
RANDOMIZED_FOREST = M.ForestConfig(trees=500, depth=10, min_rows=25, bootstrap=False, feature_share="0.55")

#: Up to this many rows of the other folds are boosted in one task, one byte per input.
FOLD_ROWS_PER_TASK = 4_000_000

FAMILY_WEIGHTS = {"forest": 0.75 * 0.6, "boosted": 0.75 * 0.4 / 3, "sampled": 0.75 * 0.4 / 3,
                  "categorical": 0.75 * 0.4 / 3, "smooth": 0.25}
CONTEXT_WEIGHTS = {"ridge_randomized_forest": 0.868664, "categorical": 0.131336}
CONTEXT_OFFSET = -0.003926357945030883
V3_WEIGHTS = {"categorical": 0.6, "sampled": 0.2, "ridge_residual_boosted": 0.2}


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_panel")


def _split(df: DataFrame, name: str) -> DataFrame:
    return df.filter(F.col("split") == name)


def _boosted_features(df: DataFrame) -> list[str]:
    return M.numeric_features(df, exclude=["jersey_number", "performance_score"])


# ---------------------------------------------------------------------------------------
# Splits, baselines and linear models.

def group_pct_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-match percentile ranks (ties averaged) of four contribution scores."""
    return FE.group_pct_ranks(_panel(spark, data_dir), FE.COMPONENTS[:4], ["match_id"], "match", ID)


def player_group_holdout(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Holds out ceil(fraction x players) training players by a seeded hash."""
    return V.group_holdout(_split(_panel(spark, data_dir), "train"), GROUP, fraction, seed)


def player_group_kfold(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Assigns training players to folds so no player spans folds and folds stay balanced."""
    return V.group_kfold(_split(_panel(spark, data_dir), "train"), GROUP, k)


def ratio_baseline_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gated performance_score / 10 (not clipped) scored against the hidden labels."""
    test = _split(_panel(spark, data_dir), "test")
    sol = read_table(spark, data_dir, "rating_solution")
    assert_unique(test, [ID], "test rows")
    assert_unique(sol, [ID], "solution")
    pred = F.when(M.active(), F.col("performance_score") / 10.0).otherwise(F.lit(0.0))
    joined = (test.select(ID, pred.alias("prediction"))
              .join(sol.select(ID, LABEL, strip_ws("Usage").alias("usage")), ID))
    return V.mse_by_split(joined, LABEL, "prediction", "usage", ["Public", "Private"])


def ridge_component_model(spark: SparkSession, data_dir: str, alpha: float = 10.0) -> DataFrame:
    """Closed-form ridge of the rating on the seven standardized components (alpha 10)."""
    train = _split(_panel(spark, data_dir), "train").filter(M.active() & F.col(LABEL).isNotNull())
    model = V.fit_ridge(train, FE.COMPONENTS, LABEL, alpha)
    return spark.createDataFrame(model.terms(), "term STRING, coefficient DOUBLE")


def residual_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 numeric columns most correlated with what a ridge of all component scores leaves unexplained.

    The ridge (penalty 1) also uses performance_score. It is fitted on active labelled training
    rows with all components; rows without one have no residual and count nowhere.
    """
    panel = _panel(spark, data_dir)
    components = [*FE.LEAKING, *FE.COMPONENTS]
    rows = _split(panel, "train").filter(M.active() & F.col(LABEL).isNotNull()).dropna(subset=components)
    if rows.isEmpty():
        return PR.target_correlations(rows, LABEL, M.numeric_features(panel), 25)
    residual = M.residual_frame(rows, V.fit_ridge(rows, components, LABEL, 1.0))
    return PR.target_correlations(residual, "_residual", M.numeric_features(panel), 25)


def score_predictions(spark: SparkSession, data_dir: str, predictions: DataFrame | None = None) -> DataFrame:
    """Validate rating predictions (Id, player_rating) and score them against the hidden labels.

    One row each for the Public and Private split and overall, with the predictions as they are.
    Without a table, the predictions of ``rating_predictions_v3`` are scored.
    """
    predictions = rating_predictions_v3(spark, data_dir) if predictions is None else predictions
    validate_predictions(predictions, _split(_panel(spark, data_dir), "test"))
    labels = read_table(spark, data_dir, "rating_solution").select(ID, F.col(LABEL).alias("label"), strip_ws("Usage").alias("usage"))
    joined = checked_join(predictions, labels, [ID], validate="one_to_one")
    return V.mse_by_split(joined, "label", LABEL, "usage", ["Public", "Private"]).drop("mse_rounded")


def _holdout_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    train = _split(_panel(spark, data_dir), "train")
    flags = V.group_holdout(train, GROUP)
    tagged = train.join(flags, GROUP).cache()
    return tagged.filter(~F.col("holdout")), tagged.filter(F.col("holdout"))


def polynomial_regression(spark: SparkSession, data_dir: str, degrees=(1, 2, 3, 5)) -> DataFrame:
    """Player-holdout MSE of least-squares polynomials of performance_score."""
    fit_side, hold = _holdout_sides(spark, data_dir)
    active = fit_side.filter(M.active() & F.col(LABEL).isNotNull()).cache()
    rows = []
    for d in degrees:
        model, mu, sd = V.fit_polynomial(active, "performance_score", LABEL, d)
        scored = hold.withColumns(V.power_columns("performance_score", mu, sd, d))
        err = M.gated(model.predict(), clip_it=False) - F.col(LABEL)
        rows.append((d, float(scored.agg(F.avg(err * err)).first()[0])))
    return spark.createDataFrame(rows, "degree INT, holdout_mse DOUBLE")


def _out_of_fold(spark: SparkSession, data_dir: str, k: int = 5, baselines: bool = False) -> DataFrame:
    """One row per model with rows and pooled out-of-fold MSE over all train rows.

    Ridge models for every fold come from one aggregation of per-fold sufficient statistics;
    the boosters are fitted once per fold on the other folds' active rows. With
    ``baselines`` the ratio rule (performance_score / 10) and the fold's mean active rating
    are scored the same way.
    """
    train = _split(_panel(spark, data_dir), "train")
    folds = V.group_kfold(train, GROUP, k).select(GROUP, "fold")
    tagged = spark.read.parquet(write_table(train.join(folds, GROUP), os.path.join(run_folder(spark, "rating_folds"), "rows")))
    active = spread_evenly(tagged.filter(M.active() & F.col(LABEL).isNotNull()), ID).cache()
    per_fold = V.sufficient_stats(active, FE.COMPONENTS, LABEL, by="fold")
    total = None
    for st in per_fold.values():
        total = st if total is None else V.Stats(total.n + st.n, total.s + st.s, total.sxx + st.sxx,
                                                 total.sy + st.sy, total.sxy + st.sxy)
    empty = V.Stats(0.0, total.s * 0, total.sxx * 0, 0.0, total.sxy * 0)
    rest = {f: total - per_fold.get(f, empty) for f in range(k)}
    ridges = {f: V.ridge_from_stats(rest[f], FE.COMPONENTS, 10.0) for f in range(k)}
    ridge_col = F.lit(None).cast("double")
    mean_col = F.lit(None).cast("double")
    for f, m in ridges.items():
        ridge_col = F.when(F.col("fold") == f, m.predict()).otherwise(ridge_col)
        mean_col = F.when(F.col("fold") == f, F.lit(rest[f].sy / rest[f].n)).otherwise(mean_col)
    feats = _boosted_features(train)
    # All fits go side by side and share the cores: each gets few large partitions, as every pass over the rows waits for all of them.
    share = max(1, spark.sparkContext.defaultParallelism // (2 * k), int(sum(st.n for st in per_fold.values())) // FOLD_ROWS_PER_TASK + 1)

    def fit(fold: int, stacked: bool) -> DataFrame:
        """Predictions for one fold by a booster that saw only the others."""
        rows = active.filter(F.col("fold") != fold).coalesce(share)
        if stacked:
            model = M.fit_gbt(M.residual_frame(rows, ridges[fold]), feats, "_residual", RESIDUAL_BOOSTED)
        else:
            model = M.fit_gbt(rows, feats, LABEL, BOOSTED)
        out = "residual" if stacked else "direct"
        return M.predict(model, tagged.filter(F.col("fold") == fold), out).select(ID, out)

    fitted = run_concurrently([lambda f=f, s=s: fit(f, s) for s in (False, True) for f in range(k)], max_workers=2 * k)
    active.unpersist()
    direct, stacked = fitted[:k], fitted[k:]
    scored = (tagged.select(ID, LABEL, "minutes_played", "performance_score", ridge_col.alias("ridge"),
                            mean_col.alias("mean"))
              .join(_union(direct), ID).join(_union(stacked), ID))
    preds = {"ridge": M.gated(F.col("ridge")), "direct_boosting": M.gated(F.col("direct")),
             "ridge_residual_boosting": M.gated(F.col("ridge") + F.col("residual"))}
    if baselines:
        preds["ratio_baseline"] = M.gated(F.col("performance_score") / 10.0, clip_it=False)
        preds["mean_active_rating"] = M.gated(F.col("mean"))
    row = scored.agg(F.count(F.lit(1)).alias("rows"),
                     *[F.avg((p - F.col(LABEL)) ** 2).alias(n) for n, p in preds.items()]).first()
    return spark.createDataFrame([(n, row["rows"], float(row[n])) for n in preds],
                                 "model STRING, rows BIGINT, oof_mse DOUBLE")


def out_of_fold_scores(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Pooled out-of-fold MSE of ridge, direct boosting and ridge + residual boosting."""
    return _out_of_fold(spark, data_dir, k)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate models ranked by pooled out-of-fold MSE."""
    oof = _out_of_fold(spark, data_dir, baselines=True)
    w = Window.orderBy(F.asc("oof_mse"), F.asc("model"))
    return oof.select(F.row_number().over(w).cast("int").alias("rank"), "model", "oof_mse")


# ---------------------------------------------------------------------------------------
# Single learners, trained on active train rows and scored on test rows.

class _Data:
    """Train and test frames of one run, with optional context features.

    The panel is written once and read back; the rows to learn from are spread over all cores. With context
    features, text columns (but for player names) also enter as the mean rating of their rows.
    """

    def __init__(self, spark: SparkSession, data_dir: str, spec: FE.ContextSpec | None = None,
                 drop: tuple[str, ...] = ()):
        panel = FE.drop_prohibited(_panel(spark, data_dir), drop) if drop else _panel(spark, data_dir)
        folder = run_folder(spark, "rating_inputs")
        self.panel_columns, self.banned = list(panel.columns), drop
        self.text, self.sums, self.overall, self.spec = [], None, 0.0, spec
        if spec is not None:
            self.text = M.text_features(panel, exclude=["player_name"])
            known = (F.col("split") == "train") & M.active() & F.col(LABEL).isNotNull()
            self.sums = spark.read.parquet(write_table(FE.category_sums(panel.where(known), self.text, LABEL), os.path.join(folder, "category_sums")))
            self.overall = panel.where(known).agg(F.avg(LABEL)).first()[0] or 0.0
            panel = FE.model_inputs(panel, spec, self.sums, self.text, self.overall, known)
        self.panel = spark.read.parquet(write_table(panel, os.path.join(folder, "panel")))
        self.train = _split(self.panel, "train")
        self.active = spread_evenly(self.train.filter(M.active() & F.col(LABEL).isNotNull()), ID).cache()
        self.test = _split(self.panel, "test")

    def release(self) -> None:
        self.active.unpersist()


def _panel_numeric(data: _Data) -> list[str]:
    """Numeric features of the panel itself (context columns left out)."""
    return [c for c in _boosted_features(data.train) if c in data.panel_columns]


def _boosted(data: _Data, cfg: M.GBTConfig, name: str) -> M.Member:
    return M.Member(name, None, [M.fit_gbt(data.active, _panel_numeric(data), LABEL, cfg, data.banned)])


def _ridge_plus(data: _Data, name: str, learner: str, feats: list[str] | None = None) -> M.Member:
    base = M.ridge_base(data.active)
    resid = M.residual_frame(data.active, base).cache()
    feats = feats or _panel_numeric(data)
    if learner == "boosted":
        models = [M.fit_gbt(resid, feats, "_residual", RESIDUAL_BOOSTED, data.banned)]
    elif learner == "forest":
        models = M.fit_forest(resid, feats, "_residual", FOREST)
    elif learner == "randomized_forest":
        models = M.fit_forest(resid, feats, "_residual", RANDOMIZED_FOREST)
    else:
        models = M.fit_smooth(resid, feats, "_residual")
    resid.unpersist()
    return M.Member(name, base, models)


def _categorical(data: _Data, name: str, exclude: tuple[str, ...] = ("player_name", "performance_score")) -> M.Member:
    return M.Member(name, None, [M.fit_gbt(data.active, M.numeric_features(data.train, exclude=list(exclude)), LABEL, CATEGORICAL)])


def _predictions(data: _Data, member: M.Member) -> DataFrame:
    return member.score(data.test).select(ID, M.gated(F.col(member.name)).alias(LABEL))


def _single(spark: SparkSession, data_dir: str, build, spec=None) -> DataFrame:
    data = _Data(spark, data_dir, spec)
    member = build(data)
    out = run_folder(spark, member.name)
    path = write_table(_predictions(data, member), os.path.join(out, "predictions"))
    data.release()
    return spark.read.parquet(path)


def residual_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge plus boosted trees fitted to its residual, scored on test rows."""
    return _single(spark, data_dir, lambda d: _ridge_plus(d, "residual_stack", "boosted"))


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees on the numeric panel columns, scored on test rows."""
    return _single(spark, data_dir, lambda d: _boosted(d, BOOSTED, "boosted_trees"))


def sampled_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees with 90% row and 80% feature sampling per tree."""
    return _single(spark, data_dir, lambda d: _boosted(d, SAMPLED, "sampled_boosted_trees"))


def categorical_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees on panel and context columns with text columns as categories."""
    return _single(spark, data_dir, lambda d: _categorical(d, "categorical_boosted_trees"),
                   FE.LEAKAGE_FREE_SPEC)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge plus a bootstrap forest fitted to its residual."""
    return _single(spark, data_dir, lambda d: _ridge_plus(d, "random_forest", "forest"))


def randomized_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge plus a forest without bootstrap and a 55% feature share per split."""
    return _single(spark, data_dir, lambda d: _ridge_plus(d, "randomized_forest", "randomized_forest"))


def smooth_residual_learner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge plus the mean of four seeded factorization machines on its residual."""
    return _single(spark, data_dir, lambda d: _ridge_plus(d, "smooth_residual_learner", "smooth"))


# ---------------------------------------------------------------------------------------
# Ensembles.

def _ensemble(spark: SparkSession, data: _Data, members: list[M.Member], weights: dict[str, float],
              offset: float, clip_members: bool, job: str, manifest: dict, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_folder(spark, job)
    path = write_table(M.blended_predictions(data.test, members, weights, offset, clip_members), os.path.join(out, "predictions"))
    result = spark.read.parquet(path)
    validate_predictions(result, data.test)
    target = data.active.agg(F.min(LABEL).alias("lo"), F.max(LABEL).alias("hi"),
                             F.count(F.lit(1)).alias("n")).first()
    manifest = dict(manifest, weights=weights, offset=offset, clip_members=clip_members,
                    categorical_text=data.text, overall_rating=data.overall, prohibited_features=list(data.banned),
                    panel_columns=[c for c in data.panel_columns if c != LABEL],
                    context={"aggregate": data.spec.aggregate, "ranked": data.spec.ranked} if data.spec else None,
                    active_target_range=[target["lo"], target["hi"]], active_training_rows=target["n"],
                    training_rows=data.train.count())
    M.save_bundle(spark, os.path.join(out, "bundle"), members, manifest, data.sums)
    data.release()
    return result


def predict_from_saved_bundle(spark: SparkSession, data_dir: str, bundle: str | None = None) -> DataFrame:
    """Rate the test rows with a saved model bundle; nothing is fitted and no label is read.

    ``bundle`` is the folder that ``rating_predictions_v3`` wrote. Without one, that job runs first and
    its bundle is read back from storage. Fails if the panel lacks a column that the bundle needs.
    """
    if bundle is None:
        out = run_folder(spark, "rating_predictions_v3")
        rating_predictions_v3(spark, data_dir, out)
        bundle = os.path.join(out, "bundle")
    return rate_with_bundle(M.load_bundle(spark, bundle), _panel(spark, data_dir).drop(LABEL))


def rate_with_bundle(loaded: M.Bundle, panel: DataFrame) -> DataFrame:
    """Predictions for the test rows of an unlabelled panel, whose other rows give context."""
    saved = loaded.manifest
    if missing := [c for c in saved["panel_columns"] if c not in panel.columns]:
        raise ValueError(f"rows lack columns that the bundle needs: {', '.join(missing)}")
    rows = FE.drop_prohibited(panel, saved["prohibited_features"]) if saved["prohibited_features"] else panel
    if saved["context"]:
        rows = FE.model_inputs(rows, FE.ContextSpec(**saved["context"]), loaded.category_sums, saved["categorical_text"], saved["overall_rating"])
    folder = run_folder(panel.sparkSession, "rated_rows")
    rows = panel.sparkSession.read.parquet(write_table(_split(rows, "test"), os.path.join(folder, "rows")))
    return panel.sparkSession.read.parquet(write_table(loaded.predict(rows), os.path.join(folder, "predictions")))


def validate_predictions(preds: DataFrame, test: DataFrame) -> None:
    """The Ids of the test rows, each once; no null or NaN; exactly 0 for inactive rows."""
    if preds.columns != [ID, LABEL]:
        raise ValueError(f"prediction columns {preds.columns}")
    assert_unique(preds, [ID], "predictions")
    joined = test.select(ID, "minutes_played").join(preds, ID, "full_outer")
    bad = joined.agg(
        F.count_if(F.col("minutes_played").isNull()).alias("unknown"),
        F.count_if(F.col(LABEL).isNull() | F.isnan(LABEL)).alias("missing"),
        F.count_if((F.col("minutes_played") == 0) & (F.col(LABEL) != 0)).alias("ungated")).first()
    if any(bad):
        raise ValueError(f"invalid predictions: {bad.asDict()}")


def family_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """0.75 * (0.6 * forest + 0.4 * mean of three boosters) + 0.25 * smooth learner."""
    data = _Data(spark, data_dir, FE.LEAKAGE_FREE_SPEC)
    # Boosting runs one short job after another, so members are fitted side by side.
    members = run_concurrently([
        lambda: _categorical(data, "categorical"), lambda: _boosted(data, BOOSTED, "boosted"), lambda: _boosted(data, SAMPLED, "sampled"),
        lambda: _ridge_plus(data, "forest", "forest"), lambda: _ridge_plus(data, "smooth", "smooth")], max_workers=5)
    return _ensemble(spark, data, members, FAMILY_WEIGHTS, 0.0, True, "family_ensemble",
                     {"numeric_features": _panel_numeric(data),
                      "categorical_numeric": M.numeric_features(data.train, exclude=["player_name", "performance_score"])})


def context_ensemble(spark: SparkSession, data_dir: str, weights: dict[str, float] | None = None,
                     offset: float = CONTEXT_OFFSET) -> DataFrame:
    """Ridge plus randomized forest blended with categorical boosting on context features."""
    data = _Data(spark, data_dir, FE.WITH_PERFORMANCE_SPEC)
    feats = [c for c in M.numeric_features(data.train, exclude=["jersey_number"]) if c not in {f"{t}_rating" for t in data.text}]
    members = run_concurrently([lambda: _ridge_plus(data, "ridge_randomized_forest", "randomized_forest", feats),
                                lambda: _categorical(data, "categorical", exclude=("player_name",))])
    return _ensemble(spark, data, members, weights or CONTEXT_WEIGHTS, offset, True, "context_ensemble",
                     {"numeric_features": feats})


def rating_predictions_v3(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Leakage-free job: drop performance_score first, add context, three members, blend.

    Writes the predictions and the model bundle to ``out_dir``.
    """
    data = _Data(spark, data_dir, FE.LEAKAGE_FREE_SPEC, drop=tuple(FE.LEAKING))
    broken = data.train.filter(~M.active() & (F.col(LABEL) != 0)).limit(1).count()
    if broken:
        raise RuntimeError("a zero-minute training row has a non-zero rating")
    numeric = M.numeric_features(data.train, exclude=["jersey_number"])
    numeric = [c for c in numeric if c not in {f"{t}_rating" for t in data.text}]
    cat_numeric = M.numeric_features(data.train, exclude=["player_name"])
    members = run_concurrently([
        lambda: M.Member("categorical", None, [M.fit_gbt(data.active, cat_numeric, LABEL, CATEGORICAL, banned=data.banned)]),
        lambda: M.Member("sampled", None, [M.fit_gbt(data.active, numeric, LABEL, SAMPLED, banned=data.banned)]),
        lambda: _ridge_plus(data, "ridge_residual_boosted", "boosted", numeric),
    ])
    return _ensemble(spark, data, members, V3_WEIGHTS, 0.0, False, "rating_predictions_v3",
                     {"numeric_features": numeric, "categorical_numeric": cat_numeric}, out_dir)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

def _pct_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NOT NULL THEN (rank() OVER (PARTITION BY match_id ORDER BY {c} NULLS LAST) "
            f"+ (count({c}) OVER (PARTITION BY match_id, {c}) - 1) / 2.0) / count({c}) OVER (PARTITION BY match_id) END "
            f"AS match_{c}_pct_rank")


GROUP_PCT_RANK_SQL = f"SELECT Id, {', '.join(_pct_sql(c) for c in FE.COMPONENTS[:4])} FROM rating_panel"

_USAGE_WS = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
             r"\x{202F}\x{205F}\x{3000}]")

RATIO_BASELINE_SCORE_SQL = f"""
WITH j AS (
  SELECT CASE WHEN t.minutes_played > 0 THEN t.performance_score / 10.0 ELSE 0.0 END AS p, s.player_rating AS y,
         regexp_replace(s.Usage, '^{_USAGE_WS}+|{_USAGE_WS}+$', '', 'g') AS usage
  FROM rating_panel t JOIN rating_solution s ON s.Id = t.Id WHERE t.split = 'test')
SELECT usage AS split, count(*) AS rows, avg((p - y) * (p - y)) AS mse,
       avg((round_even(p, 1) - y) * (round_even(p, 1) - y)) AS mse_rounded
FROM j WHERE usage IN ('Public', 'Private') GROUP BY usage
UNION ALL
SELECT 'overall', count(*), avg((p - y) * (p - y)), avg((round_even(p, 1) - y) * (round_even(p, 1) - y)) FROM j"""
