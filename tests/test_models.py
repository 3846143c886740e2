"""Model invariants: gating, clipping, blend order, leakage guard and a held-out quality bar.

Learner round counts are lowered here to keep the suite fast; the invariants do not depend
on them.
"""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.functions.numeric import clip
from touchline.operators import boosting, factors
from touchline.operators import features as FE
from touchline.operators import models as M
from touchline.operators import validation as V
from touchline.plans import ratings
from touchline.session import spread_evenly


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def quick(monkeypatch):
    for name in ["BOOSTED", "SAMPLED", "CATEGORICAL", "RESIDUAL_BOOSTED"]:
        cfg = getattr(ratings, name)
        monkeypatch.setattr(ratings, name, M.GBTConfig(**{**cfg.__dict__, "rounds": 5}))
    monkeypatch.setattr(ratings, "FOREST", M.ForestConfig(**{**ratings.FOREST.__dict__, "trees": 10}))
    monkeypatch.setattr(ratings, "RANDOMIZED_FOREST",
                        M.ForestConfig(**{**ratings.RANDOMIZED_FOREST.__dict__, "trees": 10}))


def test_blend_clips_members_first_or_last(spark):
    df = spark.createDataFrame([(12.0, 6.0)], "a DOUBLE, b DOUBLE")
    first = df.select(M.blend(df, {"a": 0.5, "b": 0.5}, clip_members=True)).first()[0]
    last = df.select(clip(M.blend(df, {"a": 0.5, "b": 0.5}, clip_members=False))).first()[0]
    assert (first, last) == (8.0, 9.0)


def test_gate_and_clip(spark):
    df = spark.createDataFrame([(10.0, -1.0), (10.0, 11.0), (0.0, 7.0)], "minutes_played DOUBLE, p DOUBLE")
    assert [r[0] for r in df.select(M.gated(F.col("p"))).collect()] == [0.0, 10.0, 0.0]


def test_inputs_that_reveal_the_label_are_refused(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "player_performance_score_mean DOUBLE, player_rating DOUBLE")
    with pytest.raises(ValueError, match="reveal the label"):
        M.fit_gbt(df, ["player_performance_score_mean"], "player_rating", M.GBTConfig(), banned=FE.LEAKING)


def test_clip_keeps_nan_and_null(spark):
    row = spark.createDataFrame([(float("nan"), None, 11.0)], "a DOUBLE, b DOUBLE, c DOUBLE").select(*[clip(c) for c in "abc"]).first()
    assert row[0] != row[0] and row[1] is None and row[2] == 10.0


@pytest.mark.parametrize("rows,message", [
    ([("a", 1.0), ("b", 0.0)], None), ([("a", 1.0), ("a", 1.0), ("b", 0.0)], "not unique"), ([("a", float("nan")), ("b", 0.0)], "missing"),
    ([("a", None), ("b", 0.0)], "missing"), ([("a", 1.0)], "missing"), ([("a", 1.0), ("b", 0.5)], "ungated"), ([("a", 1.0), ("b", 0.0), ("c", 1.0)], "unknown")])
def test_prediction_validation(spark, rows, message):
    test = spark.createDataFrame([("a", 90.0), ("b", 0.0)], "Id STRING, minutes_played DOUBLE")
    preds = spark.createDataFrame(rows, "Id STRING, player_rating DOUBLE")
    if message is None:
        ratings.validate_predictions(preds, test)
    else:
        with pytest.raises(ValueError, match=message):
            ratings.validate_predictions(preds, test)


def test_category_means_leave_out_the_own_fold(spark):
    rows = [(f"p{i}", team, float(i), i % 7 != 0) for i in range(40) for team in ("x", None)]
    panel = spark.createDataFrame([*rows, ("new", "x", None, False), ("new", "unseen", None, False)],
                                  "player_id STRING, team STRING, player_rating DOUBLE, known BOOLEAN")
    got = FE.category_means(panel, FE.category_sums(panel.where("known"), ["team"], "player_rating"), ["team"],
                            panel.where("known").agg(F.avg("player_rating")).first()[0], F.col("known"), smoothing=2.0).withColumn(
        "fold", F.pmod(F.xxhash64("player_id"), F.lit(5))).toPandas()
    known = got[got.known]
    for r in got.itertuples():
        same = known[(known.team == r.team) | (known.team.isna() & (r.team is None))]
        same = same[same.fold != r.fold] if r.known else same
        want = (same.player_rating.sum() + 2 * known.player_rating.mean()) / (len(same) + 2)
        assert r.team_rating == pytest.approx(want)


@pytest.mark.parametrize("job", ["residual_stack", "boosted_trees", "sampled_boosted_trees", "categorical_boosted_trees", "random_forest",
                                 "randomized_forest", "smooth_residual_learner", "family_ensemble", "context_ensemble"])
def test_every_learner_predicts_each_test_row(spark, sf, quick, job):
    preds = getattr(ratings, job)(spark, sf)
    ratings.validate_predictions(preds, spark.read.parquet(os.path.join(sf, "rating_panel.parquet")).where("split = 'test'"))
    assert preds.where("player_rating NOT BETWEEN 0 AND 10").count() == 0


def test_leakage_free_job_output(spark, sf, quick):
    preds = ratings.rating_predictions_v3(spark, sf)
    test = spark.read.parquet(os.path.join(sf, "rating_panel.parquet")).filter("split = 'test'")
    joined = test.select("Id", "minutes_played").join(preds, "Id", "full_outer")
    row = joined.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("player_rating").isNull()).alias("missing"),
                     F.count_if(F.col("minutes_played").isNull()).alias("unknown"),
                     F.count_if((F.col("minutes_played") == 0) & (F.col("player_rating") != 0)).alias("ungated"),
                     F.count_if((F.col("player_rating") < 0) | (F.col("player_rating") > 10)).alias("outside")).first()
    assert row.n == test.count() and row.missing == row.unknown == row.ungated == row.outside == 0


def test_saved_bundle_repeats_the_predictions_of_its_training_run(spark, sf, quick, tmp_path):
    written = ratings.rating_predictions_v3(spark, sf, str(tmp_path / "run"))
    (tmp_path / "run" / "bundle").rename(tmp_path / "moved")
    got = ratings.predict_from_saved_bundle(spark, sf, str(tmp_path / "moved"))
    both = written.join(got.withColumnRenamed("player_rating", "reloaded"), "Id", "full_outer")
    assert both.where("player_rating IS NULL OR reloaded IS NULL OR abs(player_rating - reloaded) > 1e-9").count() == 0
    bundle = M.load_bundle(spark, str(tmp_path / "moved"))
    panel = spark.read.parquet(os.path.join(sf, "rating_panel.parquet")).drop("player_rating")
    with pytest.raises(ValueError, match="stamina_score"):
        ratings.rate_with_bundle(bundle, panel.drop("stamina_score"))


@pytest.mark.parametrize("name,refused", [("clutch_performance_score", False), ("match_clutch_performance_score_mean", False), ("performance_score", True),
                                          ("match_team_performance_score_diff", True)])
def test_only_uses_of_the_banned_column_are_refused(spark, name, refused):
    rows = spark.createDataFrame([(float(i), float(i % 5)) for i in range(40)], f"`{name}` double, player_rating double")
    fit = lambda: M.fit_gbt(rows, [name], "player_rating", M.GBTConfig(rounds=1, rate=0.1, depth=1, min_rows=1), ["performance_score"])
    if refused:
        with pytest.raises(ValueError, match=name):
            fit()
    else:
        fit()


def test_residual_stack_beats_mean_on_player_holdout(spark, sf):
    panel = spark.read.parquet(os.path.join(sf, "rating_panel.parquet")).filter("split = 'train'")
    flags = V.group_holdout(panel, "player_id")
    tagged = panel.join(flags, "player_id").cache()
    fit = tagged.filter(~F.col("holdout") & M.active() & F.col("player_rating").isNotNull())
    hold = tagged.filter(F.col("holdout"))
    base = M.ridge_base(fit)
    feats = M.numeric_features(panel, exclude=["jersey_number", "performance_score"])
    learner = M.fit_gbt(M.residual_frame(fit, base), feats, "_residual", M.GBTConfig(rounds=40, rate=0.1, depth=3))
    mean_active = fit.agg(F.avg("player_rating")).first()[0]
    scored = learner.transform(hold.withColumn("_base", base.predict()))
    pred = M.gated(F.col("_base") + F.col("prediction"))
    baseline = M.gated(F.lit(mean_active), clip_it=False)
    mse = scored.agg(F.avg((pred - F.col("player_rating")) ** 2).alias("m"),
                     F.avg((baseline - F.col("player_rating")) ** 2).alias("b")).first()
    assert mse.m < mse.b


def test_out_of_fold_predicts_every_train_row_once(spark, sf, quick):
    train_rows = spark.read.parquet(os.path.join(sf, "rating_panel.parquet")).filter("split = 'train'").count()
    scores = {r.model: (r.rows, r.oof_mse) for r in ratings.out_of_fold_scores(spark, sf).collect()}
    assert set(scores) == {"ridge", "direct_boosting", "ridge_residual_boosting"}
    assert all(rows == train_rows and mse >= 0 for rows, mse in scores.values())
    board = ratings.model_leaderboard(spark, sf).orderBy("rank").collect()
    assert [r.rank for r in board] == list(range(1, 6))
    assert {r.model for r in board} >= set(scores) | {"ratio_baseline", "mean_active_rating"}
    assert [r.oof_mse for r in board] == sorted(r.oof_mse for r in board)


def test_residual_correlations_match_numpy(spark, sf):
    panel = spark.read.parquet(os.path.join(sf, "rating_panel.parquet")).toPandas()
    rows = panel[(panel.split == "train") & (panel.minutes_played > 0) & panel.player_rating.notna()]
    x = rows[["performance_score", *FE.COMPONENTS]]
    z = ((x - x.mean()) / x.std(ddof=0)).to_numpy()
    y = rows.player_rating - rows.player_rating.mean()
    residual = y - z @ np.linalg.solve(z.T @ z + np.eye(z.shape[1]), z.T @ y)
    numeric = rows.select_dtypes("number").drop(columns="player_rating")
    numeric = numeric.loc[:, numeric.nunique() > 1]
    want = numeric.corrwith(residual).sort_values(key=abs, ascending=False)[:25]
    got = ratings.residual_correlations(spark, sf).orderBy("rank").toPandas()
    assert list(got["rank"]) == list(range(1, len(want) + 1)) and list(got.feature) == list(want.index)
    assert got.correlation.to_numpy() == pytest.approx(want.to_numpy(), abs=1e-6)


def test_predictions_are_scored_by_split(spark, sf):
    test = spark.read.parquet(os.path.join(sf, "rating_panel.parquet")).where("split = 'test'")
    preds = test.select("Id", M.gated(F.col("performance_score") / 10, clip_it=False).alias("player_rating"))
    got = {r.split: (r.rows, r.mse) for r in ratings.score_predictions(spark, sf, preds).collect()}
    want = {r.split: (r.rows, r.mse) for r in ratings.ratio_baseline_score(spark, sf).collect()}
    assert set(got) == {"Public", "Private", "overall"}
    assert all(got[s] == pytest.approx(want[s]) for s in want)
    with pytest.raises(ValueError, match="not unique"):
        ratings.score_predictions(spark, sf, preds.union(preds.limit(1)))


def test_folds_are_scored_with_the_full_boosters(spark, sf, monkeypatch):
    used = []
    monkeypatch.setattr(M, "fit_gbt", lambda rows, features, label, cfg: used.append(cfg))
    monkeypatch.setattr(M, "predict", lambda model, rows, name: rows.withColumn(name, F.lit(0.0)))
    ratings.out_of_fold_scores(spark, sf)
    assert sorted(used, key=repr) == sorted([ratings.BOOSTED, ratings.RESIDUAL_BOOSTED] * 5, key=repr)


def test_rows_to_learn_from_are_spread_over_tasks(spark):
    spread = spread_evenly(spark.range(4000).withColumn("x", F.lit(1.0)).coalesce(1), "id", rows_per_task=1000)
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == min(5, spark.sparkContext.defaultParallelism) and max(sizes) < 2 * 4000 / len(sizes)


def test_a_forest_is_the_mean_of_equal_parts(spark):
    rows = spark.range(400).select((F.col("id") % 20).cast("double").alias("x"), (F.col("id") % 20 / 2).alias("y"))
    parts = M.fit_forest(rows, ["x"], "y", M.ForestConfig(trees=60, depth=5, feature_share="all"))
    assert [m.stages[-1].getNumTrees for m in parts] == [30, 30]
    assert len({m.stages[-1].toDebugString for m in parts}) == 2
    scored = M.Member("forest", None, parts).score(rows)
    assert scored.columns == ["x", "y", "forest"] and scored.agg(F.max(F.abs(F.col("y") - F.col("forest")))).first()[0] < 1


def test_trees_are_boosted_alike_in_one_task_and_in_many(spark, monkeypatch):
    rows = spark.range(3000).select(*[(F.xxhash64("id", F.lit(i)) % 500 / 10).alias(f"x{i}") for i in range(3)]).withColumn(
        "y", F.when(F.col("x0") > 7, 3.0).otherwise(0.0) + F.col("x1") / 50).repartition(4)
    fit = lambda: M.fit_gbt(rows, ["x0", "x1", "x2"], "y", M.GBTConfig(rounds=30, rate=0.1, depth=3)).stages[-1]
    jobs = []
    monkeypatch.setattr(boosting._SpreadRows, "sums", lambda self, *a, run=boosting._SpreadRows.sums: jobs.append(a) or run(self, *a))
    held = fit()
    assert not jobs
    monkeypatch.setattr(boosting, "_TASK_ROWS", 1000)
    spread = fit()
    assert len(jobs) > 30
    both = [m.transform(M._assembler(["x0", "x1", "x2"]).transform(rows)).select("x0", "x1", "x2", "y", "prediction").toPandas()
            .sort_values(["x0", "x1", "x2"]) for m in (held, spread)]
    assert both[0].prediction.to_numpy() == pytest.approx(both[1].prediction.to_numpy(), abs=1e-9)
    assert ((both[0].prediction - both[0].y) ** 2).mean() < 0.02


def test_all_seeds_of_the_smooth_learner_share_their_passes(spark, monkeypatch):
    random, passes = np.random.default_rng(5), []
    weights, block = random.normal(size=(2, 4, 3)), random.normal(size=(50, 4)).astype(np.float32)
    error = lambda w: sum(((factors._outputs(block[:, :-1].astype(float), w)[0] - block[:, -1:]) ** 2).sum(0))
    slopes = next(factors._slopes(weights)(iter([block])))
    for place in [(0, 0, 0), (1, 2, 0), (0, 1, 1), (1, 3, 2)]:
        moved = np.zeros(weights.shape)
        moved[place] = 1e-5
        assert slopes[place] == pytest.approx((error(weights + moved) - error(weights - moved)) / 2e-5, rel=1e-3, abs=1e-2)
    monkeypatch.setattr(factors, "_slopes", lambda w, run=factors._slopes: passes.append(w) or run(w))
    rows = spark.range(200).select((F.col("id") % 20).cast("double").alias("x"), F.lit(1.0).alias("same"), (F.col("id") % 20 / 40).alias("y"))
    models = M.fit_smooth(rows, ["x", "same"], "y", iters=60)
    assert len(models) == 4 and len(passes) == 60
    scored = M.Member("smooth", None, models).score(rows)
    assert scored.agg(F.avg((F.col("smooth") - F.col("y")) ** 2)).first()[0] < rows.agg(F.avg(F.col("y") ** 2)).first()[0] / 4


def test_slopes_of_the_smooth_learner_follow_from_one_pass():
    random = np.random.default_rng(6)
    weights, block = random.normal(size=(2, 5, 3)), random.normal(size=(9000, 5)).astype(np.float32)
    weights[:, 0, 1:] = 0
    sums = sum(factors._products(iter([block[:5000], block[5000:]])))
    found = factors._Products(sums[:-1, :-1], sums[:-1, -1]).slopes(weights)
    assert found == pytest.approx(next(factors._slopes(weights)(iter([block]))), rel=1e-3, abs=1)


def test_a_forest_grows_alike_on_copies_and_on_spread_rows(spark, monkeypatch):
    rows = spark.range(2000).select(*[(F.xxhash64("id", F.lit(i)) % 500 / 10).alias(f"x{i}") for i in range(3)]).withColumn(
        "y", F.when(F.col("x0") > 7, 3.0).otherwise(0.0) + F.col("x1") / 50).repartition(3)
    fit = lambda: M.Member("f", None, M.fit_forest(rows, ["x0", "x1", "x2"], "y", M.ForestConfig(trees=6, depth=5, bootstrap=False, feature_share="0.55")))
    copied = fit()
    monkeypatch.setattr(boosting, "_COPIED_ROWS", 0)
    spread = fit()
    assert copied.learners[0].stages[-1].getNumTrees == 6
    scored = [m.score(rows).toPandas().sort_values(["x0", "x1", "x2"]) for m in (copied, spread)]
    assert scored[0].f.to_numpy() == pytest.approx(scored[1].f.to_numpy(), abs=1e-9)
    assert ((scored[0].f - scored[0].y) ** 2).mean() < scored[0].y.var() / 2


def test_rows_in_one_partition_are_boosted_without_a_job_for_each_level(spark, monkeypatch):
    jobs = []
    monkeypatch.setattr(boosting._SpreadRows, "sums", lambda self, *a, run=boosting._SpreadRows.sums: jobs.append(a) or run(self, *a))
    rows = spark.range(300_000).select((F.col("id") % 50).cast("double").alias("x"), (F.col("id") % 2).alias("y"))
    M.fit_gbt(rows, ["x"], "y", M.GBTConfig(rounds=2, depth=2))
    monkeypatch.setattr(boosting, "_TASK_ROWS", 1000)
    M.fit_gbt(rows.coalesce(1), ["x"], "y", M.GBTConfig(rounds=2, depth=2))
    assert not jobs


def test_errors_are_summed_alike_in_any_order():
    random = np.random.default_rng(3)
    cells, error, node = random.integers(0, 4096, (2, 5000)).astype(np.uint16), random.normal(size=5000), random.integers(-1, 2, 5000)
    found = []
    for order in (np.arange(5000), random.permutation(5000)):
        total = np.zeros((2, 2, 4, boosting.BINS))
        boosting._count(total, cells[:, order], error[order], node[order], np.arange(5000))
        found.append(total)
    assert (found[0] == found[1]).all()
    assert found[0][1].sum() == 4 * (node >= 0).sum()
    want = np.bincount(cells[0][node == 1] >> 6, error[node == 1], boosting.BINS)
    assert np.allclose(found[0][0, 1, 0], want, atol=1e-6)
