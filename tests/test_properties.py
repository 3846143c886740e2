"""Laws the jobs must satisfy, checked against NumPy and pandas on the test tables."""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from touchline.operators import validation as V
from touchline.operators.features import COMPONENTS
from touchline.operators import ranking
from touchline.operators.ranking import global_row_number
from touchline.plans import history, players, ratings


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_goal_differences_cancel_per_result(spark, sf):
    tm = history.team_matches(spark, sf)
    bad = (tm.groupBy("row_id").agg(F.sum(F.col("goals_for") - F.col("goals_against")).alias("d"),
                                    F.count(F.lit(1)).alias("n"))
           .filter("d != 0 OR n != 2").count())
    assert bad == 0


def test_pca_matches_numpy(spark, sf):
    pool = players.player_pool(spark, sf).toPandas()
    x = pool[["Finishing", "ShortPassing", "Dribbling", "SprintSpeed", "Strength", "Stamina",
              "Interceptions", "StandingTackle", "Value"]].to_numpy(float)
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    n, p = z.shape
    cov = z.T @ z / (n - 1)
    vals = np.sort(np.linalg.eigvalsh(cov))[::-1]
    got = players.pca_variance(spark, sf).orderBy("component").toPandas()
    assert np.allclose(got["eigenvalue"].to_numpy(), vals, rtol=1e-9, atol=1e-9)
    assert math.isclose(got["eigenvalue"].sum(), p * n / (n - 1), rel_tol=1e-9)
    load = players.pca_loadings(spark, sf).toPandas().pivot(index="feature", columns="component", values="loading")
    w = load.to_numpy()
    assert np.allclose(w.T @ w, np.eye(p), atol=1e-9)
    for k in range(p):
        col = w[:, k]
        assert col[np.argmax(np.abs(col))] > 0


def test_ridge_matches_closed_form(spark, sf):
    panel = spark.read.parquet(os.path.join(sf, "rating_panel.parquet")).toPandas()
    act = panel[(panel.split == "train") & (panel.minutes_played > 0) & panel.player_rating.notna()]
    x = act[COMPONENTS].to_numpy(float)
    y = act.player_rating.to_numpy(float)
    sd = x.std(axis=0)
    z = (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1.0)
    coef = np.linalg.solve(z.T @ z + 10.0 * np.eye(len(COMPONENTS)), z.T @ (y - y.mean()))
    got = dict(ratings.ridge_component_model(spark, sf).collect())
    assert math.isclose(got["intercept"], y.mean(), rel_tol=1e-9)
    for name, b in zip(COMPONENTS, coef):
        assert math.isclose(got[name], b, rel_tol=1e-7, abs_tol=1e-9)


def test_folds_are_group_disjoint_and_balanced(spark, sf):
    folds = ratings.player_group_kfold(spark, sf).toPandas()
    assert folds.player_id.is_unique
    assert set(folds.fold) <= set(range(5))
    per_fold = folds.groupby("fold").rows.sum()
    assert per_fold.max() - per_fold.min() <= folds.rows.max()


def test_holdout_size_and_determinism(spark, sf):
    a = ratings.player_group_holdout(spark, sf).toPandas().set_index("player_id").holdout.sort_index()
    assert a.sum() == math.ceil(0.2 * len(a))
    panel = spark.read.parquet(os.path.join(sf, "rating_panel.parquet")).filter("split = 'train'")
    b = V.group_holdout(panel.repartition(7), "player_id").toPandas().set_index("player_id").holdout.sort_index()
    assert a.equals(b)


def test_global_row_number_equals_single_window(spark):
    rows = [("hot" if i % 3 else f"g{i % 7}", float((i * 7919) % 101), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g STRING, k DOUBLE, t INT")
    got = global_row_number(df, ["g"], "k", "t", n_ranges=8).select("g", "t", "rank")
    want = df.select("g", "t", F.row_number().over(Window.partitionBy("g").orderBy("k", "t")).alias("rank"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_rows_of_one_key_are_ranked_in_several_ranges(spark):
    df = spark.range(4000).select(F.lit("g").alias("g"), F.lit(1.0).alias("k"), F.sha1(F.col("id").cast("string")).alias("t"))
    bounds = ranking._range_bounds(df, ["g"], F.struct("k", "t"), 8).first()["_bounds"]
    cuts = [0, *[sum(t < b.t for (t,) in df.select("t").collect()) for b in bounds], 4000]
    assert len(bounds) == 7 and max(np.diff(cuts)) < 1000
    got = global_row_number(df, ["g"], "k", "t", n_ranges=8).orderBy("t").select("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 4001))


def test_percentile_rank_matches_pandas(spark, sf):
    panel = spark.read.parquet(os.path.join(sf, "rating_panel.parquet")).toPandas()
    want = panel.groupby("match_id")["offensive_contribution"].rank(pct=True)
    got = ratings.group_pct_rank(spark, sf).toPandas().set_index("Id")["match_offensive_contribution_pct_rank"]
    want.index = panel.Id
    assert np.allclose(got.loc[want.index].to_numpy(), want.to_numpy(), equal_nan=True)


def test_results_do_not_depend_on_partitioning(spark, sf):
    a = history.team_summary(spark, sf)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = history.team_summary(spark, sf)
        assert a.exceptAll(b).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_context_features_ignore_labels(spark, sf):
    from touchline.operators.features import LEAKAGE_FREE_SPEC, context_features
    panel = spark.read.parquet(os.path.join(sf, "rating_panel.parquet"))
    a = context_features(panel, LEAKAGE_FREE_SPEC).drop("player_rating")
    b = context_features(panel.withColumn("player_rating", F.lit(None).cast("double")), LEAKAGE_FREE_SPEC).drop("player_rating")
    assert len(a.columns) == len(panel.columns) - 1 + 96
    assert a.exceptAll(b).count() == 0




def test_blocked_running_sums_equal_one_window(spark):
    from touchline.operators.ranking import blocked_running_sums
    rows = [("hot" if i % 4 else f"m{i % 5}", i, i % 3) for i in range(2000)]
    df = spark.createDataFrame(rows, "g STRING, seq INT, v INT")
    got = blocked_running_sums(df, ["g"], "seq", "seq", {"s": F.col("v")}, block=37).select("g", "seq", "s")
    w = Window.partitionBy("g").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("g", "seq", F.sum("v").over(w).alias("s"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_context_features_match_pandas(spark, sf):
    from touchline.operators.features import LEAKAGE_FREE_SPEC, context_features
    panel = spark.read.parquet(os.path.join(sf, "rating_panel.parquet"))
    got = context_features(panel, LEAKAGE_FREE_SPEC).toPandas().set_index("Id").sort_index()
    pdf = panel.toPandas().set_index("Id").sort_index()
    for prefix, keys in LEAKAGE_FREE_SPEC.groups:
        grouped = pdf.groupby(keys, dropna=False)
        for c in ["offensive_contribution", "market_value_eur"]:
            mean = grouped[c].transform("mean")
            assert np.allclose(got[f"{prefix}_{c}_mean"], mean, rtol=1e-9, equal_nan=True)
            assert np.allclose(got[f"{prefix}_{c}_diff"], pdf[c] - mean, rtol=1e-9, atol=1e-6, equal_nan=True)
        assert (got[f"{prefix}_row_count"] == grouped[c].transform("size")).all()


def test_long_panels_are_sent_few_times_for_their_inputs(spark, sf):
    from touchline.operators import features as FE
    panel = spark.read.parquet(os.path.join(sf, "rating_panel.parquet"))
    texts = ["match_id", "team", "opponent", "venue", "position"]
    sums = FE.category_sums(panel.where("split = 'train'"), texts, "player_rating")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables whose group means are too long to copy
    try:
        plan = FE.model_inputs(panel, FE.LEAKAGE_FREE_SPEC, sums, texts, 5.0)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # The rows go to their player's means and to their match; the means of players themselves are short.
    assert len(re.findall(r"\bExchange hashpartitioning\((?:coalesce\()?(?:player|match|_k_player)_id", plan)) <= 4
    assert "SortMergeJoin" in plan and plan.count("SortMergeJoin") == 1
