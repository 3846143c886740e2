"""Jobs without a SQL statement checked against brute-force pandas and NumPy versions."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from touchline.operators import validation as V
from touchline.plans import history, panel, players, ratings

FEATURES = ["Finishing", "ShortPassing", "Dribbling", "SprintSpeed", "Strength", "Stamina",
            "Interceptions", "StandingTackle", "Value"]


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_quantiles_within_rank_tolerance(spark, sf):
    clean = history.clean_match_history(spark, sf).toPandas()
    got = history.approx_margin_quantiles(spark, sf).toPandas()
    for _, r in got.iterrows():
        values = np.sort(clean[r.column_name].to_numpy())
        n = len(values)
        lo, hi = math.floor((r.p - 0.01) * n), math.ceil((r.p + 0.01) * n)
        window = values[max(lo - 1, 0): min(hi + 1, n)]
        assert r.value in set(window.tolist()), (r.column_name, r.p, r.value)


def test_column_catalog_matches_pandas(spark, sf):
    pdf = spark.read.parquet(os.path.join(sf, "rating_panel.parquet")).toPandas()
    got = panel.column_catalog(spark, sf).toPandas().set_index("column")
    train, test = pdf[pdf.split == "train"], pdf[pdf.split == "test"]
    first = train.sort_values("Id").iloc[0]
    for c in [c for c in pdf.columns if c != "split"]:
        row = got.loc[c]
        assert row.train_missing == train[c].isna().sum()
        assert row.train_unique == train[c].nunique(dropna=False)
        if c == "player_rating":
            assert row.test_missing is None or math.isnan(row.test_missing)
        else:
            assert row.test_missing == test[c].isna().sum()
            assert row.test_unique == test[c].nunique(dropna=False)
        if isinstance(first[c], str):
            assert row.example == first[c]


def _pool_pca(spark, sf):
    pool = players.player_pool(spark, sf).toPandas().sort_values("ID")
    x = pool[FEATURES].to_numpy(float)
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    vals, vecs = np.linalg.eigh(z.T @ z / (len(z) - 1))
    order = np.argsort(vals)[::-1]
    vecs = vecs[:, order]
    for k in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, k])), k] < 0:
            vecs[:, k] = -vecs[:, k]
    return pool, z @ vecs[:, :2]


def test_pca_scores_match_numpy(spark, sf):
    pool, scores = _pool_pca(spark, sf)
    got = players.player_pca_report(spark, sf).toPandas().set_index("ID").loc[pool.ID]
    assert np.allclose(got[["PC1", "PC2"]].to_numpy(), scores, atol=1e-9)


def test_shortlist_distance_matches_numpy(spark, sf):
    pool, scores = _pool_pca(spark, sf)
    target = players.find_target_player(spark, sf).first()
    by_id = dict(zip(pool.ID, map(tuple, scores)))
    t = np.array(by_id[target.ID])
    for r in players.shortlist_pca_distance(spark, sf).collect():
        assert np.allclose([r.PC1, r.PC2], by_id[r.ID], atol=1e-9)
        assert math.isclose(r.pca_distance, float(np.hypot(*(np.array(by_id[r.ID]) - t))), abs_tol=1e-9)


def test_polynomial_fits_match_numpy(spark, sf):
    train = spark.read.parquet(os.path.join(sf, "rating_panel.parquet")).filter("split = 'train'")
    flags = V.group_holdout(train, "player_id").toPandas()
    pdf = train.toPandas().merge(flags, on="player_id")
    fit = pdf[~pdf.holdout & (pdf.minutes_played > 0) & pdf.player_rating.notna()]
    hold = pdf[pdf.holdout]
    mu, sd = fit.performance_score.mean(), fit.performance_score.std(ddof=0)
    got = dict(ratings.polynomial_regression(spark, sf).collect())
    for d in (1, 2, 3, 5):
        coef = np.polynomial.polynomial.polyfit((fit.performance_score - mu) / sd, fit.player_rating, d)
        pred = np.polynomial.polynomial.polyval((hold.performance_score - mu) / sd, coef)
        pred = np.where(hold.minutes_played > 0, pred, 0.0)
        mse = float(np.mean((pred - hold.player_rating) ** 2))
        assert math.isclose(got[d], mse, rel_tol=1e-6), d


def test_schema_diff_reports_label_on_train_only(spark, sf):
    rows = {r.column: r for r in panel.schema_diff(spark, sf).collect()}
    assert rows["player_rating"].in_train and not rows["player_rating"].in_test
    assert all(r.in_train and r.in_test for c, r in rows.items() if c != "player_rating")


def test_audit_index_lists_every_report(spark, sf):
    got = {r.report: r.rows for r in panel.rating_data_audit(spark, sf).collect()}
    assert len(got) == 13 and got["quality_summary"] == 2 and got["zero_minutes_check"] == 2


def test_scouting_summary_is_one_nested_row(spark, sf):
    r = players.scouting_summary(spark, sf).first()
    assert r.pool_size > 0 and len(r.feature_scales) == 9 and len(r.top_lists) == 40
    assert len(r.overlap) == 32 and 1 <= len(r.shortlist) <= 5
