"""Team power ratings against a dense NumPy solution, and player archetypes against their promises."""

from __future__ import annotations

import os

import numpy as np
import pytest

from touchline.operators.power import power_ratings
from touchline.operators.vectors import FEATURES, group_alike
from touchline.plans import history, players

RESULT = "home_team string, away_team string, home_score int, away_score int, neutral boolean"


def dense_ratings(rows):
    """Ratings and home advantage by solving the normal equations as one matrix."""
    rows = [r for r in rows if r[0] is not None and r[1] is not None and r[0] != r[1]]
    teams = sorted({t for r in rows for t in r[:2]})
    place = {t: i for i, t in enumerate(teams)}
    design, margins = np.zeros((len(rows), len(teams) + 1)), np.zeros(len(rows))
    for i, (home, away, h, a, neutral) in enumerate(rows):
        design[i, place[home]], design[i, place[away]], design[i, -1] = 1, -1, 0 if neutral else 1
        margins[i] = h - a
    penalty = np.diag([1.0] * len(teams) + [0.0])
    return teams, np.linalg.lstsq(design.T @ design + penalty, design.T @ margins, rcond=None)[0]


def check_ratings(rated, rows):
    teams, solution = dense_ratings(rows)
    got = {r.team: r for r in rated.collect()}
    assert sorted(got) == teams
    assert max(abs(got[t].rating - x) for t, x in zip(teams, solution)) < 1e-6
    assert all(abs(r.home_advantage - solution[-1]) < 1e-6 for r in got.values())
    assert sum(r.matches for r in got.values()) == 2 * sum(r[0] is not None and r[1] is not None and r[0] != r[1] for r in rows)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_power_ratings_of_the_history(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    rows = history._results(spark, folder).select("home_team", "away_team", "home_score", "away_score", "neutral").collect()
    check_ratings(history.team_power_ratings(spark, folder), [tuple(r) for r in rows])


@pytest.mark.parametrize("rows", [
    [("a", "b", 2, 0, True), ("b", "c", 1, 1, True), ("d", "e", 3, 0, True)],
    [("a", "b", 2, 0, False), ("a", "a", 9, 0, False), (None, "b", 5, 0, False), ("b", "a", 2, 0, None)],
], ids=["only neutral grounds, two separate leagues", "rows left out"])
def test_power_ratings_of_odd_leagues(spark, rows):
    check_ratings(power_ratings(spark.createDataFrame(rows, RESULT)), rows)


def test_no_matches_no_ratings(spark):
    assert power_ratings(spark.createDataFrame([], RESULT)).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_archetypes(spark, data_root, tmp_path, tables):
    folder = os.path.join(data_root, tables)
    got = players.player_archetypes(spark, folder, str(tmp_path)).toPandas().set_index("ID")
    z = players.standardize_players(spark, folder).toPandas().set_index("ID").loc[got.index]
    assert len(got) == players.player_pool(spark, folder).count()
    means = z.groupby(got.archetype).mean()
    distances = np.linalg.norm(z.to_numpy()[:, None] - means.to_numpy()[None], axis=2)
    own = distances[np.arange(len(got)), got.archetype - 1]
    assert np.allclose(own, got.distance)
    assert (own <= distances.min(1) + 1e-9).mean() >= 0.99
    order = got.reset_index().groupby("archetype").agg(size=("ID", "size"), first=("ID", "min"))
    assert list(order.index) == list(range(1, 9))
    assert list(order.index) == list(order.assign(size=-order["size"]).sort_values(["size", "first"]).index)
    assert (own ** 2).sum() <= 1.1 * min(_plain_kmeans(z.to_numpy(), 8, seed) for seed in range(10))
    profiles = spark.read.parquet(str(tmp_path / "profiles")).toPandas().set_index("archetype").sort_index()
    assert list(profiles["size"]) == list(order["size"]) and set(FEATURES) < set(profiles.columns)


def _plain_kmeans(points, k, seed):
    centres = points[np.random.default_rng(seed).choice(len(points), k, replace=False)]
    for _ in range(100):
        group = ((points[:, None] - centres[None]) ** 2).sum(2).argmin(1)
        centres = np.stack([points[group == i].mean(0) if (group == i).any() else centres[i] for i in range(k)])
    return ((points - centres[group]) ** 2).sum()


def test_fewer_kinds_than_groups(spark):
    rows = [(i, float(i % 2)) for i in range(10)]
    got = group_alike(spark.createDataFrame(rows, "ID long, z double"), ["z"], 8, starts=2).collect()
    assert {(r.ID % 2, r.archetype, r.distance) for r in got} == {(0, 1, 0.0), (1, 2, 0.0)}
