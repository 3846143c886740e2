"""Team strengths on one scale, by regularised least squares over the whole match history.

The equations have one unknown per team and one for home advantage. They are solved by
conjugate gradients. Matches are first added up to one row per pair of teams; after that every step
is a join of these pairs with the current vectors, which are tables with a row per team. Only
inner products reach the driver.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import run_folder
from touchline.sources import write_table

#: Largest length of the remaining error vector; no rating is further from the exact one than that.
_PRECISION = 1e-8


def _dot(table: DataFrame, **pairs: tuple[str, str]) -> dict[str, float]:
    row = table.agg(*[F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0)).alias(name) for name, (a, b) in pairs.items()]).first()
    return row.asDict()


def power_ratings(results: DataFrame, most_steps: int = 500) -> DataFrame:
    """Rate all teams from cleaned results (home_team, away_team, home_score, away_score, neutral).

    Finds ratings r and a home advantage h that minimise the squared errors of
    ``home_score - away_score = r[home] - r[away] + h`` (without h on neutral ground), plus the sum
    of squared ratings. Rows with a null team, or a team against itself, are left out. Without any
    match at a home ground, h is 0. Returns ``team``, ``matches``, ``rating`` and ``home_advantage``.
    """
    spark, folder = results.sparkSession, run_folder(results.sparkSession, "power_ratings")

    def keep(table: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_table(table, os.path.join(folder, name)))

    at_home = F.when(F.col("neutral"), 0.0).otherwise(1.0)
    margin = (F.col("home_score") - F.col("away_score")).cast("double")
    side = lambda team, other, sign: F.struct(F.col(team).alias("team"), F.col(other).alias("other"), (sign * margin).alias("margin"),
                                              (sign * at_home).alias("ground"), (at_home * margin / 2).alias("home_margin"), (at_home / 2).alias("home_rows"))
    pairs = keep(results.where("home_team != away_team").select(F.inline(F.array(side("home_team", "away_team", 1), side("away_team", "home_team", -1))))
                 .groupBy("team", "other").agg(F.count("*").alias("matches"), *[F.sum(c).alias(c) for c in ("margin", "ground", "home_margin", "home_rows")]), "pairs")
    totals = pairs.agg(F.sum("home_margin"), F.sum("home_rows")).first()
    if totals[1] is None:
        return spark.createDataFrame([], "team string, matches bigint, rating double, home_advantage double")

    # r = a - h * b, where a answers to the margins and b to the home grounds; both are solved side by side.
    state = pairs.groupBy("team").agg(F.sum("matches").alias("matches"), F.sum("margin").alias("ra"), F.sum("ground").alias("rb"))
    state = keep(state.withColumns({"ground": F.col("rb"), "weight": 1.0 + F.col("matches"), "a": F.lit(0.0), "b": F.lit(0.0)})
                 .withColumns({f"p{v}": F.col(f"r{v}") / F.col("weight") for v in "ab"}), "step_0")
    size = _dot(state.withColumns({f"z{v}": F.col(f"r{v}") / F.col("weight") for v in "ab"}), a=("ra", "za"), b=("rb", "zb"))
    for step in range(1, most_steps + 1):
        beside = state.select(F.col("team").alias("other"), *[F.col(f"p{v}").alias(f"o{v}") for v in "ab"])
        pulled = pairs.join(beside, "other").groupBy("team").agg(*[F.sum(F.col("matches") * F.col(f"o{v}")).alias(f"o{v}") for v in "ab"])
        moved = keep(state.join(pulled, "team").withColumns({f"q{v}": F.col("weight") * F.col(f"p{v}") - F.col(f"o{v}") for v in "ab"}).drop("oa", "ob"), f"moved_{step}")
        along = _dot(moved, a=("pa", "qa"), b=("pb", "qb"))
        length = {v: size[v] / along[v] if along[v] else 0.0 for v in "ab"}
        moved = moved.withColumns({v: F.col(v) + length[v] * F.col(f"p{v}") for v in "ab"} | {f"r{v}": F.col(f"r{v}") - length[v] * F.col(f"q{v}") for v in "ab"})
        moved = moved.withColumns({f"z{v}": F.col(f"r{v}") / F.col("weight") for v in "ab"})
        after = _dot(moved, a=("ra", "za"), b=("rb", "zb"), left_a=("ra", "ra"), left_b=("rb", "rb"))
        turn = {v: after[v] / size[v] if size[v] else 0.0 for v in "ab"}
        state = moved.withColumns({f"p{v}": F.col(f"z{v}") + turn[v] * F.col(f"p{v}") for v in "ab"}).drop("qa", "qb", "za", "zb")
        size = after
        if math.sqrt(max(after["left_a"], after["left_b"])) <= _PRECISION:
            break
    else:
        raise RuntimeError(f"ratings did not settle within {most_steps} steps")
    state = keep(state, "ratings")
    shared = _dot(state, a=("ground", "a"), b=("ground", "b"))
    advantage = (totals[0] - shared["a"]) / (totals[1] - shared["b"]) if totals[1] else 0.0
    return state.select("team", "matches", (F.col("a") - advantage * F.col("b")).alias("rating"), F.lit(advantage).alias("home_advantage"))
