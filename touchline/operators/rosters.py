"""Club roster snapshots: lineup strength, bench and the fixed substitution rule.

Ratings are clamped to 1..100 and stamina floored at 10 (no upper cap); effective values
are rating * stamina / 100. Every job is one aggregation per team (or a join on team and
position), so clubs can number in the millions without any per-club driver work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTACKING = ["FORWARD", "MIDFIELDER"]
DEFENDING = ["DEFENDER", "GOALKEEPER"]
MAX_SUBSTITUTIONS = 5


def _clamped(c: str):
    return F.least(F.lit(100), F.greatest(F.lit(1), F.col(c)))


def _stam():
    return F.greatest(F.lit(10.0), F.col("stamina"))


def team_strength(roster: DataFrame) -> DataFrame:
    active = F.col("is_active")
    pos = F.col("position")
    att = F.when(active & pos.isin(ATTACKING), _clamped("base_attack") * _stam() / 100.0)
    dfn = F.when(active & pos.isin(DEFENDING), _clamped("base_defense") * _stam() / 100.0)
    return roster.groupBy("team_id", "team").agg(
        F.coalesce(F.avg(att), F.lit(0.0)).alias("attack_rating"),
        F.coalesce(F.avg(dfn), F.lit(0.0)).alias("defense_rating"),
        F.coalesce(F.avg(F.when(active, _stam())), F.lit(0.0)).alias("stamina"),
        F.count_if(active).alias("active_players"))


def bench(roster: DataFrame) -> DataFrame:
    return roster.filter(~F.col("is_active")).select("team_id", "player_id", "slot", "name", "position")


def recommend_substitutions(roster: DataFrame) -> DataFrame:
    """Per team: lowest-stamina active player out, best same-position bench player in.

    Both picks are ``min(struct(key, slot, ...))`` aggregates (ties to the smaller slot);
    the bench side is reduced to one row per (team, position) before joining.
    """
    out_pick = (roster.filter("is_active").groupBy("team_id").agg(
        F.min(F.struct(_stam().alias("s"), F.col("slot"), F.col("player_id"), F.col("position")))
        .alias("o")))
    strength = _clamped("base_attack") + _clamped("base_defense")
    in_pick = (roster.filter(~F.col("is_active")).groupBy("team_id", "position").agg(
        F.min(F.struct((-strength).alias("k"), F.col("slot"), F.col("player_id"))).alias("i")))
    teams = roster.groupBy("team_id").agg(F.max("subs_used").alias("subs_used"))
    joined = (teams.join(out_pick, "team_id", "left")
              .join(in_pick, (teams.team_id == in_pick.team_id)
                    & (F.col("o.position") == in_pick.position), "left")
              .select(teams.team_id, "subs_used", "o", "i"))
    reason = (F.when(F.col("subs_used") >= MAX_SUBSTITUTIONS, F.lit("no substitutions remaining"))
              .when(F.col("o").isNull(), F.lit("no active players"))
              .when(F.col("i").isNull(), F.concat(F.lit("no "), F.col("o.position"), F.lit(" on the bench"))))
    return joined.select(
        "team_id",
        F.when(reason.isNull(), F.col("o.player_id")).alias("player_out_id"),
        F.when(reason.isNull(), F.col("i.player_id")).alias("player_in_id"),
        reason.alias("reason"))
