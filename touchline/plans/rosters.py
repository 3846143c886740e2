"""Roster jobs: lineup strength, bench listing and substitution recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import rosters as R
from touchline.sources import read_table


def team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack, defense and stamina ratings of each club's active lineup."""
    return R.team_strength(read_table(spark, data_dir, "rosters"))


def bench_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each club's roster members outside the active lineup."""
    return R.bench(read_table(spark, data_dir, "rosters"))


def recommend_substitutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The substitution the fixed rule would make for each club, or why none."""
    return R.recommend_substitutions(read_table(spark, data_dir, "rosters"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

_R = """r AS (SELECT *, least(100, greatest(1, base_attack)) AS att, least(100, greatest(1, base_defense)) AS dfn,
                 greatest(10.0, stamina) AS stam FROM rosters)"""

TEAM_STRENGTH_SQL = f"""WITH {_R}
SELECT team_id, min(team) AS team,
       coalesce(avg(CASE WHEN is_active AND position IN ('FORWARD', 'MIDFIELDER') THEN att * stam / 100.0 END), 0) AS attack_rating,
       coalesce(avg(CASE WHEN is_active AND position IN ('DEFENDER', 'GOALKEEPER') THEN dfn * stam / 100.0 END), 0) AS defense_rating,
       coalesce(avg(CASE WHEN is_active THEN stam END), 0) AS stamina, count_if(is_active) AS active_players
FROM r GROUP BY team_id"""

BENCH_PLAYERS_SQL = "SELECT team_id, player_id, slot, name, position FROM rosters WHERE NOT is_active"

RECOMMEND_SUBSTITUTIONS_SQL = f"""WITH {_R},
t AS (SELECT team_id, max(subs_used) AS subs_used FROM rosters GROUP BY team_id),
o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY stam, slot) AS k
                     FROM r WHERE is_active) WHERE k = 1),
i AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY team_id, position ORDER BY att + dfn DESC, slot) AS k
                     FROM r WHERE NOT is_active) WHERE k = 1),
j AS (SELECT t.team_id, t.subs_used, o.player_id AS out_id, o.position AS out_pos, i.player_id AS in_id
      FROM t LEFT JOIN o USING (team_id) LEFT JOIN i ON i.team_id = t.team_id AND i.position = o.position),
w AS (SELECT *, CASE WHEN subs_used >= 5 THEN 'no substitutions remaining'
                     WHEN out_id IS NULL THEN 'no active players'
                     WHEN in_id IS NULL THEN 'no ' || out_pos || ' on the bench' END AS reason FROM j)
SELECT team_id, CASE WHEN reason IS NULL THEN out_id END AS player_out_id,
       CASE WHEN reason IS NULL THEN in_id END AS player_in_id, reason FROM w"""
