"""Match-history jobs: cleaning, team records, leaderboards, eras, shoot-outs, first goals.

Every job reads the raw ``results`` / ``goalscorers`` / ``shootouts`` tables of a folder and
applies rule CR on the fly; Catalyst fuses cleaning into the scan stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import cleaning as C
from touchline.operators import history as H
from touchline.operators import power
from touchline.plans.sqlparts import (
    CLEAN_GOALS_CTE, CLEAN_RESULTS_CTE, CLEAN_SHOOTOUTS_CTE, TEAM_ROWS_CTE, iso_date,
)
from touchline.session import run_concurrently, run_folder
from touchline.sources import read_table, write_summary, write_table

CLEAN_COLUMNS = ["row_id", "date", "home_team", "away_team", "home_score", "away_score",
                 "tournament", "decade", "total_goals", "goal_margin", "is_draw", "winner"]


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_results(read_table(spark, data_dir, "results"))


def _goals(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_goals(read_table(spark, data_dir, "goalscorers"))


def _shootouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_shootouts(read_table(spark, data_dir, "shootouts"))


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.result_links(_results(spark, data_dir))


def clean_match_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the three sources, write them as tables plus a row-count report.

    Returns the cleaned results table as written (later jobs can start from it without
    re-running the cleaning lineage).
    """
    out_dir = out_dir or run_folder(spark, "clean_match_history")
    raw = {n: read_table(spark, data_dir, n) for n in ("results", "goalscorers", "shootouts")}
    results = C.match_features(C.clean_results(raw["results"])).select(*CLEAN_COLUMNS)
    cleaned = {"results": results, "goalscorers": C.clean_goals(raw["goalscorers"]),
               "shootouts": C.clean_shootouts(raw["shootouts"])}
    run_concurrently([lambda n=n, d=d: write_table(d, os.path.join(out_dir, n)) for n, d in cleaned.items()])
    written = {n: spark.read.parquet(os.path.join(out_dir, n)) for n in cleaned}
    report = None
    for name in cleaned:
        part = (raw[name].agg(F.count(F.lit(1)).alias("raw_rows"))
                .crossJoin(H.key_audit({name: written[name]})))
        report = part if report is None else report.unionByName(part)
    write_table(report.coalesce(1), os.path.join(out_dir, "row_counts"))
    return written["results"]


def team_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned result from both sides: goals for, against and points."""
    return H.team_matches(_results(spark, data_dir))


def team_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time record per team: matches, goals, goals against, points and per-match rates."""
    return H.team_summary(H.team_matches(_results(spark, data_dir))).select(
        "team", "matches", "goals", "goals_against", "points", "points_per_match", "goals_per_match")


def team_form_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest winning and unbeaten runs of every team, with the dates they started and ended."""
    return H.form_streaks(H.team_matches(_results(spark, data_dir)))


def team_points_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten teams with the most points per match among teams with 100+ matches."""
    s = team_summary(spark, data_dir)
    return H.top_efficiency(s, "points_per_match").select(
        "rank", "team", "matches", "points", "points_per_match")


def team_goals_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten teams with the most goals per match among teams with 100+ matches."""
    s = team_summary(spark, data_dir)
    return H.top_efficiency(s, "goals_per_match").select(
        "rank", "team", "matches", "goals", "goals_per_match")


def top_team_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten teams with the most goals over the whole history."""
    return H.top_team_goals(team_summary(spark, data_dir)).select(
        "rank", "team", "matches", "goals", "goals_per_match")


def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten scorers with the most credited goals (own goals excluded)."""
    return H.top_scorers(_goals(spark, data_dir))


def result_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned result per match key (smallest row_id), used to link goals and shoot-outs."""
    return _links(spark, data_dir)


def era_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decade: matches, goals per match, draw percentage and mean winning margin."""
    return H.era_summary(_results(spark, data_dir))


def most_lopsided(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten results with the largest goal margin."""
    return H.most_lopsided(C.match_features(_results(spark, data_dir)))


def enrich_shootouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoot-outs with the tournament of their linked result (null when none) and decade."""
    return H.enrich_shootouts(_shootouts(spark, data_dir), _links(spark, data_dir))


def shootouts_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of shoot-outs per decade, linked or not."""
    return H.shootouts_by_decade(_shootouts(spark, data_dir))


def shootouts_by_tournament(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top tournaments by shoot-outs; also writes the count of shoot-outs matching no result."""
    out_dir = out_dir or run_folder(spark, "shootouts_by_tournament")
    enriched = enrich_shootouts(spark, data_dir)
    path = write_table(H.shootouts_by_tournament(enriched), os.path.join(out_dir, "top"))
    write_summary(spark, {"unmatched_shootouts": H.unmatched_shootouts(enriched)},
                  os.path.join(out_dir, "summary"))
    return spark.read.parquet(path)


def enrich_goals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Goals with the final score of their match.

    The links are written once to the run folder; the uniqueness check and the join both
    read that table, so the cleaning and keep-first aggregation run a single time.
    """
    out_dir = out_dir or run_folder(spark, "enrich_goals")
    path = write_table(_links(spark, data_dir), os.path.join(out_dir, "result_links"))
    return H.enrich_goals(_goals(spark, data_dir), spark.read.parquet(path))


def first_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match with all goal minutes known: the team alone at the earliest goal, and whether it won."""
    return H.first_scorers(_goals(spark, data_dir), _links(spark, data_dir))


def lead_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team: matches it scored first in, and how many of those it did not win."""
    return H.lead_failures(first_scorers(spark, data_dir))


def worst_after_scoring_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten teams that most often failed to win after scoring first."""
    return H.worst_after_scoring_first(lead_failures(spark, data_dir))


def history_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the raw sources; only the date text is parsed, nothing is stripped."""
    tables = {n: read_table(spark, data_dir, n).withColumn("date", C.iso_date("date"))
              for n in ("results", "goalscorers", "shootouts")}
    return H.table_audit(tables)


def history_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows and distinct match keys of each match-history source."""
    return H.key_audit({"results": _results(spark, data_dir), "goalscorers": _goals(spark, data_dir),
                        "shootouts": _shootouts(spark, data_dir)})


def describe_match_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of scores, totals and margins."""
    featured = C.match_features(_results(spark, data_dir))
    return H.describe_columns(featured, ["home_score", "away_score", "total_goals", "goal_margin"])


def margin_outliers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Results above the upper fence; also writes the fence, flagged count and share."""
    out_dir = out_dir or run_folder(spark, "margin_outliers")
    featured = C.match_features(_results(spark, data_dir))
    write_summary(spark, H.outlier_report(featured, "goal_margin"), os.path.join(out_dir, "summary"))
    return H.iqr_outliers(featured, "goal_margin", "row_id")


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of goal margin and total goals in one bounded-memory pass."""
    return H.approx_quantiles(C.match_features(_results(spark, data_dir)),
                              ["goal_margin", "total_goals"], [0.25, 0.5, 0.75, 0.9, 0.99])


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time record between every two teams that met (rule CR, repeated keys kept)."""
    return H.head_to_head(_results(spark, data_dir))


def home_advantage_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the home side gains on its own ground against neutral venues, per decade."""
    results = _results(spark, data_dir)
    return H.home_advantage(results)


def team_power_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All teams on one scale, corrected for opponents and home advantage."""
    return power.power_ratings(_results(spark, data_dir))


def score_reconciliation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check the reported scores of every match against its goal list.

    Also writes the goals that belong to no cleaned result to the table ``unmatched_goals``.
    """
    out_dir = out_dir or run_folder(spark, "score_reconciliation")
    results, goals = _results(spark, data_dir), _goals(spark, data_dir)
    written = lambda df, name: spark.read.parquet(write_table(df, os.path.join(out_dir, name)))
    keys = written(H.reconcile_scores(results, goals, how="full"), "match_keys")
    # In a table of their own, so that their true size decides whether the goals have to be shuffled to them.
    unmatched = written(keys.where("reports IS NULL").select(*C.MATCH_KEY), "unmatched_keys")
    write_table(goals.join(unmatched, [goals[c].eqNullSafe(unmatched[c]) for c in C.MATCH_KEY], "left_semi"), os.path.join(out_dir, "unmatched_goals"))
    return written(keys.where("reports IS NOT NULL"), "matches")


def relink_orphan_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reattach goals and shoot-outs whose match key is a day off or has its teams exchanged.

    Keys with no or several candidates are left alone. Also writes the tables ``goalscorers`` and
    ``shootouts`` with the key of the one candidate where there is one.
    """
    out_dir = out_dir or run_folder(spark, "relink_orphan_records")
    sources = {"goalscorers": _goals(spark, data_dir), "shootouts": _shootouts(spark, data_dir)}
    keyed = [df.select(F.lit(name).alias("source"), *C.MATCH_KEY) for name, df in sources.items()]
    orphans = spark.read.parquet(write_table(H.relink_orphans(keyed[0].unionByName(keyed[1]), _links(spark, data_dir)), os.path.join(out_dir, "orphans")))

    def relinked(name: str) -> DataFrame:
        moved = orphans.where((F.col("source") == name) & F.col("match").isNotNull()).select(*C.MATCH_KEY, "match")
        rows = sources[name].join(moved, C.MATCH_KEY, "left")
        return rows.select(*[F.coalesce(F.col(f"match.{c}"), F.col(c)).alias(c) if c in C.MATCH_KEY else F.col(c) for c in sources[name].columns])

    run_concurrently([lambda n=n: write_table(relinked(n), os.path.join(out_dir, n)) for n in sources])
    return orphans.drop("match")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above.

CLEAN_MATCH_HISTORY_SQL = f"""WITH {CLEAN_RESULTS_CTE}
SELECT row_id, date, home_team, away_team, home_score, away_score, tournament,
       CAST(floor(year(date) / 10) * 10 AS INTEGER) AS decade, home_score + away_score AS total_goals,
       abs(home_score - away_score) AS goal_margin, home_score = away_score AS is_draw,
       CASE WHEN home_score > away_score THEN home_team WHEN away_score > home_score THEN away_team
            ELSE 'Draw' END AS winner
FROM clean_results"""

TEAM_MATCHES_SQL = f"""WITH {CLEAN_RESULTS_CTE}, {TEAM_ROWS_CTE}
SELECT row_id, side, date, team, opponent, goals_for, goals_against,
       CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1 ELSE 0 END AS points
FROM team_rows"""

TEAM_SUMMARY_SQL = f"""WITH {CLEAN_RESULTS_CTE}, {TEAM_ROWS_CTE}
SELECT team, matches, goals, goals_against, points, points / matches AS points_per_match,
       goals / matches AS goals_per_match FROM summary"""

TEAM_POINTS_LEADERBOARD_SQL = f"""WITH {CLEAN_RESULTS_CTE}, {TEAM_ROWS_CTE}
SELECT row_number() OVER (ORDER BY points / matches DESC, matches DESC, team) AS rank, team, matches,
       points, points / matches AS points_per_match
FROM summary WHERE matches >= 100 ORDER BY rank LIMIT 10"""

TEAM_GOALS_LEADERBOARD_SQL = f"""WITH {CLEAN_RESULTS_CTE}, {TEAM_ROWS_CTE}
SELECT row_number() OVER (ORDER BY goals / matches DESC, matches DESC, team) AS rank, team, matches,
       goals, goals / matches AS goals_per_match
FROM summary WHERE matches >= 100 ORDER BY rank LIMIT 10"""

TOP_TEAM_GOALS_SQL = f"""WITH {CLEAN_RESULTS_CTE}, {TEAM_ROWS_CTE}
SELECT row_number() OVER (ORDER BY goals DESC, matches DESC, team) AS rank, team, matches, goals,
       goals / matches AS goals_per_match
FROM summary ORDER BY rank LIMIT 10"""

TOP_SCORERS_SQL = f"""WITH {CLEAN_GOALS_CTE},
counts AS (SELECT scorer, count(*) AS goals FROM clean_goals
           WHERE scorer IS NOT NULL AND upper(own_goal) IS DISTINCT FROM 'TRUE' GROUP BY scorer)
SELECT row_number() OVER (ORDER BY goals DESC, scorer) AS rank, scorer, goals
FROM counts ORDER BY rank LIMIT 10"""

RESULT_LINKS_SQL = f"""WITH {CLEAN_RESULTS_CTE}
SELECT row_id, date, home_team, away_team, home_score, away_score, tournament,
       CAST(floor(year(date) / 10) * 10 AS INTEGER) AS decade FROM links"""

ERA_SUMMARY_SQL = f"""WITH {CLEAN_RESULTS_CTE}
SELECT CAST(floor(year(date) / 10) * 10 AS INTEGER) AS decade, count(*) AS matches,
       avg(home_score + away_score) AS goals_per_match,
       100 * avg(CASE WHEN home_score = away_score THEN 1.0 ELSE 0.0 END) AS draw_rate,
       avg(CASE WHEN home_score <> away_score THEN abs(home_score - away_score) END) AS average_winning_margin
FROM clean_results GROUP BY 1"""

MOST_LOPSIDED_SQL = f"""WITH {CLEAN_RESULTS_CTE}
SELECT row_number() OVER (ORDER BY abs(home_score - away_score) DESC, home_score + away_score DESC, row_id) AS rank,
       row_id, date, home_team, away_team, home_score, away_score,
       abs(home_score - away_score) AS goal_margin, tournament
FROM clean_results ORDER BY rank LIMIT 10"""

ENRICH_SHOOTOUTS_SQL = f"""WITH {CLEAN_RESULTS_CTE}, {CLEAN_SHOOTOUTS_CTE}
SELECT s.date, s.home_team, s.away_team, s.winner, s.first_shooter, l.tournament,
       CAST(floor(year(s.date) / 10) * 10 AS INTEGER) AS decade
FROM clean_shootouts s LEFT JOIN links l
  ON s.date = l.date AND s.home_team = l.home_team AND s.away_team = l.away_team"""

SHOOTOUTS_BY_DECADE_SQL = f"""WITH {CLEAN_SHOOTOUTS_CTE}
SELECT CAST(floor(year(date) / 10) * 10 AS INTEGER) AS decade, count(*) AS shootouts
FROM clean_shootouts GROUP BY 1"""

SHOOTOUTS_BY_TOURNAMENT_SQL = f"""WITH {CLEAN_RESULTS_CTE}, {CLEAN_SHOOTOUTS_CTE},
counts AS (
  SELECT l.tournament, count(*) AS shootouts
  FROM clean_shootouts s JOIN links l
    ON s.date = l.date AND s.home_team = l.home_team AND s.away_team = l.away_team
  GROUP BY l.tournament)
SELECT row_number() OVER (ORDER BY shootouts DESC, tournament) AS rank, tournament, shootouts
FROM counts ORDER BY rank LIMIT 10"""

ENRICH_GOALS_SQL = f"""WITH {CLEAN_RESULTS_CTE}, {CLEAN_GOALS_CTE}
SELECT g.date, g.home_team, g.away_team, g.team, g.scorer, g.minute, g.own_goal, g.penalty,
       l.home_score, l.away_score
FROM clean_goals g JOIN links l
  ON g.date = l.date AND g.home_team = l.home_team AND g.away_team = l.away_team"""

_FIRST_SCORERS_CTE = f"""{CLEAN_RESULTS_CTE}, {CLEAN_GOALS_CTE},
eg AS (
  SELECT g.*, l.home_score, l.away_score FROM clean_goals g JOIN links l
    ON g.date = l.date AND g.home_team = l.home_team AND g.away_team = l.away_team),
complete AS (
  SELECT date, home_team, away_team FROM eg GROUP BY ALL HAVING count(*) = count(minute)),
earliest AS (
  SELECT eg.*, min(minute) OVER (PARTITION BY date, home_team, away_team) AS m0
  FROM eg SEMI JOIN complete USING (date, home_team, away_team)),
first AS (
  SELECT date, home_team, away_team, min(team) AS first_team, min(home_score) AS home_score,
         min(away_score) AS away_score
  FROM earliest WHERE minute = m0 GROUP BY ALL HAVING count(DISTINCT team) = 1),
fs AS (
  SELECT date, home_team, away_team, first_team, home_score, away_score,
         (first_team = home_team AND home_score > away_score)
         OR (first_team = away_team AND away_score > home_score) AS won
  FROM first)"""

FIRST_SCORERS_SQL = f"WITH {_FIRST_SCORERS_CTE} SELECT * FROM fs"

_LEAD_FAILURES_CTE = f"""{_FIRST_SCORERS_CTE},
lf AS (
  SELECT first_team AS team, count(*) AS scored_first, count_if(NOT won) AS failed_to_win,
         100.0 * count_if(NOT won) / count(*) AS failure_rate
  FROM fs GROUP BY first_team)"""

LEAD_FAILURES_SQL = f"WITH {_LEAD_FAILURES_CTE} SELECT * FROM lf"

WORST_AFTER_SCORING_FIRST_SQL = f"""WITH {_LEAD_FAILURES_CTE}
SELECT row_number() OVER (ORDER BY failed_to_win DESC, scored_first DESC, team) AS rank, team,
       scored_first, failed_to_win, failure_rate
FROM lf ORDER BY rank LIMIT 10"""


def _audit_sql(table: str, cols: str) -> str:
    null_sum = " + ".join(f"CAST({c} IS NULL AS BIGINT)" for c in cols.split(", "))
    return f"""
SELECT '{table}' AS table_name, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}_d)) AS duplicate_rows,
       sum({null_sum}) AS null_cells, min(date) AS first_date, max(date) AS last_date
FROM {table}_d"""


HISTORY_TABLE_AUDIT_SQL = f"""WITH
results_d AS (SELECT row_id, {iso_date('date')} AS date, home_team, away_team, home_score, away_score,
                     tournament, city, country, neutral FROM results),
goalscorers_d AS (SELECT {iso_date('date')} AS date, home_team, away_team, team, scorer, minute,
                         own_goal, penalty FROM goalscorers),
shootouts_d AS (SELECT {iso_date('date')} AS date, home_team, away_team, winner, first_shooter FROM shootouts)
{_audit_sql('results', 'row_id, date, home_team, away_team, home_score, away_score, tournament, city, country, neutral')}
UNION ALL {_audit_sql('goalscorers', 'date, home_team, away_team, team, scorer, minute, own_goal, penalty')}
UNION ALL {_audit_sql('shootouts', 'date, home_team, away_team, winner, first_shooter')}"""

HISTORY_KEY_AUDIT_SQL = f"""WITH {CLEAN_RESULTS_CTE}, {CLEAN_GOALS_CTE}, {CLEAN_SHOOTOUTS_CTE}
SELECT 'results' AS table_name, count(*) AS clean_rows,
       count(DISTINCT (date, home_team, away_team)) AS unique_matches FROM clean_results
UNION ALL SELECT 'goalscorers', count(*), count(DISTINCT (date, home_team, away_team)) FROM clean_goals
UNION ALL SELECT 'shootouts', count(*), count(DISTINCT (date, home_team, away_team)) FROM clean_shootouts"""


def _describe_sql(col: str, expr: str) -> str:
    return f"""
SELECT '{col}' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
       quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (SELECT CAST({expr} AS DOUBLE) AS x FROM clean_results)"""


DESCRIBE_MATCH_COLUMNS_SQL = f"""WITH {CLEAN_RESULTS_CTE}
{_describe_sql('home_score', 'home_score')}
UNION ALL {_describe_sql('away_score', 'away_score')}
UNION ALL {_describe_sql('total_goals', 'home_score + away_score')}
UNION ALL {_describe_sql('goal_margin', 'abs(home_score - away_score)')}"""

MARGIN_OUTLIERS_SQL = f"""WITH {CLEAN_RESULTS_CTE},
m AS (SELECT row_id, abs(home_score - away_score) AS goal_margin FROM clean_results),
f AS (SELECT quantile_cont(goal_margin, 0.75) + 1.5 * (quantile_cont(goal_margin, 0.75)
                                                       - quantile_cont(goal_margin, 0.25)) AS fence FROM m)
SELECT row_id, goal_margin, fence FROM m, f WHERE goal_margin > fence"""

HEAD_TO_HEAD_RECORDS_SQL = f"""WITH {CLEAN_RESULTS_CTE},
p AS (SELECT least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b,
             CASE WHEN home_team < away_team THEN home_score ELSE away_score END AS ga,
             CASE WHEN home_team < away_team THEN away_score ELSE home_score END AS gb
      FROM clean_results WHERE home_team <> away_team)
SELECT team_a, team_b, count(*) AS matches, count_if(ga > gb) AS wins_a, count_if(ga < gb) AS wins_b,
       count_if(ga = gb) AS draws, sum(ga) AS goals_a, sum(gb) AS goals_b
FROM p GROUP BY team_a, team_b"""

HOME_ADVANTAGE_BY_DECADE_SQL = f"""WITH {CLEAN_RESULTS_CTE},
r AS (SELECT c.*, raw.neutral FROM clean_results c JOIN results raw USING (row_id))
SELECT CAST(floor(year(date) / 10) * 10 AS INTEGER) AS decade,
       CASE WHEN neutral THEN 'neutral' ELSE 'home_ground' END AS venue, count(*) AS matches,
       100 * avg(CASE WHEN home_score > away_score THEN 1.0 ELSE 0.0 END) AS home_win_rate,
       100 * avg(CASE WHEN home_score = away_score THEN 1.0 ELSE 0.0 END) AS draw_rate,
       100 * avg(CASE WHEN home_score < away_score THEN 1.0 ELSE 0.0 END) AS away_win_rate,
       avg(home_score - away_score) AS mean_goal_difference
FROM r WHERE neutral IS NOT NULL GROUP BY 1, 2"""


def _longest_sql(kind: str, going: str) -> str:
    return f"""
{kind}_marked AS (SELECT team, date, place, {going} AS going,
  count_if(NOT ({going})) OVER (PARTITION BY team ORDER BY place) AS stretch FROM placed),
{kind}_runs AS (SELECT team, count(*) AS n, min(date) AS first_date, max(date) AS last_date, min(place) AS place
  FROM {kind}_marked WHERE going GROUP BY team, stretch),
{kind}_best AS (SELECT * FROM {kind}_runs QUALIFY row_number() OVER (PARTITION BY team ORDER BY n DESC, place) = 1)"""


TEAM_FORM_STREAKS_SQL = f"""WITH {CLEAN_RESULTS_CTE}, {TEAM_ROWS_CTE},
placed AS (SELECT *, row_number() OVER (PARTITION BY team ORDER BY date, row_id, side DESC) AS place
           FROM team_rows WHERE team IS NOT NULL),
{_longest_sql('wins', 'goals_for > goals_against')}, {_longest_sql('unbeaten', 'goals_for >= goals_against')}
SELECT s.team, coalesce(w.n, 0) AS longest_wins, w.first_date AS wins_start, w.last_date AS wins_end,
       coalesce(u.n, 0) AS longest_unbeaten, u.first_date AS unbeaten_start, u.last_date AS unbeaten_end
FROM summary s LEFT JOIN wins_best w USING (team) LEFT JOIN unbeaten_best u USING (team)"""


SCORE_RECONCILIATION_SQL = f"""WITH {CLEAN_RESULTS_CTE}, {CLEAN_GOALS_CTE},
g AS (SELECT date, home_team, away_team, count_if(team = home_team) AS h, count_if(team = away_team) AS a FROM clean_goals GROUP BY ALL),
r AS (SELECT r.*, coalesce(h, 0) AS h, coalesce(a, 0) AS a FROM clean_results r LEFT JOIN g USING (date, home_team, away_team)
      WHERE home_team IS NOT NULL AND away_team IS NOT NULL),
m AS (SELECT date, home_team, away_team, count(*) AS reports, any_value(h) AS home_goals, any_value(a) AS away_goals,
             min(CASE WHEN home_score = h AND away_score = a THEN row_id END) AS supported_row_id
      FROM r GROUP BY date, home_team, away_team)
SELECT *, CASE WHEN supported_row_id IS NOT NULL THEN 'confirmed' WHEN home_goals = 0 AND away_goals = 0 THEN 'no goals listed' ELSE 'mismatch' END AS status
FROM m"""

RELINK_ORPHAN_RECORDS_SQL = f"""WITH {CLEAN_RESULTS_CTE}, {CLEAN_GOALS_CTE}, {CLEAN_SHOOTOUTS_CTE},
k AS (SELECT 'goalscorers' AS source, date, home_team, away_team FROM clean_goals UNION ALL SELECT 'shootouts', date, home_team, away_team FROM clean_shootouts),
o AS (SELECT source, date, home_team, away_team, count(*) AS records FROM k ANTI JOIN links USING (date, home_team, away_team) GROUP BY ALL),
c AS (SELECT o.*, l.row_id, CAST(l.date - o.date AS INTEGER) AS days_off, l.home_team <> o.home_team AS swapped
      FROM o LEFT JOIN links l ON l.date BETWEEN o.date - 1 AND o.date + 1
        AND ((l.home_team = o.home_team AND l.away_team = o.away_team) OR (l.home_team = o.away_team AND l.away_team = o.home_team)))
SELECT source, date, home_team, away_team, records, count(row_id) AS candidates, CASE WHEN count(row_id) = 1 THEN min(row_id) END AS row_id,
       CASE WHEN count(row_id) = 1 THEN min(days_off) END AS days_off, CASE WHEN count(row_id) = 1 THEN bool_or(swapped) END AS swapped
FROM c GROUP BY source, date, home_team, away_team, records"""
