"""Batch jobs over the live match event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import events as EV
from touchline.sources import read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.dedupe_events(read_table(spark, data_dir, "match_events"))


def match_final_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, result (home, away or draw), penalties flag and phase of every match."""
    return EV.final_scores(_events(spark, data_dir))


def match_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running score after every counted goal of every match, with the home side's status."""
    return EV.scoreboard(_events(spark, data_dir))


def dismissals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players sent off at their second incident in a match, with the teammates left."""
    return EV.dismissals(_events(spark, data_dir))


def shootout_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoot-out totals per match and the first round from five on that decided it."""
    return EV.shootout_progress(_events(spark, data_dir))


def team_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team: matches, goals, incidents, substitutions and dismissals over the feed."""
    events = _events(spark, data_dir)
    return EV.team_summary(events, EV.dismissals(events))


def scoreboard_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running score and phase of every match at every minute, for live-style display."""
    return EV.scoreboard_timeline(_events(spark, data_dir))


def match_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of the feed that the rules of the game do not allow."""
    feed = read_table(spark, data_dir, "match_events")
    return EV.rule_violations(EV.dedupe_events(feed.select("match_id", "event_id", "seq", "event_type", "team", "player", "minute")))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

_EV = "ev AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS k FROM match_events) WHERE k = 1)"

MATCH_FINAL_SCORES_SQL = f"""WITH {_EV},
m AS (SELECT match_id, min(home_team) AS home_team, min(away_team) AS away_team,
             CAST(count_if(event_type = 'GOAL' AND team = home_team) AS INTEGER) AS home_goals,
             CAST(count_if(event_type = 'GOAL' AND team = away_team) AS INTEGER) AS away_goals,
             bool_or(event_type = 'FULL_TIME') AS ft, bool_or(event_type = 'HALF_TIME') AS ht
      FROM ev GROUP BY match_id)
SELECT match_id, home_team, away_team, home_goals, away_goals,
       CASE WHEN home_goals > away_goals THEN 'home' WHEN away_goals > home_goals THEN 'away' ELSE 'draw' END AS result,
       home_goals = away_goals AS needs_penalties,
       CASE WHEN ft THEN 'finished' WHEN ht THEN 'second_half' ELSE 'first_half' END AS phase
FROM m"""

MATCH_SCOREBOARD_SQL = f"""WITH {_EV},
g AS (SELECT *, CASE WHEN team = home_team THEN 1 ELSE 0 END AS h, CASE WHEN team = away_team THEN 1 ELSE 0 END AS a
      FROM ev WHERE event_type = 'GOAL' AND (team = home_team OR team = away_team)),
r AS (SELECT match_id, event_id, seq, minute,
             CAST(sum(h) OVER (PARTITION BY match_id ORDER BY seq, event_id ROWS UNBOUNDED PRECEDING) AS INTEGER) AS home_goals,
             CAST(sum(a) OVER (PARTITION BY match_id ORDER BY seq, event_id ROWS UNBOUNDED PRECEDING) AS INTEGER) AS away_goals
      FROM g)
SELECT *, CASE WHEN home_goals > away_goals THEN 'winning' WHEN home_goals = away_goals THEN 'tied' ELSE 'losing' END AS home_status
FROM r"""

_DISMISSALS_CTE = f"""{_EV},
inc AS (SELECT *, row_number() OVER (PARTITION BY match_id, team, player ORDER BY seq, event_id) AS n
        FROM ev WHERE event_type = 'INCIDENT' AND team IS NOT NULL AND player IS NOT NULL),
red AS (SELECT match_id, team, player, event_id, minute,
               CAST(11 - count(*) OVER (PARTITION BY match_id, team ORDER BY seq, event_id ROWS UNBOUNDED PRECEDING) AS INTEGER) AS players_left
        FROM inc WHERE n = 2)"""

DISMISSALS_SQL = f"WITH {_DISMISSALS_CTE} SELECT * FROM red"

SHOOTOUT_PROGRESS_SQL = f"""WITH {_EV},
k AS (SELECT match_id, kick_round, min(home_team) AS home_team, min(away_team) AS away_team,
             count_if(coalesce(kick_scored, false) AND team = home_team) AS h,
             count_if(coalesce(kick_scored, false) AND team = away_team) AS a
      FROM ev WHERE event_type = 'SHOOTOUT_KICK' AND kick_round IS NOT NULL GROUP BY match_id, kick_round),
r AS (SELECT *, sum(h) OVER w AS hh, sum(a) OVER w AS aa FROM k
      WINDOW w AS (PARTITION BY match_id ORDER BY kick_round ROWS UNBOUNDED PRECEDING)),
d AS (SELECT match_id, min(kick_round) AS dr FROM r WHERE kick_round >= 5 AND hh <> aa GROUP BY match_id),
m AS (SELECT match_id, max(kick_round) AS rounds, min(home_team) AS home_team, min(away_team) AS away_team
      FROM r GROUP BY match_id)
SELECT m.match_id, CAST(m.rounds AS INTEGER) AS rounds, CAST(d.dr AS INTEGER) AS decided_round,
       CAST(e.hh AS INTEGER) AS home_pens, CAST(e.aa AS INTEGER) AS away_pens,
       CASE WHEN d.dr IS NOT NULL THEN CASE WHEN e.hh > e.aa THEN m.home_team ELSE m.away_team END END AS winner
FROM m LEFT JOIN d USING (match_id)
JOIN r e ON e.match_id = m.match_id AND e.kick_round = coalesce(d.dr, m.rounds)"""

TEAM_EVENT_SUMMARY_SQL = f"""WITH {_DISMISSALS_CTE},
t AS (SELECT team, count(DISTINCT match_id) AS matches FROM (
        SELECT match_id, home_team AS team FROM ev UNION ALL SELECT match_id, away_team FROM ev) GROUP BY team),
c AS (SELECT team, count_if(event_type = 'GOAL') AS goals, count_if(event_type = 'INCIDENT') AS incidents,
             count_if(event_type = 'SUBSTITUTION') AS substitutions FROM ev WHERE team IS NOT NULL GROUP BY team),
d AS (SELECT team, count(*) AS dismissals FROM red GROUP BY team)
SELECT t.team, t.matches, coalesce(c.goals, 0) AS goals, coalesce(c.incidents, 0) AS incidents,
       coalesce(c.substitutions, 0) AS substitutions, coalesce(d.dismissals, 0) AS dismissals
FROM t LEFT JOIN c USING (team) LEFT JOIN d USING (team)"""

EVENT_FEED_LANDING_SQL = f"""WITH {_EV}
SELECT event_id, match_id, seq, home_team, away_team, event_type, minute, team, player, outcome_text,
       kick_round, kick_scored, event_time, ingested_at FROM ev"""

SCOREBOARD_TIMELINE_SQL = f"""WITH {_EV},
m AS (SELECT match_id, max(minute) AS last_minute,
             min(CASE WHEN event_type = 'HALF_TIME' THEN minute END) AS ht,
             min(CASE WHEN event_type = 'FULL_TIME' THEN minute END) AS ft
      FROM ev GROUP BY match_id HAVING max(minute) >= 1),
grid AS (SELECT match_id, ht, ft, unnest(range(1, last_minute + 1)) AS minute FROM m),
g AS (SELECT match_id, minute, count_if(team = home_team) AS h, count_if(team = away_team) AS a
      FROM ev WHERE event_type = 'GOAL' AND (team = home_team OR team = away_team) AND minute IS NOT NULL
      GROUP BY match_id, minute)
SELECT grid.match_id, CAST(grid.minute AS INTEGER) AS minute,
       CAST(sum(coalesce(g.h, 0)) OVER w AS INTEGER) AS home_goals,
       CAST(sum(coalesce(g.a, 0)) OVER w AS INTEGER) AS away_goals,
       CASE WHEN ft IS NOT NULL AND grid.minute >= ft THEN 'finished'
            WHEN ht IS NOT NULL AND grid.minute > ht THEN 'second_half' ELSE 'first_half' END AS phase
FROM grid LEFT JOIN g ON g.match_id = grid.match_id AND g.minute = grid.minute
WINDOW w AS (PARTITION BY grid.match_id ORDER BY grid.minute ROWS UNBOUNDED PRECEDING)"""

FEED_DELIVERY_REPORT_SQL = """
SELECT CAST(event_time AS DATE) AS event_day, count(*) AS deliveries, count(DISTINCT event_id) AS events,
       count(*) - count(DISTINCT event_id) AS resends,
       count(DISTINCT CASE WHEN ingested_at - event_time > INTERVAL 1 HOUR THEN event_id END) AS late_events,
       max(epoch_us(ingested_at) - epoch_us(event_time)) / 1e6 AS max_delay_seconds
FROM match_events GROUP BY 1"""

MATCH_RULE_VIOLATIONS_SQL = f"""WITH {_DISMISSALS_CTE},
e AS (SELECT * FROM ev WHERE event_type IN ('GOAL', 'INCIDENT', 'SUBSTITUTION', 'SHOOTOUT_KICK')),
subs AS (SELECT *, row_number() OVER (PARTITION BY match_id, team ORDER BY seq, event_id) AS nth FROM e WHERE event_type = 'SUBSTITUTION' AND team IS NOT NULL),
ft AS (SELECT match_id, min((seq, event_id)) AS place FROM ev WHERE event_type = 'FULL_TIME' GROUP BY match_id)
SELECT match_id, event_id, 'too many substitutions' AS rule, team, player, minute FROM subs WHERE nth > 5
UNION ALL SELECT e.match_id, e.event_id, 'sent off', e.team, e.player, e.minute FROM e JOIN inc d
  ON d.n = 2 AND d.match_id = e.match_id AND d.team = e.team AND d.player = e.player AND (e.seq, e.event_id) > (d.seq, d.event_id)
UNION ALL SELECT e.match_id, e.event_id, 'after full time', e.team, e.player, e.minute FROM e JOIN ft USING (match_id)
  WHERE event_type <> 'SHOOTOUT_KICK' AND (seq, event_id) > ft.place"""
