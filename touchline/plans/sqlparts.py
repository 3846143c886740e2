"""SQL text fragments (DuckDB dialect) shared by the reference queries."""

WS = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
      r"\x{202F}\x{205F}\x{3000}]")
NUMBER = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def strip(x: str) -> str:
    """SQL removing surrounding white space from a text expression."""
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def iso_date(x: str) -> str:
    """SQL reading a yyyy-MM-dd text as a calendar date, else null."""
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END")


def num_int(x: str) -> str:
    """SQL reading number text as an integer truncated toward zero, else null."""
    return f"CASE WHEN regexp_full_match({x}, '{NUMBER}') THEN CAST(trunc(CAST({x} AS DOUBLE)) AS INTEGER) END"


CUTOFF = "DATE '2024-12-31'"

CLEAN_RESULTS_CTE = f"""
r_strip AS (
  SELECT row_id, {strip('date')} AS d, {strip('home_team')} AS home_team,
         {strip('away_team')} AS away_team, {strip('home_score')} AS hs,
         {strip('away_score')} AS aws, {strip('tournament')} AS tournament
  FROM results),
clean_results AS (
  SELECT row_id, {iso_date('d')} AS date, home_team, away_team,
         {num_int('hs')} AS home_score, {num_int('aws')} AS away_score, tournament
  FROM r_strip
  WHERE {iso_date('d')} <= {CUTOFF} AND {num_int('hs')} IS NOT NULL AND {num_int('aws')} IS NOT NULL),
links AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY date, home_team, away_team ORDER BY row_id) AS rn
    FROM clean_results) WHERE rn = 1)"""

CLEAN_GOALS_CTE = f"""
g_strip AS (
  SELECT {strip('date')} AS d, {strip('home_team')} AS home_team, {strip('away_team')} AS away_team,
         {strip('team')} AS team, {strip('scorer')} AS scorer,
         CASE WHEN isnan(minute) THEN NULL ELSE minute END AS minute,
         {strip('own_goal')} AS own_goal, {strip('penalty')} AS penalty
  FROM goalscorers),
clean_goals AS (
  SELECT {iso_date('d')} AS date, home_team, away_team, team, scorer, minute, own_goal, penalty
  FROM g_strip WHERE {iso_date('d')} <= {CUTOFF})"""

CLEAN_SHOOTOUTS_CTE = f"""
s_strip AS (
  SELECT {strip('date')} AS d, {strip('home_team')} AS home_team, {strip('away_team')} AS away_team,
         {strip('winner')} AS winner, {strip('first_shooter')} AS first_shooter
  FROM shootouts),
clean_shootouts AS (
  SELECT {iso_date('d')} AS date, home_team, away_team, winner, first_shooter
  FROM s_strip WHERE {iso_date('d')} <= {CUTOFF})"""

TEAM_ROWS_CTE = """
team_rows AS (
  SELECT row_id, 'home' AS side, date, home_team AS team, away_team AS opponent,
         home_score AS goals_for, away_score AS goals_against FROM clean_results
  UNION ALL
  SELECT row_id, 'away', date, away_team, home_team, away_score, home_score FROM clean_results),
summary AS (
  SELECT team, count(*) AS matches, sum(goals_for) AS goals, sum(goals_against) AS goals_against,
         sum(CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1 ELSE 0 END) AS points
  FROM team_rows WHERE team IS NOT NULL GROUP BY team)"""
