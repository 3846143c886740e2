"""Match event feed: deduplication, scoreboards, dismissals, shoot-outs and team totals.

Copies of an event share its event_id and are identical, so every job first reduces the feed
to one row per event_id (a hash aggregate with map-side partial reduction). Windows are
partitioned by match (or by match, team and player), which keeps each window group to the
events of one match no matter how large the feed or how frequent a team.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.ranking import blocked_running_sums

SQUAD_SIZE = 11
EVENT_COLUMNS = ["event_id", "match_id", "seq", "home_team", "away_team", "event_type", "minute",
                 "team", "player", "outcome_text", "kick_round", "kick_scored", "event_time",
                 "ingested_at"]


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per event_id.

    Copies of an event are identical rows, so a plain ``distinct`` is exact; it plans as a
    hash aggregate on the row (``dropDuplicates`` on the id would keep ``first`` of every
    text column, which needs a sort-based aggregate).
    """
    return events.distinct()


def _side():
    return (F.when(F.col("team") == F.col("home_team"), F.lit("home"))
            .when(F.col("team") == F.col("away_team"), F.lit("away")))


def final_scores(events: DataFrame) -> DataFrame:
    """Score, result and phase per match from deduplicated events."""
    return score_frame(score_counts(events))


def score_counts(events: DataFrame) -> DataFrame:
    """Goals of both sides and the phase flags of every match."""
    goal = F.col("event_type") == "GOAL"
    side = _side()
    return events.groupBy("match_id", "home_team", "away_team").agg(
        F.count_if(goal & (side == "home")).cast("int").alias("home_goals"),
        F.count_if(goal & (side == "away")).cast("int").alias("away_goals"),
        F.bool_or(F.col("event_type") == "FULL_TIME").alias("_ft"),
        F.bool_or(F.col("event_type") == "HALF_TIME").alias("_ht"))


def score_frame(agg: DataFrame) -> DataFrame:
    """Result, penalties flag and phase from per-match goal counts and phase flags."""
    h, a = F.col("home_goals"), F.col("away_goals")
    return agg.select(
        "match_id", "home_team", "away_team", "home_goals", "away_goals",
        F.when(h > a, F.lit("home")).when(a > h, F.lit("away")).otherwise(F.lit("draw")).alias("result"),
        (h == a).alias("needs_penalties"),
        F.when(F.col("_ft"), F.lit("finished")).when(F.col("_ht"), F.lit("second_half"))
        .otherwise(F.lit("first_half")).alias("phase"))


def scoreboard(events: DataFrame, block: int = 10000) -> DataFrame:
    """Running score after each counted goal, ordered by seq within its match.

    Running sums are computed in blocks of seq values (see ``blocked_running_sums``), so a
    match with an outsized share of the goals does not fall into one window task.
    """
    side = _side()
    goals = (events.filter((F.col("event_type") == "GOAL") & side.isNotNull())
             .select("match_id", "event_id", "seq", "minute", side.alias("_side")))
    run = blocked_running_sums(goals, ["match_id"], "seq", "event_id",
                               {"home_goals": (F.col("_side") == "home").cast("int"),
                                "away_goals": (F.col("_side") == "away").cast("int")}, block)
    out = run.select("match_id", "event_id", "seq", "minute", F.col("home_goals").cast("int"),
                     F.col("away_goals").cast("int"))
    status = (F.when(F.col("home_goals") > F.col("away_goals"), F.lit("winning"))
              .when(F.col("home_goals") == F.col("away_goals"), F.lit("tied")).otherwise(F.lit("losing")))
    return out.withColumn("home_status", status)


def dismissals(events: DataFrame) -> DataFrame:
    """Second incident of a player in a match; players left for the team at that point."""
    inc = events.filter((F.col("event_type") == "INCIDENT") & F.col("team").isNotNull()
                        & F.col("player").isNotNull())
    w = Window.partitionBy("match_id", "team", "player").orderBy("seq", "event_id")
    second = (inc.select("match_id", "team", "player", "event_id", "minute", "seq",
                         F.row_number().over(w).alias("_n")).filter(F.col("_n") == 2))
    wt = Window.partitionBy("match_id", "team").orderBy("seq", "event_id").rowsBetween(
        Window.unboundedPreceding, 0)
    return second.select("match_id", "team", "player", "event_id", "minute",
                         (F.lit(SQUAD_SIZE) - F.count(F.lit(1)).over(wt)).cast("int").alias("players_left"))


def shootout_progress(events: DataFrame, decide_from: int = 5) -> DataFrame:
    """Running shoot-out totals; decided at the first round >= decide_from with unequal totals.

    Kicks without a round cannot be placed in the sequence and are left out.
    """
    kicks = (events.filter((F.col("event_type") == "SHOOTOUT_KICK") & F.col("kick_round").isNotNull())
             .withColumn("_side", _side()))
    scored = F.coalesce(F.col("kick_scored"), F.lit(False))
    per_round = kicks.groupBy("match_id", "home_team", "away_team", "kick_round").agg(
        F.count_if(scored & (F.col("_side") == "home")).alias("h"),
        F.count_if(scored & (F.col("_side") == "away")).alias("a"))
    w = Window.partitionBy("match_id").orderBy("kick_round").rowsBetween(Window.unboundedPreceding, 0)
    run = per_round.select("match_id", "kick_round", "home_team", "away_team",
                           F.sum("h").over(w).alias("H"), F.sum("a").over(w).alias("A"))
    decided = (F.col("kick_round") >= decide_from) & (F.col("H") != F.col("A"))
    state = F.struct("kick_round", "H", "A")
    agg = run.groupBy("match_id", "home_team", "away_team").agg(
        F.max("kick_round").alias("rounds"),
        F.min(F.when(decided, state)).alias("_d"), F.max(state).alias("_l"))
    end = F.coalesce(F.col("_d"), F.col("_l"))
    return agg.select(
        "match_id", F.col("rounds").cast("int"), F.col("_d.kick_round").cast("int").alias("decided_round"),
        end["H"].cast("int").alias("home_pens"), end["A"].cast("int").alias("away_pens"),
        F.when(F.col("_d").isNotNull(),
               F.when(F.col("_d.H") > F.col("_d.A"), F.col("home_team")).otherwise(F.col("away_team")))
        .alias("winner"))


def team_summary(events: DataFrame, dismissed: DataFrame) -> DataFrame:
    """Per team seen in a match header: matches, goals, incidents, substitutions, dismissals.

    Headers are reduced to one row per (match, team) first; event counts are partial
    aggregates per task, so a team present in a large share of rows costs no single task more
    than its share of the input.
    """
    et = F.col("event_type")
    return team_totals(events.select("match_id", "home_team", "away_team", "team", *[
        (et == kind).cast("long").alias(name) for name, kind in (("goals", "GOAL"), ("incidents", "INCIDENT"), ("substitutions", "SUBSTITUTION"))]), dismissed)


def team_totals(counted: DataFrame, dismissed: DataFrame) -> DataFrame:
    """The same from rows with a match header, a team (or none) and its goals, incidents and substitutions."""
    sides = F.array(F.col("home_team"), F.col("away_team"))
    teams = (counted.select("match_id", F.explode(sides).alias("team")).distinct()
             .groupBy("team").agg(F.count(F.lit(1)).alias("matches")))
    counts = counted.filter(F.col("team").isNotNull()).groupBy("team").agg(*[F.sum(c).alias(c) for c in ("goals", "incidents", "substitutions")])
    red = dismissed.groupBy("team").agg(F.count(F.lit(1)).alias("dismissals"))
    out = teams.join(counts, "team", "left").join(red, "team", "left")
    return out.select("team", "matches", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                            for c in ["goals", "incidents", "substitutions", "dismissals"]])


def scoreboard_timeline(events: DataFrame) -> DataFrame:
    """One row per match minute from 1 to the match's last event minute.

    home_goals and away_goals count the match's goals up to and including that minute
    (goals without a minute are not placed); phase is first_half until the minute of the
    first HALF_TIME event, second_half after it, finished from the first FULL_TIME minute.
    The minute grid is generated per match (bounded by the match length), and running sums
    use a window over a match's minutes only.
    """
    et = F.col("event_type")
    side = _side()
    per_match = events.groupBy("match_id").agg(
        F.max("minute").alias("_last"),
        F.min(F.when(et == "HALF_TIME", F.col("minute"))).alias("_ht"),
        F.min(F.when(et == "FULL_TIME", F.col("minute"))).alias("_ft"))
    grid = (per_match.filter(F.col("_last") >= 1)
            .select("match_id", "_ht", "_ft", F.explode(F.sequence(F.lit(1), F.col("_last"))).alias("minute")))
    goals = (events.filter((et == "GOAL") & side.isNotNull() & F.col("minute").isNotNull())
             .groupBy("match_id", "minute").agg(F.count_if(side == "home").alias("h"),
                                                F.count_if(side == "away").alias("a")))
    w = Window.partitionBy("match_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    joined = grid.join(goals, ["match_id", "minute"], "left")
    phase = (F.when(F.col("_ft").isNotNull() & (F.col("minute") >= F.col("_ft")), F.lit("finished"))
             .when(F.col("_ht").isNotNull() & (F.col("minute") > F.col("_ht")), F.lit("second_half"))
             .otherwise(F.lit("first_half")))
    return joined.select(
        "match_id", F.col("minute").cast("int"),
        F.sum(F.coalesce("h", F.lit(0))).over(w).cast("int").alias("home_goals"),
        F.sum(F.coalesce("a", F.lit(0))).over(w).cast("int").alias("away_goals"),
        phase.alias("phase"))


def rule_violations(events: DataFrame, most_substitutions: int = 5) -> DataFrame:
    """Events that the rules of the game do not allow, one row per event and broken rule.

    ``too many substitutions``: after a team's fifth. ``sent off``: by a player after the dismissing
    incident. ``after full time``: anything but a shoot-out kick after the first final whistle.
    Windows hold the events of one player or team in one match.
    """
    kind, order = F.col("event_type"), ["seq", "event_id"]
    whistle = events.where(kind == "FULL_TIME").groupBy("match_id").agg(F.min(F.struct(*order)).alias("whistle"))
    before = lambda *keys: Window.partitionBy("match_id", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    known = F.col("team").isNotNull()
    judged = events.where(kind.isin("GOAL", "INCIDENT", "SUBSTITUTION", "SHOOTOUT_KICK")).select(
        "match_id", "event_id", "event_type", "team", "player", "minute", F.struct(*order).alias("place"),
        F.count_if(kind == "SUBSTITUTION").over(before("team")).alias("substitutions"),
        F.count_if(kind == "INCIDENT").over(before("team", "player")).alias("incidents")).join(whistle, "match_id", "left")
    rules = {"too many substitutions": known & (kind == "SUBSTITUTION") & (F.col("substitutions") >= most_substitutions),
             "sent off": known & F.col("player").isNotNull() & (F.col("incidents") >= 2),
             "after full time": (kind != "SHOOTOUT_KICK") & (F.col("place") > F.col("whistle"))}
    broken = F.array_compact(F.array(*[F.when(test, F.lit(rule)) for rule, test in rules.items()]))
    return judged.select("match_id", "event_id", F.explode(broken).alias("rule"), "team", "player", "minute")
