"""Match-history analysis: team views, leaderboards, eras, event joins and audits.

All inputs are cleaned tables from :mod:`touchline.operators.cleaning`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.cleaning import MATCH_KEY, decade
from touchline.operators.common import assert_unique, ranked, unpivot_stats


def _points(gf, ga):
    return F.when(gf > ga, 3).when(gf == ga, 1).otherwise(0)


def team_matches(results: DataFrame) -> DataFrame:
    """Each result from both sides (UNION ALL of home and away views in a single scan)."""
    hs, as_ = F.col("home_score"), F.col("away_score")
    home = F.struct(F.lit("home").alias("side"), F.col("home_team").alias("team"),
                    F.col("away_team").alias("opponent"), hs.alias("goals_for"),
                    as_.alias("goals_against"), _points(hs, as_).alias("points"))
    away = F.struct(F.lit("away").alias("side"), F.col("away_team").alias("team"),
                    F.col("home_team").alias("opponent"), as_.alias("goals_for"),
                    hs.alias("goals_against"), _points(as_, hs).alias("points"))
    return (results.select("row_id", "date", F.inline(F.array(home, away)))
                   .select("row_id", "side", "date", "team", "opponent", "goals_for",
                           "goals_against", F.col("points").cast("int")))


def team_summary(team_rows: DataFrame) -> DataFrame:
    """All-time record per team. A hot team is pre-aggregated per task before the shuffle."""
    agg = (team_rows.filter(F.col("team").isNotNull()).groupBy("team").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("goals_for").cast("long").alias("goals"),
        F.sum("goals_against").cast("long").alias("goals_against"),
        F.sum("points").cast("long").alias("points")))
    return agg.withColumns({
        "points_per_match": F.col("points") / F.col("matches"),
        "goals_per_match": F.col("goals") / F.col("matches"),
    })


def form_streaks(team_rows: DataFrame) -> DataFrame:
    """Longest winning and unbeaten run of every team; the earliest of equally long ones.

    Each match that breaks a run starts a new numbered stretch, so a run is the rest of its
    stretch. Stretches are numbered within a team's year, then shifted by the breaks of its
    earlier years: runs cross years, while no task sorts all matches of a team.
    """
    in_year = Window.partitionBy("team", "year").orderBy("date", "row_id", F.desc("side"))
    kinds = {"wins": F.col("points") == 3, "unbeaten": F.col("points") >= 1}
    played = (team_rows.where("team IS NOT NULL").withColumn("year", F.year("date")).select(
        "team", "year", "date", F.array(*[
            F.struct(F.lit(kind).alias("kind"), going.alias("going"), F.count_if(~going).over(in_year).alias("stretch"))
            for kind, going in kinds.items()]).alias("runs")).select("team", "year", "date", F.inline("runs")))
    dates = F.when(F.col("going"), F.col("date"))
    run = {"matches": F.sum("matches"), "start": F.min("start"), "end": F.max("end")}
    years = (played.groupBy("team", "year", "kind", "stretch")
             .agg(F.count_if("going").alias("matches"), F.min(dates).alias("start"), F.max(dates).alias("end"))
             .groupBy("team", "year", "kind").agg(F.max("stretch").alias("breaks"), F.collect_list(F.struct("stretch", "matches", "start", "end")).alias("parts")))
    earlier = Window.partitionBy("team", "kind").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    runs = (years.select("team", "kind", F.coalesce(F.sum("breaks").over(earlier), F.lit(0)).alias("before"), "parts")
            .select("team", "kind", "before", F.inline("parts"))
            .groupBy("team", "kind", (-F.col("before") - F.col("stretch")).alias("earliest")).agg(*[c.alias(name) for name, c in run.items()]))
    longest = {kind: F.max(F.when(F.col("kind") == kind, F.struct("matches", "earliest", "start", "end"))) for kind in kinds}
    return (runs.groupBy("team").agg(*[run.alias(kind) for kind, run in longest.items()])
            .select("team", *[F.col(f"{kind}.{field}").alias(name) for kind in kinds for field, name in
                              (("matches", f"longest_{kind}"), ("start", f"{kind}_start"), ("end", f"{kind}_end"))]))


def top_efficiency(summary: DataFrame, metric: str, min_matches: int = 100, k: int = 10) -> DataFrame:
    """Teams with ``matches >= min_matches`` by ``metric`` desc, matches desc, team asc."""
    eligible = summary.filter(F.col("matches") >= min_matches)
    return ranked(eligible, [F.desc(metric), F.desc("matches"), F.asc("team")], k)


def top_team_goals(summary: DataFrame, k: int = 10) -> DataFrame:
    return ranked(summary, [F.desc("goals"), F.desc("matches"), F.asc("team")], k)


def credited_goals(goals: DataFrame) -> DataFrame:
    """Goals with a scorer that are not own goals (a null own_goal flag counts as false)."""
    return goals.filter(F.col("scorer").isNotNull()
                        & ~F.upper(F.col("own_goal")).eqNullSafe(F.lit("TRUE")))


def top_scorers(goals: DataFrame, k: int = 10) -> DataFrame:
    counts = credited_goals(goals).groupBy("scorer").agg(F.count(F.lit(1)).alias("goals"))
    return ranked(counts, [F.desc("goals"), F.asc("scorer")], k)


def era_summary(results: DataFrame) -> DataFrame:
    """Per decade in one aggregation: matches, goals per match, draw %, non-draw margin."""
    hs, as_ = F.col("home_score"), F.col("away_score")
    return (results.groupBy(decade("date").alias("decade")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg(hs + as_).alias("goals_per_match"),
        (F.avg((hs == as_).cast("double")) * 100).alias("draw_rate"),
        F.avg(F.when(hs != as_, F.abs(hs - as_))).alias("average_winning_margin")))


def most_lopsided(featured: DataFrame, k: int = 10) -> DataFrame:
    top = ranked(featured, [F.desc("goal_margin"), F.desc("total_goals"), F.asc("row_id")], k)
    return top.select("rank", "row_id", "date", "home_team", "away_team", "home_score",
                      "away_score", "goal_margin", "tournament")


def enrich_shootouts(shootouts: DataFrame, links: DataFrame) -> DataFrame:
    """Left join to the linked result: tournament (null if unmatched) and decade."""
    right = links.select(*MATCH_KEY, "tournament")
    return (shootouts.join(right, MATCH_KEY, "left")
            .select(*MATCH_KEY, "winner", "first_shooter", "tournament",
                    decade("date").alias("decade")))


def shootouts_by_decade(shootouts: DataFrame) -> DataFrame:
    return shootouts.groupBy(decade("date").alias("decade")).agg(
        F.count(F.lit(1)).alias("shootouts"))


def shootouts_by_tournament(enriched: DataFrame, k: int = 10) -> DataFrame:
    counts = (enriched.filter(F.col("tournament").isNotNull()).groupBy("tournament")
              .agg(F.count(F.lit(1)).alias("shootouts")))
    return ranked(counts, [F.desc("shootouts"), F.asc("tournament")], k)


def unmatched_shootouts(enriched: DataFrame) -> int:
    """Number of shoot-outs that link to no result."""
    return enriched.agg(F.count_if(F.col("tournament").isNull())).first()[0]


def enrich_goals(goals: DataFrame, links: DataFrame, check: bool = True) -> DataFrame:
    """Goals joined to the final score of their match; goals without a result are dropped."""
    if check:
        assert_unique(links, MATCH_KEY, "result links")
    right = links.select(*MATCH_KEY, "home_score", "away_score")
    return goals.join(right, MATCH_KEY, "inner").select(
        *MATCH_KEY, "team", "scorer", "minute", "own_goal", "penalty", "home_score", "away_score")


def first_scorers(goals: DataFrame, links: DataFrame) -> DataFrame:
    """Opening team per match and whether it won.

    One aggregation per match key: matches with an unknown minute are dropped; among goals
    at the earliest minute the smallest and the largest team name must agree (one team).
    Goals are reduced to one row per match *before* the join to results.
    """
    per_match = goals.groupBy(*MATCH_KEY).agg(
        F.count_if(F.col("minute").isNull()).alias("_unknown"),
        F.min(F.struct("minute", "team")).alias("_lo"),
        F.max(F.struct((-F.col("minute")).alias("neg_minute"), F.col("team"))).alias("_hi"))
    kept = per_match.filter((F.col("_unknown") == 0) & (F.col("_lo.team") == F.col("_hi.team")))
    hs, as_ = F.col("home_score"), F.col("away_score")
    first = F.col("_lo.team")
    return (kept.join(links.select(*MATCH_KEY, "home_score", "away_score"), MATCH_KEY, "inner")
            .select(*MATCH_KEY, first.alias("first_team"), "home_score", "away_score",
                    (((first == F.col("home_team")) & (hs > as_))
                     | ((first == F.col("away_team")) & (as_ > hs))).alias("won")))


def lead_failures(first: DataFrame) -> DataFrame:
    return (first.groupBy(F.col("first_team").alias("team")).agg(
        F.count(F.lit(1)).alias("scored_first"),
        F.count_if(~F.col("won")).alias("failed_to_win"))
        .withColumn("failure_rate", F.col("failed_to_win") * 100.0 / F.col("scored_first")))


def worst_after_scoring_first(failures: DataFrame, k: int = 10) -> DataFrame:
    return ranked(failures, [F.desc("failed_to_win"), F.desc("scored_first"), F.asc("team")], k)


def table_audit(tables: dict[str, DataFrame], date_col: str = "date") -> DataFrame:
    """Per table: rows, duplicate rows (nulls equal), null cells, first and last date.

    One aggregation per table: rows are grouped on all columns (which also finds duplicates),
    and null cells are counted per group times the group size.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        row_nulls = sum((F.col(c).isNull().cast("long") for c in cols), F.lit(0).cast("long"))
        groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(groups.agg(
            F.lit(name).alias("table_name"),
            F.sum("_n").alias("rows"),
            F.sum(F.col("_n") - 1).alias("duplicate_rows"),
            F.sum(F.col("_n") * row_nulls).alias("null_cells"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_audit(tables: dict[str, DataFrame], keys: Sequence[str] = tuple(MATCH_KEY)) -> DataFrame:
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("clean_rows"),
                    F.count_distinct(F.struct(*keys)).alias("unique_matches"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max, one row per column."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        q = F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
        aggs += [F.count(x).alias(f"count__{c}"), F.avg(x).alias(f"mean__{c}"),
                 F.stddev_samp(x).alias(f"std__{c}"), F.min(x).alias(f"min__{c}"),
                 q.alias(f"q__{c}"), F.max(x).alias(f"max__{c}")]
    wide = df.agg(*aggs)
    wide = wide.select("*", *[F.col(f"q__{c}")[i].alias(f"{n}__{c}")
                              for c in cols for i, n in enumerate(["q25", "q50", "q75"])])
    fields = {"count": "long", "mean": "double", "std": "double", "min": "double",
              "q25": "double", "q50": "double", "q75": "double", "max": "double"}
    return unpivot_stats(wide, cols, fields)


def upper_fence(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """One row: q1, q3 (interpolated) and fence = q3 + k * (q3 - q1)."""
    q = F.percentile(F.col(col), F.array(F.lit(0.25), F.lit(0.75)))
    return (df.agg(q.alias("_q"), F.count(F.lit(1)).alias("kept"))
            .select(F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"), "kept")
            .withColumn("fence", F.col("q3") + k * (F.col("q3") - F.col("q1"))))


def iqr_outliers(df: DataFrame, col: str, id_col: str, k: float = 1.5) -> DataFrame:
    """Rows strictly above the upper fence. The fence is a one-row table, broadcast."""
    fence = upper_fence(df, col, k).select("fence")
    return (df.crossJoin(F.broadcast(fence)).filter(F.col(col) > F.col("fence"))
            .select(id_col, col, "fence"))


def outlier_report(df: DataFrame, col: str, k: float = 1.5) -> dict:
    """Fence, flagged count and flagged share of all rows."""
    fence = upper_fence(df, col, k)
    row = (df.crossJoin(F.broadcast(fence.select("fence", "kept")))
           .agg(F.first("fence").alias("fence"), F.count_if(F.col(col) > F.col("fence")).alias("n"),
                F.first("kept").alias("kept")).first())
    share = (row["n"] / row["kept"]) if row["kept"] else None
    return {"fence": row["fence"], "flagged": row["n"], "flagged_share": share}


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (rank error about 1/accuracy) in one pass with bounded memory."""
    arr = F.array(*[F.lit(float(p)) for p in probs])
    wide = df.agg(*[F.percentile_approx(F.col(c), arr, accuracy).alias(c) for c in cols])
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(float(p)).alias("p"),
                     F.col(c)[i].cast("int").alias("value"))
            for c in cols for i, p in enumerate(probs)]
    return wide.select(F.inline(F.array(*rows)))


def head_to_head(results: DataFrame) -> DataFrame:
    """Record of every pair of teams that met: one row per pair, names in ascending order.

    Each result is turned around so that team_a < team_b, then aggregated per pair with a
    map-side partial step; a frequent pairing costs no task more than its share.
    """
    hs, as_ = F.col("home_score"), F.col("away_score")
    home_first = F.col("home_team") < F.col("away_team")
    a = F.when(home_first, F.col("home_team")).otherwise(F.col("away_team"))
    b = F.when(home_first, F.col("away_team")).otherwise(F.col("home_team"))
    ga = F.when(home_first, hs).otherwise(as_)
    gb = F.when(home_first, as_).otherwise(hs)
    pairs = (results.filter(F.col("home_team") != F.col("away_team"))
             .select(a.alias("team_a"), b.alias("team_b"), ga.alias("ga"), gb.alias("gb")))
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("ga") > F.col("gb")).alias("wins_a"),
        F.count_if(F.col("ga") < F.col("gb")).alias("wins_b"),
        F.count_if(F.col("ga") == F.col("gb")).alias("draws"),
        F.sum("ga").cast("long").alias("goals_a"), F.sum("gb").cast("long").alias("goals_b"))


def home_advantage(results: DataFrame) -> DataFrame:
    """Per decade and venue kind (home ground or neutral): matches and home/draw/away shares."""
    hs, as_ = F.col("home_score"), F.col("away_score")
    venue = F.when(F.col("neutral"), F.lit("neutral")).otherwise(F.lit("home_ground"))
    return (results.filter(F.col("neutral").isNotNull())
            .groupBy(decade("date").alias("decade"), venue.alias("venue")).agg(
                F.count(F.lit(1)).alias("matches"),
                (F.avg((hs > as_).cast("double")) * 100).alias("home_win_rate"),
                (F.avg((hs == as_).cast("double")) * 100).alias("draw_rate"),
                (F.avg((hs < as_).cast("double")) * 100).alias("away_win_rate"),
                F.avg(hs - as_).alias("mean_goal_difference")))


def reconcile_scores(results: DataFrame, goals: DataFrame, how: str = "left") -> DataFrame:
    """Per match key: its reports, its listed goals, and the first report whose score the goals support.

    Reports and goals are counted before they meet, so a frequent key costs no task more than its rows.
    With ``how="full"``, keys that only goals have are returned too; their ``reports`` is null.
    """
    score = lambda home, away: F.struct(F.col(home).cast("long").alias("home"), F.col(away).cast("long").alias("away"))
    listed = goals.groupBy(*MATCH_KEY).agg(F.count_if(F.col("team") == F.col("home_team")).alias("home_goals"),
                                           F.count_if(F.col("team") == F.col("away_team")).alias("away_goals"))
    reports = (results.where("home_team IS NOT NULL AND away_team IS NOT NULL").groupBy(*MATCH_KEY, "home_score", "away_score")
               .agg(F.count("*").alias("reports"), F.min("row_id").alias("row_id"))
               .groupBy(*MATCH_KEY).agg(F.sum("reports").alias("reports"),
                                        F.map_from_entries(F.collect_list(F.struct(score("home_score", "away_score"), "row_id"))).alias("row_of_score")))
    counts = {c: F.coalesce(c, F.lit(0)) for c in ("home_goals", "away_goals")}
    status = (F.when(F.col("supported_row_id").isNotNull(), "confirmed")
              .when((F.col("home_goals") == 0) & (F.col("away_goals") == 0), "no goals listed").otherwise("mismatch"))
    return (reports.join(listed, MATCH_KEY, how).withColumns(counts)
            .withColumn("supported_row_id", F.col("row_of_score")[score("home_goals", "away_goals")])
            .select(*MATCH_KEY, "reports", "home_goals", "away_goals", "supported_row_id", status.alias("status")))


def relink_orphans(records: DataFrame, links: DataFrame) -> DataFrame:
    """Find the result that each orphaned match key means: a day off, or with its teams exchanged.

    ``records`` has ``source`` and a match key; ``links`` one result per key. Each orphan is looked up
    under the five other keys it may stand for, so results are joined by equality. Returns per source
    and orphan the ``records``, the ``candidates`` and, if there is exactly one, its ``row_id``,
    ``days_off`` and ``swapped``, with its key in ``match``.
    """
    keys = links.select(*MATCH_KEY, "row_id")
    orphans = records.groupBy("source", *MATCH_KEY).agg(F.count("*").alias("records")).join(keys.drop("row_id"), MATCH_KEY, "left_anti")
    home, away = F.col("home_team"), F.col("away_team")
    guesses = [F.struct(F.date_add("date", days).alias("date"), (away if swapped else home).alias("home_team"), (home if swapped else away).alias("away_team"),
                        F.lit(days).alias("days_off"), F.lit(swapped).alias("swapped"))
               for days in (-1, 0, 1) for swapped in (False, True) if days or swapped]
    tried = (orphans.select("source", F.struct(*MATCH_KEY).alias("orphan"), F.inline(F.array(*guesses)))
             .where(~(F.col("swapped") & (home == away))))
    found = tried.join(keys, MATCH_KEY).groupBy("source", "orphan").agg(
        F.count("*").alias("candidates"), F.first(F.struct("row_id", "days_off", "swapped", F.struct(*MATCH_KEY).alias("match"))).alias("only"))
    found = found.select("source", "orphan.*", "candidates", F.when(F.col("candidates") == 1, F.col("only")).alias("only"))
    return orphans.join(found, ["source", *MATCH_KEY], "left").select(
        "source", *MATCH_KEY, "records", F.coalesce("candidates", F.lit(0)).alias("candidates"), "only.row_id", "only.days_off", "only.swapped", "only.match")
