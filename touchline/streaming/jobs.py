"""Streaming jobs over the event feed, the group score feed and the gate scan log.

Each job reads its source as a file stream and processes what is available in micro-batches.
What must be remembered between batches (seen event ids, running counts, a ticket's last
admissions) is Spark's streaming state, so a batch reads only its own rows and the keys it
touches. Progress and state live in checkpoints under the job's output folder: calling the job
again with the same ``out_dir`` resumes after the last committed batch. The final result of a run
equals the batch job over the whole table.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import events as EV
from touchline.operators import standings as G
from touchline.operators import tickets as T
from touchline.session import run_folder
from touchline.sources import SCHEMAS, read_table
from touchline.sources.schemas import schema_from
from touchline.streaming import batches as B
from touchline.streaming.alerts import repeat_entries

SCORE_SCHEMA = schema_from(
    "match_id BIGINT, home_team STRING, away_team STRING, home_goals INT, away_goals INT, "
    "_ft BOOLEAN, _ht BOOLEAN")
DISMISSAL_SCHEMA = schema_from(
    "match_id BIGINT, team STRING, player STRING, event_id BIGINT, minute INT, players_left INT")
MATCH_TEAM_SCHEMA = schema_from(
    "match_id BIGINT, home_team STRING, away_team STRING, team STRING, goals BIGINT, incidents BIGINT, substitutions BIGINT")
STANDING_SCHEMA = schema_from(
    "group_id STRING, position INT, team STRING, P INT, W INT, D INT, L INT, GF INT, GA INT, GD INT, Pts INT")


def _source(spark: SparkSession, data_dir: str, name: str, source: str | None, max_files: int | None) -> DataFrame:
    path = source or B.source_path(data_dir, name)
    return B.read_stream(spark, path, SCHEMAS[name], max_files)


def _publish(changed: DataFrame, out_dir: str, name: str, shape: Callable[[DataFrame], DataFrame] | None = None) -> str:
    """After every batch, write the rows of the keys that it changed; returns the table's folder."""
    table = os.path.join(out_dir, name)
    B.run_to_end(changed, lambda batch, batch_id: B.write_batch(shape(batch) if shape else batch, table, batch_id),
                 os.path.join(out_dir, f"_checkpoint_{name}"), mode="update")
    return table


# ---------------------------------------------------------------------------------------
# Event feed: landing and live tables.

def _first_deliveries(events: DataFrame) -> DataFrame:
    """Every event once, however often it is sent again; seen ids are kept as state."""
    return events.dropDuplicates(["event_id"])


def event_feed_landing(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Land the feed once per event_id: resends land once, late events are kept."""
    out_dir = out_dir or run_folder(spark, "event_feed_landing")
    fresh = _first_deliveries(_source(spark, data_dir, "match_events", source, max_files)).select(*EV.EVENT_COLUMNS)
    return B.append_to_end(fresh, os.path.join(out_dir, "events"), os.path.join(out_dir, "_checkpoint"))


def stream_match_scoreboard(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Live score and phase per match."""
    out_dir = out_dir or run_folder(spark, "stream_match_scoreboard")
    counts = EV.score_counts(_first_deliveries(_source(spark, data_dir, "match_events", source, max_files)))
    board = B.read_batches(spark, _publish(counts, out_dir, "scoreboard"), SCORE_SCHEMA)
    return EV.score_frame(B.latest_by_key(board, ["match_id", "home_team", "away_team"]))


def stream_dismissals(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Red cards as they happen; a late earlier incident re-decides its team's cards in the match.

    State holds the incidents of one team in one match, which are few. Of all other events only the id
    is passed on, as an id counts as seen whatever its event was.
    """
    out_dir = out_dir or run_folder(spark, "stream_dismissals")
    incident = (F.col("event_type") == "INCIDENT") & F.col("team").isNotNull() & F.col("player").isNotNull()
    events = _source(spark, data_dir, "match_events", source, max_files).select(
        "event_id", F.when(incident, F.struct("match_id", "team", "event_type", "player", "minute", "seq")).alias("incident"))
    incidents = (_first_deliveries(events).where("incident IS NOT NULL").select("event_id", "incident.*")
                 .groupBy("match_id", "team").agg(F.collect_list(F.struct("event_type", "player", "event_id", "minute", "seq")).alias("incidents")))
    cards = _publish(incidents, out_dir, "dismissals", lambda batch: EV.dismissals(batch.select("match_id", "team", F.inline("incidents"))))
    return B.latest_by_key(B.read_batches(spark, cards, DISMISSAL_SCHEMA), ["match_id", "team"])


def stream_team_event_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per-team totals of the feed kept current as events land.

    The stream keeps each team's counts in each match; a team's totals add these few rows up.
    """
    out_dir = out_dir or run_folder(spark, "stream_team_event_summary")
    fresh, kind = _first_deliveries(_source(spark, data_dir, "match_events", source, max_files)), F.col("event_type")
    counts = fresh.groupBy("match_id", "home_team", "away_team", F.coalesce("team", F.lit("")).alias("team")).agg(
        F.count_if(kind == "GOAL").alias("goals"), F.count_if(kind == "INCIDENT").alias("incidents"),
        F.count_if(kind == "SUBSTITUTION").alias("substitutions"))
    table = B.read_batches(spark, _publish(counts, out_dir, "match_teams"), MATCH_TEAM_SCHEMA)
    current = B.latest_by_key(table, ["match_id", "home_team", "away_team", "team"])
    red = stream_dismissals(spark, data_dir, os.path.join(out_dir, "cards"), source, max_files)
    return EV.team_totals(current, red)


def feed_delivery_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per match day: deliveries, distinct events, resends, late events and the longest delay.

    An event counts for the day of its event_time, as written, however late it arrives. Late means
    ingested more than an hour after it. One stream counts deliveries, the other first deliveries.
    """
    out_dir = out_dir or run_folder(spark, "feed_delivery_report")
    delay = F.col("ingested_at") - F.col("event_time")
    part = lambda unit: F.extract(F.lit(unit), delay).cast("double")
    seconds = part("DAY") * 86400 + part("HOUR") * 3600 + part("MINUTE") * 60 + part("SECOND")
    by_day = lambda events: events.groupBy(F.to_date("event_time").alias("event_day"))
    feed = _source(spark, data_dir, "match_events", source, max_files).select("event_id", "event_time", "ingested_at")
    all_rows = _publish(by_day(feed).agg(F.count("*").alias("deliveries"), F.max(seconds).alias("max_delay_seconds")), out_dir, "deliveries")
    once = _publish(by_day(_first_deliveries(feed)).agg(F.count("*").alias("events"), F.count_if(delay > F.expr("INTERVAL '1' HOUR")).alias("late_events")),
                    out_dir, "events")
    days = B.latest_by_key(B.read_batches(spark, all_rows, schema_from("event_day DATE, deliveries BIGINT, max_delay_seconds DOUBLE")), ["event_day"])
    events = B.latest_by_key(B.read_batches(spark, once, schema_from("event_day DATE, events BIGINT, late_events BIGINT")), ["event_day"])
    return days.join(events, "event_day").select("event_day", "deliveries", "events", (F.col("deliveries") - F.col("events")).alias("resends"),
                                                 "late_events", "max_delay_seconds")


# ---------------------------------------------------------------------------------------
# Group score feed.

def stream_group_standings(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Group tables kept current: corrected scores replace, never add.

    State holds the valid reports of one group; a batch ranks the groups it touches anew.
    """
    out_dir = out_dir or run_folder(spark, "stream_group_standings")
    teams = read_table(spark, data_dir, "group_teams")
    checked = G.validate_feed(_source(spark, data_dir, "score_feed", source, max_files), teams)
    B.append_to_end(checked.filter(F.col("reason").isNotNull()).select("feed_id", "group_id", "team1", "team2", "score", "received_at", "reason"),
                    os.path.join(out_dir, "quarantine"), os.path.join(out_dir, "_checkpoint_quarantine"))
    reports = (checked.filter(F.col("reason").isNull()).groupBy("group_id")
               .agg(F.collect_list(F.struct("team1", "team2", "goals1", "goals2", "received_at", "feed_id")).alias("reports")))

    def ranked(touched: DataFrame) -> DataFrame:
        scores = G.latest_scores(touched.select("group_id", F.inline("reports")))
        return G.group_tables(scores, teams.join(touched.select("group_id"), "group_id", "left_semi"))

    tables = _publish(reports, out_dir, "standings", ranked)
    published = B.latest_by_key(B.read_batches(spark, tables, STANDING_SCHEMA), ["group_id"])
    quiet = teams.join(published.select("group_id").distinct(), "group_id", "left_anti")
    no_scores = spark.createDataFrame([], "group_id string, team1 string, team2 string, goals1 int, goals2 int")
    return published.unionByName(G.group_tables(no_scores, quiet)).select(*G.STANDING_COLUMNS)


# ---------------------------------------------------------------------------------------
# Gate scans.

def stream_scan_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Judge scans as they arrive (appended exactly once) and keep running counts per gate.

    Two streaming queries over the same source: a Parquet file sink of judged scans and a
    stateful per-gate aggregation, each with its own checkpoint.
    """
    out_dir = out_dir or run_folder(spark, "stream_scan_validation")
    judged = T.validate_barcodes(_source(spark, data_dir, "ticket_scans", source, max_files),
                                 keep=("scan_id", "barcode", "gate", "scanned_at"))
    validated = os.path.join(out_dir, "validated")
    q1 = (judged.writeStream.format("parquet").option("path", validated)
          .option("checkpointLocation", os.path.join(out_dir, "_checkpoint_validated"))
          .trigger(availableNow=True).start())
    counts_path = os.path.join(out_dir, "gate_counts")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(counts_path)

    q2 = (T.gate_counts(judged).writeStream.outputMode("complete").foreachBatch(publish)
          .option("checkpointLocation", os.path.join(out_dir, "_checkpoint_counts"))
          .trigger(availableNow=True).start())
    q1.awaitTermination()
    q2.awaitTermination()
    return spark.read.parquet(counts_path).select("gate", "scans", "valid_scans", "corrupted_scans")


def repeat_entry_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None,
                        max_files: int | None = None, hours: int = 24) -> DataFrame:
    """Append an alert for every valid scan of a ticket that was admitted at another gate shortly before.

    Scans arrive in the order of scanned_at. Every valid scan is an admission, also one that raised
    an alert. Each alert is written once, also if the job stops and resumes in between.
    """
    out_dir = out_dir or run_folder(spark, "repeat_entry_alerts")
    judged = T.validate_barcodes(_source(spark, data_dir, "ticket_scans", source, max_files), keep=("scan_id", "gate", "scanned_at"))
    alerts = repeat_entries(judged.filter("is_valid").select("scan_id", "ticket_id", "gate", "scanned_at"), hours)
    return B.append_to_end(alerts, os.path.join(out_dir, "alerts"), os.path.join(out_dir, "_checkpoint"))
