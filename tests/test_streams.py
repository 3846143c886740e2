"""Streams replayed in several files and two runs give the batch result.

The test splits a table into arrival-ordered files in a private landing folder, runs the job
on the first files, adds the rest and runs it again with the same output folder: the second
run must resume from saved progress and count nothing twice.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.oracle import assert_same
from touchline.plans import events, tickets
from touchline.sources import SCHEMAS, read_table
from touchline.streaming import jobs as streams
from touchline.streaming.alerts import repeat_entries


def _land_in_parts(spark, data_dir, name, order_col, parts, landing):
    """Write the table as ``parts`` files ordered by ``order_col`` (no file holds all rows)."""
    df = read_table(spark, data_dir, name)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for k in range(1, parts + 1):
        (ranked.filter(F.col("_part") == k).drop("_part").coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(landing, f"part{k:02d}")))
    return [os.path.join(landing, f"part{k:02d}") for k in range(1, parts + 1)]


def _run_in_two_steps(spark, job, data_dir, name, order_col, parts=4):
    root = tempfile.mkdtemp(prefix="stream-test-")
    staged = _land_in_parts(spark, data_dir, name, order_col, parts, os.path.join(root, "staged"))
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    out = os.path.join(root, "out")
    for k, path in enumerate(staged[:2]):
        os.rename(path, os.path.join(landing, f"part{k:02d}"))
    job(spark, data_dir, out_dir=out, source=os.path.join(landing, "*"), max_files=1)
    for k, path in enumerate(staged[2:], start=2):
        os.rename(path, os.path.join(landing, f"part{k:02d}"))
    return job(spark, data_dir, out_dir=out, source=os.path.join(landing, "*"), max_files=1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_event_landing_resumes_once_per_event(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = _run_in_two_steps(spark, streams.event_feed_landing, data_dir, "match_events", "ingested_at")
    assert_same(got, events.EVENT_FEED_LANDING_SQL, data_dir)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_live_scoreboard_equals_batch(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = _run_in_two_steps(spark, streams.stream_match_scoreboard, data_dir, "match_events", "ingested_at")
    assert_same(got, events.MATCH_FINAL_SCORES_SQL, data_dir)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_live_dismissals_equal_batch(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = _run_in_two_steps(spark, streams.stream_dismissals, data_dir, "match_events", "ingested_at")
    assert_same(got, events.DISMISSALS_SQL, data_dir)


def _events(spark, rows):
    """Made-up feed rows of (event_id, seq, event_type, team, player) in match 1, all other columns filled."""
    listed = spark.createDataFrame(rows, "event_id long, seq int, event_type string, team string, player string")
    fixed = {"match_id": "1", "home_team": "'A'", "away_team": "'B'", "minute": "seq", "outcome_text": "''",
             "event_time": "TIMESTAMP_NTZ '2025-01-01 10:00:00'", "ingested_at": "TIMESTAMP_NTZ '2025-01-01 10:00:00'"}
    columns = listed.withColumns({name: F.expr(value) for name, value in fixed.items()})
    return columns.select(*[(F.col(f.name) if f.name in columns.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                            for f in SCHEMAS["match_events"].fields])


def test_live_dismissals_take_the_first_delivery_of_an_id(spark, tmp_path):
    first = [(1, 1, "INCIDENT", "A", "x"), (2, 2, "GOAL", "A", "x"), (3, 3, "INCIDENT", "A", None), (4, 4, "INCIDENT", None, "x"), (5, 5, "INCIDENT", "A", "y")]
    again = [(1, 1, "INCIDENT", "A", "x"), (2, 2, "INCIDENT", "A", "x"), (3, 3, "INCIDENT", "A", "x"), (4, 4, "INCIDENT", "A", "x"), (6, 6, "INCIDENT", "A", "y")]
    for part, rows in (("a", first), ("b", again)):
        _events(spark, rows).coalesce(1).write.parquet(str(tmp_path / "feed" / part))
        got = streams.stream_dismissals(spark, "", str(tmp_path / "out"), source=str(tmp_path / "feed" / "*")).collect()
    assert [tuple(r) for r in got] == [(1, "A", "y", 6, 6, 10)]


def test_live_dismissals_are_decided_where_their_state_is(spark, data_root, monkeypatch):
    plans, write = [], streams.B.write_batch

    def written(df, table, batch_id):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, table, batch_id)

    monkeypatch.setattr(streams.B, "write_batch", written)
    streams.stream_dismissals(spark, os.path.join(data_root, "sf0.001"))
    assert plans and not any("Exchange" in plan for plan in plans)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_live_team_totals_equal_batch(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = _run_in_two_steps(spark, streams.stream_team_event_summary, data_dir, "match_events", "ingested_at")
    assert_same(got, events.TEAM_EVENT_SUMMARY_SQL, data_dir)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delivery_report_equals_batch(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = _run_in_two_steps(spark, streams.feed_delivery_report, data_dir, "match_events", "ingested_at")
    assert_same(got, events.FEED_DELIVERY_REPORT_SQL, data_dir)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repeat_entries_are_reported_once(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = _run_in_two_steps(spark, streams.repeat_entry_alerts, data_dir, "ticket_scans", F.struct("scanned_at", "scan_id"))
    assert_same(got, tickets.REPEAT_ENTRY_ALERTS_SQL, data_dir)
    assert_same(streams.repeat_entry_alerts(spark, data_dir), tickets.REPEAT_ENTRY_ALERTS_SQL, data_dir)


def test_alert_state_is_kept_for_groups_of_tickets(spark, tmp_path):
    scans = spark.range(2000).selectExpr("id AS scan_id", "concat('T', id) AS ticket_id", "'A' AS gate", "TIMESTAMP_NTZ '2025-01-01 10:00:00' AS scanned_at")
    scans.write.parquet(str(tmp_path / "scans"))
    alerts = repeat_entries(spark.readStream.schema(scans.schema).parquet(str(tmp_path / "scans")), buckets=16)
    query = (alerts.writeStream.format("noop").option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) == 16


def test_scan_counts_resume(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    got = _run_in_two_steps(spark, streams.stream_scan_validation, data_dir, "ticket_scans", "scanned_at")
    assert_same(got, tickets.GATE_SCAN_COUNTS_SQL, data_dir)


def test_replaying_the_same_files_changes_nothing(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="stream-replay-")
    first = streams.stream_match_scoreboard(spark, data_dir, out_dir=out).collect()
    second = streams.stream_match_scoreboard(spark, data_dir, out_dir=out).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
