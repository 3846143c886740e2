"""Hand-worked edge cases for parsing, cleaning, ranking and tiebreak rules."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from touchline.functions.checksum import barcode_checksum_hex
from touchline.functions.numeric import clip
from touchline.functions.text import money_to_euros, numeric_text, strip_ws
from touchline.operators import cleaning as C
from touchline.operators import events as EV
from touchline.operators import features as FE
from touchline.operators import history as H
from touchline.operators import profiling as Q
from touchline.operators import rosters as R
from touchline.operators import tickets as T
from touchline.operators import vectors as VEC


def _one_col(spark, values, ddl="v STRING"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_money_values(spark):
    vals = ["€1.5M", "€20k", "1,200", "€0", "", "€M", "1d", "EUR 5M", "€ 700K", None, " €3.5m "]
    got = [r[0] for r in _one_col(spark, vals).select(money_to_euros("v")).collect()]
    assert got == [1500000.0, 20000.0, 1200.0, 0.0, None, None, None, None, 700000.0, None, 3500000.0]


def test_numeric_text_rejects_java_suffixes(spark):
    vals = ["2.0", " 3 ", "1e1", "n/a", "?", "x1", "1d", "NaN", "Infinity", "-4", ".5"]
    got = [r[0] for r in _one_col(spark, vals).select(numeric_text(strip_ws("v"))).collect()]
    assert got == [2.0, 3.0, 10.0, None, None, None, None, None, None, -4.0, 0.5]


def test_strip_removes_unicode_white_space(spark):
    vals = [" Brazil\t", "　Chile\n", "Costa Rica", "   "]
    got = [r[0] for r in _one_col(spark, vals).select(strip_ws("v")).collect()]
    assert got == ["Brazil", "Chile", "Costa Rica", ""]


def test_checksum_of_empty_id_is_seed(spark):
    row = _one_col(spark, [""]).select(barcode_checksum_hex("v")).first()
    assert row[0] == "1505"


def _checksum(text: str) -> str:
    c = 5381
    for ch in text:
        c = (((c << 5) ^ (c * 31)) + ord(ch)) & 0xFFFFFFFF
    return format(c, "X")


def test_checksum_matches_definition_on_non_ascii(spark):
    # Made up for the test: ticket ids with hyphens, accents and a character outside the BMP.
    ids = ["VIP-000123", "GEN-é-42", "X-\U0001F600", "A"]
    got = [r[0] for r in _one_col(spark, ids).select(barcode_checksum_hex("v")).collect()]
    assert got == [_checksum(i) for i in ids]


def test_barcode_round_trip_and_corruption(spark):
    # Made up for the test: issued ids and damaged scans.
    tickets = spark.createDataFrame([("VIP-000123",), ("GEN-é-42",)], "ticket_id STRING")
    issued = {r.ticket_id: r.barcode for r in T.issue_barcodes(tickets).collect()}
    good = issued["VIP-000123"]
    scans = [(1, good), (2, issued["GEN-é-42"]), (3, good.replace("-", "", 1).replace("-", "")),
             (4, good[:-1] + ("0" if good[-1] != "0" else "1")), (5, good + " "), (6, good.lower()),
             (7, "VIP-000124" + good[len("VIP-000123"):]), (8, "")]
    df = spark.createDataFrame(scans, "scan_id BIGINT, barcode STRING")
    got = {r.scan_id: (r.is_valid, r.ticket_id, r.status) for r in T.validate_barcodes(df).collect()}
    assert got[1] == (True, "VIP-000123", "OK")
    assert got[2] == (True, "GEN-é-42", "OK")
    for k in range(3, 9):
        assert got[k] == (False, None, "CORRUPTED TICKET"), k


def _results(spark, rows):
    return spark.createDataFrame(rows, "row_id BIGINT, date STRING, home_team STRING, away_team STRING, "
                                 "home_score STRING, away_score STRING, tournament STRING")


def test_cleaning_rule(spark):
    # Made up for the test: raw result rows with the kinds of damage the feed carries.
    raw = _results(spark, [
        (1, "2020-01-02", " A ", "B\t", "2.0", "1", "Friendly"),
        (2, "2020-02-30", "A", "B", "1", "0", "Friendly"),
        (3, " 2021-03-04 ", "A", "B", "1e1", "-0.5", "Cup"),
        (4, "2025-01-01", "A", "B", "1", "1", "Cup"),
        (5, "2019-05-05", "A", "B", "n/a", "1", "Cup"),
        (6, "", "A", "B", "1", "1", "Cup")])
    got = {r.row_id: (r.date, r.home_team, r.away_team, r.home_score, r.away_score)
           for r in C.clean_results(raw).collect()}
    assert got == {1: (dt.date(2020, 1, 2), "A", "B", 2, 1), 3: (dt.date(2021, 3, 4), "A", "B", 10, 0)}


def test_first_link_wins_but_all_rows_aggregate(spark):
    raw = _results(spark, [(1, "2020-01-02", "A", "B", "1", "0", "Cup"),
                           (2, "2020-01-02", "A", "B", "3", "3", "Cup")])
    clean = C.clean_results(raw)
    links = C.result_links(clean).collect()
    assert [(r.row_id, r.home_score) for r in links] == [(1, 1)]
    summary = {r.team: r.matches for r in H.team_summary(H.team_matches(clean)).collect()}
    assert summary == {"A": 2, "B": 2}


def test_first_scorers_drops_unknown_minutes_and_ties(spark):
    links = spark.createDataFrame(
        [(dt.date(2020, 1, d), "A", "B", 2, 1) for d in (1, 2, 3, 4)],
        "date DATE, home_team STRING, away_team STRING, home_score INT, away_score INT")
    goals = spark.createDataFrame([
        (dt.date(2020, 1, 1), "A", "B", "A", 10.0), (dt.date(2020, 1, 1), "A", "B", "B", None),
        (dt.date(2020, 1, 2), "A", "B", "A", 5.0), (dt.date(2020, 1, 2), "A", "B", "B", 5.0),
        (dt.date(2020, 1, 3), "A", "B", "B", 7.0), (dt.date(2020, 1, 3), "A", "B", "B", 7.0),
        (dt.date(2020, 1, 4), "A", "B", "A", 3.0)],
        "date DATE, home_team STRING, away_team STRING, team STRING, minute DOUBLE")
    got = {r.date.day: (r.first_team, r.won) for r in H.first_scorers(goals, links).collect()}
    assert got == {3: ("B", False), 4: ("A", True)}


def test_era_of_only_draws_has_no_margin(spark):
    df = spark.createDataFrame([(dt.date(1931, 1, 1), 1, 1), (dt.date(1932, 1, 1), 0, 0)],
                               "date DATE, home_score INT, away_score INT")
    r = H.era_summary(df).first()
    assert (r.decade, r.matches, r.draw_rate, r.average_winning_margin) == (1930, 2, 100.0, None)


def test_upper_fence_flags_only_far_values(spark):
    df = spark.createDataFrame([(i, m) for i, m in enumerate([0, 1, 1, 2, 9])], "id INT, goal_margin INT")
    got = H.iqr_outliers(df, "goal_margin", "id").collect()
    assert [(r.id, r.fence) for r in got] == [(4, 3.5)]


def test_pct_rank_averages_ties(spark):
    df = spark.createDataFrame([(str(i), "m", v) for i, v in enumerate([1.0, 2.0, 2.0, 3.0, None])],
                               "Id STRING, match_id STRING, x DOUBLE")
    got = {r.Id: r[1] for r in FE.group_pct_ranks(df, ["x"]).collect()}
    assert got == {"0": 0.25, "1": 0.625, "2": 0.625, "3": 1.0, "4": None}


def test_clip_keeps_null(spark):
    got = [r[0] for r in _one_col(spark, [-1.0, 11.0, 5.0, None], "v DOUBLE").select(clip("v")).collect()]
    assert got == [0.0, 10.0, 5.0, None]


def test_histogram_puts_maximum_in_last_bin(spark):
    df = _one_col(spark, [0.0, 1.0, 2.0, 4.0], "v DOUBLE")
    got = {r.bin: r.rows for r in Q.histogram(df, "v", 4, "h").collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1}


def test_standardize_population_and_zero_variance(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 3.0, 5.0)], "ID INT, a DOUBLE, b DOUBLE")
    got = [r.z_a for r in VEC.standardize(df, ["a"]).orderBy("ID").collect()]
    assert got == [-1.0, 1.0]
    with pytest.raises(ValueError):
        VEC.standardize(df, ["a", "b"])
    z = VEC.standardize(df, ["a"], keep=())
    assert VEC.covariance(z, ["z_a"])[0, 0] == pytest.approx(2.0)


def test_team_strength_clamps_and_floors(spark):
    # Made up for the test: one club with out-of-range ratings and stamina.
    roster = spark.createDataFrame([
        (1, 7, "X", 0, "a", "FORWARD", 150, 10, 9, 50.0, True, 0),
        (2, 7, "X", 1, "b", "DEFENDER", 10, -5, 4, 5.0, True, 0),
        (3, 7, "X", 2, "c", "MIDFIELDER", 90, 90, 8, 100.0, False, 0)],
        "player_id BIGINT, team_id BIGINT, team STRING, slot INT, name STRING, position STRING, base_attack INT, "
        "base_defense INT, jersey_number INT, stamina DOUBLE, is_active BOOLEAN, subs_used INT")
    r = R.team_strength(roster).first()
    assert (r.attack_rating, r.defense_rating, r.stamina, r.active_players) == (50.0, 0.1, 30.0, 2)
    sub = R.recommend_substitutions(roster).first()
    assert (sub.player_out_id, sub.player_in_id, sub.reason) == (None, None, "no DEFENDER on the bench")


def test_shootout_not_decided_before_round_five(spark):
    rows = []
    eid = 0
    for rnd, (h, a) in enumerate([(True, False)] * 3 + [(False, False), (False, False)], 1):
        for team, scored in (("H", h), ("A", a)):
            eid += 1
            rows.append((eid, 1, eid, "H", "A", "SHOOTOUT_KICK", 120, team, "p", "", rnd, scored, None, None))
    df = spark.createDataFrame(rows, "event_id BIGINT, match_id BIGINT, seq INT, home_team STRING, away_team STRING, "
                               "event_type STRING, minute INT, team STRING, player STRING, outcome_text STRING, "
                               "kick_round INT, kick_scored BOOLEAN, event_time TIMESTAMP_NTZ, ingested_at TIMESTAMP_NTZ")
    r = EV.shootout_progress(df).first()
    assert (r.rounds, r.decided_round, r.home_pens, r.away_pens, r.winner) == (5, 5, 3, 0, "H")


def test_dismissal_on_second_incident_even_if_delivered_late(spark):
    rows = [(3, 1, 30, "H", "A", "INCIDENT", 60, "H", "J. Doe", "", None, None, None, None),
            (1, 1, 10, "H", "A", "INCIDENT", 20, "H", "J. Doe", "", None, None, None, None),
            (1, 1, 10, "H", "A", "INCIDENT", 20, "H", "J. Doe", "", None, None, None, None),
            (4, 1, 40, "H", "A", "INCIDENT", 70, "H", "J. Doe", "", None, None, None, None)]
    df = spark.createDataFrame(rows, "event_id BIGINT, match_id BIGINT, seq INT, home_team STRING, away_team STRING, "
                               "event_type STRING, minute INT, team STRING, player STRING, outcome_text STRING, "
                               "kick_round INT, kick_scored BOOLEAN, event_time TIMESTAMP_NTZ, ingested_at TIMESTAMP_NTZ")
    got = [(r.event_id, r.minute, r.players_left) for r in EV.dismissals(EV.dedupe_events(df)).collect()]
    assert got == [(3, 60, 10)]


def test_describe_uses_interpolated_quartiles(spark):
    df = _one_col(spark, [1.0, 2.0, 3.0, 4.0], "x DOUBLE")
    r = H.describe_columns(df, ["x"]).first()
    assert (r.q25, r.q50, r.q75) == (1.75, 2.5, 3.25)
    assert math.isclose(r.std, 1.2909944487358056)


def test_legacy_csv_reads_cp1252(spark, tmp_path):
    from touchline.sources import read_legacy_csv
    # Made up for the test: a two-row export in Windows-1252 with the euro sign and an accent.
    path = tmp_path / "players.csv"
    path.write_bytes("ID,Name,Value\n1,José,€1.5M\n2,Zoë,€500K\n".encode("cp1252"))
    rows = read_legacy_csv(spark, str(path), ["Name", "Value"]).collect()
    assert [(r.Name, r.Value) for r in rows] == [("José", "€1.5M"), ("Zoë", "€500K")]


def test_checked_join_and_max_abs_diff(spark):
    from touchline.operators.common import checked_join, max_abs_diff
    left = spark.createDataFrame([(1, 1.0), (1, 2.0)], "k INT, x DOUBLE")
    right = spark.createDataFrame([(1, 5.0), (1, 6.0)], "k INT, y DOUBLE")
    with pytest.raises(ValueError):
        checked_join(left, right, ["k"])
    a = spark.createDataFrame([(1, 1.0), (2, 2.0)], "k INT, v DOUBLE")
    b = spark.createDataFrame([(1, 1.5), (3, 2.0)], "k INT, v DOUBLE")
    r = max_abs_diff(a, b, ["k"], ["v"]).first()
    assert (r.unmatched, r.v) == (2, 0.5)
