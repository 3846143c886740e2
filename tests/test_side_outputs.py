"""Jobs write the tables and reports they promise besides their returned result."""

from __future__ import annotations

import os
import tempfile

import pytest

from touchline.plans import history
from touchline.sources import SCHEMAS
from touchline.sources.tables import read_summary


def _written_plans(monkeypatch, module):
    """The physical plan of every table that jobs of ``module`` write from now on, by table name."""
    plans, write = {}, module.write_table

    def written(df, path, *args, **kwargs):
        plans[os.path.basename(path)] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, path, *args, **kwargs)

    monkeypatch.setattr(module, "write_table", written)
    return plans


@pytest.fixture
def small_broadcasts(spark):
    """Only tables of less than 5 kB are broadcast."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "5000")
    yield
    spark.conf.set(setting, before)


def test_clean_match_history_writes_tables_and_counts(spark, data_root):
    out = tempfile.mkdtemp(prefix="clean-")
    history.clean_match_history(spark, os.path.join(data_root, "odd"), out_dir=out)
    for name in ("results", "goalscorers", "shootouts", "row_counts"):
        assert os.path.isdir(os.path.join(out, name)), name
    counts = {r.table_name: r for r in spark.read.parquet(os.path.join(out, "row_counts")).collect()}
    assert set(counts) == {"results", "goalscorers", "shootouts"}
    assert all(r.raw_rows >= r.clean_rows >= r.unique_matches for r in counts.values())


def test_outlier_and_shootout_reports(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="reports-")
    flagged = history.margin_outliers(spark, data_dir, out_dir=out).count()
    report = read_summary(spark, os.path.join(out, "summary"))
    assert report["flagged"] == flagged and 0 <= report["flagged_share"] <= 1
    out2 = tempfile.mkdtemp(prefix="reports-")
    history.shootouts_by_tournament(spark, data_dir, out_dir=out2)
    assert read_summary(spark, os.path.join(out2, "summary"))["unmatched_shootouts"] >= 0


def test_relinked_goals_keep_everything_but_their_key(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    orphans = history.relink_orphan_records(spark, folder, str(tmp_path)).where("source = 'goalscorers'")
    before, after = history._goals(spark, folder), spark.read.parquet(str(tmp_path / "goalscorers"))
    rest = [c for c in before.columns if c not in ("date", "home_team", "away_team")]
    assert after.columns == before.columns and after.select(rest).exceptAll(before.select(rest)).count() == 0
    assert after.count() == before.count()
    moved = orphans.where("candidates = 1").agg({"records": "sum"}).first()[0] or 0
    assert moved > 0 and after.exceptAll(before).count() == moved


def test_goals_stay_in_place_while_the_few_unmatched_are_found(spark, data_root, tmp_path, monkeypatch, small_broadcasts):
    plans = _written_plans(monkeypatch, history)
    history.score_reconciliation(spark, os.path.join(data_root, "sf0.01"), str(tmp_path))
    assert "Exchange hashpartitioning" not in plans["unmatched_goals"]
    assert spark.read.parquet(str(tmp_path / "unmatched_goals")).count() > 0


def test_reconciliation_of_repeated_reports_and_unmatched_goals(spark, tmp_path):
    """Made-up matches: several reports of one match, absent teams, goals without a result and goals listed twice."""
    day = "2020-01-01"
    results = [(1, "A", "B", "1", "0"), (2, "A", "B", "2", "1"), (3, "A", "B", "2", "1"), (4, "A", "B", "0", "0"), (5, "C", "D", "0", "0"),
               (6, "E", "F", "3", "0"), (7, None, "B", "1", "0"), (8, "G", "H", "1", "1")]
    goals = [("A", "B", "A", "x"), ("A", "B", "A", "x"), ("A", "B", "B", "y"), ("G", "H", "G", "z"), ("B", "A", "A", "x"), ("B", "A", "A", "x"), (None, "B", "B", "y"), ("A", None, None, None)]
    tables = {"results": spark.createDataFrame([(i, day, h, a, hs, as_, "Cup", "", "", False) for i, h, a, hs, as_ in results], SCHEMAS["results"]),
              "goalscorers": spark.createDataFrame([(day, h, a, t, s, 5.0, None, None) for h, a, t, s in goals], SCHEMAS["goalscorers"])}
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    got = history.score_reconciliation(spark, str(tmp_path), str(tmp_path / "out"))
    assert {tuple(r)[1:] for r in got.collect()} == {
        ("A", "B", 4, 2, 1, 2, "confirmed"), ("C", "D", 1, 0, 0, 5, "confirmed"), ("E", "F", 1, 0, 0, None, "no goals listed"), ("G", "H", 1, 1, 0, None, "mismatch")}
    unmatched = spark.read.parquet(str(tmp_path / "out" / "unmatched_goals"))
    assert unmatched.columns == tables["goalscorers"].columns
    assert sorted(map(str, (tuple(r)[1:5] for r in unmatched.collect()))) == sorted(map(str, goals[4:]))
