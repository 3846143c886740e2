"""Audit jobs over the player-match rating panel before modelling.

The panel holds train and test rows in one table (``split``); the label ``player_rating``
is null on test rows. Each job reads the panel and returns one report.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import profiling as Q
from touchline.session import run_concurrently, run_folder
from touchline.sources import read_table, write_table

LABEL = "player_rating"
SPLIT = "split"
ID = "Id"
KEYS = ["player_id", "match_id"]


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_panel")


def _train(panel: DataFrame) -> DataFrame:
    return panel.filter(F.col(SPLIT) == "train")


def _labelled(panel: DataFrame) -> DataFrame:
    return _train(panel).filter(F.col(LABEL).isNotNull())


def schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train columns are the panel's; test columns are those holding a value on test rows."""
    panel = _panel(spark, data_dir)
    cols = [c for c in panel.columns if c != SPLIT]
    test_cols = Q.present_columns(panel.filter(F.col(SPLIT) == "test"), cols)
    return Q.schema_diff(cols, test_cols, spark)


def column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per panel column: type, missing and distinct values per split, and an example value."""
    return Q.column_catalog(_panel(spark, data_dir), ID, SPLIT, LABEL)


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: rows, null cells, duplicate ids and duplicate rows."""
    panel = _panel(spark, data_dir).filter(F.col(SPLIT).isin("train", "test"))
    return Q.quality_summary(panel, ID, SPLIT, LABEL)


def target_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution summary of the training label."""
    return Q.target_summary(_labelled(_panel(spark, data_dir)), LABEL)


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms of training ratings: all (40 bins) and positive (35 bins)."""
    labelled = _labelled(_panel(spark, data_dir)).select(LABEL)
    return (Q.histogram(labelled, LABEL, 40, "all")
            .unionByName(Q.histogram(labelled.filter(F.col(LABEL) > 0), LABEL, 35, "positive")))


def rating_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty smallest distinct training ratings with their counts."""
    return Q.value_counts(_labelled(_panel(spark, data_dir)), LABEL, 20)


def minutes_rating_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero minutes against zero rating on training rows, with totals."""
    labelled = _labelled(_panel(spark, data_dir))
    return Q.crosstab_margins(labelled, F.col("minutes_played") == 0, F.col(LABEL) == 0,
                              "minutes_zero", "rating_zero")


def gating_rules() -> dict:
    """The two gating laws as (condition, consequence) pairs."""
    return {
        "zero_minutes_zero_rating": (F.col("minutes_played") == 0, F.col(LABEL) == 0),
        "active_positive_rating": (F.col("minutes_played") > 0, F.col(LABEL) > 0),
    }


def zero_minutes_check(spark: SparkSession, data_dir: str, fail: bool = True) -> DataFrame:
    """Check both gating laws; raise when one is broken (unless ``fail`` is false)."""
    report = Q.check_implications(_labelled(_panel(spark, data_dir)), gating_rules()).cache()
    if fail:
        broken = report.filter(~F.col("holds")).collect()
        if broken:
            raise ValueError(f"gating rule broken: {[r.asDict() for r in broken]}")
    return report


def _numeric(panel: DataFrame) -> list[str]:
    return Q.numeric_columns(panel, exclude=[LABEL])


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirty numeric columns most correlated with the label."""
    panel = _panel(spark, data_dir)
    return Q.target_correlations(_train(panel), LABEL, _numeric(panel), 30)


def numeric_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 numeric columns whose test mean moved most from train, in train std units."""
    panel = _panel(spark, data_dir)
    return Q.numeric_shift(_train(panel), panel.filter(F.col(SPLIT) == "test"), _numeric(panel), 25)


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the hidden label file covers the test rows, with its public and private sizes."""
    panel = _panel(spark, data_dir)
    return Q.label_coverage(panel.filter(F.col(SPLIT) == "test"),
                            read_table(spark, data_dir, "rating_solution"), ID)


def player_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of player and match keys between the splits."""
    return Q.key_overlap(_panel(spark, data_dir), KEYS, SPLIT)


def category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text column: values per split, shared values and test values unseen in training."""
    panel = _panel(spark, data_dir)
    return Q.category_coverage(panel, Q.string_columns(panel, exclude=[ID, SPLIT]), SPLIT)


def rating_data_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every audit report, write each as a table, and return an index of them.

    The index has one row per report: its name, row count, where it was written and its
    content as JSON (every report is bounded by the column count, not the row count).
    """
    out_dir = out_dir or run_folder(spark, "rating_data_audit")
    reports = {
        "schema_diff": schema_diff, "column_catalog": column_catalog,
        "quality_summary": quality_summary, "target_summary": target_summary,
        "rating_histogram": rating_histogram, "rating_value_counts": rating_value_counts,
        "minutes_rating_crosstab": minutes_rating_crosstab,
        "zero_minutes_check": lambda s, d: zero_minutes_check(s, d, fail=False),
        "target_correlations": target_correlations, "numeric_shift": numeric_shift,
        "label_coverage": label_coverage, "player_key_overlap": player_key_overlap,
        "category_coverage": category_coverage,
    }
    def write(name, job):
        return name, write_table(job(spark, data_dir).coalesce(1), os.path.join(out_dir, name))

    written = run_concurrently([lambda n=n, j=j: write(n, j) for n, j in reports.items()])
    index = None
    for name, path in written:
        row = Q.report_rows(name, spark.read.parquet(path)).withColumn("path", F.lit(path))
        index = row if index is None else index.unionByName(row)
    return index.select("report", "rows", "path", "content")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

_NUMERIC = ["jersey_number", "age", "goals", "assists", "shots", "passes", "tackles", "saves",
            "minutes_played", "stamina_score", "market_value_eur", "height_cm", "xg", "pass_accuracy",
            "distance_km", "top_speed_kmh", "performance_score", "offensive_contribution",
            "defensive_contribution", "possession_impact", "pressure_resistance", "creativity_score",
            "consistency_score", "clutch_performance_score"]
_TEXT = ["player_id", "match_id", "player_name", "team", "opponent", "venue", "position"]

_ALL = ["Id", "split", *_TEXT[:2], "player_name", "team", "opponent", "venue", "position", *_NUMERIC, LABEL]

QUALITY_SUMMARY_SQL = f"""
WITH p AS (SELECT * FROM rating_panel WHERE split IN ('train', 'test'))
SELECT split, count(*) AS rows,
       sum({' + '.join(f"CAST({c} IS NULL AS BIGINT)" for c in _ALL if c != LABEL)}
           + CASE WHEN split = 'test' THEN 0 ELSE CAST(player_rating IS NULL AS BIGINT) END) AS null_cells,
       count(*) - count(DISTINCT Id) AS duplicate_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rating_panel d WHERE d.split = p.split)) AS duplicate_rows
FROM p GROUP BY split"""

TARGET_SUMMARY_SQL = """
SELECT count(player_rating) AS count, avg(player_rating) AS mean, stddev_samp(player_rating) AS std,
       min(player_rating) AS min, quantile_cont(player_rating, 0.25) AS q25,
       quantile_cont(player_rating, 0.5) AS q50, quantile_cont(player_rating, 0.75) AS q75,
       max(player_rating) AS max, count(DISTINCT player_rating) AS unique_values,
       avg(CASE WHEN player_rating = 0 THEN 1.0 ELSE 0.0 END) AS zero_rate
FROM rating_panel WHERE split = 'train' AND player_rating IS NOT NULL"""

RATING_VALUE_COUNTS_SQL = """
SELECT player_rating, count(*) AS rows FROM rating_panel
WHERE split = 'train' AND player_rating IS NOT NULL GROUP BY 1 ORDER BY 1 LIMIT 20"""

MINUTES_RATING_CROSSTAB_SQL = """
SELECT minutes_played = 0 AS minutes_zero, player_rating = 0 AS rating_zero, count(*) AS rows
FROM rating_panel WHERE split = 'train' AND player_rating IS NOT NULL
GROUP BY CUBE (minutes_played = 0, player_rating = 0)"""

ZERO_MINUTES_CHECK_SQL = """
WITH t AS (SELECT * FROM rating_panel WHERE split = 'train' AND player_rating IS NOT NULL)
SELECT 'zero_minutes_zero_rating' AS rule, count_if(minutes_played = 0) AS rows_checked,
       count_if(minutes_played = 0 AND NOT coalesce(player_rating = 0, false)) AS violations,
       count_if(minutes_played = 0 AND NOT coalesce(player_rating = 0, false)) = 0 AS holds FROM t
UNION ALL
SELECT 'active_positive_rating', count_if(minutes_played > 0),
       count_if(minutes_played > 0 AND NOT coalesce(player_rating > 0, false)),
       count_if(minutes_played > 0 AND NOT coalesce(player_rating > 0, false)) = 0 FROM t"""


def _hist_sql(name: str, bins: int, cond: str) -> str:
    return f"""
SELECT '{name}' AS histogram, CAST(b.bin AS INTEGER) AS bin, lo + (b.bin - 1) * w AS lower, lo + b.bin * w AS upper,
       (SELECT count(*) FROM v_{name} WHERE least(floor((x - lo) / w) + 1, {bins}) = b.bin) AS rows
FROM (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             (CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END
              - CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END) / {bins} AS w
      FROM v_{name}) s, range(1, {bins} + 1) b(bin)"""


RATING_HISTOGRAM_SQL = f"""
WITH v_all AS (SELECT player_rating AS x FROM rating_panel WHERE split = 'train' AND player_rating IS NOT NULL),
v_positive AS (SELECT x FROM v_all WHERE x > 0)
{_hist_sql('all', 40, '')} UNION ALL {_hist_sql('positive', 35, '')}"""


def _corr_sql(c: str) -> str:
    x = f"CAST({c} AS DOUBLE)"
    both = f"{x} IS NOT NULL AND player_rating IS NOT NULL"
    return (f"SELECT '{c}' AS feature, CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 "
            f"THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation "
            f"FROM (SELECT CASE WHEN {both} THEN {x} END AS x, CASE WHEN {both} THEN player_rating END AS y "
            f"FROM rating_panel WHERE split = 'train')")


TARGET_CORRELATIONS_SQL = f"""
WITH c AS ({' UNION ALL '.join(_corr_sql(c) for c in _NUMERIC)})
SELECT CAST(row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, feature) AS INTEGER) AS rank,
       feature, correlation FROM c ORDER BY rank LIMIT 30"""


def _shift_sql(c: str) -> str:
    return (f"SELECT '{c}' AS feature, avg(CASE WHEN split = 'train' THEN CAST({c} AS DOUBLE) END) AS train_mean, "
            f"avg(CASE WHEN split = 'test' THEN CAST({c} AS DOUBLE) END) AS test_mean, "
            f"stddev_samp(CASE WHEN split = 'train' THEN CAST({c} AS DOUBLE) END) AS train_std FROM rating_panel")


NUMERIC_SHIFT_SQL = f"""
WITH s AS ({' UNION ALL '.join(_shift_sql(c) for c in _NUMERIC)}),
d AS (SELECT *, CASE WHEN train_std > 0 THEN (test_mean - train_mean) / train_std ELSE 0 END AS smd FROM s)
SELECT CAST(row_number() OVER (ORDER BY abs(smd) DESC, feature) AS INTEGER) AS rank, feature, train_mean,
       test_mean, train_std, smd AS standardized_mean_difference, abs(smd) AS absolute_shift
FROM d ORDER BY rank LIMIT 25"""

_WS = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
       r"\x{202F}\x{205F}\x{3000}]")

LABEL_COVERAGE_SQL = f"""
WITH t AS (SELECT Id FROM rating_panel WHERE split = 'test'),
u AS (SELECT regexp_replace(Usage, '^{_WS}+|{_WS}+$', '', 'g') AS u FROM rating_solution)
SELECT (SELECT count(*) FROM t) AS test_rows, (SELECT count(DISTINCT Id) FROM t) AS distinct_test_ids,
       (SELECT count(*) FROM rating_solution) AS solution_rows,
       (SELECT count(DISTINCT Id) FROM t WHERE Id NOT IN (SELECT Id FROM rating_solution)) AS missing_labels,
       (SELECT count(DISTINCT Id) FROM rating_solution WHERE Id NOT IN (SELECT Id FROM t)) AS unknown_labels,
       (SELECT count_if(u = 'Public') FROM u) AS public_rows, (SELECT count_if(u = 'Private') FROM u) AS private_rows"""


def _overlap_sql(c: str) -> str:
    tr = f"(SELECT DISTINCT {c} AS v FROM rating_panel WHERE split = 'train' AND {c} IS NOT NULL)"
    te = f"(SELECT DISTINCT {c} AS v FROM rating_panel WHERE split = 'test' AND {c} IS NOT NULL)"
    return (f"SELECT '{c}' AS c, (SELECT count(*) FROM {tr}) AS train_distinct, (SELECT count(*) FROM {te}) AS test_distinct, "
            f"(SELECT count(*) FROM {tr} a JOIN {te} b USING (v)) AS shared")


PLAYER_KEY_OVERLAP_SQL = f"""
WITH o AS ({' UNION ALL '.join(_overlap_sql(c) for c in KEYS)})
SELECT c AS key_column, train_distinct, test_distinct, shared, train_distinct - shared AS train_only,
       test_distinct - shared AS test_only, shared = 0 AS disjoint, test_distinct - shared = 0 AS test_subset FROM o"""

CATEGORY_COVERAGE_SQL = f"""
WITH o AS ({' UNION ALL '.join(_overlap_sql(c) for c in _TEXT)})
SELECT c AS "column", train_distinct, test_distinct, shared, test_distinct - shared AS unseen_in_test FROM o"""

