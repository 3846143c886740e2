"""Cleaning jobs for the match-history sources.

Rule CR: every text column loses surrounding Unicode white space; a row is kept when its
date is a real calendar date written ``yyyy-MM-dd`` not after the cutoff; results also need
both scores to read as numbers, which are truncated toward zero. Everything is one
narrow ``select``/``filter`` per table, so it pipelines into the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from touchline.functions.text import iso_date, numeric_text, strip_ws

DEFAULT_CUTOFF = dt.date(2024, 12, 31)
MATCH_KEY = ["date", "home_team", "away_team"]


def strip_strings(df: DataFrame) -> DataFrame:
    """Strip surrounding white space from every string column in one projection."""
    return df.select(*[strip_ws(f.name).alias(f.name) if isinstance(f.dataType, StringType)
                       else F.col(f.name) for f in df.schema.fields])


def _dated(df: DataFrame, cutoff: dt.date) -> DataFrame:
    stripped = strip_strings(df).withColumn("date", iso_date("date"))
    return stripped.filter(F.col("date").isNotNull() & (F.col("date") <= F.lit(cutoff)))


def clean_results(raw: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Results kept by rule CR with integer scores; repeated match keys stay."""
    df = _dated(raw, cutoff)
    home = numeric_text("home_score").try_cast("int")
    away = numeric_text("away_score").try_cast("int")
    return (df.withColumns({"home_score": home, "away_score": away})
              .filter(F.col("home_score").isNotNull() & F.col("away_score").isNotNull()))


def clean_goals(raw: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Goal rows with a valid date; a minute that is not a number becomes null."""
    df = _dated(raw, cutoff)
    return df.withColumn("minute", F.when(~F.isnan("minute"), F.col("minute")))


def clean_shootouts(raw: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Shoot-out rows with a valid date."""
    return _dated(raw, cutoff)


def decade(date_col="date"):
    """floor(year / 10) * 10 as an int."""
    return (F.floor(F.year(date_col) / 10) * 10).cast("int")


def match_features(results: DataFrame) -> DataFrame:
    """Adds decade, total_goals, goal_margin, is_draw and winner (team or ``Draw``)."""
    hs, as_ = F.col("home_score"), F.col("away_score")
    return results.withColumns({
        "decade": decade("date"),
        "total_goals": hs + as_,
        "goal_margin": F.abs(hs - as_),
        "is_draw": hs == as_,
        "winner": F.when(hs > as_, F.col("home_team")).when(as_ > hs, F.col("away_team"))
                   .otherwise(F.lit("Draw")),
    })


def dedupe_first(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """The row with the smallest ``order_col`` per key.

    Expressed as ``min(struct(order_col, ...))`` so it is a hash aggregate with a map-side
    partial step: a hot key collapses to one row per task before the shuffle, unlike a
    ``row_number`` window that would sort every row of the hot key in one task.
    """
    others = [c for c in df.columns if c not in keys and c != order_col]
    best = F.min(F.struct(order_col, *others)).alias("_best")
    return (df.groupBy(*keys).agg(best)
              .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [order_col, *others]]))


def result_links(results: DataFrame) -> DataFrame:
    """One cleaned result per exact match key, the one with the smallest row_id."""
    base = results.select("row_id", *MATCH_KEY, "home_score", "away_score", "tournament")
    return (dedupe_first(base, MATCH_KEY, "row_id")
            .select("row_id", *MATCH_KEY, "home_score", "away_score", "tournament",
                    decade("date").alias("decade")))
