"""Player scouting jobs: value cleaning, pool, PCA and four-metric similarity search."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import similarity as S
from touchline.operators import vectors as V
from touchline.session import run_concurrently, run_folder
from touchline.sources import SCHEMAS, read_legacy_csv, read_table, write_summary, write_table


def _pool(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.player_pool(read_table(spark, data_dir, "players"))


def normalize_player_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market value text of every player as euros."""
    return V.normalize_money(read_table(spark, data_dir, "players"))


def player_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete-case player pool used by PCA and similarity search."""
    return _pool(spark, data_dir)


def find_target_player(spark: SparkSession, data_dir: str, target_name: str | None = None) -> DataFrame:
    """The single pool player with the target name (fails unless exactly one)."""
    pool = _pool(spark, data_dir)
    name = target_name if target_name is not None else S.default_target_name(pool)
    row = S.find_target(pool, name)
    return pool.filter(F.col("ID") == F.lit(row["ID"])).select("ID", "Name", "Age", "Position")


def standardize_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-scores of the nine scouting features."""
    return V.standardize(_pool(spark, data_dir), V.FEATURES)


def feature_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population std of each raw feature, largest spread first."""
    return V.feature_scales(_pool(spark, data_dir), V.FEATURES)


def covariance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Covariance of the standardized features as 81 (row, column) entries."""
    pool = _pool(spark, data_dir)
    z = V.standardize(pool, V.FEATURES, keep=())
    c = V.covariance(z, [f"z_{f}" for f in V.FEATURES])
    return V.matrix_frame(spark, c, V.FEATURES)


def _pca(spark: SparkSession, data_dir: str):
    pool = _pool(spark, data_dir)
    return pool, V.pca_fit(pool, V.FEATURES)


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eigenvalues with explained and cumulative variance of all components."""
    _, model = _pca(spark, data_dir)
    return spark.createDataFrame(model.variance_rows(), "component STRING, eigenvalue DOUBLE, "
                                 "explained_variance DOUBLE, cumulative_variance DOUBLE")


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loadings of all components, each signed so its largest loading is positive."""
    _, model = _pca(spark, data_dir)
    return spark.createDataFrame(model.loading_rows(), "component STRING, feature STRING, loading DOUBLE")


def player_pca_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read, clean, standardize, decompose; write scores, the variance table and a summary."""
    out_dir = out_dir or run_folder(spark, "player_pca_report")
    pool, model = _pca(spark, data_dir)
    scores = V.pca_project(pool, model, 2, keep=("ID", "Name", "Position"))
    write_table(scores, os.path.join(out_dir, "scores"))
    variance = spark.createDataFrame(model.variance_rows(), "component STRING, eigenvalue DOUBLE, "
                                     "explained_variance DOUBLE, cumulative_variance DOUBLE")
    write_table(variance.coalesce(1), os.path.join(out_dir, "variance"))
    write_summary(spark, {
        "pool_size": model.n,
        "explained_variance_ratio": [float(v) for v in model.explained],
        "loadings": {f"PC{k + 1}": {f: float(model.components[i, k]) for i, f in enumerate(model.features)}
                     for k in range(2)},
    }, os.path.join(out_dir, "summary"))
    return spark.read.parquet(os.path.join(out_dir, "scores"))


def player_archetypes(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 8) -> DataFrame:
    """Group the pool into ``k`` playing styles by the z-scores of the nine features.

    Also writes the table ``profiles``: size, mean features in original units and most common
    position of every archetype.
    """
    out_dir = out_dir or run_folder(spark, "player_archetypes")
    pool = _pool(spark, data_dir)
    grouped = V.group_alike(V.standardize(pool, V.FEATURES), [f"z_{f}" for f in V.FEATURES], k)
    players = spark.read.parquet(write_table(grouped, os.path.join(out_dir, "players")))
    profiled = pool.join(players, "ID").groupBy("archetype").agg(
        F.count("*").alias("size"), F.mode("Position", deterministic=True).alias("position"), *[F.avg(f).alias(f) for f in V.FEATURES])
    write_table(profiled, os.path.join(out_dir, "profiles"))
    return players


def import_legacy_players(spark: SparkSession, export: str, out_dir: str | None = None) -> DataFrame:
    """Clean a Windows-1252 export of the player catalogue into the player pool and write it as a table.

    ``export`` is a comma-separated file, or a folder of them, with a header line. Quoted fields may
    hold line breaks, so each file is read by one task. Empty fields are null.
    """
    out_dir = out_dir or run_folder(spark, "legacy_player_import")
    pool = V.player_pool(read_legacy_csv(spark, export, schema=SCHEMAS["players"]))
    return spark.read.parquet(write_table(pool, os.path.join(out_dir, "pool")))


class ScoutingRun:
    """Shared state of one scouting run: pool, target, moments and score tables.

    The pool is one row per player with nine features, so it is cached once per run; the
    derived tables are built once and reused by every output of the run.
    """

    def __init__(self, spark: SparkSession, data_dir: str, target_name: str | None = None):
        self.spark = spark
        self.pool = _pool(spark, data_dir).cache()
        self.target_name = target_name if target_name is not None else S.default_target_name(self.pool)
        self.target = S.find_target(self.pool, self.target_name)
        self.target_id = self.target["ID"]
        self.moments = V.moments(self.pool, V.FEATURES)
        V.check_variance(self.moments, V.FEATURES)
        raw_t = [float(self.target[f]) for f in V.FEATURES]
        z_t = [(self.target[f] - self.moments.mean[f]) / self.moments.std_pop[f] for f in V.FEATURES]
        z = self.pool.select("ID", *V.z_columns(self.moments, V.FEATURES))
        self.vectors = {"Raw": (self.pool, V.FEATURES, raw_t),
                        "Standardized": (z, [f"z_{f}" for f in V.FEATURES], z_t)}
        self._memo: dict = {}

    def _once(self, key: str, build):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def scores(self) -> DataFrame:
        return self._once("scores", lambda: S.similarity_scores(self.vectors, self.target_id).cache())

    def top_lists(self, k: int = 5) -> DataFrame:
        def build():
            top = S.top_k(self.scores(), k)
            attrs = self.pool.select("ID", "Name", "Age", "Nationality", "Club", "Position", "Value")
            return (top.join(attrs, "ID").select("Experiment", "Metric", "Rank", "ID", "Name", "Age",
                                                 "Nationality", "Club", "Position", "Value", "Score")
                    .cache())
        return self._once(f"top{k}", build)

    def ranks(self) -> DataFrame:
        def build():
            std = self.scores().filter(F.col("Experiment") == "Standardized").drop("Experiment")
            return S.complete_ranks(std, self.target_id).cache()
        return self._once("ranks", build)

    def shortlist(self, k: int = 5) -> DataFrame:
        return self._once(f"short{k}", lambda: S.consensus_shortlist(
            self.ranks(), self.pool, self.target_id, self.target["Age"], k).cache())

    def pca(self) -> V.PCAModel:
        return self._once("pca", lambda: V.pca_fit(self.pool, V.FEATURES, m=self.moments))

    def shortlist_with_pca(self, k: int = 5) -> DataFrame:
        def build():
            model = self.pca()
            t1, t2 = model.project_values({f: self.target[f] for f in V.FEATURES}, 2)
            pcs = V.pca_project(self.pool, model, 2)
            out = self.shortlist(k).join(pcs, "ID")
            return out.withColumn("pca_distance",
                                  F.hypot(F.col("PC1") - F.lit(t1), F.col("PC2") - F.lit(t2))).cache()
        return self._once(f"shortpca{k}", build)

    def release(self) -> None:
        for v in self._memo.values():
            if isinstance(v, DataFrame):
                v.unpersist()
        self.pool.unpersist()


def _finish(run: ScoutingRun, df: DataFrame, job: str) -> DataFrame:
    """Write a run's result to its folder, release the run's caches, return the written table."""
    path = write_table(df, os.path.join(run_folder(run.spark, job), "result"))
    run.release()
    return run.spark.read.parquet(path)


def similarity_scores(spark: SparkSession, data_dir: str, target_name: str | None = None) -> DataFrame:
    """Every pool player scored against the target under four metrics, raw and standardized."""
    run = ScoutingRun(spark, data_dir, target_name)
    return _finish(run, run.scores(), "similarity_scores")


def complete_ranks(spark: SparkSession, data_dir: str, target_name: str | None = None) -> DataFrame:
    """Full-pool rank of every player per metric on standardized features."""
    run = ScoutingRun(spark, data_dir, target_name)
    return _finish(run, run.ranks(), "complete_ranks")


def consensus_shortlist(spark: SparkSession, data_dir: str, target_name: str | None = None) -> DataFrame:
    """Five players no older than the target with the best mean rank over four metrics."""
    run = ScoutingRun(spark, data_dir, target_name)
    return _finish(run, run.shortlist(), "consensus_shortlist")


def shortlist_pca_distance(spark: SparkSession, data_dir: str, target_name: str | None = None) -> DataFrame:
    """The shortlist on the first two components with its distance to the target."""
    run = ScoutingRun(spark, data_dir, target_name)
    out = run.shortlist_with_pca().select("Recommendation", "ID", "PC1", "PC2", "pca_distance")
    return _finish(run, out, "shortlist_pca_distance")


def topk_overlap(spark: SparkSession, data_dir: str, target_name: str | None = None) -> DataFrame:
    """Shared players between the top-five lists of every pair of metrics."""
    run = ScoutingRun(spark, data_dir, target_name)
    return _finish(run, S.topk_overlap(run.top_lists()), "topk_overlap")


def _summary_frame(run: ScoutingRun, top: DataFrame | None = None,
                   short: DataFrame | None = None) -> DataFrame:
    """One row of nested columns: pool size, feature scales, top lists, overlap, shortlist.

    Every nested list is bounded (9 features, 40 top rows, 32 pairs, 5 picks).
    """
    def nested(df: DataFrame, name: str, order: list[str]) -> DataFrame:
        return df.agg(F.array_sort(F.collect_list(F.struct(*order, *[c for c in df.columns
                                                                    if c not in order]))).alias(name))
    scales = nested(V.feature_scales(run.pool, V.FEATURES), "feature_scales", ["rank"])
    top = top if top is not None else run.top_lists()
    lists = nested(top, "top_lists", ["Experiment", "Metric", "Rank"])
    overlap = nested(S.topk_overlap(top), "overlap", ["Experiment", "metric_a", "metric_b"])
    short = nested(short if short is not None else run.shortlist_with_pca(), "shortlist", ["Recommendation"])
    size = run.pool.agg(F.count(F.lit(1)).alias("pool_size"))
    return (size.crossJoin(scales).crossJoin(lists).crossJoin(overlap).crossJoin(short)
            .select(F.lit(run.target_name).alias("target"), "*"))


def scouting_summary(spark: SparkSession, data_dir: str, target_name: str | None = None) -> DataFrame:
    """One nested row summarising a scouting run."""
    run = ScoutingRun(spark, data_dir, target_name)
    return _finish(run, _summary_frame(run), "scouting_summary")


def player_similarity_search(spark: SparkSession, data_dir: str, target_name: str | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """Top five per metric on raw and standardized features; writes lists, shortlist, summary."""
    out_dir = out_dir or run_folder(spark, "player_similarity_search")
    run = ScoutingRun(spark, data_dir, target_name)
    run_concurrently([
        lambda: write_table(run.top_lists().coalesce(1), os.path.join(out_dir, "top_lists"),
                            partition_by=["Experiment"]),
        lambda: write_table(run.shortlist_with_pca().coalesce(1), os.path.join(out_dir, "shortlist"))])
    top = spark.read.parquet(os.path.join(out_dir, "top_lists"))
    short = spark.read.parquet(os.path.join(out_dir, "shortlist"))
    _summary_frame(run, top, short).coalesce(1).write.mode("overwrite").json(os.path.join(out_dir, "summary"))
    run.release()
    return top.select(
        "Experiment", "Metric", "Rank", "ID", "Name", "Age", "Nationality", "Club", "Position",
        "Value", "Score")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB). The scouting target is the default one: the pool player with the
# smallest ID whose name is unique in the pool.

_WS = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
       r"\x{202F}\x{205F}\x{3000}]")
_NUM = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


_VALUE_CTE = f"""
v1 AS (SELECT *, replace(replace({_strip('Value')}, '€', ''), ',', '') AS t FROM players),
v2 AS (SELECT *, upper(right(t, 1)) AS last FROM v1),
v3 AS (SELECT *, CASE WHEN last IN ('K', 'M', 'B') THEN left(t, length(t) - 1) ELSE t END AS body,
              CASE last WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9 ELSE 1 END AS factor
       FROM v2),
valued AS (SELECT *, CASE WHEN length(t) > 0 AND regexp_full_match({_strip('body')}, '{_NUM}')
                          THEN CAST({_strip('body')} AS DOUBLE) * factor END AS value_eur FROM v3)"""

_FEATS = ["Finishing", "ShortPassing", "Dribbling", "SprintSpeed", "Strength", "Stamina",
          "Interceptions", "StandingTackle", "Value"]

_POOL_CTE = f"""{_VALUE_CTE},
pool AS (
  SELECT ID, Name, Age, Nationality, Club, Position, value_eur AS Value, Finishing, ShortPassing,
         Dribbling, SprintSpeed, Strength, Stamina, Interceptions, StandingTackle
  FROM valued
  WHERE Name IS NOT NULL AND Position IS NOT NULL AND value_eur IS NOT NULL
    AND {' AND '.join(f'{f} IS NOT NULL' for f in _FEATS[:-1])}),
stats AS (SELECT {', '.join(f'avg({f}) AS m_{f}, stddev_pop({f}) AS s_{f}' for f in _FEATS)} FROM pool),
z AS (SELECT pool.*, {', '.join(f'({f} - m_{f}) / s_{f} AS z_{f}' for f in _FEATS)} FROM pool, stats)"""

NORMALIZE_PLAYER_VALUES_SQL = f"WITH {_VALUE_CTE} SELECT ID, value_eur FROM valued"

PLAYER_POOL_SQL = f"WITH {_POOL_CTE} SELECT * FROM pool"

STANDARDIZE_PLAYERS_SQL = f"WITH {_POOL_CTE} SELECT ID, {', '.join(f'z_{f}' for f in _FEATS)} FROM z"

FEATURE_SCALES_SQL = f"""WITH {_POOL_CTE},
s AS ({' UNION ALL '.join(f"SELECT '{f}' AS feature, avg({f}) AS mean, stddev_pop({f}) AS std_pop FROM pool" for f in _FEATS)})
SELECT feature, mean, std_pop, CAST(row_number() OVER (ORDER BY std_pop DESC, feature) AS INTEGER) AS rank FROM s"""

COVARIANCE_MATRIX_SQL = f"""WITH {_POOL_CTE}
{' UNION ALL '.join(f"SELECT '{a}' AS row_feature, '{b}' AS col_feature, sum(z_{a} * z_{b}) / (count(*) - 1) AS covariance FROM z" for a in _FEATS for b in _FEATS)}"""

_TARGET_CTE = f"""{_POOL_CTE},
tname AS (SELECT Name FROM pool GROUP BY Name HAVING count(*) = 1 ORDER BY min(ID) LIMIT 1),
target AS (SELECT z.* FROM z JOIN tname USING (Name))"""

FIND_TARGET_PLAYER_SQL = f"WITH {_TARGET_CTE} SELECT ID, Name, Age, Position FROM target"


def _metric_sql(prefix: str) -> str:
    x = [f"p.{prefix}{f}" for f in _FEATS]
    t = [f"t.{prefix}{f}" for f in _FEATS]
    dot = " + ".join(f"{a} * {b}" for a, b in zip(x, t))
    nx = "sqrt(" + " + ".join(f"{a} * {a}" for a in x) + ")"
    nt = "sqrt(" + " + ".join(f"{b} * {b}" for b in t) + ")"
    mx = "(" + " + ".join(x) + ") / 9.0"
    mt = "(" + " + ".join(t) + ") / 9.0"
    dotc = " + ".join(f"({a} - {mx}) * ({b} - {mt})" for a, b in zip(x, t))
    nxc = "sqrt(" + " + ".join(f"({a} - {mx}) * ({a} - {mx})" for a in x) + ")"
    ntc = "sqrt(" + " + ".join(f"({b} - {mt}) * ({b} - {mt})" for b in t) + ")"
    return f"""
  CASE WHEN {nx} <> 0 AND {nt} <> 0 THEN ({dot}) / ({nx} * {nt}) END AS Cosine,
  sqrt({' + '.join(f'({a} - {b}) * ({a} - {b})' for a, b in zip(x, t))}) AS Euclidean,
  {' + '.join(f'abs({a} - {b})' for a, b in zip(x, t))} AS Manhattan,
  CASE WHEN {nxc} <> 0 AND {ntc} <> 0 THEN ({dotc}) / ({nxc} * {ntc}) END AS Pearson"""


_SCORES_CTE = f"""{_TARGET_CTE},
wide AS (
  SELECT 'Raw' AS Experiment, p.ID, {_metric_sql('')} FROM z p, target t WHERE p.ID <> t.ID
  UNION ALL
  SELECT 'Standardized', p.ID, {_metric_sql('z_')} FROM z p, target t WHERE p.ID <> t.ID),
scores AS (UNPIVOT wide ON Cosine, Euclidean, Manhattan, Pearson INTO NAME Metric VALUE Score),
ordered AS (
  SELECT *, CASE WHEN Metric IN ('Cosine', 'Pearson') THEN -Score ELSE Score END AS k,
            CASE WHEN Metric IN ('Cosine', 'Pearson') THEN -ID ELSE ID END AS tie
  FROM scores)"""

SIMILARITY_SCORES_SQL = f"WITH {_SCORES_CTE} SELECT Experiment, Metric, ID, Score FROM scores"

_TOP_CTE = f"""{_SCORES_CTE},
top AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY Experiment, Metric ORDER BY k, tie) AS Rank
    FROM ordered WHERE Score IS NOT NULL) WHERE Rank <= 5)"""

PLAYER_SIMILARITY_SEARCH_SQL = f"""WITH {_TOP_CTE}
SELECT Experiment, Metric, CAST(Rank AS INTEGER) AS Rank, top.ID, Name, Age, Nationality, Club, Position,
       Value, Score
FROM top JOIN pool USING (ID)"""

TOPK_OVERLAP_SQL = f"""WITH {_TOP_CTE},
grid AS (SELECT e.Experiment, a.m AS metric_a, b.m AS metric_b
         FROM (VALUES ('Raw'), ('Standardized')) e(Experiment),
              (VALUES ('Cosine'), ('Euclidean'), ('Manhattan'), ('Pearson')) a(m),
              (VALUES ('Cosine'), ('Euclidean'), ('Manhattan'), ('Pearson')) b(m)),
pairs AS (SELECT a.Experiment, a.Metric AS metric_a, b.Metric AS metric_b, count(*) AS n
          FROM top a JOIN top b ON a.Experiment = b.Experiment AND a.ID = b.ID GROUP BY ALL)
SELECT g.Experiment, g.metric_a, g.metric_b, CAST(coalesce(n, 0) AS INTEGER) AS overlap
FROM grid g LEFT JOIN pairs p USING (Experiment, metric_a, metric_b)"""

_RANKS_CTE = f"""{_SCORES_CTE},
std AS (SELECT * FROM ordered WHERE Experiment = 'Standardized'),
ranks AS (
  SELECT Metric, ID, CAST(row_number() OVER (PARTITION BY Metric ORDER BY Score IS NULL, k, tie) AS INTEGER) AS rank
  FROM std
  UNION ALL
  SELECT m.Metric, t.ID, CAST((SELECT count(*) FROM pool) AS INTEGER)
  FROM (SELECT DISTINCT Metric FROM std) m, target t)"""

COMPLETE_RANKS_SQL = f"WITH {_RANKS_CTE} SELECT Metric, ID, rank FROM ranks"

CONSENSUS_SHORTLIST_SQL = f"""WITH {_RANKS_CTE},
rank_wide AS (
  SELECT ID, max(CASE WHEN Metric = 'Cosine' THEN rank END) AS cosine_rank,
         max(CASE WHEN Metric = 'Euclidean' THEN rank END) AS euclidean_rank,
         max(CASE WHEN Metric = 'Manhattan' THEN rank END) AS manhattan_rank,
         max(CASE WHEN Metric = 'Pearson' THEN rank END) AS pearson_rank
  FROM ranks GROUP BY ID),
elig AS (
  SELECT p.*, (cosine_rank + euclidean_rank + manhattan_rank + pearson_rank) / 4.0 AS mean_rank,
         cosine_rank, euclidean_rank, manhattan_rank, pearson_rank
  FROM pool p JOIN rank_wide USING (ID), target t
  WHERE p.Age IS NOT NULL AND t.Age IS NOT NULL AND p.Age <= t.Age AND p.ID <> t.ID)
SELECT CAST(row_number() OVER (ORDER BY mean_rank, ID) AS INTEGER) AS Recommendation, ID, Name, Age,
       Nationality, Club, Position, Value, mean_rank, cosine_rank, euclidean_rank, manhattan_rank,
       pearson_rank
FROM elig ORDER BY mean_rank, ID LIMIT 5"""
