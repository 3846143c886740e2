"""Profiling and data-quality reports over a labelled panel split into train and test.

Per-column reports unpivot the panel into (split, column, value) rows and aggregate once, so
adding columns adds rows rather than distinct-aggregate branches; map-side partial
aggregation collapses repeated values before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from touchline.operators.common import ranked


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (IntegerType, LongType, DoubleType)) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, StringType) and f.name not in exclude]


def _long_values(df: DataFrame, cols: Sequence[str], split_col: str) -> DataFrame:
    """(split, column, value as text) for every cell of ``cols``."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                      for c in cols])
    return df.select(split_col, F.inline(cells))


def schema_diff(train_cols: Sequence[str], test_cols: Sequence[str], spark) -> DataFrame:
    """Columns on one side only, with positions, plus whether the shared order agrees."""
    shared_train = [c for c in train_cols if c in test_cols]
    shared_test = [c for c in test_cols if c in train_cols]
    agrees = shared_train == shared_test
    names = list(dict.fromkeys([*train_cols, *test_cols]))
    rows = [(c, c in train_cols, c in test_cols,
             train_cols.index(c) if c in train_cols else None,
             test_cols.index(c) if c in test_cols else None, agrees) for c in names]
    return spark.createDataFrame(rows, "column STRING, in_train BOOLEAN, in_test BOOLEAN, "
                                 "train_position INT, test_position INT, order_agrees BOOLEAN")


def present_columns(df: DataFrame, cols: Sequence[str]) -> list[str]:
    """Columns holding at least one non-null value (one aggregation)."""
    row = df.agg(*[F.count(c).alias(c) for c in cols]).first()
    return [c for c in cols if row[c] > 0]


def column_catalog(df: DataFrame, id_col: str = "Id", split_col: str = "split",
                   label: str = "player_rating", train: str = "train", test: str = "test") -> DataFrame:
    """Per column: type, nulls and distinct values (null counted as one) per split, example."""
    cols = [c for c in df.columns if c != split_col]
    dtypes = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    per_value = (_long_values(df.filter(F.col(split_col).isin(train, test)), cols, split_col)
                 .groupBy(split_col, "column", "value").agg(F.count(F.lit(1)).alias("n")))
    per_col = per_value.groupBy("column").agg(*[
        F.sum(F.when((F.col(split_col) == s) & F.col("value").isNull(), F.col("n")).otherwise(0))
        .cast("long").alias(f"{s}_missing") for s in (train, test)], *[
        F.count_if(F.col(split_col) == s).alias(f"{s}_unique") for s in (train, test)])
    first = df.filter(F.col(split_col) == train).agg(F.min(F.struct(id_col, *[c for c in cols if c != id_col])).alias("r"))
    examples = first.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"r.{c}").cast("string").alias("example")) for c in cols])))
    meta = df.sparkSession.createDataFrame([(c, dtypes[c]) for c in cols], "column STRING, dtype STRING")
    out = meta.join(per_col, "column", "left").join(examples, "column", "left")
    is_label = F.col("column") == F.lit(label)
    return out.select(
        "column", "dtype",
        F.coalesce(F.col(f"{train}_missing"), F.lit(0)).alias("train_missing"),
        F.when(~is_label, F.coalesce(F.col(f"{test}_missing"), F.lit(0))).cast("long").alias("test_missing"),
        F.coalesce(F.col(f"{train}_unique"), F.lit(0)).cast("long").alias("train_unique"),
        F.when(~is_label, F.coalesce(F.col(f"{test}_unique"), F.lit(0))).cast("long").alias("test_unique"),
        "example")


def quality_summary(df: DataFrame, id_col: str = "Id", split_col: str = "split",
                    label: str = "player_rating", test: str = "test") -> DataFrame:
    """Rows, null cells (label excluded on test rows), duplicate ids and duplicate rows per split."""
    cols = df.columns
    nulls = sum((F.when(~((F.col(split_col) == test) & F.lit(c == label)), F.col(c).isNull())
                 .otherwise(False).cast("long") for c in cols), F.lit(0).cast("long"))
    base = df.groupBy(split_col).agg(F.count(F.lit(1)).alias("rows"), F.sum(nulls).alias("null_cells"))
    ids = (df.groupBy(split_col, id_col).agg(F.count(F.lit(1)).alias("n"))
           .groupBy(split_col).agg(F.sum(F.col("n") - 1).alias("duplicate_ids")))
    dups = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
            .groupBy(split_col).agg(F.sum(F.col("n") - 1).alias("duplicate_rows")))
    return (base.join(ids, split_col).join(dups, split_col)
            .select(split_col, "rows", "null_cells", "duplicate_ids", "duplicate_rows"))


def target_summary(values: DataFrame, col: str) -> DataFrame:
    x = F.col(col)
    q = F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return values.filter(x.isNotNull()).agg(
        F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"), q[0].alias("q25"), q[1].alias("q50"), q[2].alias("q75"),
        F.max(x).alias("max"), F.count_distinct(x).alias("unique_values"),
        F.avg((x == 0).cast("double")).alias("zero_rate"))


def histogram(values: DataFrame, col: str, bins: int, name: str) -> DataFrame:
    """Equal-width bins over [min, max] (max in the last bin), empty bins included."""
    x = F.col(col).cast("double")
    stats = values.agg(F.min(x).alias("lo0"), F.max(x).alias("hi0")).filter(F.col("lo0").isNotNull())
    stats = stats.select(
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
    stats = stats.withColumn("width", (F.col("hi") - F.col("lo")) / bins)
    binned = (values.crossJoin(F.broadcast(stats))
              .select(F.least(F.floor((x - F.col("lo")) / F.col("width")) + 1, F.lit(bins))
                      .cast("int").alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("rows")))
    grid = stats.select("lo", "width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(binned, "bin", "left")
            .select(F.lit(name).alias("histogram"), "bin",
                    (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
                    (F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def value_counts(values: DataFrame, col: str, n: int = 20) -> DataFrame:
    """Frequencies of the n smallest values, ordered by value (not by count)."""
    return (values.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(col).limit(n))


def crosstab_margins(df: DataFrame, row: Column, col: Column, row_name: str, col_name: str) -> DataFrame:
    """Contingency counts with row, column and grand totals (null marks a total) via CUBE."""
    return df.cube(row.alias(row_name), col.alias(col_name)).agg(F.count(F.lit(1)).alias("rows"))


def check_implications(df: DataFrame, rules: dict[str, tuple[Column, Column]]) -> DataFrame:
    """Per rule (condition, consequence): rows where the condition holds and violations."""
    aggs = []
    for name, (cond, cons) in rules.items():
        aggs.append(F.struct(F.lit(name).alias("rule"), F.count_if(cond).alias("rows_checked"),
                             F.count_if(cond & ~F.coalesce(cons, F.lit(False))).alias("violations"))
                    .alias(name))
    return (df.agg(*aggs).select(F.inline(F.array(*[F.col(n) for n in rules])))
            .withColumn("holds", F.col("violations") == 0))


def target_correlations(df: DataFrame, target: str, features: Sequence[str], k: int = 30) -> DataFrame:
    """Pearson r over pairwise non-null rows; null for a constant side or < 2 rows."""
    y = F.col(target)
    aggs = []
    for c in features:
        x = F.col(c).cast("double")
        both = x.isNotNull() & y.isNotNull()
        xs, ys = F.when(both, x), F.when(both, y)
        r = F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))
        aggs.append(F.struct(F.lit(c).alias("feature"), r.alias("correlation")).alias(c))
    long = df.agg(*aggs).select(F.inline(F.array(*[F.col(c) for c in features])))
    return ranked(long, [F.desc_nulls_last(F.abs("correlation")), F.asc("feature")], k)


def numeric_shift(train: DataFrame, test: DataFrame, features: Sequence[str], k: int = 25) -> DataFrame:
    """Standardized mean difference of test against train per feature, largest first."""
    def moments(df, with_std):
        aggs = []
        for c in features:
            fields = [F.lit(c).alias("feature"), F.avg(F.col(c).cast("double")).alias("mean")]
            if with_std:
                fields.append(F.stddev_samp(F.col(c).cast("double")).alias("std"))
            aggs.append(F.struct(*fields).alias(c))
        return df.agg(*aggs).select(F.inline(F.array(*[F.col(c) for c in features])))
    tr = moments(train, True).withColumnsRenamed({"mean": "train_mean", "std": "train_std"})
    te = moments(test, False).withColumnRenamed("mean", "test_mean")
    out = tr.join(te, "feature").withColumn(
        "standardized_mean_difference",
        F.when(F.col("train_std") > 0, (F.col("test_mean") - F.col("train_mean")) / F.col("train_std"))
        .otherwise(F.lit(0.0)))
    out = out.withColumn("absolute_shift", F.abs("standardized_mean_difference"))
    return ranked(out, [F.desc("absolute_shift"), F.asc("feature")], k).select(
        "rank", "feature", "train_mean", "test_mean", "train_std", "standardized_mean_difference",
        "absolute_shift")


def label_coverage(test: DataFrame, labels: DataFrame, id_col: str = "Id", usage_col: str = "Usage") -> DataFrame:
    from touchline.functions.text import strip_ws
    t_ids = test.select(id_col).distinct()
    l_ids = labels.select(id_col).distinct()
    t = test.agg(F.count(F.lit(1)).alias("test_rows"), F.count_distinct(id_col).alias("distinct_test_ids"))
    usage = strip_ws(usage_col)
    sol = labels.agg(F.count(F.lit(1)).alias("solution_rows"),
                     F.count_if(usage == "Public").alias("public_rows"),
                     F.count_if(usage == "Private").alias("private_rows"))
    missing = t_ids.join(l_ids, id_col, "left_anti").agg(F.count(F.lit(1)).alias("missing_labels"))
    unknown = l_ids.join(t_ids, id_col, "left_anti").agg(F.count(F.lit(1)).alias("unknown_labels"))
    return (t.crossJoin(sol).crossJoin(missing).crossJoin(unknown)
            .select("test_rows", "distinct_test_ids", "solution_rows", "missing_labels",
                    "unknown_labels", "public_rows", "private_rows"))


def _side_flags(df: DataFrame, cols: Sequence[str], split_col: str, train: str, test: str) -> DataFrame:
    """One row per (column, distinct non-null value) with in_train / in_test flags."""
    return (_long_values(df, cols, split_col).filter(F.col("value").isNotNull())
            .groupBy("column", "value").agg(F.bool_or(F.col(split_col) == train).alias("tr"),
                                            F.bool_or(F.col(split_col) == test).alias("te")))


def key_overlap(df: DataFrame, keys: Sequence[str], split_col: str = "split",
                train: str = "train", test: str = "test") -> DataFrame:
    flags = _side_flags(df, keys, split_col, train, test)
    out = flags.groupBy(F.col("column").alias("key_column")).agg(
        F.count_if("tr").alias("train_distinct"), F.count_if("te").alias("test_distinct"),
        F.count_if(F.col("tr") & F.col("te")).alias("shared"),
        F.count_if(F.col("tr") & ~F.col("te")).alias("train_only"),
        F.count_if(~F.col("tr") & F.col("te")).alias("test_only"))
    return out.withColumns({"disjoint": F.col("shared") == 0, "test_subset": F.col("test_only") == 0})


def category_coverage(df: DataFrame, cols: Sequence[str], split_col: str = "split",
                      train: str = "train", test: str = "test") -> DataFrame:
    flags = _side_flags(df, cols, split_col, train, test)
    return flags.groupBy("column").agg(
        F.count_if("tr").alias("train_distinct"), F.count_if("te").alias("test_distinct"),
        F.count_if(F.col("tr") & F.col("te")).alias("shared"),
        F.count_if(~F.col("tr") & F.col("te")).alias("unseen_in_test"))


def report_rows(name: str, df: DataFrame) -> DataFrame:
    """A bounded report folded into one row: (report, rows, JSON array of its rows)."""
    return df.agg(F.lit(name).alias("report"), F.count(F.lit(1)).alias("rows"),
                  F.to_json(F.collect_list(F.struct(*df.columns))).alias("content"))

