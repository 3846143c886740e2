"""Exact full-table ranks without a single-task window.

A ``row_number`` window partitioned only by a handful of groups sends every row of a group
to one task. Here each group is cut into ranges of (key, tie), rows are numbered inside
(group, range) and shifted by the sizes of the earlier ranges. The range bounds come from a
bounded sample and decide only how evenly the work is spread; the ranks are exactly those of
the global ``row_number``. As ties are part of the bounds, a key that most rows share is split
like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Sampled rows for each range; more make the ranges more even.
_SAMPLES_PER_RANGE = 16


def _range_bounds(df: DataFrame, group_cols: list[str], place: Column, n_ranges: int) -> DataFrame:
    """One row per group with the at most ``n_ranges - 1`` places where a new range starts, as ``_bounds``.

    Every hash bucket of places gives one of them, so each group is sampled evenly by a plain
    aggregation that sends at most ``n_ranges * _SAMPLES_PER_RANGE`` places per group and task.
    """
    bucket = F.pmod(F.xxhash64(place), F.lit(n_ranges * _SAMPLES_PER_RANGE))
    sampled = df.groupBy(*group_cols, bucket.alias("_bucket")).agg(F.min_by(place, F.xxhash64(F.lit(1), place)).alias("_place"))
    places = sampled.groupBy(*group_cols).agg(F.array_sort(F.collect_list("_place")).alias("_places"))
    cuts = F.array_distinct(F.transform(F.sequence(F.lit(1), F.lit(n_ranges - 1)),
                                        lambda i: F.floor(i * F.size("_places") / n_ranges).cast("int")))
    return places.select(*group_cols, F.transform(cuts, lambda i: F.get("_places", i)).alias("_bounds"))


def global_row_number(df: DataFrame, group_cols: Sequence[str], key: str, tie: str,
                      n_ranges: int | None = None, out_col: str = "rank") -> DataFrame:
    """1-based row number per group ordered by (key asc, tie asc); key must be non-null."""
    spark = df.sparkSession
    if n_ranges is None:
        n_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = max(1, n_ranges)
    group_cols = list(group_cols)
    if n_ranges > 1:
        place = F.struct(F.col(key), F.col(tie))
        # Not forced into a broadcast: the group count is the caller's; AQE broadcasts the
        # bounds when their measured size is small.
        with_bounds = df.join(_range_bounds(df, group_cols, place, n_ranges), group_cols, "left")
        rng = F.size(F.filter(F.col("_bounds"), lambda b: b <= place))
        bucketed = with_bounds.select("*", rng.alias("_range")).drop("_bounds")
    else:
        bucketed = df.withColumn("_range", F.lit(0))
    local = F.row_number().over(Window.partitionBy(*group_cols, "_range").orderBy(key, tie))
    numbered = bucketed.withColumn("_local", local)
    sizes = bucketed.groupBy(*group_cols, "_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_size").over(Window.partitionBy(*group_cols).orderBy("_range")
                            .rowsBetween(Window.unboundedPreceding, -1)))
    # groups x ranges rows; AQE decides on a broadcast from the measured size.
    out = numbered.join(offsets.select(*group_cols, "_range", "_offset"), [*group_cols, "_range"], "left")
    return (out.withColumn(out_col, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("int"))
               .drop("_range", "_local", "_offset"))


def blocked_running_sums(df: DataFrame, group_cols: Sequence[str], order_col: str, tie: str,
                         values: dict[str, Column], block: int = 10000) -> DataFrame:
    """Running sums of ``values`` per group in (order_col, tie) order, split into blocks.

    Rows are cut into blocks of ``block`` consecutive integer ``order_col`` values, summed
    by a window per (group, block), and shifted by the totals of the group's earlier blocks.
    A group holding a large share of the rows is spread over many window tasks; the block
    totals are joined back by key (no broadcast), sharing the window's partitioning.
    """
    group_cols = list(group_cols)
    keyed = df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block)))
    keys = [*group_cols, "_blk"]
    totals = keyed.groupBy(*keys).agg(*[F.sum(v).alias(f"_t_{n}") for n, v in values.items()])
    prior = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, *[F.coalesce(F.sum(f"_t_{n}").over(prior), F.lit(0)).alias(f"_o_{n}")
                                     for n in values])
    local = Window.partitionBy(*keys).orderBy(order_col, tie).rowsBetween(Window.unboundedPreceding, 0)
    summed = keyed.select("*", *[F.sum(v).over(local).alias(f"_l_{n}") for n, v in values.items()])
    out = summed.join(offsets, keys, "left")
    return out.select(*df.columns, *[(F.col(f"_o_{n}") + F.col(f"_l_{n}")).alias(n) for n in values])
