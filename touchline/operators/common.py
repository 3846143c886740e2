"""Generic helpers used by several operator modules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked(df: DataFrame, order: Sequence[Column], k: int | None, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows by ``order`` (a total order) with a 1-based rank column in front.

    ``orderBy().limit()`` plans as one TakeOrderedAndProject: every partition keeps its own
    top k and only those reach the final merge, so no full sort or shuffle of the input.
    The rank window then runs over at most k rows.
    """
    top = df.orderBy(*order)
    if k is not None:
        top = top.limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col), "*")


def assert_unique(df: DataFrame, keys: Sequence[str], what: str = "table") -> None:
    """Raise when a key combination occurs more than once (one aggregation, one row back)."""
    dup = (df.groupBy(*[F.col(k) for k in keys]).count().filter("count > 1").limit(1).collect())
    if dup:
        raise ValueError(f"{what}: key {tuple(keys)} is not unique, e.g. {dup[0].asDict()}")


def unpivot_stats(row_df: DataFrame, names: Sequence[str], fields: dict[str, str],
                  name_col: str = "column_name") -> DataFrame:
    """Turn one wide statistics row (``{field}_{name}`` columns) into one row per name."""
    structs = [F.struct(F.lit(n).alias(name_col),
                        *[F.col(f"{f}__{n}").cast(t).alias(f) for f, t in fields.items()])
               for n in names]
    return row_df.select(F.inline(F.array(*structs)))


def checked_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
                 validate: str = "many_to_one") -> DataFrame:
    """Join after checking the key cardinality (``many_to_one``, ``one_to_many`` or ``one_to_one``).

    Each check is one aggregation on the side that must be unique; it raises before the
    join runs when a key repeats.
    """
    if validate in ("many_to_one", "one_to_one"):
        assert_unique(right, keys, "right side")
    if validate in ("one_to_many", "one_to_one"):
        assert_unique(left, keys, "left side")
    return left.join(right, list(keys), how)


def max_abs_diff(a: DataFrame, b: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Largest absolute difference per column between two results matched on ``keys``.

    Rows present on one side only are counted in ``unmatched``.
    """
    ra = a.select(*keys, *[F.col(c).alias(f"_a_{c}") for c in cols]).withColumn("_in_a", F.lit(True))
    rb = b.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in cols]).withColumn("_in_b", F.lit(True))
    j = ra.join(rb, list(keys), "full_outer")
    return j.agg(F.count_if(F.col("_in_a").isNull() | F.col("_in_b").isNull()).alias("unmatched"),
                 *[F.max(F.abs(F.col(f"_a_{c}") - F.col(f"_b_{c}"))).alias(c) for c in cols])


def changed_rows(before: DataFrame, after: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Keys whose rows differ in any of ``cols``, with both versions as ``before`` and ``after`` (null if missing)."""
    version = lambda table, name: table.select(*keys, F.struct(*cols).alias(name))
    both = version(before, "before").join(version(after, "after"), list(keys), "full_outer")
    return both.where(~F.col("before").eqNullSafe(F.col("after")))
