"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.time() == dt.time(0):
        return v.date()
    return v


def _sort_key(r):
    out = []
    for v in r:
        if v is None:
            out.append((2, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((0, round(float(v), 6)))
        else:
            out.append((1, str(v)))
    return tuple(out)


def _rows(df: pd.DataFrame, columns) -> list[tuple]:
    df = df.astype(object).where(pd.notna(df), None)
    rows = [tuple(_norm(v) for v in r) for r in df[list(columns)].itertuples(index=False)]
    return sorted(rows, key=_sort_key)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, sql: str, data_dir: str, rel: float = 1e-9) -> int:
    """Assert equal multisets of rows (columns by name, floats within ``rel``)."""
    got = spark_df.toPandas()
    want = duckdb_result(sql, data_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = _rows(got, got.columns), _rows(want, got.columns)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs sql {len(w)}"
    for rg, rw in zip(g, w):
        assert all(_close(a, b, rel) for a, b in zip(rg, rw)), f"row differs:\n{rg}\n{rw}"
    return len(g)
