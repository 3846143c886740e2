"""Numeric helpers: clipping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip(c, lo: float = 0.0, hi: float = 10.0) -> Column:
    """Clip into [lo, hi]; null and NaN stay (``greatest``/``least`` would turn them into a bound)."""
    c = _col(c)
    return F.when(F.isnan(c), c).when(c.isNotNull(), F.greatest(F.lit(lo), F.least(F.lit(hi), c)))
