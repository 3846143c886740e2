"""Every job that has reference SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same
from touchline.plans import  panel


def test_zero_minutes_check_matches_sql(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    assert_same(panel.zero_minutes_check(spark, data_dir), panel.ZERO_MINUTES_CHECK_SQL, data_dir)
