"""Hard negatives against all scores, on small tables made up for the tests."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from touchline.llm import hard_negatives


def plain_negatives(rows, every, k=5):
    """rows: (vec_id, label, embedding)."""
    usable = {}
    for vec_id, label, vector in sorted((r[:3] for r in rows if None not in r[:3] and None not in r[2] and all(map(math.isfinite, r[2]))),
                                        key=lambda r: (r[0], r[1], [math.floor(256 * x) for x in r[2]])):
        usable.setdefault(vec_id, (label, [math.floor(256 * x) for x in vector]))
    for anchor, (label, vector) in usable.items():
        if anchor % every:
            continue
        scores = sorted((-sum(map(int.__mul__, vector, v)), i, other) for i, (other, v) in usable.items() if i != anchor and len(v) == len(vector))
        for score, positive, _ in [s for s in scores if s[2] == label][:k]:
            near = [s for s in scores if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score][:k]
            for rank, (negative_score, negative, _) in enumerate(near, 1):
                yield anchor, positive, rank, negative, -score, -negative_score


@pytest.fixture(scope="module")
def vectors():
    rnd = random.Random(9)
    centres = [[rnd.gauss(0, 0.4) for _ in range(6)] for _ in range(4)]
    rows = [(i, rnd.choice([0, 0, 0, 1, 2]), [x + rnd.gauss(0, 0.1) for x in rnd.choice(centres)], "clash") for i in range(400)]
    rows += [(i, i % 3, centres[0], "") for i in range(400, 480)]  # one very common vector
    rows += [(500, None, centres[0], ""), (501, 1, None, ""), (502, 1, [None, 1.0], ""), (503, 1, [math.nan] * 6, ""), (504, 1, [math.inf] * 6, ""),
             (None, 1, centres[0], ""), (505, 1, [0.0] * 6, ""), (510, 2, [0.0] * 6, ""), (520, 1, [], ""), (521, 2, [], ""), (530, 1, [1.0, 0.5], ""),
             (531, 1, [1.0, 0.4], ""), (532, 2, [0.9, 0.4], ""), rows[3], rows[10], (10, 2, centres[1], "")]
    return rows


@pytest.mark.parametrize("blocks", [(8192, 1024), (50, 7)])
def test_hard_negatives(spark, monkeypatch, vectors, blocks):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", blocks[0])
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", blocks[1])
    table = spark.createDataFrame(vectors, "vec_id long, label int, embedding array<double>, norm string").repartition(3)
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    want = sorted(plain_negatives(vectors, 10))
    assert len(want) > 100
    assert sorted(map(tuple, got.collect())) == want


def test_no_vectors(spark, vectors):
    table = spark.createDataFrame(vectors, "vec_id long, label int, embedding array<double>, norm string").where("false")
    assert hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect() == []
