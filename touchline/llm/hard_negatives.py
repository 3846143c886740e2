"""Hard negatives for contrastive training, by angular triangle filtering.

Each vector is stored with its angles to a few reference directions. By the triangle inequality on
the sphere, the angle between an anchor and a row lies between the difference and the sum of their
angles to any reference; times both norms this bounds their inner product. Only rows whose bounds
overlap the scores that are asked for get an exact integer score.

Rows and anchors are dealt to blocks, and each pair of blocks is one task's work.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.tables import Workspace

REFERENCES = 8
ROW_BLOCK = 8192
ANCHOR_BLOCK = 1024
#: Longer vectors take no part: below this norm every inner product is exact in 64-bit floats.
_LONGEST = 2 ** 26

_MATCH = "anchor_id long, positive_id long, positive_score long, match_id long, score long"


def _matrix(column: pa.ChunkedArray | pa.Array, dtype: type = np.float64) -> np.ndarray:
    """A column of lists of one length as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def _describe(references: list[list[int]]):
    """Add the norm of each vector and its angles to the references of the same length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            norms, angles = [], []
            for vector in batch.column("vector"):
                x = np.array(vector.as_py(), np.float64)
                norm = math.sqrt(x @ x)
                others = np.array([r for r in references if len(r) == len(x)], np.float64)
                norms.append(norm)
                cosines = others @ x / (np.linalg.norm(others, axis=1) * norm) if len(others) and norm else others[:0].ravel()
                angles.append(np.arccos(np.clip(cosines, -1, 1)).tolist() if norm else [0.0] * len(others))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(norms, pa.float64()), pa.array(angles, pa.list_(pa.float64()))],
                                             [*batch.schema.names, "norm", "angles"])
    return run


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by the smaller id."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def _best(k: int, percents: tuple[int, int] | None) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``k`` best matches of each anchor in one block.

    Without ``percents`` they are rows of the anchor's label. With them they are rows of other labels,
    once for each of the anchor's positives, whose scores lie between those percentages of the positive's.
    """
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(rows) and len(anchors):
            vectors, ids, labels, norms = _matrix(rows["vector"]), rows["vec_id"].to_numpy(), rows["label"].to_numpy(), rows["norm"].to_numpy()
            angles = _matrix(rows["angles"])
            cosines, sines = np.cos(angles), np.sin(angles)
            for anchor in anchors.to_pylist():
                mine = (labels == anchor["label"]) & (ids != anchor["vec_id"]) if percents is None else labels != anchor["label"]
                # |cos| of a sum or difference of angles, in whole numbers of score, with room for rounding.
                along, across = cosines * np.cos(anchor["angles"]), sines * np.sin(anchor["angles"])
                length = norms * anchor["norm"]
                low = (along - across).max(1, initial=-1) * length - 1 - 1e-6 * length
                high = (along + across).min(1, initial=1) * length + 1 + 1e-6 * length
                targets = [(None, None, -np.inf, np.inf)] if percents is None else [
                    (p["id"], p["score"], percents[0] * p["score"] / 100, percents[1] * p["score"] / 100) for p in anchor["positives"]]
                wanted = []
                for _, _, least, most in targets:
                    overlaps = mine & (high >= least) & (low <= most)
                    sure = low[overlaps & (low >= least) & (high <= most)]
                    if len(sure) > k:
                        overlaps &= high >= np.partition(sure, len(sure) - k)[len(sure) - k]
                    wanted.append(overlaps)
                places = np.flatnonzero(np.logical_or.reduce(wanted)) if wanted else []
                scores = (vectors[places] @ np.array(anchor["vector"], np.float64)).astype(np.int64)
                for positive, positive_score, _, _ in targets:
                    inside = slice(None)
                    if percents is not None:
                        inside = np.flatnonzero((percents[0] * positive_score <= 100 * scores) & (100 * scores <= percents[1] * positive_score))
                    for i in _first(scores[inside], ids[places][inside], k):
                        found.append((anchor["vec_id"], positive, positive_score, int(ids[places][inside][i]), int(scores[inside][i])))
        columns = zip(*found) if found else [[]] * 5
        names = ["anchor_id", "positive_id", "positive_score", "match_id", "score"]
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns)})
    return run


def _matches(rows: DataFrame, anchors: DataFrame, blocks: tuple[int, int], k: int, percents: tuple[int, int] | None) -> DataFrame:
    """The ``k`` best matches of every anchor (and positive) over all blocks, with their ``rank``."""
    def dealt(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return (table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks).cast("long")))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))))
                .withColumn("dimensions", F.size("vector")).groupBy("dimensions", "row_block", "anchor_block"))

    left = dealt(rows, "row_block", blocks[0], "anchor_block", blocks[1])
    right = dealt(anchors, "anchor_block", blocks[1], "row_block", blocks[0])
    best_first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "match_id")
    return (left.cogroup(right).applyInArrow(_best(k, percents), _MATCH)
            .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        percents: tuple[int, int] = (80, 100), scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, rows of other labels that score almost as high.

    ``vectors`` needs ``vec_id``, ``label`` (whole number) and ``embedding``. Components become
    ``floor(scale * x)``; the score of two rows is the inner product of these whole numbers. An
    anchor's positives are the ``positives`` rows of its label with the highest scores; the negatives
    of each are the ``negatives`` highest rows of other labels whose score is between ``percents`` of
    the positive's. Ties go to the smaller ``vec_id``; where there are fewer rows, all are returned.

    Rows take no part if the id, label, vector or any component is null, if a component isn't finite,
    or if the scaled vector is longer than 2**26. Of rows that share an id, the one with the
    smallest label, then vector, counts. Vectors are only compared with those of the same length.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``. Each row is sent once for every 1024 anchors.
    """
    spark = vectors.sparkSession
    work = Workspace(spark, "hard_negatives")
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < _LONGEST))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    whole = (vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(F.coalesce(usable, F.lit(False)))
             .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), scaled.alias("vector"), is_anchor.alias("is_anchor"))
             .where(length < float(_LONGEST) ** 2)
             .groupBy("vec_id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("vec_id", "row.*"))
    unique = work.keep(whole, "vectors")
    references = [r["vector"] for r in unique.orderBy(F.xxhash64("vec_id")).limit(REFERENCES).collect() if any(r["vector"])]
    rows = work.keep(unique.mapInArrow(_describe(references), "vec_id long, label long, vector array<int>, is_anchor boolean, norm double, angles array<double>"), "rows")

    anchors = work.keep(rows.where("is_anchor").drop("is_anchor"), "anchors")
    rows = rows.drop("is_anchor")
    blocks = max(1, -(-rows.count() // ROW_BLOCK)), max(1, -(-anchors.count() // ANCHOR_BLOCK))
    near = work.keep(_matches(rows, anchors, blocks, positives, None), "positives")
    asked = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("match_id").alias("id"), "score")).alias("positives"))
    found = _matches(rows, anchors.join(asked, "vec_id"), blocks, negatives, percents)
    return found.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("match_id").alias("negative_id"),
                        "positive_score", F.col("score").alias("negative_score"))
