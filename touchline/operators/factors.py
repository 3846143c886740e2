"""Factorization machines fitted for several seeds in the same passes over the rows.

A prediction is linear in the inputs and their pairs. The slopes of the squared error thus follow from the
sums of products of these terms, which one pass collects, however many steps and seeds there are. Only
with many inputs do these sums outgrow the rows; then every step is a pass of its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.vector_models import VectorModel

_CHUNK_ROWS = 1 << 14
#: Inputs up to which sums of products are collected: at most 1,326 terms, 14 MB for each task.
_PAIRED_INPUTS = 50


def _outputs(scaled: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Predictions (row, seed) and sums (row, seed, factor) of ``weights`` (seed, 1 + input, 1 + factor).

    The first row of a seed's weights holds the intercept, the first column the linear terms.
    """
    seeds, width, factors = weights.shape[0], weights.shape[1] - 1, weights.shape[2] - 1
    terms = weights[:, 1:].transpose(1, 0, 2)
    sums = (scaled @ terms[..., 1:].reshape(width, -1)).reshape(-1, seeds, factors)
    own = scaled**2 @ (terms[..., 1:] ** 2).sum(2)
    return weights[:, 0, 0] + scaled @ terms[..., 0] + ((sums**2).sum(2) - own) / 2, sums


class FactorizationModel(VectorModel):
    """Intercept, linear terms and products of all pairs of standardized inputs; missing ones count as average."""

    @staticmethod
    def rate(rows: np.ndarray, mean: np.ndarray, scale: np.ndarray, terms: np.ndarray) -> np.ndarray:
        return _outputs(np.nan_to_num((rows - mean) * scale), terms[None])[0][:, 0]


def _scaled(mean: np.ndarray, scale: np.ndarray):
    """Blocks of standardized inputs followed by the label."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float)
            rows[:, :-1] = np.nan_to_num((rows[:, :-1] - mean) * scale)
            yield pa.record_batch({"rows": pa.array([rows.astype(np.float32).tobytes()], pa.binary())})
    return run


class _Products(NamedTuple):
    """Sums over rows of the products of all terms (1, inputs, pairs of inputs) with each other and with the label."""

    terms: np.ndarray
    label: np.ndarray

    def slopes(self, weights: np.ndarray) -> np.ndarray:
        width, out = weights.shape[1] - 1, np.zeros(weights.shape)
        first, second = np.triu_indices(width, 1)
        for own, found in zip(weights, out):
            factors = own[1:, 1:]
            slope = 2 * (self.terms @ np.r_[own[:, 0], (factors[first] * factors[second]).sum(1)] - self.label)
            pairs = np.zeros((width, width))
            pairs[first, second] = pairs[second, first] = slope[1 + width:]
            found[:, 0], found[1:, 1:] = slope[:1 + width], pairs @ factors
        return out


def _products(blocks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Products of all terms and the label with each other, summed over one task's rows."""
    total = None
    for block in blocks:
        first, second = np.triu_indices(block.shape[1] - 1, 1)
        for start in range(0, len(block), _CHUNK_ROWS // 4):
            rows = block[start:start + _CHUNK_ROWS // 4].astype(float)
            terms = np.column_stack([np.ones(len(rows)), rows[:, :-1], rows[:, first] * rows[:, second], rows[:, -1]])
            total = terms.T @ terms + (0 if total is None else total)
    if total is not None:
        yield total


def _slopes(weights: np.ndarray):
    """Sum of the squared errors' slopes by weight, over one task's rows or the products of all rows."""
    def run(blocks: Iterator[np.ndarray | _Products]) -> Iterator[np.ndarray]:
        total, small = np.zeros(weights.shape), weights.astype(np.float32)
        for block in blocks:
            if isinstance(block, _Products):
                total += block.slopes(weights)
                continue
            for start in range(0, len(block), _CHUNK_ROWS):
                scaled, label = block[start:start + _CHUNK_ROWS, :-1], block[start:start + _CHUNK_ROWS, -1:]
                predicted, sums = _outputs(scaled, small)
                slope = 2 * (predicted - label)
                total[:, 0, 0] += slope.sum(0)
                total[:, 1:, 0] += (scaled.T @ slope).T
                pairs = scaled.T @ (slope[..., None] * sums).reshape(len(scaled), -1)
                own = ((scaled**2).T @ slope).T[..., None] * small[:, 1:, 1:]
                total[:, 1:, 1:] += pairs.reshape(scaled.shape[1], *sums.shape[1:]).transpose(1, 0, 2) - own
        yield total
    return run


def fit_factorizations(train: DataFrame, features: Sequence[str], label: str, seeds: Sequence[int], factors: int, iters: int,
                       step: float = 0.01, decay: float = 0.01) -> list[FactorizationModel]:
    """One model per seed by AdamW on all rows; every iteration is one step for all seeds."""
    known = F.when(F.col(label).isNull() | F.isnan(label), F.raise_error(F.lit("labels must not be null or NaN"))).otherwise(F.col(label))
    rows = train.select(*[F.nullif(F.col(f"`{f}`").cast("double"), F.lit(float("nan"))).alias(f"x{i}") for i, f in enumerate(features)],
                        known.cast("double").alias("label"))
    width = len(features)
    count, *found = rows.agg(F.count("*"), *[F.avg(f"x{i}") for i in range(width)], *[F.stddev(f"x{i}") for i in range(width)]).first()
    if not count:
        raise ValueError("no rows to learn from")
    mean, deviation = np.array([v or 0.0 for v in found]).reshape(2, width)
    scale = np.divide(1, deviation, out=np.zeros(width), where=deviation > 0)
    blocks = (rows.mapInArrow(_scaled(mean, scale), "rows binary").rdd
              .map(lambda r: np.frombuffer(bytes(r.rows), np.float32).reshape(-1, width + 1)))
    weights = np.zeros((len(seeds), 1 + width, 1 + factors))
    for i, seed in enumerate(seeds):
        weights[i, 1:, 1:] = np.random.default_rng(seed).normal(0, 0.01, (width, factors))
    first, second = np.zeros(weights.shape), np.zeros(weights.shape)
    depth = 1 if blocks.getNumPartitions() <= 32 else 2
    products = None
    if width <= _PAIRED_INPUTS:
        sums = blocks.mapPartitions(_products).treeReduce(add, depth)
        products = _Products(sums[:-1, :-1], sums[:-1, -1])
    else:
        blocks.persist(StorageLevel.MEMORY_AND_DISK)
    for n in range(1, iters + 1):
        step_slopes = _slopes(weights)
        slope = (next(step_slopes(iter([products]))) if products else blocks.mapPartitions(step_slopes).treeReduce(add, depth)) / count
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weights = weights - step * (first / (1 - 0.9**n)) / (np.sqrt(second / (1 - 0.999**n)) + 1e-8) - decay * weights
    if products is None:
        blocks.unpersist()
    return [FactorizationModel(mean=mean, scale=scale, terms=w) for w in weights]
