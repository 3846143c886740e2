"""Gradient-boosted regression trees and forests over histograms, for tables of any length.

Every input is cut into at most ``BINS`` bins once. From then on a row is one byte per input, held in
memory, and a pass over the rows only sums the errors by (node, input, bin). These sums are all that
leaves a task, so what is sent depends on the trees and not on the number of rows.

* Two inputs share one 16-bit cell and are counted together.
* Of two sibling nodes only the smaller is counted; the other is the parent less its sibling.
* The pass for a tree's first node also applies the tree before it.
* Rows that fill no more than one task are boosted there, without a job for each level.
* Trees of a forest don't depend on each other: tasks grow some of them each, on a copy of the cut rows.
  Only of tables too long for that are the sums collected level by level.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.vector_models import VectorModel
from touchline.session import run_concurrently

BINS = 64
_BITS = 6
_BLOCK_ROWS = 1 << 18
#: Values that stand for an input's distribution; inputs with fewer distinct ones are described exactly.
_SUMMARY = 2048
#: Up to this many rows are boosted in one task: to send the sums of every level costs more than a second task gains.
_TASK_ROWS = 500_000
#: Up to this many rows, one byte per input, are copied to the tasks that grow a forest.
_COPIED_ROWS = 3_000_000
#: Nodes up to which two inputs are counted together; for more, the sums by both bins outgrow a core's cache.
_PAIRED_NODES = 16
#: Rows counted at once: the fewer, the finer the units of their errors (of so many, about 2**-20 of the largest error).
_COUNTED_ROWS = (1 << 16) - 1
#: Rounds after which errors are computed anew from the rows, so that a lost task repeats few rounds.
_RENEW = 25


class Tree(NamedTuple):
    """A complete binary tree: input and last left bin of each inner node, value of each leaf."""

    inputs: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray


class BoostedTreesModel(VectorModel):
    """Sum of regression trees; an input above a node's limit, or missing, goes right."""

    @staticmethod
    def rate(rows: np.ndarray, inputs: np.ndarray, limits: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        total, at = np.zeros(len(rows)), np.arange(len(rows))
        for feature, limit, leaf in zip(inputs, limits, leaves):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + ~(rows[at, feature[node]] <= limit[node])
            total += leaf[node - len(feature)]
        return total


class ForestModel(BoostedTreesModel):
    """Mean of regression trees."""

    @property
    def getNumTrees(self) -> int:
        return len(self.getOrDefault("weights")["leaves"])

    @property
    def toDebugString(self) -> str:
        return "\n".join(f"tree {i}: {tree}" for i, tree in enumerate(zip(*self.getOrDefault("weights").values())))


# ---------------------------------------------------------------------------------------
# Bins.

def _summarized(values: np.ndarray, counts: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values with their counts, in order; of more than ``most``, those at even ranks."""
    values, place = np.unique(values, return_inverse=True)
    counts = np.bincount(place, counts, len(values))
    if len(values) <= most:
        return values, counts
    reached = np.cumsum(counts)
    kept = np.unique(np.searchsorted(reached, reached[-1] * np.arange(1, most + 1) / most * (1 - 1e-12)))
    return values[kept], np.diff(reached[kept], prepend=0)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (input, values, counts) that describe the inputs of one task's rows."""
    found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for i, column in enumerate(batch.columns[:-1]):
            new = column.to_numpy(zero_copy_only=False)
            values, counts = found.get(i, (np.zeros(0), np.zeros(0)))
            joined = np.r_[values, new], np.r_[counts, np.ones(len(new))]
            found[i] = _summarized(*joined, 2 * _SUMMARY)
    for i, (values, counts) in found.items():
        values, counts = _summarized(values, counts, _SUMMARY)
        yield pa.record_batch({"input": pa.array([i], pa.int32()), "values": pa.array([values]), "counts": pa.array([counts])})


def bin_limits(values: np.ndarray, counts: np.ndarray, bins: int = BINS) -> np.ndarray:
    """Upper limits of all bins but the last: between all values if they are few, else at even shares of the rows.

    Missing values lie above all others and get a bin of their own.
    """
    known = ~np.isnan(values)
    missing = [] if known.all() or not known.any() else [values[known].max()]
    values, counts = _summarized(values[known], counts[known], len(values))
    middles, most = (values[:-1] + values[1:]) / 2, bins - 1 - len(missing)
    if len(middles) > most:
        reached, share, chosen = np.cumsum(counts), counts.sum() / (most + 1), []
        for i in range(len(middles)):
            aim = share * (len(chosen) + 1)
            if abs(reached[i] - aim) < abs(reached[i + 1] - aim):
                chosen.append(i)
        middles = middles[chosen[:most]]
    return np.r_[middles, missing]


def _blocks(limits: list[np.ndarray]):
    """Rows (cells, label): the inputs' bins, two inputs to a cell, and the labels of up to ``_BLOCK_ROWS`` rows."""
    def packed(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(batches)
        cells = np.zeros((-(-len(limits) // 2), len(rows)), np.uint16)
        for i, limit in enumerate(limits):
            place = np.searchsorted(limit, rows.column(i).to_numpy()).astype(np.uint16)
            cells[i // 2] |= place if i % 2 else place << _BITS
        return pa.record_batch({"cells": pa.array([cells.tobytes()], pa.binary()),
                                "label": pa.array([rows.column(len(limits)).to_numpy().astype(float).tobytes()], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= _BLOCK_ROWS:
                yield packed(held)
                held = []
        if sum(map(len, held)):
            yield packed(held)
    return run


def _unpacked(row) -> tuple[np.ndarray, np.ndarray]:
    label = np.frombuffer(bytes(row.label))
    return np.frombuffer(bytes(row.cells), np.uint16).reshape(-1, len(label)), label


# ---------------------------------------------------------------------------------------
# Trees.

def _children(cells: np.ndarray, node: np.ndarray, inputs: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The node that each row reaches from its present one."""
    count = cells.shape[1]
    start, shift = (inputs >> 1) * count, np.where(inputs & 1, 0, _BITS).astype(np.uint16)
    cell = cells.reshape(-1).take(start.take(node) + np.arange(count)) >> shift.take(node)
    return 2 * node + 1 + ((cell & (BINS - 1)) > cuts.take(node))


def _nodes(cells: np.ndarray, inputs: np.ndarray, cuts: np.ndarray, levels: int) -> np.ndarray:
    """The node that each row reaches after ``levels`` splits."""
    node = np.zeros(cells.shape[1], np.int64)
    for _ in range(levels):
        node = _children(cells, node, inputs, cuts)
    return node


def _less(trees: Sequence[Tree]) -> Callable:
    """Take the trees' values from the errors of a block."""
    def run(block: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        cells, error = block
        for tree in trees:
            error = error - tree.leaves[_nodes(cells, tree.inputs, tree.cuts, len(tree.leaves).bit_length() - 1) - len(tree.inputs)]
        return cells, error
    return run


def _drawn(count: int, row_share: float | None, random: np.random.Generator) -> np.ndarray:
    """Rows that a tree sees: a share of all, or (None) about as many as there are, drawn with replacement."""
    if row_share is None:
        return np.repeat(np.arange(count), random.poisson(1, count))
    return np.arange(count) if row_share == 1 else np.flatnonzero(random.random(count) < row_share)


def _slots(level: int, counted: np.ndarray) -> np.ndarray:
    """Place of each node among the counted ones, -1 for others."""
    slots = np.full(2 ** (level + 1) - 1, -1)
    slots[counted] = np.arange(len(counted))
    return slots


def _count(total: np.ndarray, cells: np.ndarray, error: np.ndarray, slot: np.ndarray, rows: np.ndarray) -> None:
    """Add the sum and number of the errors of ``rows``, which lie in the nodes ``slot``, to ``total``."""
    inside = np.flatnonzero(slot >= 0)
    for start in range(0, len(inside), _COUNTED_ROWS):
        chosen = inside[start:start + _COUNTED_ROWS]
        _count_together(total, cells, error, slot[chosen], rows[chosen])


def _count_together(total: np.ndarray, cells: np.ndarray, error: np.ndarray, slot: np.ndarray, rows: np.ndarray) -> None:
    """Sum and number in one pass: each row counts as a large ``one`` plus its error as a whole number of small units.

    All sums stay below 2**53 and so are exact, in whatever order rows come.
    """
    error, bits, nodes = error[rows], len(rows).bit_length(), total.shape[1]
    units, one = 2.0 ** (52 - 2 * bits - np.frexp(np.abs(error).max())[1]), 2.0 ** (53 - bits)
    weight, found, ones = np.rint(error * units) + one, np.zeros(total.shape[1:]), np.ones(BINS)
    if nodes <= _PAIRED_NODES:
        base, size = slot << (2 * _BITS), nodes << (2 * _BITS)
        for i, cell in enumerate(cells):
            both = np.bincount(base + cell.take(rows), weight, size).reshape(nodes, BINS, BINS)
            found[:, 2 * i], found[:, 2 * i + 1] = both @ ones, ones @ both
    else:
        base, size = slot << _BITS, nodes << _BITS
        for i, cell in enumerate(cells):
            both = cell.take(rows)
            for feature, place in ((2 * i, both >> _BITS), (2 * i + 1, both & (BINS - 1))):
                found[:, feature] = np.bincount(base + place, weight, size).reshape(nodes, BINS)
    number = np.rint(found / one)
    total[0] += (found - number * one) / units
    total[1] += number


def _sums(inputs: np.ndarray, cuts: np.ndarray, level: int, counted: np.ndarray, row_share: float | None, seed: list[int]):
    """Sum and number of errors by (counted node, input, bin) over one task's rows."""
    def run(part: int, blocks: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
        total, slots, random = None, _slots(level, counted), np.random.default_rng([*seed, part])
        for cells, error in blocks:
            if total is None:
                total = np.zeros((2, len(counted), 2 * len(cells), BINS))
            rows = _drawn(len(error), row_share, random)
            _count(total, cells, error, slots[_nodes(cells, inputs, cuts, level)[rows]], rows)
        if total is not None:
            yield total
    return run


def _best_splits(sums: np.ndarray, allowed: np.ndarray, min_rows: int):
    """Per node: gain, input and last left bin of its best split, and (sum, number) of the left side and of all."""
    left = sums.cumsum(3)
    whole = left[:, :, :1, -1:]
    right = whole - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left[0] ** 2 / left[1] + right[0] ** 2 / right[1] - whole[0] ** 2 / whole[1]
    gain[(left[1] < min_rows) | (right[1] < min_rows) | ~allowed[..., None]] = 0
    best = gain.reshape(len(gain), -1).argmax(1)
    feature, cut = np.divmod(best, BINS)
    nodes = np.arange(len(gain))
    return gain[nodes, feature, cut], feature, cut, left[:, nodes, feature, cut], whole[:, :, 0, 0]


class _HeldRows:
    """The blocks of one task, with the node that each row has reached in the tree being grown."""

    def __init__(self, blocks: Iterator[tuple[np.ndarray, np.ndarray]]):
        self.blocks = list(blocks)
        self.whole: np.ndarray | None = None

    def _descend(self, inputs: np.ndarray, cuts: np.ndarray) -> None:
        self.nodes = [_children(cells, node, inputs, cuts) for (cells, _), node in zip(self.blocks, self.nodes)]
        self.level += 1

    def apply(self, trees: Sequence[Tree]) -> None:
        """Take the last tree's values from the errors."""
        inputs, cuts, leaves = trees[-1]
        while 2**self.level < len(leaves):
            self._descend(inputs, cuts)
        self.blocks = [(cells, error - leaves[node - len(inputs)]) for (cells, error), node in zip(self.blocks, self.nodes)]
        self.whole = None

    def sums(self, inputs: np.ndarray, cuts: np.ndarray, level: int, counted: np.ndarray, row_share: float | None, seed: list[int]) -> np.ndarray:
        if level == 0:
            random = np.random.default_rng([*seed, 0])
            self.level, self.nodes = 0, [np.zeros(len(error), np.int64) for _, error in self.blocks]
            self.drawn = [_drawn(len(error), row_share, random) for _, error in self.blocks]
            if self.whole is not None and row_share == 1:
                return self.whole
        else:
            self._descend(inputs, cuts)
        total, slots = np.zeros((2, len(counted), 2 * len(self.blocks[0][0]), BINS)), _slots(level, counted)
        for (cells, error), node, rows in zip(self.blocks, self.nodes, self.drawn):
            _count(total, cells, error, slots[node[rows]], rows)
        if level == 0:
            self.whole = total
        return total


class _SpreadRows:
    """The blocks of many tasks."""

    def __init__(self, blocks: RDD):
        self.blocks = self.errors = blocks
        self.before: RDD | None = None

    def apply(self, trees: Sequence[Tree]) -> None:
        """Take the last tree's values from the errors, in the next pass over the rows."""
        self.before = self.errors
        renewed = len(trees) % _RENEW == 0
        self.errors = (self.blocks.map(_less(list(trees))) if renewed else self.errors.map(_less(trees[-1:]))).persist(StorageLevel.MEMORY_AND_DISK)

    def sums(self, *split) -> np.ndarray:
        depth = 1 if self.errors.getNumPartitions() <= 32 else 2
        found = self.errors.mapPartitionsWithIndex(_sums(*split)).treeReduce(add, depth)
        if self.before is not None and self.before is not self.blocks:
            self.before.unpersist()
        self.before = None
        return found


def _grow(rows: _HeldRows | _SpreadRows, depth: int, min_rows: int, allowed: Callable[[int], np.ndarray], row_share: float | None,
          seed: list[int]) -> Tree:
    """One tree fitted to the errors, with one pass over the rows per level.

    ``allowed`` tells which inputs may split each of so many nodes.
    """
    inner = 2**depth - 1
    inputs, cuts, value = np.zeros(inner, np.int64), np.full(inner, BINS), np.zeros(2 * inner + 1)
    counted, sums = np.array([0]), None
    for level in range(depth):
        first = 2**level - 1
        found = rows.sums(inputs, cuts, level, counted, row_share, seed)
        if sums is None:
            sums = found
        else:
            parents, sums = sums, np.zeros((2, 2**level, *found.shape[2:]))
            sums[:, counted - first] = found
            sums[:, (counted - first) ^ 1] = parents[:, (counted - first) // 2] - found
        gain, feature, cut, left, whole = _best_splits(sums, allowed(2**level), min_rows)
        if level == 0:
            value[0] = whole[0, 0] / whole[1, 0]
        here = np.arange(first, 2 * first + 1)
        value[2 * here + 1] = value[2 * here + 2] = value[here]
        split = np.flatnonzero(gain > 1e-12 * np.abs(whole[0]))
        at, right = here[split], whole - left
        inputs[at], cuts[at] = feature[split], cut[split]
        value[2 * at + 1], value[2 * at + 2] = left[0, split] / left[1, split], right[0, split] / right[1, split]
        counted = 2 * at + 1 + (right[1, split] < left[1, split])
        if not len(split):
            for node in range(2 * first + 1, inner):
                value[2 * node + 1] = value[2 * node + 2] = value[node]
            break
    return Tree(inputs, cuts, value[inner:])


def _boost(rows: _HeldRows | _SpreadRows, width: int, rounds: int, rate: float, depth: int, min_rows: int, row_share: float,
           feature_share: float, seed: int) -> list[Tree]:
    random, trees = np.random.default_rng(seed), []
    for number in range(rounds):
        allowed = np.zeros(width + width % 2, bool)
        allowed[random.permutation(width)[:max(1, round(feature_share * width))]] = True
        tree = _grow(rows, depth, min_rows, lambda _, allowed=allowed: allowed, row_share, [seed, number])
        trees.append(tree._replace(leaves=tree.leaves * (2 * rate if trees else 1)))
        if number < rounds - 1:
            rows.apply(trees)
    return trees


def _forest_tree(rows: _HeldRows | _SpreadRows, width: int, depth: int, min_rows: int, bootstrap: bool, per_split: int, seed: list[int]) -> Tree:
    """One tree of a forest; every split chooses among ``per_split`` inputs of its own."""
    random = np.random.default_rng(seed)

    def allowed(nodes: int) -> np.ndarray:
        order = random.random((nodes, width)).argsort(1)
        return np.pad(order < per_split, ((0, 0), (0, width % 2)))
    return _grow(rows, depth, min_rows, allowed, None if bootstrap else 1.0, seed)


class _Cut(NamedTuple):
    """Rows to learn from, cut into bins: their number, the limits of each input's bins, and blocks of bins and labels."""

    count: int
    limits: list[np.ndarray]
    blocks: Callable[[int | None], RDD]

    def model(self, kind: type[BoostedTreesModel], trees: Sequence[Tree]) -> BoostedTreesModel:
        edges = np.full((len(self.limits), BINS + 1), np.inf)
        for i, limit in enumerate(self.limits):
            edges[i, :len(limit)] = limit
        inputs, cuts, leaves = map(np.array, zip(*trees))
        return kind(inputs=inputs, limits=edges[inputs, cuts], leaves=leaves)


def _cut(train: DataFrame, features: Sequence[str], label: str) -> _Cut:
    known = F.when(F.col(label).isNull() | F.isnan(label), F.raise_error(F.lit("labels must not be null or NaN"))).otherwise(F.col(label))
    rows = train.select(*[F.col(f"`{f}`").cast("double").alias(f"x{i}") for i, f in enumerate(features)], known.cast("double").alias("label"))
    described = rows.mapInArrow(_summaries, "input int, values array<double>, counts array<double>").toArrow().to_pandas()
    if described.empty:
        raise ValueError("no rows to learn from")
    limits = [bin_limits(np.concatenate(list(d["values"])), np.concatenate(list(d["counts"]))) for _, d in described.groupby("input")]

    def blocks(tasks: int | None) -> RDD:
        return (rows.coalesce(tasks) if tasks else rows).mapInArrow(_blocks(limits), "cells binary, label binary").rdd.map(_unpacked)
    return _Cut(int(described[described["input"] == 0]["counts"].map(sum).sum()), limits, blocks)


def fit_boosted_trees(train: DataFrame, features: Sequence[str], label: str, rounds: int, rate: float, depth: int, min_rows: int,
                      row_share: float = 1.0, feature_share: float = 1.0, seed: int = 1) -> BoostedTreesModel:
    """Boost on the squared error: the first tree fits the label, each further one what is left.

    A further tree counts with ``rate`` times the error's gradient, which is twice the error. Each tree
    sees ``row_share`` of the rows and ``feature_share`` of the inputs. No more tasks are used than
    ``train`` has partitions.
    """
    cut = _cut(train, features, label)
    blocks = cut.blocks(cut.count // _TASK_ROWS + 1)
    settings = (len(features), rounds, rate, depth, min_rows, row_share, feature_share, seed)
    if blocks.getNumPartitions() == 1:
        trees = blocks.mapPartitions(lambda held: [_boost(_HeldRows(held), *settings)]).first()
    else:
        spread = _SpreadRows(blocks.persist(StorageLevel.MEMORY_AND_DISK))
        trees = _boost(spread, *settings)
        spread.errors.unpersist()
        blocks.unpersist()
    return cut.model(BoostedTreesModel, trees)


def fit_forest_trees(train: DataFrame, features: Sequence[str], label: str, trees: int, depth: int, min_rows: int, bootstrap: bool,
                     feature_share: float, seed: int, parts: int = 1) -> list[ForestModel]:
    """A forest as ``parts`` models of equally many trees; every split sees ``feature_share`` of the inputs."""
    cut = _cut(train, features, label)
    settings = (len(features), depth, min_rows, bootstrap, int(np.ceil(feature_share * len(features))))
    if cut.count <= _COPIED_ROWS:
        tasks = min(trees, train.sparkSession.sparkContext.defaultParallelism)

        def grown(task: int, copies: Iterator) -> Iterator[tuple[int, Tree]]:
            held = _HeldRows(block for _, (_, block) in sorted(copies, key=lambda copy: copy[1][0]))
            return ((n, _forest_tree(held, *settings, [seed, n])) for n in range(task, trees, tasks))

        numbered = cut.blocks(None).mapPartitionsWithIndex(lambda part, blocks: (((part, i), block) for i, block in enumerate(blocks)))
        copies = numbered.flatMap(lambda block: ((task, block) for task in range(tasks))).partitionBy(tasks, lambda task: task)
        found = [tree for _, tree in sorted(copies.mapPartitionsWithIndex(grown).collect(), key=lambda numbered: numbered[0])]
    else:
        blocks = cut.blocks(None).persist(StorageLevel.MEMORY_AND_DISK)
        found = run_concurrently([lambda n=n: _forest_tree(_SpreadRows(blocks), *settings, [seed, n]) for n in range(trees)])
        blocks.unpersist()
    found = [tree._replace(leaves=tree.leaves * parts / trees) for tree in found]
    return [cut.model(ForestModel, found[part::parts]) for part in range(parts)]
