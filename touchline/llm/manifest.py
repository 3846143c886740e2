"""Merkle manifest of a dataset, kept in blocks of van Emde Boas layout.

Every row is a leaf, rows of one group form a tree in the order of their key, and the roots of all
groups form one more tree. Each node is the SHA-256 of up to eight consecutive children. A tree is
stored as aligned subtrees of ``8 ** BLOCK_HEIGHT`` leaves. Their roots are the leaves of the next
layer of blocks, so that a tree of any size is built and read by tasks that hold one block each.

Within a block, the levels are split at half height: first the upper half, then the subtrees below
it, each laid out the same way. A node's address follows from its depth and number alone, without
pointers or knowledge of the cache, and the nodes of a path lie close together.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.tables import Workspace, join_sized

#: Each node has up to 2 ** _BITS children.
_BITS = 3
BLOCK_HEIGHT = 4

_BLOCK = "tree string, total long, block long, nodes array<string>"
_PATH = "array<struct<left: string, right: string>>"


class Manifest(NamedTuple):
    """A written manifest.

    ``leaves`` has one row per dataset row: its place, and the columns it was made with. ``layers``
    hold the blocks of all group trees from the leaves up, ``top`` those of the tree of group roots.
    """

    leaves: DataFrame
    layers: list[DataFrame]
    top: list[DataFrame]
    groups: DataFrame


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256 of a row: each field as its UTF-8 byte count, a colon and its text, or ``-`` for null."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def addresses(levels: int, depth: int, numbers: np.ndarray) -> np.ndarray:
    """Places of the nodes ``numbers`` of one depth (the root has 0) in a full subtree of ``levels`` levels."""
    if levels == 1:
        return np.zeros(len(numbers), np.int64)
    upper = levels // 2
    if depth < upper:
        return addresses(upper, depth, numbers)
    below = _BITS * (depth - upper)
    subtree = numbers >> below
    return _nodes(upper) + subtree * _nodes(levels - upper) + addresses(levels - upper, depth - upper, numbers - (subtree << below))


def _nodes(levels: int) -> int:
    return ((1 << _BITS * levels) - 1) // ((1 << _BITS) - 1)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _height(total: int, most: int) -> int:
    """Levels above the leaves in a block of a layer with ``total`` leaves: only the last block of a tree is lower."""
    return min(most, -(-(total - 1).bit_length() // _BITS))


def _build(block_height: int) -> Callable[[pa.Table], pa.Table]:
    def run(leaves: pa.Table) -> pa.Table:
        """Digests of one block from its leaves (tree, total, block, place, digest)."""
        leaves = leaves.sort_by("place")
        total = leaves["total"][0].as_py()
        height = _height(total, block_height)
        nodes, level = np.full(_nodes(height + 1), "", object), leaves["digest"].to_pylist()
        for depth in range(height, -1, -1):
            nodes[addresses(height + 1, depth, np.arange(len(level)))] = level
            level = [_digest("".join(level[i:i + (1 << _BITS)])) for i in range(0, len(level), 1 << _BITS)]
        return pa.table({"tree": leaves["tree"][:1], "total": [total], "block": leaves["block"][:1],
                         "nodes": pa.array([nodes.tolist()], pa.list_(pa.string()))})
    return run


def _layers(leaves: DataFrame, work: Workspace, name: str, height: int) -> list[DataFrame]:
    """Blocks (tree, total, block, nodes) of all trees, a table for each layer; the leaves are (tree, total, place, digest)."""
    layers, size = [], 1 << _BITS * height
    while True:
        blocks = leaves.withColumn("block", F.floor(F.col("place") / size)).groupBy("tree", "block").applyInArrow(_build(height), _BLOCK)
        layers.append(work.keep(blocks, f"{name}_{len(layers)}"))
        larger = layers[-1].where(F.col("total") > size)
        if larger.isEmpty():
            return layers
        leaves = larger.select("tree", F.ceil(F.col("total") / size).alias("total"), F.col("block").alias("place"), F.col("nodes")[0].alias("digest"))


def _tree_roots(layers: list[DataFrame], height: int) -> DataFrame:
    """The root (tree, root) of every tree: that of its only block in the last layer that it reaches."""
    roots = [layer.where(F.col("total") <= (1 << _BITS * height)).select("tree", F.col("nodes")[0].alias("root")) for layer in layers]
    out = roots[0]
    for more in roots[1:]:
        out = out.unionByName(more)
    return out


def _numbered(rows: DataFrame, order: list[str], work: Workspace, name: str) -> DataFrame:
    """Add ``place`` (from 0) of each row in its ``tree``, and the tree's ``total``.

    Rows are dealt to ranges of the whole order, so that a large tree is numbered by many tasks.
    """
    ranges = work.keep(rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()), f"{name}_ranges")
    sizes, tree = ranges.groupBy("tree", "part").agg(F.count("*").alias("rows")), Window.partitionBy("tree")
    starts = work.keep(sizes.select("tree", "part", F.sum("rows").over(tree).alias("total"),
                                    (F.sum("rows").over(tree.orderBy("part")) - F.col("rows")).alias("start")), f"{name}_starts")
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    return join_sized(ranges.withColumn("place", place), starts, ["tree", "part"]).withColumn("place", F.col("start") + F.col("place")).drop("start", "part")


def write_manifest(rows: DataFrame, group: str, key: str, work: Workspace, height: int = BLOCK_HEIGHT) -> Manifest:
    """Build the manifest of ``rows``, which have a ``leaf`` digest (see ``leaf_digest``), and one of a received copy.

    Each value of the column ``group`` has a tree of its own, null included and first. Leaves follow
    each other by ``key`` (null first); rows that share a key by their digest, so that files and
    partitions don't matter. ``received_leaf`` is kept with the leaves, other columns are not.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = work.keep(_numbered(rows.select(tree.alias("tree"), key, "leaf", "received_leaf"), [key, "leaf"], work, "leaves"), "leaves")
    layers = _layers(leaves.select("tree", "total", "place", F.col("leaf").alias("digest")), work, "layer", height)
    roots = work.keep(_tree_roots(layers, height), "group_roots")
    groups = work.keep(_numbered(roots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("root").alias("subroot")),
                                 ["group"], work, "groups"), "groups")
    return Manifest(leaves, layers, _layers(groups.select("tree", "total", "place", F.col("subroot").alias("digest")), work, "top", height), groups)


def _siblings(nodes: list[str], leaves: int, height: int) -> list[list[tuple[str, str]]]:
    """For each level from the leaves up, the joined digests to the left and right of every node in its run."""
    out = []
    for depth in range(height, 0, -1):
        level, width = [nodes[i] for i in addresses(height + 1, depth, np.arange(leaves)).tolist()], 1 << _BITS
        out.append([("".join(level[i - i % width:i]), "".join(level[i + 1:i - i % width + width])) for i in range(leaves)])
        leaves = -(-leaves // width)
    return out


def _path(siblings: list[list[tuple[str, str]]], place: int) -> list[tuple[str, str]]:
    return [level[place >> _BITS * i] for i, level in enumerate(siblings)]


def _present(row: dict, block_height: int) -> tuple[int, int]:
    """Leaves in a block and its height."""
    return min(1 << _BITS * block_height, row["total"] - (row["block"] << _BITS * block_height)), _height(row["total"], block_height)


def _descend(block_height: int):
    """Rows (tree, place, path) for the leaves of each block, from the path above the block itself."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                leaves, height = _present(row, block_height)
                siblings = _siblings(row["nodes"], leaves, height)
                above = [(s["left"], s["right"]) for s in row["path"]]
                paths = [[{"left": a, "right": z} for a, z in _path(siblings, i) + above] for i in range(leaves)]
                yield pa.record_batch({
                    "tree": [row["tree"]] * leaves, "place": np.arange(leaves) + (row["block"] << _BITS * block_height),
                    "path": pa.array(paths, pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))})
    return run


def _paths(layers: list[DataFrame], paths: DataFrame, height: int) -> DataFrame:
    """Blocks of the lowest layer with the path from each block's root to the end of ``paths`` (tree, path)."""
    size = 1 << _BITS * height
    below = None
    for layer in reversed(layers):
        last = layer.where(F.col("total") <= size).join(paths, "tree")
        blocks = last if below is None else last.unionByName(layer.where(F.col("total") > size).join(below, ["tree", "block"]))
        below = blocks.mapInArrow(_descend(height), f"tree string, place long, path {_PATH}").withColumnRenamed("place", "block")
    return blocks


def _verify(block_height: int, keep: list[str]):
    def run(leaves: pa.Table, blocks: pa.Table) -> pa.Table:
        """Proof and recomputed root of every leaf of one block."""
        row = blocks.to_pylist()[0]
        siblings = _siblings(row["nodes"], *_present(row, block_height))
        above, first = [(s["left"], s["right"]) for s in row["path"]], row["block"] << _BITS * block_height
        proofs, folded = [], []
        for place, digest in zip(leaves["place"].to_pylist(), leaves["received_leaf"].to_pylist()):
            path = _path(siblings, place - first) + above
            proofs.append(_digest("".join(a + z for a, z in path)))
            for left, right in path:
                digest = _digest(left + digest + right)
            folded.append(digest)
        return leaves.select(keep).append_column("proof_sha256", pa.array(proofs, pa.string())).append_column("folded_root", pa.array(folded, pa.string()))
    return run


def verify_rows(manifest: Manifest, key: str, work: Workspace, height: int = BLOCK_HEIGHT) -> DataFrame:
    """Check a received copy of every row against the manifest, by the siblings on its way to the root.

    The manifest's rows need ``received_leaf``, the digest of the copy. Returns per row ``key``,
    ``leaf``, ``subroot`` (root of its group), ``root`` (of the dataset), ``proof_sha256`` (digest of
    all siblings, from the leaf's level up, left to right; of no text if there are none),
    ``folded_root`` (the root that follows from the copy and the siblings) and ``verified``.
    An empty dataset gives no rows.
    """
    size = 1 << _BITS * height
    root = _tree_roots(manifest.top, height).select("root")
    above_top = manifest.top[-1].select("tree", F.array().cast(_PATH).alias("path")).distinct()
    group_paths = _paths(manifest.top, above_top, height).mapInArrow(_descend(height), f"tree string, place long, path {_PATH}")
    paths = work.keep(manifest.groups.join(group_paths.drop("tree"), "place").select(F.col("group").alias("tree"), "path"), "group_paths")
    blocks = work.keep(_paths(manifest.layers, paths, height), "block_paths")
    columns = [key, "tree", "leaf"]
    rows = manifest.leaves.select(*columns, "place", "received_leaf", F.floor(F.col("place") / size).alias("block"))
    types = dict(manifest.leaves.dtypes)
    proved = rows.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(
        _verify(height, columns), ", ".join(f"`{c}` {types[c]}" for c in columns) + ", proof_sha256 string, folded_root string")
    roots = work.keep(manifest.groups.select(F.col("group").alias("tree"), "subroot").crossJoin(F.broadcast(root)), "roots")
    return join_sized(proved, roots, ["tree"]).select(key, "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
