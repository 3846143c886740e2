"""The Merkle manifest against a plain tree on the driver, on small odd tables."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import manifest
from touchline.llm.tables import Workspace

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """Root and, for each leaf, the siblings [(left, right)] on its way."""
    paths, places, level = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(level) > 1:
        for path, i in zip(paths, places):
            run = i // 8 * 8
            path.append(("".join(level[run:i]), "".join(level[i + 1:run + 8])))
        places = [i // 8 for i in places]
        level = [digest("".join(level[i:i + 8])) for i in range(0, len(level), 8)]
    return (level or [None])[0], paths


def plain_manifest(rows):
    """rows: (doc_id, lang, leaf, received leaf)."""
    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = [(sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))) for lang in langs]
    built = [plain_tree([r[2] for r in tree]) for tree in trees]
    root, above = plain_tree([subroot for subroot, _ in built])
    for tree, (subroot, paths), upper in zip(trees, built, above):
        for (doc_id, _, leaf, received), path in zip(tree, paths):
            folded = received
            for left, right in path + upper:
                folded = digest(left + folded + right)
            yield doc_id, leaf, subroot, root, digest("".join(a + z for a, z in path + upper)), folded, folded == root


def leaf_of(row):
    return digest("".join("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in FIELDS))


@pytest.mark.parametrize("table", ["odd_documents", "repeated_documents", "no_documents"])
@pytest.mark.parametrize("height", [1, 4])
def test_verified_rows(spark, request, table, height):
    docs = request.getfixturevalue(table)
    changed = F.when(F.col("doc_id") % 3 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    rows = docs.select("doc_id", "lang", "text", manifest.leaf_digest([F.col(c) for c in FIELDS]).alias("leaf"),
                       manifest.leaf_digest([*[F.col(c) for c in FIELDS[:-1]], changed]).alias("received_leaf"), F.lit(1).alias("place"), F.lit(1).alias("total"))
    source = docs.select(*FIELDS, changed.alias("received")).collect()
    want = plain_manifest([(r.doc_id, r.lang, leaf_of(r), leaf_of({**r.asDict(), "text": r.received})) for r in source])
    work = Workspace(spark, "test_manifest")
    got = manifest.verify_rows(manifest.write_manifest(rows, "lang", "doc_id", work, height), "doc_id", work, height)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("size", [1, 2, 8, 9, 64, 65, 600])
def test_tree_sizes(spark, size):
    rows = [(i, "en", digest(str(i)), digest(str(i))) for i in range(size)]
    work = Workspace(spark, "test_manifest")
    docs = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, received_leaf string").repartition(5)
    got = manifest.verify_rows(manifest.write_manifest(docs, "lang", "doc_id", work, 1), "doc_id", work, 1)
    assert sorted(map(tuple, got.collect())) == sorted(plain_manifest(rows))


@pytest.mark.parametrize("levels", range(1, 7))
def test_layout_uses_every_place_once(levels):
    places = np.concatenate([manifest.addresses(levels, depth, np.arange(8 ** depth)) for depth in range(levels)])
    assert np.array_equal(np.sort(places), np.arange(len(places)))
    assert places[0] == 0
