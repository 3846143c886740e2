"""Exact Jaccard join of documents on word shingles, by parity sketches.

A document's set holds its distinct ``shingle``-word hashes. Hashing the set into bands and
XOR-ing the members of each band gives a parity sketch: a shingle that only one of two sets has
changes one band at most, so sets that differ in D shingles agree in all but D bands. With more
than D bands, any two similar sets share a band's value (the pigeonhole principle), and an
equality join on those values finds every similar pair. Since similar sets have similar sizes,
the number of bands follows the size: sizes are cut into classes, and a set near the top of its
class also enters the next one.

Some bands are spare: similar sets agree in more than one band, so each set may leave out as many
of its most frequent values as it has spare bands and still meets every similar set in a rarer
one. This keeps texts apart that merely have a common passage.

Candidates are then thinned by a short bit sketch whose Hamming distance never exceeds the
number of differing shingles, and verified on the full sets. Nothing is emitted for all pairs
of a group: equal sets are joined once, the sets that share a value are first compared with one
of them, and only sets left in different groups after that are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm import words as W
from touchline.llm.components import connect
from touchline.llm.tables import Workspace, join_sized

SKETCH_LONGS = 16
_SIZE_STEP = 1.5


def _shingles(rows, data, offsets, shingle: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each row; fewer words count as one shingle."""
    data = W.lower_ascii(data)
    words = W.find_words(data, offsets)
    hashes = W.hash_words(data, words)
    grams = W.hash_grams(hashes, shingle)
    out = []
    for a, z in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if z - a >= shingle:
            out.append(np.unique(grams[a:z - shingle + 1]))
        else:
            out.append(W.hash_grams(hashes[a:z], z - a) if z > a else hashes[:0])
    return out


def _signatures(shingle: int):
    """Rows (doc_id, n_shingles, signature): equal signatures stand for equal sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in W.text_slices(batches):
            sets = _shingles(rows, data, offsets, shingle)
            total = np.array([W.mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)
            sizes = np.array([len(s) for s in sets], np.int64)
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "n_shingles": sizes,
                                   "signature": W.signed(W.mix(total + sizes.astype(np.uint64)))})
    return run


def _size_classes(size: int, percent: int) -> list[tuple[int, int]]:
    """(class, bands) that a set of this size enters."""
    out, low, number = [], 1, 0
    while low * percent <= size * 100:
        high = max(low + 1, int(low * _SIZE_STEP))
        if size < high:
            # |A xor B| <= (1 - t) / (1 + t) * (|A| + |B|) for Jaccard >= t
            differing = (100 - percent) * 2 * (high - 1) // (100 + percent)
            out.append((number, differing))
        low, number = high, number + 1
    return out


def _band_values(members: np.ndarray, number: int, differing: int) -> tuple[np.ndarray, int]:
    """Join keys of one set in one size class, and how many of them the set can do without.

    Empty bands tell nothing, and would join unrelated sets. Spare bands allow leaving them out;
    a set with more empty bands than spare ones keeps them all, so no pair is lost.
    """
    if differing == 0:
        return np.array([W.mix(np.array([members.sum(dtype=np.uint64)]))[0]], np.uint64), 0
    bands = differing + 2 + differing // 4
    edges = (np.arange(bands, dtype=np.uint64) << np.uint64(32)) // np.uint64(bands) << np.uint64(32)
    starts = np.searchsorted(members, edges)
    full = np.flatnonzero(np.diff(np.r_[starts, len(members)]))
    values = np.zeros(bands, np.uint64)
    values[full] = np.bitwise_xor.reduceat(W.mix(members), starts[full])
    keys = W.mix(values + W.codes(bands)) ^ np.uint64(number * 0x9E3779B97F4A7C15 & (2**64 - 1))
    return (keys[full], len(full) - differing - 1) if len(full) > differing else (keys, 0)


def _bands(shingle: int, percent: int):
    """Rows (value, doc_id, class, spare), one for each band of each set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in W.text_slices(batches):
            ids = rows.column("doc_id").to_numpy(zero_copy_only=False)
            found = [(doc, number, *_band_values(members, number, differing))
                     for doc, members in zip(ids, _shingles(rows, data, offsets, shingle))
                     for number, differing in (_size_classes(len(members), percent) if len(members) else [])]
            if found:
                docs, numbers, values, spare = zip(*found)
                lengths = [len(v) for v in values]
                yield pa.record_batch({"value": W.signed(np.concatenate(values)), "doc_id": np.repeat(np.array(docs, np.int64), lengths),
                                       "class": np.repeat(np.array(numbers, np.int32), lengths),
                                       "spare": np.repeat(np.array(spare, np.int32), lengths)})
    return run


def _bit_sketch(members: np.ndarray, longs: int) -> list[int]:
    """A bit for each residue of the member hashes: set if an odd number of members has it."""
    places = (W.mix(members) % np.uint64(64 * longs)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=64 * longs) & 1).astype(np.uint8)).view(np.int64).tolist()


def _sketches(shingle: int):
    """Rows (doc_id, size, sketch, fine, coarse) to tell unlike sets apart.

    ``sketch`` has the same length for all sets. ``fine`` grows with the set, so that it also tells
    large ones apart; ``coarse`` is half as long, to compare with the ``fine`` of a smaller set.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longs = pa.list_(pa.int64())
        for rows, data, offsets in W.text_slices(batches):
            sets = _shingles(rows, data, offsets, shingle)
            levels = [2 << max(len(s) // 48, 1).bit_length() for s in sets]
            yield pa.record_batch({
                "doc_id": rows.column("doc_id"), "size": np.array([len(s) for s in sets], np.int64),
                "sketch": pa.array([_bit_sketch(s, SKETCH_LONGS) for s in sets], longs),
                "fine": pa.array([_bit_sketch(s, n) for s, n in zip(sets, levels)], longs),
                "coarse": pa.array([_bit_sketch(s, n // 2) for s, n in zip(sets, levels)], longs)})
    return run


def _members(shingle: int):
    """Rows (doc_id, members) with the full sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in W.text_slices(batches):
            sets = [W.signed(s) for s in _shingles(rows, data, offsets, shingle)]
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "members": pa.array(sets, pa.list_(pa.int64()))})
    return run


def _may_link(percent: int) -> Column:
    """Whether sketches ``a_brief`` and ``b_brief`` leave the similarity possible."""
    hamming = sum(F.bit_count(F.col("a_brief.sketch")[i].bitwiseXOR(F.col("b_brief.sketch")[i])) for i in range(SKETCH_LONGS))
    return (100 + percent) * hamming <= (100 - percent) * (F.col("a_brief.size") + F.col("b_brief.size"))


def _similar(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, shingle: int, percent: int, work: Workspace, name: str) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity; full sets are made for likely pairs only."""
    def side(x: str) -> DataFrame:
        return sketches.select(F.col("doc_id").alias(x), *[F.col(c).alias(f"{x}_{c}") for c in ("size", "fine", "coarse")])

    def hamming(x: str, y: str) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda total, n: total + n)

    same = lambda x, y: F.size(x) == F.size(y)
    differing = (F.when(same("a_fine", "b_fine"), hamming("a_fine", "b_fine"))
                 .when(same("a_fine", "b_coarse"), hamming("a_fine", "b_coarse"))
                 .when(same("a_coarse", "b_fine"), hamming("a_coarse", "b_fine")))  # else the sizes are too far apart
    both = F.col("a_size") + F.col("b_size")
    likely = work.keep(pairs.join(side("a"), "a").join(side("b"), "b").where((100 + percent) * differing <= (100 - percent) * both)
                       .select("a", "b", both.alias("both")), f"{name}_likely")
    ids = work.keep(likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), f"{name}_documents")
    members = work.keep(join_sized(texts, ids, ["doc_id"]).mapInArrow(_members(shingle), "doc_id long, members array<long>"), f"{name}_members")
    full = lambda x: members.select(F.col("doc_id").alias(x), F.col("members").alias(f"{x}_members"))
    common = F.size(F.array_intersect("a_members", "b_members"))
    return work.keep(likely.join(full("a"), "a").join(full("b"), "b")
                     .where(100 * common >= percent * (F.col("both") - common)).select("a", "b").distinct(), name)


def similar_documents(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` needs ``doc_id`` and ``text``. A-Z is lower-cased; words are runs of characters other
    than ASCII white space. A text with fewer words than ``shingle`` is one shingle; a null text or
    one without words has an empty set and is linked with nothing.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of the set) and
    ``component_id``, the smallest ``doc_id`` reachable by links. Rows that share a ``doc_id`` are
    one document to the links. A row without ``doc_id`` is linked with nothing and has no component.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "similarity")
    texts = docs.select("doc_id", "text")
    sets = work.keep(texts.mapInArrow(_signatures(shingle), "doc_id long, n_shingles long, signature long"), "signatures")
    linked = sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    first = linked.groupBy("signature").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = work.keep(join_sized(linked, work.keep(first.drop("last"), "equal_sets"), ["signature"])
                       .where("doc_id != first").select("doc_id", "first").distinct(), "copies")
    # A copy needs no further comparison, unless its id also stands for other texts.
    one_text = (join_sized(linked, copies.select("doc_id").distinct(), ["doc_id"]).groupBy("doc_id")
                .agg(F.min("signature").alias("low"), F.max("signature").alias("high")).where("low = high").select("doc_id"))
    different = join_sized(texts.where("doc_id IS NOT NULL"), work.keep(one_text, "settled"), ["doc_id"], "left_anti")

    # Most band values occur once. They go with the only shuffle that all bands take part in.
    seen = F.count("*").over(Window.partitionBy("value"))
    shared = work.keep(different.mapInArrow(_bands(shingle, percent), "value long, doc_id long, class int, spare int")
                       .withColumn("seen", seen).where("seen > 1"), "shared_bands")
    frequent_first = Window.partitionBy("doc_id", "class").orderBy(F.desc("seen"), F.desc("value"))
    rarer = work.keep(shared.withColumn("place", F.row_number().over(frequent_first))
                      .where("place > spare").select("value", "doc_id"), "rarer_bands")
    centres = work.keep(rarer.groupBy("value").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("high"))
                        .where("a < high").drop("high"), "centres")
    meets = work.keep(join_sized(rarer, centres, ["value"]), "meetings")
    ids = work.keep(meets.select("doc_id").distinct(), "candidates")
    sketches = work.keep(join_sized(texts, ids, ["doc_id"]).mapInArrow(
        _sketches(shingle), "doc_id long, size long, sketch array<long>, fine array<long>, coarse array<long>"), "sketches")

    brief = lambda x: sketches.select(F.col("doc_id").alias(x), F.struct("size", "sketch").alias(f"{x}_brief"))
    stars = meets.where("a < doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    stars = stars.join(brief("a"), "a").join(brief("b"), "b").where(_may_link(percent)).select("a", "b")
    links = _similar(stars, sketches, texts, shingle, percent, work, "star_links")
    groups = connect(links, work, "star_groups")

    # Sets that share a value but not yet a group: compare them with each other.
    placed = (meets.join(groups, "doc_id", "left")
              .select("value", "doc_id", F.coalesce("component_id", "doc_id").alias("place")))
    # A passage makes many values that all stand for the same documents; one of them is enough.
    open_values = (placed.groupBy("value").agg(F.min("place").alias("low"), F.max("place").alias("high"), F.count("*").alias("rows"),
                                               F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("members"))
                   .where("low < high").groupBy("rows", "members").agg(F.min("value").alias("value")).select("value"))
    apart = work.keep(placed.join(open_values, "value"), "apart").join(sketches.select("doc_id", F.struct("size", "sketch").alias("brief")), "doc_id")
    left, right = (apart.select("value", *[F.col(c).alias(n) for c, n in (("doc_id", x), ("place", f"{x}_place"), ("brief", f"{x}_brief"))])
                   for x in "ab")
    likely = (left["value"] == right["value"]) & (F.col("a") < F.col("b")) & (F.col("a_place") != F.col("b_place")) & _may_link(percent)
    pairs = left.join(right, likely).select("a", "b").distinct()
    more = _similar(pairs, sketches, texts, shingle, percent, work, "other_links")

    every = links.unionByName(more).unionByName(copies.select(F.col("first").alias("a"), F.col("doc_id").alias("b")))
    groups = connect(work.keep(every, "links"), work, "groups")
    found = join_sized(sets, groups, ["doc_id"], "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
