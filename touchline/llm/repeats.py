"""Removal of word passages that occur more than once, by De Bruijn compaction.

Every ``window`` consecutive words are an edge of a De Bruijn graph; an edge seen twice is a
repeat. Storing 10^12 edges is what makes this costly, so consecutive edges of a text are
first compacted: all edges that share their smallest ``ANCHOR``-word hash (their minimizer)
form one path, about one row per 10 words. A shorter anchor gives fewer paths, but then common
phrases alone make different passages meet, the more often the more text there is. As the minimizer depends on the edge's words only,
equal edges always lie in paths of the same minimizer.

* A minimizer seen once has no repeated edge; its path is dropped after one aggregation.
* A minimizer whose occurrences all lie on equal paths doesn't branch: the whole path repeats.
* Only paths at a branch are expanded into single edges, which are then counted.

The source coordinates (row, word position) of repeated paths and edges finally mark the words
to remove. Words and edges are compared by 64-bit hashes, edges by two of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm import words as W
from touchline.llm.tables import Workspace, join_sized

ANCHOR = 16
_PLACE_BITS = np.uint64(28)


def _anchor(window: int) -> int:
    """Words of an anchor; a short window takes half its words."""
    return min(ANCHOR, (window + 1) // 2)


def _smallest(grams: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest value among each ``width`` neighbours, the first of equals."""
    place = np.uint64((1 << int(_PLACE_BITS)) - 1)
    best = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
    done = 1
    while done < width:
        step = min(done, width - done)
        best = np.minimum(best[:-step], best[step:])
        done += step
    return (best & place).astype(np.int64)


def _paths(window: int):
    """Rows (row_key, anchor, path, start, edges) of all paths of a text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in W.text_slices(batches):
            words = W.find_words(data, offsets)
            inside = np.flatnonzero(W.gram_starts(words.first, window))
            if not len(inside):
                continue
            hashes = W.hash_words(data, words)
            grams = W.hash_grams(hashes, _anchor(window))
            anchors = _smallest(grams, window - _anchor(window) + 1)[inside]
            row = np.searchsorted(words.first, inside, "right") - 1
            new = np.flatnonzero(np.r_[True, (np.diff(anchors) != 0) | (np.diff(row) != 0)])
            edges = np.diff(np.r_[new, len(inside)])
            starts = inside[new]
            keys = rows.column("row_key").to_numpy(zero_copy_only=False)
            yield pa.record_batch({
                "row_key": keys[row[new]], "anchor": W.signed(grams[anchors[new]]),
                "path": W.signed(W.Rolling(hashes).spans(starts, starts + edges + window - 1)),
                "start": starts - words.first[row[new]], "edges": edges})
    return run


def _edges(window: int):
    """Rows (anchor, edge, row_key, start) of all edges that start in the spans listed with each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in W.text_slices(batches):
            words = W.find_words(data, offsets)
            hashes = W.hash_words(data, words)
            grams = W.hash_grams(hashes, _anchor(window))
            anchors = grams[_smallest(grams, window - _anchor(window) + 1)]
            listed = rows.column("spans")
            row = np.repeat(np.arange(len(rows)), listed.value_lengths().to_numpy(zero_copy_only=False))
            begin, end = (listed.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(2))
            edges = end - begin
            place = np.arange(edges.sum()) - np.repeat(np.cumsum(edges) - edges, edges) + np.repeat(begin, edges)
            row = np.repeat(row, edges)
            starts = place + words.first[row]
            yield pa.record_batch({
                "anchor": W.signed(anchors[starts]), "edge": W.signed(W.Rolling(hashes).spans(starts, starts + window)),
                "row_key": rows.column("row_key").to_numpy(zero_copy_only=False)[row], "start": place})
    return run


def _compacted(spans: DataFrame) -> DataFrame:
    """Join spans (row_key, start, end) that touch or overlap; one row per text with its list ``spans``."""
    in_order = Window.partitionBy("row_key").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(reached.isNull() | (F.col("start") > reached), 1).otherwise(0)
    return (spans.withColumn("apart", apart).withColumn("number", F.sum("apart").over(in_order))
            .groupBy("row_key", "number").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy("row_key").agg(F.collect_list(F.struct("start", "end")).alias("spans")))


def _without(schema: list[str]):
    """Texts without the words of their spans."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in W.text_slices(batches):
            texts, spans = rows.column("text").to_pylist(), rows.column("spans")
            counts, removed, kept = [], [], []
            for i, text in enumerate(texts):
                words = (text or "").encode().split()
                keep = np.ones(len(words), bool)
                if spans[i].is_valid:
                    pairs = spans[i].values
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, pairs.field(0).to_numpy(), 1)
                    np.add.at(change, pairs.field(1).to_numpy(), -1)
                    keep = np.cumsum(change)[:-1] == 0
                    words = [words[j] for j in np.flatnonzero(keep)]
                counts.append(len(keep))
                removed.append(len(keep) - len(words))
                kept.append(b" ".join(words))
            new = {"n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                   "kept_text": pa.array(kept, pa.binary()).cast(pa.string())}
            yield pa.record_batch([new[c] if c in new else rows.column(c) for c in schema], names=schema)
    return run


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove each word that a repeated passage of ``window`` consecutive words covers.

    ``docs`` needs ``doc_id`` and ``text``. Words are runs of characters other than ASCII white
    space. A passage repeats if the same words also start anywhere else, in another row or the
    same one; all its occurrences go, the first included, judged on the input texts.

    Returns the input columns with ``n_words``, ``n_removed`` and ``kept_text`` (the words that
    stay, joined by one space); input columns of these names are replaced. Null and empty texts
    have no words. Rows with equal id and text count as separate occurrences.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "repeats")
    docs = docs.drop("n_words", "n_removed", "kept_text", "row_key", "spans")
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    texts = keyed.select("row_key", "text")

    paths = work.keep(texts.mapInArrow(
        _paths(window), "row_key long, anchor long, path long, start long, edges long"), "paths")
    anchors = work.keep(
        paths.groupBy("anchor").agg(F.count("*").alias("seen"), F.min("path").alias("low"), F.max("path").alias("high"))
        .where("seen > 1").select("anchor", (F.col("low") != F.col("high")).alias("branches")), "anchors")
    repeated = work.keep(join_sized(paths, anchors, ["anchor"]).drop("path"), "repeated_paths")

    at_branches = work.keep(_compacted(repeated.where("branches").select(
        "row_key", "start", (F.col("start") + F.col("edges")).alias("end"))), "paths_at_branches")
    edges = work.keep(join_sized(texts, at_branches, ["row_key"]).mapInArrow(
        _edges(window), "anchor long, edge long, row_key long, start long"), "edges")
    twice = work.keep(edges.groupBy("anchor", "edge").count().where("count > 1").drop("count"), "repeated_edges")
    spans = (repeated.where("NOT branches").select("row_key", "start", (F.col("start") + F.col("edges") + window - 1).alias("end"))
             .unionByName(join_sized(edges, twice, ["anchor", "edge"])
                          .select("row_key", "start", (F.col("start") + window).alias("end"))))
    spans = work.keep(_compacted(spans), "spans")

    fields = [*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
              T.StructField("kept_text", T.StringType())]
    return join_sized(keyed, spans, ["row_key"], "left").mapInArrow(
        _without([f.name for f in fields]), T.StructType(fields))
