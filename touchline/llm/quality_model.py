"""Quality classifier: boosted trees over counts of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm import words as W
from touchline.llm.boosting import Forest, fit_forest
from touchline.llm.statistics import DOCUMENT_FEATURES, describe_texts

#: Most labelled documents that the trees are fitted on.
TRAINING_DOCUMENTS = 20_000


def is_held_out(doc_id: Column) -> Column:
    """A fixed third of all documents, by CRC-32 of the id, whose labels are never learned."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 3 == 1


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in W.text_slices(batches):
        yield pa.record_batch({"quality": rows.column("quality").cast(pa.int32()),
                               "features": pa.array(describe_texts(data, offsets).tolist(), pa.list_(pa.float64()))})


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Forest:
    """Fit on at most ``most`` labelled documents outside the held-out third, picked by a hash of their id.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (1 good, 0
    bad); rows with a null there are skipped.
    """
    picked = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").where(~is_held_out(F.col("doc_id")))
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most))
    sample = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "quality")
              .mapInArrow(_features, "quality int, features array<double>").toPandas())
    rows = np.array(sample["features"].to_list()).reshape(-1, len(DOCUMENT_FEATURES))
    order = np.lexsort(rows.T)  # the same trees in whatever order tasks deliver the sample
    return fit_forest(rows[order], sample["quality"].to_numpy(np.float64)[order])


def score_quality(docs: DataFrame, forest: Forest) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id``, ``text``); null counts as empty.

    Returns per row ``doc_id``, ``held_out``, ``score`` (0 to 1, higher: label 1 is likelier) and
    ``predicted`` (1 from a score of 0.5 on, else 0).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in W.text_slices(batches):
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "score": forest.score(describe_texts(data, offsets))})

    scored = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
