"""Corpus pipeline: from raw documents to packed training sequences.

``run(spark, data_dir)`` applies the stages of ``STAGES`` to the documents table. Each stage gets
the Parquet output of the one before, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import line_labels, mixture, packing, repeats, similarity_join
from touchline.llm.jobs import MIX_LEVELS, MIX_WEIGHTS, vocabulary_path, with_domain
from touchline.llm.tables import Workspace, join_sized, read

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the line-based quality rules reject."""
    field = line_labels.fit_lines(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return line_labels.judge_lines(docs.select(COLUMNS), field).where("kept").select(COLUMNS)


def _one_row_per_text(docs: DataFrame, work: Workspace) -> DataFrame:
    """Drop rows that repeat both id and text, and give each other row its own long ``row_key``.

    That is the doc_id, except for rows without one and for further texts under an id that is
    taken: they get a hash above 2^62, so that they come after usual ids.
    """
    with_id = docs.where("doc_id IS NOT NULL")
    taken = work.keep(with_id.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1").select("doc_id"), "repeated_ids")
    clear = join_sized(with_id, taken, ["doc_id"], "left_anti").withColumn("row_key", F.col("doc_id"))
    late = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).bitwiseOR(F.lit(1 << 62))
    others = work.keep(join_sized(with_id, taken, ["doc_id"]).unionByName(docs.where("doc_id IS NULL"))
                       .withColumn("row_key", late).dropDuplicates(["row_key"]), "other_rows")
    first = work.keep(others.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("row_key").alias("row_key"))
                      .withColumnRenamed("doc_id", "first_of"), "first_texts")
    others = join_sized(others, first, ["row_key"], "left").withColumn("row_key", F.coalesce("first_of", "row_key")).drop("first_of")
    return clear.unionByName(others)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near duplicates (5-word shingles, similarity 0.8), keep the smallest doc_id.

    Repeated rows and rows without an id are compared like all others, as the next stage would
    cut every copy of a text that is left twice. Different texts under one id all stay.
    """
    work = Workspace(spark, "duplicates")
    rows = _one_row_per_text(docs.select(COLUMNS), work)
    groups = similarity_join.similar_documents(rows.select(F.col("row_key").alias("doc_id"), "text"), shingle=5, percent=80)
    others = work.keep(groups.where("component_id != doc_id").select(F.col("doc_id").alias("row_key")), "others")
    return join_sized(rows, others, ["row_key"], "left_anti").select(COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 35 words that occur more than once; other texts keep their layout."""
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return (repeats.remove_repeats(docs.select(COLUMNS)).withColumn("text", text)
            .withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Choose documents so that domains, languages and sources approach their target weights; scarce ones come twice."""
    return mixture.mix_sources(with_domain(docs.select(COLUMNS)), MIX_LEVELS, MIX_WEIGHTS, share=0.75, epochs=2).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise and pack into sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, vocabulary_path(), length=2048, separator=0)


STAGES = [
    ("quality_rules", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed sequences of the documents table, one row per piece."""
    work = Workspace(spark, "corpus_pipeline")
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = work.keep(stage(spark, docs, data_dir), name)
    return docs
