"""The corpus operators applied to the tables of a folder; each job takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import archive, language, licenses, line_labels, mixture, packing, quality_model, repeats, similarity_join
from touchline.llm.tables import read
from touchline.session import run_folder


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages of 35 words that occur more than once in the corpus."""
    cleaned = repeats.remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles are at least 85% alike."""
    return similarity_join.similar_documents(read(spark, data_dir, "documents"), shingle=4, percent=85)


def vocabulary_path() -> str:
    """The byte-level BPE tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, tokenised and packed into training sequences of at most 2048 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"), vocabulary_path(), length=2048, separator=0)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All web pages written to an archive that stores equal payloads once, then read back."""
    folder = run_folder(spark, "web_archive")
    archive.write_archive(read(spark, data_dir, "pages"), folder)
    return archive.read_archive(spark, folder).select(
        "page_id", F.length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"),
        "record_type", "refers_to")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-based quality verdict of every document, with the counts behind it."""
    docs = read(spark, data_dir, "documents")
    field = line_labels.fit_lines(docs, read(spark, data_dir, "labels"))
    return line_labels.judge_lines(docs, field, ["doc_id"])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside a held-out third."""
    docs = read(spark, data_dir, "documents")
    return quality_model.score_quality(docs, quality_model.fit_quality(docs, read(spark, data_dir, "labels")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside a held-out third."""
    docs, held_out = read(spark, data_dir, "documents"), quality_model.is_held_out(F.col("doc_id"))
    found = language.identify_languages(docs, language.fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.find_licenses(read(spark, data_dir, "documents"))


#: Target weights of the corpus mix: long texts over short ones, English over other languages.
MIX_LEVELS = ["domain", "lang", "source"]
MIX_WEIGHTS = {"domain": {"long": 3.0, "short": 1.0}, "lang": {"en": 4.0, "*": 1.0}}


def with_domain(docs: DataFrame) -> DataFrame:
    """Add the token estimate, and the domain: texts of 1000 tokens and more are long."""
    return docs.withColumn("n_tokens", mixture.estimated_tokens(F.col("text"))).withColumn(
        "domain", F.when(F.col("n_tokens") >= 1000, "long").otherwise("short"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents chosen to bring domains, languages and sources to their target weights."""
    docs = with_domain(read(spark, data_dir, "documents")).select("doc_id", *MIX_LEVELS, "n_tokens")
    return mixture.mix_sources(docs, MIX_LEVELS, MIX_WEIGHTS, share=0.75, epochs=2)
