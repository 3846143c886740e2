"""License and rights notices in texts, found by diagonal voting.

Every pair of neighbouring words of a text is joined with the word pairs of the notices. A pair
that stands at word ``p`` of the text and ``q`` of a notice votes for diagonal ``p - q``, where the
notice would begin. All votes of one diagonal are an exact passage; words added or left out move
the rest of a long notice to a neighbouring diagonal, so close diagonals are merged before the
share of the notice that was found is checked. The words of the passages left are then compared with
the notice: most must follow in its order, and those that tell licenses apart must all be there.
Only DataFrame functions run, and only the few pairs that meet a notice are ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.tables import Workspace, join_sized

#: Phrases that count wherever their words stand in a row, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Notices that may differ in a few words, and their labels.
NOTICES = {
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "licensed under the apache license version 2 0": "apache-2.0",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation": "gpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
}

#: Characters that end a word once A-Z is lower-cased: ASCII other than 0-9 and a-z.
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Diagonals this close belong to one copy of a notice.
_SLACK = 3
_LEAST_SHARE = 0.8
#: Words that tell licenses apart. A notice is not found without its own; version numbers count too, but for a final 0.
_TELLING = {"mit", "apache", "mozilla", "general", "nc", "sa"}
#: Words that make another license of a notice without them.
_FOREIGN = {"lesser", "library", "affero"}


def words_of(text: Column) -> Column:
    """Lower-case words. The Kelvin sign is replaced first: its lower case is an ASCII k."""
    lower = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ")))
    return F.array_remove(F.split(lower, _BREAKS), "")


def _telling(words: list[str]) -> list[str]:
    return [w for w in words if w in _TELLING or w.isdigit() and w != "0"]


def _words_in_order(passage: Column, notice: Column) -> Column:
    """Length of the longest common subsequence of two word lists."""
    def next_row(row: Column, word: Column) -> Column:
        # row[j]: the length for the passage so far and the first j words of the notice.
        return F.aggregate(F.sequence(F.lit(1), F.size(notice)), F.array(F.lit(0)), lambda new, j: F.concat(new, F.array(F.greatest(
            F.get(row, j), F.element_at(new, -1), F.get(row, j - 1) + (F.get(notice, j - 1) == word).cast("int")))))

    return F.element_at(F.aggregate(passage, F.array_repeat(F.lit(0), F.size(notice) + 1), next_row), -1)


def _verified(texts: DataFrame, passages: DataFrame) -> DataFrame:
    """The ``passages`` (row_key, first, last and the notice's words, telling and foreign) whose words confirm the notice."""
    listed = passages.groupBy("row_key").agg(F.collect_list(F.struct(*[c for c in passages.columns if c != "row_key"])).alias("passages"))
    work = Workspace(texts.sparkSession, "licenses")
    found = (join_sized(texts, work.keep(listed, "passages"), ["row_key"]).select("row_key", words_of(F.col("text")).alias("words"), "passages")
             .select("row_key", F.explode(F.transform("passages", lambda p: F.struct(
                 p.alias("about"), F.slice("words", p["first"] + 1, p["last"] - p["first"] + 1).alias("passage")))).alias("one"))
             .select("row_key", "one.about.*", "one.passage"))
    return found.where((F.size(F.array_except("telling", "passage")) == 0) & ~F.arrays_overlap("foreign", "passage")).where(
        _words_in_order(F.col("passage"), F.col("notice_words")) >= _LEAST_SHARE * F.size("notice_words"))


def find_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None) -> DataFrame:
    """Find license phrases and notices in every whole text of ``docs`` (``doc_id``, ``text``).

    ``phrases`` and ``notices`` map lower-case wording of two words or more to labels. Returns one
    row per input row: ``doc_id``, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and
    ``last_word`` (smallest and largest word position where one begins), ``base_labels`` and
    ``labels`` (of phrases; of phrases and notices; sorted, comma-joined, empty if none) and
    ``score`` (largest share of a phrase or notice found). Null texts count as empty.
    """
    spark = docs.sparkSession
    wanted = [(text, label, True) for text, label in (PHRASES if phrases is None else phrases).items()]
    wanted += [(text, label, False) for text, label in (NOTICES if notices is None else notices).items()]
    pairs = [(i, q, a, b) for i, (text, _, _) in enumerate(wanted) for q, (a, b) in enumerate(zip(text.split(), text.split()[1:]))]
    notice_pairs = spark.createDataFrame(pairs, "notice int, at int, first string, second string").select(
        "notice", "at", F.xxhash64("first", "second").alias("pair"))
    about = spark.createDataFrame(
        [(i, label, base, len(w) - 1, w, _telling(w), sorted(_FOREIGN - set(w))) for i, (text, label, base) in enumerate(wanted) for w in [text.split()]],
        "notice int, label string, base boolean, pairs int, notice_words array<string>, telling array<string>, foreign array<string>")

    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    texts = keyed.select("doc_id", "row_key", words_of(F.col("text")).alias("words"))
    neighbours = F.arrays_zip(F.col("words").alias("a"), F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("b"))
    # The notices are a fixed handful of rows, so they are sent to every task.
    votes = (texts.select("row_key", F.posexplode(neighbours).alias("place", "two"))
             .select("row_key", "place", F.xxhash64("two.a", "two.b").alias("pair"))
             .join(F.broadcast(notice_pairs), "pair")
             .select("row_key", "notice", "at", (F.col("place") - F.col("at")).alias("diagonal")).distinct())
    diagonals = votes.groupBy("row_key", "notice", "diagonal").agg(
        F.count("*").alias("votes"), F.collect_list("at").alias("places")).join(F.broadcast(about.drop("notice_words", "telling", "foreign")), "notice")

    exact = diagonals.where("base AND votes = pairs").select(
        "row_key", "label", "base", F.col("diagonal").alias("start"), F.lit(1.0).alias("share"))
    by_notice = Window.partitionBy("row_key", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_notice) > _SLACK, F.lit(True))
    merged = (diagonals.where("NOT base").withColumn("new", apart.cast("int")).withColumn("copy", F.sum("new").over(by_notice))
              .groupBy("row_key", "notice", "copy", "label", "base", "pairs")
              .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("votes"), F.min("diagonal").alias("start"),
                   F.min(F.col("diagonal") + F.array_min("places")).alias("first"), F.max(F.col("diagonal") + F.array_max("places") + 1).alias("last"))
              .withColumn("share", F.col("votes") / F.col("pairs")).where(F.col("share") >= _LEAST_SHARE))
    passages = merged.join(F.broadcast(about.select("notice", "notice_words", "telling", "foreign")), "notice").drop("notice", "copy", "pairs", "votes")
    verified = _verified(keyed, passages)
    found = (exact.unionByName(verified.select(*exact.columns)).groupBy("row_key").agg(
        F.count_if("base").alias("n_base"), F.min(F.when(F.col("base"), F.col("start"))).alias("first_word"),
        F.max(F.when(F.col("base"), F.col("start"))).alias("last_word"),
        F.collect_set(F.when(F.col("base"), F.col("label"))).alias("base_set"), F.collect_set("label").alias("set"), F.max("share").alias("score")))
    joined = lambda c: F.coalesce(F.array_join(F.array_sort(c), ","), F.lit(""))
    return texts.select("doc_id", "row_key", F.size("words").cast("long").alias("n_words")).join(found, "row_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), F.col("first_word").cast("long").alias("first_word"),
        F.col("last_word").cast("long").alias("last_word"), joined("base_set").alias("base_labels"), joined("set").alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
