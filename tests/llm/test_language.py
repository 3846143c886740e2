"""Language identification on small tables made up for the tests, and on held-out documents."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from touchline.llm import jobs, language

LENGTHS = language.GRAM_LENGTHS


def letter_words(text):
    return ["".join(run) for is_word, run in groupby(text.lower(), str.isalpha) if is_word]


def plain_prediction(training, texts):
    """The same rule over plain dictionaries."""
    counts = {}
    for text, lang in training:
        if text is not None and lang is not None:
            for word in letter_words(text):
                for n in (0, *LENGTHS):
                    grams = [word] if n == 0 else [word[i:i + n] for i in range(len(word) - n + 1)]
                    counts.setdefault((lang, n), Counter()).update(grams)
    langs = sorted({lang for lang, _ in counts}, key=lambda x: (-counts[x, 0].total(), x))

    def evidence(n, gram):
        shares = [counts[x, n][gram] / counts[x, n].total() if counts.get((x, n)) else 0 for x in langs]
        return [math.log1p(share / 1e-7) if share >= language.KNOWN_SHARE else 0 for share in shares]

    for text in texts:
        words = letter_words(text or "")
        if not words or not langs:
            yield "und"
            continue
        total = [0.0] * len(langs)
        for word in words:
            for n in (0, *LENGTHS):
                grams = [word] if n == 0 else [word[i:i + n] for i in range(len(word) - n + 1)]
                known = [e for e in (evidence(n, g) for g in grams) if any(e)]
                if known:
                    total = [t + sum(e[i] for e in known) / len(known) for i, t in enumerate(total)]
                    break
        yield langs[max(range(len(langs)), key=lambda i: total[i])]


@pytest.fixture(scope="module")
def mixed(spark):
    rnd = random.Random(3)
    alphabet = {"xx": "aeioulmn", "yy": "aeiostrk", "zz": "яблокнд"}
    rows = []
    for i in range(120):
        lang = rnd.choice(list(alphabet))
        words = ["".join(rnd.choice(alphabet[lang]) for _ in range(rnd.randint(1, 7))) for _ in range(rnd.choice([1, 3, 40]))]
        rows.append((i, " ".join(words).title(), lang if i % 9 else None, "clash"))
    rows += [(200, None, "xx", ""), (201, "", "xx", ""), (202, "12 ² _!", "yy", ""), (203, "ΩΩ", None, ""), (204, "aeio " * 50_000, "yy", ""), (None, "aeio", "xx", ""),
             (5, "aeio", "xx", ""), (5, "aeio", "xx", "")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string").repartition(3)


def test_predictions(mixed):
    rows = mixed.collect()
    got = language.identify_languages(mixed, language.fit_languages(mixed.where("doc_id % 2 = 0"))).collect()
    want = plain_prediction([(r.text, r.lang) for r in rows if r.doc_id is not None and r.doc_id % 2 == 0], [r.text for r in rows])
    assert sorted(((r.doc_id, r.lang_pred) for r in got), key=repr) == sorted(zip([r.doc_id for r in rows], want), key=repr)
    assert all(0 <= r.score <= 1 for r in got)


def test_rare_words_are_judged_by_their_letters(mixed):
    """Only words with a fifth of all occurrences count as known here."""
    model = language.fit_languages(mixed, known_share=0.2)
    assert len(model.keys) <= 3 * 5 * (1 + len(LENGTHS))
    got = {r.doc_id: r.lang_pred for r in language.identify_languages(mixed, model).collect()}
    assert got[204] == "yy"


def test_nothing_to_learn_from(mixed):
    nothing = mixed.where("false")
    assert language.identify_languages(nothing, language.fit_languages(nothing)).count() == 0
    assert {r.lang_pred for r in language.identify_languages(mixed, language.fit_languages(nothing)).collect()} == {"und"}


def test_held_out_documents(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    share = jobs.document_languages(spark, sf_dir).where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert share > 0.97
