"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, `end` int"


def made_up_texts() -> list[tuple]:
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abcdeé") for _ in range(rnd.randint(1, 6)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, base = prose(60), prose(300)
    words = base.split(" ")
    near = [" ".join(words[:i] + ["changed"] + words[i + 1:]) for i in range(10, 290, 20)]
    texts = [None, "", " \n\t ", "one", "one", "One", passage, f"{prose(40)} {passage}\n{prose(30)}", f"{passage} {passage}", base, base,
             *near, *(prose(n) for n in (3, 4, 5, 34, 35, 36, 200)), "same " * 400, f"{prose(20)}\n" * 9, prose(6000),
             f"{prose(30)} Licensed under CC  BY-NC 4.0. All rights\nreserved; all rights reserved."]
    return [(i, t, rnd.choice(["en", "de", None]), rnd.choice(["a", "a", "a", "b", None]), None, "clash", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Unique ids, with nulls, copies, repeated passages, very long and empty texts, and clashing columns."""
    return spark.createDataFrame(made_up_texts(), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def repeated_documents(spark, odd_documents):
    """The same with repeated rows, and rows without an id."""
    more = [(None, "no id " * 60, "en", "a", None, "", 1), (None, None, None, None, None, None, None)]
    return odd_documents.union(odd_documents.where("doc_id % 3 = 0")).union(spark.createDataFrame(more, SCHEMA))


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
