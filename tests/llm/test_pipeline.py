"""The stages of the corpus pipeline in sequence, on small tables made up for the tests."""

from __future__ import annotations

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_repeated_rows_keep_one_whole_text(spark, tmp_path):
    text = lambda name, n=60: " ".join(f"{name}{i}" for i in range(n))
    near = text("f").replace("f59", "changed")
    rows = [(1, text("a")), (1, text("a")), (None, text("b")), (None, text("b")), (None, text("c")), (2, text("c")),
            (3, text("d")), (3, text("e")), (4, text("f")), (4, text("f")), (5, near), (6, text("g")), (None, None), (7, None)]
    docs = spark.createDataFrame([(i, t, "en", "a", None) for i, t in rows], SCHEMA)
    for name, stage in [("near", P.keep_one_of_each_group), ("passages", P.cut_repeated_passages)]:
        stage(spark, docs, "").write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
    want = [(1, text("a")), (None, text("b")), (2, text("c")), (3, text("d")), (3, text("e")), (4, text("f")), (6, text("g")), (None, None), (7, None)]
    assert sorted(((r.doc_id, r.text) for r in docs.collect()), key=repr) == sorted(want, key=repr)


def test_scarce_long_texts_reach_their_weight(spark):
    rows = [(i, "word " * (1000 if i < 20 else 100), "en", "a", None) for i in range(320)]
    mixed = P.mix_to_weights(spark, spark.createDataFrame(rows, SCHEMA), "")
    sizes = [len(r.text) for r in mixed.collect()]
    assert abs(sum(n for n in sizes if n == 5000) / sum(sizes) - 0.75) < 0.02
