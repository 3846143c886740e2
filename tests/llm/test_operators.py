"""Each operator against a brute-force version, on small odd tables."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchline.llm import (archive, boosting, fingerprints, licenses, line_labels, mixture, packing, quality_model, repeats, similarity_join,
                           token_counts, tokens)
from touchline.llm.jobs import vocabulary_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


# --- repeated passages

def brute_repeats(texts, window):
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    for w in words:
        covered = {i + j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(window)}
        yield len(w), len(covered), " ".join(x for i, x in enumerate(w) if i not in covered)


@pytest.mark.parametrize("table,window", [("odd_documents", 35), ("repeated_documents", 10), ("no_documents", 35)])
def test_repeats(request, table, window):
    docs = request.getfixturevalue(table)
    source = docs.select("doc_id", "text").collect()
    want = sorted(((r.doc_id, *x) for r, x in zip(source, brute_repeats([r.text for r in source], window))), key=repr)
    cleaned = repeats.remove_repeats(docs, window)
    assert rows_of(cleaned, "doc_id", "n_words", "n_removed", "kept_text") == want
    assert set(cleaned.columns) == {*docs.columns, "n_removed", "kept_text"}


# --- similarity join

def brute_groups(rows, shingle, percent):
    sets = []
    for doc_id, text in rows:
        w = WORD.findall(lower(text))
        sets.append((doc_id, {tuple(w[i:i + shingle]) for i in range(max(1, len(w) - shingle + 1))} if w else set()))
    place = {i: i for i, _ in sets}
    for a, x in sets:
        for b, y in sets:
            if x and a is not None and b is not None and place[a] != place[b] and 100 * len(x & y) >= percent * len(x | y):
                old, new = max(place[a], place[b]), min(place[a], place[b])
                place = {k: new if v == old else v for k, v in place.items()}
    return sorted(((i, len(s), place[i]) for i, s in sets), key=repr)


@pytest.mark.parametrize("table,shingle,percent", [("odd_documents", 5, 80), ("odd_documents", 1, 50), ("repeated_documents", 4, 85),
                                                   ("no_documents", 4, 85)])
def test_similar_documents(request, table, shingle, percent):
    docs = request.getfixturevalue(table)
    want = brute_groups([(r.doc_id, r.text) for r in docs.collect()], shingle, percent)
    assert rows_of(similarity_join.similar_documents(docs, shingle, percent), "doc_id", "n_shingles", "component_id") == want


def test_repeated_id_keeps_the_links_of_all_its_texts(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(100))
    rows = [(1, text("a")), (3, text("a")), (3, text("e")), (9, text("e").replace("e99", "changed"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.component_id for r in similarity_join.similar_documents(docs).collect()} == {1}


# --- packing

@pytest.mark.parametrize("table", ["odd_documents", "repeated_documents", "no_documents"])
def test_packing(request, table):
    docs, length = request.getfixturevalue(table), 256
    got = packing.pack_documents(docs, vocabulary_path(), length).collect()
    encoder, want = Tokenizer.from_file(vocabulary_path()), []
    for r in docs.select("doc_id", "text").collect():
        ids = np.array([*encoder.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        first = len(ids) if len(ids) <= length else len(ids) % length or length
        edges = [0, *range(first, len(ids) + 1, length)]
        want += [(r.doc_id, i, a, z - a, zlib.crc32(ids[a:z].tobytes())) for i, (a, z) in enumerate(zip(edges, edges[1:]))]
    assert sorted((tuple(r)[:5] for r in got), key=repr) == sorted(want, key=repr)
    ends = Counter()
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset, r.length)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values(), default=0) <= length
    room = []  # plain best fit, piece by piece
    for size in sorted((r.length for r in got), reverse=True):
        left = min((x for x in room if x >= size), default=length)
        if left in room:
            room.remove(left)
        room.append(left - size)
    assert len(ends) <= len(room)


def test_plan_places_every_piece_once():
    counts = {100: 7, 60: 30, 41: 12, 40: 5, 3: 100, 1: 1}
    plan = packing.plan_sequences(counts, 100)
    for length, count in counts.items():
        ranks = [first + i for n, first, copies, _, sequences, _ in plan if n == length for i in range(copies * sequences)]
        assert sorted(ranks) == list(range(count))


# --- web archive

def test_archive_round_trip(spark, tmp_path):
    big = "é" * 600
    pages = [(1, "u", big), (2, None, big), (2, None, big), (3, "v\r\nX: y", "small"), (4, "v", "small"), (None, "w", None), (9, "w", "WARC/1.1\r\n\r\n")]
    archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/a")
    back = archive.read_archive(spark, f"{tmp_path}/a")
    assert rows_of(back.select("page_id", "record_type", "refers_to", F.decode("payload", "UTF-8").alias("html")), "*") == sorted(
        [(i, *(("revisit", 2) if i == 1 else ("response", None)), h or "") for i, _, h in pages], key=repr)
    assert spark.read.parquet(f"{tmp_path}/a/payloads").count() == 4

    archive.export_warc(spark, f"{tmp_path}/a", f"{tmp_path}/warc")
    found = 0
    for path in (tmp_path / "warc").glob("part-*"):
        data = path.read_bytes()
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            size = int(re.search(rb"Content-Length: (\d+)", head)[1])
            assert head.startswith(b"WARC/1.1\r\n") and rest[size:size + 4] == b"\r\n\r\n"
            data, found = rest[size + 4:], found + 1
    assert found == len(pages)


@pytest.mark.parametrize("size,revisits", [(999, 0), (1000, 2)])
def test_only_large_payloads_are_revisited(spark, tmp_path, size, revisits):
    pages = [(i, "u", "x" * size) for i in (4, 9, 6)]
    archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/a")
    back = archive.read_archive(spark, f"{tmp_path}/a").where("record_type = 'revisit'").collect()
    assert len(back) == revisits and {r.refers_to for r in back} <= {9}


def test_damaged_payload_fails(spark, tmp_path):
    archive.write_archive(spark.createDataFrame([(1, "u", "x")], "page_id long, url string, html string"), f"{tmp_path}/a")
    spark.read.parquet(f"{tmp_path}/a/payloads").withColumn("payload", F.lit(b"y")).write.parquet(f"{tmp_path}/b/payloads")
    spark.read.parquet(f"{tmp_path}/a/records").write.parquet(f"{tmp_path}/b/records")
    with pytest.raises(Exception, match="damaged payload"):
        archive.read_archive(spark, f"{tmp_path}/b").collect()


# --- quality rules and classifier

@pytest.mark.parametrize("table", ["odd_documents", "repeated_documents", "no_documents"])
def test_line_metrics(request, table):
    docs, want = request.getfixturevalue(table), []
    for r in docs.collect():
        text = r.text or ""
        w, seen, again = WORD.findall(text), set(), 0
        windows = Counter(zip(w, w[1:], w[2:]))
        covered = {i + j for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for j in range(3)}
        for line in filter(WORD.search, text.split("\n")):
            again += line in seen
            seen.add(line)
        want.append((r.doc_id, len(w), sum(map(len, w)), len(re.findall("[#*$%&|<>]", text)), again, len(covered), len(w) < 50 or 100 * len(covered) > 50 * len(w)))
    judged = line_labels.judge_lines(docs, line_labels.DEFAULT_FIELD)
    assert rows_of(judged, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == sorted(want, key=repr)
    assert judged.where("kept AND base_failed").count() == 0


def test_decoding_finds_the_best_labels():
    rng = np.random.default_rng(1)
    field = line_labels.LineField(np.zeros(1), np.ones(1), np.array([1.0, 0.2]), rng.normal(size=(2, 2)))
    first = np.array([0, 4, 4, 5, 11])
    features = rng.normal(size=(11, 1))
    got, scores = line_labels.decode(field, features, first), field.scores(features)

    def value(labels, a):
        return sum(scores[a + i] * x for i, x in enumerate(labels)) + sum(field.moves[x, y] for x, y in zip(labels, labels[1:]))

    for a, z in zip(first, first[1:]):
        ways = [[n >> i & 1 for i in range(z - a)] for n in range(2 ** (z - a))]
        assert value(list(got[a:z]), a) == pytest.approx(max(value(w, a) for w in ways))


def _labelled(spark, folder):
    return (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))


def test_rules_keep_good_texts(spark, sf_dir):
    docs, labels = _labelled(spark, sf_dir)
    judged = line_labels.judge_lines(docs, line_labels.fit_lines(docs, labels), ["doc_id"]).where("NOT base_failed").join(labels, "doc_id")
    kept = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.98 and kept[0] < 0.2


def test_classifier_on_held_out_documents(spark, sf_dir):
    docs, labels = _labelled(spark, sf_dir)
    scored = quality_model.score_quality(docs, quality_model.fit_quality(docs, labels)).join(labels, "doc_id").where("held_out").toPandas()
    assert len(scored) > 50 and (scored.predicted == scored.quality).mean() > 0.95


def test_classifier_without_labels(spark, repeated_documents):
    labels = spark.createDataFrame([(None, 1), (5, None)], "doc_id long, quality int")
    scored = quality_model.score_quality(repeated_documents, quality_model.fit_quality(repeated_documents, labels))
    assert scored.count() == repeated_documents.count() and scored.where("score = 0.5").count() == scored.count()
    assert line_labels.fit_lines(repeated_documents, labels) is line_labels.DEFAULT_FIELD


def test_trees_learn_an_interaction():
    rows = np.random.default_rng(0).uniform(size=(4000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.3)).astype(float)
    forest = boosting.fit_forest(rows[:3000], labels[:3000])
    assert ((forest.score(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.97


# --- licenses

@pytest.mark.parametrize("table", ["odd_documents", "repeated_documents", "no_documents"])
def test_license_phrases(request, table):
    docs, want = request.getfixturevalue(table), []
    for r in docs.collect():
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(r.text))
        places = [(i, label) for i in range(len(w)) for text, label in licenses.PHRASES.items() if w[i:i + len(text.split())] == text.split()]
        want.append((r.doc_id, len(w), len(places), min((i for i, _ in places), default=None), max((i for i, _ in places), default=None),
                     ",".join(sorted({x for _, x in places}))))
    got = rows_of(licenses.find_licenses(docs), "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert got == sorted(want, key=repr)


def test_changed_notice_is_found(spark):
    notice = next(t for t in licenses.NOTICES if t.startswith("redistribution")).split()
    text = " ".join(["x", *notice[:9], "extra", *notice[9:], "y"])
    docs = spark.createDataFrame([(1, text), (2, " ".join(notice[:9])), (3, "kind Kelvin")], "doc_id long, text string")
    found = {r.doc_id: (r.labels, r.n_words) for r in licenses.find_licenses(docs).collect()}
    assert found == {1: ("bsd", len(notice) + 3), 2: ("", 9), 3: ("", 2)}


@pytest.mark.parametrize("text,labels", [
    ("This work is licensed under the GNU General Public License version 3", "gpl,gpl-3.0"),
    ("This work is licensed under the GNU General Public License version 2", "gpl"),
    ("This work is licensed under the GNU General Public License", "gpl"),
    ("This work is licensed under the GNU Lesser General Public License version 3", "gpl"),
    ("This Source Code Form is subject to the terms of the Eclipse Public License", ""),
    ("Licensed under the Apache License, Version 2.0", "apache-2.0"),
    ("Licensed under CC BY-NC 4.0", "cc-by,cc-by-nc"),
    ("Licensed under CC BY 4.0", "cc-by"),
    ("Released under the MIT license", "mit"),
    ("the MIT license, the MIT license", "")])
def test_notices_of_similar_wording(spark, text, labels):
    docs = spark.createDataFrame([(1, text), (1, text), (None, f"Before. {text}, after")], "doc_id long, text string")
    assert [r.labels for r in licenses.find_licenses(docs).collect()] == [labels] * 3


# --- token counts

@pytest.mark.parametrize("block", [1, 3, 7, 1000])
def test_token_counts(spark, tmp_path, block):
    rng, want = np.random.default_rng(3), []
    for i in range(6):
        ids = rng.choice(4, rng.integers(0, 60) if i else 0, p=[0.15, 0.3, 0.3, 0.25]).astype("<u2")
        ids.tofile(tmp_path / f"{i}.bin")
        lengths = [len(x) for x in "".join(map(str, ids)).split("0")]
        want += [(f"{i}.bin", k, n) for k, n in enumerate(lengths if lengths[-1] else lengths[:-1])]
    counts = token_counts.count_tokens(spark, str(tmp_path), 0, block_tokens=block)
    assert rows_of(counts, F.substring_index("path", "/", -1), "document", "n_tokens") == want


# --- fingerprints

def test_likeness_is_exact(spark):
    rng = np.random.default_rng(2)
    pairs, want = [], {}
    for i, (shared, one, other) in enumerate([(0, 0, 0), (5, 0, 0), (0, 3, 0), (30, 4, 2), (0, 40, 50), (700, 900, 10)]):
        texts = rng.integers(1, 2**60, shared + one + other).tolist()
        pairs.append((i, texts[:shared + one], texts[:shared] + texts[shared + one:]))
        want[i] = shared / len(texts) if texts else 1.0
    df = spark.createDataFrame(pairs, "pair long, one array<long>, other array<long>").select(
        "pair", *[F.transform(c, fingerprints._with_checksum).alias(c) for c in ("one", "other")])
    for cells in (4, fingerprints.CELLS):
        sketched = df.withColumns({f"{c}_sketch": fingerprints.sketch(F.col(c), cells=cells) for c in ("one", "other")})
        assert {r.pair: pytest.approx(r.likeness) for r in fingerprints.likeness(sketched, cells).collect()} == want


def test_fingerprints_follow_the_text(repeated_documents):
    digests = fingerprints.paragraph_digests(F.col("text"))
    found = repeated_documents.select("text", fingerprints.fingerprint(fingerprints.sketch(digests)).alias("print")).fillna("").distinct()
    assert found.count() == found.select("text").distinct().count()
    assert found.select("print").distinct().count() >= found.count() - 1


# --- mixture

def brute_budget(children, budget):
    """children: {name: (room, weight)}; fill all evenly until full."""
    given = dict.fromkeys(children, 0.0)
    while (open_ := {k: w for k, (room, w) in children.items() if w and given[k] < room - 1e-9}) and budget > 1e-9:
        step = min(budget / sum(open_.values()), *((children[k][0] - given[k]) / w for k, w in open_.items()))
        for k, w in open_.items():
            given[k] += step * w
            budget -= step * w
    return given


def test_budgets(spark):
    leaves = [("a", "x", 10), ("a", "y", 1000), ("b", "x", 5), ("b", "z", 7), ("c", "q", 500), ("c", "r", 20), ("d", "r", 50)]
    weights = {"domain": {"a": 1, "b": 5, "c": 2, "d": 0}, "source": {"x": 2}}
    top = brute_budget({d: (sum(n for e, _, n in leaves if e == d), w) for d, w in weights["domain"].items()}, 700)
    want = {(d, s): b for d in top for s, b in brute_budget({s: (n, weights["source"].get(s, 1)) for e, s, n in leaves if e == d}, top[d]).items()}
    got = mixture.share_budget(spark.createDataFrame(leaves, "domain string, source string, capacity long"), ["domain", "source"], weights, 700)
    assert {(r.domain, r.source): pytest.approx(r.budget) for r in got.collect()} == want


@pytest.mark.parametrize("table", ["odd_documents", "repeated_documents", "no_documents"])
def test_mixing(request, table):
    docs = request.getfixturevalue(table).withColumn("n_tokens", mixture.estimated_tokens(F.col("text")))
    everything = mixture.mix_sources(docs, ["lang", "source"], {}, share=1.0)
    assert everything.count() == docs.count() and everything.columns == [*docs.columns, "epoch"]
    half = mixture.mix_sources(docs, ["lang", "source"], {"lang": {"en": 3.0}}, share=0.5, epochs=2, seed=4)
    total = lambda df: df.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    assert total(half) <= 0.5 * total(docs)
    with pytest.raises(ValueError, match="negative weight"):
        mixture.mix_sources(docs, ["lang"], {"lang": {"en": -1.0}})


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_token_files_open_by_every_form_of_path(tmp_path, scheme):
    (tmp_path / "tokens.bin").write_bytes(b"abcd")
    store, path = token_counts.open_store(f"{scheme}{tmp_path}/tokens.bin")
    assert store.open_input_file(path).read() == b"abcd"


def test_added_tokens_in_texts_keep_their_ids():
    texts = ["one <|endoftext|> two", "", "<|endoftext|>", "<|endoftext|><|endoftext|>x", "plain <|endoftext|", ">", "é<|endoftext|>é  é", "", "last"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    found = tokens.encode_marked_rows(data, np.cumsum([0, *(len(t.encode()) for t in texts)]), tokens.read_vocabulary(vocabulary_path()))
    encoder = Tokenizer.from_file(vocabulary_path())
    got = [found.ids[a:z].tolist() for a, z in zip(found.first[:-1], found.first[1:])]
    assert got == [encoder.encode(t, add_special_tokens=False).ids for t in texts]
