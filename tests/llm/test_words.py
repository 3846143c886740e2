"""Words, lines and token ids against plain Python over random texts."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from touchline.llm import tokens
from touchline.llm import words as W
from touchline.llm.jobs import vocabulary_path

TEXTS = st.lists(st.none() | st.text("ab'sé \t\n  .1,!\xa0 ü漢🙂\x1c\x85", max_size=60), min_size=1, max_size=8)


def _slices(texts, max_bytes=64):
    return W.text_slices([pa.record_batch({"text": pa.array(texts, pa.string())})], max_bytes=max_bytes)


@settings(deadline=None, max_examples=200)
@given(TEXTS)
def test_words_and_lines(texts):
    seen = {}
    for rows, data, offsets in _slices(texts):
        words, lines = W.find_words(data, offsets), W.find_lines(data, offsets)
        hashes = W.hash_words(data, words)
        for i, text in enumerate(rows.column(0).to_pylist()):
            a, z = words.first[i], words.first[i + 1]
            got = [data[s:e].tobytes() for s, e in zip(words.starts[a:z], words.ends[a:z])]
            assert got == re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())
            assert [data[s:e].tobytes() for s, e, r in zip(*lines) if r == i] == (text or "").encode().split(b"\n")
            for word, value in zip(got, hashes[a:z].tolist()):
                assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)


def test_long_words_differ():
    texts = ["x" * 100 + "a", "x" * 100 + "b", "x" * 100 + "a", "abcdefg1", "abcdefg2"]
    (_, data, offsets), = _slices(texts, 10_000)
    values = W.hash_words(data, W.find_words(data, offsets))
    assert values[0] == values[2] and len(set(values.tolist())) == 4


@settings(deadline=None, max_examples=200)
@given(TEXTS)
def test_token_ids_equal_those_of_whole_texts(texts):
    whole = Tokenizer.from_file(vocabulary_path())
    vocabulary = tokens.read_vocabulary(vocabulary_path())
    for rows, data, offsets in _slices(texts):
        found = tokens.encode_rows(data, offsets, vocabulary)
        for i, text in enumerate(rows.column(0).to_pylist()):
            want = whole.encode(text or "", add_special_tokens=False).ids
            assert found.ids[found.first[i]:found.first[i + 1]].tolist() == want


def test_span_hashes_don_t_depend_on_their_place():
    hashes = W.mix(np.arange(10, dtype=np.uint64))
    rolling = W.Rolling(np.r_[hashes, hashes])
    a, b = rolling.spans(np.array([2, 12]), np.array([7, 17]))
    assert a == b
