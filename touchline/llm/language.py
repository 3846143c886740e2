"""Language identification: known words by their frequency, others by their character n-grams.

Words and n-grams are counted over all training texts. Those that make up a stated share of a
language's words (or n-grams of one length) are known, so a language can have no more of them than
one over that share, however large the corpus is, and the model fits in every task. A word that no
language knows is judged by its longest known n-grams.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm import words as W
from touchline.llm.tables import Workspace

#: Lengths of the n-grams that stand in for unknown words, in the order in which they are tried.
GRAM_LENGTHS = (5, 4, 3, 2, 1)
#: Share of a language's words from which on a word is known; the same holds for n-grams.
KNOWN_SHARE = 1e-5
#: Frequency that stands for "never seen".
_UNSEEN = 1e-7
_SLICE_BYTES = 1 << 20
_MOST_COUNTS = 1 << 21

UNDETERMINED = "und"

_letters = np.empty(0, bool)


class LetterWords(NamedTuple):
    """Words of a slice as spans of its characters; ``first[i]:first[i + 1]`` are those of row ``i``."""

    spans: W.Rolling
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


class Languages(NamedTuple):
    """``gains[i, j]`` is the evidence of the word or n-gram ``keys[i]`` for language ``names[j]``."""

    names: list[str]
    keys: np.ndarray
    gains: np.ndarray


def _find_letters(rows: pa.RecordBatch) -> LetterWords:
    """Runs of letters in lower case."""
    global _letters
    if not len(_letters):
        _letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    texts = [(t or "").lower() for t in rows.column("text").to_pylist()]
    offsets = np.cumsum([0, *map(len, texts)])
    chars = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    inside = np.zeros(len(chars) + 2, bool)
    inside[1:-1] = _letters[chars]
    cut = np.zeros(len(chars) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    return LetterWords(W.Rolling(W.mix(chars.astype(np.uint64))), starts, ends, np.searchsorted(starts, offsets))


def _keys(words: LetterWords, starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Keys of whole words (``length`` 0) or of n-grams, which never equal those of words."""
    return W.mix(words.spans.spans(starts, ends) + np.uint64(length))


def _grams(starts: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every n-gram in the given words, and the number of each word's n-grams."""
    each = np.maximum(ends - starts - length + 1, 0)
    before = np.cumsum(each) - each
    return np.repeat(starts - before, each) + np.arange(each.sum()), each


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (lang, length, gram, n) with counts of words (length 0) and n-grams, summed over a bounded number of them."""
    kept: dict[tuple[str, int], list] = defaultdict(list)
    held = 0

    def summed() -> Iterator[pa.RecordBatch]:
        for (lang, length), parts in kept.items():
            keys, counts = _sum_by_key(*map(np.concatenate, zip(*parts)))
            yield pa.record_batch({"lang": [lang] * len(keys), "length": np.full(len(keys), length, np.int32), "gram": W.signed(keys), "n": counts})
        kept.clear()

    for rows, _, _ in W.text_slices(batches, max_bytes=_SLICE_BYTES):
        words = _find_letters(rows)
        langs, of_row = np.unique(np.array(rows.column("lang").to_pylist(), object), return_inverse=True)
        of_word = np.repeat(of_row, np.diff(words.first))
        whole = _keys(words, words.starts, words.ends, 0)
        for i, lang in enumerate(langs):
            mine = np.flatnonzero(of_word == i)
            keys, first, counts = np.unique(whole[mine], return_index=True, return_counts=True)
            kept[lang, 0].append((keys, counts))
            starts, ends = words.starts[mine[first]], words.ends[mine[first]]
            for length in GRAM_LENGTHS:
                at, each = _grams(starts, ends, length)
                kept[lang, length].append(_sum_by_key(_keys(words, at, at + length, length), np.repeat(counts, each)))
            held += sum(len(kept[lang, length][-1][0]) for length in (0, *GRAM_LENGTHS))
        if held > _MOST_COUNTS:
            yield from summed()
            held = 0
    yield from summed()


def fit_languages(docs: DataFrame, known_share: float = KNOWN_SHARE) -> Languages:
    """Learn every language of ``docs`` (``text``, ``lang``); rows with a null in either are skipped.

    Counts cover all rows. At most ``1 / known_share`` words, and as many n-grams of each length,
    are kept for a language.
    """
    work = Workspace(docs.sparkSession, "languages")
    counts = work.keep(docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
                       .mapInArrow(_count, "lang string, length int, gram long, n long").groupBy("lang", "length", "gram").agg(F.sum("n").alias("n")), "counts")
    totals = counts.groupBy("lang", "length").agg(F.sum("n").alias("total"))
    known = (counts.join(F.broadcast(totals), ["lang", "length"]).withColumn("share", F.col("n") / F.col("total"))
             .where(F.col("share") >= known_share).select("lang", "length", "gram", "share", "total").toArrow())
    lang, share = np.array(known["lang"].to_pylist(), object), known["share"].to_numpy()
    size = {x: t for x, n, t in zip(lang, known["length"].to_pylist(), known["total"].to_pylist()) if n == 0}
    names = sorted(size, key=lambda x: (-size[x], x))
    keys, place = np.unique(known["gram"].to_numpy().view(np.uint64), return_inverse=True)
    gains = np.zeros((len(keys), len(names)), np.float32)
    column = {x: i for i, x in enumerate(names)}
    gains[place, [column[x] for x in lang]] = np.log1p(share / _UNSEEN)
    return Languages(names, keys, gains)


def _look_up(model: Languages, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gains of the keys (zero if unknown), and which are known."""
    at = np.minimum(np.searchsorted(model.keys, keys), len(model.keys) - 1)
    known = model.keys[at] == keys
    return np.where(known[:, None], model.gains[at], np.float32(0)), known


def _word_gains(model: Languages, words: LetterWords) -> np.ndarray:
    """Evidence of each word of a slice for every language."""
    whole, first, place = np.unique(_keys(words, words.starts, words.ends, 0), return_index=True, return_inverse=True)
    gains, known = _look_up(model, whole)
    unknown = np.flatnonzero(~known)
    for length in GRAM_LENGTHS:
        starts, each = _grams(words.starts[first[unknown]], words.ends[first[unknown]], length)
        if len(starts):
            found, hits = _look_up(model, _keys(words, starts, starts + length, length))
            word = np.repeat(np.arange(len(unknown)), each)
            number = np.bincount(word, hits, len(unknown))
            total = np.stack([np.bincount(word, column, len(unknown)) for column in found.T], 1)
            gains[unknown] = total / np.maximum(number, 1)[:, None]
            unknown = unknown[number == 0]
    return gains[place]


def identify_languages(docs: DataFrame, model: Languages) -> DataFrame:
    """The likeliest learned language of every whole text of ``docs`` (``doc_id``, ``text``).

    Returns per row ``doc_id``, ``lang_pred`` and ``score``, the language's share of the evidence of
    an average word (0 to 1). Texts without a letter, null ones included, are ``und`` with score 0,
    and so are all if no language was learned. Without any evidence, the largest language wins.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in W.text_slices(batches, max_bytes=_SLICE_BYTES):
            best, score = [UNDETERMINED] * len(rows), np.zeros(len(rows))
            words = _find_letters(rows)
            number = np.diff(words.first)
            full = np.flatnonzero(number)
            if len(full) and model.names:
                mean = np.add.reduceat(_word_gains(model, words), words.first[full], dtype=np.float64) / number[full][:, None]
                likely = np.exp(mean - mean.max(1, keepdims=True))
                score[full] = 1 / likely.sum(1)
                for i, j in zip(full, mean.argmax(1)):
                    best[i] = model.names[j]
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "lang_pred": best, "score": score})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
