"""Counts over the words and lines of texts, for a whole slice at a time."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from touchline.llm import words as W


def _bytes_of(text: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(text.encode())] = True
    return table


SYMBOLS = _bytes_of("#*$%&|<>")
_CLASSES = {"symbols": SYMBOLS, "capitals": _bytes_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), "digits": _bytes_of("0123456789"),
            "marks": _bytes_of("!?"), "stops": _bytes_of(".,;:")}

LINE_FEATURES = ("words", "word_bytes", *_CLASSES, "repeated", "duplicate")


class TextCounts(NamedTuple):
    """Per row, and per line that has a word; ``first`` are the lines' places by row."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    distinct_words: np.ndarray
    first: np.ndarray
    line_words: np.ndarray
    features: np.ndarray


def _equal_to_earlier(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys), bool)
    again[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return again


def _in_repeated_windows(hashes: np.ndarray, words: W.Words, width: int) -> np.ndarray:
    """Words inside a window of ``width`` words that occurs twice or more in its row."""
    begin = np.flatnonzero(W.gram_starts(words.first, width))
    row = np.searchsorted(words.first, begin, "right").astype(np.uint64)
    keys = W.mix(W.hash_grams(hashes, width)[begin] + row * W.codes(2)[1])
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(keys), bool)
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    change = np.zeros(len(hashes) + 1, np.int64)
    change[begin[twice]] += 1
    change[begin[twice] + width] -= 1
    return np.cumsum(change)[:-1] > 0


def count_texts(data: np.ndarray, offsets: np.ndarray) -> TextCounts:
    words, lines = W.find_words(data, offsets), W.find_lines(data, offsets)
    hashes = W.hash_words(data, words)
    rows = len(offsets) - 1

    begin, end = np.searchsorted(words.starts, lines.starts), np.searchsorted(words.starts, lines.ends)
    filled = end > begin
    lines = W.Lines(lines.starts[filled], lines.ends[filled], lines.row[filled])
    begin, end = begin[filled], end[filled]
    duplicate = _equal_to_earlier(W.mix(W.hash_lines(data, lines) + lines.row.astype(np.uint64) * W.codes(2)[1]))
    repeated = _in_repeated_windows(hashes, words, 3)
    distinct = ~_equal_to_earlier(W.mix(hashes + np.repeat(np.arange(rows, dtype=np.uint64), np.diff(words.first)) * W.codes(2)[1]))

    def sums(values: np.ndarray, a: np.ndarray, z: np.ndarray) -> np.ndarray:
        total = np.zeros(len(values) + 1, np.int64)
        np.cumsum(values, out=total[1:])
        return total[z] - total[a]

    line_words = end - begin
    word_bytes = sums(words.ends - words.starts, begin, end)
    size = np.maximum(word_bytes, 1)
    features = np.column_stack([
        np.log1p(line_words), word_bytes / line_words if len(line_words) else line_words,
        *(sums(table[data], lines.starts, lines.ends) / size for table in _CLASSES.values()),
        sums(repeated, begin, end) / np.maximum(line_words, 1), duplicate])
    first_word, last_word = words.first[:-1], words.first[1:]
    return TextCounts(
        np.diff(words.first), W.count_by_row(((data & 0xC0) != 0x80) & ~W._SPACE[data], offsets),
        W.count_by_row(SYMBOLS[data], offsets), np.bincount(lines.row, duplicate, rows).astype(np.int64),
        sums(repeated, first_word, last_word), sums(distinct, first_word, last_word),
        np.searchsorted(lines.row, np.arange(rows + 1)), line_words, features)


DOCUMENT_FEATURES = ("words", "word_bytes", *_CLASSES, "repeated", "duplicate_lines", "distinct", "line_words", "worst_symbols", "worst_repeated")


def describe_texts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``DOCUMENT_FEATURES`` per text: means over its words, and its worst lines."""
    counts = count_texts(data, offsets)
    n_words, n_lines = np.maximum(counts.n_words, 1), np.diff(counts.first)
    weighted = np.zeros((len(counts.features) + 1, counts.features.shape[1]))
    np.cumsum(counts.features * counts.line_words[:, None], axis=0, out=weighted[1:])
    means = (weighted[counts.first[1:]] - weighted[counts.first[:-1]]) / n_words[:, None]
    worst = np.zeros((len(n_words), 2))
    full = n_lines > 0
    if full.any():
        columns = [LINE_FEATURES.index("symbols"), LINE_FEATURES.index("repeated")]
        worst[full] = np.maximum.reduceat(counts.features[:, columns], counts.first[:-1][full])
    return np.column_stack([
        np.log1p(counts.n_words), means[:, 1:-1], counts.n_dup_lines / np.maximum(n_lines, 1),
        counts.distinct_words / n_words, np.log1p(counts.n_words / np.maximum(n_lines, 1)), worst])
