"""Vectorised word, line and hash arrays over the bytes of Arrow string columns.

Everything here runs inside a Spark task on slices of some hundred kilobytes. Word and line
identity is a 64-bit hash of the bytes that is equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 18

#: Bytes that end a word: space, tab, line feed, vertical tab, form feed, carriage return.
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Masks that keep the first 0 to 8 bytes of a little-endian word.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_places = np.empty(0, np.uint64)


class Words(NamedTuple):
    """Words of a slice in text order; ``first[i]:first[i + 1]`` are those of row ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


class Lines(NamedTuple):
    """Lines of a slice in text order, without their line feed; ``row`` is the row of each."""

    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into slices of about ``max_bytes`` of text (one row at least).

    Yields the slice, its UTF-8 bytes and the byte offset of every row; null reads as empty.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        if not len(texts):
            continue
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = (np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] is not None
                else np.empty(0, np.uint8))
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
            yield batch.slice(at, to - at), data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
            at = to


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def count_by_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of true bytes of each row."""
    total = np.zeros(len(mask) + 1, np.int64)
    np.cumsum(mask, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Runs of bytes other than ASCII white space; a word never spans two rows."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


def find_lines(data: np.ndarray, offsets: np.ndarray) -> Lines:
    """Pieces between line feeds; a row with n line feeds has n + 1 lines."""
    feeds = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], feeds + 1]))
    ends = np.sort(np.concatenate([offsets[1:], feeds]))
    per_row = 1 + np.searchsorted(feeds, offsets[1:]) - np.searchsorted(feeds, offsets[:-1])
    return Lines(starts, ends, np.repeat(np.arange(len(offsets) - 1), per_row))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (one-to-one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def codes(n: int) -> np.ndarray:
    """The first ``n`` of a fixed sequence of random odd 64-bit numbers."""
    global _places
    if len(_places) < n:
        _places = np.random.default_rng(7_001).integers(0, 2**64, max(n, 1024, 2 * len(_places)), np.uint64) | np.uint64(1)
    return _places[:n]


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """64-bit hash of each word: eight bytes at a time, words over 64 bytes one by one."""
    lengths = words.ends - words.starts
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:-8] = data
    eights = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    out = lengths.astype(np.uint64)
    active, starts, left = slice(None), words.starts, lengths
    for i, code in enumerate(codes(8)):
        piece = eights[starts] & _FIRST_BYTES[np.minimum(left, 8)]
        out[active] += mix(piece ^ code)
        longer = np.flatnonzero(left > 8)
        if not len(longer):
            break
        active = longer if i == 0 else active[longer]
        starts, left = starts[longer] + 8, left[longer] - 8
    for i in np.flatnonzero(lengths > 64):
        out[i] = xxhash.xxh3_64_intdigest(data[words.starts[i]:words.ends[i]])
    return out


def hash_lines(data: np.ndarray, lines: Lines) -> np.ndarray:
    """64-bit hash of the bytes of each line."""
    view = memoryview(np.ascontiguousarray(data))
    return np.fromiter((xxhash.xxh3_64_intdigest(view[a:z]) for a, z in zip(lines.starts.tolist(), lines.ends.tolist())),
                       np.uint64, len(lines.starts))


def hash_grams(words: np.ndarray, n: int) -> np.ndarray:
    """64-bit hash of every ``n`` consecutive word hashes (``len(words) - n + 1`` values)."""
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i, code in enumerate(codes(n)):
        total += words[i:i + count] * code
    return mix(total)


def gram_starts(first: np.ndarray, n: int) -> np.ndarray:
    """Mask over ``hash_grams`` of a slice: true where all ``n`` words lie in one row."""
    total = int(first[-1])
    ok = np.zeros(max(total - n + 1, 0), bool)
    if len(ok):
        row_end = np.repeat(first[1:], np.diff(first))
        ok[:] = np.arange(len(ok)) + n <= row_end[:len(ok)]
    return ok


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return np.ascontiguousarray(x).view(np.int64)


#: Base of the rolling hash and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Rolling:
    """Hashes of arbitrary word spans of a slice from one running sum."""

    def __init__(self, hashes: np.ndarray):
        n = len(hashes) + 1
        if len(_powers[0]) < n:
            for i, base in enumerate((_BASE, _UNBASE)):
                factors = np.full(max(n, 1 << 16), base, np.uint64)
                factors[0] = 1
                _powers[i] = np.multiply.accumulate(factors)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(hashes * _powers[0][:n - 1], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of the words ``starts[i]:ends[i]``, wherever the span stands."""
        return mix((self.sums[ends] - self.sums[starts]) * _powers[1][starts] + (ends - starts).astype(np.uint64))
