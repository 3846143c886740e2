"""Token ids of a byte-level BPE vocabulary, encoding each distinct word once.

The split pattern of these vocabularies always starts a new piece at a single space between two
other characters. Texts can therefore be cut there; each distinct cut of a slice is encoded once,
and the ids of a text are gathered from those of its cuts. Results equal those of encoding whole texts.
"""

from __future__ import annotations

import json
import re
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken

from touchline.llm import words as W

SLICE_BYTES = 4 << 20

#: The vocabularies' split pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes that can't begin a white space character, ASCII or other.
_PLAIN_START = ~W._SPACE
_PLAIN_START[[0xC2, 0xE1, 0xE2, 0xE3]] = False

_encoders: dict[int, tuple[tiktoken.Encoding, np.ndarray, dict[bytes, int]]] = {}


class TokenRows(NamedTuple):
    """Ids of a slice; ``ids[first[i]:first[i + 1]]`` are those of row ``i``."""

    ids: np.ndarray
    first: np.ndarray


def read_vocabulary(path: str) -> bytes:
    """The vocabulary file, for shipping to tasks, so that only the caller needs the file."""
    with open(path, "rb") as file:
        return zlib.compress(file.read())


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _encoder(vocabulary: bytes) -> tuple[tiktoken.Encoding, np.ndarray, dict[bytes, int]]:
    """The encoder, the number of bytes of every token, and the ids of added tokens by their text."""
    key = zlib.crc32(vocabulary)
    if key not in _encoders:
        model, letters = json.loads(zlib.decompress(vocabulary)), _byte_of_letter()
        special = {token["content"]: token["id"] for token in model["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
        sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        sizes[list(ranks.values())] = [len(token) for token in ranks]
        _encoders[key] = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes, {text.encode(): i for text, i in special.items()}
    return _encoders[key]


def encode_rows(data: np.ndarray, offsets: np.ndarray, vocabulary: bytes) -> TokenRows:
    """Token ids of every row of a slice; the text of an added token is read like any other."""
    if not len(data):
        return TokenRows(np.empty(0, np.uint32), np.zeros(len(offsets), np.int64))
    encoder, token_bytes, _ = _encoder(vocabulary)
    other = ~W._SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-2] = (data[1:-1] == 32) & other[:-2] & _PLAIN_START[data[2:]]
    cut[offsets] = True
    edges = np.flatnonzero(cut)
    cuts = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)])
    coded = cuts.dictionary_encode()
    distinct = coded.dictionary
    flat, first = _encode_cuts(distinct, encoder, token_bytes)
    code = coded.indices.to_numpy()
    each = np.diff(first)[code]
    ends = np.cumsum(each)
    where = np.repeat(first[:-1][code] - (ends - each), each)
    where += np.arange(ends[-1])
    return TokenRows(flat[where], np.r_[0, ends][np.searchsorted(edges, offsets)])


def encode_marked_rows(data: np.ndarray, offsets: np.ndarray, vocabulary: bytes) -> TokenRows:
    """Token ids of every row of a slice, where the text of an added token, such as ``<|endoftext|>``, is that token."""
    added = _encoder(vocabulary)[2]
    text = data.tobytes()
    row_of = lambda place: np.searchsorted(offsets, place, "right")
    found = [m for m in re.finditer(b"|".join(map(re.escape, sorted(added, key=len, reverse=True))), text)] if any(t in text for t in added) else []
    found = [m for m in found if row_of(m.start()) == row_of(m.end() - 1)]
    if not found:
        return encode_rows(data, offsets, vocabulary)
    # The texts between added tokens are encoded as rows of their own.
    starts = np.array([m.start() for m in found])
    edges = np.sort(np.concatenate([offsets, starts, [m.end() for m in found]]))
    marks = np.isin(edges[:-1], starts) & (np.diff(edges) > 0)
    between = encode_rows(data[~np.repeat(marks, np.diff(edges))], np.r_[0, np.cumsum(np.where(marks, 0, np.diff(edges)))], vocabulary)
    ids = np.insert(between.ids, between.first[:-1][marks], np.array([added[m[0]] for m in found], np.uint32))
    first = between.first + np.r_[0, np.cumsum(marks)]
    return TokenRows(ids, first[np.searchsorted(edges, offsets)])


def _encode_cuts(distinct: pa.Array, encoder: tiktoken.Encoding, token_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of distinct cuts, and where those of each begin.

    Cuts between two single spaces are encoded as one text, in which they remain separate; the
    tokens' lengths tell where each ends. The first and last ones of rows are encoded alone.
    """
    edges = np.frombuffer(distinct.buffers()[1], np.int64)[distinct.offset:distinct.offset + len(distinct) + 1]
    data = np.frombuffer(distinct.buffers()[2], np.uint8)
    begin, end = data[edges[:-1]], data[edges[1:] - 1]
    second = data[np.minimum(edges[:-1] + 1, edges[1:] - 1)]
    inner = (begin == 32) & _PLAIN_START[second] & ~W._SPACE[end]
    joined = distinct.filter(pa.array(inner))
    sizes = np.diff(edges)[inner]
    text = bytes(joined.buffers()[2])[:sizes.sum()].decode() if len(joined) else ""
    ids = np.array(encoder.encode_ordinary(text), np.uint32)
    lengths = np.zeros(len(distinct), np.int64)
    lengths[inner] = np.diff(np.searchsorted(np.cumsum(token_bytes[ids]), np.r_[0, np.cumsum(sizes)], "right"))
    alone = [encoder.encode_ordinary(piece.decode()) for piece in distinct.filter(pa.array(~inner)).to_pylist()]
    lengths[~inner] = [len(x) for x in alone]
    first = np.r_[0, np.cumsum(lengths)]
    flat = np.empty(first[-1], np.uint32)
    from_joined = np.repeat(inner, lengths)
    flat[from_joined] = ids
    flat[~from_joined] = [i for x in alone for i in x]
    return flat, first
