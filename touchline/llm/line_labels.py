"""Quality rules: a linear-chain conditional random field labels lines as content or boilerplate.

The field scores each line by its counts (symbols, capitals, repeated words, ...) and each pair of
neighbouring labels. Viterbi decoding finds the best labels of a whole text; a text is kept if
enough of its words stand in content lines and it passes two plain length and repetition rules.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm import words as W
from touchline.llm.statistics import LINE_FEATURES, count_texts

#: Most labelled documents that the field is fitted on.
TRAINING_DOCUMENTS = 4000

METRICS = {"n_words": T.LongType(), "word_chars": T.LongType(), "n_symbols": T.LongType(), "n_dup_lines": T.LongType(),
           "n_repeat_words": T.LongType(), "base_failed": T.BooleanType(), "content_share": T.DoubleType(), "kept": T.BooleanType()}


class LineField(NamedTuple):
    """Label 1 is boilerplate. ``moves[i, j]`` scores label j after label i."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    moves: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1]


class _Steps:
    """Lines of many texts laid out step by step: first lines first, longest texts in front."""

    def __init__(self, first: np.ndarray):
        lengths = np.diff(first)
        order = np.argsort(-lengths, kind="stable")
        self.counts = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), "right")
        self.edges = np.r_[0, np.cumsum(self.counts)]
        step = np.repeat(np.arange(len(self.counts)), self.counts)
        self.lines = first[:-1][order][np.arange(self.edges[-1]) - self.edges[step]] + step

    def __iter__(self) -> Iterator[tuple[int, int, int]]:
        """(start of the previous step, start, texts that reach this step), from the second on."""
        return zip(self.edges[:-2].tolist(), self.edges[1:-1].tolist(), self.counts[1:].tolist())


def decode(field: LineField, features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Most likely labels of all lines (Viterbi), for many texts at once."""
    steps = _Steps(first)
    best = np.zeros((len(features), 2))
    best[:, 1] = field.scores(features)[steps.lines]
    came = np.zeros((len(features), 2), np.int8)
    for before, at, n in steps:
        ways = best[before:before + n, :, None] + field.moves
        came[at:at + n] = ways.argmax(1)
        best[at:at + n] += ways.max(1)
    labels = best.argmax(1).astype(np.int8)
    for before, at, n in reversed(list(steps)):
        labels[before:before + n] = came[at:at + n][np.arange(n), labels[at:at + n]]
    out = np.empty(len(features), np.int8)
    out[steps.lines] = labels
    return out


def _expected(scores: np.ndarray, moves: np.ndarray, steps: _Steps) -> tuple[np.ndarray, np.ndarray]:
    """Probability of label 1 per line, and expected number of each move (forward-backward)."""
    ahead = np.zeros((len(scores), 2))
    ahead[:, 1] = scores
    own, behind = ahead.copy(), np.zeros_like(ahead)
    for before, at, n in steps:
        ahead[at:at + n] += np.logaddexp.reduce(ahead[before:before + n, :, None] + moves, axis=1)
    pairs = np.zeros((2, 2))
    for before, at, n in reversed(list(steps)):
        ways = moves + (own[at:at + n] + behind[at:at + n])[:, None, :]
        behind[before:before + n] = np.logaddexp.reduce(ways, axis=2)
        joint = ahead[before:before + n, :, None] + ways
        joint -= np.logaddexp.reduce(joint.reshape(n, 4), axis=1)[:, None, None]
        pairs += np.exp(joint).sum(0)
    total = ahead + behind
    return np.exp(total[:, 1] - np.logaddexp(total[:, 0], total[:, 1])), pairs


def _ascend(field: LineField, features: np.ndarray, first: np.ndarray, labels: np.ndarray, chained: bool,
            rounds: int = 150, rate: float = 0.1) -> LineField:
    """Maximum likelihood by gradient steps with momentum and per-weight scaling."""
    steps = _Steps(first)
    inputs = np.column_stack([(features - field.mean) / field.scale, np.ones(len(features))])[steps.lines]
    truth, seen = labels[steps.lines], np.zeros((2, 2))
    for before, at, n in steps:
        np.add.at(seen, (truth[before:before + n], truth[at:at + n]), 1)
    values = np.r_[field.weights, field.moves.ravel()]
    speed, size = np.zeros_like(values), np.zeros_like(values)
    for i in range(1, rounds + 1):
        moves = values[-4:].reshape(2, 2)
        likely, pairs = _expected(inputs @ values[:-4], moves, steps)
        slope = np.r_[inputs.T @ (truth - likely), (seen - pairs).ravel() * chained] / len(truth) - 1e-3 * values
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        values = values + rate * speed / (1 - 0.9**i) / (np.sqrt(size / (1 - 0.99**i)) + 1e-8)
    return field._replace(weights=values[:-4], moves=values[-4:].reshape(2, 2))


#: Used without labelled texts of both kinds: symbols, capitals, repeats and copied lines speak against a line.
DEFAULT_FIELD = LineField(np.zeros(len(LINE_FEATURES)), np.ones(len(LINE_FEATURES)),
                          np.array([0.0, 0.0, 12.0, 6.0, 2.0, 4.0, 0.0, 3.0, 2.0, -4.0]), np.array([[1.0, -1.0], [-1.0, 1.0]]))


def _line_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in W.text_slices(batches):
        counts = count_texts(data, offsets)
        yield pa.record_batch({"quality": rows.column("quality").cast(pa.int32()), "features": pa.array(
            [counts.features[a:z].ravel().tolist() for a, z in zip(counts.first[:-1], counts.first[1:])], pa.list_(pa.float64()))})


def fit_lines(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> LineField:
    """Fit the field on at most ``most`` labelled documents, picked by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). Lines have no labels of their own:
    a first fit takes over the document's, then lines of bad documents that look like content
    become content, and the chain is fitted on the result.
    """
    picked = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most))
    sample = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "quality")
              .mapInArrow(_line_features, "quality int, features array<double>").where("size(features) > 0").toPandas())
    if sample["quality"].nunique() < 2:
        return DEFAULT_FIELD
    sample = sample.sort_values("features", key=lambda c: c.map(lambda x: (len(x), float(np.sum(x))))).reset_index(drop=True)
    features = np.concatenate(sample["features"].to_list()).reshape(-1, len(LINE_FEATURES))
    lengths = sample["features"].map(len).to_numpy() // len(LINE_FEATURES)
    first = np.r_[0, np.cumsum(lengths)]
    labels_of_lines = np.repeat((sample["quality"] == 0).to_numpy().astype(np.int64), lengths)
    field = LineField(features.mean(0), features.std(0) + 1e-6, np.zeros(features.shape[1] + 1), np.zeros((2, 2)))
    field = _ascend(field, features, first, labels_of_lines, chained=False)
    refined = labels_of_lines * (field.scores(features) > 0)
    return _ascend(field, features, first, refined, chained=True)


def judge_lines(docs: DataFrame, field: LineField, columns: list[str] | None = None, least_share: float = 0.5) -> DataFrame:
    """Judge every whole text by its lines.

    ``docs`` needs ``text``; ``columns`` (default: all) are returned with it, followed by
    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word, equal to an earlier line), ``n_repeat_words`` (words in
    3-word windows found twice or more in the text), ``base_failed`` (under 50 words, or more than
    half of them repeated), ``content_share`` (words in lines labelled content) and ``kept``.
    Columns of these names are replaced. Null and empty texts count 0 and fail.
    """
    columns = [c for c in columns or docs.columns if c not in METRICS]
    needed = docs.select(*dict.fromkeys([*columns, "text"]))
    fields = [*needed.select(*columns).schema.fields, *(T.StructField(k, t) for k, t in METRICS.items())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in W.text_slices(batches):
            counts = count_texts(data, offsets)
            content = decode(field, counts.features, counts.first) == 0
            total = np.r_[0, np.cumsum(counts.line_words * content)]
            share = (total[counts.first[1:]] - total[counts.first[:-1]]) / np.maximum(counts.n_words, 1)
            failed = (counts.n_words < 50) | (100 * counts.n_repeat_words > 50 * counts.n_words)
            metrics = [counts.n_words, counts.word_chars, counts.n_symbols, counts.n_dup_lines, counts.n_repeat_words,
                       failed, share, ~failed & (share >= least_share)]
            yield pa.record_batch([*(rows.column(c) for c in columns), *map(pa.array, metrics)], names=[*columns, *METRICS])

    return needed.mapInArrow(run, T.StructType(fields))
