"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its features are shares of kinds of characters and
of repeated words, its own and those of the lines around it; weights on pairs
of neighbouring labels carry the decision from line to line. The quality of a
document is the mean probability of a good line, weighted by length.

The model learns from documents labelled as a whole: all lines of a document
take its label.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.chains import marginals
from roadwatch.llm.words import SPACE, slices, split_runs, text_bytes

TRAINING_DOCUMENTS = 4000
ACCEPTED = 0.3
STEPS = 150
RATE = 0.1
PENALTY = 1e-3
BYTES = np.arange(256)
KINDS = [
    (BYTES >= 65) & (BYTES <= 90),
    (BYTES >= 97) & (BYTES <= 122) | (BYTES >= 128),
    (BYTES >= 48) & (BYTES <= 57),
    SPACE,
    np.isin(BYTES, [ord(c) for c in ".,;:?'\"()-"]),
]


@dataclass
class Lines:
    """Features and byte lengths of the lines of some documents; every document has one line at least."""

    features: np.ndarray
    length: np.ndarray
    count: np.ndarray


@dataclass
class Model:
    """Weights of the features and of neighbouring pairs of labels (0 bad, 1 good)."""

    weights: np.ndarray
    pairs: np.ndarray
    centre: np.ndarray
    scale: np.ndarray


def describe_lines(texts: pa.Array) -> Lines:
    """The lines of whole texts (null: one empty line)."""
    data, offsets = text_bytes(texts)
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.sort(np.concatenate([offsets[:-1], breaks]))
    bounds = np.append(starts, len(data))
    length = np.diff(bounds)
    shares = []
    for kind in KINDS:
        sums = np.concatenate([[0], np.cumsum(kind[data])])
        shares.append((sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(length, 1))
    words = split_runs(data, bounds, ~SPACE)
    again = np.concatenate([[0], np.cumsum(np.append(False, words.hash[1:] == words.hash[:-1])[: len(words.hash)])])
    repeated = (again[words.first[1:]] - again[words.first[:-1]]) / np.maximum(words.count, 1)
    upper, lower, digits, space, stops = shares
    other = np.where(length > 0, 1 - sum(shares), 0)
    own = np.stack([upper, lower, digits, space, stops, other, repeated, np.log1p(length), length / (1 + words.count)], 1)
    around = own[:, [0, 5, 6]]
    before, after = np.roll(around, 1, 0), np.roll(around, -1, 0)
    count = 1 + np.diff(np.searchsorted(breaks, offsets, "right"))
    first = np.cumsum(count) - count
    before[first], after[first + count - 1] = 0, 0
    return Lines(np.concatenate([own, before, after], 1), length, count)


def train(lines: Lines, good: np.ndarray) -> Model:
    """Fit a model to documents labelled 0 or 1 by gradient ascent on the penalised likelihood."""
    centre, scale = lines.features.mean(0), lines.features.std(0) + 1e-6
    inputs = np.append((lines.features - centre) / scale, np.ones((len(lines.features), 1)), 1)
    labels = np.repeat(good, lines.count)
    inner = np.bincount(good, np.maximum(lines.count - 1, 0), 2)
    state = np.zeros(inputs.shape[1] + 4)
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, STEPS + 1):
        weights, pairs = state[:-4], state[-4:].reshape(2, 2)
        scores = np.stack([np.zeros(len(inputs)), inputs @ weights], 1)
        chance, expected = marginals(scores, pairs, lines.count)
        slope = np.append(inputs.T @ (labels - chance[:, 1]), np.diag(inner) - expected) / len(good) - PENALTY * state
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        state = state + RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Model(state[:-4], state[-4:].reshape(2, 2), centre, scale)


def score_texts(texts: pa.Array, model: Model) -> np.ndarray:
    """Length-weighted probability of good lines in each text."""
    lines = describe_lines(texts)
    good = ((lines.features - model.centre) / model.scale) @ model.weights[:-1] + model.weights[-1]
    chance, _ = marginals(np.stack([np.zeros_like(good), good], 1), model.pairs, lines.count)
    first = np.cumsum(lines.count) - lines.count
    weight = lines.length + 1.0
    return np.clip(np.add.reduceat(weight * chance[:, 1], first) / np.add.reduceat(weight, first), 0, 1)


def fit_quality_model(documents: DataFrame, labels: DataFrame, most_documents: int = TRAINING_DOCUMENTS) -> Model:
    """Train on at most ``most_documents`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id, quality``; rows without a quality of 0 or 1 are left
    out. Only features of lines reach the Spark driver. With no labelled
    document every text scores one half.
    """
    chosen = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").dropDuplicates(["doc_id"])
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents)
    known = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            lines = describe_lines(part.column("text"))
            ends = np.cumsum(lines.count)
            rows = np.append(lines.features, lines.length[:, None], 1).astype("<f4")
            packed = [rows[a:b].tobytes() for a, b in zip(ends - lines.count, ends)]
            yield pa.RecordBatch.from_arrays([part.column("quality").cast(pa.int32()), pa.array(packed, pa.binary())], ["quality", "lines"])

    rows = sorted(known.mapInArrow(describe, "quality int, lines binary").collect())
    if not rows:
        width = describe_lines(pa.array([""])).features.shape[1]
        return Model(np.zeros(width + 1), np.zeros((2, 2)), np.zeros(width), np.ones(width))
    width = describe_lines(pa.array([""])).features.shape[1] + 1
    parts = [np.frombuffer(r["lines"], "<f4").reshape(-1, width).astype(float) for r in rows]
    table = np.concatenate(parts)
    return train(Lines(table[:, :-1], table[:, -1], np.array([len(p) for p in parts])), np.array([r["quality"] for r in rows]))


def score_quality(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` of every document; null and empty texts count as one empty line."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score_texts(part.column("text"), model))], ["doc_id", "score"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(score, rows.select("doc_id").schema.add("score", "double"))


def drop_low_quality(documents: DataFrame, model: Model, accepted: float = ACCEPTED) -> DataFrame:
    """The documents that score ``accepted`` or more, with all their columns."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield part.filter(pa.array(score_texts(part.column("text"), model) >= accepted))

    return documents.mapInArrow(keep, documents.schema)
