"""Personal data by patterns and by a character-level sequence model.

Patterns with checks (number ranges, check digits, digit counts) find e-mail and
network addresses, payment cards and phone numbers. A bidirectional LSTM with a
conditional random field on top learns from spans that are marked in texts and
adds spans that look alike but miss a pattern. It reads overlapping windows;
each character takes the label from the window that has it nearest its middle,
and neighbouring characters of one label form a span across windows.

All four kinds contain a digit or an at sign, so windows without either hold no
spans and are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.chains import best_labels, marginals
from roadwatch.llm.secret_scan import ARROW_SPANS, SPANS
from roadwatch.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TRIGGER = re.compile(r"[0-9@]")

WINDOW, STRIDE = 96, 48
HIDDEN = 12
TRAINING_DOCUMENTS, TRAINING_WINDOWS = 3000, 12_000
STEPS, BATCH, RATE = 120, 128, 0.02
LEAST_DIGITS = {"email": 0, "ip": 4, "card": 12, "phone": 8}
SIGNS = "@.-_+():/=%,;!#$&*|\"' \n"
OTHER, UPPER, LOWER, DIGIT, LETTER = range(5)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Every e-mail address: the longest name before an at sign and the domain after it."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        end = domain.end() if domain else at + 1
        at = text.find("@", end)


def _passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of all data that the patterns find, by kind and then start."""
    if not TRIGGER.search(text):
        return []
    found = [("email", a, b) for a, b in _emails(text)]
    for m in ADDRESS.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if len(m[0]) >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and _passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _classes() -> np.ndarray:
    table = np.full(128, OTHER, np.uint8)
    for first, last, kind in (("A", "Z", UPPER), ("a", "z", LOWER), ("0", "9", DIGIT)):
        table[ord(first) : ord(last) + 1] = kind
    for i, sign in enumerate(SIGNS):
        table[ord(sign)] = LETTER + 1 + i
    return table


CLASSES = _classes()
N_CLASSES = LETTER + 1 + len(SIGNS)


def windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Starts and character classes of the windows that hold a digit or an at sign."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    classes = np.where(points < 128, CLASSES[np.minimum(points, 127)], LETTER).astype(np.uint8)
    at = np.flatnonzero((classes == DIGIT) | (points == ord("@")))
    blocks = np.unique(at // STRIDE)
    starts = np.unique(np.concatenate([blocks, np.maximum(blocks - 1, 0)])) * STRIDE
    padded = np.append(classes, np.zeros(WINDOW, np.uint8))
    return starts, padded[starts[:, None] + np.arange(WINDOW)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


@dataclass
class Tagger:
    """Weights of both directions of the LSTM, of the labels and of pairs of labels."""

    inputs: np.ndarray
    hidden: np.ndarray
    labels: np.ndarray
    bias: np.ndarray
    pairs: np.ndarray

    @classmethod
    def new(cls) -> Tagger:
        draw = np.random.default_rng(0).normal
        size = len(KINDS) + 1
        inputs = draw(0, 0.3, (2, N_CLASSES, 4 * HIDDEN))
        inputs[:, :, HIDDEN : 2 * HIDDEN] += 1
        weights = (inputs, draw(0, 0.2, (2, HIDDEN, 4 * HIDDEN)), draw(0, 0.2, (2 * HIDDEN, size)), np.zeros(size), np.eye(size))
        return cls(*(w.astype(np.float32) for w in weights))

    def read(self, classes: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Scores of the labels of each character; ``trace`` keeps what training needs."""
        both = np.stack([classes, classes[:, ::-1]])
        state = cell = np.zeros((2, len(classes), HIDDEN), np.float32)
        states = np.empty((2, len(classes), WINDOW, HIDDEN), np.float32)
        for t in range(WINDOW):
            gates = state @ self.hidden
            gates[0] += self.inputs[0][both[0, :, t]]
            gates[1] += self.inputs[1][both[1, :, t]]
            opened, new = _sigmoid(gates[..., : 3 * HIDDEN]), np.tanh(gates[..., 3 * HIDDEN :])
            enter, keep, leave = np.split(opened, 3, -1)
            before, cell = cell, keep * cell + enter * new
            shown = np.tanh(cell)
            if trace is not None:
                trace.append((state, before, enter, keep, leave, new, shown))
            state = leave * shown
            states[:, :, t] = state
        joined = np.concatenate([states[0], states[1][:, ::-1]], -1)
        if trace is not None:
            trace.append((both, joined))
        return joined @ self.labels + self.bias

    def slopes(self, classes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradient of the log-likelihood of marked windows for every weight."""
        trace: list = []
        scores = self.read(classes, trace)
        both, joined = trace.pop()
        size, kinds = len(classes), len(self.bias)
        chance, expected = marginals(scores.reshape(-1, kinds).astype(float), self.pairs.astype(float), np.full(size, WINDOW))
        slope = np.eye(kinds, dtype=np.float32)[labels] - chance.reshape(scores.shape).astype(np.float32)
        seen = np.zeros_like(self.pairs)
        np.add.at(seen, (labels[:, :-1].ravel(), labels[:, 1:].ravel()), 1)
        back = slope @ self.labels.T
        back = np.stack([back[..., :HIDDEN], back[:, ::-1, HIDDEN:]])
        inputs, hidden = np.zeros_like(self.inputs), np.zeros_like(self.hidden)
        d_state = d_cell = np.zeros((2, size, HIDDEN), np.float32)
        for t in reversed(range(WINDOW)):
            state, before, enter, keep, leave, new, shown = trace[t]
            d_state = d_state + back[:, :, t]
            d_cell = d_cell + d_state * leave * (1 - shown**2)
            d_gates = np.concatenate(
                [d_cell * new * enter * (1 - enter), d_cell * before * keep * (1 - keep), d_state * shown * leave * (1 - leave), d_cell * enter * (1 - new**2)], -1
            )
            hidden += state.transpose(0, 2, 1) @ d_gates
            for way in (0, 1):
                np.add.at(inputs[way], both[way, :, t], d_gates[way])
            d_state, d_cell = d_gates @ self.hidden.transpose(0, 2, 1), d_cell * keep
        flat = slope.reshape(-1, kinds)
        return [inputs, hidden, joined.reshape(len(flat), -1).T @ flat, flat.sum(0), seen - expected]


def train(classes: np.ndarray, labels: np.ndarray) -> Tagger:
    """Fit a tagger to windows of character classes and labels (0: none, then ``KINDS``)."""
    tagger, random = Tagger.new(), np.random.default_rng(1)
    weights = [tagger.inputs, tagger.hidden, tagger.labels, tagger.bias, tagger.pairs]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        chosen = random.integers(0, len(classes), BATCH)
        rate = RATE * min(1, 2 * (1 - step / (STEPS + 1)))
        for w, m, s, slope in zip(weights, mean, square, tagger.slopes(classes[chosen], labels[chosen])):
            slope = slope / BATCH
            m += 0.1 * (slope - m)
            s += 0.01 * (slope**2 - s)
            w += rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return tagger


def fit_tagger(documents: DataFrame, most_documents: int = TRAINING_DOCUMENTS, most_windows: int = TRAINING_WINDOWS) -> Tagger | None:
    """Train on the spans that the patterns mark in a bounded sample of documents.

    The sample holds the ``most_documents`` documents with the least hashes of
    their ids, and of their windows as many as ``most_windows``. None if no
    window has a digit or an at sign.
    """
    ids = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents).distinct()
    sample = documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id")

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for text in part.column("text").to_pylist():
                if text and TRIGGER.search(text):
                    labels = np.zeros(len(text) + WINDOW, np.uint8)
                    for kind, a, b in pattern_spans(text):
                        labels[a:b] = 1 + KINDS.index(kind)
                    starts, classes = windows(text)
                    rows += [(c.tobytes(), labels[s : s + WINDOW].tobytes()) for s, c in zip(starts, classes)]
            columns = zip(*rows) if rows else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in columns], ["classes", "labels"])

    found = sample.mapInArrow(mark, "classes binary, labels binary")
    rows = found.orderBy(F.xxhash64("classes"), "classes").limit(most_windows).collect()
    if not rows:
        return None
    return train(*(np.frombuffer(b"".join(r[i] for r in rows), np.uint8).reshape(-1, WINDOW) for i in (0, 1)))


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[str, int, int]]]:
    """The spans that the tagger sees in each text, its windows reconciled."""
    cut = [windows(text) if text and TRIGGER.search(text) else (np.zeros(0, int), np.zeros((0, WINDOW), np.uint8)) for text in texts]
    every = np.concatenate([c for _, c in cut] or [np.zeros((0, WINDOW), np.uint8)])
    labels = [best_labels(tagger.read(every[i : i + 2048]), tagger.pairs) for i in range(0, len(every), 2048)]
    labels = np.concatenate(labels) if labels else every
    inner = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1])
    spans, row = [], 0
    for text, (starts, _) in zip(texts, cut):
        own = labels[row : row + len(starts)]
        row += len(starts)
        spans.append([])
        if not own.any():
            continue
        chosen, depth = np.zeros(len(text) + WINDOW, int), np.full(len(text) + WINDOW, -1)
        for start, label in zip(starts.tolist(), own):
            here = slice(start, start + WINDOW)
            nearer = inner > depth[here]
            chosen[here] = np.where(nearer, label, chosen[here])
            depth[here] = np.maximum(inner, depth[here])
        chosen = np.concatenate([[0], chosen[: len(text)], [0]])
        edges = np.flatnonzero(np.diff(chosen))
        spans[-1] = [(KINDS[chosen[a + 1] - 1], int(a), int(b)) for a, b in zip(edges, edges[1:]) if chosen[a + 1]]
    return spans


def all_spans(texts: list[str], tagger: Tagger | None) -> list[list[tuple[str, int, int, bool]]]:
    """Pattern spans and, where they leave room, plausible spans of the tagger (marked True), by kind and start."""
    found = [[(*s, False) for s in pattern_spans(text or "")] for text in texts]
    more = tagged_spans([text or "" for text in texts], tagger) if tagger else [[]] * len(texts)
    for text, own, extra in zip(texts, found, more):
        taken = [(a, b) for _, a, b, _ in own]
        for kind, a, b in extra:
            part = text[a:b]
            a, b = a + len(part) - len(part.lstrip()), b - len(part) + len(part.rstrip())
            plausible = "@" in part.strip("@") if kind == "email" else len(_digits(part)) >= LEAST_DIGITS[kind]
            whole = not (text[a - 1 : a].isalnum() or text[b : b + 1].isalnum())
            if plausible and whole and all(b <= x or y <= a for x, y in taken):
                own.append((kind, a, b, True))
        own.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
    return found


def find_personal_data(documents: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``doc_id, base, spans`` of every document; a span is ``kind, start, end`` in code points.

    ``base`` holds what the patterns find, ``spans`` also what the tagger adds,
    both by kind and then start. Null and empty texts have none.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = all_spans(part.column("text").to_pylist(), tagger)
            spans = [[[{"kind": k, "start": a, "end": b} for k, a, b, new in own if more or not new] for own in found] for more in (False, True)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(s, ARROW_SPANS) for s in spans)], ["doc_id", "base", "spans"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(scan, rows.select("doc_id").schema.add("base", SPANS).add("spans", SPANS))


def mask_personal_data(documents: DataFrame, tagger: Tagger | None) -> DataFrame:
    """The documents with every span in ``text`` replaced by its kind, as in ``[EMAIL]``.

    Spans that overlap become one, named after the first. Other columns stay as
    they are; null texts stay null.
    """

    def mask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = part.column("text").to_pylist()
            for i, own in enumerate(all_spans(texts, tagger)):
                parts, end = [], 0
                for kind, a, b, _ in sorted(own, key=lambda s: (s[1], -s[2])):
                    if a >= end:
                        parts += [texts[i][end:a], f"[{kind.upper()}]"]
                    end = max(end, b)
                if own:
                    texts[i] = "".join(parts) + texts[i][end:]
            yield part.set_column(part.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return documents.mapInArrow(mask, documents.schema)
