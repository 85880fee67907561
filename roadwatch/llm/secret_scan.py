"""Secret scan by way of a trigram index.

From each rule's regular expression follows a Boolean query: strings that every
match must contain, as trigrams joined by *and* and *or*. Texts are indexed
block by block where they lie: the postings of the trigrams that some rule asks
for are intersected, and only the remaining texts are searched with the regular
expression. Rules without a mandatory trigram search every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import product
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from roadwatch.llm.words import slices, text_bytes

MOST_STRINGS = 64
MOST_CHOICES = 4
SPANS = T.ArrayType(
    T.StructType().add("kind", "string").add("start", "integer").add("end", "integer")
)
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _strings(items) -> set[str] | None:
    """All strings that a short expression matches, or None if they are many."""
    found = {""}
    for kind, value in items:
        if kind is op.LITERAL:
            more = {chr(value)}
        elif kind is op.IN and len(value) <= MOST_CHOICES and all(k is op.LITERAL for k, _ in value):
            more = {chr(v) for _, v in value}
        elif kind is op.SUBPATTERN:
            more = _strings(value[3])
        elif kind is op.BRANCH:
            parts = [_strings(branch) for branch in value[1]]
            more = None if None in parts else set().union(*parts)
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
            more = _strings(value[2])
            more = more and more | {""}
        else:
            more = None
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, more)}
    return found


def mandatory_strings(pattern: str) -> list[set[str]]:
    """Sets of strings of which every match contains one each, all of three characters or more."""
    sets, run = [], []

    def close():
        strings = _strings(run) or {""}
        if min(map(len, strings)) >= 3:
            sets.append({s.lower() for s in strings})
        run.clear()

    def walk(items):
        for item in items:
            if _strings([*run, item]) is not None:
                run.append(item)
                continue
            close()
            kind, value = item
            if kind is op.SUBPATTERN:
                walk(value[3])
            elif kind is op.MAX_REPEAT and value[0]:
                walk(value[2])
                close()
            elif _strings([item]) is not None:
                run.append(item)

    walk(parser.parse(pattern))
    close()
    return sets


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False

    @cached_property
    def expression(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))

    def spans(self, text: str) -> list[tuple[int, int]]:
        return [m.span() for m in self.expression.finditer(text) if len(m[self.group]) >= self.least]


#: Assigned credentials, cloud access keys and long hexadecimal strings, then formats that issuers publish.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----)?"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]+", 40),
    Rule("chat_bot", r"xox[abps]-[A-Za-z0-9-]+", 20),
)


def _trigrams(string: str) -> list[int]:
    raw = string.encode()
    return [a << 16 | b << 8 | c for a, b, c in zip(raw, raw[1:], raw[2:])]


class TrigramIndex:
    """Postings of chosen trigrams over the texts of a block, as one row of bits for each trigram."""

    def __init__(self, rules: Iterable[Rule]):
        self.queries = {r.kind: [[_trigrams(s) for s in strings] for strings in mandatory_strings(r.pattern)] for r in rules}
        wanted = sorted({t for sets in self.queries.values() for strings in sets for string in strings for t in string})
        self.rows = {t: i for i, t in enumerate(wanted)}
        self.row_of = np.zeros(1 << 24, np.int16)
        self.row_of[wanted] = np.arange(1, len(wanted) + 1)

    def index(self, texts: pa.Array) -> None:
        data, offsets = text_bytes(texts)
        self.size, self.postings = len(texts), np.zeros((len(self.rows), len(texts)), bool)
        folded = data.astype(np.int32) + 32 * ((data >= 65) & (data <= 90))
        rows = self.row_of[folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:]]
        at = np.flatnonzero(rows)
        text = np.searchsorted(offsets, at, "right") - 1
        inside = at + 2 < offsets[text + 1]
        self.postings[rows[at[inside]] - 1, text[inside]] = True

    def candidates(self, kind: str) -> np.ndarray:
        """The texts that may hold a match of a rule."""
        left = np.ones(self.size, bool)
        for strings in self.queries[kind]:
            left &= np.any([self.postings[[self.rows[t] for t in string]].all(0) for string in strings], axis=0)
        return np.flatnonzero(left)


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every match of every rule in whole texts.

    Returns ``doc_id, spans`` for each document; a span is ``kind, start, end``
    in code points, end exclusive, ordered by start and then as the rules are.
    Matches of one rule don't overlap, those of different rules may. Null and
    empty texts have none.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TrigramIndex(rules)
        for part in slices(batches):
            index.index(part.column("text"))
            texts, found = part.column("text").to_pylist(), [[] for _ in range(len(part))]
            for rule in rules:
                for i in index.candidates(rule.kind).tolist():
                    found[i] += [(rule.kind, a, b) for a, b in rule.spans(texts[i] or "")]
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in sorted(own, key=lambda s: s[1])] for own in found]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, ARROW_SPANS)], ["doc_id", "spans"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(scan, rows.select("doc_id").schema.add("spans", SPANS))
