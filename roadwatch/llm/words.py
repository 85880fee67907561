"""Words of many texts at once: positions and 64-bit hashes in numpy.

An Arrow batch of texts is treated as one run of UTF-8 bytes. Word characters
are chosen by byte, so every character outside ASCII counts as one; A-Z and a-z
hash alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers so that every bit of the result depends on every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
FOLDED_VALUES = BYTE_VALUES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, ``2**bits`` of each."""
    inverse = np.uint64(pow(int(BASE), -1, 2**64))
    start = np.ones(1, np.uint64)
    size = 2**bits - 1
    return tuple(np.concatenate([start, np.cumprod(np.full(size, b, np.uint64))]) for b in (BASE, inverse))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (null: empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """64-bit hash of each run ``data[start:end]`` of bytes."""
    power, inverse = _powers(max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


@dataclass(frozen=True)
class Words:
    """Words of a slice of texts, in order."""

    hash: np.ndarray
    """64-bit hash of each word."""
    first: np.ndarray
    """Index of each text's first word, and the number of words at the end."""

    @property
    def count(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.count)


def split_words(texts: pa.Array, is_word: np.ndarray) -> Words:
    """Split texts into maximal runs of bytes that ``is_word`` marks, and hash them."""
    return split_runs(*text_bytes(texts), is_word)


def split_runs(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> Words:
    """The same for texts, or parts of texts, given as bytes and the offsets between them."""
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside = np.append(is_word[data], False)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[offsets] = inside[offsets]
    starts = np.flatnonzero(begins)
    breaks = ~inside
    breaks[offsets] = True
    stops = np.flatnonzero(breaks)
    ends = stops[np.searchsorted(stops, starts, "right")]
    return Words(hash_runs(data, starts, ends, FOLDED_VALUES), np.searchsorted(starts, offsets))


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; runs may cross texts."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for j in range(size):
        out = out * BASE + hashes[j : j + n]
    return mix(out)
