"""Elias-Fano coded sequences: rising integers in little more than their low bits, read in place."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class EliasFano:
    """A rising sequence as whole low bytes and a bit vector of high parts.

    The bit vector has a one for each value and a zero for each step of the high
    part; ``ones`` counts the ones before each 64-bit word.
    """

    low: np.ndarray
    high: np.ndarray
    ones: np.ndarray
    width: int
    size: int

    @classmethod
    def build(cls, values: np.ndarray) -> EliasFano:
        values = values.astype("<u8")
        size = len(values)
        spread = (int(values[-1]) // size).bit_length() if size else 0
        width = min(7, -(-spread // 8))
        low = values.view(np.uint8).reshape(-1, 8)[:, :width].copy()
        tops = (values >> np.uint64(8 * width)).astype(np.int64)
        bits = np.zeros((int(tops[-1]) + size + 1 if size else 1) // 64 * 64 + 64, np.uint8)
        bits[tops + np.arange(size)] = 1
        high = np.packbits(bits, bitorder="little").view("<u8")
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)[:-1]]).astype("<i8")
        return cls(low.ravel(), high, ones, width, size)

    def _lows(self, at: np.ndarray) -> np.ndarray:
        found = np.zeros(len(at), np.uint64)
        for byte in range(self.width):
            found |= self.low[at * self.width + byte].astype(np.uint64) << np.uint64(8 * byte)
        return found

    def _select(self, ranks: np.ndarray, of_ones: bool) -> np.ndarray:
        """Bit positions of the ones, or zeros, with the given ranks."""
        before = self.ones if of_ones else 64 * np.arange(len(self.ones)) - self.ones
        word = np.searchsorted(before, ranks, "right") - 1
        bits = self.high[word] if of_ones else ~self.high[word]
        left, at = ranks - before[word], np.zeros(len(ranks), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(bits & np.uint64((1 << step) - 1)).astype(np.int64)
            beyond = left >= below
            left, at = np.where(beyond, left - below, left), np.where(beyond, at + step, at)
            bits = np.where(beyond, bits >> np.uint64(step), bits)
        return 64 * word + at

    def access(self, at: np.ndarray) -> np.ndarray:
        """The values at the given places."""
        tops = (self._select(at, True) - at).astype(np.uint64)
        return tops << np.uint64(8 * self.width) | self._lows(at)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, -1 for values that are not there."""
        tops = (values >> np.uint64(8 * self.width)).astype(np.int64)
        steps = 64 * len(self.high) - int(self.ones[-1]) - int(np.bitwise_count(self.high[-1]))
        inside = np.flatnonzero(tops < steps) if self.size else np.zeros(0, np.int64)
        found = np.full(len(values), -1)
        tops, lows = tops[inside], values[inside] & np.uint64((1 << 8 * self.width) - 1)
        start = np.where(tops > 0, self._select(np.maximum(tops - 1, 0), False) - tops + 1, 0)
        place = lower_bound(self._lows, lows, start, self._select(tops, False) - tops)
        hit = place >= 0
        found[inside[hit]] = place[hit]
        return found


def lower_bound(read, values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Binary search of each value in its own range of a stored array; -1 where it is missing."""
    first, last, end = start.copy(), stop.copy(), stop
    while (open_ := np.flatnonzero(first < last)).size:
        middle = (first[open_] + last[open_]) // 2
        below = read(middle) < values[open_]
        first[open_] = np.where(below, middle + 1, first[open_])
        last[open_] = np.where(below, last[open_], middle)
    place, there = np.full(len(values), -1), np.flatnonzero(first < end)
    same = there[read(first[there]) == values[there]]
    place[same] = first[same]
    return place
