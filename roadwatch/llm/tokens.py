"""Token ids of whole texts from a byte-level tokenizer file.

Byte-level pair encoding never merges across a single space between two
visible characters, so a text can be cut there and each piece encoded by
itself. Pieces repeat a lot: an encoder keeps the bytes and ids of those it has
seen, found again by a 64-bit hash, and hands only new ones to the tokenizer.
Texts that hold a string of an added token, or a piece whose hash is another
piece's, go to the tokenizer whole.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from roadwatch.llm.words import hash_runs, text_bytes

TOKENIZER_FILE = "byte_bpe_50k.json"
TABLE_SIZE = 1 << 22
MOST_PIECES = TABLE_SIZE // 2
MOST_BYTES = 1 << 26
#: The parts of a text that byte-level pair encoding merges within.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Byte-level vocabularies write visible Latin-1 characters as they are and the other bytes as characters from 256 on.
SYMBOLS = {b: 256 + i for i, b in enumerate(b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 255) or b == 173)}
SPACE_SYMBOL = chr(SYMBOLS[32])
#: Bytes that may begin a character that is white space, and second-last bytes of such characters.
MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3])
BEFORE_SPACE_END = np.isin(np.arange(256), [0xC2, 0x9A, 0x80, 0x81])


def default_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts begin, and every single space that surely lies between visible characters."""
    padded = np.concatenate([[0x20, 0x20], data, [0x20]]).astype(np.uint8)
    before, last, after = padded[:-3], padded[1:-2], padded[3:]
    hidden = MAY_BEGIN_SPACE[last] & (last < 0x80) | BEFORE_SPACE_END[before] & (last >= 0x80)
    begins = (data == 0x20) & ~hidden & ~MAY_BEGIN_SPACE[after]
    bounds = offsets[(offsets > 0) & (offsets < len(data))]
    begins[bounds] = begins[0] = True
    return np.flatnonzero(begins)


def _with_room(values: np.ndarray, size: int) -> np.ndarray:
    """The array, or a copy at least twice as long, if it is shorter than ``size``."""
    return values if size <= len(values) else np.concatenate([values, np.zeros(max(len(values), int(size) - len(values)), values.dtype)])


class Encoder:
    """Encodes texts, remembering the ids of pieces between single spaces."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.added = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.part = lru_cache(maxsize=100_000)(self._part)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.numbers = np.zeros(TABLE_SIZE, np.uint64), np.zeros(TABLE_SIZE, np.int32)
        self.ids, self.starts, self.pieces = np.zeros(1 << 20, np.uint32), np.zeros(1 << 18, np.int64), 0
        self.bytes, self.byte_starts, self.byte_count = np.zeros(1 << 20, np.uint8), np.zeros(1 << 18, np.int64), 0

    def _part(self, part: str) -> list[int]:
        symbols = part.encode().decode("latin-1")
        symbols = symbols.replace(" ", SPACE_SYMBOL) if symbols.isprintable() else symbols.translate(SYMBOLS)
        return [token.id for token in self.model.tokenize(symbols)]

    def _tokenize(self, text: str) -> list[int]:
        """Ids of a text from the tokenizer's model, part by part."""
        if text[1:].isalpha() and text[0] == " ":
            return self._part(text)
        return [i for part in PARTS.findall(text) for i in self.part(part)]

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each known piece, -1 for the others."""
        slots = (hashes & np.uint64(TABLE_SIZE - 1)).astype(np.int64)
        there = self.hashes[slots]
        found = np.where(there == hashes, self.numbers[slots], -1)
        left = np.flatnonzero((there != hashes) & (there != 0))
        while len(left):
            slots[left] = (slots[left] + 1) % TABLE_SIZE
            there = self.hashes[slots[left]]
            same = there == hashes[left]
            found[left[same]] = self.numbers[slots[left[same]]]
            left = left[~same & (there != 0)]
        return found

    def _learn(self, hashes: np.ndarray, encoded: list[list[int]], pieces: list[bytes]) -> None:
        """Remember the ids of new pieces."""
        stop = self.pieces + len(encoded)
        ends = self.starts[self.pieces] + np.cumsum([len(x) for x in encoded])
        self.ids, self.starts = _with_room(self.ids, ends[-1]), _with_room(self.starts, stop + 1)
        self.ids[self.starts[self.pieces] : ends[-1]] = np.fromiter(chain.from_iterable(encoded), np.uint32)
        self.starts[self.pieces + 1 : stop + 1] = ends
        ends = self.byte_count + np.cumsum([len(x) for x in pieces])
        self.bytes, self.byte_starts = _with_room(self.bytes, ends[-1]), _with_room(self.byte_starts, stop)
        self.bytes[self.byte_count : ends[-1]] = np.frombuffer(b"".join(pieces), np.uint8)
        self.byte_starts[self.pieces : stop] = np.concatenate([[self.byte_count], ends[:-1]])
        self.byte_count = int(ends[-1])
        slots, numbers = (hashes & np.uint64(TABLE_SIZE - 1)).astype(np.int64), np.arange(self.pieces, stop)
        while len(slots):
            free = self.hashes[slots] == 0
            self.hashes[slots[free]] = hashes[free]
            placed = self.hashes[slots] == hashes
            self.numbers[slots[placed]] = numbers[placed]
            slots, hashes, numbers = (slots[~placed] + 1) % TABLE_SIZE, hashes[~placed], numbers[~placed]
        self.pieces = stop

    def _strange(self, whole: bytes, data: np.ndarray, begins: np.ndarray, which: np.ndarray) -> np.ndarray:
        """Positions of strings of added tokens and of bytes that differ from the piece that was found by hash."""
        found = []
        for token in self.added:
            at = whole.find(token)
            while at >= 0:
                found.append(at)
                at = whole.find(token, at + 1)
        lengths = np.diff(np.append(begins, len(data)))
        # A known piece may be shorter than the bytes compared with it: the index is kept inside the store.
        known = np.arange(len(data)) + np.repeat(self.byte_starts[which] - begins, lengths)
        differ = self.bytes[np.minimum(known, len(self.bytes) - 1)] != data
        return np.concatenate([np.array(found, np.int64), np.flatnonzero(differ)])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids that the tokenizer gives each text without adding tokens around it (null: none)."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return [np.zeros(0, np.uint32)] * len(texts)
        begins = piece_starts(data, offsets)
        ends = np.append(begins[1:], len(data))
        hashes = np.maximum(hash_runs(data, begins, ends), np.uint64(1))
        which = self._find(hashes)
        unknown, whole = np.flatnonzero(which < 0), data.tobytes()
        if len(unknown):
            new, first = np.unique(hashes[unknown], return_index=True)
            if self.pieces + len(new) > MOST_PIECES or self.byte_count + len(data) > MOST_BYTES and self.pieces:
                self._forget()
                new, first, unknown = *np.unique(hashes, return_index=True), np.arange(len(hashes))
            pieces = [whole[a:b] for a, b in zip(begins[unknown[first]].tolist(), ends[unknown[first]].tolist())]
            self._learn(new, [self._tokenize(piece.decode()) for piece in pieces], pieces)
            which[unknown] = self._find(hashes[unknown])
        starts = self.starts[which]
        counts = self.starts[which + 1] - starts
        stops = np.cumsum(counts)
        ids = self.ids[np.arange(stops[-1]) + np.repeat(starts - stops + counts, counts)]
        found = np.split(ids, np.concatenate([[0], stops])[np.searchsorted(begins, offsets[:-1])][1:])
        for text in np.unique(np.searchsorted(offsets, self._strange(whole, data, begins, which), "right") - 1).tolist():
            own = whole[offsets[text] : offsets[text + 1]].decode()
            found[text] = np.array(self.tokenizer.encode(own, add_special_tokens=False).ids, np.uint32)
        return found


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder of this Python process."""
    return Encoder(path)


def ids_crc32(ids: np.ndarray) -> int:
    """CRC-32 of ids written as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))
