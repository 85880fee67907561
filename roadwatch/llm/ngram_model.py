"""Language model over runs of three words, kept in Elias-Fano coded tries.

The probability of a word ``w`` after ``a b`` is ``(c(a b w) + k p(w | b)) / (c(a b) + k)``,
that after ``b`` alone ``(c(b w) + k p(w)) / (c(b) + k)``, where ``c`` are counts
over the whole training corpus and ``p(w)`` is the smoothed frequency of the word
alone. A run that no training text has thus falls back to the shorter one. The share
``c(a b w) / (c(a b) + k)`` of a run is stored in a byte, on a logarithmic scale.

Pairs are dealt by hash into shards of even size, so the pairs of a common word
are spread over all of them, and there are as many shards as the corpus needs for
each to fit a task. A shard is a trie of two levels: the hashes of pairs
and their counts, with monotone pointers to the words that follow, and each
following word's hash and share. Shards are files in a shared folder that tasks
map into memory.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.elias_fano import EliasFano, lower_bound
from roadwatch.llm.scratch import materialize, shared_path
from roadwatch.llm.words import BASE, SPACE, Words, mix, slices, split_words

END_WORD = np.uint64(1)
ADDED = 0.1
PRIOR_WEIGHT = 2.0
SUCCESSOR_BYTES = 5
FLUSH_WORDS = 3_000_000
SCORED_BYTES = 8_000_000
LARGE = 255
#: Text whose counts make one shard.
SHARD_BYTES = 8_000_000
#: Shares are stored as the nearest of this many steps to a power of ten, down to 10 ** (-255 / SHARE_STEPS).
SHARE_STEPS = 32
WORDS, PAIRS = 0, 1


def with_ends(words: Words) -> Words:
    """The words of each text followed by the end-of-text word."""
    hashes = np.insert(words.hash, words.first[1:], END_WORD)
    return Words(hashes, words.first + np.arange(len(words.first)))


def _join(parts: list[Words]) -> Words:
    """The words of several slices of texts as those of one."""
    starts = np.cumsum([0, *(len(p.hash) for p in parts)])
    first = [p.first[:-1] + start for p, start in zip(parts, starts)]
    return Words(np.concatenate([p.hash for p in parts]), np.concatenate([*first, starts[-1:]]))


def pair_keys(words: Words) -> np.ndarray:
    """The hash of each word and the one before it, which for a first word is the end of a text."""
    before = np.concatenate([[END_WORD], words.hash[:-1]]).astype(np.uint64)
    before[words.first[:-1]] = END_WORD
    return mix(before * BASE + words.hash)


def _successors(words: Words) -> np.ndarray:
    """The word after each word; the end of a text follows itself."""
    after = np.append(words.hash[1:], END_WORD)
    after[words.first[1:] - 1] = END_WORD
    return after


def _shortened(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - 8 * SUCCESSOR_BYTES)


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each key; it rises with the key."""
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _least_key(shard: int, shards: int) -> np.uint64:
    return np.uint64(-(-(shard << 32) // shards) << 32)


def _planes(values: np.ndarray, width: int) -> bytes:
    """The lowest bytes of all values, then the next ones and so on, so that the empty ones compress."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _from_planes(planes: np.ndarray) -> np.ndarray:
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, : len(planes)] = planes.T
    return values.view("<u8").ravel()


def _deal(level: int, keys: np.ndarray, after: np.ndarray, shards: int) -> pa.RecordBatch:
    """Count equal keys with equal successors and pack those of each shard into one row."""
    order = np.argsort(keys >> np.uint64(24) << np.uint64(24) | after >> np.uint64(40))
    keys, after = keys[order], _shortened(after[order])
    first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (after[1:] != after[:-1])))
    counts = np.diff(np.append(first, len(keys)))
    keys, after = keys[first], after[first]
    bounds = np.searchsorted(_shard(keys, shards), np.arange(shards + 1))
    compress = zstandard.ZstdCompressor(level=1).compress
    rows = []
    for shard, (a, b) in enumerate(zip(bounds, bounds[1:])):
        if b > a:
            steps = np.append(keys[a], keys[a + 1 : b] - keys[a : b - 1])
            rows.append((shard, compress(_planes(steps, 8) + _planes(after[a:b], SUCCESSOR_BYTES) + _planes(counts[a:b], 4))))
    columns = [pa.array([level] * len(rows), pa.int32()), pa.array([s for s, _ in rows], pa.int32()), pa.array([c for _, c in rows], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["level", "shard", "counts"])


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, successors and counts of a shard, sorted and each once."""
    parts = []
    for packed in table.column("counts"):
        raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed.as_py()), np.uint8).reshape(12 + SUCCESSOR_BYTES, -1)
        steps, after, counts = map(_from_planes, np.split(raw, [8, 8 + SUCCESSOR_BYTES]))
        parts.append((np.cumsum(steps, dtype=np.uint64), after, counts))
    keys, after, counts = (np.concatenate(c) for c in zip(*parts))
    order = np.argsort(after)
    order = order[np.argsort(keys[order], kind="stable")]
    keys, after = keys[order], after[order]
    first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (after[1:] != after[:-1])))
    return keys[first], after[first], np.add.reduceat(counts[order].astype(np.int64), first)


def _counter(shards: int):
    """Counts of words, and of pairs with the word after them, gathered over many texts before they are shuffled."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in slices(batches):
            words = with_ends(split_words(part.column("text"), ~SPACE))
            held.append((words.hash, pair_keys(words), _successors(words)))
            size += len(words.hash)
            if size > FLUSH_WORDS:
                yield from _flush(held)
                held, size = [], 0
        if held:
            yield from _flush(held)

    def _flush(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        hashes, keys, after = (np.concatenate(c) for c in zip(*held))
        yield _deal(WORDS, hashes, np.zeros_like(hashes), shards)
        yield _deal(PAIRS, keys, after, shards)

    return count


def _write_arrays(folder: str, arrays: dict[str, np.ndarray]) -> str:
    """Write arrays to a new file, each at a multiple of eight bytes, behind a header that names them."""
    system, root = FileSystem.from_uri(folder)
    name, at, places = f"{uuid.uuid4().hex}.trie", 0, {}
    for key, array in arrays.items():
        places[key] = (at, len(array), array.dtype.str)
        at += -(-array.nbytes // 8) * 8
    header = json.dumps(places).encode()
    header += b" " * (-len(header) % 8)
    with system.open_output_stream(f"{root}/{name}", compression=None) as file:
        file.write(np.array([len(header)], "<u8").tobytes() + header)
        for array in arrays.values():
            file.write(array.tobytes() + bytes(-array.nbytes % 8))
    return name


@lru_cache(maxsize=None)
def _mapped(path: str) -> dict[str, np.ndarray]:
    """The arrays of a file, mapped into memory; a remote file first goes to a nameless local one."""
    system, name = FileSystem.from_uri(path)
    if not isinstance(system, LocalFileSystem):
        local = tempfile.TemporaryFile()
        with system.open_input_stream(name, compression=None) as remote:
            while block := remote.read(1 << 24):
                local.write(block)
        local.flush()
        name = local
    raw = np.memmap(name, np.uint8, "r")
    start = 8 + int(raw[:8].view("<u8")[0])
    places = json.loads(raw[8:start].tobytes())
    return {k: raw[start + at : start + at + n * np.dtype(kind).itemsize].view(kind) for k, (at, n, kind) in places.items()}


def _coded(name: str, values: np.ndarray) -> dict[str, np.ndarray]:
    code = EliasFano.build(values)
    parts = {"low": code.low, "high": code.high, "ones": code.ones, "shape": np.array([code.width, code.size], "<i8")}
    return {f"{name}.{k}": v for k, v in parts.items()}


def _code(arrays: dict[str, np.ndarray], name: str) -> EliasFano:
    return EliasFano(*(arrays[f"{name}.{k}"] for k in ("low", "high", "ones")), *map(int, arrays[f"{name}.shape"]))


def _coded_counts(name: str, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Counts in a byte each, those that need more beside them."""
    large = np.flatnonzero(counts >= LARGE)
    return {name: np.minimum(counts, LARGE).astype(np.uint8), f"{name}.at": large, f"{name}.large": counts[large]}


def _read_counts(arrays: dict[str, np.ndarray], name: str, at: np.ndarray) -> np.ndarray:
    counts = arrays[name][at].astype(np.int64)
    large = np.flatnonzero(counts == LARGE)
    counts[large] = arrays[f"{name}.large"][np.searchsorted(arrays[f"{name}.at"], at[large])]
    return counts


def share_codes(shares: np.ndarray) -> np.ndarray:
    """Shares of one or less in a byte each."""
    return np.minimum(np.rint(-SHARE_STEPS * np.log10(shares)), 255).astype(np.uint8)


def read_shares(codes: np.ndarray) -> np.ndarray:
    return 10.0 ** (-codes.astype(float) / SHARE_STEPS)


@dataclass(frozen=True)
class Level:
    """The files of one level of the model by shard."""

    folder: str
    files: tuple[str | None, ...]

    def find(self, keys: np.ndarray) -> Iterator[tuple[dict[str, np.ndarray], int, np.ndarray]]:
        """For each shard its arrays, its first one of the sorted ``keys``, and the places of its keys, -1 for unknown ones."""
        shards = len(self.files)
        bounds = np.searchsorted(_shard(keys, shards), np.arange(shards + 1))
        for shard, (file, a, b) in enumerate(zip(self.files, bounds, bounds[1:])):
            if b > a and file:
                arrays = _mapped(f"{self.folder}/{file}")
                yield arrays, a, _code(arrays, "keys").find(keys[a:b] - _least_key(shard, shards))


@dataclass(frozen=True)
class NgramModel:
    """Counts of words, pairs and runs of three words, and the totals of the training corpus."""

    words: Level
    pairs: Level
    tokens: int
    distinct: int

    def frequency(self, counts: np.ndarray) -> np.ndarray:
        """Smoothed probability of words by their counts, with one place kept for all unknown words."""
        return (counts + ADDED) / (self.tokens + ADDED * (self.distinct + 1))

    def count_words(self, words: Words) -> np.ndarray:
        """How often training texts have each word."""
        hashes, same = np.unique(words.hash, return_inverse=True)
        counts = np.zeros(len(hashes), np.int64)
        for arrays, a, place in self.words.find(hashes):
            known = np.flatnonzero(place >= 0)
            counts[a + known] = _read_counts(arrays, "counts", place[known])
        return counts[same]

    def count_runs(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """How often training texts have each word after the one before it, and its share of what follows the two before it.

        The start of a text counts as a word before it. A first word has no two
        words before it, and no share.
        """
        keys, same = np.unique(pair_keys(words), return_inverse=True)
        pairs, shares = np.zeros(len(keys), np.int64), np.zeros(len(same))
        later = np.delete(np.arange(len(same)), words.first[:-1])
        later = later[np.argsort(same[later - 1])]
        context, after = same[later - 1], _shortened(words.hash[later])
        for arrays, a, place in self.pairs.find(keys):
            known = np.flatnonzero(place >= 0)
            pairs[a + known] = _read_counts(arrays, "counts", place[known])
            start, stop = np.searchsorted(context, (a, a + len(place)))
            above = place[context[start:stop] - a]
            asked, above = start + np.flatnonzero(above >= 0), above[above >= 0]
            pointers, successors = _code(arrays, "pointers"), arrays["successors"]

            def read(at):
                return sum(successors[at * SUCCESSOR_BYTES + i].astype(np.uint64) << np.uint64(8 * i) for i in range(SUCCESSOR_BYTES))

            found = lower_bound(read, after[asked], *(pointers.access(above + i).astype(np.int64) for i in (0, 1)))
            shares[later[asked[found >= 0]]] = read_shares(arrays["shares"][found[found >= 0]])
        return pairs[same], shares


def _build(folder: str, shards: int):
    def build(table: pa.Table) -> pa.Table:
        level, shard = (table.column(c)[0].as_py() for c in ("level", "shard"))
        keys, after, follows = _unpack(table)
        begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        counts = np.add.reduceat(follows, begins)
        arrays = {**_coded("keys", keys[begins] - _least_key(shard, shards)), **_coded_counts("counts", counts)}
        if level == PAIRS:
            shares = follows / (np.repeat(counts, np.diff(np.append(begins, len(keys)))) + PRIOR_WEIGHT)
            successors = after.view(np.uint8).reshape(-1, 8)[:, :SUCCESSOR_BYTES].ravel()
            arrays |= {**_coded("pointers", np.append(begins, len(keys))), "successors": successors, "shares": share_codes(shares)}
        file = _write_arrays(folder, arrays)
        return pa.table({"level": table.column("level")[:1], "shard": table.column("shard")[:1], "file": [file], "tokens": [int(counts.sum())], "size": [len(counts)]})

    return build


def train(documents: DataFrame) -> NgramModel:
    """Count all words, pairs and runs of three words of the ``text`` column and write the model to the shared folder.

    Words are separated by ASCII white space, A-Z in lower case; every text ends
    with one more word that marks its end. Null texts count as empty.
    """
    spark = documents.sparkSession
    folder = shared_path(spark, "ngrams")
    system, root = FileSystem.from_uri(folder)
    system.create_dir(root)
    shards = 1 + (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES

    counts = documents.select("text").mapInArrow(_counter(shards), "level int, shard int, counts binary")
    built = counts.groupBy("level", "shard").applyInArrow(_build(folder, shards), "level int, shard int, file string, tokens long, size long")
    rows = materialize(built, "shards").collect()
    files = {(r["level"], r["shard"]): r["file"] for r in rows}
    words, pairs = (Level(folder, tuple(files.get((level, s)) for s in range(shards))) for level in (WORDS, PAIRS))
    totals = [(r["tokens"], r["size"]) for r in rows if r["level"] == WORDS]
    return NgramModel(words, pairs, sum(t for t, _ in totals), sum(n for _, n in totals))


def score_texts(documents: DataFrame, model: NgramModel) -> DataFrame:
    """The log10 probability of every text.

    Returns ``doc_id, n_tokens, n_known, base_score, score``: tokens with the
    end of the text, those that training texts have, the score by single words
    alone and the score of the model. Null texts count as empty.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=SCORED_BYTES):
            words = with_ends(_join([split_words(p.column("text"), ~SPACE) for p in slices([part])]))
            counts = model.count_words(words)
            pairs, shares = model.count_runs(words)
            before, two_before = np.append(0, counts[:-1]), np.append(0, pairs[:-1])
            before[words.first[:-1]] = counts[words.first[1:] - 1]
            two_before[words.first[:-1]] = 0
            single = model.frequency(counts)
            chance = (pairs + PRIOR_WEIGHT * single) / (before + PRIOR_WEIGHT)
            # A share may have been rounded up.
            chance = np.minimum(shares + PRIOR_WEIGHT * chance / (two_before + PRIOR_WEIGHT), 1.0)
            begins = words.first[:-1]
            columns = [words.count, np.add.reduceat((counts > 0).astype(np.int64), begins)]
            columns += [np.add.reduceat(np.log10(x), begins) for x in (single, chance)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    rows = documents.select("doc_id", "text")
    schema = rows.select("doc_id").schema.add("n_tokens", "long").add("n_known", "long").add("base_score", "double").add("score", "double")
    return rows.mapInArrow(score, schema)
