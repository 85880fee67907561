"""Benchmark decontamination by winnowing.

A document word is *hit* if it lies in a run of ``WINDOW`` words that also
occurs in a benchmark item; an item of fewer words counts as one run. Texts are
reduced to fingerprints: of every eight neighbouring hashes of six-word grams
the least is kept, so two texts that share 13 words in a row share a kept hash.
Joining the fingerprints of documents and items finds every pair worth a look,
and each joint fingerprint is then extended word by word to both sides.

Items shorter than the window have no such guarantee; for them the documents
are joined on hashes of whole runs of the items' own lengths.

Items are cut into passages that overlap by a word less than the window, so
that every run lies whole in one, and a document is compared with those passages
only that it shares a fingerprint with, however long the item is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.llm.scratch import free_name, materialize
from roadwatch.llm.words import ALPHANUMERIC, Words, grams, slices, split_words

WINDOW = 13
GRAM = 6
CONTAMINATED_SHARE = 20
PASSAGE = 400
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def winnow(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the grams kept for texts of at least ``WINDOW`` words.

    Ties keep the rightmost gram, so equal runs keep equal grams.
    """
    hashes = grams(words.hash, GRAM)
    last = np.repeat(words.first[1:], words.count) - WINDOW
    starts = np.flatnonzero(np.arange(len(words.hash)) <= last)
    best, at = hashes[starts], starts.copy()
    for j in range(1, WINDOW - GRAM + 1):
        rival = hashes[starts + j]
        wins = rival <= best
        best = np.where(wins, rival, best)
        at[wins] = starts[wins] + j
    kept = np.zeros(len(words.hash), bool)
    kept[at] = True
    kept = np.flatnonzero(kept)
    return kept, hashes[kept]


def whole_runs(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of every run of ``size`` words inside one text."""
    last = np.repeat(words.first[1:], words.count) - size
    starts = np.flatnonzero(np.arange(len(words.hash)) <= last)
    return starts, grams(words.hash, size)[starts] ^ np.uint64(size)


def _document_prints(short: list[int]):
    def prints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = split_words(part.column("text"), ALPHANUMERIC)
            text = words.text
            for at, hashes in [winnow(words), *(whole_runs(words, n) for n in short)]:
                rows = np.unique(np.stack([text[at].astype(np.uint64), hashes]), axis=1) if short else (text[at], hashes)
                ids = part.column("doc_id").take(pa.array(rows[0].astype(np.int64)))
                yield pa.RecordBatch.from_arrays([ids, pa.array(rows[1].view(np.int64))], ["doc_id", "print"])

    return prints


def _item_prints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        words = split_words(part.column("text"), ALPHANUMERIC)
        at, hashes = winnow(words)
        owners, prints = [words.text[at]], [hashes]
        for i in np.flatnonzero((words.count > 0) & (words.count < WINDOW)):
            owners.append([i])
            prints.append(whole_runs(Words(words.hash[words.first[i] : words.first[i + 1]], np.array([0, words.count[i]])), words.count[i])[1])
        owner = np.concatenate(owners).astype(np.int64)
        columns = [part.column("passage").take(pa.array(owner)), pa.array(words.count[owner].astype(np.int32))]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(prints).view(np.int64))], ["passage", "size", "print"])


def item_passages(items: DataFrame) -> DataFrame:
    """``item_id, text, passage``: the words of every item in passages, each with a number of its own."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"), F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW + 1, F.lit(1)), F.lit(PASSAGE - WINDOW + 1))
    texts = F.transform(starts, lambda start: F.array_join(F.slice("words", start, F.lit(PASSAGE)), " "))
    passages = words.where(F.size("words") > 0).select("item_id", F.explode(texts).alias("text")).distinct()
    return materialize(passages.withColumn("passage", F.monotonically_increasing_id()), "passages")


@lru_cache(maxsize=4096)
def _item_words(text: str) -> Words:
    return split_words(pa.array([text]), ALPHANUMERIC)


def hit_words(document: Words, item: Words) -> np.ndarray:
    """Which words of one document lie in runs that it shares with one item."""
    size = min(WINDOW, len(item.hash))
    find = winnow if len(item.hash) >= WINDOW else lambda words: whole_runs(words, size)
    (here, prints), (there, others) = find(document), find(item)
    hit = np.zeros(len(document.hash) + 1, np.int64)
    shifts = np.unique(np.concatenate([here[prints == h] - at for at, h in zip(there, others)] or [here[:0]]))
    for shift in shifts:
        begin, end = max(0, shift), min(len(document.hash), shift + len(item.hash))
        same = document.hash[begin:end] == item.hash[begin - shift : end - shift]
        edges = np.flatnonzero(np.diff(np.concatenate([[0], same, [0]])))
        for a, b in edges.reshape(-1, 2):
            if b - a >= size:
                hit[begin + a] += 1
                hit[begin + b] -= 1
    return np.cumsum(hit)[:-1] > 0


def _measured(part: pa.RecordBatch, items: str) -> tuple[np.ndarray, np.ndarray, list[list[str]]]:
    """Per document of a slice: its words, its hit words and the items that hit it, of those in column ``items``."""
    words = split_words(part.column("text"), ALPHANUMERIC)
    hits, found = np.zeros(len(part), np.int64), [[] for _ in range(len(part))]
    candidates = part.column(items)
    for i in np.flatnonzero(candidates.is_valid().to_numpy(zero_copy_only=False)):
        document = Words(words.hash[words.first[i] : words.first[i + 1]], np.array([0, words.count[i]]))
        hit = np.zeros(len(document.hash), bool)
        for item in candidates[int(i)].as_py():
            own = hit_words(document, _item_words(item["text"]))
            if own.any():
                hit |= own
                found[i].append(item["item_id"])
        hits[i] = hit.sum()
    return words.count, hits, [sorted({x for x in ids if x is not None}) for ids in found]


def _with_candidates(documents: DataFrame, items: DataFrame) -> tuple[DataFrame, str]:
    """The documents with one more column, the items that share a fingerprint with each, and its name."""
    owner, found = free_name(documents, "_of"), free_name(documents, "_items")
    passages = item_passages(items)
    prints = passages.select("text", "passage").mapInArrow(_item_prints, "passage long, size int, print long")
    short = sorted(r["size"] for r in prints.where(F.col("size") < WINDOW).select("size").distinct().collect())
    own = documents.select("doc_id", "text").mapInArrow(
        _document_prints(short), documents.select("doc_id").schema.add("print", "long")
    )
    shared = own.join(prints, "print").select(F.col("doc_id").alias(owner), "passage").distinct()
    pairs = shared.join(passages, "passage").groupBy(owner).agg(F.collect_list(F.struct("item_id", "text")).alias(found))
    return documents.join(pairs, F.col("doc_id").eqNullSafe(F.col(owner)), "left").drop(owner), found


def benchmark_hits(documents: DataFrame, items: DataFrame) -> DataFrame:
    """How much of every document occurs in the benchmark.

    Returns ``doc_id, n_words, n_hit, item_ids`` with one row per input row.
    Null and empty texts have no words and no hits. Items without words match
    nothing; items without an id mark words as hit but are not listed. Repeated
    items count once.
    """

    candidates, found_in = _with_candidates(documents.select("doc_id", "text"), items)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            n_words, n_hit, found = _measured(part, found_in)
            columns = [part.column("doc_id"), pa.array(n_words), pa.array(n_hit), pa.array(found, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_hit", "item_ids"])

    schema = documents.select("doc_id").schema.add("n_words", "long").add("n_hit", "long").add("item_ids", T.ArrayType(T.StringType()))
    return candidates.mapInArrow(measure, schema)


def is_contaminated(n_words, n_hit):
    """Whether at least a twentieth of a document's words are hit."""
    return (n_hit > 0) & (CONTAMINATED_SHARE * n_hit >= n_words)


def drop_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns. Null and empty texts stay."""

    candidates, found_in = _with_candidates(documents, items)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            n_words, n_hit, _ = _measured(part, found_in)
            yield part.drop_columns([found_in]).filter(pa.array(~is_contaminated(n_words, n_hit)))

    return candidates.mapInArrow(keep, documents.schema)
