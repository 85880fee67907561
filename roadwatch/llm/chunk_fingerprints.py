"""Document fingerprints from content-defined chunks.

A gear hash over the last 32 bytes decides where a text is cut, so an insertion
moves no boundary but those near it. Chunk sizes are normalised: before the
normal size a cut needs two hash bits more than on average, after it two fewer.
A fingerprint is the set of the chunks' digests, each with its length, and the
shared length of two sets measures how much of one text the other contains.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from roadwatch.llm.words import BYTE_VALUES, hash_runs, slices, text_bytes

LEAST, NORMAL, MOST = 32, 64, 255
STRICT, LOOSE = np.uint32(0xFF000000), np.uint32(0xF0000000)
GEAR = (BYTE_VALUES >> np.uint64(32)).astype(np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash after each byte: the sum of the last 32 byte values, each shifted by its age."""
    hashes = GEAR[data]
    for step in (1, 2, 4, 8, 16):
        hashes[step:] = hashes[step:] + (hashes[:-step] << np.uint32(step))
    return hashes


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the chunks of all texts begin."""
    hashes = gear_hashes(data)
    strict, loose = ((np.flatnonzero((hashes & mask) == 0) + 1).tolist() for mask in (STRICT, LOOSE))
    strict.append(len(data) + MOST)
    loose.append(len(data) + MOST)
    starts, s, l = [], 0, 0
    for at, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        while at < end:
            starts.append(at)
            s = bisect_left(strict, at + LEAST, s)
            cut = strict[s]
            if cut >= at + NORMAL:
                l = bisect_left(loose, at + NORMAL, l)
                cut = min(loose[l], at + MOST)
            at = cut
    return np.array(starts, np.int64)


def fingerprints(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct chunks of each text: 32 bits of digest, then 8 of length."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return [np.zeros(0, np.uint64)] * len(texts)
    starts = chunk_starts(data, offsets)
    ends = np.minimum(np.append(starts[1:], len(data)), offsets[np.searchsorted(offsets, starts, "right")])
    digests = hash_runs(data, starts, ends) >> np.uint64(32) << np.uint64(8) | (ends - starts).astype(np.uint64)
    return [np.unique(own) for own in np.split(digests, np.searchsorted(starts, offsets[1:-1]))]


def as_string(chunks: np.ndarray) -> str:
    """Ten hexadecimal digits for each chunk; an empty text gives an empty string."""
    return chunks.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes().hex()


def containment(chunks: np.ndarray, others: np.ndarray) -> float:
    """The share of one fingerprint, by length, that another one contains (of an empty one: all of it or nothing)."""
    if not len(chunks):
        return float(not len(others))
    lengths = chunks & np.uint64(0xFF)
    return float(lengths[np.isin(chunks, others, assume_unique=True)].sum() / lengths.sum())


def fingerprint_texts(rows: DataFrame, text: str = "text", others: tuple[str, ...] = ()) -> DataFrame:
    """Fingerprint a text column and compare it with the texts of other columns.

    Returns the remaining columns, ``fingerprint``, and for each other column
    ``<name>_fingerprint`` and ``near_<name>``, how much of the text the other
    contains. Null texts count as empty. Columns of the input with these names are replaced.
    """
    made = {"fingerprint", *(f"{name}_fingerprint" for name in others), *(f"near_{name}" for name in others)}
    kept = [c for c in rows.columns if c not in (text, *others) and c not in made]

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            own = fingerprints(part.column(text))
            columns = [*(part.column(c) for c in kept), pa.array(map(as_string, own), pa.string())]
            for name in others:
                other = fingerprints(part.column(name))
                columns.append(pa.array(map(as_string, other), pa.string()))
                columns.append(pa.array(map(containment, own, other), pa.float64()))
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    schema = T.StructType([*rows.select(kept).schema.fields, T.StructField("fingerprint", T.StringType())])
    for name in others:
        schema = schema.add(f"{name}_fingerprint", "string").add(f"near_{name}", "double")
    return rows.mapInArrow(compare, schema)
