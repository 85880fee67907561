"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are embedded as vectors of small bit counts: each pair of
neighbouring bits becomes a coordinate of 0, 1 or 2. The Manhattan distance of
two such vectors never exceeds the number of differing bits, so it is a cheap
lower bound. A grid join finds all pairs within a Manhattan distance of ``r``:
the coordinates are cut into ``r + k`` ranges, of which a pair within reach
agrees on at least ``k``, so every such pair shares a cell of one of the grids
that ``k`` ranges span. More fingerprints take a greater ``k``, which gives more
grids with smaller cells and the same pairs. Pairs are then checked by Manhattan
distance and by the exact number of differing bits.

The coordinates are stored as filled bits (0: 00, 1: 01, 2: 11), which makes
the Manhattan distance the bit count of an exclusive or.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.components import connected_components
from roadwatch.llm.scratch import free_name, materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
CELL_LIMIT = 2000
SEED = 42
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
LOW_BITS = 0x5555555555555555
COORDINATES = 32
COMPARISONS_PER_ROW = 100
SPANNING_RANGES = range(3, 9)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The majority of each bit over the hashes of all word shingles of a text.

    A text of fewer words is one shingle; a text without words gives zero.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle_words, len(words)) - 1 :].tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, row, fingerprint`` of every document; ``row`` tells rows apart by id and text."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column("text")), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array(prints.view(np.int64))], ["doc_id", "row", "fingerprint"]
            )

    rows = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")
    return rows.mapInArrow(measure, rows.drop("text").schema.add("fingerprint", "long"))


def _signed(bits: int) -> int:
    return bits - 2**64 if bits >= 2**63 else bits


def grid_ranges(fingerprints: int, max_distance: int) -> int:
    """How many ranges should span a grid for the least work.

    Every grid costs a shuffled row for each fingerprint and a comparison with
    each neighbour in its cell. A coordinate holds one and a half bits.
    """

    def work(spanning: int) -> float:
        neighbours = fingerprints / 2 ** (1.5 * COORDINATES * spanning / (max_distance + spanning))
        return comb(max_distance + spanning, spanning) * (COMPARISONS_PER_ROW + neighbours)

    return min(SPANNING_RANGES, key=work)


def _grid_masks(max_distance: int, spanning: int) -> list[int]:
    """For each grid, the bits of the ranges of coordinates that span it."""
    ranges = np.array_split(np.arange(COORDINATES), max_distance + spanning)
    bits = [sum(3 << int(2 * c) for c in part) for part in ranges]
    return [_signed(sum(chosen)) for chosen in combinations(bits, spanning)]


def _spanning_links(max_distance: int):
    """Links that join whatever one group of fingerprints has within reach, one less than nodes at most."""

    def link(group: pa.Table) -> pa.Table:
        rest = np.unique(group.column("fingerprint").to_numpy())
        found = []
        while len(rest):
            reached, rest = [rest[0]], rest[1:]
            while reached:
                node = reached.pop()
                near = np.bitwise_count((rest ^ node).view(np.uint64)) <= max_distance
                found += [(int(node), int(other)) for other in rest[near]]
                reached += list(rest[near])
                rest = rest[~near]
        return pa.table({"node": pa.array([a for a, _ in found], pa.int64()), "other": pa.array([b for _, b in found], pa.int64())})

    return link


def links_within(
    prints: DataFrame, max_distance: int = MAX_DISTANCE, cell_limit: int = CELL_LIMIT, spanning: int | None = None
) -> DataFrame:
    """Links that join all distinct fingerprints within ``max_distance`` bits.

    Cells of up to ``cell_limit`` fingerprints give every pair within reach.
    Larger cells are cut into blocks, and each pair of blocks gives links that
    join the same fingerprints without listing all pairs. ``spanning`` ranges span
    a grid, by default as many as suit the number of fingerprints.
    """
    if spanning is None:
        spanning = grid_ranges(prints.agg(F.approx_count_distinct("fingerprint")).first()[0], max_distance)
    high = F.shiftrightunsigned("fingerprint", 1).bitwiseAND(F.lit(LOW_BITS))
    low = F.col("fingerprint").bitwiseAND(F.lit(LOW_BITS))
    counts = high.bitwiseOR(low).bitwiseOR(F.shiftleft(high.bitwiseAND(low), 1))
    points = prints.select("fingerprint").distinct().select("fingerprint", counts.alias("counts"))
    grids = F.array(*(F.col("counts").bitwiseAND(F.lit(m)) for m in _grid_masks(max_distance, spanning)))
    cells = points.select("fingerprint", "counts", F.posexplode(grids).alias("grid", "cell"))
    shared = cells.withColumn("size", F.count("*").over(Window.partitionBy("grid", "cell"))).where("size > 1")
    shared = materialize(shared, "cells")

    left = shared.where(F.col("size") <= cell_limit)
    right = left.select("grid", "cell", F.col("fingerprint").alias("other"), F.col("counts").alias("other_counts"))
    pairs = left.join(right, ["grid", "cell"]).where(
        (F.col("fingerprint") < F.col("other"))
        & (F.bit_count(F.col("counts").bitwiseXOR(F.col("other_counts"))) <= max_distance)
        & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_distance)
    )
    blocks = F.ceil(F.col("size") / cell_limit)
    crowded = (
        shared.where(F.col("size") > cell_limit)
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), blocks))
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select("grid", "cell", F.least("own", "with").alias("a"), F.greatest("own", "with").alias("b"), "fingerprint")
    )
    joined = crowded.groupBy("grid", "cell", "a", "b").applyInArrow(_spanning_links(max_distance), "node long, other long")
    return pairs.select(F.col("fingerprint").alias("node"), "other").union(joined)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_limit: int = CELL_LIMIT,
) -> DataFrame:
    """The group of near-duplicates that every document belongs to.

    Two documents are linked if their fingerprints differ in at most
    ``max_distance`` bits, and a group is all that links reach. Returns one row
    ``doc_id, row, fingerprint, group, component_id`` per input row;
    ``component_id`` is the least ``doc_id`` of the group, null if it has none.
    Null, empty and blank texts share the fingerprint zero, which is linked like
    any other.
    """
    prints = materialize(fingerprints(documents, shingle_words), "fingerprints")
    roots = connected_components(links_within(prints, max_distance, cell_limit))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    rooted = first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("group")
    )
    least = materialize(rooted.groupBy("group").agg(F.min("first").alias("component_id")), "groups")
    return prints.join(rooted.join(least, "group").drop("first"), "fingerprint").select(
        "doc_id", "row", "fingerprint", "group", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns.

    The least ``doc_id`` stays; rows without one stay only if their whole group
    has none. Repeated rows count as one.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")
    row = free_name(documents, "_row")
    row, own = free_name(documents, "_row"), free_name(documents, "_id")
    kept = groups.groupBy("group").agg(F.min(order).alias("kept")).select(F.col("kept.row").alias(row), F.col("kept.doc_id").alias(own))
    rows = documents.withColumn(row, F.xxhash64("doc_id", "text"))
    # Equal checksums alone don't make two rows one. Within a join by checksum the ids cost no shuffle of their own.
    same_id = F.coalesce(F.col("doc_id") == F.col(own), F.col("doc_id").isNull() & F.col(own).isNull())
    return rows.join(kept, (rows[row] == kept[row]) & same_id, "left_semi").dropDuplicates([row, "doc_id"]).drop(row)
