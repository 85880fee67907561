"""Packing of tokenized documents into sequences of fixed length.

Pieces are dealt into groups, and each group is packed by best-fit decreasing.
Dual feasible functions give a lower bound on the sequences that a group needs,
which certifies groups that meet it. The unfilled sequences of the others are
dissolved, their pieces exchanged between groups and packed again, as long as
that saves sequences.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.llm.scratch import free_name, materialize
from roadwatch.llm.tokens import encoder, ids_crc32
from roadwatch.llm.words import slices

CAPACITY = 2048
SEPARATOR_ID = 0
GROUP_PIECES = 50_000
STAIRS = 32


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, separator_id: int = SEPARATOR_ID) -> DataFrame:
    """Tokenize whole texts and cut those longer than ``capacity``.

    Every document ends with ``separator_id``; a null or empty text has that id
    only. All pieces of a document but the first have ``capacity`` ids. Returns
    ``doc_id, piece, start, length, ids_crc32``.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for row, ids in enumerate(encoder(tokenizer).encode(part.column("text"))):
                ids = np.append(ids, separator_id).astype("<u4")
                bounds = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                rows += [(row, i, a, b - a, ids_crc32(ids[a:b])) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            row, piece, start, length, crc = np.array(rows, np.int64).T
            columns = [part.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = documents.select("doc_id", "text")
    schema = rows.select("doc_id").schema.add("piece", "integer").add("start", "long").add("length", "long").add("ids_crc32", "long")
    return rows.mapInArrow(cut, schema)


def fewest_sequences(counts: np.ndarray) -> int:
    """A lower bound on the sequences for ``counts[n]`` pieces of each length ``n`` up to the capacity.

    The best of two families of dual feasible functions: one drops pieces
    below a threshold and rounds up those that leave less room than it, the
    other rounds lengths down to multiples of ``1/k`` unless they are exact
    multiples of ``1/(k+1)``.
    """
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    pieces = np.concatenate([[0], np.cumsum(counts)])
    tokens = np.concatenate([[0], np.cumsum(counts * lengths)])
    small = np.arange(capacity // 2 + 1)
    large = pieces[-1] - pieces[capacity - small + 1]
    middle = tokens[capacity - small + 1] - tokens[small]
    best = int((large + -(-middle // capacity)).max())
    for k in range(1, STAIRS):
        exact = lengths * (k + 1) % capacity == 0
        stairs = np.where(exact, lengths * k, lengths * (k + 1) // capacity * capacity)
        best = max(best, -(-int((counts * stairs).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The sequence and offset of each piece, and the number of sequences.

    The longest piece comes first, ties in the order given, and goes to the
    fullest sequence that has room.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, used = capacity, used, used + 1
        sequence[i], offset[i] = chosen, capacity - room
        if left := room - length:
            with_room[left].append(chosen)
            rooms |= 1 << left
    return sequence, offset, used


def _pack_group(capacity: int, number: str, settled: str):
    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([(c, "ascending") for c in ("doc_id", "piece", "start", number)])
        lengths = group.column("length").to_numpy()
        sequence, offset, used = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(sequence, lengths, used).astype(np.int64)[sequence]
        certified = used <= fewest_sequences(np.bincount(lengths, minlength=capacity + 1))
        group = group.set_column(group.column_names.index("sequence_id"), "sequence_id", pa.array(sequence))
        group = group.set_column(group.column_names.index("offset"), "offset", pa.array(offset))
        return group.append_column(settled, pa.array((filled == capacity) | certified))

    return pack


def _packed(pieces: DataFrame, number: str, settled: str, total: int, turn: int, capacity: int, group_pieces: int) -> DataFrame:
    groups, group = -(-total // group_pieces), free_name(pieces, "_group")
    dealt = pieces.withColumn(group, F.pmod(F.xxhash64(number, F.lit(turn)), F.lit(groups)))
    schema = T.StructType([*dealt.schema.fields, T.StructField(settled, T.BooleanType())])
    packed = dealt.groupBy(group).applyInArrow(_pack_group(capacity, number, settled), schema)
    sequence = F.shiftleft(F.lit(turn).cast("long"), 56) + F.shiftleft(group, 24) + F.col("sequence_id")
    return materialize(packed.withColumn("sequence_id", sequence).drop(group), "packed")


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Pack pieces of at most ``capacity`` tokens into as few sequences as possible.

    ``pieces`` is a stored table with ``doc_id, piece, start, length`` and any
    more columns. Returns it with ``sequence_id`` and ``offset``, the place in
    the sequence; the pieces of a sequence follow each other without gaps.
    """
    # Pieces are dealt by a number of their own, as many may share a doc_id or have none.
    number, settled_in = free_name(pieces, "_number"), free_name(pieces, "_settled")
    rest = pieces.withColumns({number: F.monotonically_increasing_id(), "sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    done, sequences, turn = None, None, 0
    while total := rest.count():
        packed = _packed(rest, number, settled_in, total, turn, capacity, group_pieces)
        used = packed.where("offset = 0").count()
        if sequences is not None and used >= sequences:
            break
        settled = packed.where(settled_in).drop(settled_in)
        done = settled if done is None else done.union(settled)
        rest = packed.where(~F.col(settled_in)).drop(settled_in)
        sequences, turn = rest.where("offset = 0").count(), turn + 1
    return (rest if done is None else done.union(rest)).drop(number)


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize documents, cut the long ones and pack all pieces.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    """
    return pack(materialize(token_pieces(documents, tokenizer, capacity), "pieces"), capacity)
