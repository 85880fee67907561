"""Token ids of a corpus in binary files that can be read document by document.

A file is a run of independent Zstandard frames, one per document, each holding
little-endian unsigned 32-bit ids. A skippable frame with the documents' own ids
(an Arrow stream) follows. The file ends with a seek table in another skippable
frame, in Zstandard's seekable format: compressed size, plain size and checksum
(low 32 bits of XXH64) of every frame. Any Zstandard tool can decompress a
whole file, and a reader that wants one document fetches only its frame.

Files are in ascending order of ``doc_id`` by name and inside. A task that is
run again writes a new file; the returned table names only the files of tasks
that succeeded.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructField, StructType

from roadwatch.llm.scratch import materialize
from roadwatch.llm.tokens import encoder, ids_crc32
from roadwatch.llm.words import slices

END_ID = 2
SKIPPABLE_MAGIC = 0x184D2A5E
DOCUMENTS_MAGIC = 0x184D2A50
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
FOOTER_BYTES = 9


class FrameWriter:
    """Appends frames to an open file and closes it with the documents' ids and the seek table."""

    def __init__(self, file):
        self.file, self.entries, self.documents = file, [], []
        self.compressor = zstandard.ZstdCompressor(level=3)

    def add(self, documents: pa.Array, plain: Iterable[bytes]) -> None:
        """Write one frame for each of ``documents``."""
        self.documents.append(documents)
        for own in plain:
            packed = self.compressor.compress(own)
            self.entries.append((len(packed), len(own), xxhash.xxh64_intdigest(own) & 0xFFFFFFFF))
            self.file.write(packed)

    def finish(self) -> None:
        sink = pa.BufferOutputStream()
        documents = pa.table({"doc_id": pa.chunked_array(self.documents)})
        with pa.ipc.new_stream(sink, documents.schema) as stream:
            stream.write_table(documents)
        listed = sink.getvalue().to_pybytes()
        self.file.write(np.array([DOCUMENTS_MAGIC, len(listed)], "<u4").tobytes() + listed)
        table = np.array(self.entries, ENTRY).tobytes()
        header = np.array([SKIPPABLE_MAGIC, len(table) + FOOTER_BYTES], "<u4").tobytes()
        footer = np.array([len(self.entries)], "<u4").tobytes() + bytes([HAS_CHECKSUMS])
        self.file.write(header + table + footer + np.array([SEEKABLE_MAGIC], "<u4").tobytes())
        self.file.close()


@dataclass
class FrameReader:
    """Reads single frames of a file by way of its seek table."""

    file: pa.NativeFile

    def __post_init__(self):
        size = self.file.size()
        footer = self.file.read_at(FOOTER_BYTES, size - FOOTER_BYTES)
        if int.from_bytes(footer[5:], "little") != SEEKABLE_MAGIC:
            raise ValueError("the file does not end with a seek table")
        length = int.from_bytes(footer[:4], "little") * ENTRY.itemsize
        self.entries = np.frombuffer(self.file.read_at(length, size - FOOTER_BYTES - length), ENTRY)
        ends = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        self.starts, self.end = ends[:-1], int(ends[-1])
        self.decompressor = zstandard.ZstdDecompressor()

    def documents(self) -> pa.ChunkedArray:
        """The ids of the documents, in order of their frames."""
        length = int.from_bytes(self.file.read_at(4, self.end + 4), "little")
        return pa.ipc.open_stream(self.file.read_at(length, self.end + 8)).read_all().column("doc_id")

    def read(self, frame: int) -> bytes:
        entry = self.entries[frame]
        plain = self.decompressor.decompress(self.file.read_at(int(entry["packed"]), int(self.starts[frame])))
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != entry["checksum"]:
            raise ValueError(f"frame {frame} does not match its checksum")
        return plain


@lru_cache(maxsize=4)
def _reader(path: str) -> FrameReader:
    system, name = FileSystem.from_uri(path)
    return FrameReader(system.open_input_file(name))


def write_tokens(documents: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Tokenize whole texts and write them to a new folder that all executors share.

    Every document ends with ``end_id``; a null or empty text has that id only.
    Documents are ordered by ``doc_id`` (null first), repeated ids by text.
    Returns the name of each ``file``, one row each.
    """
    system, name = FileSystem.from_uri(folder)
    system.create_dir(name)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = FileSystem.from_uri(folder)
        file = f"tokens-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.zst"
        writer = None
        for part in slices(batches):
            writer = writer or FrameWriter(system.open_output_stream(f"{root}/{file}", compression=None))
            ids = encoder(tokenizer).encode(part.column("text"))
            writer.add(part.column("doc_id"), (np.append(own, end_id).astype("<u4").tobytes() for own in ids))
        if writer:
            writer.finish()
            yield pa.RecordBatch.from_arrays([pa.array([file])], ["file"])

    rows = documents.select("doc_id", "text")
    return materialize(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(write, "file string"), "token-files")


def stored_documents(files: DataFrame, folder: str, id_type: DataType = LongType()) -> DataFrame:
    """What the files hold: ``doc_id, file, frame, start, n_tokens, ids_crc32``, one row per document.

    ``start`` is the number of ids before the document in all files, ``ids_crc32``
    a checksum of its ids. Every file is read by a task of its own.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (name for batch in batches for name in batch.column("file").to_pylist()):
            reader, start = _reader(f"{folder}/{file}"), 0
            frame = 0
            for documents in reader.documents().chunks:
                ids = [np.frombuffer(reader.read(frame + i), "<u4") for i in range(len(documents))]
                counts = np.array([len(own) for own in ids], np.int64)
                starts = start + np.cumsum(counts) - counts
                frames = np.arange(frame, frame + len(ids), dtype=np.int32)
                columns = [documents, pa.array([file] * len(ids)), *map(pa.array, (frames, starts, counts, [ids_crc32(own) for own in ids]))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "file", "frame", "start", "n_tokens", "ids_crc32"])
                start, frame = start + int(counts.sum()), frame + len(ids)

    schema = StructType([StructField("doc_id", id_type)]).add("file", "string").add("frame", "integer")
    schema = schema.add("start", "long").add("n_tokens", "long").add("ids_crc32", "long")
    number = F.split_part("file", F.lit("-"), F.lit(2)).cast("int")
    found = materialize(files.repartitionById(max(1, files.count()), number).mapInArrow(read, schema), "token-places")
    totals = found.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    first = totals.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("first"))
    return found.join(first, "file").select("doc_id", "file", "frame", (F.col("start") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")


def read_tokens(places: DataFrame, folder: str) -> DataFrame:
    """The ids of the documents that ``places`` lists by ``file`` and ``frame``: its columns and ``ids``."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                frames = zip(part.column("file").to_pylist(), part.column("frame").to_pylist())
                ids = [np.frombuffer(_reader(f"{folder}/{file}").read(frame), "<u4").astype(np.int32) for file, frame in frames]
                yield part.append_column("ids", pa.array(ids, pa.list_(pa.int32())))

    return places.mapInArrow(read, places.limit(0).withColumn("ids", F.array().cast("array<int>")).schema)
