"""Strict ingest of raw report lines.

A line is valid when, split at every comma, it has at least eight pieces and
each of the first eight is a strict 32-bit integer (see
:mod:`roadwatch.functions.ints`). Pieces after the eighth are ignored whatever
they hold. Empty lines and header lines are invalid.

Validation covers the whole line and is a row filter of its own, so it does
not depend on which report columns a later step selects: a bad ``lane`` fails
a line even though no detector reads ``lane``.
"""

from __future__ import annotations

import zlib

import pandas as pd
from pyarrow import CompressedInputStream, NativeFile, decompress
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.functions.ints import decimal_digit_map, split_pieces, strict_int
from roadwatch.schema import PARSED_LINE_COLUMNS, REPORT_COLUMNS

# The rule above over the report_lines table, in DuckDB. The digit translation
# table is the one the Spark form uses, generated from the Unicode database.
def _line_rule_sql() -> str:
    source, target = decimal_digit_map()
    fields = ",\n         ".join(
        f"CASE WHEN regexp_full_match(d{i}, '[+-]?[0-9]+') THEN TRY_CAST(d{i} AS INTEGER) END AS {name}"
        for i, name in enumerate(REPORT_COLUMNS)
    )
    digits = ", ".join(
        f"translate(p[{i + 1}], '{source}', '{target}') AS d{i}" for i in range(len(REPORT_COLUMNS))
    )
    return f"""
WITH pieces AS (
  SELECT file, line_no, line, string_split(line, ',') AS p FROM report_lines
), ascii AS (
  SELECT file, line_no, line, {digits} FROM pieces
), typed AS (
  SELECT file, line_no, line,
         {fields}
  FROM ascii
), classified AS (
  SELECT *, ({' AND '.join(f'{c} IS NOT NULL' for c in REPORT_COLUMNS)}) AS valid FROM typed
)
"""


LINE_RULE_SQL = _line_rule_sql()

PARSE_REPORT_LINES_SQL = LINE_RULE_SQL + f"SELECT {', '.join(PARSED_LINE_COLUMNS)} FROM classified WHERE valid"

QUARANTINE_REPORT_LINES_SQL = LINE_RULE_SQL + "SELECT file, line_no, line FROM classified WHERE NOT valid"

STRICT_FILE_CHECK_SQL = LINE_RULE_SQL + """
SELECT file, count(*) AS lines, min(line_no) FILTER (WHERE NOT valid) IS NULL AS ok,
       min(line_no) FILTER (WHERE NOT valid) AS first_bad_line
FROM classified GROUP BY file
"""


# A line whose first eight fields are plain ASCII integers: the common case,
# checked with one pattern; any further pieces are not looked at.
ASCII_REPORT_LINE = r"\A[+-]?[0-9]+(,[+-]?[0-9]+){7}(,|\z)"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its eight typed fields and a ``valid`` flag.

    Fields of an invalid line may be null; the line text is kept for the
    quarantine. A line that matches :data:`ASCII_REPORT_LINE` only needs its
    fields cast (a null cast is an out-of-range value); other lines take the
    field-by-field rule with digits of every script.
    """
    pieces = split_pieces(F.col("line"), len(REPORT_COLUMNS))
    plain = F.col("line").rlike(ASCII_REPORT_LINE)
    n = len(REPORT_COLUMNS)
    # One array of the eight values, so the line pattern is tested once per
    # line wherever the plan evaluates it.
    values = F.when(plain, F.array(*[F.get(pieces, i).try_cast("int") for i in range(n)])).otherwise(
        F.array(*[strict_int(F.get(pieces, i)) for i in range(n)])
    )
    others = [c for c in lines.columns if c not in REPORT_COLUMNS]
    return lines.select(*others, values.alias("_values")).select(
        *others,
        *[F.get("_values", i).alias(name) for i, name in enumerate(REPORT_COLUMNS)],
        F.forall("_values", lambda v: v.isNotNull()).alias("valid"),
    )


def parse_report_lines(lines: DataFrame) -> DataFrame:
    """Valid lines as typed reports: ``file, line_no`` and the eight fields."""
    return classify_lines(lines).where("valid").select(*PARSED_LINE_COLUMNS)


def quarantine_report_lines(lines: DataFrame) -> DataFrame:
    """Invalid lines, unchanged: ``file, line_no, line``."""
    return classify_lines(lines).where(~F.col("valid")).select("file", "line_no", "line")


def strict_file_check(lines: DataFrame) -> DataFrame:
    """Per file: its line count, whether every line is valid, and the first bad line.

    One aggregate with map-side combining, so a file with a huge share of the
    lines is reduced before the shuffle.
    """
    return (
        classify_lines(lines)
        .groupBy("file")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min(F.when(~F.col("valid"), F.col("line_no"))).alias("first_bad_line"),
        )
        .select("file", "lines", F.col("first_bad_line").isNull().alias("ok"), "first_bad_line")
    )


BYTE_ORDER_MARK = "\ufeff"
#: The most text that one part of an LZ4 or Snappy block holds, as Hadoop writes them.
CODEC_BUFFER = 256 * 1024
#: File names that Hadoop's line reader decompresses, by its codecs' suffixes.
COMPRESSED_FILE = r"\.(gz|deflate|bz2|zst|lz4|snappy)\z"


def first_bytes(stream: NativeFile, suffix: str, size: int = len(BYTE_ORDER_MARK.encode())) -> bytes:
    """The first bytes of a compressed file's text, by the suffix of its name."""
    if suffix == "deflate":
        return zlib.decompressobj().decompress(stream.read(1024), size)
    if suffix in ("lz4", "snappy"):
        # Hadoop's blocks: their plain size, then parts, each after its packed size.
        plain, packed = (int.from_bytes(stream.read(4), "big") for _ in range(2))
        codec = "lz4_raw" if suffix == "lz4" else suffix
        return decompress(stream.read(packed), min(plain, CODEC_BUFFER), codec, asbytes=True)[:size] if packed else b""
    return CompressedInputStream(stream, {"gz": "gzip", "zst": "zstd"}.get(suffix, suffix)).read(size)


@F.pandas_udf(T.BooleanType())
def _starts_with_mark(paths: pd.Series) -> pd.Series:
    """Whether each compressed file begins with a byte-order mark; null paths give null."""

    def check(path: str | None) -> bool | None:
        if path is None:
            return None
        storage, name = FileSystem.from_uri(path)
        with storage.open_input_stream(name, compression=None) as stream:
            return first_bytes(stream, name.rpartition(".")[2]) == BYTE_ORDER_MARK.encode()

    return paths.map(check, na_action="ignore").astype("boolean")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with the file name and the split they were read from.

    Columns: ``path``, ``file`` (name only), ``file_size``, ``split_start`` (byte offset
    of the split), ``row_id`` (increasing within a split, in line order) and
    ``line``. Lines end at ``\\n`` only. Line numbers follow from these with
    :func:`number_lines`; a file may be split over many tasks.

    The Hadoop line reader drops a UTF-8 byte-order mark at the start of a
    file; :func:`split_offsets` finds such files from their byte counts and
    :func:`number_lines` puts the mark back on line 1.
    """
    return (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_name").alias("file"),
            F.col("_metadata.file_size").alias("file_size"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("row_id"),
            F.col("value").alias("line"),
        )
    )


def split_offsets(lines: DataFrame) -> DataFrame:
    """Per file split: its first row id, the lines in earlier splits, and a BOM flag.

    One row per split of at most ``spark.sql.files.maxPartitionBytes``, so the
    result is small next to the lines and the join back is a broadcast once
    adaptive execution has measured it. A ``line_bytes`` column, when present,
    saves reading the line text. ``bom`` is true when the file holds
    two or three bytes more than its lines and newlines account for: the
    reader dropped a leading byte-order mark (three bytes; two when the last
    line has no newline). The sizes of compressed files do not tell, so their
    first bytes are read.
    """
    line_bytes = F.col("line_bytes") if "line_bytes" in lines.columns else F.octet_length("line")
    per_split = lines.groupBy("path", "split_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("row_id").alias("first_row_id"),
        F.sum(line_bytes + F.lit(1)).alias("bytes"),
        F.max("file_size").alias("file_size"),
    )
    by_file = Window.partitionBy("path").orderBy("split_start")
    earlier = by_file.rowsBetween(Window.unboundedPreceding, -1)
    whole = by_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    unaccounted = F.col("file_size") - F.sum("bytes").over(whole)
    packed = F.col("path").rlike(COMPRESSED_FILE) & (F.col("split_start") == F.lit(0))
    return per_split.select(
        "path",
        "split_start",
        "first_row_id",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"),
        F.when(F.col("path").rlike(COMPRESSED_FILE), F.coalesce(_starts_with_mark(F.when(packed, F.col("path"))), F.lit(False)))
        .otherwise(unaccounted >= 2)
        .alias("bom"),
    )


def number_lines(lines: DataFrame, offsets: DataFrame) -> DataFrame:
    """Replace split and row ids by 1-based line numbers within each file.

    Line 1 of a file whose byte-order mark the reader dropped gets it back,
    and is marked ``bom_restored``.
    """
    line_no = F.col("row_id") - F.col("first_row_id") + F.col("offset") + F.lit(1)
    keep = [c for c in lines.columns if c not in ("path", "file", "file_size", "split_start", "row_id", "line", "line_bytes")]
    numbered = lines.join(offsets, ["path", "split_start"]).withColumn("line_no", line_no.cast("int"))
    restored = F.col("bom") & (F.col("line_no") == F.lit(1))
    return numbered.select(
        "file",
        "line_no",
        F.when(restored, F.concat(F.lit(BYTE_ORDER_MARK), F.col("line"))).otherwise(F.col("line")).alias("line"),
        restored.alias("bom_restored"),
        *keep,
    )


def bom_first_rows(offsets: DataFrame) -> DataFrame:
    """``path, row_id`` of the first lines that lost a byte-order mark (few rows)."""
    return offsets.where(F.col("bom") & (F.col("split_start") == F.lit(0))).select(
        "path", F.col("first_row_id").alias("row_id")
    )


def read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw report files as ``file, line_no, line`` rows, text byte for byte.

    The text is scanned twice (once for the per-split counts); jobs that
    ingest once and read many times use :func:`roadwatch.plans.ingest.ingest_files`,
    which numbers lines from the written table instead.
    """
    lines = read_text_lines(spark, path)
    return number_lines(lines, split_offsets(lines)).select("file", "line_no", "line")
