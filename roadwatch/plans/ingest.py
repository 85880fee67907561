"""Ingest raw report files once into a typed, columnar work table.

The three detectors each need a different slice of the reports, and Spark
runs each output as its own job. Rather than parse the text three times (or
cache the whole input in executor memory), the lines are parsed and validated
in one scan and written as Parquet, partitioned by status (``ok`` or
``bad``). The detectors then read only the columns they need from the valid partition, and the
quarantine only the invalid one. Line numbers, which only the quarantine and
the typed table need, are computed from the written table.

The work table lives under the shared folder named by ``spark.checkpoint.dir``
when the session sets it, else under the job's output folder, and is removed
by the job that made it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadwatch.schema import PARSED_LINE_COLUMNS, REPORT_COLUMNS
from roadwatch.sinks.files import HadoopFiles
from roadwatch.sinks.work import materialize
from roadwatch.sources.lines import (
    bom_first_rows,
    classify_lines,
    number_lines,
    read_text_lines,
    split_offsets,
)


def shared_root(spark: SparkSession) -> str | None:
    """The session's checkpoint folder (``spark.checkpoint.dir``), if it names one."""
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def shared_work_dir(spark: SparkSession, fallback_dir: str) -> str:
    """A new folder for intermediate tables, on storage every executor can reach."""
    root = shared_root(spark) or fallback_dir
    return f"{root.rstrip('/')}/_roadwatch-work-{uuid.uuid4().hex}"


# The work table is partitioned by line status, so each view reads one partition.
_VALID = "status = 'ok'"
_INVALID = "status = 'bad'"


@dataclass
class IngestedReports:
    """The typed work table of one ingest, with views over it."""

    spark: SparkSession
    path: str
    schema: StructType
    """Columns of the work table, which has no files to take them from where the input has no lines."""

    @property
    def stored(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    @cached_property
    def offsets(self) -> DataFrame:
        """Where the lines of each file split begin: a small table, computed once for all that reads it."""
        return materialize(split_offsets(self.stored.select("path", "file_size", "split_start", "row_id", "line_bytes")), "line-offsets")

    @property
    def reports(self) -> DataFrame:
        """Typed reports of every valid line, with the ``file`` they came from.

        A first line that began with a byte-order mark is invalid, though the
        reader stripped the mark before validation; such lines (one per file at
        most) are removed here.
        """
        ok = self.stored.where(_VALID)
        return ok.join(bom_first_rows(self.offsets), ["path", "row_id"], "left_anti").select(
            "file", *REPORT_COLUMNS
        )

    @property
    def numbered(self) -> DataFrame:
        """Every line with its number, text and final status."""
        numbered = number_lines(self.stored, self.offsets)
        return numbered.withColumn(
            "status", F.when(F.col("bom_restored"), F.lit("bad")).otherwise(F.col("status"))
        )

    @property
    def parsed(self) -> DataFrame:
        """Valid lines as ``file, line_no`` and the eight typed fields."""
        return self.numbered.where(_VALID).select(*PARSED_LINE_COLUMNS)

    @property
    def quarantine(self) -> DataFrame:
        """Invalid lines as ``file, line_no, line``, the text unchanged."""
        return self.numbered.where(_INVALID).select("file", "line_no", "line")

    def bad_files(self) -> DataFrame:
        """Files with at least one invalid line (or a byte-order mark)."""
        invalid = self.stored.where(_INVALID).select("file")
        marked = self.stored.join(bom_first_rows(self.offsets), ["path", "row_id"], "left_semi").select("file")
        return invalid.union(marked).distinct()

    def drop(self) -> None:
        """Remove the work table (it was made by :func:`ingest_lines`)."""
        HadoopFiles(self.spark, self.path).remove_own(HadoopFiles(self.spark, self.path).root)


def ingest_lines(lines: DataFrame, work_dir: str) -> IngestedReports:
    """Validate lines (``path, file, file_size, split_start, row_id, line``) and store them typed.

    The raw text is kept for every line (the detectors never read it, so
    column pruning skips it); the quarantine needs it. Its byte length is
    stored too, so that line numbering reads only small columns.
    """
    classified = classify_lines(lines).select(
        "*",
        F.octet_length("line").alias("line_bytes"),
        F.when(F.col("valid"), F.lit("ok")).otherwise(F.lit("bad")).alias("status"),
    )
    stored = classified.drop("valid")
    stored.write.partitionBy("status").parquet(work_dir)
    return IngestedReports(lines.sparkSession, work_dir, stored.schema)


def ingest_files(spark: SparkSession, input_path: str, work_dir: str) -> IngestedReports:
    """Read text report files once and store them validated and typed."""
    return ingest_lines(read_text_lines(spark, input_path), work_dir)
