"""Continuous ingest of arriving report files into typed and quarantine tables.

Each micro-batch (all files that have arrived) is handled as a batch inside
``foreachBatch``, in steps of ``STEP_FILES`` files: lines are numbered within their
files, a byte-order mark that the line reader dropped is put back, and every
line is validated. Valid lines go to the reports table, in one Parquet file for every
``PART_LINES`` lines of an input file, so many tasks share a large one. Invalid lines go to
numbered files of the quarantine table. A replayed batch (after a failure or a restart from the
checkpoint) writes the same content under the same names and so replaces its
earlier output instead of adding to it: no line is lost or written twice.

Files are arrival batches, numbered from 0 without gaps: by name among those that
are present together, whatever their modification times. The ``batch`` column
carries the number, and a number missing from the reports table is a file without
valid lines.

After each step, a small file in the table of arrivals names the files that the step
added to the reports table. A stream over it gets whole arrival batches in order,
however many files they have; :func:`read_arrived` reads their reports.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadwatch.schema import PARSED_LINE_COLUMNS
from roadwatch.sinks.files import HadoopFiles, only_part, part_files, write_part_files, write_single_file
from roadwatch.sources.lines import classify_lines, number_lines, split_offsets
from roadwatch.streaming.sources import text_line_stream

BATCH_COLUMN = "batch"
STEP_FILES = 64
PART_LINES = 5_000_000
ARRIVAL_SCHEMA = "file STRING"


def batch_file_name(number: int) -> str:
    return f"batch-{number:012d}.parquet"


def _first_number(spark: SparkSession, epoch: int, numbers_dir: str) -> int:
    """The number after those that earlier micro-batches gave out."""
    if epoch == 0:
        return 0
    return spark.read.parquet(f"{numbers_dir}/{batch_file_name(epoch - 1)}").first()["next"]


def ingest_batch(
    lines: DataFrame,
    epoch: int,
    reports_dir: str,
    quarantine_dir: str,
    numbers_dir: str,
    arrivals_dir: str,
    step_files: int = STEP_FILES,
    part_lines: int = PART_LINES,
) -> None:
    """Validate one micro-batch of raw lines and write its typed reports and invalid lines."""
    spark = lines.sparkSession
    staged = lines.withColumn("row_id", F.monotonically_increasing_id()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # One short name for each file that arrived, as the file source itself keeps.
        names = sorted(r.file for r in staged.select("file").distinct().collect())
        first = _first_number(spark, epoch, numbers_dir)
        for start in range(0, len(names), step_files):
            numbered = list(enumerate(names[start : start + step_files], first + start))
            numbers = F.broadcast(spark.createDataFrame(numbered, f"{BATCH_COLUMN} BIGINT, file STRING"))
            own = staged.join(numbers, "file", "left_semi")
            classified = classify_lines(number_lines(own, split_offsets(own))).join(numbers, "file")
            step = f"batch-{epoch:012d}-{start // step_files:06d}"
            quarantine = classified.where("not valid").select("file", "line_no", "line", BATCH_COLUMN)
            write_part_files(quarantine, quarantine_dir, step, fmt="parquet")
            added = _write_reports(classified.where("valid").select(*PARSED_LINE_COLUMNS, BATCH_COLUMN), reports_dir, part_lines)
            if added:
                arrived = spark.createDataFrame([(name,) for name in added], ARRIVAL_SCHEMA)
                write_single_file(arrived, arrivals_dir, f"{step}.parquet", fmt="parquet")
        given = spark.createDataFrame([(first + len(names),)], "next BIGINT")
        write_single_file(given, numbers_dir, batch_file_name(epoch), fmt="parquet")
    finally:
        staged.unpersist()


def _write_reports(reports: DataFrame, reports_dir: str, part_lines: int) -> list[str]:
    """Write one Parquet file per arrival batch and ``part_lines`` lines of it, in one Spark job; returns their names."""
    files = HadoopFiles(reports.sparkSession, reports_dir)
    staging = files.path(f"_staging-{uuid.uuid4().hex}")
    part = F.format_string("%012d-%06d", BATCH_COLUMN, F.floor((F.col("line_no") - 1) / part_lines))
    (
        reports.withColumn("_part", part)
        .repartition("_part")
        .write.partitionBy("_part")
        .option("maxRecordsPerFile", 0)
        .parquet(staging.toString())
    )
    added = []
    for status in files.children(staging):
        folder = status.getPath().getName()
        if folder.startswith("_part="):
            added.append(f"batch-{folder.removeprefix('_part=')}.parquet")
            files.replace(only_part(part_files(files, status.getPath())), files.path(added[-1]))
    files.remove_own(staging)
    return sorted(added)


def read_arrived(arrivals: DataFrame, reports_dir: str, schema: T.StructType) -> DataFrame:
    """The typed reports in the files that rows of the table of arrivals name."""
    paths = [f"{reports_dir}/{row['file']}" for row in arrivals.collect()]
    spark = arrivals.sparkSession
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def start_report_ingest(
    spark: SparkSession,
    landing: str,
    reports_dir: str,
    quarantine_dir: str,
    numbers_dir: str,
    arrivals_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting the files of ``landing``; returns the running query."""
    for folder in (reports_dir, quarantine_dir, arrivals_dir):  # They can be read before anything has arrived.
        files = HadoopFiles(spark, folder)
        files.fs.mkdirs(files.root)
    lines = text_line_stream(spark, landing)
    writer = (
        lines.writeStream.foreachBatch(
            lambda frame, epoch: ingest_batch(frame, epoch, reports_dir, quarantine_dir, numbers_dir, arrivals_dir)
        )
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
