"""The telematics job as streams over arriving report files.

Two stages, each a Structured Streaming query with its own checkpoint:

1. **Ingest** (:mod:`roadwatch.streaming.ingest`): arriving text files are
   validated into a typed reports table, numbered in arrival order, and a
   quarantine table.
2. **Detectors**: three queries read the typed table as a file stream and
   append to their own CSV outputs (``speedfines.csv``, ``avgspeedfines.csv``,
   ``accidents.csv``, each a folder of part files).

Stopping any query and starting it again from its checkpoint continues where
it stopped, with no row lost or repeated. Input has no natural end on a live
stream; :func:`close_open_passes` adds the fines of vehicles that were still in
the control zone when it stopped.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadwatch.operators.stops import windows_to_accidents
from roadwatch.operators.zone import passes_to_speeds, speeds_to_fines
from roadwatch.schema import (
    ACCIDENTS_FILE,
    AVG_SPEED_FINES_FILE,
    PARSED_LINE_COLUMNS,
    REPORT_COLUMNS,
    SPEED_FINES_FILE,
)
from roadwatch.sinks.files import HadoopFiles, write_part_files, write_single_file
from roadwatch.streaming.detectors import stream_speed_fines
from roadwatch.streaming.ingest import ARRIVAL_SCHEMA, BATCH_COLUMN, read_arrived, start_report_ingest
from roadwatch.streaming.late import late_zone_reports
from roadwatch.streaming.sources import typed_report_stream
from roadwatch.streaming.stop_stream import start_stop_windows
from roadwatch.streaming.zone_stream import read_open_passes, start_zone_passes

INGESTED_SCHEMA = T.StructType(
    [T.StructField("file", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(c, T.IntegerType()) for c in REPORT_COLUMNS]
    + [T.StructField(BATCH_COLUMN, T.LongType())]
)

# Fines of the passes still open when input ended, beside those of each micro-batch.
OPEN_PASSES_FILE = "part-open.csv"

# Batch files per micro-batch; no detector's result depends on the grouping.
GROUPED_BATCHES = 64
# Steps of the ingest per micro-batch.
GROUPED_STEPS = 4


@dataclass(frozen=True)
class StreamJobLayout:
    """Where the stream job keeps its tables, outputs and checkpoints."""

    out_dir: str
    checkpoint_root: str

    @property
    def reports(self) -> str:
        return os.path.join(self.out_dir, "reports")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.out_dir, "quarantine")

    @property
    def numbers(self) -> str:
        return os.path.join(self.out_dir, "numbers")

    @property
    def arrivals(self) -> str:
        return os.path.join(self.out_dir, "arrivals")

    @property
    def passes(self) -> str:
        return os.path.join(self.out_dir, "passes")

    @property
    def stops(self) -> str:
        return os.path.join(self.out_dir, "stops")

    def output(self, name: str) -> str:
        return os.path.join(self.out_dir, name)

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.checkpoint_root, name)


def start_ingest(spark: SparkSession, landing: str, layout: StreamJobLayout, available_now: bool = True) -> StreamingQuery:
    """Stage 1: text files of ``landing`` into the typed and quarantine tables."""
    return start_report_ingest(
        spark,
        landing,
        layout.reports,
        layout.quarantine,
        layout.numbers,
        layout.arrivals,
        layout.checkpoint("ingest"),
        available_now,
    )


def _start_csv(frame: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (
        frame.writeStream.format("csv")
        .option("header", "false")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(path)


def _pass_fines(passes: DataFrame) -> DataFrame:
    return speeds_to_fines(passes_to_speeds(passes))


def start_detectors(spark: SparkSession, layout: StreamJobLayout, available_now: bool = True) -> list[StreamingQuery]:
    """Stage 2: the three detectors over the typed table.

    Average-speed fines and accident alerts are written in parallel for every
    micro-batch, under names of its own, so one that runs again replaces its files.
    """
    # The detectors may start before the ingest has written anything.
    files = HadoopFiles(spark, layout.reports)
    for folder in (layout.reports, layout.arrivals):
        files.fs.mkdirs(HadoopFiles(spark, folder).root)
    reports = typed_report_stream(spark, layout.reports, INGESTED_SCHEMA, GROUPED_BATCHES)
    # Stops and passes need whole arrival batches in order.
    arrivals = typed_report_stream(spark, layout.arrivals, ARRIVAL_SCHEMA, GROUPED_STEPS)

    def load(arrived: DataFrame) -> DataFrame:
        return read_arrived(arrived, layout.reports, INGESTED_SCHEMA)

    def parts_of(name: str, results: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
        output = layout.output(name)
        files.fs.mkdirs(HadoopFiles(spark, output).root)
        return lambda found, epoch: write_part_files(results(found), output, f"part-{epoch:012d}")

    radar = _start_csv(stream_speed_fines(reports), layout.output(SPEED_FINES_FILE), layout.checkpoint(SPEED_FINES_FILE), available_now)
    stops = start_stop_windows(
        arrivals,
        layout.stops,
        layout.checkpoint(ACCIDENTS_FILE),
        available_now=available_now,
        publish=parts_of(ACCIDENTS_FILE, windows_to_accidents),
        load=load,
    )
    zone = start_zone_passes(
        arrivals,
        layout.passes,
        layout.checkpoint(AVG_SPEED_FINES_FILE),
        available_now=available_now,
        numbered=True,
        publish=parts_of(AVG_SPEED_FINES_FILE, _pass_fines),
        load=load,
    )
    return [radar, stops, zone]


def run_stream_job(spark: SparkSession, landing: str, out_dir: str, checkpoint_root: str) -> StreamJobLayout:
    """Process every file now in ``landing`` through both stages, then stop.

    Safe to call again after more files arrive: each query resumes from its
    checkpoint.
    """
    layout = StreamJobLayout(out_dir, checkpoint_root)
    start_ingest(spark, landing, layout).awaitTermination()
    for query in start_detectors(spark, layout):
        query.awaitTermination()
    return layout


def close_open_passes(spark: SparkSession, layout: StreamJobLayout) -> None:
    """Write the fines of passes that are still open, for use when input has ended.

    If more reports arrive after all, run this again after them: the file is
    replaced by the fines of the passes that are open then.
    """
    fines = _pass_fines(read_open_passes(spark, layout.passes))
    write_single_file(fines, layout.output(AVG_SPEED_FINES_FILE), OPEN_PASSES_FILE)


def read_late_reports(spark: SparkSession, layout: StreamJobLayout) -> DataFrame:
    """The zone reports that the average-speed fines ignore as late, with file and line number."""
    reports = spark.read.schema(INGESTED_SCHEMA).parquet(layout.reports)
    return late_zone_reports(reports).select(*PARSED_LINE_COLUMNS)


def read_stream_outputs(spark: SparkSession, layout: StreamJobLayout) -> DataFrame:
    """The lines of the three appended outputs, as ``output, line``."""
    frames = []
    for name in (SPEED_FINES_FILE, AVG_SPEED_FINES_FILE, ACCIDENTS_FILE):
        frames.append(spark.read.text(layout.output(name)).select(F.lit(name).alias("output"), F.col("value").alias("line")))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def read_ingested(spark: SparkSession, layout: StreamJobLayout) -> DataFrame:
    """The typed reports table of the ingest, without the batch column."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(layout.reports).select(*PARSED_LINE_COLUMNS)
