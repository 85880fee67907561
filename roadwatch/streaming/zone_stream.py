"""Zone passes of a live stream, the same for every grouping into micro-batches.

Reports arrive in numbered batches. The clock of a batch is the greatest zone
time of all earlier batches less one second. A zone report that ends at or
before its batch's clock is late and dropped; after each batch, passes whose
last report ends at or before the clock are closed.

One micro-batch may hold many arrival batches. Every report carries the clock
of its own batch and of the one before, so a pass closes at the same point
however the batches are grouped and wherever the stream is stopped. Open passes
are kept as a table. Each micro-batch writes its passes, open and closed, to a
new folder and then one small commit (:mod:`roadwatch.streaming.commits`) with the
folder, the clock and the number of late reports.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators.zone import FIRST_SEGMENT, GAP_SECONDS, LAST_SEGMENT, TRIP_KEYS
from roadwatch.schema import ZONE_PASS_COLUMNS
from roadwatch.streaming import commits

PASS_SCHEMA = (
    "vid INT, xway INT, dir INT, time1 INT, time2 INT, pos1 INT, pos2 INT, "
    "saw_first BOOLEAN, saw_last BOOLEAN, n_reports BIGINT, open BOOLEAN"
)
COMMIT_SCHEMA = "folder STRING, batch BIGINT, top INT, clock INT, late BIGINT"
PASS_TYPES = [*[pa.int32()] * 7, *[pa.bool_()] * 2, pa.int64(), pa.bool_()]
SPANS = ["time1", "time2", "pos1", "pos2", "saw_first", "saw_last", "n_reports"]


def _merge(a: tuple, b: tuple) -> tuple:
    return (min(a[0], b[0]), max(a[1], b[1]), min(a[2], b[2]), max(a[3], b[3]), a[4] or b[4], a[5] or b[5], a[6] + b[6])


class _Trip:
    """The passes of one trip key, carried through its reports in batch order."""

    def __init__(self, key: tuple, gap: int):
        self.key, self.gap, self.batch = key, gap, None
        self.opened, self.closed = [], []

    def close(self, until: int | None) -> None:
        if until is not None:
            self.closed += [one for one in self.opened if one[1] + self.gap <= until]
            self.opened = [one for one in self.opened if one[1] + self.gap > until]

    def add(self, batch: int | None, clock_before: int | None, span: tuple) -> None:
        """Take in a report, or a pass left open by an earlier micro-batch, which has no batch."""
        if batch is not None:
            if batch != self.batch:
                self.close(clock_before)
                self.batch = batch
            for one in [one for one in self.opened if one[0] - self.gap <= span[0] <= one[1] + self.gap]:
                self.opened.remove(one)
                span = _merge(span, one)
        self.opened.append(span)

    def passes(self, clock: int | None) -> list[tuple]:
        self.close(clock)
        return [(*self.key, *one, still) for still, many in ((True, self.opened), (False, self.closed)) for one in many]


def _advance(clock: int | None, gap: int):
    """Carry open passes through new reports that come sorted by trip key, batch and time, one after another."""

    def advance(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trip, done = None, []
        for part in chain(batches, [None]):
            if part is not None:
                columns = (part.column(c).to_pylist() for c in (*TRIP_KEYS, "batch", "clock_before", *SPANS))
                for row in zip(*columns):
                    key = row[: len(TRIP_KEYS)]
                    if trip is None or trip.key != key:
                        done += trip.passes(clock) if trip else []
                        trip = _Trip(key, gap)
                    trip.add(*row[len(key) : len(key) + 2], row[len(key) + 2 :])
            elif trip:
                done += trip.passes(clock)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), PASS_TYPES)], [*TRIP_KEYS, *SPANS, "open"])
                done = []

    return advance


def read_commits(spark: SparkSession, folder: str) -> DataFrame:
    """One row per arrival batch: its micro-batch, clock and number of late zone reports."""
    return commits.read_commits(spark, folder, COMMIT_SCHEMA)


def start_zone_passes(
    reports: DataFrame,
    folder: str,
    checkpoint: str,
    first_seg: int = FIRST_SEGMENT,
    last_seg: int = LAST_SEGMENT,
    gap_seconds: int = GAP_SECONDS,
    available_now: bool = True,
    numbered: bool = False,
    publish: Callable[[DataFrame, int], object] | None = None,
    load: Callable[[DataFrame], DataFrame] | None = None,
):
    """Start a query that keeps the zone passes of a report stream under ``folder``.

    ``reports`` has the eight report columns and ``batch``, the arrival batch;
    micro-batches hold whole batches in ascending order. With ``numbered``,
    batches count up by one and a missing number is a batch without reports, which
    closes passes like any other. ``publish`` is called with the passes that each
    micro-batch closes and its number, again with the same ones if it runs again.
    With ``load``, ``reports`` is a stream of what has arrived, and ``load`` gives its reports.
    Returns the query.
    """

    def advance(arrived: DataFrame, epoch: int, committed: list[Row]) -> list[tuple]:
        spark = arrived.sparkSession
        last = max(committed, key=lambda row: row["batch"], default=None)
        in_zone = F.col("seg").between(first_seg, last_seg)
        tops = arrived.groupBy("batch").agg(F.max(F.when(in_zone, F.col("time"))).alias("top")).orderBy("batch").collect()
        if not tops:
            return []
        top, clock, clocks = (last["top"], last["clock"], []) if last else (None, None, [])
        number = last["batch"] if last else None
        for row in tops:
            before, clock = clock, None if top is None else top - 1
            if numbered and number is not None and row["batch"] > number + 1:
                before = clock
            number = row["batch"]
            top = max((t for t in (top, row["top"]) if t is not None), default=None)
            clocks.append((row["batch"], top, clock, before))
        marks = F.broadcast(spark.createDataFrame(clocks, "batch BIGINT, top INT, clock INT, clock_before INT"))
        zone = arrived.where(in_zone).join(marks, "batch")
        late = F.coalesce(F.col("time").cast("long") + gap_seconds <= F.col("clock"), F.lit(False))
        seconds = zone.where(~late).groupBy(*TRIP_KEYS, "batch", "clock_before", "time").agg(
            F.min("pos").alias("pos1"),
            F.max("pos").alias("pos2"),
            F.bool_or(F.col("seg") == first_seg).alias("saw_first"),
            F.bool_or(F.col("seg") == last_seg).alias("saw_last"),
            F.count("*").alias("n_reports"),
        )
        rows = seconds.withColumns({"time1": F.col("time"), "time2": F.col("time")}).drop("time")
        if last:
            known = spark.read.schema(PASS_SCHEMA).parquet(os.path.join(folder, last["folder"])).where("open").drop("open")
            rows = rows.unionByName(known, allowMissingColumns=True)
        name = f"passes-{epoch:09d}-{uuid.uuid4().hex}"
        rows = rows.repartition(*TRIP_KEYS).sortWithinPartitions(*TRIP_KEYS, "batch", "time1")
        rows.mapInArrow(_advance(clock, gap_seconds), PASS_SCHEMA).write.parquet(os.path.join(folder, name))
        if publish:
            passes = spark.read.schema(PASS_SCHEMA).parquet(os.path.join(folder, name))
            publish(passes.where("not open").select(*ZONE_PASS_COLUMNS), epoch)
        dropped = {r["batch"]: r["late"] for r in zone.where(late).groupBy("batch").agg(F.count("*").alias("late")).collect()}
        return [(name, batch, top, clock, dropped.get(batch, 0)) for batch, top, clock, _ in clocks]

    columns = ["batch", *TRIP_KEYS, "time", "pos", "seg"]
    return commits.start_committed(reports, columns, folder, checkpoint, COMMIT_SCHEMA, advance, available_now, load)


def read_open_passes(spark: SparkSession, folder: str) -> DataFrame:
    """The passes that are still open after the last micro-batch."""
    last = read_commits(spark, folder).orderBy(F.desc("epoch")).first()
    if not last:
        return spark.createDataFrame([], PASS_SCHEMA).select(*ZONE_PASS_COLUMNS)
    passes = spark.read.schema(PASS_SCHEMA).parquet(os.path.join(folder, last["folder"]))
    return passes.where("open").select(*ZONE_PASS_COLUMNS)


def read_zone_passes(spark: SparkSession, folder: str, ended: bool = False) -> DataFrame:
    """The passes that the stream has closed; with ``ended``, also those still open when input ended."""
    folders = [r["folder"] for r in read_commits(spark, folder).select("epoch", "folder").distinct().orderBy("epoch").collect()]
    if not folders:
        return spark.createDataFrame([], PASS_SCHEMA).select(*ZONE_PASS_COLUMNS)
    stored = spark.read.schema(PASS_SCHEMA).parquet(*(os.path.join(folder, name) for name in folders))
    closed = stored.where("not open").select(*ZONE_PASS_COLUMNS)
    return closed.union(read_open_passes(spark, folder)) if ended else closed
