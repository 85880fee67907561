"""Alerts for stopped vehicles that fall silent, as after a crash that cut their power.

Reports arrive in numbered batches. The clock after a batch is the greatest time
that any vehicle has reported. A vehicle is silent if its own last report is
``SILENT_SECONDS`` or more behind the clock and says that it stands still. An
alert is raised after the first batch that finds a vehicle silent, and is final.

One micro-batch may hold many arrival batches. Each vehicle's reports are first
reduced to the latest one of each batch, which says what was known of the vehicle until
its next batch; the clocks of the batches between tell whether and when it was
silent. So alerts do not depend on how batches are grouped or where the stream is stopped.
What is known of each vehicle is kept as a table with one row per vehicle.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadwatch.streaming import commits

SILENT_SECONDS = 120
PLACE = ("xway", "dir", "seg", "pos")
COMMIT_SCHEMA = "folder STRING, clock INT"
PLACE_SCHEMA = "STRUCT<xway: INT, dir: INT, seg: INT, pos: INT>"
VEHICLE_SCHEMA = f"vid INT, last_time INT, place {PLACE_SCHEMA}, raised BOOLEAN, latest BOOLEAN, alert STRUCT<batch: BIGINT, place: {PLACE_SCHEMA}>"


def _first_silent(marks: list[tuple[int, int]], silent_seconds: int) -> Column:
    """The first batch from a row's own on whose clock has left ``last_time`` behind."""
    clocks = F.array(*(F.struct(F.lit(b).cast("long").alias("batch"), F.lit(c).cast("long").alias("clock")) for b, c in marks))
    own = F.coalesce("batch", F.lit(marks[0][0]).cast("long"))
    return F.get(F.filter(clocks, lambda m: (m["batch"] >= own) & (m["clock"] - F.col("last_time") >= silent_seconds)), 0)["batch"]


def _vehicles(latest: DataFrame, marks: list[tuple[int, int]], silent_seconds: int) -> DataFrame:
    """One row for each vehicle and last time, from ``vid, batch, time, place, raised`` (null batch: known before)."""
    order = Window.partitionBy("vid").orderBy(F.asc_nulls_first("batch"))
    rows = latest.withColumns({"last_time": F.max("time").over(order), "next": F.lead("batch").over(order)})
    same = Window.partitionBy("vid", "last_time").orderBy(F.asc_nulls_first("batch"))
    is_last = F.col("time") == F.col("last_time")
    rows = rows.withColumns({"known": F.max(F.when(is_last, F.col("place"))).over(same), "raised": F.max(F.when(is_last, F.col("raised"))).over(same)})
    rows = rows.withColumn("silent", _first_silent(marks, silent_seconds))
    raises = F.col("known").isNotNull() & ~F.col("raised") & (F.col("silent") < F.coalesce("next", F.lit(2**63 - 1)))
    found = rows.groupBy("vid", "last_time").agg(
        F.max("known").alias("place"),
        F.max("raised").alias("raised"),
        F.min(F.when(raises, F.struct(F.col("silent").alias("batch"), F.col("known").alias("place")))).alias("alert"),
    )
    newest = F.col("last_time") == F.max("last_time").over(Window.partitionBy("vid"))
    found = found.withColumns({"latest": newest, "raised": F.col("raised") | F.col("alert").isNotNull()})
    return found.where("latest or alert is not null").select("vid", "last_time", "place", "raised", "latest", "alert")


def start_silent_stops(
    reports: DataFrame, folder: str, checkpoint: str, silent_seconds: int = SILENT_SECONDS, available_now: bool = True
) -> StreamingQuery:
    """Start a query that keeps alerts for stopped vehicles that fall silent under ``folder``.

    ``reports`` has the report columns and ``batch``, the arrival batch;
    micro-batches hold whole batches in ascending order.
    """

    def advance(arrived: DataFrame, epoch: int, before: list[Row]) -> list[tuple]:
        tops = arrived.groupBy("batch").agg(F.max("time").alias("top")).where("top is not null").orderBy("batch").collect()
        if not tops:
            return []
        clock, marks = before[0]["clock"] if before else tops[0]["top"], []
        for row in tops:
            clock = max(clock, row["top"])
            marks.append((row["batch"], clock))
        stopped = F.col("spd") == 0
        # A stopped report counts before a moving one of the same second, and of those the greatest place.
        top = F.max(F.struct("time", stopped.alias("stopped"), F.when(stopped, F.struct(*PLACE)).alias("place")))
        latest = arrived.where("time is not null").groupBy("vid", "batch").agg(top.alias("top"))
        latest = latest.select("vid", F.col("batch").cast("long").alias("batch"), "top.time", "top.place", F.lit(False).alias("raised"))
        if before:
            known = arrived.sparkSession.read.schema(VEHICLE_SCHEMA).parquet(os.path.join(folder, before[0]["folder"])).where("latest")
            latest = latest.union(known.select("vid", F.lit(None).cast("long"), "last_time", "place", "raised"))
        name = f"vehicles-{epoch:012d}-{uuid.uuid4().hex}"
        _vehicles(latest, marks, silent_seconds).write.parquet(os.path.join(folder, name))
        return [(name, clock)]

    columns = ["batch", "vid", "time", "spd", *PLACE]
    return commits.start_committed(reports, columns, folder, checkpoint, COMMIT_SCHEMA, advance, available_now)


def read_silent_stops(spark: SparkSession, folder: str) -> DataFrame:
    """All alerts so far: ``vid, last_time, raised_batch, xway, dir, seg, pos``."""
    folders = [r["folder"] for r in commits.read_commits(spark, folder, COMMIT_SCHEMA).select("folder").collect()]
    paths = [os.path.join(folder, name) for name in folders]
    stored = spark.read.schema(VEHICLE_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], VEHICLE_SCHEMA)
    alerts = stored.where("alert is not null")
    return alerts.select("vid", "last_time", F.col("alert.batch").cast("int").alias("raised_batch"), *(f"alert.place.{c}" for c in PLACE))
