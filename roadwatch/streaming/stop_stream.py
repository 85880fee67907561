"""Stop windows and accident alerts of a live stream.

Reports arrive in numbered batches. Those of one vehicle and position are ordered
by batch and then by ``time, xway, seg, dir``, so a report that arrives later
comes after earlier arrivals whatever its time. Every stopped report gets a
window of itself and up to three reports before it, across any number of batches.

Plan. As in :mod:`roadwatch.operators.stops`, the reports of a vehicle and
position are cut into chunks, here by batch and time. Each chunk passes on its last
times only, so an id that many vehicles share spreads over many tasks.

What earlier micro-batches leave for a vehicle and position is its last three
times. They never expire: four stops may be hours apart. Each micro-batch writes
those of the keys that it touched, and joins small tables of them into larger ones, so
the number of tables and the rows written again grow with the logarithm of the keys.
Tables that the last commit does not name may be removed.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadwatch.operators.stops import CHUNK_SECONDS, STOP_ORDER, WINDOW_SIZE, last_n, stopped_reports
from roadwatch.schema import STOP_WINDOW_COLUMNS
from roadwatch.streaming import commits

GROUP = ("vid", "pos")
COMMIT_SCHEMA = "windows STRING, level INT, folder STRING, keys BIGINT"
RECENT_SCHEMA = "vid INT, pos INT, recent ARRAY<INT>"
WINDOW_SCHEMA = "time1 INT, time2 INT, n INT, vid INT, xway INT, seg INT, dir INT, pos INT"

# The stop windows of a delivered stream, in DuckDB: arrivals in batch order
# first, then the batch-style order within a batch.
STREAM_STOP_WINDOWS_SQL = """
SELECT min(time) OVER w AS time1, max(time) OVER w AS time2, CAST(count(*) OVER w AS INT) AS n,
       vid, xway, seg, dir, pos
FROM report_stream WHERE spd = 0
WINDOW w AS (PARTITION BY vid, pos ORDER BY batch, time, xway, seg, dir
             ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
"""

STREAM_ACCIDENTS_SQL = f"""
SELECT time1, time2, vid, xway, seg, dir, pos FROM ({STREAM_STOP_WINDOWS_SQL}) windows WHERE n = 4
"""


def _recent_times(spark: SparkSession, folder: str, levels: list[tuple[str, int]]) -> DataFrame:
    """The last times of every vehicle and position in tables that are given from old to new."""
    stored = [
        spark.read.schema(RECENT_SCHEMA).parquet(os.path.join(folder, name)).where("recent is not null").withColumn("level", F.lit(level))
        for level, (name, _) in enumerate(levels)
    ]
    if len(stored) == 1:  # A table has each key once.
        return stored[0].drop("level")
    return reduce(DataFrame.union, stored).groupBy(*GROUP).agg(F.max_by("recent", "level").alias("recent"))


def _merge_levels(spark: SparkSession, folder: str, levels: list[tuple[str, int]], epoch: int) -> list[tuple[str, int]]:
    """Join the newest tables until each holds more than twice the keys of all newer ones."""
    first, keys = len(levels) - 1, levels[-1][1]
    while first and levels[first - 1][1] <= 2 * keys:
        first -= 1
        keys += levels[first][1]
    if first == len(levels) - 1:
        return levels
    name = f"recent-{epoch:012d}-{uuid.uuid4().hex}"
    path = os.path.join(folder, name)
    _recent_times(spark, folder, levels[first:]).write.parquet(path)
    return [*levels[:first], (name, spark.read.schema(RECENT_SCHEMA).parquet(path).count())]


def _windows(arrived: DataFrame, known: DataFrame | None, size: int, chunk_seconds: int) -> DataFrame:
    """The windows of new reports; the last one of each vehicle and position also has its ``recent`` times."""
    back, chunk = size - 1, [*GROUP, "batch", "chunk"]
    stopped = stopped_reports(arrived).dropna(subset=[*GROUP, "batch", "time"])
    in_chunk = Window.partitionBy(*chunk).orderBy(*STOP_ORDER)
    rows = stopped.withColumn("chunk", F.floor(F.col("time") / chunk_seconds)).withColumns(
        {"i": F.row_number().over(in_chunk), "own": F.collect_list("time").over(in_chunk.rowsBetween(-back, 0))}
    )
    # Never false; without it the join below could not share the shuffle of both its sides.
    rows = rows.where(F.col("chunk").isNotNull())
    tails = rows.groupBy(*chunk).agg(F.max("i").alias("last_i"), F.max_by("own", "i").alias("tail"))
    if known is not None:
        known = known.join(stopped.select(*GROUP).distinct(), list(GROUP), "left_semi")
        tails = tails.unionByName(known.withColumnRenamed("recent", "tail"), allowMissingColumns=True)
    across = Window.partitionBy(*GROUP).orderBy(F.asc_nulls_first("batch"), "chunk")
    none = F.array().cast("array<int>")
    earlier = F.concat(*(F.coalesce(F.lag("tail", k).over(across), none) for k in range(back, 0, -1)))
    carry = tails.select(*chunk, "last_i", earlier.alias("earlier"), F.lead("batch").over(across).isNull().alias("newest"))
    held = rows.join(carry.where("batch is not null"), chunk).withColumn("window", last_n(F.concat("earlier", "own"), size))
    return held.select(
        F.array_min("window").alias("time1"),
        F.array_max("window").alias("time2"),
        F.size("window").alias("n"),
        *STOP_WINDOW_COLUMNS[3:],
        F.when(F.col("newest") & (F.col("i") == F.col("last_i")), last_n(F.col("window"), back)).alias("recent"),
    )


def start_stop_windows(
    reports: DataFrame,
    folder: str,
    checkpoint: str,
    size: int = WINDOW_SIZE,
    chunk_seconds: int = CHUNK_SECONDS,
    available_now: bool = True,
    publish: Callable[[DataFrame, int], object] | None = None,
    load: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a query that keeps the stop windows of a report stream under ``folder``.

    ``reports`` has the report columns and ``batch``, the arrival batch;
    micro-batches hold whole batches in ascending order. Reports without a
    vehicle, position or time are left out. ``publish`` is called with the new windows of
    each micro-batch and its number, again with the same ones if it runs again.
    With ``load``, ``reports`` is a stream of what has arrived, and ``load`` gives its reports.
    """

    def advance(arrived: DataFrame, epoch: int, before: list[Row]) -> list[tuple]:
        spark = arrived.sparkSession
        levels = [(row["folder"], row["keys"]) for row in sorted(before, key=lambda row: row["level"])]
        name = f"windows-{epoch:012d}-{uuid.uuid4().hex}"
        known = _recent_times(spark, folder, levels) if levels else None
        _windows(arrived, known, size, chunk_seconds).write.parquet(os.path.join(folder, name))
        keys = spark.read.schema(RECENT_SCHEMA).parquet(os.path.join(folder, name)).where("recent is not null").count()
        if not keys:
            return []
        if publish:
            publish(spark.read.schema(WINDOW_SCHEMA).parquet(os.path.join(folder, name)), epoch)
        levels = _merge_levels(spark, folder, [*levels, (name, keys)], epoch)
        return [(name, level, *table) for level, table in enumerate(levels)]

    columns = ["batch", "spd", *GROUP, *STOP_ORDER]
    return commits.start_committed(reports, columns, folder, checkpoint, COMMIT_SCHEMA, advance, available_now, load)


def read_stop_windows(spark: SparkSession, folder: str) -> DataFrame:
    """All windows so far: ``time1, time2, n, vid, xway, seg, dir, pos``."""
    names = [r["windows"] for r in commits.read_commits(spark, folder, COMMIT_SCHEMA).select("windows").distinct().collect()]
    if not names:
        return spark.createDataFrame([], WINDOW_SCHEMA)
    return spark.read.schema(WINDOW_SCHEMA).parquet(*(os.path.join(folder, name) for name in names))
