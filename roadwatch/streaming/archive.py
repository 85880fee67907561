"""A lasting archive of streamed reports, each report once, filed by highway and hour.

Deliveries that agree in all fields but the lane are one report, however far apart
they arrive. A micro-batch is merged with those parts of the archive (one highway,
one hour) that it touches; each of them is written anew and the commit names the
newest version of every part. Older versions stay on disk until the archive's
owner removes the folders that the last commit does not name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadwatch.streaming import commits

HOUR_SECONDS = 3_600
REPORT = ("time", "vid", "spd", "xway", "dir", "seg", "pos")
COMMIT_SCHEMA = "xway INT, hour INT, folder STRING"
ARCHIVE_SCHEMA = (
    "time INT, vid INT, spd INT, xway INT, dir INT, seg INT, pos INT, deliveries BIGINT, "
    "first STRUCT<arrived_at: TIMESTAMP_NTZ, msg_id: BIGINT>, laned STRUCT<arrived_at: TIMESTAMP_NTZ, msg_id: BIGINT, lane: INT>"
)


def _merge(deliveries: DataFrame) -> DataFrame:
    """One row per report: the number of its deliveries, the first one, and the first one with a lane."""
    return deliveries.groupBy(*REPORT).agg(F.sum("deliveries").alias("deliveries"), F.min("first").alias("first"), F.min("laned").alias("laned"))


def _read_parts(spark: SparkSession, folder: str, parts: list[Row]) -> DataFrame:
    paths = [f"{folder}/{p['folder']}/of_xway={p['xway']}/of_hour={p['hour']}" for p in parts]
    if not paths:
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    return spark.read.schema(ARCHIVE_SCHEMA).option("recursiveFileLookup", True).parquet(*paths)


def start_archive(reports: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a query that merges a stream of delivered reports into the archive under ``folder``.

    ``reports`` has the report columns, ``msg_id`` and ``arrived_at``. However its rows are
    grouped into micro-batches, the archive ends up the same.
    """

    def advance(arrived: DataFrame, epoch: int, before: list[Row]) -> list[tuple]:
        spark = arrived.sparkSession
        hour = F.floor(F.col("time") / HOUR_SECONDS).cast("int")
        touched = {tuple(r) for r in arrived.select("xway", hour.alias("hour")).distinct().collect()}
        if not touched:
            return []
        first = F.struct("arrived_at", "msg_id")
        laned = F.when(F.col("lane").isNotNull(), F.struct("arrived_at", "msg_id", "lane"))
        new = _merge(arrived.select(*REPORT, F.lit(1).cast("long").alias("deliveries"), first.alias("first"), laned.alias("laned")))
        old = _read_parts(spark, folder, [r for r in before if (r["xway"], r["hour"]) in touched])
        merged = _merge(new.unionByName(old)).withColumns({"of_xway": F.col("xway"), "of_hour": hour})
        name = f"reports-{epoch:012d}-{uuid.uuid4().hex}"
        # Rebalancing gives a part few files, and a crowded one more tasks.
        merged.hint("rebalance", "of_xway", "of_hour").write.partitionBy("of_xway", "of_hour").parquet(f"{folder}/{name}")
        kept = [(r["xway"], r["hour"], r["folder"]) for r in before if (r["xway"], r["hour"]) not in touched]
        return kept + [(*part, name) for part in sorted(touched)]

    columns = [*REPORT, "lane", "msg_id", "arrived_at"]
    return commits.start_committed(reports, columns, folder, checkpoint, COMMIT_SCHEMA, advance, available_now)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archived reports: ``xway, hour, time, vid, spd, lane, dir, seg, pos, first_msg_id, deliveries``.

    ``lane`` is that of the first delivery that has one, ``first_msg_id`` that of the first delivery.
    """
    last = commits.read_commits(spark, folder, COMMIT_SCHEMA).agg(F.max("epoch")).first()[0]
    parts = commits.last_commit(spark, folder, last, COMMIT_SCHEMA) if last is not None else []
    hour = F.floor(F.col("time") / HOUR_SECONDS).cast("int").alias("hour")
    fields = ("time", "vid", "spd", F.col("laned.lane").alias("lane"), "dir", "seg", "pos")
    return _read_parts(spark, folder, parts).select("xway", hour, *fields, F.col("first.msg_id").alias("first_msg_id"), "deliveries")
