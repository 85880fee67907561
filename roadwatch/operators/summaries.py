"""Summaries of the detectors' results and of the reports themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.radar import SPEED_FINES_SQL, speed_fines
from roadwatch.operators.stops import ACCIDENTS_SQL, accidents
from roadwatch.operators.zone import AVG_SPEED_FINES_SQL, avg_speed_fines

PROFILE_SECONDS = 600
PERCENTS = (15, 50, 85)
WITNESS_SECONDS = 300

ACCIDENT_SITES_SQL = f"""
SELECT vid, pos, min(time2) AS first_alert, max(time2) AS last_alert, count(*) AS alerts,
       max(ROW(time2, xway, seg, dir))[2] AS xway, max(ROW(time2, xway, seg, dir))[3] AS seg,
       max(ROW(time2, xway, seg, dir))[4] AS dir
FROM ({ACCIDENTS_SQL}) alerts GROUP BY vid, pos
"""

SEGMENT_SPEED_PROFILE_SQL = """
WITH placed AS (
  SELECT xway, dir, seg, spd, CAST(floor(time / 600.0) * 600 AS BIGINT) AS window_start FROM position_reports
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY xway, dir, seg, window_start ORDER BY spd) AS i,
         count(*) OVER (PARTITION BY xway, dir, seg, window_start) AS n
  FROM placed
)
SELECT xway, dir, seg, window_start, count(*) AS reports,
       min(spd) FILTER (WHERE 100 * i >= 15 * n) AS p15, min(spd) FILTER (WHERE 100 * i >= 50 * n) AS p50,
       min(spd) FILTER (WHERE 100 * i >= 85 * n) AS p85
FROM ranked GROUP BY xway, dir, seg, window_start
"""

VEHICLE_RECORDS_SQL = f"""
WITH events AS (
  SELECT vid, 1 AS kind, spd AS top, NULL AS top_avg FROM ({SPEED_FINES_SQL}) a
  UNION ALL SELECT vid, 2, NULL, avg_spd FROM ({AVG_SPEED_FINES_SQL}) b
  UNION ALL SELECT vid, 3, NULL, NULL FROM ({ACCIDENTS_SQL}) c
)
SELECT vid, count(*) FILTER (WHERE kind = 1) AS speed_fines, max(top) AS top_speed,
       count(*) FILTER (WHERE kind = 2) AS avg_speed_fines, max(top_avg) AS top_avg_speed,
       count(*) FILTER (WHERE kind = 3) AS accident_alerts
FROM events GROUP BY vid
"""

ACCIDENT_WITNESSES_SQL = f"""
SELECT a.vid, a.pos, a.xway, a.dir, a.seg, r.vid AS witness, min(r.time) AS first_seen, max(r.time) AS last_seen
FROM ({ACCIDENTS_SQL}) a JOIN position_reports r
  ON r.xway = a.xway AND r.dir = a.dir AND r.seg = a.seg AND r.vid != a.vid AND r.time BETWEEN a.time1 AND a.time2
GROUP BY a.vid, a.pos, a.xway, a.dir, a.seg, r.vid
"""


def accident_sites(reports: DataFrame) -> DataFrame:
    """One incident per vehicle and position: its alerts and where to dispatch to.

    The place is that of the last alert, ties going to the greatest highway,
    segment and direction.
    """
    last = F.max(F.struct("time2", "xway", "seg", "dir"))
    sites = accidents(reports).groupBy("vid", "pos").agg(
        F.min("time2").alias("first_alert"), F.max("time2").alias("last_alert"), F.count("*").alias("alerts"), last.alias("last")
    )
    return sites.select("vid", "pos", "first_alert", "last_alert", "alerts", "last.xway", "last.seg", "last.dir")


def segment_speed_profile(reports: DataFrame) -> DataFrame:
    """Report counts and exact speed percentiles per segment and ten minutes.

    Reports are first counted by speed, so however busy a segment is, only its
    distinct speeds are put in order.
    """
    start = F.floor(F.col("time") / PROFILE_SECONDS) * PROFILE_SECONDS
    place = ["xway", "dir", "seg", "window_start"]
    speeds = reports.select("xway", "dir", "seg", start.alias("window_start"), "spd").groupBy(*place, "spd").agg(F.count("*").alias("n"))
    group = Window.partitionBy(*place)
    ranked = speeds.withColumns({"upto": F.sum("n").over(group.orderBy("spd")), "total": F.sum("n").over(group)})
    percentiles = [F.min(F.when(100 * F.col("upto") >= p * F.col("total"), F.col("spd"))).alias(f"p{p}") for p in PERCENTS]
    return ranked.groupBy(*place).agg(F.sum("n").alias("reports"), *percentiles)


def vehicle_records(reports: DataFrame) -> DataFrame:
    """One record per vehicle that any detector reports: its events of each kind and its top speeds."""
    nothing = {"top": F.lit(None).cast("int"), "top_avg": F.lit(None).cast("double")}
    events = [
        speed_fines(reports).select("vid", F.lit(1).alias("kind"), F.col("spd").alias("top"), nothing["top_avg"].alias("top_avg")),
        avg_speed_fines(reports).select("vid", F.lit(2), nothing["top"], "avg_spd"),
        accidents(reports).select("vid", F.lit(3), nothing["top"], nothing["top_avg"]),
    ]
    return events[0].union(events[1]).union(events[2]).groupBy("vid").agg(
        F.count_if(F.col("kind") == 1).alias("speed_fines"),
        F.max("top").alias("top_speed"),
        F.count_if(F.col("kind") == 2).alias("avg_speed_fines"),
        F.max("top_avg").alias("top_avg_speed"),
        F.count_if(F.col("kind") == 3).alias("accident_alerts"),
    )


def accident_witnesses(reports: DataFrame, span: int = WITNESS_SECONDS) -> DataFrame:
    """Other vehicles that reported from the segment of an accident while it lasted.

    One row per vehicle and place of an accident and witness, with the witness's
    first and last such report. Alerts and reports meet by segment and ``span``
    seconds of time, so no task holds all that a busy segment saw.
    """
    place = ["xway", "dir", "seg"]
    ids = ["vid", "pos", *place]
    part = F.explode(F.sequence(F.floor(F.col("time1") / span), F.floor(F.col("time2") / span)))
    alerts = accidents(reports).select(*ids, "time1", "time2").distinct().withColumn("part", part)
    seen = reports.select(*place, F.col("vid").alias("witness"), "time").distinct().withColumn("part", F.floor(F.col("time") / span))
    met = alerts.join(seen, [*place, "part"]).where(
        (F.col("vid") != F.col("witness")) & F.col("time").between(F.col("time1"), F.col("time2"))
    )
    return met.groupBy(*ids, "witness").agg(F.min("time").alias("first_seen"), F.max("time").alias("last_seen"))
