"""How busy the road is: occupancy of the control zone, traffic jams, and where else a zone would pay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.speed import truncated_mph
from roadwatch.operators.components import connected_components
from roadwatch.operators.summaries import PROFILE_SECONDS, segment_speed_profile
from roadwatch.operators.zone import (
    AVG_SPEED_LIMIT,
    FIRST_SEGMENT,
    GAP_SECONDS,
    LAST_SEGMENT,
    TRIP_KEYS,
    ZONE_PASSES_SQL,
    zone_passes,
)
from roadwatch.sinks.work import materialize

SLOW_MPH = 40
ZONE_SEGMENTS = LAST_SEGMENT - FIRST_SEGMENT + 1

ZONE_OCCUPANCY_SQL = f"""
WITH inside AS (
  SELECT xway, dir, time1, time2, unnest(range(CAST(floor(time1 / 600.0) AS BIGINT), CAST(floor(time2 / 600.0) AS BIGINT) + 1)) * 600 AS window_start
  FROM ({ZONE_PASSES_SQL}) passes
), seconds AS (
  SELECT xway, dir, window_start, s, count(*) AS n
  FROM (SELECT *, unnest(range(greatest(time1, window_start), least(time2, window_start + 599) + 1)) AS s FROM inside)
  GROUP BY ALL
), peaks AS (
  SELECT xway, dir, window_start, max(n) AS peak, CAST(arg_max(s, (n, -s)) AS INT) AS peak_time FROM seconds GROUP BY ALL
)
SELECT xway, dir, window_start, count(*) AS passes, any_value(peak) AS peak, any_value(peak_time) AS peak_time
FROM inside JOIN peaks USING (xway, dir, window_start) GROUP BY ALL
"""

ZONE_PLACEMENT_SQL = """
WITH placed AS (
  SELECT *, unnest(range(seg - 4, seg + 1)) AS first_seg FROM position_reports
), marked AS (
  SELECT *, CASE WHEN time - lag(time) OVER (PARTITION BY first_seg, vid, xway, dir ORDER BY time) > 30 THEN 1 ELSE 0 END AS opens
  FROM placed
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY first_seg, vid, xway, dir ORDER BY time) AS pass_no FROM marked
), passes AS (
  SELECT xway, dir, first_seg, (max(pos) - min(pos)) // nullif(max(time) - min(time), 0) * CAST(2.23694 AS DOUBLE) AS avg_spd
  FROM numbered GROUP BY first_seg, vid, xway, dir, pass_no
  HAVING bool_or(seg = first_seg) AND bool_or(seg = first_seg + 4)
)
SELECT xway, dir, CAST(first_seg AS INT) AS first_seg, count(*) AS passes, count(*) FILTER (WHERE avg_spd > 60.0) AS fines
FROM passes GROUP BY xway, dir, first_seg
"""


def zone_occupancy(reports: DataFrame, window_seconds: int = PROFILE_SECONDS) -> DataFrame:
    """The greatest number of vehicles in the control zone at once, per highway, direction and ten minutes.

    A pass is in the zone from its first report to its last. Columns: ``xway,
    dir, window_start, passes, peak, peak_time``; ``peak_time`` is the earliest
    second of the peak. Entries and exits are added up by second first, so one
    window puts at most ``window_seconds`` rows in order.
    """
    place = ["xway", "dir", "window_start"]
    spans = F.sequence(F.floor(F.col("time1") / window_seconds), F.floor(F.col("time2") / window_seconds))
    inside = zone_passes(reports).select("xway", "dir", "time1", "time2", F.explode(spans).alias("span"))
    inside = inside.withColumn("window_start", F.col("span") * window_seconds)
    enters = F.greatest(F.col("time1").cast("long"), F.col("window_start"))
    leaves = F.col("time2").cast("long") + 1
    change = F.array(
        F.struct(enters.alias("second"), F.lit(1).alias("change"), F.lit(1).alias("entered")),
        F.struct(leaves.alias("second"), F.lit(-1).alias("change"), F.lit(0).alias("entered")),
    )
    changes = inside.select(*place, F.inline(change)).where(F.col("second") < F.col("window_start") + window_seconds)
    seconds = changes.groupBy(*place, "second").agg(F.sum("change").alias("change"), F.sum("entered").alias("entered"))
    counted = seconds.withColumn("inside", F.sum("change").over(Window.partitionBy(*place).orderBy("second")))
    return counted.groupBy(*place).agg(
        F.sum("entered").alias("passes"),
        F.max("inside").alias("peak"),
        (-F.max(F.struct("inside", -F.col("second")))["col2"]).cast("int").alias("peak_time"),
    )


def congestion_clusters(reports: DataFrame, slow_mph: int = SLOW_MPH) -> DataFrame:
    """Slow segments that touch in place or time, merged into jams.

    A segment is slow for ten minutes if its median speed is below ``slow_mph``. It
    touches its neighbours along the road in the same ten minutes, and itself in the ten before
    and after. Columns: ``xway, dir, first_window, start_seg, last_window,
    min_seg, max_seg, cells, reports``; ``start_seg`` is the least segment in the first window.
    """
    cell = ["xway", "dir", "window_start", "seg"]
    slow = segment_speed_profile(reports).where(F.col("p50") < slow_mph).select(*cell, "reports")
    slow = materialize(slow, "slow-segments")
    window, seg = F.col("window_start"), F.col("seg")
    steps = [F.struct("xway", "dir", "window_start", (seg + 1).alias("seg")), F.struct("xway", "dir", (window + PROFILE_SECONDS).alias("window_start"), "seg")]
    node = F.struct(*cell)
    links = slow.select(node.alias("node"), F.explode(F.array(*steps)).alias("other"))
    links = links.join(slow.select(node.alias("other")), "other", "left_semi").select("node", "other")
    # The least cell of a jam is the least segment of its first window.
    jams = slow.withColumn("node", node).join(connected_components(links), "node", "left").withColumn("jam", F.coalesce("root", "node"))
    return jams.groupBy("jam").agg(
        F.max("window_start").alias("last_window"),
        F.min("seg").alias("min_seg"),
        F.max("seg").alias("max_seg"),
        F.count("*").alias("cells"),
        F.sum("reports").alias("reports"),
    ).select("jam.xway", "jam.dir", F.col("jam.window_start").alias("first_window"), F.col("jam.seg").alias("start_seg"), "last_window", "min_seg", "max_seg", "cells", "reports")


def _merged(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``time1`` to ``time2`` spans at most ``GAP_SECONDS`` apart, with their extremes of position and segment."""
    seconds = F.col("time2").cast("long") - F.col("time1") + GAP_SECONDS
    session = F.session_window(F.timestamp_seconds("time1"), F.make_interval(secs=seconds))
    least, greatest = ("time1", "pos1", "seg1"), ("time2", "pos2", "seg2")
    return spans.groupBy(*keys, session).agg(*(F.min(c).alias(c) for c in least), *(F.max(c).alias(c) for c in greatest)).drop("session_window")


def zone_placement(reports: DataFrame, segments: int = ZONE_SEGMENTS, limit: float = AVG_SPEED_LIMIT) -> DataFrame:
    """Complete passes and fines for every place that a control zone of ``segments`` segments could have.

    Columns: ``xway, dir, first_seg, passes, fines``. Reports are shuffled once, by vehicle and
    segment, and merged into stays in one segment. Only these few are then counted
    for every zone that covers the segment; a vehicle's stays are in one task by then.
    """
    ends = [F.col(c).alias(f"{c}{end}") for c in ("time", "pos", "seg") for end in (1, 2)]
    stays = _merged(reports.select(*TRIP_KEYS, "time", "pos", "seg").repartition(*TRIP_KEYS, "seg").select(*TRIP_KEYS, "seg", *ends), [*TRIP_KEYS, "seg"])
    zones = F.sequence(F.col("seg") - (segments - 1), F.col("seg"))
    placed = stays.repartition(*TRIP_KEYS).withColumn("first_seg", F.explode(zones))
    passes = _merged(placed, ["first_seg", *TRIP_KEYS])
    complete = passes.where((F.col("seg1") == F.col("first_seg")) & (F.col("seg2") == F.col("first_seg") + (segments - 1)))
    return complete.groupBy("xway", "dir", "first_seg").agg(F.count("*").alias("passes"), F.count_if(truncated_mph() > limit).alias("fines"))
