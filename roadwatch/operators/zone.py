"""Average-speed control over segments 52 to 56.

A *pass* is a maximal run of one vehicle's zone reports on one highway and
direction in which consecutive event times are at most 30 seconds apart.
Reports outside the zone are dropped first, so they never bridge a gap. A pass
that touched both end segments is *complete*; its average speed is the
position span over the time span, truncated to whole metres per second and
converted to mph. Complete passes above 60 mph are fined.

Plan. A vehicle id can be shared by many units (one id may carry a large share
of all rows), so the reports are first reduced to one row per vehicle, highway,
direction and second. That aggregate is combined map-side and shuffled on all
four keys, which spreads a hot vehicle over many tasks. Sessions are then
formed over the per-second rows, of which one key has at most one per second of
the time span, whatever the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.speed import truncated_mph
from roadwatch.schema import AVG_SPEED_FINE_COLUMNS, COMPLETE_PASS_COLUMNS, ZONE_PASS_COLUMNS

FIRST_SEGMENT = 52
LAST_SEGMENT = 56
GAP_SECONDS = 30
AVG_SPEED_LIMIT = 60.0

# Keys of a trip: a vehicle on one highway in one direction.
TRIP_KEYS = ("vid", "xway", "dir")

ZONE_REPORTS_SQL = """
SELECT * FROM position_reports WHERE seg BETWEEN 52 AND 56
"""

# Gaps-and-islands form of the passes: a new pass opens after a gap above 30 s.
# The running sum uses the default RANGE frame, so reports at equal times share
# a pass.
ZONE_PASSES_SQL = """
WITH marked AS (
  SELECT *, CASE WHEN time - lag(time) OVER (PARTITION BY vid, xway, dir ORDER BY time) > 30
                 THEN 1 ELSE 0 END AS opens
  FROM position_reports WHERE seg BETWEEN 52 AND 56
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY vid, xway, dir ORDER BY time) AS pass_no FROM marked
)
SELECT vid, xway, dir, min(time) AS time1, max(time) AS time2, min(pos) AS pos1, max(pos) AS pos2,
       bool_or(seg = 52) AS saw_first, bool_or(seg = 56) AS saw_last, count(*) AS n_reports
FROM numbered GROUP BY vid, xway, dir, pass_no
"""

COMPLETE_PASSES_SQL = f"""
SELECT vid, xway, dir, time1, time2,
       ((pos2 - pos1) // nullif(time2 - time1, 0)) * CAST(2.23694 AS DOUBLE) AS avg_spd
FROM ({ZONE_PASSES_SQL}) passes
WHERE saw_first AND saw_last
"""

AVG_SPEED_FINES_SQL = f"""
SELECT time1, time2, vid, xway, dir, avg_spd FROM ({COMPLETE_PASSES_SQL}) complete
WHERE avg_spd > 60.0
"""


def zone_reports(
    reports: DataFrame, first_seg: int = FIRST_SEGMENT, last_seg: int = LAST_SEGMENT
) -> DataFrame:
    """Reports with ``first_seg <= seg <= last_seg``, all columns unchanged."""
    return reports.where(F.col("seg").between(first_seg, last_seg))


def per_second(
    zone: DataFrame, keys: Sequence[str], first_seg: int | Column, last_seg: int | Column
) -> DataFrame:
    """One row per trip key and second: position span, end-segment flags, count."""
    return zone.groupBy(*keys, "time").agg(
        F.min("pos").alias("pos1"),
        F.max("pos").alias("pos2"),
        F.bool_or(F.col("seg") == first_seg).alias("saw_first"),
        F.bool_or(F.col("seg") == last_seg).alias("saw_last"),
        F.count(F.lit(1)).alias("n_reports"),
    )


def sessionize(
    seconds: DataFrame,
    keys: Sequence[str],
    gap_seconds: int = GAP_SECONDS,
) -> DataFrame:
    """Merge per-second rows into passes with ``session_window``.

    Spark's session window gives each row the interval [t, t + gap) and merges
    intervals that overlap or touch, so a gap of exactly ``gap_seconds``
    continues a pass and one second more splits it.
    """
    session = F.session_window(F.timestamp_seconds("time"), f"{gap_seconds} seconds")
    return seconds.groupBy(*keys, session).agg(
        F.min("time").alias("time1"),
        F.max("time").alias("time2"),
        F.min("pos1").alias("pos1"),
        F.max("pos2").alias("pos2"),
        F.bool_or("saw_first").alias("saw_first"),
        F.bool_or("saw_last").alias("saw_last"),
        F.sum("n_reports").alias("n_reports"),
    )


def zone_passes(
    reports: DataFrame,
    first_seg: int = FIRST_SEGMENT,
    last_seg: int = LAST_SEGMENT,
    gap_seconds: int = GAP_SECONDS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Every pass through the zone, complete or not, with spans and flags.

    Columns: ``vid, xway, dir, time1, time2, pos1, pos2, saw_first, saw_last,
    n_reports`` (after any ``by`` columns, which key separate runs).
    """
    keys = [*by, *TRIP_KEYS]
    zone = zone_reports(reports, first_seg, last_seg).select(*keys, "time", "pos", "seg")
    passes = sessionize(per_second(zone, keys, first_seg, last_seg), keys, gap_seconds)
    return passes.select(*by, *ZONE_PASS_COLUMNS)


def complete_passes(
    reports: DataFrame,
    first_seg: int = FIRST_SEGMENT,
    last_seg: int = LAST_SEGMENT,
    gap_seconds: int = GAP_SECONDS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Passes that saw both end segments, with their truncated average speed.

    ``avg_spd`` is null for a pass whose reports all share one time.
    """
    passes = zone_passes(reports, first_seg, last_seg, gap_seconds, by)
    return passes_to_speeds(passes, by)


def passes_to_speeds(passes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Complete passes with ``avg_spd``; shared by the batch and stream forms."""
    return (
        passes.where(F.col("saw_first") & F.col("saw_last"))
        .withColumn("avg_spd", truncated_mph())
        .select(*by, *COMPLETE_PASS_COLUMNS)
    )


def speeds_to_fines(
    complete: DataFrame, limit: float = AVG_SPEED_LIMIT, by: Sequence[str] = ()
) -> DataFrame:
    """Complete passes above ``limit`` mph, in the column order of the fines file."""
    return complete.where(F.col("avg_spd") > F.lit(limit)).select(*by, *AVG_SPEED_FINE_COLUMNS)


def avg_speed_fines(
    reports: DataFrame,
    limit: float = AVG_SPEED_LIMIT,
    first_seg: int = FIRST_SEGMENT,
    last_seg: int = LAST_SEGMENT,
    gap_seconds: int = GAP_SECONDS,
    by: Sequence[str] = (),
) -> DataFrame:
    """One fine per complete pass whose truncated average is above ``limit``.

    Columns: ``time1, time2, vid, xway, dir, avg_spd``.
    """
    complete = complete_passes(reports, first_seg, last_seg, gap_seconds, by)
    return speeds_to_fines(complete, limit, by)
