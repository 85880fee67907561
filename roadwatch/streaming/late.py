"""Zone reports the average-speed stream drops as late, from the delivery log.

The stream's watermark before micro-batch ``k`` is the greatest zone time of
the earlier batches minus one second; a zone report with ``time + 30`` at or
below it is dropped. Spark only counts such rows, so this batch query over the
log of delivered reports (one row per message, with its batch number) lists
them. Per-batch maxima are one row per batch; a running maximum over them gives
each batch its watermark, and the join back to the reports is a broadcast once
adaptive execution has measured the per-batch table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.zone import FIRST_SEGMENT, GAP_SECONDS, LAST_SEGMENT, zone_reports

LATE_REPORTS_SQL = """
WITH zone AS (
  SELECT * FROM report_stream WHERE seg BETWEEN 52 AND 56
), per_batch AS (
  SELECT batch, max(time) AS top FROM zone GROUP BY batch
), marks AS (
  SELECT batch, max(top) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS watermark
  FROM per_batch
)
SELECT z.* FROM zone z JOIN marks m USING (batch) WHERE z.time + 30 <= m.watermark
"""

LATE_COUNTS_SQL = f"""
SELECT batch, count(l.msg_id) AS late
FROM (SELECT DISTINCT batch FROM report_stream) delivered LEFT JOIN ({LATE_REPORTS_SQL}) l USING (batch)
GROUP BY batch
"""


def batch_watermarks(delivered: DataFrame, first_seg: int = FIRST_SEGMENT, last_seg: int = LAST_SEGMENT,
                     delay_seconds: int = 1) -> DataFrame:
    """``batch, watermark``: the zone clock each batch is compared with (null for none)."""
    per_batch = zone_reports(delivered, first_seg, last_seg).groupBy("batch").agg(F.max("time").alias("top"))
    earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select("batch", (F.max("top").over(earlier).cast("long") - F.lit(delay_seconds)).alias("watermark"))


def late_zone_reports(
    delivered: DataFrame,
    first_seg: int = FIRST_SEGMENT,
    last_seg: int = LAST_SEGMENT,
    gap_seconds: int = GAP_SECONDS,
) -> DataFrame:
    """Zone rows of the delivery log that arrived after the stream's clock passed them.

    All columns of the log are kept unchanged. The ordered window over the
    per-batch table has no partition key; that table has one row per
    micro-batch, so it stays small however many reports each batch holds.
    """
    marks = batch_watermarks(delivered, first_seg, last_seg)
    zone = zone_reports(delivered, first_seg, last_seg)
    late = zone.join(marks, "batch").where(F.col("time").cast("long") + F.lit(gap_seconds) <= F.col("watermark"))
    return late.select(*delivered.columns)


def late_counts(delivered: DataFrame) -> DataFrame:
    """``batch, late``: the number of zone rows each delivered batch drops, zero included."""
    late = late_zone_reports(delivered).groupBy("batch").agg(F.count(F.lit(1)).alias("dropped"))
    return delivered.select("batch").distinct().join(late, "batch", "left").select(
        "batch", F.coalesce("dropped", F.lit(0).cast("long")).alias("late")
    )
