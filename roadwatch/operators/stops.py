"""Accident alerts: a vehicle that reports itself stopped four times at one position.

Stopped reports are grouped by vehicle and position only (highway, direction
and segment are not part of the key) and ordered by ``time, xway, seg, dir``.
Every stopped report gets a window of itself and up to three reports before it
in its group; a full window of four is an alert. Moving reports are dropped
first, so they reset nothing, and the four need not be close in time.

Plan. A plain ``Window.partitionBy('vid', 'pos')`` would put a whole group in
one task, and one vehicle id can be shared by many units. Instead each group is
cut into time chunks of ``chunk_seconds``:

1. one shuffle on ``(vid, pos, chunk)`` numbers the rows of every chunk and
   looks back up to three rows inside it;
2. each chunk is reduced to its size and its last three times (at most three
   values), and a window over these small summaries, keyed by ``(vid, pos)``,
   gives every chunk the count and last three times of the rows before it;
3. the carry is joined back to the chunk rows, which fills the windows that
   reach back across a chunk edge.

Step 2 holds one row per non-empty chunk, so a hot group is bounded by its
time span over the chunk length, not by its number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.schema import ACCIDENT_COLUMNS, STOP_WINDOW_COLUMNS

WINDOW_SIZE = 4
CHUNK_SECONDS = 300

# Order of reports inside a (vid, pos) group; rows still tied differ only in lane.
STOP_ORDER = ("time", "xway", "seg", "dir")

STOPPED_REPORTS_SQL = """
SELECT * FROM position_reports WHERE spd = 0
"""

STOP_WINDOWS_SQL = """
SELECT min(time) OVER w AS time1, max(time) OVER w AS time2, CAST(count(*) OVER w AS INT) AS n,
       vid, xway, seg, dir, pos
FROM position_reports WHERE spd = 0
WINDOW w AS (PARTITION BY vid, pos ORDER BY time, xway, seg, dir
             ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
"""

ACCIDENTS_SQL = f"""
SELECT time1, time2, vid, xway, seg, dir, pos FROM ({STOP_WINDOWS_SQL}) windows WHERE n = 4
"""


def stopped_reports(reports: DataFrame) -> DataFrame:
    """Reports with ``spd == 0`` exactly, all columns unchanged."""
    return reports.where(F.col("spd") == F.lit(0))


def last_n(values: Column, n: int) -> Column:
    """The last ``n`` elements of an array, fewer if it is shorter."""
    return F.slice(values, F.greatest(F.size(values) - F.lit(n - 1), F.lit(1)), n)


def stop_windows(
    reports: DataFrame,
    size: int = WINDOW_SIZE,
    chunk_seconds: int | None = CHUNK_SECONDS,
    by: Sequence[str] = (),
) -> DataFrame:
    """For every stopped report, the window of it and up to ``size - 1`` before it.

    Columns: ``time1, time2, n, vid, xway, seg, dir, pos``; ``n`` runs
    1, 2, ..., ``size`` and stays at ``size``. Reports without a vehicle,
    position or time are left out. ``by`` adds keys in front (a run
    id, say). ``chunk_seconds=None`` uses one plain window per group instead of
    the skew-safe chunked plan.
    """
    group = [*by, "vid", "pos"]
    stopped = stopped_reports(reports).select(*group, *STOP_ORDER).dropna(subset=[*group, "time"])
    if chunk_seconds is None:
        return _plain_stop_windows(stopped, group, size, by)

    back = size - 1
    chunk_keys = [*group, "chunk"]
    in_chunk = Window.partitionBy(*chunk_keys).orderBy(*STOP_ORDER)
    whole_chunk = in_chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = (
        stopped.withColumn("chunk", F.floor(F.col("time") / F.lit(chunk_seconds)))
        .withColumn("i", F.row_number().over(in_chunk))
        .withColumn("t_back", F.lag("time", back).over(in_chunk))
        .withColumn("t_chunk_first", F.min("time").over(whole_chunk))
        .withColumn("cnt", F.count(F.lit(1)).over(whole_chunk))
        # Never false. The join below would add it to one side only, and the two sides could not share their shuffle.
        .where(F.col("chunk").isNotNull())
    )

    # Per chunk: its size and its last `back` times, in order.
    tails = (
        rows.where(F.col("i") > F.col("cnt") - F.lit(back))
        .groupBy(*chunk_keys)
        .agg(
            F.max("cnt").alias("cnt"),
            F.sort_array(F.collect_list(F.struct("i", "time"))).alias("tail"),
        )
        .withColumn("tail", F.transform("tail", lambda s: s["time"]))
    )

    # Per chunk: how many rows come before it in its group, and the last `back`
    # times before it. Those come from at most `back` earlier chunks, each of
    # which has at least one row.
    across = Window.partitionBy(*group).orderBy("chunk")
    empty = F.array().cast("array<int>")
    earlier = F.concat(*[F.coalesce(F.lag("tail", k).over(across), empty) for k in range(back, 0, -1)])
    carry = tails.select(
        *chunk_keys,
        F.coalesce(
            F.sum("cnt").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("before"),
        last_n(earlier, back).alias("prev"),
    )

    # Every chunk has a summary row, and the keys are those of the window above,
    # so the row side is joined where it already lies.
    joined = rows.join(carry, chunk_keys)
    m = F.size("prev")
    i = F.col("i")
    # Index into `prev` of the row `back` places before this one, when the
    # window reaches back across the chunk edge.
    idx = m - F.lit(back) + i - F.lit(1)
    time1 = (
        F.when(i > F.lit(back), F.col("t_back"))
        .when(idx >= 0, F.get("prev", idx))
        .when(m > 0, F.get("prev", F.lit(0)))
        .otherwise(F.col("t_chunk_first"))
    )
    return joined.select(
        *by,
        time1.alias("time1"),
        F.col("time").alias("time2"),
        F.least(F.col("before") + i, F.lit(size)).cast("int").alias("n"),
        *STOP_WINDOW_COLUMNS[3:],
    )


def _plain_stop_windows(
    stopped: DataFrame, group: Sequence[str], size: int, by: Sequence[str]
) -> DataFrame:
    """One ordered window per group: a single shuffle, for groups known to be small."""
    frame = Window.partitionBy(*group).orderBy(*STOP_ORDER).rowsBetween(-(size - 1), 0)
    return stopped.select(
        *by,
        F.min("time").over(frame).alias("time1"),
        F.max("time").over(frame).alias("time2"),
        F.count(F.lit(1)).over(frame).cast("int").alias("n"),
        *STOP_WINDOW_COLUMNS[3:],
    )


def windows_to_accidents(windows: DataFrame, size: int = WINDOW_SIZE, by: Sequence[str] = ()) -> DataFrame:
    """Full windows only, without ``n``: the accident alerts."""
    return windows.where(F.col("n") == F.lit(size)).select(*by, *ACCIDENT_COLUMNS)


def accidents(
    reports: DataFrame,
    size: int = WINDOW_SIZE,
    chunk_seconds: int | None = CHUNK_SECONDS,
    by: Sequence[str] = (),
) -> DataFrame:
    """One alert for the ``size``-th and every later stopped report at a position.

    Columns: ``time1, time2, vid, xway, seg, dir, pos``. ``n`` stopped reports
    of one vehicle at one position give ``max(0, n - size + 1)`` alerts.
    """
    return windows_to_accidents(stop_windows(reports, size, chunk_seconds, by), size, by)
