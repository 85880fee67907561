"""Radar fines: one fine for every report above the speed limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.schema import SPEED_FINE_COLUMNS

SPEED_LIMIT = 90

SPEED_FINES_SQL = """
SELECT time, vid, xway, seg, dir, spd FROM position_reports WHERE spd > 90
"""


def speed_fines(reports: DataFrame, limit: int = SPEED_LIMIT, by: Sequence[str] = ()) -> DataFrame:
    """Every report with ``spd > limit``, as ``time, vid, xway, seg, dir, spd``.

    Repeated reports give repeated fines. A filter and a projection only: no
    shuffle, and on a columnar source both reach the scan. ``by`` carries
    extra columns (a run id, say) in front of the result.
    """
    return reports.where(F.col("spd") > F.lit(limit)).select(*by, *SPEED_FINE_COLUMNS)
