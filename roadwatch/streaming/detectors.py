"""Radar fines over a stream of typed reports: a stateless filter and projection.

Zone passes of a stream are in :mod:`roadwatch.streaming.zone_stream`, stop
windows and accident alerts in :mod:`roadwatch.streaming.stop_stream`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadwatch.operators.radar import SPEED_LIMIT, speed_fines

STREAM_SPEED_FINES_SQL = """
SELECT time, vid, xway, seg, dir, spd FROM report_stream WHERE spd > 90
"""


def stream_speed_fines(reports: DataFrame, limit: int = SPEED_LIMIT) -> DataFrame:
    """Radar fines of a report stream, for any split into micro-batches."""
    return speed_fines(reports, limit)
