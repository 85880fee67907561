"""Event time of a report as a timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def event_time(column: str = "time"):
    """Seconds since the epoch as a TIMESTAMP, exact for every 32-bit value."""
    return F.timestamp_seconds(F.col(column))


def timestamped_reports(reports: DataFrame) -> DataFrame:
    """All report columns plus ``event_ts``, the clock zone passes run on."""
    return reports.withColumn("event_ts", event_time())
