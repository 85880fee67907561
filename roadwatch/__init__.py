"""Road-traffic analytics on Spark.

From vehicle position reports (a table, raw CSV text or a live stream) the
package computes radar speed fines, average-speed fines over a controlled
stretch of road, and accident alerts for vehicles that keep reporting a
standstill at one position. Every detector is a DataFrame transformation that
Catalyst plans; the same rules run in batch and in Structured Streaming.
"""

from roadwatch.operators.radar import speed_fines
from roadwatch.operators.zone import (
    avg_speed_fines,
    complete_passes,
    zone_passes,
    zone_reports,
)
from roadwatch.operators.stops import accidents, stop_windows, stopped_reports
from roadwatch.operators.clock import timestamped_reports

__all__ = [
    "speed_fines",
    "zone_reports",
    "zone_passes",
    "complete_passes",
    "avg_speed_fines",
    "stopped_reports",
    "stop_windows",
    "accidents",
    "timestamped_reports",
]
