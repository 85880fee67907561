"""The detectors over a folder of report tables, one function per result.

Each function takes a Spark session and the folder that holds
``position_reports.parquet`` (and, for the stream tables, the other report
tables) and returns a lazy DataFrame; nothing is computed until an action.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators import clock, congestion, following, radar, stops, summaries, tracks, zone
from roadwatch.plans import batch_job
from roadwatch.plans.ingest import shared_root
from roadwatch.schema import RESULT_FILES
from roadwatch.sources import lines
from roadwatch.sources.tables import read_position_reports, read_report_lines, read_report_stream
from roadwatch.streaming import late


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_position_reports(spark, os.path.join(tables_dir, "position_reports.parquet"))


def run_speed_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Radar fines over every position report."""
    return radar.speed_fines(_reports(spark, tables_dir))


def run_avg_speed_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average-speed fines over every position report."""
    return zone.avg_speed_fines(_reports(spark, tables_dir))


def run_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident alerts over every position report."""
    return stops.accidents(_reports(spark, tables_dir))


def run_zone_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports inside the control zone."""
    return zone.zone_reports(_reports(spark, tables_dir))


def run_zone_passes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every zone pass with spans and end-segment flags."""
    return zone.zone_passes(_reports(spark, tables_dir))


def run_complete_passes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average speed of every complete zone pass, before the limit."""
    return zone.complete_passes(_reports(spark, tables_dir))


def run_stopped_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports of vehicles standing still."""
    return stops.stopped_reports(_reports(spark, tables_dir))


def run_stop_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The window of every stopped report and up to three before it."""
    return stops.stop_windows(_reports(spark, tables_dir))


def run_timestamped_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports with their event time as a timestamp."""
    return clock.timestamped_reports(_reports(spark, tables_dir))


def run_accident_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident alerts merged into one incident per vehicle and position."""
    return summaries.accident_sites(_reports(spark, tables_dir))


def run_accident_witnesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles that reported from the segment of an accident while it lasted."""
    return summaries.accident_witnesses(_reports(spark, tables_dir))


def run_segment_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed percentiles of every segment per ten minutes."""
    return summaries.segment_speed_profile(_reports(spark, tables_dir))


def run_vehicle_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per vehicle over all three detectors."""
    return summaries.vehicle_records(_reports(spark, tables_dir))


def run_shared_vehicle_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reports under each vehicle id, split into tracks of single vehicles."""
    return tracks.vehicle_tracks(_reports(spark, tables_dir))


def run_trip_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips from each segment to each other one, and how long they take."""
    return tracks.trip_flows(tracks.vehicle_tracks(_reports(spark, tables_dir)))


def run_fine_case_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every average-speed fine with the reports it rests on."""
    return tracks.fine_case_files(_reports(spark, tables_dir))


def run_tailgating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports of vehicles too close behind the next one in their lane."""
    return following.tailgating(_reports(spark, tables_dir))


def run_convoys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of vehicles that stay together for ten minutes or longer."""
    return following.convoys(_reports(spark, tables_dir))


def run_zone_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greatest number of vehicles in the control zone at once, per ten minutes."""
    return congestion.zone_occupancy(_reports(spark, tables_dir))


def run_congestion_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slow segments merged into traffic jams."""
    return congestion.congestion_clusters(_reports(spark, tables_dir))


def run_zone_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete passes and fines for every place that the control zone could have."""
    return congestion.zone_placement(_reports(spark, tables_dir))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_report_lines(spark, os.path.join(tables_dir, "report_lines.parquet"))


def run_parse_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict ingest of the raw report lines: the valid ones, typed."""
    return lines.parse_report_lines(_lines(spark, tables_dir))


def run_quarantine_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw report lines strict ingest rejects."""
    return lines.quarantine_report_lines(_lines(spark, tables_dir))


def run_strict_file_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which report files the strict job accepts, and where each rejected one breaks."""
    return lines.strict_file_check(_lines(spark, tables_dir))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints and intermediate tables."""
    configured = shared_root(spark)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
    return configured


def read_result_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines of the three result files in a folder, as ``output, line``."""
    paths = [os.path.join(out_dir, name) for name in RESULT_FILES]
    return spark.read.text(paths).select(F.col("_metadata.file_name").alias("output"), F.col("value").alias("line"))


def run_export_results_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the three results of the typed reports as named files; read them back.

    The files go to a new folder under the session's shared folder.
    """
    out_dir = os.path.join(shared_dir(spark), f"roadwatch-export-{uuid.uuid4().hex}")
    batch_job.export_results(_reports(spark, tables_dir), out_dir)
    return read_result_files(spark, out_dir)


def run_stream_late_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone reports of the delivered stream that the average-speed stream drops as late."""
    delivered = read_report_stream(spark, os.path.join(tables_dir, "report_stream.parquet"))
    return late.late_zone_reports(delivered)


def run_stream_late_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered batch, how many zone reports the average-speed stream drops as late."""
    delivered = read_report_stream(spark, os.path.join(tables_dir, "report_stream.parquet"))
    return late.late_counts(delivered)
