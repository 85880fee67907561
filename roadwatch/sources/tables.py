"""Typed report tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_position_reports(spark: SparkSession, path: str) -> DataFrame:
    """Typed position reports: time, vid, spd, xway, lane, dir, seg, pos."""
    return spark.read.parquet(path)


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw report lines already split from their files: file, line_no, line."""
    return spark.read.parquet(path)


def read_report_stream(spark: SparkSession, path: str) -> DataFrame:
    """Reports as a message stream delivered them, as a batch table."""
    return spark.read.parquet(path)
