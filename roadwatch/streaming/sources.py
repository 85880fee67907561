"""Streaming sources: arriving report files in a landing folder.

Spark's file source takes new files in modification-time order. Text files are
taken all at once, so that the ingest can put them in order by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.schema import REPORT_SCHEMA

# Files count as new however old they are when they arrive.
ANY_AGE = {"maxFileAge": "36500d"}


def typed_report_stream(
    spark: SparkSession, landing: str, schema=None, max_files_per_trigger: int | None = 1
) -> DataFrame:
    """Typed reports arriving as Parquet files (by default one file per micro-batch)."""
    reader = spark.readStream.options(**ANY_AGE).schema(schema or REPORT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def text_line_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Raw lines of arriving text files: ``path, file, file_size, split_start, line``."""
    reader = spark.readStream.options(**ANY_AGE).option("lineSep", "\n")
    return reader.text(landing).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )
