"""The radar branch alone over raw report text, one run per file.

The radar reads only what it needs: the speed (third field) of every line and,
for a line above the limit, time, vehicle, highway, direction and segment. A
run fails when a line has no valid speed, or a speeding line lacks one of the
other five; a bad lane or position never fails it. Runs are keyed by file and
computed together: the per-file failure flag is one aggregate, and the fines
of failed files are dropped with a join against the (small) set of good files.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.ints import split_pieces, strict_int
from roadwatch.operators.radar import SPEED_LIMIT
from roadwatch.plans.ingest import shared_work_dir
from roadwatch.schema import SPEED_FINE_COLUMNS, SPEED_FINES_FILE
from roadwatch.sinks.files import HadoopFiles, set_aside, write_single_file_per_run
from roadwatch.sources.lines import bom_first_rows, read_text_lines, split_offsets

# Positions of the fields the radar reads, in a report line.
RADAR_FIELDS = {"time": 0, "vid": 1, "spd": 2, "xway": 3, "dir": 5, "seg": 6}


def radar_lines(lines: DataFrame, limit: int = SPEED_LIMIT) -> DataFrame:
    """Per line: the radar's fields and whether the line fails its run.

    Input ``file, line`` and any columns to keep. Output those without ``line``,
    ``failed``, ``speeding`` and the six fine columns (null where not read).
    """
    pieces = split_pieces(F.col("line"), max(RADAR_FIELDS.values()) + 1)
    fields = {name: strict_int(F.get(pieces, i)) for name, i in RADAR_FIELDS.items()}
    kept = [c for c in lines.columns if c != "line"]
    typed = lines.select(*kept, *[col.alias(name) for name, col in fields.items()])
    speeding = F.col("spd") > F.lit(limit)
    others_missing = functools.reduce(
        operator.or_, [F.col(name).isNull() for name in RADAR_FIELDS if name != "spd"]
    )
    failed = F.col("spd").isNull() | (speeding & others_missing)
    return typed.select(*kept, failed.alias("failed"), speeding.alias("speeding"), *SPEED_FINE_COLUMNS)


def radar_runs(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fines of every run that succeeds, and the outcome of every run.

    ``checked`` comes from :func:`radar_lines`. Returns ``(fines, runs)``: fines
    as ``src_file`` and the six fine columns, runs as ``src_file, ok``.
    """
    runs = checked.groupBy("file").agg((~F.bool_or("failed")).alias("ok"))
    good = runs.where("ok").select("file")
    fines = (
        checked.where(F.col("speeding") & ~F.col("failed"))
        .join(good, "file", "left_semi")
        .select(F.col("file").alias("src_file"), *SPEED_FINE_COLUMNS)
    )
    return fines, runs.withColumnRenamed("file", "src_file")


def run_radar_jobs(spark: SparkSession, input_dir: str, out_root: str) -> dict[str, bool]:
    """Run the radar alone on every file of ``input_dir``, into ``out_root/<file>``.

    Each successful run gets one headerless ``speedfines.csv``; a failed run
    gets no folder, and its earlier results are set aside. Returns whether each file's run succeeded.
    """
    work = HadoopFiles(spark, shared_work_dir(spark, out_root))
    lines = read_text_lines(spark, input_dir).withColumn("line_bytes", F.octet_length("line"))
    try:
        # The text is parsed once; everything else reads the typed columns.
        radar_lines(lines).write.parquet(work.root.toString())
        stored = spark.read.parquet(work.root.toString())
        # A byte-order mark stands before the time, which only fines need.
        marked = bom_first_rows(split_offsets(stored)).withColumn("marked", F.col("row_id").isNotNull())
        checked = stored.join(marked, ["path", "row_id"], "left").withColumn(
            "failed", F.col("failed") | F.coalesce(F.col("marked") & F.col("speeding"), F.lit(False))
        )
        fines, runs = radar_runs(checked)
        outcome = {r.src_file: r.ok for r in runs.collect()}
        for file in (f for f, ok in outcome.items() if not ok):
            set_aside(spark, f"{out_root}/{file}", [SPEED_FINES_FILE])
        good = [file for file, ok in outcome.items() if ok]
        write_single_file_per_run(fines, "src_file", out_root, SPEED_FINES_FILE, runs=good)
        return outcome
    finally:
        work.remove_own(work.root)
