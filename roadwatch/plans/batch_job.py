"""The telematics job in batch: report files in, three named CSV files out.

``run_strict_job`` is the job as specified for one input: every line must be
valid, else the run fails before writing anything. ``run_strict_jobs`` runs
that job for every file of a folder as separate runs, but in one set of Spark
jobs: the run (the file) becomes one more grouping key of every detector, so
the files are parsed in one scan and the detectors run once for all of them.
``run_lenient_job`` treats a whole folder as one input, sets invalid lines
aside and computes the results from the rest. ``export_results`` writes the
three results of an already typed report table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators.radar import speed_fines
from roadwatch.operators.stops import accidents
from roadwatch.operators.zone import avg_speed_fines
from roadwatch.plans.ingest import IngestedReports, ingest_files, shared_work_dir
from roadwatch.schema import ACCIDENTS_FILE, AVG_SPEED_FINES_FILE, RESULT_FILES, SPEED_FINES_FILE
from roadwatch.sinks.files import set_aside, write_folder, write_single_file_per_run, write_single_files

QUARANTINE_FILE = "quarantine.parquet"


class InvalidReportLine(ValueError):
    """A strict run met a line that is not a valid report."""

    def __init__(self, file: str, line_no: int, line: str):
        super().__init__(f"{file}:{line_no}: invalid report line {line!r}")
        self.file, self.line_no, self.line = file, line_no, line


def detector_results(reports: DataFrame, by: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The three results over typed reports, keyed by their file names."""
    return {
        SPEED_FINES_FILE: speed_fines(reports, by=by),
        AVG_SPEED_FINES_FILE: avg_speed_fines(reports, by=by),
        ACCIDENTS_FILE: accidents(reports, by=by),
    }


def export_results(reports: DataFrame, out_dir: str) -> list[str]:
    """Write the three results of typed reports as single headerless CSV files."""
    return write_single_files(detector_results(reports), out_dir)


def _first_bad_line(ingested: IngestedReports):
    return ingested.quarantine.orderBy("file", "line_no").first()


def run_strict_job(spark: SparkSession, input_path: str, out_dir: str) -> list[str]:
    """One run over one input: fail on the first invalid line, else write the results.

    Raises :class:`InvalidReportLine` (and writes nothing) when any line is
    invalid. Rerunning replaces the three files; a run that fails sets those of
    earlier runs aside, so that they aren't taken for its own.
    """
    ingested = ingest_files(spark, input_path, shared_work_dir(spark, out_dir))
    try:
        bad = _first_bad_line(ingested)
        if bad is not None:
            raise InvalidReportLine(bad.file, bad.line_no, bad.line)
        return export_results(ingested.reports.drop("file"), out_dir)
    except Exception:
        set_aside(spark, out_dir, RESULT_FILES)
        raise
    finally:
        ingested.drop()


def run_strict_jobs(spark: SparkSession, input_dir: str, out_root: str) -> dict[str, bool]:
    """Run the strict job for every file of ``input_dir``, each into ``out_root/<file>``.

    A file with an invalid line fails its run and gets no output folder; results
    of an earlier run of it are set aside. Returns whether each file's run succeeded.
    """
    ingested = ingest_files(spark, input_dir, shared_work_dir(spark, out_root))
    try:
        bad = ingested.bad_files()
        files = ingested.stored.select("file").distinct()
        checked = files.join(bad.withColumn("ok", F.lit(False)), "file", "left").select(
            "file", F.coalesce("ok", F.lit(True)).alias("ok")
        )
        outcome = {r.file: r.ok for r in checked.collect()}
        for file in (f for f, ok in outcome.items() if not ok):
            set_aside(spark, f"{out_root}/{file}", RESULT_FILES)
        good_runs = [f for f, ok in outcome.items() if ok]
        reports = ingested.reports.join(bad, "file", "left_anti").withColumnRenamed("file", "src_file")
        for name, result in detector_results(reports, by=("src_file",)).items():
            write_single_file_per_run(result, "src_file", out_root, name, runs=good_runs)
        return outcome
    finally:
        ingested.drop()


def run_lenient_job(spark: SparkSession, input_path: str, out_dir: str, folders: bool = False) -> list[str]:
    """One run over all input files, plain or compressed: set invalid lines aside, write the results.

    Writes ``speedfines.csv``, ``avgspeedfines.csv`` and ``accidents.csv``, each a
    single file or, with ``folders``, a folder of part files for results too large
    for one task. The set-aside lines go to the folder ``quarantine.parquet``
    (file, line_no, line).
    """
    ingested = ingest_files(spark, input_path, shared_work_dir(spark, out_dir))
    try:
        reports = ingested.reports.drop("file")
        if folders:
            written = [write_folder(result, out_dir, name) for name, result in detector_results(reports).items()]
        else:
            written = export_results(reports, out_dir)
        return [*written, write_folder(ingested.quarantine, out_dir, QUARANTINE_FILE, fmt="parquet")]
    finally:
        ingested.drop()
