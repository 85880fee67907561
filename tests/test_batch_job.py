"""The batch job over report files: strict and lenient runs, named files."""

from __future__ import annotations

import gzip
import os

import pytest

from roadwatch.plans import batch_job, radar_job
from roadwatch.schema import RESULT_FILES
from test_batch_detectors import ACCIDENT_EXPECTED, ACCIDENT_INPUT, AVERAGE_INPUT, RADAR_INPUT


def write_lines(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def read_lines(path):
    with open(path, encoding="utf-8") as fh:
        return fh.read().splitlines()


def parse_csv(lines, float_last=False):
    out = []
    for line in lines:
        vals = line.split(",")
        conv = [int(v) for v in vals[:-1]] + [float(vals[-1]) if float_last else int(vals[-1])]
        out.append(tuple(conv))
    return sorted(out)


def test_strict_job_writes_three_named_files(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    write_lines(src, "reports.csv", RADAR_INPUT.strip() + "\n" + AVERAGE_INPUT.strip() + "\n" + ACCIDENT_INPUT.strip() + "\n")
    out = os.path.join(scratch_dir, "out")
    batch_job.run_strict_job(spark, os.path.join(src, "reports.csv"), out)
    assert sorted(n for n in os.listdir(out) if not n.startswith(".")) == [
        "accidents.csv", "avgspeedfines.csv", "speedfines.csv",
    ]
    assert parse_csv(read_lines(os.path.join(out, "speedfines.csv"))) == sorted(
        [(0, 2, 3, 11, 1, 91), (30, 2, 3, 10, 1, 100), (30, 2, 3, 10, 1, 100)]
    )
    avg = parse_csv(read_lines(os.path.join(out, "avgspeedfines.csv")), float_last=True)
    assert (0, 60, 10, 0, 0, 60.397380000000005) in avg and len(avg) == 5
    acc = parse_csv(read_lines(os.path.join(out, "accidents.csv")))
    assert acc == parse_csv(ACCIDENT_EXPECTED.strip().splitlines())


def test_rerun_replaces_and_empty_results_give_empty_files(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    out = os.path.join(scratch_dir, "out")
    write_lines(src, "a.csv", RADAR_INPUT.strip() + "\n")
    batch_job.run_strict_job(spark, os.path.join(src, "a.csv"), out)
    assert len(read_lines(os.path.join(out, "speedfines.csv"))) == 3
    write_lines(src, "b.csv", "0,1,50,0,1,0,10,5\n")
    batch_job.run_strict_job(spark, os.path.join(src, "b.csv"), out)
    for name in ("speedfines.csv", "avgspeedfines.csv", "accidents.csv"):
        assert read_lines(os.path.join(out, name)) == []
    assert not [n for n in os.listdir(out) if n.startswith("_")]


def test_strict_job_fails_on_a_bad_line_and_writes_nothing(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    write_lines(src, "a.csv", "0,1,95,0,1,0,10,5\n0,1, 95,0,1,0,10,5\n0,1,95,0,1,0,10,5\n")
    out = os.path.join(scratch_dir, "out")
    with pytest.raises(batch_job.InvalidReportLine) as err:
        batch_job.run_strict_job(spark, os.path.join(src, "a.csv"), out)
    assert err.value.line_no == 2
    assert not os.path.exists(os.path.join(out, "speedfines.csv"))


@pytest.mark.parametrize("jobs", [batch_job.run_strict_jobs, radar_job.run_radar_jobs])
def test_a_failed_rerun_leaves_no_earlier_results(spark, scratch_dir, jobs):
    src, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    write_lines(src, "a.csv", "0,1,95,0,1,0,10,5\n")
    assert jobs(spark, src, out) == {"a.csv": True}
    batch_job.run_strict_job(spark, os.path.join(src, "a.csv"), os.path.join(out, "one"))
    write_lines(src, "a.csv", "0,1,95,0,1,0,10,5\nbad\n")
    assert jobs(spark, src, out) == {"a.csv": False}
    with pytest.raises(batch_job.InvalidReportLine):
        batch_job.run_strict_job(spark, os.path.join(src, "a.csv"), os.path.join(out, "one"))
    for folder in ("a.csv", "one"):
        assert not set(os.listdir(os.path.join(out, folder))) & set(RESULT_FILES)


def test_strict_jobs_run_each_file_alone(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    # The accident reports split over two files: neither file alone has four stops.
    stops = [f"{t},7,0,1,1,0,3,50" for t in (0, 30, 60, 90)]
    write_lines(src, "w000.csv", "\n".join(stops[:2] + ["0,2,91,3,2,1,11,58080"]) + "\n")
    write_lines(src, "w001.csv", "\n".join(stops[2:]) + "\n")
    write_lines(src, "w002.csv", "time,vid,spd,xway,lane,dir,seg,pos\n0,2,95,3,2,1,11,58080\n")
    out = os.path.join(scratch_dir, "out")
    outcome = batch_job.run_strict_jobs(spark, src, out)
    assert outcome == {"w000.csv": True, "w001.csv": True, "w002.csv": False}
    assert sorted(os.listdir(out)) == ["w000.csv", "w001.csv"]
    assert read_lines(os.path.join(out, "w000.csv", "speedfines.csv")) == ["0,2,3,11,1,91"]
    assert read_lines(os.path.join(out, "w001.csv", "speedfines.csv")) == []
    assert read_lines(os.path.join(out, "w000.csv", "accidents.csv")) == []
    assert read_lines(os.path.join(out, "w001.csv", "accidents.csv")) == []


def test_lenient_job_sets_bad_lines_aside(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    stops = [f"{t},7,0,1,1,0,3,50" for t in (0, 30, 60, 90)]
    # The byte-order mark line is made up for the test.
    write_lines(src, "w000.csv", "﻿0,2,95,3,2,1,11,58080\n" + "\n".join(stops[:2]) + "\n\n")
    write_lines(src, "w001.csv", "\n".join(stops[2:]) + "\n0,1,95.0,0,1,0,10,5\n")
    out = os.path.join(scratch_dir, "out")
    batch_job.run_lenient_job(spark, src, out)
    assert read_lines(os.path.join(out, "accidents.csv")) == ["0,90,7,1,3,0,50"]
    assert read_lines(os.path.join(out, "speedfines.csv")) == []
    quarantine = spark.read.parquet(os.path.join(out, "quarantine.parquet")).collect()
    assert sorted((r.file, r.line_no, r.line) for r in quarantine) == [
        ("w000.csv", 1, "﻿0,2,95,3,2,1,11,58080"),
        ("w000.csv", 4, ""),
        ("w001.csv", 3, "0,1,95.0,0,1,0,10,5"),
    ]


def test_compressed_files_give_folders_of_part_files(spark, scratch_dir):
    # Made-up files of one name in two folders; the second begins with a byte-order mark.
    stops = [f"{t},7,0,1,1,0,3,50" for t in (0, 30, 60, 90)]
    for folder, lines in (("a", stops[:2]), ("b", ["\ufeff0,2,95,3,2,1,11,58080", *stops[2:], "0,2,95,3,2,1,11,58080"])):
        os.makedirs(os.path.join(scratch_dir, "in", folder))
        with gzip.open(os.path.join(scratch_dir, "in", folder, "r.csv.gz"), "wt", encoding="utf-8", newline="\n") as fh:
            fh.write("\n".join(lines) + "\n")
    out = os.path.join(scratch_dir, "out")
    for _ in range(2):
        batch_job.run_lenient_job(spark, os.path.join(scratch_dir, "in", "*"), out, folders=True)
        lines = {name: [r.value for r in spark.read.text(os.path.join(out, name)).collect()] for name in RESULT_FILES}
        assert lines == {"speedfines.csv": ["0,2,3,11,1,95"], "avgspeedfines.csv": [], "accidents.csv": ["0,90,7,1,3,0,50"]}
        bad = spark.read.parquet(os.path.join(out, "quarantine.parquet")).collect()
        assert [tuple(r) for r in bad] == [("r.csv.gz", 1, "\ufeff0,2,95,3,2,1,11,58080")]
