"""The radar branch alone over raw files: what fails a run and what does not."""

from __future__ import annotations

import os

from roadwatch.plans import radar_job


def write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))


def test_radar_reads_only_what_it_needs(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    # Made-up lines: a bad lane, a missing position and a short slow line do
    # not fail the run; the fines keep repeats.
    write(src, "a.csv", ["0,1,95,0,x,0,10", "0,1,95,0,x,0,10", "5,2,50,1,1,1", "7,3,91,1,1,1,9,5"])
    # A speeding line without a valid segment fails its run.
    write(src, "b.csv", ["0,4,95,0,1,0,,5", "0,5,99,0,1,0,10,5"])
    # A line without a valid speed fails its run, whatever else it holds.
    write(src, "c.csv", ["0,6,99,0,1,0,10,5", "0,7,fast,0,1,0,10,5"])
    # A byte-order mark on a speeding line's time field fails the run too.
    write(src, "d.csv", ["﻿0,8,99,0,1,0,10,5"])
    write(src, "e.csv", ["﻿0,8,50,0,1,0,10,5", "3,9,120,2,1,1,55,5"])
    out = os.path.join(scratch_dir, "out")
    outcome = radar_job.run_radar_jobs(spark, src, out)
    assert outcome == {"a.csv": True, "b.csv": False, "c.csv": False, "d.csv": False, "e.csv": True}
    assert sorted(os.listdir(out)) == ["a.csv", "e.csv"]
    with open(os.path.join(out, "a.csv", "speedfines.csv")) as fh:
        assert sorted(fh.read().splitlines()) == ["0,1,0,10,0,95", "0,1,0,10,0,95", "7,3,1,9,1,91"]
    with open(os.path.join(out, "e.csv", "speedfines.csv")) as fh:
        assert fh.read().splitlines() == ["3,9,2,55,1,120"]
