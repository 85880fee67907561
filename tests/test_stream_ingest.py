"""Continuous ingest of arriving files: typed table, quarantine, restart."""

from __future__ import annotations

import os

from roadwatch.plans import stream_job
from roadwatch.sinks.files import write_part_files
from roadwatch.streaming import ingest


def arrive(folder, name, lines, stamp):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))
    os.utime(path, (stamp, stamp))


def test_ingest_files_with_restart(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    layout = stream_job.StreamJobLayout(os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck"))
    # Made-up files: a byte-order mark, a header, a bad field, a repeated line.
    arrive(landing, "w000.csv", ["﻿0,1,95,0,1,0,10,5", "30,1,95,0,1,0,10,5", "30,1,95,0,1,0,10,5"], 1_000)
    arrive(landing, "w001.csv", ["time,vid,spd,xway,lane,dir,seg,pos", "60,2,0,0,1,0,10,5"], 1_010)
    stream_job.start_ingest(spark, landing, layout).awaitTermination()
    arrive(landing, "w002.csv", ["90,2,0,0,x,0,10,5"], 1_020)
    stream_job.start_ingest(spark, landing, layout).awaitTermination()

    typed = sorted(tuple(r) for r in stream_job.read_ingested(spark, layout).collect())
    assert typed == [
        ("w000.csv", 2, 30, 1, 95, 0, 1, 0, 10, 5),
        ("w000.csv", 3, 30, 1, 95, 0, 1, 0, 10, 5),
        ("w001.csv", 2, 60, 2, 0, 0, 1, 0, 10, 5),
    ]
    bad = sorted((r.file, r.line_no, r.line) for r in spark.read.parquet(layout.quarantine).collect())
    assert bad == [
        ("w000.csv", 1, "﻿0,1,95,0,1,0,10,5"),
        ("w001.csv", 1, "time,vid,spd,xway,lane,dir,seg,pos"),
        ("w002.csv", 1, "90,2,0,0,x,0,10,5"),
    ]
    # Every file has a number, also the last one, which has no valid line.
    tables = [spark.read.parquet(path).select("file", "batch") for path in (layout.reports, layout.quarantine)]
    numbers = sorted(tuple(r) for r in tables[0].union(tables[1]).distinct().collect())
    assert numbers == [("w000.csv", 0), ("w001.csv", 1), ("w002.csv", 2)]


def test_files_are_numbered_by_name_whatever_their_times(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    layout = stream_job.StreamJobLayout(os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck"))
    for name, stamp in (("w002.csv", 1_000), ("w000.csv", 1_020), ("w001.csv", 1_010)):
        arrive(landing, name, ["0,1,95,0,1,0,10,5"], stamp)
    stream_job.start_ingest(spark, landing, layout).awaitTermination()
    typed = spark.read.parquet(layout.reports).select("batch", "file").collect()
    assert sorted(tuple(r) for r in typed) == [(0, "w000.csv"), (1, "w001.csv"), (2, "w002.csv")]


def test_large_files_and_backlogs_are_split(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(ingest.ingest_batch, "__defaults__", (2, 10))
    landing = os.path.join(scratch_dir, "landing")
    # Made-up stops at one place, in five files that arrive together; the third is long.
    expected, stops = [], []
    for number, count in enumerate((3, 1, 35, 0, 4)):
        lines = [f"{1000 * number + 7 * i % 90},1,0,0,1,0,10,5" for i in range(count)] + ["bad line"]
        arrive(landing, f"w{number:03d}.csv", lines, 1_000 - number)
        expected += [(f"w{number:03d}.csv", i + 1) for i in range(count)]
        stops += sorted(1000 * number + 7 * i % 90 for i in range(count))
    layout = stream_job.run_stream_job(spark, landing, os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck"))
    assert sorted((r["file"], r["line_no"]) for r in stream_job.read_ingested(spark, layout).collect()) == expected
    assert len([n for n in os.listdir(layout.reports) if n.startswith("batch-000000000002-")]) == 4
    assert len([n for n in os.listdir(layout.arrivals) if n.endswith(".parquet")]) == 3
    alerts = [r["line"].split(",")[:2] for r in stream_job.read_stream_outputs(spark, layout).collect()]
    assert sorted((int(a), int(b)) for a, b in alerts) == sorted((stops[i - 3], stops[i]) for i in range(3, len(stops)))


def test_stream_job_gives_the_same_fines_wherever_it_stops(spark, scratch_dir):
    # A pass through the zone in two reports, the second arriving after the clock has moved on.
    files = {
        "w000.csv": ["100,1,60,0,1,0,52,0", "0,2,95,0,1,0,10,5"],
        "w001.csv": ["131,3,60,0,1,0,54,0"],
        "w002.csv": ["120,1,60,0,1,0,56,900", "bad line"],
        "w003.csv": ["bad line"],
        "w004.csv": ["400,4,60,0,1,0,52,0", "420,4,60,0,1,0,56,900", "50,5,60,0,1,0,54,0"],
    }
    for stops in ((), (1, 2), (3,)):
        root = os.path.join(scratch_dir, f"run-{len(stops)}")
        landing, out, checkpoints = (os.path.join(root, p) for p in ("landing", "out", "ck"))
        for i, (name, lines) in enumerate(files.items()):
            arrive(landing, name, lines, 1_000 + i)
            if i in stops:
                stream_job.run_stream_job(spark, landing, out, checkpoints)
        layout = stream_job.run_stream_job(spark, landing, out, checkpoints)
        stream_job.close_open_passes(spark, layout)
        lines = sorted(tuple(r) for r in stream_job.read_stream_outputs(spark, layout).collect())
        assert [(name, line.rsplit(",", 1)[0]) for name, line in lines] == [
            ("avgspeedfines.csv", "100,120,1,0,0"),
            ("avgspeedfines.csv", "400,420,4,0,0"),
            ("speedfines.csv", "0,2,0,10,0"),
        ]
        assert [(r.file, r.line_no) for r in stream_job.read_late_reports(spark, layout).collect()] == [("w004.csv", 3)]


def test_old_and_empty_files_are_taken_in(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    layout = stream_job.StreamJobLayout(os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck"))
    day = 86_400
    for name, lines, stamp in (
        ("w000.csv", ["0,1,95,0,1,0,10,5"], 20_000 * day),
        ("w001.csv", [], 20_001 * day),
        ("w002.csv", ["30,1,95,0,1,0,10,5"], 19_980 * day),
    ):
        arrive(landing, name, lines, stamp)
        stream_job.start_ingest(spark, landing, layout).awaitTermination()
    assert sorted(r["file"] for r in stream_job.read_ingested(spark, layout).collect()) == ["w000.csv", "w002.csv"]


def test_invalid_lines_are_written_in_parallel_and_replaced(spark, tmp_path):
    out, adaptive = str(tmp_path / "quarantine"), spark.conf.get("spark.sql.adaptive.enabled")
    # Adaptive execution would put so few rows into one file.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for parts, rows in ((4, 4000), (1, 10), (3, 3000)):
            write_part_files(spark.range(0, rows, 1, parts), out, "batch-0", fmt="parquet")
            assert len(list((tmp_path / "quarantine").glob("batch-0-*.parquet"))) == parts
            assert sorted(r.id for r in spark.read.parquet(out).collect()) == list(range(rows))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
