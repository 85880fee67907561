"""Streaming detectors: batch boundaries, late rows, restarts."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import types as T

from helpers import csv_reports
from roadwatch.operators.stops import stop_windows
from roadwatch.schema import REPORT_COLUMNS
from roadwatch.streaming import stop_stream, zone_stream
from roadwatch.streaming.sources import typed_report_stream

STREAM_SCHEMA = T.StructType(
    [T.StructField("batch", T.LongType())] + [T.StructField(c, T.IntegerType()) for c in REPORT_COLUMNS]
)


class Replay:
    """Typed report batches written as files, one per micro-batch, then streamed."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, root
        self.landing = os.path.join(root, "landing")
        self.count = 0
        os.makedirs(self.landing, exist_ok=True)

    def add(self, rows):
        frame = self.spark.createDataFrame(
            [(self.count, *r) for r in rows], STREAM_SCHEMA
        ).coalesce(1)
        folder = os.path.join(self.root, f"staged-{self.count}")
        frame.write.parquet(folder)
        part = [n for n in os.listdir(folder) if n.startswith("part-")][0]
        target = os.path.join(self.landing, f"batch-{self.count:05d}.parquet")
        os.rename(os.path.join(folder, part), target)
        stamp = 1_000_000 + self.count * 10
        os.utime(target, (stamp, stamp))
        self.count += 1


def zone_row(time, vid, seg=54, pos=0, xway=0, dir_=0):
    return (time, vid, 60, xway, 1, dir_, seg, pos)


def run_zone(replay, **options):
    reports = typed_report_stream(replay.spark, replay.landing, STREAM_SCHEMA, 1)
    out = os.path.join(replay.root, "passes")
    zone_stream.start_zone_passes(reports, out, os.path.join(replay.root, "ck-passes"), **options).awaitTermination()
    return out


def passes_of(replay, out, ended=False):
    passes = zone_stream.read_zone_passes(replay.spark, out, ended).collect()
    return sorted((r.vid, r.time1, r.time2, r.n_reports) for r in passes)


def test_pass_survives_the_boundary_second(spark, scratch_dir):
    replay = Replay(spark, scratch_dir)
    for rows in ([zone_row(100, 1)], [zone_row(130, 2)], [zone_row(130, 3)], [zone_row(130, 1)], [zone_row(1000, 9)]):
        replay.add(rows)
    out = run_zone(replay)
    # Nothing has moved the clock past 130 before the last batch, and 1000 counts from the next one.
    assert passes_of(replay, out) == []
    replay.add([zone_row(1001, 9)])
    run_zone(replay)
    assert passes_of(replay, out) == [(1, 100, 130, 2), (2, 130, 130, 1), (3, 130, 130, 1)]
    assert passes_of(replay, out, ended=True)[-1] == (9, 1000, 1001, 2)


def test_late_rows_use_the_clock_of_earlier_batches(spark, scratch_dir):
    replay = Replay(spark, scratch_dir)
    # Batch 2: the clock is 1999 (greatest earlier zone time 2000, less one
    # second), so 1950 + 30 <= 1999 is late and 1990 is not.
    for rows in ([zone_row(1000, 1)], [zone_row(2000, 2)], [zone_row(1950, 3), zone_row(1990, 4)]):
        replay.add(rows)
    out = run_zone(replay)
    vids = {p[0] for p in passes_of(replay, out, ended=True)}
    assert vids == {1, 2, 4}
    assert {r["batch"]: r["late"] for r in zone_stream.read_commits(spark, out).collect()} == {0: 0, 1: 0, 2: 1}


def test_out_of_zone_reports_do_not_move_the_clock(spark, scratch_dir):
    replay = Replay(spark, scratch_dir)
    for rows in ([zone_row(100, 1)], [zone_row(1000, 9, seg=10)], [zone_row(1001, 9, seg=10)]):
        replay.add(rows)
    assert passes_of(replay, run_zone(replay)) == []


@pytest.mark.parametrize(("numbered", "want"), [(False, [(1, 100, 120, 2)]), (True, [(1, 100, 100, 1), (1, 120, 120, 1)])])
def test_missing_numbers_can_stand_for_batches_without_reports(spark, scratch_dir, numbered, want):
    replay = Replay(spark, scratch_dir)
    replay.add([zone_row(100, 1)])
    replay.add([zone_row(131, 2)])
    replay.count += 1  # batch 2 has no reports, yet closes the pass that ended at 100
    replay.add([zone_row(120, 1)])
    out = run_zone(replay, numbered=numbered)
    assert [p for p in passes_of(replay, out, ended=True) if p[0] == 1] == want


def run_stops(replay, files_per_trigger=1):
    """Stream what has not been read yet; all stop windows so far."""
    reports = typed_report_stream(replay.spark, replay.landing, STREAM_SCHEMA, files_per_trigger)
    out = os.path.join(replay.root, "stops")
    stop_stream.start_stop_windows(reports, out, os.path.join(replay.root, "ck-stops")).awaitTermination()
    return sorted(tuple(r) for r in stop_stream.read_stop_windows(replay.spark, out).fillna(0, "xway").collect())


def test_stream_stop_windows_across_batches_and_restart(spark, scratch_dir):
    replay = Replay(spark, scratch_dir)
    stop = lambda t: (t, 1, 0, 0, 1, 0, 5, 77)
    replay.add([stop(0), stop(30)])
    replay.add([stop(60)])
    assert [r[:3] for r in run_stops(replay)] == [(0, 0, 1), (0, 30, 2), (0, 60, 3)]
    # A later batch comes after earlier arrivals, even with a smaller time.
    replay.add([stop(120), stop(90)])
    assert [r[:3] for r in run_stops(replay)] == [(0, 0, 1), (0, 30, 2), (0, 60, 3), (0, 90, 4), (30, 120, 4)]


@pytest.mark.parametrize("files_per_trigger", [1, 3])
def test_stream_stop_windows_match_batch_with_one_batch(spark, scratch_dir, files_per_trigger):
    from test_batch_detectors import ACCIDENT_INPUT

    replay = Replay(spark, scratch_dir)
    rows = [tuple(int(v) for v in line.split(",")) for line in ACCIDENT_INPUT.strip().splitlines()]
    replay.add(rows)
    got = run_stops(replay, files_per_trigger)
    want = sorted(tuple(r) for r in stop_windows(csv_reports(spark, ACCIDENT_INPUT)).collect())
    assert got == want


@pytest.mark.parametrize(("files_per_trigger", "stop_after"), [(1, 4), (3, 7), (20, 1)])
def test_stream_stop_windows_do_not_depend_on_grouping(spark, scratch_dir, files_per_trigger, stop_after):
    rng, replay, history, expected = random.Random(3), Replay(spark, scratch_dir), {}, []
    for batch in range(9):
        # Made-up stops: one busy vehicle and position, ties, late reports, missing values, batches without stops.
        rows = [
            (rng.randrange(1500), rng.choice([0, 0, 1, batch * 100]), rng.choice([0, 0, 0, 5]), rng.choice([None, 1]), 1, rng.randrange(2), rng.randrange(2), 77)
            for _ in range(rng.choice([0, 12, 40]))
        ]
        replay.add([*rows, (batch, None, 0, 0, 1, 0, 5, 77), (None, 1, 0, 0, 1, 0, 5, 77)])
        for row in sorted((r for r in rows if r[2] == 0), key=lambda r: (r[0], r[3] or 0, r[6], r[5])):
            times = history.setdefault((row[1], row[7]), [])
            times.append(row[0])
            last = times[-4:]
            expected.append((min(last), max(last), len(last), row[1], row[3] or 0, row[6], row[5], row[7]))
        if batch == stop_after:
            run_stops(replay, files_per_trigger)
    assert run_stops(replay, files_per_trigger) == sorted(expected)


ZONE_BATCHES = [
    [zone_row(100, 1, seg=52, pos=10)],
    [zone_row(131, 2)],
    [zone_row(125, 1, seg=56, pos=9000), zone_row(90, 3), zone_row(90, 3)],
    [(500, 4, 60, 0, 1, 0, 10, 0)],
    [zone_row(170, 2), zone_row(101, 5), zone_row(101, 5)],
    [zone_row(400, 6)],
    [zone_row(401, 6)],
]


@pytest.mark.parametrize(("files_per_trigger", "stop_after"), [(1, None), (10, None), (2, 1), (3, 2), (10, 3)])
def test_zone_passes_do_not_depend_on_grouping_or_stops(spark, scratch_dir, files_per_trigger, stop_after):
    replay, out = Replay(spark, scratch_dir), os.path.join(scratch_dir, "passes")

    def run():
        reports = typed_report_stream(spark, replay.landing, STREAM_SCHEMA, files_per_trigger)
        zone_stream.start_zone_passes(reports, out, os.path.join(scratch_dir, "ck")).awaitTermination()

    for i, rows in enumerate(ZONE_BATCHES, 1):
        replay.add(rows)
        if i == stop_after:
            run()
    run()
    closed = sorted((r.vid, r.time1, r.time2, r.n_reports) for r in zone_stream.read_zone_passes(spark, out).collect())
    ended = sorted((r.vid, r.time1, r.time2, r.n_reports) for r in zone_stream.read_zone_passes(spark, out, ended=True).collect())
    late = {r["batch"]: r["late"] for r in zone_stream.read_commits(spark, out).collect()}
    assert closed == [(1, 100, 125, 2), (2, 131, 131, 1), (2, 170, 170, 1), (5, 101, 101, 2)]
    assert ended == [*closed, (6, 400, 401, 2)]
    assert late == {0: 0, 1: 0, 2: 2, 3: 0, 4: 0, 5: 0, 6: 0}


def test_zone_stream_reads_its_input_once_and_knows_its_query(spark, scratch_dir):
    replay = Replay(spark, scratch_dir)
    for time in range(0, 150, 30):
        replay.add([(time, 1, 60, 0, 1, 0, 52 + time // 30, 1000 + 30 * time), (time, 2, 60, 0, 1, 0, 9, 0)])
    reports = typed_report_stream(spark, replay.landing, STREAM_SCHEMA, 2)
    out = os.path.join(scratch_dir, "out")
    query = zone_stream.start_zone_passes(reports, out, os.path.join(scratch_dir, "ck"))
    query.awaitTermination()
    assert sum(p["numInputRows"] for p in query.recentProgress) == 10
    with pytest.raises(StreamingQueryException, match="another query"):
        zone_stream.start_zone_passes(reports, out, os.path.join(scratch_dir, "other")).awaitTermination()
