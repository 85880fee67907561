"""Hand-traced cases for the three detectors and their building blocks."""

from __future__ import annotations

import pytest

from helpers import as_multiset, csv_reports, csv_rows
from roadwatch import (
    accidents,
    avg_speed_fines,
    complete_passes,
    speed_fines,
    stop_windows,
    stopped_reports,
    timestamped_reports,
    zone_passes,
    zone_reports,
)
from roadwatch.functions.speed import MPS_TO_MPH, truncated_mph
from roadwatch.sinks.files import write_single_file

RADAR_INPUT = """
0,1,90,0,1,0,10,52800
0,2,91,3,2,1,11,58080
30,2,100,3,2,1,10,56800
30,2,100,3,2,1,10,56800
30,3,0,0,1,0,12,63360
"""

AVERAGE_INPUT = """
0,10,60,0,1,0,52,1000
0,11,60,0,1,0,52,1000
0,12,60,0,1,0,52,1000
0,13,60,2,1,1,56,5000
0,14,60,0,1,0,52,1000
0,15,60,0,1,0,51,0
0,16,60,0,1,0,52,1000
0,17,60,0,1,0,52,1000
0,18,60,0,1,0,52,1000
0,19,60,0,1,0,52,1000
30,10,60,0,1,0,54,1810
30,11,60,0,1,0,54,1810
30,13,60,2,1,1,52,3800
30,14,60,0,1,0,55,3000
30,15,60,0,1,0,52,1000
30,16,60,1,1,0,56,3000
30,17,60,0,1,0,56,1900
30,18,60,0,1,0,56,2500
30,19,60,0,1,0,57,3000
31,12,60,0,1,0,56,3000
60,10,60,0,1,0,56,2620
60,11,60,0,1,0,56,2619
60,15,60,0,1,0,56,1900
60,18,0,0,1,0,56,2500
60,19,60,0,1,0,56,5000
90,15,60,0,1,0,57,9000
300,17,60,0,1,0,52,1000
330,17,60,0,1,0,56,2200
"""

AVERAGE_EXPECTED = [
    (0, 60, 10, 0, 0, 60.397380000000005),
    (0, 30, 13, 2, 1, 89.47760000000001),
    (30, 60, 15, 0, 0, 67.10820000000001),
    (0, 30, 17, 0, 0, 67.10820000000001),
    (300, 330, 17, 0, 0, 89.47760000000001),
]

ACCIDENT_INPUT = """
0,20,0,0,1,0,5,100
0,21,0,0,1,0,5,200
0,22,0,0,1,0,5,300
0,23,0,0,1,0,5,400
0,24,0,0,1,0,5,500
0,25,0,0,1,0,5,600
0,25,0,0,1,0,5,600
0,25,0,0,1,0,5,600
0,25,0,0,1,0,5,600
30,20,0,0,1,0,5,100
30,21,0,0,1,0,5,200
30,22,0,0,1,0,5,300
30,23,0,0,1,0,5,400
30,24,0,0,1,0,5,500
60,20,0,0,1,0,5,100
60,21,0,0,1,0,5,200
60,22,40,0,1,0,5,900
60,23,0,0,1,0,5,400
60,24,0,0,1,0,5,501
90,21,0,0,1,0,5,200
90,23,0,2,3,1,6,400
90,24,0,0,1,0,5,501
120,21,0,0,1,0,5,200
5000,22,0,0,1,0,5,300
5030,22,0,0,1,0,5,300
"""

ACCIDENT_EXPECTED = """
0,90,21,0,5,0,200
30,120,21,0,5,0,200
0,5030,22,0,5,0,300
0,90,23,2,6,1,400
0,0,25,0,5,0,600
"""


def test_speed_fines_limit_and_repeats(spark):
    got = as_multiset(speed_fines(csv_reports(spark, RADAR_INPUT)))
    assert got == sorted(csv_rows("0,2,3,11,1,91\n30,2,3,10,1,100\n30,2,3,10,1,100"))
    assert speed_fines(csv_reports(spark, RADAR_INPUT)).columns == ["time", "vid", "xway", "seg", "dir", "spd"]


def test_avg_speed_fines_hand_traced(spark):
    got = as_multiset(avg_speed_fines(csv_reports(spark, AVERAGE_INPUT)))
    assert got == sorted(AVERAGE_EXPECTED)


def test_zero_duration_pass_and_large_times(spark):
    # A pass whose reports share one time has no speed; times near the 32-bit
    # top do not wrap.
    reports = csv_reports(
        spark,
        """
        0,30,60,0,1,0,52,1000
        0,30,60,0,1,0,56,3000
        2147470,31,60,0,1,0,52,1000
        2147500,31,60,0,1,0,56,1900
        """.replace("        ", ""),
    )
    assert as_multiset(avg_speed_fines(reports)) == [(2147470, 2147500, 31, 0, 0, 67.10820000000001)]
    complete = {r.vid: r.avg_spd for r in complete_passes(reports).collect()}
    assert complete == {30: None, 31: 67.10820000000001}


def test_zone_passes_spans_and_flags(spark):
    passes = {(r.vid, r.xway, r.time1): r for r in zone_passes(csv_reports(spark, AVERAGE_INPUT)).collect()}
    p = passes[(15, 0, 30)]
    assert (p.time2, p.pos1, p.pos2, p.saw_first, p.saw_last, p.n_reports) == (60, 1000, 1900, True, True, 2)
    # The 31 s gap splits vehicle 12 into two passes.
    assert (12, 0, 0) in passes and (12, 0, 31) in passes
    # A report outside the zone does not bridge the 60 s gap of vehicle 19.
    assert passes[(19, 0, 0)].time2 == 0 and passes[(19, 0, 60)].time1 == 60
    # A vehicle that changes highway gives two keys.
    assert (16, 0, 0) in passes and (16, 1, 30) in passes


def test_zone_and_stopped_filters(spark):
    reports = csv_reports(spark, AVERAGE_INPUT)
    assert all(52 <= r.seg <= 56 for r in zone_reports(reports).collect())
    assert zone_reports(reports).count() == 25
    stops = csv_reports(spark, "0,1,0,0,1,0,5,1\n0,2,-1,0,1,0,5,1\n0,3,1,0,1,0,5,1")
    assert [r.vid for r in stopped_reports(stops).collect()] == [1]


@pytest.mark.parametrize("chunk_seconds", [None, 30, 300, 1])
def test_accidents_hand_traced(spark, chunk_seconds):
    got = as_multiset(accidents(csv_reports(spark, ACCIDENT_INPUT), chunk_seconds=chunk_seconds))
    assert got == sorted(csv_rows(ACCIDENT_EXPECTED))


@pytest.mark.parametrize("chunk_seconds", [None, 7, 300])
def test_stop_windows_sizes(spark, chunk_seconds):
    # Six stopped reports at one position, spread over several chunks.
    rows = "\n".join(f"{t},7,0,1,1,0,3,50" for t in (0, 10, 20, 100, 1000, 1001))
    windows = sorted(stop_windows(csv_reports(spark, rows), chunk_seconds=chunk_seconds).collect(), key=lambda r: r.time2)
    assert [(w.time1, w.time2, w.n) for w in windows] == [
        (0, 0, 1), (0, 10, 2), (0, 20, 3), (0, 100, 4), (10, 1000, 4), (20, 1001, 4),
    ]


def test_timestamped_reports_do_not_wrap(spark):
    reports = csv_reports(spark, "2147483647,1,0,0,0,0,0,0\n-2147483648,2,0,0,0,0,0,0")
    got = {r.vid: r.event_ts for r in timestamped_reports(reports).collect()}
    assert got[1].year == 2038 and got[2].year == 1901


def test_speed_of_extreme_positions(spark):
    passes = spark.createDataFrame([(-2_000_000_000, 2_000_000_000, 0, 10)], "pos1 int, pos2 int, time1 int, time2 int")
    assert passes.select(truncated_mph()).first()[0] == 400_000_000 * MPS_TO_MPH


def test_single_file_keeps_every_row_under_a_record_limit(spark, scratch_dir):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 2)
    try:
        path = write_single_file(spark.range(7), scratch_dir, "seven.csv")
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert spark.read.text(path).count() == 7
