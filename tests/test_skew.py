"""Hot keys and partitioning: the skew-safe plans give the plain results."""

from __future__ import annotations

import os
import random
from collections import Counter

import duckdb

from helpers import csv_reports
from roadwatch.operators import stops, zone
from roadwatch.schema import REPORT_COLUMNS, REPORT_SCHEMA


def hot_reports(seed=7, n_hot=4000, n_other=3000):
    """One vehicle stopped at one position most of the time, plus normal traffic.

    Times repeat and tie (re-sent reports), and the hot vehicle also drives
    through the zone on several highways at once.
    """
    rng = random.Random(seed)
    rows = []
    for _ in range(n_hot):
        t = rng.randrange(0, 20000)
        rows.append((t, 0, 0, rng.randrange(3), rng.randrange(5), rng.randrange(2), rng.randrange(50, 58), 4242))
    for _ in range(n_hot):
        t = rng.randrange(0, 20000)
        xway, dir_ = rng.randrange(2), rng.randrange(2)
        rows.append((t, 0, rng.randrange(40, 100), xway, 1, dir_, rng.randrange(51, 58), rng.randrange(270000, 300000)))
    for _ in range(n_other):
        vid = rng.randrange(1, 60)
        rows.append((rng.randrange(0, 20000), vid, rng.choice([0, 0, 55, 95]), vid % 3, 1, vid % 2,
                     rng.randrange(50, 58), rng.choice([100, 200, 280000])))
    rows += rows[:200]  # repeated reports
    return rows


def duck(rows, sql):
    con = duckdb.connect()
    con.execute(f"CREATE TABLE position_reports ({', '.join(c + ' INTEGER' for c in REPORT_COLUMNS)})")
    con.executemany(f"INSERT INTO position_reports VALUES ({', '.join('?' * len(REPORT_COLUMNS))})", rows)
    return Counter(con.execute(sql).fetchall())


def test_hot_group_stop_windows(spark):
    rows = hot_reports()
    reports = spark.createDataFrame(rows, REPORT_SCHEMA).repartition(13)
    want = duck(rows, stops.STOP_WINDOWS_SQL)
    for chunk in (None, 60, 300, 5000):
        got = Counter(tuple(r) for r in stops.stop_windows(reports, chunk_seconds=chunk).collect())
        assert got == want, chunk


def test_hot_vehicle_zone_passes(spark):
    rows = hot_reports()
    want = duck(rows, zone.ZONE_PASSES_SQL)
    for parts in (1, 7):
        reports = spark.createDataFrame(rows, REPORT_SCHEMA).repartition(parts)
        got = Counter(tuple(r) for r in zone.zone_passes(reports).collect())
        assert got == want, parts
    assert Counter(tuple(r) for r in zone.avg_speed_fines(reports).collect()) == duck(rows, zone.AVG_SPEED_FINES_SQL)


def test_results_do_not_depend_on_row_order(spark):
    rows = hot_reports(seed=11, n_hot=500, n_other=500)
    shuffled = rows[:]
    random.Random(3).shuffle(shuffled)
    a = spark.createDataFrame(rows, REPORT_SCHEMA)
    b = spark.createDataFrame(shuffled, REPORT_SCHEMA).repartition(5)
    for fn in (stops.accidents, zone.avg_speed_fines, zone.zone_passes):
        assert Counter(tuple(r) for r in fn(a).collect()) == Counter(tuple(r) for r in fn(b).collect())


def test_chunked_windows_match_plain_windows_on_random_rows(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    report = st.tuples(
        st.integers(-400, 4000),      # time, negative times included
        st.integers(0, 3),            # vid
        st.sampled_from([0, 0, 0, 7]),  # spd: mostly stopped
        st.integers(0, 2),            # xway
        st.integers(0, 4),            # lane
        st.integers(0, 1),            # dir
        st.integers(0, 3),            # seg
        st.integers(0, 2),            # pos
    )

    @settings(max_examples=15, deadline=None)
    @given(rows=st.lists(report, min_size=1, max_size=60), chunk=st.sampled_from([1, 13, 100, 1000]))
    def check(rows, chunk):
        rows = rows + rows[: len(rows) // 4]  # repeated reports
        reports = spark.createDataFrame(rows, REPORT_SCHEMA)
        plain = Counter(tuple(r) for r in stops.stop_windows(reports, chunk_seconds=None).collect())
        chunked = Counter(tuple(r) for r in stops.stop_windows(reports, chunk_seconds=chunk).collect())
        assert chunked == plain

    check()


def test_stopped_reports_are_read_and_shuffled_once(spark, scratch_dir):
    path = os.path.join(scratch_dir, "reports.parquet")
    csv_reports(spark, "\n".join(f"{t},7,0,1,1,0,3,50" for t in range(0, 3000, 30))).write.parquet(path)
    alerts = stops.accidents(spark.read.parquet(path))
    assert len(alerts.collect()) == 97
    plan = alerts._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan
