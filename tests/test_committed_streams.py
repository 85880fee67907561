"""Streams that keep tables: silent vehicles and the report archive, for any grouping of batches."""

from __future__ import annotations

import datetime
import os
import random

import pytest

from roadwatch.streaming import archive, silent_stops
from roadwatch.streaming.sources import typed_report_stream

SCHEMA = (
    "msg_id BIGINT, batch INT, arrived_at TIMESTAMP_NTZ, time INT, vid INT, spd INT, xway INT, lane INT, dir INT, seg INT, pos INT"
)
BATCHES = 24


@pytest.fixture(scope="module")
def delivered():
    """Made-up deliveries: vehicles that stop and fall silent, late and repeated reports, ties, one busy id."""
    rng, rows = random.Random(5), []
    begin = datetime.datetime(2024, 1, 1)
    for batch in range(BATCHES):
        for _ in range(rng.choice([1, 25])):
            time = 7000 + batch * 40 - rng.choice([0, 0, 5, 30, 200, 900])
            place = (rng.randrange(2), rng.choice([None, 1, 2]), rng.randrange(2), rng.randrange(3), rng.randrange(3))
            rows.append((batch, time - time % 10, rng.choice([0, 0, rng.randrange(1, 30)]), rng.choice([0, 0, 50]), *place))
            if rng.random() < 0.3:
                old = rng.choice(rows)
                rows.append((batch, *old[1:5], rng.choice([None, 3]), *old[6:]))
    return [(1000 - i if i % 7 else 2000 + i, r[0], begin + datetime.timedelta(seconds=r[0] * 60 + i % 5), *r[1:]) for i, r in enumerate(rows)]


def replay(spark, folder, rows, start, cuts, stop_after=None):
    """Run a stream over ``rows`` with the batches between ``cuts`` in one micro-batch each, stopping once."""
    landing = os.path.join(folder, "landing")
    for number, (first, last) in enumerate(zip([0, *cuts], [*cuts, BATCHES])):
        part = spark.createDataFrame([r for r in rows if first <= r[1] < last], SCHEMA)
        part.coalesce(1).write.parquet(os.path.join(landing, f"{number:03d}"))
        if number == stop_after or last == BATCHES:
            reports = typed_report_stream(spark, os.path.join(landing, "*"), part.schema)
            start(reports, os.path.join(folder, "out"), os.path.join(folder, "ck")).awaitTermination()
    return os.path.join(folder, "out")


GROUPINGS = [((), None), ((1, 2, 3, 9, 20), 3), (tuple(range(4, BATCHES, 4)), 1)]


@pytest.mark.parametrize("cuts,stop_after", GROUPINGS)
def test_silent_stops(spark, scratch_dir, delivered, cuts, stop_after):
    expected, seen = {}, []
    for batch in range(BATCHES):
        seen += [r for r in delivered if r[1] == batch]
        clock = max(r[3] for r in seen)
        for vid in {r[4] for r in seen}:
            last = max(r[3] for r in seen if r[4] == vid)
            places = [(r[6], *r[8:]) for r in seen if r[4] == vid and r[3] == last and r[5] == 0]
            if places and clock - last >= 120:
                expected.setdefault((vid, last), (batch, *max(places)))
    out = replay(spark, scratch_dir, delivered, silent_stops.start_silent_stops, cuts, stop_after)
    found = silent_stops.read_silent_stops(spark, out).collect()
    assert len(expected) > 20 and len(found) == len(expected)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == expected


@pytest.mark.parametrize("cuts,stop_after", GROUPINGS)
def test_archive_holds_each_report_once(spark, scratch_dir, delivered, cuts, stop_after):
    expected = {}
    for r in sorted(delivered, key=lambda r: (r[2], r[0])):
        own = expected.setdefault((*r[3:7], *r[8:]), [None, r[0], 0])
        own[0] = r[7] if own[0] is None else own[0]
        own[2] += 1
    out = replay(spark, scratch_dir, delivered, archive.start_archive, cuts, stop_after)
    found = archive.read_archive(spark, out).collect()
    assert len(found) == len(expected)
    for r in found:
        key = tuple(r[c] for c in ("time", "vid", "spd", "xway", "dir", "seg", "pos"))
        assert [r["lane"], r["first_msg_id"], r["deliveries"]] == expected[key] and r["hour"] == r["time"] // 3600


def test_streams_without_commits_are_empty(spark, scratch_dir):
    assert silent_stops.read_silent_stops(spark, scratch_dir).count() == 0
    assert archive.read_archive(spark, scratch_dir).count() == 0
