"""Vehicle tracks, trips, case files and traffic jams against plain versions."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from roadwatch.operators import congestion, summaries
from roadwatch.schema import REPORT_SCHEMA


def random_reports(spark):
    """Made-up traffic in which many vehicles share id 0, with repeats, ties and impossible values."""
    rng, rows = random.Random(11), []
    for unit in range(60):
        vid, xway, way = rng.choice([0, 0, unit]), rng.randrange(2), rng.randrange(2)
        time, pos, spd = rng.randrange(7000), rng.randrange(260_000, 300_000), rng.choice([0, 30, 60, 90])
        for _ in range(rng.randrange(1, 80)):
            rows.append((time, vid, spd + rng.randrange(-1, 4), xway, 1, way, pos // 5280, pos))
            step = rng.choice([1, 29, 30, 30, 31, 90, 91])
            time, pos = time + step, pos + (1 if way else -1) * int(spd * step / 2.23694) + rng.randrange(-90, 90)
    rows += [(100, 3, 1, 0, 0, 0, -1, -5), (101, 3, 2_000_000_000, 0, 0, 0, 9, 894_000_000), (130, 3, 2000, 0, 0, 0, 9, 894_026_000), (5, 3, -1, 0, 0, 0, 1, 5280)]
    rows += rng.choices(rows, k=200)
    return spark.createDataFrame(rows, REPORT_SCHEMA).repartition(3)


@pytest.fixture(scope="module", params=["random", "sf0.001", "odd"])
def reports(request, spark, data_dir):
    if request.param == "random":
        return random_reports(spark)
    return spark.read.parquet(os.path.join(data_dir, request.param, "position_reports.parquet")).where("vid % 5 = 0")


def plain_tracks(rows):
    """``{(vid, xway, dir, time, pos): (spd, seg, track_time, track_pos)}`` by looking at all pairs."""
    seen = {}
    for r in rows:
        key = (r["vid"], r["xway"], r["dir"], r["time"], r["pos"])
        spd, seg = seen.get(key, (r["spd"], r["seg"]))
        seen[key] = (max(spd, r["spd"]), max(seg, r["seg"]))
    trips = defaultdict(list)
    for key in sorted(seen):
        trips[key[:3]].append(key)
    ahead, back = defaultdict(list), defaultdict(list)
    for keys in trips.values():
        for i, a in enumerate(keys):
            for b in keys[i + 1 :]:
                seconds = b[3] - a[3]
                if seconds > 90:
                    break
                misfit = abs(223694 * abs(b[4] - a[4]) - 100000 * seen[b][0] * seconds)
                if seconds and misfit <= 44738800:
                    cost = misfit + 223694 * seconds
                    ahead[a].append((cost, b[3], b[4], b))
                    back[b].append((cost, -a[3], a[4], a))
    found = {}
    for key in sorted(seen, key=lambda k: k[3]):
        before = min(back[key])[3] if back[key] else None
        linked = before and min(ahead[before])[3] == key
        found[key] = (*seen[key], *(found[before][2:] if linked else key[3:]))
    return found


def test_jams_are_connected_slow_segments(reports):
    slow = {
        (r["xway"], r["dir"], r["window_start"], r["seg"]): r["reports"]
        for r in summaries.segment_speed_profile(reports).collect()
        if r["p50"] < 40
    }
    left, expected = set(slow), set()
    while left:
        jam, open_cells = set(), [left.pop()]
        while open_cells:
            xway, way, window, seg = cell = open_cells.pop()
            jam.add(cell)
            near = {(xway, way, window, seg + 1), (xway, way, window, seg - 1), (xway, way, window + 600, seg), (xway, way, window - 600, seg)}
            open_cells += near & left
            left -= near
        first, segs = min(jam), [c[3] for c in jam]
        expected.add((*first, max(c[2] for c in jam), min(segs), max(segs), len(jam), sum(slow[c] for c in jam)))
    assert {tuple(r) for r in congestion.congestion_clusters(reports).collect()} == expected
