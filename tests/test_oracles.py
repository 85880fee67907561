"""The batch detectors against their SQL definitions, run in DuckDB."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from roadwatch.operators import congestion, radar, stops, summaries, zone
from roadwatch.plans import table_jobs
from roadwatch.streaming import late

CASES = [
    ("speed_fines", table_jobs.run_speed_fines, radar.SPEED_FINES_SQL),
    ("avg_speed_fines", table_jobs.run_avg_speed_fines, zone.AVG_SPEED_FINES_SQL),
    ("accidents", table_jobs.run_accidents, stops.ACCIDENTS_SQL),
    ("zone_reports", table_jobs.run_zone_reports, zone.ZONE_REPORTS_SQL),
    ("zone_passes", table_jobs.run_zone_passes, zone.ZONE_PASSES_SQL),
    ("complete_passes", table_jobs.run_complete_passes, zone.COMPLETE_PASSES_SQL),
    ("stopped_reports", table_jobs.run_stopped_reports, stops.STOPPED_REPORTS_SQL),
    ("stop_windows", table_jobs.run_stop_windows, stops.STOP_WINDOWS_SQL),
    ("accident_sites", table_jobs.run_accident_sites, summaries.ACCIDENT_SITES_SQL),
    ("accident_witnesses", table_jobs.run_accident_witnesses, summaries.ACCIDENT_WITNESSES_SQL),
    ("segment_speed_profile", table_jobs.run_segment_speed_profile, summaries.SEGMENT_SPEED_PROFILE_SQL),
    ("vehicle_records", table_jobs.run_vehicle_records, summaries.VEHICLE_RECORDS_SQL),
    ("zone_occupancy", table_jobs.run_zone_occupancy, congestion.ZONE_OCCUPANCY_SQL),
    ("zone_placement", table_jobs.run_zone_placement, congestion.ZONE_PLACEMENT_SQL),
    ("late_counts", table_jobs.run_stream_late_counts, late.LATE_COUNTS_SQL),
]


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    for name in ("position_reports", "report_lines", "report_stream"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, scale, name, job, sql):
    tables_dir = os.path.join(data_dir, scale)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {scale} tables")
    got = Counter(tuple(r) for r in job(spark, tables_dir).collect())
    want = Counter(tuple(r) for r in duck(tables_dir, sql))
    assert got == want, name
