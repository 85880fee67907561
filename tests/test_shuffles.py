"""What the track and zone operators shuffle, and links among sightings too crowded to look at all pairs."""

from __future__ import annotations

import numpy as np
from test_tracks import random_reports
from roadwatch.operators import congestion


def plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_zones_are_placed_after_the_shuffle_of_reports(spark):
    placed = plan(congestion.zone_placement(random_reports(spark).localCheckpoint()))
    assert placed.rindex("Exchange") > placed.rindex("Generate")
