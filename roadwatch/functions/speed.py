"""Average speed over a pass, in the units the fines use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Metres per second to miles per hour.
MPS_TO_MPH = 2.23694


def truncated_mph(pos1: str = "pos1", pos2: str = "pos2", time1: str = "time1", time2: str = "time2") -> Column:
    """Distance over duration in whole metres per second, then converted to mph.

    The division is exact integer division (``div``), so every result is a
    multiple of the conversion factor. A pass of zero duration has no speed:
    the result is null rather than a division error.
    """
    whole_mps = F.expr(f"(bigint(`{pos2}`) - `{pos1}`) div nullif(bigint(`{time2}`) - `{time1}`, 0)")
    return whole_mps.cast("double") * F.lit(MPS_TO_MPH)
