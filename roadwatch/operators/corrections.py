"""Corrections of fines that a stream issued before all reports were in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.schema import AVG_SPEED_FINE_COLUMNS


def fine_corrections(live: DataFrame, full: DataFrame) -> DataFrame:
    """The average-speed fines to issue afterwards and those to withdraw.

    ``live`` are the fines that were issued, ``full`` those over all reports. A
    fine that only one side has gives one row, ``correction`` being ``issue`` or
    ``withdraw``; fines agree if all their columns do.
    """
    issued = live.select(*AVG_SPEED_FINE_COLUMNS, F.lit(-1).alias("side"))
    due = full.select(*AVG_SPEED_FINE_COLUMNS, F.lit(1).alias("side"))
    balance = issued.union(due).groupBy(*AVG_SPEED_FINE_COLUMNS).agg(F.sum("side").alias("balance")).where("balance != 0")
    correction = F.when(F.col("balance") > 0, "issue").otherwise("withdraw")
    return balance.select(correction.alias("correction"), *AVG_SPEED_FINE_COLUMNS)
