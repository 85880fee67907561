"""Helpers for building small report tables in tests."""

from __future__ import annotations

from roadwatch.schema import REPORT_SCHEMA


def csv_reports(spark, text: str):
    """Typed reports from hand-written CSV lines (one report per line)."""
    rows = [tuple(int(v) for v in line.split(",")) for line in text.strip().splitlines()]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def csv_rows(text: str, types=None):
    """Expected rows from CSV text, as tuples of ints (or of the given types)."""
    out = []
    for line in text.strip().splitlines():
        vals = line.split(",")
        conv = types or [int] * len(vals)
        out.append(tuple(t(v) for t, v in zip(conv, vals)))
    return out


def as_multiset(df):
    """Rows of a DataFrame as a sorted list of tuples."""
    return sorted(tuple(r) for r in df.collect())
