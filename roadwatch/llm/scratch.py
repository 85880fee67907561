"""Names of columns that operators add for a while, and the shared folder for intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadwatch.sinks.work import materialize, shared_path

__all__ = ["free_name", "materialize", "shared_path"]


def free_name(df: DataFrame, name: str) -> str:
    """A column name that no column of ``df`` has, for a column that an operator adds for a while."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name
