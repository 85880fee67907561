"""Commits of queries that keep their state as tables.

A micro-batch writes its tables to new folders and then one small commit that
names them. A micro-batch that runs again after its commit is skipped; one that
stopped before it starts over from the commit before. Only the last commit is read to
go on, however long the stream has run. Commits carry the id of their query,
since micro-batches of another one would count from 0 again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadwatch.sinks.files import HadoopFiles, write_single_file

COMMIT_COLUMNS = "epoch BIGINT, query STRING"


def _commit_file(epoch: int) -> str:
    return f"commit-{epoch:012d}.parquet"


def last_commit(spark: SparkSession, folder: str, epoch: int, schema: str) -> list[Row]:
    """The rows of the last commit up to ``epoch``; micro-batches without reports commit nothing."""
    files = HadoopFiles(spark, f"{folder}/commits")
    for number in range(epoch, -1, -1):
        path = files.path(_commit_file(number))
        if files.fs.exists(path):
            return spark.read.schema(f"{COMMIT_COLUMNS}, {schema}").parquet(path.toString()).collect()
    return []


def read_commits(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows of all commits."""
    try:
        return spark.read.schema(f"{COMMIT_COLUMNS}, {schema}").parquet(f"{folder}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{COMMIT_COLUMNS}, {schema}")


def start_committed(
    reports: DataFrame,
    columns: Sequence[str],
    folder: str,
    checkpoint: str,
    schema: str,
    advance: Callable[[DataFrame, int, list[Row]], list[tuple]],
    available_now: bool = True,
    load: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a query that calls ``advance`` for every micro-batch that has no commit yet.

    ``advance`` gets ``columns`` of the new reports, which are read from the source
    once, the number of the micro-batch and the last commit's rows. It returns the rows of the new
    commit, in the columns of ``schema``; without any, nothing is committed.
    With ``load``, the stream says what has arrived and ``load`` gives the reports of it.
    """

    def process(arrived: DataFrame, epoch: int) -> None:
        spark = arrived.sparkSession
        query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        last = last_commit(spark, folder, epoch, schema)
        if last and last[0]["query"] != query:
            raise RuntimeError(f"{folder} holds the results of another query: keep its checkpoint or take a new folder")
        if last and last[0]["epoch"] == epoch:
            return
        arrived = (load(arrived).select(*columns) if load else arrived).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows = [(epoch, query, *row) for row in advance(arrived, epoch, last)]
        finally:
            arrived.unpersist()
        if rows:
            commit = spark.createDataFrame(rows, f"{COMMIT_COLUMNS}, {schema}")
            write_single_file(commit, f"{folder}/commits", _commit_file(epoch), fmt="parquet")

    stream = reports if load else reports.select(*columns)
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
