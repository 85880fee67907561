"""Named result files and folders.

Large results are written as folders of part files with :func:`write_folder`,
those of a stream's micro-batches as numbered files with :func:`write_part_files`.
The other functions write single files.

Spark writes a directory of part files, one per task. The job's output is
one file per result with a fixed name, so a result is written with
``repartition(1)`` (which keeps the stage before it parallel, unlike
``coalesce(1)``) into a staging folder that this call creates, and its single
part file is then renamed over the named target. The rename replaces an
earlier file of the same name; nothing else in the output folder is touched,
and the staging folder is removed once it is empty of results.

All file operations go through the Hadoop FileSystem API of the session, so
the same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import urllib.parse
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

CSV_OPTIONS = {"header": "false", "sep": ","}


class HadoopFiles:
    """Thin access to the Hadoop FileSystem behind a path."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.root = self._jvm.org.apache.hadoop.fs.Path(path)
        self.fs = self.root.getFileSystem(conf)
        self._ctx = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self.root.toUri(), conf)

    def path(self, *parts: str):
        p = self.root
        for part in parts:
            p = self._jvm.org.apache.hadoop.fs.Path(p, part)
        return p

    def children(self, path) -> list:
        if not self.fs.exists(path):
            return []
        return list(self.fs.listStatus(path))

    def replace(self, src, dst) -> None:
        """Rename ``src`` to ``dst``, replacing an existing ``dst`` file."""
        if not self.fs.exists(dst):
            self.fs.mkdirs(dst.getParent())
            if self.fs.rename(src, dst):
                return
        overwrite = getattr(self._jvm.org.apache.hadoop.fs, "Options$Rename").OVERWRITE
        self._ctx.rename(src, dst, _rename_options(self._jvm, overwrite))

    def move(self, src, dst) -> None:
        """Rename ``src`` to ``dst``, which must not exist."""
        if not self.fs.rename(src, dst):
            raise RuntimeError(f"could not rename {src} to {dst}")

    def set_mtime(self, path, millis: int) -> None:
        self.fs.setTimes(path, millis, -1)

    def touch(self, path) -> None:
        self.fs.mkdirs(path.getParent())
        self.fs.create(path, True).close()

    def remove_own(self, path) -> None:
        """Remove a staging folder created by this module in the current call."""
        self.fs.delete(path, True)


def _rename_options(jvm, option):
    array = jvm.java.lang.reflect.Array.newInstance(option.getClass(), 1)
    array[0] = option
    return array


def part_files(files: HadoopFiles, folder) -> list:
    return [s.getPath() for s in files.children(folder) if s.getPath().getName().startswith("part-")]


def only_part(parts: list):
    """The one part file of a result; more would mean rows left behind."""
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file, found {len(parts)}")
    return parts[0]


def _staging(files: HadoopFiles):
    return files.path(f"_staging-{uuid.uuid4().hex}")


def write_single_file(
    df: DataFrame, out_dir: str, name: str, fmt: str = "csv", options: dict | None = None
) -> str:
    """Write ``df`` as exactly one file ``out_dir/name``, replacing an earlier one.

    An empty result gives an empty file. Returns the path written.
    """
    spark = df.sparkSession
    files = HadoopFiles(spark, out_dir)
    staging = _staging(files)
    opts = {**(CSV_OPTIONS if options is None and fmt == "csv" else (options or {})), "maxRecordsPerFile": 0}
    df.repartition(1).write.format(fmt).options(**opts).save(staging.toString())
    target = files.path(name)
    parts = part_files(files, staging)
    if parts:
        files.replace(only_part(parts), target)
    else:
        files.touch(target)
    files.remove_own(staging)
    return target.toString()


def set_aside(spark: SparkSession, out_dir: str, names: Iterable[str]) -> None:
    """Keep results of an earlier run out of sight, as ``_earlier-<id>-<name>``, before a run that may fail."""
    files = HadoopFiles(spark, out_dir)
    for name in names:
        if files.fs.exists(files.path(name)):
            files.move(files.path(name), files.path(f"_earlier-{uuid.uuid4().hex}-{name}"))


def write_single_files(results: dict[str, DataFrame], out_dir: str) -> list[str]:
    """Write several results as headerless CSV files named by the dict keys."""
    return [write_single_file(df, out_dir, name) for name, df in results.items()]


def write_folder(df: DataFrame, out_dir: str, name: str, fmt: str = "csv", options: dict | None = None) -> str:
    """Write ``df`` as a folder ``out_dir/name`` of part files, one or more per task.

    A folder of that name from an earlier run makes way for the new one but is
    kept, as ``_earlier-<id>-<name>``. Returns the path written.
    """
    files = HadoopFiles(df.sparkSession, out_dir)
    staging, target = _staging(files), files.path(name)
    df.write.format(fmt).options(**(CSV_OPTIONS if options is None and fmt == "csv" else (options or {}))).save(staging.toString())
    if files.fs.exists(target):
        files.move(target, files.path(f"_earlier-{uuid.uuid4().hex}-{name}"))
    files.move(staging, target)
    return target.toString()


def write_part_files(df: DataFrame, out_dir: str, name: str, fmt: str = "csv", options: dict | None = None) -> None:
    """Write ``df`` in parallel as files ``out_dir/<name>-<number>.<fmt>``, numbered from 0.

    They replace those of an earlier call with the same name. Where there were
    more of them, the rest is kept out of sight as ``_earlier-<id>-<file>``.
    """
    files = HadoopFiles(df.sparkSession, out_dir)
    staging = _staging(files)
    opts = CSV_OPTIONS if options is None and fmt == "csv" else (options or {})
    df.hint("rebalance").write.format(fmt).options(**opts).save(staging.toString())
    parts = sorted(part_files(files, staging), key=lambda p: p.getName())
    rest, number = [], len(parts)
    while files.fs.exists(files.path(f"{name}-{number:05d}.{fmt}")):
        rest.append(f"{name}-{number:05d}.{fmt}")
        number += 1
    if files.fs.exists(files.path(f"{name}.{fmt}")):
        rest.append(f"{name}.{fmt}")
    # The last first, so that a call that stops half-way leaves no gap in the numbers.
    for old in reversed(rest):
        files.move(files.path(old), files.path(f"_earlier-{uuid.uuid4().hex}-{old}"))
    for number, part in enumerate(parts):
        files.replace(part, files.path(f"{name}-{number:05d}.{fmt}"))
    files.remove_own(staging)


def write_single_file_per_run(
    df: DataFrame,
    run_col: str,
    out_root: str,
    name: str,
    runs: Iterable[str] = (),
    fmt: str = "csv",
    options: dict | None = None,
) -> None:
    """One file ``out_root/<run>/name`` per value of ``run_col``, in one Spark job.

    Rows are shuffled by run so that each run's rows land in one task and one
    part file; the part files are then renamed into the run folders. Runs
    listed in ``runs`` that have no rows get an empty file. Rows keep the
    order they have within each task, so a caller may sort within partitions.
    """
    spark = df.sparkSession
    files = HadoopFiles(spark, out_root)
    staging = _staging(files)
    opts = {**(CSV_OPTIONS if options is None and fmt == "csv" else (options or {})), "maxRecordsPerFile": 0}
    df.repartition(run_col).write.partitionBy(run_col).format(fmt).options(**opts).save(staging.toString())
    written = set()
    prefix = f"{run_col}="
    for status in files.children(staging):
        folder = status.getPath().getName()
        if not status.isDirectory() or not folder.startswith(prefix):
            continue
        run = urllib.parse.unquote(folder[len(prefix):])
        parts = part_files(files, status.getPath())
        if parts:
            files.replace(only_part(parts), files.path(run, name))
            written.add(run)
    for run in runs:
        if run not in written:
            files.touch(files.path(run, name))
    files.remove_own(staging)
