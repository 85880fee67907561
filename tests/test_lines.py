"""Strict ingest of raw report lines."""

from __future__ import annotations

import gzip
import os
from collections import Counter

import pytest
from pyspark.sql import types as T

from roadwatch.sources import lines as L
from test_oracles import duck

LINE_SCHEMA = T.StructType(
    [T.StructField("file", T.StringType()), T.StructField("line_no", T.IntegerType()), T.StructField("line", T.StringType())]
)

# Made-up lines covering the accept and reject rules.
CASES = [
    ("0,1,+95,0,1,0,10,5", True),
    ("0,1,95,0,1,0,10,5,9", True),
    ("0,1,95,0,1,0,10,5,,,", True),
    ("0,1,95,0,1,0,10,5,x y,\"z\"," + "w" * 3000, True),
    ("0007,1,95,0,1,0,10,5", True),
    ("０,１,９５,0,1,0,10,5", True),
    ("٣,1,95,0,1,0,10,5", True),
    ("-2147483648,2147483647,95,0,1,0,10,5", True),
    ("0,1,95,0,1,0,10,5\r", False),
    ("0,1,95\r,0,1,0,10,5", False),
    ("0,1,95,0,1,0,10,5\r,x", False),
    ("0,1,95,0,1,0,10", False),
    ("0,1,95,0,1,0,10,,", False),
    ("0,1,,0,1,0,10,5", False),
    ("0,1, 95,0,1,0,10,5", False),
    ("0,1,95\t,0,1,0,10,5", False),
    ("0,1,\"95\",0,1,0,10,5", False),
    ("0,1,95,0,x,0,10,5", False),
    ("", False),
    ("0,1,95.0,0,1,0,10,5", False),
    ("0,1,NaN,0,1,0,10,5", False),
    ("0,1,0x5F,0,1,0,10,5", False),
    ("0,1,+-5,0,1,0,10,5", False),
    ("2147483648,1,95,0,1,0,10,5", False),
    ("﻿0,1,95,0,1,0,10,5", False),
    ("0;1;95;0;1;0;10;5", False),
    ("time,vid,spd,xway,lane,dir,seg,pos", False),
]


def lines_frame(spark, texts, file="f.csv"):
    return spark.createDataFrame([(file, i + 1, t) for i, t in enumerate(texts)], LINE_SCHEMA)


def test_line_rule(spark):
    frame = lines_frame(spark, [t for t, _ in CASES])
    valid = {r.line_no: r.valid for r in L.classify_lines(frame).collect()}
    assert [valid[i + 1] for i in range(len(CASES))] == [ok for _, ok in CASES]


def test_values_read_by_digit_value(spark):
    frame = lines_frame(spark, ["０,１,９５,0,1,0,10,5", "٣,+7,0007,-0,1,0,10,5"])
    rows = L.parse_report_lines(frame).orderBy("line_no").collect()
    assert [tuple(r)[2:] for r in rows] == [(0, 1, 95, 0, 1, 0, 10, 5), (3, 7, 7, 0, 1, 0, 10, 5)]


def test_quarantine_keeps_text_and_partitions_lines(spark):
    frame = lines_frame(spark, [t for t, _ in CASES])
    bad = L.quarantine_report_lines(frame).collect()
    assert sorted(r.line for r in bad) == sorted(t for t, ok in CASES if not ok)
    assert L.parse_report_lines(frame).count() + len(bad) == len(CASES)


def test_file_check(spark):
    frame = lines_frame(spark, ["0,1,2,3,4,5,6,7", "bad", "0,1,2,3,4,5,6,7", ""], file="a.csv").union(
        lines_frame(spark, ["0,1,2,3,4,5,6,7"], file="b.csv")
    )
    got = {r.file: (r.lines, r.ok, r.first_bad_line) for r in L.strict_file_check(frame).collect()}
    assert got == {"a.csv": (4, False, 2), "b.csv": (1, True, None)}


def test_text_files_are_numbered_across_splits(spark, scratch_dir):
    # Two files, the larger one read in many small splits.
    big = [f"{i},1,2,3,4,5,6,7" for i in range(5000)]
    with open(os.path.join(scratch_dir, "a.csv"), "w") as fh:
        fh.write("\n".join(big) + "\n")
    with open(os.path.join(scratch_dir, "b.csv"), "w") as fh:
        fh.write("x\ny\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = L.read_report_files(spark, scratch_dir).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(r.file, {})[r.line_no] = r.line
    assert by_file["b.csv"] == {1: "x", 2: "y"}
    assert by_file["a.csv"] == {i + 1: t for i, t in enumerate(big)}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize(
    "name,fn,sql",
    [
        ("parse_report_lines", L.parse_report_lines, L.PARSE_REPORT_LINES_SQL),
        ("quarantine_report_lines", L.quarantine_report_lines, L.QUARANTINE_REPORT_LINES_SQL),
        ("strict_file_check", L.strict_file_check, L.STRICT_FILE_CHECK_SQL),
    ],
)
def test_matches_sql(spark, data_dir, scale, name, fn, sql):
    tables_dir = os.path.join(data_dir, scale)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {scale} tables")
    lines = spark.read.parquet(os.path.join(tables_dir, "report_lines.parquet"))
    got = Counter(tuple(r) for r in fn(lines).collect())
    want = Counter(tuple(r) for r in duck(tables_dir, sql))
    assert got == want


@pytest.mark.parametrize("codec", ["gzip", "deflate", "bzip2", "lz4", "snappy", "zstd"])
def test_compressed_files_keep_their_first_line(spark, scratch_dir, codec):
    folders = {os.path.join(scratch_dir, name): start for name, start in (("marked", L.BYTE_ORDER_MARK), ("plain", ""))}
    for folder, start in folders.items():
        lines = [start + "0,1,95,0,1,0,10,5", *(f"{i},2,3,4,5,6,7,8" for i in range(40_000))]
        rows = spark.createDataFrame(list(enumerate(lines)), "number int, line string").coalesce(1).sortWithinPartitions("number")
        try:
            rows.select("line").write.text(folder, compression=codec)
        except Exception as error:  # Some builds of Hadoop lack a codec.
            pytest.skip(f"{codec}: {str(error)[:80]}")
        found = L.read_report_files(spark, folder)
        assert found.count() == 40_001
        assert found.where("line_no = 1").first()["line"] == lines[0]
