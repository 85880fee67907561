"""Column layouts of the position reports and of the three detector results.

A position report is eight 32-bit integers in a fixed order. The results keep
the column order of the files the job writes: both results that carry a
segment put ``seg`` before ``dir``, unlike the input.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Input fields, in the order of a report line.
REPORT_COLUMNS = ("time", "vid", "spd", "xway", "lane", "dir", "seg", "pos")

REPORT_SCHEMA = T.StructType([T.StructField(c, T.IntegerType(), False) for c in REPORT_COLUMNS])

SPEED_FINE_COLUMNS = ("time", "vid", "xway", "seg", "dir", "spd")
AVG_SPEED_FINE_COLUMNS = ("time1", "time2", "vid", "xway", "dir", "avg_spd")
ACCIDENT_COLUMNS = ("time1", "time2", "vid", "xway", "seg", "dir", "pos")

ZONE_PASS_COLUMNS = (
    "vid", "xway", "dir", "time1", "time2", "pos1", "pos2", "saw_first", "saw_last", "n_reports",
)
COMPLETE_PASS_COLUMNS = ("vid", "xway", "dir", "time1", "time2", "avg_spd")
STOP_WINDOW_COLUMNS = ("time1", "time2", "n", "vid", "xway", "seg", "dir", "pos")

# Raw text input: one row per line of a delivered file.
LINE_COLUMNS = ("file", "line_no", "line")
PARSED_LINE_COLUMNS = ("file", "line_no", *REPORT_COLUMNS)

# Message-stream delivery: arrival metadata followed by the report fields.
STREAM_COLUMNS = ("msg_id", "batch", "arrived_at", *REPORT_COLUMNS)

# Names of the three result files, in the order the job writes them.
SPEED_FINES_FILE = "speedfines.csv"
AVG_SPEED_FINES_FILE = "avgspeedfines.csv"
ACCIDENTS_FILE = "accidents.csv"
RESULT_FILES = (SPEED_FINES_FILE, AVG_SPEED_FINES_FILE, ACCIDENTS_FILE)
