"""Declared schemas of every input table; nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

SPEED_TESTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("plan", T.StringType()),
        T.StructField("up_limit", T.DoubleType()),
        T.StructField("down_limit", T.DoubleType()),
        T.StructField("test_time", T.TimestampNTZType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("down_kbps", T.DoubleType()),
        T.StructField("up_kbps", T.DoubleType()),
        T.StructField("meets_plan", T.StringType()),
        T.StructField("meets_up", T.StringType()),
        T.StructField("meets_down", T.StringType()),
        T.StructField("beam", T.IntegerType()),
        T.StructField("phase", T.StringType()),
    ]
)

REPORT_TESTS = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("report_file", T.StringType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("plan", T.StringType()),
        T.StructField("up_limit_text", T.StringType()),
        T.StructField("down_limit_text", T.StringType()),
        T.StructField("test_date_text", T.StringType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("down_text", T.StringType()),
        T.StructField("up_text", T.StringType()),
        T.StructField("meets_plan", T.StringType()),
        T.StructField("meets_down", T.StringType()),
        T.StructField("meets_up", T.StringType()),
        T.StructField("remarks", T.StringType()),
    ]
)

SITE_REGISTER = T.StructType(
    [
        T.StructField("register_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("site_class", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

PUBLISHED_SCHEDULE = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("day_type", T.StringType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("plan", T.StringType()),
        T.StructField("hour", T.IntegerType()),
    ]
)

HOLIDAY_CALENDAR = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("name", T.StringType()),
    ]
)

PLAN_LIMITS = T.StructType(
    [
        T.StructField("plan", T.StringType()),
        T.StructField("down_limit", T.DoubleType()),
        T.StructField("up_limit", T.DoubleType()),
    ]
)

# Column order of the cleaned test history, shared by every job.
HISTORY_COLUMNS = [
    "seq",
    "site_id",
    "plan",
    "up_limit",
    "down_limit",
    "test_date",
    "hour",
    "status",
    "down_kbps",
    "up_kbps",
    "meets_plan",
    "meets_up",
    "meets_down",
    "beam",
    "phase",
    "source",
    "day_type",
]

# The columns that identify one delivered test: a repeated delivery equals its
# first copy in all of them.
DEDUP_KEY = [
    "site_id",
    "plan",
    "up_limit",
    "down_limit",
    "test_date",
    "hour",
    "status",
    "down_kbps",
    "up_kbps",
    "meets_plan",
    "meets_up",
    "meets_down",
]
