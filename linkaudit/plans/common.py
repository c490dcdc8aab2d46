"""Shared building blocks of the jobs: history, recent window, statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkaudit.config import WINDOW_DAYS
from linkaudit.operators import prepare
from linkaudit.sources.tables import Tables


def tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned test history (all dates)."""
    t = tables(spark, data_dir)
    return prepare.build_history(t.speed_tests, t.holiday_calendar)


def window_of(spark: SparkSession, data_dir: str, hist: DataFrame, days: int) -> DataFrame:
    """``hist`` restricted to the ``days`` before the extract's last date."""
    raw = tables(spark, data_dir).speed_tests
    return prepare.trailing_window(hist, prepare.last_test_date(raw), days)


def recent(spark: SparkSession, data_dir: str, days: int = WINDOW_DAYS) -> DataFrame:
    """The trailing window of the history that scores and schedules use.

    Only the extract rows of the window's dates are read and cleaned; the
    range reaches the Parquet scan.
    """
    t = tables(spark, data_dir)
    first, last = prepare.window_bounds(prepare.last_test_date(t.speed_tests), days)
    hist = prepare.build_history(prepare.raw_window(t.speed_tests, first, last), t.holiday_calendar)
    return hist.where((F.col("test_date") >= F.lit(first)) & (F.col("test_date") < F.lit(last)))
