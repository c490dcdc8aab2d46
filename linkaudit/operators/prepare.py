"""Cleaning of the test extract into the day-typed test history.

The history keeps one row per delivered test: repeated deliveries are dropped
(the lowest ``seq`` wins), only the test hours 6..20 stay and each row is
tagged as a working day (``hab``) or weekend/holiday (``fds``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkaudit.config import (
    FIRST_HOUR,
    LAST_HOUR,
    PRINCIPAL,
    WEEKEND,
    WINDOW_DAYS,
    WORKDAY,
)
from linkaudit.functions.dates import date_from_parts, is_weekend, normalize_date
from linkaudit.functions.speed import nan_to_null
from linkaudit.operators.joins import checked_broadcast
from linkaudit.operators.repeats import split_repeats
from linkaudit.sources.schemas import DEDUP_KEY, HISTORY_COLUMNS


def holiday_dates(calendar: DataFrame) -> DataFrame:
    """Distinct holiday dates with their sorted distinct names."""
    return (
        calendar.select(
            date_from_parts("year", "month", "day").alias("holiday_date"), "name"
        )
        .where(F.col("holiday_date").isNotNull())
        .groupBy("holiday_date")
        .agg(F.array_sort(F.collect_set("name")).alias("names"))
    )


def normalize_tests(tests: DataFrame) -> DataFrame:
    """Calendar date of each test, NaN speeds as NULL, extract column order."""
    return tests.select(
        "seq",
        "site_id",
        "plan",
        "up_limit",
        "down_limit",
        normalize_date("test_time").alias("test_date"),
        "hour",
        "status",
        nan_to_null("down_kbps").alias("down_kbps"),
        nan_to_null("up_kbps").alias("up_kbps"),
        "meets_plan",
        "meets_up",
        "meets_down",
        "beam",
        "phase",
    )


def filter_hours(df: DataFrame, first: int = FIRST_HOUR, last: int = LAST_HOUR) -> DataFrame:
    """Keep the test hours, both ends included."""
    return df.where(F.col("hour").between(first, last))


def dedup_tests(df: DataFrame, key: list[str] = DEDUP_KEY, order: str = "seq") -> DataFrame:
    """Keep the first row (lowest ``order``) of every group of equal ``key``.

    Rows without an equal stay where they are read.  The others meet in an
    aggregate, so each task combines its duplicates before the shuffle and
    the key hash spreads even a site holding a large share of all rows over
    many partitions.
    """
    single, repeated = split_repeats(df, key)
    rest = [c for c in df.columns if c not in key and c != order]
    first = F.min_by(F.struct(order, *rest), order).alias("_first")
    firsts = repeated.groupBy(*key).agg(first).select(*key, "_first.*")
    return single.unionByName(firsts)


def tag_day_type(df: DataFrame, holidays: DataFrame, date_col: str = "test_date") -> DataFrame:
    """``fds`` on Saturday, Sunday or a holiday; otherwise ``hab``."""
    hol = checked_broadcast(
        holidays.select(F.col("holiday_date").alias("_hdate")).distinct()
    )
    tagged = df.join(hol, F.col(date_col) == F.col("_hdate"), "left")
    return tagged.withColumn(
        "day_type",
        F.when(is_weekend(date_col) | F.col("_hdate").isNotNull(), F.lit(WEEKEND)).otherwise(
            F.lit(WORKDAY)
        ),
    ).drop("_hdate")


def build_history(tests: DataFrame, calendar: DataFrame) -> DataFrame:
    """The cleaned, deduplicated, hour-filtered and day-typed test history."""
    # Equal tests have equal hours, so tests outside the hours need no look for copies.
    cleaned = dedup_tests(filter_hours(normalize_tests(tests)))
    tagged = tag_day_type(cleaned, holiday_dates(calendar))
    return tagged.withColumn("source", F.lit(PRINCIPAL)).select(*HISTORY_COLUMNS)


def last_test_date(tests: DataFrame) -> DataFrame:
    """One-row table with the greatest calendar date of ``test_time``."""
    return tests.select(F.max(normalize_date("test_time")).alias("last_date"))


def window_bounds(last_date: DataFrame, days: int = WINDOW_DAYS):
    """``(first, last)`` dates of the window ``first <= date < last``.

    ``last_date`` is a one-row table (usually :func:`last_test_date` of the
    raw extract).  Its single value is fetched, so the bounds are literals
    that the Parquet scan can use to skip row groups.
    """
    anchor = last_date.select(F.max("last_date")).first()[0]
    if anchor is None:
        return None, None
    return anchor - dt.timedelta(days=days), anchor


def trailing_window(
    df: DataFrame, last_date: DataFrame, days: int = WINDOW_DAYS, date_col: str = "test_date"
) -> DataFrame:
    """Rows with ``last - days <= date < last``; the last day itself is left out."""
    first, last = window_bounds(last_date, days)
    d = F.col(date_col)
    return df.where((d >= F.lit(first)) & (d < F.lit(last)))


def raw_window(tests: DataFrame, first, last, time_col: str = "test_time") -> DataFrame:
    """Raw extract rows whose calendar date lies in ``[first, last)``.

    Written as a range on the timestamp itself so the Parquet scan can skip
    row groups by their statistics.  The test date is part of the
    deduplication key, so cleaning only these rows yields exactly the
    window of the full history.
    """
    t = F.col(time_col)
    kind = dict((f.name, f.dataType) for f in tests.schema.fields)[time_col].simpleString()
    return tests.where((t >= F.lit(first).cast(kind)) & (t < F.lit(last).cast(kind)))


def select_tests(
    df: DataFrame,
    status: str | None = None,
    source: str | None = None,
    day_type: str | None = None,
    **equal: str,
) -> DataFrame:
    """Conjunction of optional equality filters."""
    conds = {"status": status, "source": source, "day_type": day_type, **equal}
    for name, value in conds.items():
        if value is not None:
            df = df.where(F.col(name) == F.lit(value))
    return df
