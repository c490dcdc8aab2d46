"""Jobs that clean the extract and describe its quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkaudit import session
from linkaudit.operators import prepare, quality, quotas
from linkaudit.plans.common import history, recent, tables
from linkaudit.sources import sinks
from linkaudit.sources.schemas import HISTORY_COLUMNS

# Reference SQL (DuckDB) of the cleaned history over the raw tables.
EXTRACT_HISTORY_SQL = """
WITH t AS (
  SELECT seq, site_id, plan, up_limit, down_limit, CAST(test_time AS DATE) AS test_date, hour, status,
         CASE WHEN isnan(down_kbps) THEN NULL ELSE down_kbps END AS down_kbps,
         CASE WHEN isnan(up_kbps) THEN NULL ELSE up_kbps END AS up_kbps,
         meets_plan, meets_up, meets_down, beam, phase
  FROM speed_tests
), d AS (
  SELECT *, row_number() OVER (
    PARTITION BY site_id, plan, up_limit, down_limit, test_date, hour, status,
                 down_kbps, up_kbps, meets_plan, meets_up, meets_down
    ORDER BY seq) AS rn
  FROM t
), h AS (
  SELECT DISTINCT make_date(year, month, day) AS hd FROM holiday_calendar
)
SELECT seq, site_id, plan, up_limit, down_limit, test_date, hour, status, down_kbps, up_kbps,
       meets_plan, meets_up, meets_down, beam, phase, 'principal' AS source,
       CASE WHEN isodow(test_date) >= 6 OR test_date IN (SELECT hd FROM h) THEN 'fds' ELSE 'hab' END
         AS day_type
FROM d WHERE rn = 1 AND hour BETWEEN 6 AND 20
"""

# Reference SQL of the 14-day window before the extract's last date.
RECENT_TESTS_SQL = f"""
WITH hist AS ({EXTRACT_HISTORY_SQL}),
last AS (SELECT max(CAST(test_time AS DATE)) AS d FROM speed_tests)
SELECT hist.* FROM hist, last
WHERE test_date >= last.d - INTERVAL 14 DAY AND test_date < last.d
"""

HOLIDAY_DATES_SQL = """
SELECT make_date(year, month, day) AS holiday_date, list_sort(list(DISTINCT name)) AS names
FROM holiday_calendar GROUP BY 1
"""

SAMPLE_SIZE_SQL = """
SELECT count(DISTINCT site_id) AS sites,
       CAST((count(DISTINCT site_id) * 3 + 9) // 10 AS BIGINT) AS target,
       CAST(count(DISTINCT site_id) // 10 + 1 AS BIGINT) AS older_target
FROM speed_tests
"""

DUPLICATE_TEST_ROWS_SQL = """
WITH r AS (
  SELECT seq, site_id, min(seq) OVER (
    PARTITION BY site_id, plan, up_limit, down_limit, test_time, hour, status, down_kbps, up_kbps,
                 meets_plan, meets_up, meets_down, beam, phase) AS first_seq
  FROM speed_tests
)
SELECT seq, first_seq, site_id FROM r WHERE seq <> first_seq
"""

NULL_COUNTS_SQL = """
SELECT column_name, nulls, rows FROM (
  SELECT count(*) AS rows,
    count(*) - count(seq) AS seq, count(*) - count(site_id) AS site_id,
    count(*) - count(plan) AS plan,
    count(*) - count(CASE WHEN NOT isnan(up_limit) THEN 1 END) AS up_limit,
    count(*) - count(CASE WHEN NOT isnan(down_limit) THEN 1 END) AS down_limit,
    count(*) - count(test_time) AS test_time, count(*) - count(hour) AS hour,
    count(*) - count(status) AS status,
    count(*) - count(CASE WHEN NOT isnan(down_kbps) THEN 1 END) AS down_kbps,
    count(*) - count(CASE WHEN NOT isnan(up_kbps) THEN 1 END) AS up_kbps,
    count(*) - count(meets_plan) AS meets_plan, count(*) - count(meets_up) AS meets_up,
    count(*) - count(meets_down) AS meets_down, count(*) - count(beam) AS beam,
    count(*) - count(phase) AS phase
  FROM speed_tests
) UNPIVOT (nulls FOR column_name IN (seq, site_id, plan, up_limit, down_limit, test_time, hour,
  status, down_kbps, up_kbps, meets_plan, meets_up, meets_down, beam, phase))
"""


def extract_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the extract and store the history as a table for later jobs.

    The table is written under the session's checkpoint folder, partitioned
    by test date so windowed readers prune whole days, and read back.
    """
    path = session.scratch_path(spark, "history")
    sinks.store_history(history(spark, data_dir), path)
    return sinks.read_history(spark, path)


def recent_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14 days before the extract's last date (that day excluded)."""
    return recent(spark, data_dir).select(*HISTORY_COLUMNS)


def holiday_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct holiday dates and their names."""
    return prepare.holiday_dates(tables(spark, data_dir).holiday_calendar)


def sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet size and the hourly targets of the current and older rules."""
    return quotas.sample_size(tables(spark, data_dir).speed_tests)


def duplicate_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every repeated delivery of a test after its first copy."""
    return quality.duplicate_rows(tables(spark, data_dir).speed_tests, order="seq")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs (NaN included) per column of the extract."""
    return quality.null_counts(tables(spark, data_dir).speed_tests)
