"""Jobs over the monthly report files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkaudit import session
from linkaudit.config import PRINCIPAL, REPORT_SITE_CLASS, WINDOW_DAYS, WORKDAY
from linkaudit.operators import prepare, profile, reports, scorecard
from linkaudit.plans.common import tables
from linkaudit.plans.scorecards import publish


# Reference SQL (DuckDB) of the register sites of class 1A.
REGISTER_CLASS_SITES_SQL = """
SELECT site_id, count(DISTINCT site_class) AS classes FROM site_register
GROUP BY site_id HAVING count(*) FILTER (WHERE site_class = '1A') > 0
"""

# Reference SQL of the cleaned report rows.
REPORT_INGEST_SQL = """
WITH p AS (
  SELECT line_id, site_id, plan,
    try_cast(replace(trim(up_limit_text), ',', '.') AS DOUBLE) AS up_limit,
    try_cast(replace(trim(down_limit_text), ',', '.') AS DOUBLE) AS down_limit,
    try_strptime(test_date_text, '%d/%m/%Y')::DATE AS test_date, hour, status,
    try_cast(replace(trim(down_text), ',', '.') AS DOUBLE) AS down_kbps,
    try_cast(replace(trim(up_text), ',', '.') AS DOUBLE) AS up_kbps,
    meets_plan, meets_up, meets_down, split_part(report_file, '_', 1) AS source,
    CASE WHEN split_part(report_file, '_', 1) = 'principal' THEN 0 ELSE 1 END AS src_rank,
    split_part(report_file, '_', 2) AS month
  FROM report_tests
  WHERE site_id IN (SELECT site_id FROM site_register WHERE site_class = '1A')
), d AS (
  SELECT *, row_number() OVER (
    PARTITION BY site_id, plan, up_limit, down_limit, test_date, hour, status, down_kbps, up_kbps,
                 meets_plan, meets_up, meets_down ORDER BY src_rank, month, line_id) AS rn
  FROM p
), h AS (SELECT DISTINCT make_date(year, month, day) AS hd FROM holiday_calendar)
SELECT line_id, site_id, plan, up_limit, down_limit, test_date, hour, status, down_kbps, up_kbps,
       meets_plan, meets_up, meets_down, source, -1 AS beam,
       CASE WHEN isodow(test_date) >= 6 OR test_date IN (SELECT hd FROM h) THEN 'fds' ELSE 'hab' END AS day_type
FROM d WHERE rn = 1 AND hour BETWEEN 6 AND 20
"""


def report_ingest_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return reports.ingest_reports(t.report_tests, t.site_register, t.holiday_calendar)


def report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean test table from the four report files, class 1A sites only."""
    return report_ingest_frame(spark, data_dir).drop("_order")


def register_class_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register sites of the class the reports are restricted to."""
    return reports.class_sites(tables(spark, data_dir).site_register, REPORT_SITE_CLASS)


def report_workday_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The working-day scorecard computed from the report files; writes the file."""
    t = tables(spark, data_dir)
    ingested = report_ingest_frame(spark, data_dir)
    window = prepare.trailing_window(ingested, reports.last_report_date(t.report_tests), WINDOW_DAYS)
    recent = session.cut_lineage(window, "window")
    cells = prepare.select_tests(recent, source=PRINCIPAL, day_type=WORKDAY)
    quantiles = scorecard.adaptive_quantiles(cells, ["site_id", "hour"])
    profiles = profile.latest_attributes(recent, ["plan", "up_limit", "down_limit"], order="_order")
    return publish(scorecard.score_cells(quantiles, profiles), "report_scorecard_hab")
