"""Scorecard jobs: each site and hour scored against its contracted speed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from linkaudit import session
from linkaudit.config import PRINCIPAL, WEEKEND, WEEKEND_WINDOW_DAYS, WINDOW_DAYS, WORKDAY
from linkaudit.operators import prepare, profile, scorecard
from linkaudit.plans.common import recent, tables
from linkaudit.plans.cleaning import EXTRACT_HISTORY_SQL, RECENT_TESTS_SQL
from linkaudit.sources import sinks

# Reference SQL (DuckDB) of a scorecard body over CTEs ``cellsrc`` (tests to
# score) and ``profsrc`` (rows the profiles come from).
_SCORECARD_BODY = """
cells AS (
  SELECT site_id, hour,
         count(down_kbps) AS nd, count(up_kbps) AS nu,
         quantile_cont(down_kbps, [0.5, 0.2, 0.1]) AS qd,
         quantile_cont(up_kbps, [0.5, 0.2, 0.1]) AS qu
  FROM cellsrc GROUP BY site_id, hour
), prof AS (
  SELECT site_id, arg_max_null(plan, seq) AS plan, arg_max_null(up_limit, seq) AS up_limit,
         arg_max_null(down_limit, seq) AS down_limit
  FROM profsrc GROUP BY site_id
), q AS (
  SELECT c.site_id, c.hour, p.plan, p.down_limit, p.up_limit,
    CASE WHEN nd = 0 THEN NULL WHEN nd <= 5 THEN qd[1] WHEN nd <= 10 THEN qd[2] ELSE qd[3] END AS down_q,
    CASE WHEN nu = 0 THEN NULL WHEN nu <= 5 THEN qu[1] WHEN nu <= 10 THEN qu[2] ELSE qu[3] END AS up_q
  FROM cells c LEFT JOIN prof p USING (site_id)
), f AS (
  SELECT *,
    CASE WHEN down_q >= down_limit THEN 'SI' ELSE 'NO' END AS meets_down,
    CASE WHEN up_q >= up_limit THEN 'SI' ELSE 'NO' END AS meets_up,
    CASE WHEN down_limit <> 0 THEN down_q / down_limit END AS down_ratio,
    CASE WHEN up_limit <> 0 THEN up_q / up_limit END AS up_ratio
  FROM q
), g AS (
  SELECT *,
    CASE WHEN meets_down = 'SI' AND meets_up = 'SI' THEN 'SI' ELSE 'NO' END AS meets_plan,
    CASE WHEN down_ratio > 1 THEN 'CUMPLE' WHEN down_ratio > 0.9 THEN 'SI' ELSE 'NO' END AS near_down,
    CASE WHEN up_ratio > 1 THEN 'CUMPLE' WHEN up_ratio > 0.9 THEN 'SI' ELSE 'NO' END AS near_up
  FROM f
)
SELECT site_id, hour, plan, down_limit, up_limit, down_q, up_q, meets_down, meets_up, meets_plan,
       down_ratio, up_ratio, near_down, near_up,
       CASE WHEN near_down = 'CUMPLE' AND near_up = 'CUMPLE' THEN 'CUMPLE'
            WHEN near_down = 'SI' AND near_up = 'SI' THEN 'AMBOS'
            WHEN near_down = 'CUMPLE' AND near_up = 'SI' THEN 'SUBE'
            WHEN near_down = 'SI' AND near_up = 'CUMPLE' THEN 'BAJA'
            ELSE 'NO' END AS near
FROM g
"""

WORKDAY_SCORECARD_SQL = f"""
WITH rec AS ({RECENT_TESTS_SQL}),
cellsrc AS (SELECT * FROM rec WHERE source = 'principal' AND day_type = 'hab'),
profsrc AS (SELECT * FROM rec),
{_SCORECARD_BODY}"""

WEEKEND_SCORECARD_SQL = f"""
WITH hist AS ({EXTRACT_HISTORY_SQL}),
last AS (SELECT max(CAST(test_time AS DATE)) AS d FROM speed_tests),
profsrc AS (SELECT * FROM ({RECENT_TESTS_SQL})),
cellsrc AS (
  SELECT hist.* FROM hist, last
  WHERE source = 'principal' AND day_type = 'fds'
    AND test_date >= last.d - INTERVAL 28 DAY AND test_date < last.d),
{_SCORECARD_BODY}"""

_SUMMARY = """
SELECT site_id, plan,
       count(*) FILTER (WHERE meets_plan = 'SI') AS hours_met,
       count(*) FILTER (WHERE meets_plan = 'NO') AS hours_failed,
       (count(*) FILTER (WHERE meets_plan = 'NO'))::DOUBLE / count(*) AS fail_share,
       CASE WHEN count(*) FILTER (WHERE meets_plan = 'SI') = 0 THEN 'CRITICO'
            WHEN count(*) FILTER (WHERE meets_plan = 'NO') = 0 THEN 'BUENO'
            ELSE 'REGULAR' END AS health
FROM sc WHERE plan IS NOT NULL GROUP BY site_id, plan
"""

WORKDAY_SITE_SUMMARY_SQL = f"WITH sc AS ({WORKDAY_SCORECARD_SQL}) {_SUMMARY}"
WEEKEND_SITE_SUMMARY_SQL = f"WITH sc AS ({WEEKEND_SCORECARD_SQL}) {_SUMMARY}"

LATEST_PROFILES_SQL = f"""
SELECT site_id, arg_max_null(plan, seq) AS plan, arg_max_null(up_limit, seq) AS up_limit,
       arg_max_null(down_limit, seq) AS down_limit
FROM ({RECENT_TESTS_SQL}) GROUP BY site_id
"""

SCORECARD_PREVIEW_SQL = f"""
SELECT site_id, hour, plan, down_q, up_q, meets_plan, near
FROM ({WORKDAY_SCORECARD_SQL}) ORDER BY site_id, hour LIMIT 14
"""


def score(cells_source: DataFrame, profile_source: DataFrame, day_type: str) -> DataFrame:
    """Scorecard of principal tests of one day type, profiles from another frame."""
    cells = prepare.select_tests(cells_source, source=PRINCIPAL, day_type=day_type)
    quantiles = scorecard.adaptive_quantiles(cells, ["site_id", "hour"])
    return scorecard.score_cells(quantiles, profile.latest_profile(profile_source))


def workday_scorecard_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    window = session.cut_lineage(recent(spark, data_dir, WINDOW_DAYS), "window")
    return score(window, window, WORKDAY)


def weekend_scorecard_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend cells come from 28 days; profiles still from the 14-day window."""
    month = session.cut_lineage(recent(spark, data_dir, WEEKEND_WINDOW_DAYS), "month")
    last = prepare.last_test_date(tables(spark, data_dir).speed_tests)
    return score(month, prepare.trailing_window(month, last, WINDOW_DAYS), WEEKEND)


def publish(df: DataFrame, name: str, out_dir: str | None = None, run_date: date | None = None) -> DataFrame:
    """Store ``df`` once, write it as a date-stamped ``;`` file, return the stored copy."""
    spark = df.sparkSession
    stored = session.cut_lineage(df)
    out_dir = out_dir or session.scratch_path(spark, "reports")
    sinks.write_scorecard(stored, out_dir, name, run_date or date.today())
    return stored


def workday_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each site and working-day hour of the last 14 days; write the file."""
    return publish(workday_scorecard_frame(spark, data_dir), "scorecard_hab")


def weekend_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each site and weekend hour of the last 28 days; write the file."""
    return publish(weekend_scorecard_frame(spark, data_dir), "scorecard_fds")


def workday_site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and plan, working-day hours met and failed, with health."""
    summary = scorecard.site_summary(workday_scorecard_frame(spark, data_dir))
    return publish(summary, "site_summary_hab")


def weekend_site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and plan, weekend hours met and failed, with health."""
    summary = scorecard.site_summary(weekend_scorecard_frame(spark, data_dir))
    return publish(summary, "site_summary_fds")


def scorecard_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 14 working-day scorecard rows by site and hour."""
    return scorecard.scorecard_preview(workday_scorecard_frame(spark, data_dir))


def latest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recent site's plan and limits from its last row in extract order."""
    return profile.latest_profile(recent(spark, data_dir, WINDOW_DAYS))


