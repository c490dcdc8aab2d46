"""What speeds to expect: forecasts per site and hour, how good they are, and how speeds moved week by week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkaudit import session
from linkaudit.config import WINDOW_DAYS
from linkaudit.functions.speed import nan_to_null
from linkaudit.operators import forecast, prepare, profile, speed_sketches
from linkaudit.plans.cleaning import EXTRACT_HISTORY_SQL
from linkaudit.plans.common import history, tables

ROLLING_DAYS = 7

# Forecasts made {back} days before the extract's last date.
_EXPECTED_SQL = """
SELECT half_life, site_id, hour, coalesce(days, 0) AS days, level,
       level * coalesce((w * own + 5 * coalesce(fleet, 1)) / (w + 5), fleet, 1) AS expected
FROM (
  SELECT *, sum(own * w / (w + 5)) OVER p / sum(w / (w + 5)) OVER p AS fleet
  FROM (
    SELECT l.half_life, l.site_id, r.hour::INT AS hour, days, level, CASE WHEN level > 0 THEN s / w / level END AS own,
           CASE WHEN level > 0 THEN w END AS w
    FROM (SELECT half_life, site_id, sum(s) / sum(w) AS level FROM cells{back} GROUP BY ALL) l
    CROSS JOIN range(6, 21) r(hour)
    LEFT JOIN cells{back} c ON c.half_life = l.half_life AND c.site_id = l.site_id AND c.hour = r.hour
  ) WINDOW p AS (PARTITION BY half_life, hour)
)
"""
_CELLS_SQL = """
cells{back} AS (
  SELECT half_life, site_id, hour, count(*) AS days, sum(w) AS w, sum(w * speed) AS s
  FROM (SELECT v.*, half_life, pow(0.5, date_diff('day', test_date, last_date - {back}) / half_life) AS w
        FROM v, last, (SELECT unnest([3, 7, 14, 28, 'inf'::DOUBLE]) AS half_life)
        WHERE test_date < last_date - {back})
  GROUP BY ALL
)"""
_SPEEDS_SQL = f"""
WITH v AS (
  SELECT site_id, hour, test_date, avg(down_kbps) AS speed FROM ({EXTRACT_HISTORY_SQL})
  WHERE status = 'E' AND down_kbps IS NOT NULL GROUP BY ALL
), last AS (SELECT max(CAST(test_time AS DATE)) AS last_date FROM speed_tests),
{_CELLS_SQL.format(back=14)}, {_CELLS_SQL.format(back=0)}, errors AS (
  SELECT half_life, count(*) AS sites, sum(n)::BIGINT AS hours, avg(error) AS error, avg(level_error) AS level_error
  FROM (SELECT half_life, site_id, count(*) AS n, avg(abs(speed - expected)) AS error, avg(abs(speed - level)) AS level_error
        FROM v JOIN ({_EXPECTED_SQL.format(back=14)}) USING (site_id, hour), last
        WHERE test_date >= last_date - 14 AND test_date < last_date GROUP BY ALL)
  GROUP BY half_life
)
"""

SPEED_FORECAST_ACCURACY_SQL = f"{_SPEEDS_SQL} SELECT * FROM errors"

SITE_SPEED_FORECAST_SQL = f"""
{_SPEEDS_SQL}, contract AS (
  SELECT site_id, arg_max_null(CASE WHEN NOT isnan(down_limit) THEN down_limit END, (test_time, seq)) AS down_limit
  FROM speed_tests GROUP BY site_id
)
SELECT site_id, hour, days, expected, down_limit, expected < down_limit AS below_contract
FROM ({_EXPECTED_SQL.format(back=0)}) JOIN contract USING (site_id)
WHERE half_life = (SELECT half_life FROM errors ORDER BY error, half_life LIMIT 1)
"""


def _speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return session.cut_lineage(forecast.hourly_speeds(history(spark, data_dir)), "hourly-speeds")


def speed_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far two-week forecasts would have been off over the last two weeks, for several ways to weigh older days."""
    first, last = prepare.window_bounds(prepare.last_test_date(tables(spark, data_dir).speed_tests), WINDOW_DAYS)
    return forecast.forecast_errors(_speeds(spark, data_dir), first, last, list(forecast.HALF_LIVES))


def site_speed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The download speed to expect at each site and hour in the next two weeks, and whether it falls short of the contract.

    Older days are weighed as would have worked best over the last two weeks.
    The extract's last date is an incomplete day and is left out.
    """
    tests = tables(spark, data_dir).speed_tests
    first, last = prepare.window_bounds(prepare.last_test_date(tests), WINDOW_DAYS)
    speeds = _speeds(spark, data_dir)
    best = forecast.forecast_errors(speeds, first, last, list(forecast.HALF_LIVES)).orderBy("error", "half_life").first()
    half_life = best.half_life if best else forecast.HALF_LIVES[-1]
    dated = tests.select("site_id", nan_to_null("down_limit").alias("down_limit"), F.struct("test_time", "seq").alias("at"))
    contract = profile.latest_attributes(dated, ["down_limit"], order="at")
    below = (F.col("expected") < F.col("down_limit")).alias("below_contract")
    return forecast.expected_speeds(speeds, last, [half_life]).join(contract, "site_id").select(
        "site_id", "hour", "days", "expected", "down_limit", below
    )


def rolling_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plan and date, slow, typical and fast download speeds of the week that ends with it.

    Each test is read once, into its day's sketch; the weeks merge sketches.
    """
    sketches = session.cut_lineage(speed_sketches.daily_sketches(history(spark, data_dir)), "speed-sketches")
    return speed_sketches.rolling_quantiles(sketches, ROLLING_DAYS)
