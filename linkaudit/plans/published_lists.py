"""Jobs over the published hour lists: exports, crosstabs, checks, backtests."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkaudit import session
from linkaudit.config import PRODUCTION, WEEKEND, WORKDAY
from linkaudit.functions.dates import is_weekend
from linkaudit.operators import evaluate, prepare, profile, published, repair, stats
from linkaudit.plans.common import history, recent, tables
from linkaudit.plans.cleaning import EXTRACT_HISTORY_SQL, RECENT_TESTS_SQL
from linkaudit.plans.statistics import SITE_HOUR_STATS_SQL
from linkaudit.sources import sinks

log = logging.getLogger(__name__)

BEAM_CAP = PRODUCTION.beam_cap
DEFAULT_AS_OF = date(2026, 11, 2)

# Reference SQL (DuckDB) of the rows of each day type's latest list.
CURRENT_LISTS_SQL = """
SELECT p.* FROM published_schedule p
JOIN (SELECT day_type, max(published_at) AS m FROM published_schedule GROUP BY day_type) l
  ON p.day_type = l.day_type AND p.published_at = l.m
"""

SCHEDULE_DUPLICATE_SLOTS_SQL = f"""
WITH cur AS ({CURRENT_LISTS_SQL}),
per AS (SELECT day_type, hour, site_id, count(*) AS c FROM cur GROUP BY ALL)
SELECT day_type, hour, CAST(sum(c) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE c >= 2) AS BIGINT) AS repeated_sites
FROM per GROUP BY day_type, hour
"""


CURRENT_SCHEDULE_EXPORT_SQL = f"""
SELECT day_type, site_id, plan, hour FROM ({CURRENT_LISTS_SQL}) ORDER BY day_type, hour, site_id
"""

SCHEDULE_MATCH_SQL = f"""
SELECT seq, site_id, plan, test_date, hour, status, down_kbps, up_kbps, meets_plan, meets_up, meets_down, day_type
FROM ({EXTRACT_HISTORY_SQL}) h
WHERE EXISTS (SELECT 1 FROM ({CURRENT_LISTS_SQL}) c
              WHERE c.day_type = h.day_type AND c.site_id = h.site_id AND c.hour = h.hour)
"""

_SCENARIOS = f"""
SELECT 'fleet' AS scenario, * FROM ({EXTRACT_HISTORY_SQL})
UNION ALL
SELECT 'schedule', * FROM ({EXTRACT_HISTORY_SQL}) h
WHERE EXISTS (SELECT 1 FROM ({CURRENT_LISTS_SQL}) c
              WHERE c.day_type = h.day_type AND c.site_id = h.site_id AND c.hour = h.hour)
"""

SCHEDULE_BACKTEST_SQL = f"""
SELECT scenario, count(DISTINCT site_id) AS sites, count(*) AS tests,
  (count(*) FILTER (WHERE status = 'E'))::DOUBLE / count(*) AS success_share,
  (count(*) FILTER (WHERE source = 'principal'))::DOUBLE / count(*) AS principal_share,
  (count(*) FILTER (WHERE status = 'E' AND meets_plan = 'SI'))::DOUBLE / count(*) FILTER (WHERE status = 'E')
    AS plan_pass_share,
  (count(*) FILTER (WHERE status = 'E' AND meets_up = 'SI'))::DOUBLE / count(*) FILTER (WHERE status = 'E')
    AS up_pass_share,
  (count(*) FILTER (WHERE status = 'E' AND meets_down = 'SI'))::DOUBLE / count(*) FILTER (WHERE status = 'E')
    AS down_pass_share
FROM ({_SCENARIOS}) GROUP BY scenario
"""

SCHEDULE_SLOT_COMPLIANCE_SQL = f"""
WITH p AS (
  SELECT scenario, plan, hour, quantile_cont(down_kbps, 0.05) AS down_p05, quantile_cont(up_kbps, 0.05) AS up_p05
  FROM ({_SCENARIOS}) WHERE status = 'E' AND plan IS NOT NULL GROUP BY ALL
)
SELECT p.scenario, p.plan, p.hour, p.down_p05, p.up_p05,
       (CASE WHEN p.down_p05 >= l.down_limit THEN 1 ELSE 0 END)::INT AS down_ok,
       (CASE WHEN p.up_p05 >= l.up_limit THEN 1 ELSE 0 END)::INT AS up_ok
FROM p LEFT JOIN plan_limits l ON p.plan = l.plan
"""

SCHEDULE_SLOTS_MET_SQL = f"""
SELECT scenario, plan, sum(down_ok)::BIGINT AS down_hours, sum(up_ok)::BIGINT AS up_hours, count(*) AS hours
FROM ({SCHEDULE_SLOT_COMPLIANCE_SQL}) GROUP BY ALL
"""

_LAST_BEAM = f"SELECT site_id, arg_max_null(beam, seq) AS beam FROM ({RECENT_TESTS_SQL}) GROUP BY site_id"

BEAM_OVERLOAD_SQL = f"""
SELECT c.day_type, c.hour, b.beam, count(*) AS sites, count(*) - 18 AS excess
FROM ({CURRENT_LISTS_SQL}) c JOIN ({_LAST_BEAM}) b USING (site_id)
WHERE b.beam IS NOT NULL AND b.beam <> -1
GROUP BY ALL HAVING count(*) > 18
"""

SCHEDULE_CROSSTAB_SQL = f"""
WITH x AS (
  SELECT c.day_type, CAST(c.hour AS VARCHAR) AS h, coalesce(CAST(b.beam AS VARCHAR), 'none') AS b
  FROM ({CURRENT_LISTS_SQL}) c LEFT JOIN ({_LAST_BEAM}) b USING (site_id)
)
SELECT day_type, h AS hour_label, b AS beam_label, count(*) AS rows FROM x GROUP BY ALL
UNION ALL SELECT day_type, h, 'Total', count(*) FROM x GROUP BY day_type, h
UNION ALL SELECT day_type, 'Total', b, count(*) FROM x GROUP BY day_type, b
UNION ALL SELECT day_type, 'Total', 'Total', count(*) FROM x GROUP BY day_type
"""

GOOD_BAD_TABLE_SQL = f"""
WITH hl AS (
  SELECT day_type, site_id,
    CASE WHEN count(*) FILTER (WHERE meets_plan IN ('SI', 'NO')) = 0 THEN 'CRITICO'
         WHEN count(*) FILTER (WHERE meets_plan = 'NO') = 0 THEN 'BUENO'
         WHEN count(*) FILTER (WHERE meets_plan = 'SI') = 0 THEN 'CRITICO'
         ELSE 'REGULAR' END AS health
  FROM ({RECENT_TESTS_SQL}) WHERE status = 'E' GROUP BY ALL
), x AS (
  SELECT c.day_type, c.hour, coalesce(hl.health, 'CRITICO') AS health
  FROM ({CURRENT_LISTS_SQL}) c LEFT JOIN hl USING (day_type, site_id)
)
SELECT day_type, CAST(hour AS VARCHAR) AS hour_label, count(*) FILTER (WHERE health <> 'CRITICO') AS good,
       count(*) FILTER (WHERE health = 'CRITICO') AS bad, count(*) AS total FROM x GROUP BY day_type, hour
UNION ALL
SELECT day_type, 'Total', count(*) FILTER (WHERE health <> 'CRITICO'), count(*) FILTER (WHERE health = 'CRITICO'),
       count(*) FROM x GROUP BY day_type
"""

MARGIN_FLOOR_BY_HOUR_SQL = f"""
WITH st AS ({SITE_HOUR_STATS_SQL}),
cur AS ({CURRENT_LISTS_SQL}),
j AS (SELECT cur.row_id, cur.day_type, cur.hour, st.margin, st.site_id AS found
      FROM cur LEFT JOIN st ON st.day_type = cur.day_type AND st.site_id = cur.site_id AND st.hour = cur.hour),
r AS (SELECT day_type, hour, row_id, count(found) AS f FROM j GROUP BY ALL)
SELECT p.day_type, p.hour, p.margin_p05, q.rows, q.with_stats FROM
  (SELECT day_type, hour, quantile_cont(margin, 0.05) AS margin_p05 FROM j GROUP BY ALL) p
  JOIN (SELECT day_type, hour, count(*) AS rows, count(*) FILTER (WHERE f > 0) AS with_stats FROM r GROUP BY ALL) q
  USING (day_type, hour)
"""

SCHEDULE_FRESHNESS_SQL = """
WITH h AS (SELECT DISTINCT make_date(year, month, day) AS d FROM holiday_calendar),
t AS (SELECT CASE WHEN isodow(DATE '2026-11-02') >= 6 OR DATE '2026-11-02' IN (SELECT d FROM h)
                  THEN 'fds' ELSE 'hab' END AS as_of_type)
SELECT day_type, max(published_at) AS last_written, day_type = t.as_of_type AS for_as_of,
       day_type = t.as_of_type AND CAST(max(published_at) AS DATE) <> DATE '2026-11-02' AS stale
FROM published_schedule, t GROUP BY day_type, t.as_of_type
"""


def _lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return published.current_lists(tables(spark, data_dir).published_schedule)


def _beams(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.site_attributes(recent(spark, data_dir))


def current_schedule_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Republish the latest list of each day type as ``ID;BANDA;HORA`` files."""
    export = published.schedule_export(_lists(spark, data_dir))
    sinks.write_schedule(export, out_dir or session.scratch_path(spark, "published"))
    return export


def schedule_duplicate_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day type and hour of the latest lists, sites named more than once."""
    return published.duplicate_slots(_lists(spark, data_dir))


def beam_overload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beam-hours of the latest lists above 18 sites."""
    return repair.beam_overload(_lists(spark, data_dir), _beams(spark, data_dir), BEAM_CAP)


def schedule_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour x beam counts of the latest lists with totals."""
    return published.schedule_crosstab(_lists(spark, data_dir), _beams(spark, data_dir))


def good_bad_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day type and hour, listed sites in good or bad health."""
    health = published.day_type_health(recent(spark, data_dir))
    return published.good_bad_table(_lists(spark, data_dir), health)


def schedule_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """History tests that fall into the latest lists' site-hours."""
    matched = evaluate.match_schedule(history(spark, data_dir), _lists(spark, data_dir))
    return matched.select(
        "seq", "site_id", "plan", "test_date", "hour", "status", "down_kbps", "up_kbps",
        "meets_plan", "meets_up", "meets_down", "day_type",
    )


def _scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows tagged 'fleet', plus the listed ones tagged 'schedule'."""
    return evaluate.scenarios(history(spark, data_dir), {"schedule": _lists(spark, data_dir)})


def schedule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compliance indicators of the latest lists beside the whole fleet."""
    return evaluate.backtest_indicators(_scenarios(spark, data_dir), ["scenario"])


def schedule_slot_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scenario, plan and hour: do the 5th-percentile speeds meet the plan?"""
    limits = tables(spark, data_dir).plan_limits
    return evaluate.slot_compliance(_scenarios(spark, data_dir), limits, ["scenario"])


def schedule_slots_met(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scenario and plan, hours whose 5th-percentile speeds meet the limits."""
    return evaluate.slots_met(schedule_slot_compliance(spark, data_dir), ["scenario"])


def margin_floor_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day type and hour, 5th percentile of the listed sites' median margins."""
    window = session.cut_lineage(recent(spark, data_dir), "window")  # counts and medians both read it
    site_stats = stats.site_hour_stats(window, ["day_type", "plan", "phase"])
    return evaluate.margin_floor_by_hour(_lists(spark, data_dir), site_stats)


def freshness(published_lists: DataFrame, calendar: DataFrame, as_of: date) -> DataFrame:
    """Per day type: last write, whether it serves ``as_of``, and staleness."""
    as_of_col = F.lit(as_of)
    hol = prepare.holiday_dates(calendar).where(F.col("holiday_date") == as_of_col)
    is_holiday = hol.select(F.count(F.lit(1)) > 0).scalar()
    as_of_type = F.when(is_weekend(as_of_col) | is_holiday, F.lit(WEEKEND)).otherwise(F.lit(WORKDAY))
    last = published_lists.groupBy("day_type").agg(F.max("published_at").alias("last_written"))
    for_as_of = (F.col("day_type") == as_of_type).alias("for_as_of")
    return last.select("day_type", "last_written", for_as_of).withColumn(
        "stale", F.col("for_as_of") & (F.to_date("last_written") != as_of_col)
    )


def schedule_freshness(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Flag the list for ``as_of``'s day type when it was not written that day.

    Stale rows are also raised as warnings; the table has one row per day
    type, so collecting them is bounded.
    """
    t = tables(spark, data_dir)
    result = session.cut_lineage(freshness(t.published_schedule, t.holiday_calendar, as_of))
    for row in result.where("stale").collect():
        log.warning("hour list for %s was last written %s, not on %s", row.day_type, row.last_written, as_of)
    return result


