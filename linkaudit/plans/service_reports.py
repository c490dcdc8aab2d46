"""Service reports: outages and their repair, speed shifts, compliance of regions and fleet, and how hour lists were carried out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkaudit.operators import evaluate, prepare, published, service, shared_outages, shifts
from linkaudit.plans.cleaning import EXTRACT_HISTORY_SQL
from linkaudit.plans.common import history, tables
from linkaudit.plans.published_lists import CURRENT_LISTS_SQL

SITE_OUTAGES_SQL = f"""
WITH d AS (
  SELECT site_id, test_date, count(*) AS tests, count(*) FILTER (WHERE status = 'E') > 0 AS up
  FROM ({EXTRACT_HISTORY_SQL}) GROUP BY site_id, test_date
), r AS (
  SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY test_date)
            - row_number() OVER (PARTITION BY site_id, up ORDER BY test_date) AS run
  FROM d
), o AS (
  SELECT site_id, min(test_date) AS first_day, max(test_date) AS last_day, count(*) AS down_days,
         sum(tests)::BIGINT AS tests
  FROM r WHERE NOT up GROUP BY site_id, run
)
SELECT o.*,
       (SELECT max(d.test_date) FROM d WHERE d.site_id = o.site_id AND d.up AND d.test_date < o.first_day)
         AS last_success,
       NOT EXISTS (SELECT 1 FROM d WHERE d.site_id = o.site_id AND d.test_date > o.last_day) AS still_open
FROM o
"""

STATE_MONTHLY_COMPLIANCE_SQL = f"""
WITH s AS (
  SELECT site_id, state FROM site_register
  QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY register_id DESC) = 1
), t AS (
  SELECT date_trunc('month', test_date)::DATE AS month, s.state, h.*
  FROM ({EXTRACT_HISTORY_SQL}) h LEFT JOIN s USING (site_id)
), per AS (
  SELECT month, state, count(*) FILTER (WHERE met = 0) AS critical_sites FROM (
    SELECT month, state, site_id, count(*) FILTER (WHERE status = 'E' AND meets_plan = 'SI') AS met
    FROM t GROUP BY ALL
  ) GROUP BY ALL
), m AS (
  SELECT month, state, count(DISTINCT site_id) AS sites, count(*) AS tests,
         (count(*) FILTER (WHERE status = 'E'))::DOUBLE / count(*) AS success_share,
         (count(*) FILTER (WHERE status = 'E' AND meets_plan = 'SI'))::DOUBLE
           / nullif(count(*) FILTER (WHERE status = 'E' AND meets_plan IN ('SI', 'NO')), 0) AS pass_share
  FROM t GROUP BY ALL
)
SELECT m.*, per.critical_sites
FROM m JOIN per ON m.month = per.month AND m.state IS NOT DISTINCT FROM per.state
"""

SCHEDULE_EXECUTION_SQL = f"""
WITH l AS (SELECT DISTINCT day_type, published_at, site_id, hour FROM published_schedule),
h AS (
  SELECT h.*, (SELECT max(p.published_at) FROM published_schedule p
               WHERE p.day_type = h.day_type AND CAST(p.published_at AS DATE) <= h.test_date) AS published_at
  FROM ({EXTRACT_HISTORY_SQL}) h
  WHERE test_date < (SELECT max(CAST(test_time AS DATE)) FROM speed_tests)
), j AS (
  SELECT h.*, l.site_id IS NOT NULL AS listed
  FROM h LEFT JOIN l ON l.day_type = h.day_type AND l.published_at = h.published_at
                    AND l.site_id = h.site_id AND l.hour = h.hour
  WHERE h.published_at IS NOT NULL
), g AS (
  SELECT day_type, published_at, count(DISTINCT test_date) AS days,
         count(DISTINCT (site_id, hour, test_date)) FILTER (WHERE listed) AS tested,
         count(DISTINCT (site_id, hour, test_date)) FILTER (WHERE listed AND status = 'E') AS succeeded,
         count(*) FILTER (WHERE listed AND status = 'E' AND meets_plan = 'SI') AS yes,
         count(*) FILTER (WHERE listed AND status = 'E' AND meets_plan IN ('SI', 'NO')) AS judged,
         count(*) FILTER (WHERE status = 'E' AND meets_plan = 'SI') AS fleet_yes,
         count(*) FILTER (WHERE status = 'E' AND meets_plan IN ('SI', 'NO')) AS fleet_judged
  FROM j GROUP BY ALL
), n AS (SELECT day_type, published_at, count(*) AS slots FROM l GROUP BY ALL)
SELECT n.day_type, n.published_at, coalesce(days, 0) AS days, slots * coalesce(days, 0) AS planned,
       coalesce(tested, 0) AS tested, coalesce(succeeded, 0) AS succeeded,
       tested::DOUBLE / nullif(slots * days, 0) AS coverage,
       yes::DOUBLE / nullif(judged, 0) AS pass_share, fleet_yes::DOUBLE / nullif(fleet_judged, 0) AS fleet_pass_share
FROM n LEFT JOIN g USING (day_type, published_at)
"""

OUTAGE_REPAIR_TIMES_SQL = f"""
WITH s AS (
  SELECT site_id, state FROM site_register
  QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY register_id DESC) = 1
), h AS (
  SELECT DISTINCT site_id, test_date FROM ({EXTRACT_HISTORY_SQL})
), o AS (
  SELECT s.state, still_open,
         date_diff('day', first_day, CASE WHEN still_open THEN last_day ELSE (
           SELECT min(h.test_date) FROM h WHERE h.site_id = o.site_id AND h.test_date > o.last_day) END) AS days
  FROM ({SITE_OUTAGES_SQL}) o LEFT JOIN s USING (site_id)
), d AS (
  SELECT state, days, count(*) FILTER (WHERE NOT still_open) AS repaired,
         sum(count(*)) OVER (PARTITION BY state ORDER BY days DESC)::BIGINT AS at_risk
  FROM o GROUP BY state, days
), p AS (
  SELECT *, list(1 - repaired / at_risk) OVER (PARTITION BY state ORDER BY days) AS parts FROM d
)
SELECT state, days::INT AS days, at_risk, repaired, list_product(parts) AS still_down FROM p WHERE repaired > 0
"""

FLEET_COMPLIANCE_ESTIMATE_SQL = f"""
WITH j AS (
  SELECT h.*, EXISTS (SELECT 1 FROM ({CURRENT_LISTS_SQL}) l
                      WHERE l.day_type = h.day_type AND l.site_id = h.site_id AND l.hour = h.hour) AS listed
  FROM ({EXTRACT_HISTORY_SQL}) h WHERE status = 'E' AND meets_plan IN ('SI', 'NO')
), t AS (
  SELECT day_type, site_id, hour, listed, meets_plan, 'all' AS plan FROM j
  UNION ALL SELECT day_type, site_id, hour, listed, meets_plan, plan FROM j WHERE plan IS NOT NULL
), c AS (
  SELECT day_type, plan, site_id, hour, listed, avg((meets_plan = 'SI')::INT) AS share,
         count(*) FILTER (WHERE meets_plan = 'SI') AS yes, count(*) AS tests
  FROM t GROUP BY ALL
), s AS (
  SELECT day_type, plan, site_id, avg(share) FILTER (WHERE listed) AS share, avg(share) AS fleet,
         sum(yes) FILTER (WHERE listed) AS yes, sum(tests) FILTER (WHERE listed) AS tests
  FROM c GROUP BY ALL
)
SELECT day_type, plan, count(share) AS sites, avg(share) AS estimate,
       CASE WHEN count(share) > 1 THEN 1.96 * stddev_samp(share) / sqrt(count(share)) END AS margin,
       sum(yes)::DOUBLE / sum(tests) AS scheduled_share, avg(fleet) AS fleet_share
FROM s GROUP BY day_type, plan HAVING count(share) > 0
"""

SITE_SPEED_SHIFTS_SQL = f"""
WITH d AS (
  SELECT site_id, test_date, median(down_kbps / down_limit) AS v
  FROM ({EXTRACT_HISTORY_SQL}) WHERE status = 'E' AND down_kbps IS NOT NULL AND down_limit > 0 GROUP BY ALL
), n AS (
  SELECT site_id, count(*) AS days, var_pop(v) * count(*) AS total FROM d GROUP BY site_id
), p AS (
  SELECT a.site_id, a.test_date AS shift_date,
         avg(b.v) FILTER (WHERE b.test_date < a.test_date) AS before, avg(b.v) FILTER (WHERE b.test_date >= a.test_date) AS after,
         var_pop(b.v) FILTER (WHERE b.test_date < a.test_date) * count(*) FILTER (WHERE b.test_date < a.test_date)
           + var_pop(b.v) FILTER (WHERE b.test_date >= a.test_date) * count(*) FILTER (WHERE b.test_date >= a.test_date) AS w
  FROM d a JOIN d b USING (site_id) GROUP BY ALL
  HAVING count(*) FILTER (WHERE b.test_date < a.test_date) >= 7 AND count(*) FILTER (WHERE b.test_date >= a.test_date) >= 7
), s AS (
  SELECT site_id, shift_date, before, after, days, CASE WHEN w > 0 THEN (total - w) / (w / (days - 2)) END AS strength
  FROM p JOIN n USING (site_id) QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY w, shift_date) = 1
)
SELECT *, strength >= 12 AS lasting FROM s
"""

SHARED_OUTAGE_DAYS_SQL = f"""
WITH s AS (
  SELECT site_id, state FROM site_register
  QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY register_id DESC) = 1
), d AS (
  SELECT site_id, test_date, count(*) FILTER (WHERE status = 'E') = 0 AS is_down,
         max(beam) FILTER (WHERE beam <> -1) AS beam
  FROM ({EXTRACT_HISTORY_SQL}) WHERE test_date < (SELECT max(CAST(test_time AS DATE)) FROM speed_tests) GROUP BY ALL
), g AS (
  SELECT 'fleet' AS dimension, 'all' AS value, test_date, is_down FROM d
  UNION ALL SELECT 'beam', beam::VARCHAR, test_date, is_down FROM d WHERE beam IS NOT NULL
  UNION ALL SELECT 'state', state, test_date, is_down FROM d JOIN s USING (site_id) WHERE state IS NOT NULL
), c AS (
  SELECT dimension, value, test_date, count(*) AS sites, count(*) FILTER (WHERE is_down) AS down FROM g GROUP BY ALL
), r AS (
  SELECT a.*, (coalesce(sum(b.down), 0) + 1) / (coalesce(sum(b.sites), 0) + 2) AS rate
  FROM c a LEFT JOIN c b ON a.dimension = b.dimension AND a.value = b.value AND a.test_date <> b.test_date GROUP BY ALL
), e AS (SELECT *, sites * rate AS expected FROM r), z AS (
  SELECT *, CASE WHEN down > expected THEN exp(down - expected) * pow(expected / down, down) ELSE 1 END AS chance FROM e
)
SELECT dimension, value, test_date, sites, down, expected, chance, down > 1 AND chance < 1e-4 AS shared FROM z
"""


def site_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells in which every test of a site failed, and whether they are still open, for the repair crews."""
    return service.site_outages(history(spark, data_dir))


def state_monthly_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and administrative region: sites tested, shares of tests that ran and met the plan, critical sites."""
    return service.state_monthly_compliance(history(spark, data_dir), tables(spark, data_dir).site_register)


def schedule_execution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each published hour list was tested while in force, and its compliance beside the fleet's.

    The extract's last date is an incomplete day and is left out.
    """
    t = tables(spark, data_dir)
    _, last = prepare.window_bounds(prepare.last_test_date(t.speed_tests))
    return service.schedule_execution(history(spark, data_dir), t.published_schedule, last)


def outage_repair_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, how long sites stay down before they work again; outages still open count for as long as they were watched."""
    return service.outage_repair_times(history(spark, data_dir), tables(spark, data_dir).site_register)


def fleet_compliance_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole fleet's compliance, with a margin of error, from the tests of the current hour lists alone.

    The lists favour good sites, so their plain pass share is too high; it is
    reported beside the estimate, and so is what all tests say.
    """
    lists = published.current_lists(tables(spark, data_dir).published_schedule)
    return evaluate.fleet_compliance(history(spark, data_dir), lists)


def site_speed_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date from which each site became slower or faster against its contract, and whether the change lasts."""
    return shifts.speed_shifts(shifts.daily_ratios(history(spark, data_dir)))


def shared_outage_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, how many sites of the fleet, each beam and each region were down, and whether so many point to one cause.

    The extract's last date is an incomplete day, on which few tests make a site look down, and is left out.
    """
    t = tables(spark, data_dir)
    _, last = prepare.window_bounds(prepare.last_test_date(t.speed_tests))
    complete = history(spark, data_dir).where(F.col("test_date") < F.lit(last))
    return shared_outages.shared_outages(complete, t.site_register)
