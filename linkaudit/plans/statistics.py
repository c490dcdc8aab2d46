"""Jobs over the recent window: descriptive shares and site-hour statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkaudit import session
from linkaudit.config import PRODUCTION
from linkaudit.operators import describe, profile, quotas, ranking, stats
from linkaudit.plans.cleaning import RECENT_TESTS_SQL
from linkaudit.plans.common import recent, tables
from linkaudit.sources import sinks

KEYS = ["day_type", *PRODUCTION.strata]

# Reference SQL (DuckDB) of the queries below, over the raw tables.
SITE_HOUR_STATS_SQL = f"""
SELECT day_type, plan, phase, site_id, hour,
       median(((up_kbps - up_limit) + (down_kbps - down_limit)) / 2) AS margin,
       count(*) AS n,
       CASE WHEN count(*) FILTER (WHERE meets_plan IN ('SI', 'NO')) > 0 THEN
         (count(*) FILTER (WHERE meets_plan = 'SI'))::DOUBLE
         / count(*) FILTER (WHERE meets_plan IN ('SI', 'NO')) END AS pass_rate
FROM ({RECENT_TESTS_SQL})
WHERE status = 'E' AND plan IS NOT NULL AND phase IS NOT NULL
GROUP BY day_type, plan, phase, site_id, hour
"""

SITE_PASS_RATES_SQL = f"""
WITH c AS (
  SELECT day_type, plan, phase, site_id,
         count(*) FILTER (WHERE meets_plan = 'SI') AS passes,
         count(*) FILTER (WHERE meets_plan = 'NO') AS fails
  FROM ({RECENT_TESTS_SQL})
  WHERE status = 'E' AND plan IS NOT NULL AND phase IS NOT NULL
  GROUP BY ALL
)
SELECT *, CASE WHEN passes + fails > 0 THEN passes::DOUBLE / (passes + fails) END AS pass_rate,
       CASE WHEN passes + fails > 0 AND fails = 0 THEN 'BUENO'
            WHEN passes = 0 THEN 'CRITICO' ELSE 'REGULAR' END AS health
FROM c
"""

BEST_HOURS_SQL = f"""
SELECT day_type, plan, phase, site_id, hour, margin, n FROM (
  SELECT *, row_number() OVER (PARTITION BY day_type, plan, phase, site_id
                               ORDER BY margin DESC NULLS LAST, n DESC, hour) AS r
  FROM ({SITE_HOUR_STATS_SQL})) WHERE r = 1
"""

NEXT_BEST_REGRET_SQL = f"""
WITH o AS (
  SELECT *, row_number() OVER w AS rank, lead(hour) OVER w AS next_hour,
         lead(margin) OVER w AS next_margin, lead(n) OVER w AS next_n
  FROM ({SITE_HOUR_STATS_SQL})
  WINDOW w AS (PARTITION BY day_type, plan, phase, site_id ORDER BY margin DESC NULLS LAST, n DESC, hour)
)
SELECT day_type, plan, phase, site_id, rank::INT AS rank, hour, margin, n, next_hour, next_margin, next_n,
       margin - next_margin AS regret
FROM o
"""

LOW_SITES_SQL = f"""
SELECT day_type, plan, phase, site_id, hour, margin FROM ({BEST_HOURS_SQL}) WHERE margin < 0
"""

RELIABLE_SITE_HOURS_SQL = f"""
SELECT day_type, plan, phase, site_id, hour, margin, n FROM ({SITE_HOUR_STATS_SQL})
WHERE pass_rate = 1 AND n >= 3
"""

ZERO_MARGIN_SITES_SQL = f"""
WITH h AS (
  SELECT day_type, site_id, hour, median(((up_kbps - up_limit) + (down_kbps - down_limit)) / 2) AS m
  FROM ({RECENT_TESTS_SQL}) WHERE status = 'E' GROUP BY ALL
)
SELECT day_type, site_id FROM h GROUP BY ALL HAVING max(m) = 0
"""

RANKED_SITES_SQL = f"""
SELECT day_type, plan, phase, site_id, pass_rate, passes,
       row_number() OVER (PARTITION BY day_type, plan, phase
                          ORDER BY pass_rate DESC NULLS LAST, passes DESC, site_id)::INT AS rank
FROM ({SITE_PASS_RATES_SQL})
"""

MULTI_STRATUM_SITES_SQL = f"""
SELECT site_id, count(DISTINCT (plan, phase)) AS strata, list_sort(list(DISTINCT plan)) AS plans
FROM ({RECENT_TESTS_SQL}) WHERE plan IS NOT NULL AND phase IS NOT NULL
GROUP BY site_id HAVING count(DISTINCT (plan, phase)) >= 2
"""

STRATUM_QUOTAS_SQL = f"""
WITH s AS (
  SELECT plan, phase, count(DISTINCT site_id) AS sites
  FROM ({RECENT_TESTS_SQL}) WHERE plan IS NOT NULL AND phase IS NOT NULL GROUP BY ALL
), q AS (
  SELECT *, (sites * 3 + 9) // 10 AS quota,
         row_number() OVER (ORDER BY sites DESC, plan, phase) AS r FROM s
), t AS (SELECT (count(DISTINCT site_id) * 3 + 9) // 10 AS target FROM speed_tests)
SELECT plan, phase, sites, quota::BIGINT AS quota,
       (CASE WHEN r = 1 THEN quota + t.target - sum(quota) OVER () ELSE quota END)::BIGINT AS adjusted_quota,
       ((sites + 14) // 15)::BIGINT AS minimum
FROM q, t
"""

QUOTA_CHECK_SQL = f"""
WITH q AS ({STRATUM_QUOTAS_SQL}),
t AS (SELECT (count(DISTINCT site_id) * 3 + 9) // 10 AS target FROM speed_tests)
SELECT t.target::BIGINT AS target, sum(quota)::BIGINT AS quota_sum, (t.target - sum(quota))::BIGINT AS gap_before,
       sum(adjusted_quota)::BIGINT AS adjusted_sum, (t.target - sum(adjusted_quota))::BIGINT AS gap_after,
       count(*)::BIGINT AS strata, (count(*) FILTER (WHERE adjusted_quota < minimum))::BIGINT AS short_strata
FROM q, t GROUP BY t.target
"""

BY_PLAN_QUOTAS_SQL = f"""
WITH s AS (
  SELECT plan, count(DISTINCT site_id) AS sites
  FROM ({RECENT_TESTS_SQL}) WHERE plan IS NOT NULL GROUP BY ALL
), q AS (SELECT *, sites // 10 + 1 AS quota, row_number() OVER (ORDER BY sites DESC, plan) AS r FROM s),
t AS (SELECT count(DISTINCT site_id) // 10 + 1 AS target FROM speed_tests)
SELECT plan, sites, quota::BIGINT AS quota,
       (CASE WHEN r = 1 THEN quota + t.target - sum(quota) OVER () ELSE quota END)::BIGINT AS adjusted_quota
FROM q, t
"""

SLOT_GRID_SQL = f"""
SELECT d.day_type, q.plan, q.phase, h.hour::INT AS hour, s.slot::INT AS slot
FROM ({STRATUM_QUOTAS_SQL}) q,
     (VALUES ('hab'), ('fds')) d(day_type),
     range(6, 21) h(hour),
     LATERAL (SELECT * FROM range(0, q.adjusted_quota) s(slot)) s
WHERE q.adjusted_quota > 0
"""

RECENT_CATEGORY_SHARES_SQL = f"""
WITH r AS ({RECENT_TESTS_SQL}),
st AS (
  SELECT 'status' AS column_name, status AS value FROM r
  UNION ALL SELECT 'beam', CAST(beam AS VARCHAR) FROM r
  UNION ALL SELECT 'meets_plan', meets_plan FROM r WHERE status = 'E'
  UNION ALL SELECT 'meets_up', meets_up FROM r WHERE status = 'E'
  UNION ALL SELECT 'meets_down', meets_down FROM r WHERE status = 'E'
), c AS (SELECT column_name, value, count(*) AS n FROM st GROUP BY ALL)
SELECT column_name, value, n, n::DOUBLE / sum(n) OVER (PARTITION BY column_name) AS share
FROM c QUALIFY value IS NOT NULL
"""

BEAM_STATUS_BREAKDOWN_SQL = f"""
WITH r AS (SELECT * FROM ({RECENT_TESTS_SQL}) WHERE source = 'principal'),
st AS (
  SELECT beam, 'status' AS column_name, status AS value FROM r
  UNION ALL SELECT beam, 'meets_plan', meets_plan FROM r WHERE status = 'E'
  UNION ALL SELECT beam, 'meets_up', meets_up FROM r WHERE status = 'E'
  UNION ALL SELECT beam, 'meets_down', meets_down FROM r WHERE status = 'E'
), c AS (SELECT beam, column_name, value, count(*) AS n FROM st GROUP BY ALL)
SELECT beam, column_name, value, n, n::DOUBLE / sum(n) OVER (PARTITION BY beam, column_name) AS share
FROM c QUALIFY value IS NOT NULL
"""

SITE_SUCCESS_COUNTS_SQL = f"""
WITH a AS (SELECT count(DISTINCT site_id) AS sites FROM speed_tests),
b AS (SELECT count(DISTINCT site_id) AS w FROM ({RECENT_TESTS_SQL}) WHERE source = 'principal' AND status = 'E')
SELECT sites, w AS sites_with_success, sites - w AS critical_sites FROM a, b
"""

HOURLY_COMPLIANCE_SQL = f"""
WITH r AS (SELECT * FROM ({RECENT_TESTS_SQL}) WHERE status = 'E' AND meets_plan IN ('SI', 'NO')),
g AS (
  SELECT CAST(hour AS VARCHAR) AS hour_label, count(*) FILTER (WHERE meets_plan = 'SI') AS si,
         count(*) FILTER (WHERE meets_plan = 'NO') AS no FROM r GROUP BY hour
  UNION ALL
  SELECT 'All', count(*) FILTER (WHERE meets_plan = 'SI'), count(*) FILTER (WHERE meets_plan = 'NO') FROM r
)
SELECT hour_label, si, no, si + no AS total, si::DOUBLE / (si + no) AS si_share, no::DOUBLE / (si + no) AS no_share
FROM g
"""

COMPLIANCE_CURVE_SQL = f"""
WITH r AS (SELECT * FROM ({RECENT_TESTS_SQL}) WHERE source = 'principal' AND plan IS NOT NULL),
v AS (SELECT 'all' AS variant, * FROM r UNION ALL SELECT 'successful', * FROM r WHERE status = 'E'),
c AS (SELECT variant, plan, hour, count(*) FILTER (WHERE meets_plan = 'SI') AS si,
             count(*) FILTER (WHERE meets_plan = 'NO') AS no FROM v GROUP BY ALL)
SELECT *, si + no AS total, CASE WHEN si + no > 0 THEN si::DOUBLE / (si + no) END AS si_share FROM c
"""

SITE_COVERAGE_SQL = f"""
WITH r AS ({RECENT_TESTS_SQL})
SELECT 'all' AS dimension, 'all' AS value, count(DISTINCT site_id) AS sites FROM r
UNION ALL SELECT 'beam', CAST(beam AS VARCHAR), count(DISTINCT site_id) FROM r WHERE beam IS NOT NULL GROUP BY beam
UNION ALL SELECT 'plan', plan, count(DISTINCT site_id) FROM r WHERE plan IS NOT NULL GROUP BY plan
"""

SITE_MASTER_SQL = f"SELECT DISTINCT site_id, plan, beam, phase FROM ({RECENT_TESTS_SQL})"


def _site_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site-hour statistics of the window, which is cleaned once and stored: counts and medians both read it."""
    return stats.site_hour_stats(session.cut_lineage(recent(spark, data_dir), "window"), KEYS)


def site_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct site, plan, beam and phase combinations of the recent window."""
    return profile.site_master(recent(spark, data_dir))


def recent_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each status, flag and beam value."""
    return describe.recent_category_shares(recent(spark, data_dir))


def beam_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per beam, principal tests by status and by each flag."""
    return describe.beam_status_breakdown(recent(spark, data_dir))


def site_success_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet size, sites with a successful principal test and critical sites."""
    return describe.site_success_counts(tables(spark, data_dir).speed_tests, recent(spark, data_dir))


def hourly_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and overall, successful tests meeting and missing the plan."""
    return describe.hourly_compliance(recent(spark, data_dir))


def compliance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plan and hour, share of principal tests meeting the plan; each variant is also written as CSV."""
    curve = session.cut_lineage(describe.compliance_curve(recent(spark, data_dir)), "compliance-curve")
    sinks.write_curve(curve, session.scratch_path(spark, "curves"))
    return curve


def site_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sites tested recently, overall, per beam and per plan."""
    return describe.site_coverage(recent(spark, data_dir))


def site_hour_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median margin, test count and pass rate per stratum, site and hour."""
    return _site_hours(spark, data_dir)


def site_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passes, fails, pass rate and health per stratum and site."""
    return stats.site_pass_rates(recent(spark, data_dir), KEYS)


def best_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's best hour in its stratum."""
    return stats.best_hours(_site_hours(spark, data_dir), KEYS)


def next_best_regret(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every option with the next-best one and the margin lost moving to it."""
    return stats.next_best_regret(_site_hours(spark, data_dir), KEYS)


def low_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites whose best hour has a negative margin."""
    best = stats.best_hours(_site_hours(spark, data_dir), KEYS)
    return stats.low_sites(best).select(*KEYS, "site_id", "hour", "margin")


def reliable_site_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site-hours where every successful test met the plan, three tests or more."""
    reliable = stats.reliable_site_hours(_site_hours(spark, data_dir))
    return reliable.select(*KEYS, "site_id", "hour", "margin", "n")


def zero_margin_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites whose best hourly margin over all strata is exactly zero."""
    return stats.zero_margin_sites(recent(spark, data_dir))


def ranked_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites of each stratum ranked from most to least reliable."""
    rates = session.cut_lineage(stats.site_pass_rates(recent(spark, data_dir), KEYS), "rates")
    return stats.ranked_sites(rates, KEYS, ranking.ranges_for(rates))


def multi_stratum_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites seen under more than one plan-and-phase stratum."""
    return stats.multi_stratum_sites(recent(spark, data_dir))


def stratum_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly quota per plan and phase, adjusted to the fleet target."""
    target = quotas.sample_size(tables(spark, data_dir).speed_tests)
    return quotas.stratum_quotas(
        recent(spark, data_dir), target, list(PRODUCTION.strata), PRODUCTION.fraction, PRODUCTION.rounding
    )


def _unchecked_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratum quotas as computed, those of 0 or less included."""
    return quotas.stratum_quotas(
        recent(spark, data_dir),
        quotas.sample_size(tables(spark, data_dir).speed_tests),
        list(PRODUCTION.strata),
        PRODUCTION.fraction,
        PRODUCTION.rounding,
        validate=False,
    )


def quota_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap of the stratum quotas to the target and strata too short to cover."""
    target = quotas.sample_size(tables(spark, data_dir).speed_tests)
    return quotas.quota_check(_unchecked_quotas(spark, data_dir), target)


def by_plan_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly quota per plan under the older floor-plus-one rule."""
    from pyspark.sql import functions as F

    from linkaudit.config import BY_PLAN

    target = quotas.sample_size(tables(spark, data_dir).speed_tests).select(
        F.col("older_target").alias("target")
    )
    q = quotas.stratum_quotas(
        recent(spark, data_dir), target, list(BY_PLAN.strata), BY_PLAN.fraction, BY_PLAN.rounding, validate=False
    )
    return q.select("plan", "sites", "quota", "adjusted_quota")


def slot_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day type, stratum, hour and slot the schedule has to fill."""
    return quotas.slot_grid(_unchecked_quotas(spark, data_dir), list(PRODUCTION.strata))


# Relative rank error of the approximate percentile is 1 / accuracy.
APPROX_ACCURACY = 1000
# Relative standard deviation of the approximate distinct count.
APPROX_RSD = 0.01


def approx_plan_hour_p05(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th-percentile speeds per day type, plan and hour, all history.

    ``percentile_approx`` keeps a bounded sketch per group, so even a group
    holding a large share of all tests needs little memory; its answer is an
    actual value within 0.1 % of the exact rank.
    """
    from pyspark.sql import functions as F

    from linkaudit.config import RAN
    from linkaudit.plans.common import history

    ran = history(spark, data_dir).where((F.col("status") == RAN) & F.col("plan").isNotNull())
    return ran.groupBy("day_type", "plan", "hour").agg(
        F.percentile_approx("down_kbps", 0.05, APPROX_ACCURACY).alias("down_p05"),
        F.percentile_approx("up_kbps", 0.05, APPROX_ACCURACY).alias("up_p05"),
        F.count("down_kbps").alias("n"),
    )


def approx_daily_beam_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct sites and exact test count per day and beam; tests without a beam are left out."""
    from pyspark.sql import functions as F

    from linkaudit.plans.common import history

    return history(spark, data_dir).where(F.col("beam").isNotNull()).groupBy("test_date", "beam").agg(
        F.approx_count_distinct("site_id", APPROX_RSD).cast("double").alias("sites"),
        F.count(F.lit(1)).alias("tests"),
    )
