"""Per site-hour statistics that drive the schedule.

``margin`` is the median surplus over contract of a site's successful tests
in an hour, ``n`` their count and ``pass_rate`` the share meeting the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkaudit.config import NO, RAN, RELIABLE_MIN_TESTS, YES
from linkaudit.functions.speed import health_class, share, speed_margin
from linkaudit.operators.quantiles import small_group_percentiles
from linkaudit.operators.ranking import rank_within

PRODUCTION_KEYS = ["day_type", "plan", "phase"]


def _successful(recent: DataFrame, keys: list[str]) -> DataFrame:
    ran = recent.where(F.col("status") == RAN)
    for k in keys:
        ran = ran.where(F.col(k).isNotNull())
    return ran


def site_hour_stats(recent: DataFrame, keys: list[str] = PRODUCTION_KEYS) -> DataFrame:
    """Per group, site and hour: median margin, test count and pass rate.

    ``recent`` should be a stored table: it is read twice, once to find busy
    site-hours, whose medians are spread over several tasks.
    """
    margin = speed_margin("up_kbps", "down_kbps", "up_limit", "down_limit")
    group = [*keys, "site_id", "hour"]
    ran = _successful(recent, keys).withColumn("margin", margin)
    counts = {
        "n": F.count(F.lit(1)),
        "_si": F.count_if(F.col("meets_plan") == YES),
        "_no": F.count_if(F.col("meets_plan") == NO),
    }
    return small_group_percentiles(ran, group, ["margin"], [0.5], counts).select(
        *group,
        F.get("margin", 0).alias("margin"),
        "n",
        share("_si", F.col("_si") + F.col("_no")).alias("pass_rate"),
    )


def site_pass_rates(recent: DataFrame, keys: list[str] = PRODUCTION_KEYS) -> DataFrame:
    """Per group and site: passes, fails, pass rate and health class."""
    out = (
        _successful(recent, keys)
        .groupBy(*keys, "site_id")
        .agg(
            F.count_if(F.col("meets_plan") == YES).alias("passes"),
            F.count_if(F.col("meets_plan") == NO).alias("fails"),
        )
    )
    rate = share("passes", F.col("passes") + F.col("fails"))
    return out.withColumn("pass_rate", rate).withColumn("health", health_class("pass_rate"))


def option_order() -> list:
    """Best option first: margin desc (NULL last), then n desc, then hour."""
    return [F.col("margin").desc_nulls_last(), F.col("n").desc(), F.col("hour").asc()]


def best_hours(stats: DataFrame, keys: list[str] = PRODUCTION_KEYS) -> DataFrame:
    """Each site's top option per group.

    ``max`` of ``(margin, n, -hour)`` picks it in one partial aggregate;
    a NULL margin sorts below every number in struct order.
    """
    best = F.max(F.struct("margin", "n", (-F.col("hour")).alias("neg_hour"))).alias("_b")
    return stats.groupBy(*keys, "site_id").agg(best).select(
        *keys,
        "site_id",
        (-F.col("_b.neg_hour")).cast("int").alias("hour"),
        F.col("_b.margin").alias("margin"),
        F.col("_b.n").alias("n"),
    )


def next_best_regret(stats: DataFrame, keys: list[str] = PRODUCTION_KEYS) -> DataFrame:
    """Every option with the next one in order and the margin lost moving there."""
    w = Window.partitionBy(*keys, "site_id").orderBy(*option_order())
    out = stats.select(
        *keys,
        "site_id",
        F.row_number().over(w).alias("rank"),
        "hour",
        "margin",
        "n",
        F.lead("hour").over(w).alias("next_hour"),
        F.lead("margin").over(w).alias("next_margin"),
        F.lead("n").over(w).alias("next_n"),
    )
    return out.withColumn("regret", F.col("margin") - F.col("next_margin"))


def low_sites(best: DataFrame) -> DataFrame:
    """Sites whose best hour has a negative margin."""
    return best.where(F.col("margin") < 0)


def reliable_site_hours(stats: DataFrame, min_tests: int = RELIABLE_MIN_TESTS) -> DataFrame:
    """Site-hours where every successful test met the plan, with enough tests."""
    return stats.where((F.col("pass_rate") == 1) & (F.col("n") >= min_tests))


def zero_margin_sites(recent: DataFrame) -> DataFrame:
    """Per day type, sites whose best hourly margin, over all strata, is exactly 0."""
    stats = site_hour_stats(recent, ["day_type"])
    return (
        stats.groupBy("day_type", "site_id")
        .agg(F.max("margin").alias("_best"))
        .where(F.col("_best") == 0)
        .select("day_type", "site_id")
    )


def ranked_sites(rates: DataFrame, keys: list[str] = PRODUCTION_KEYS, ranges: int = 1) -> DataFrame:
    """Rank sites per group by pass rate desc (NULL last), passes desc, site."""
    order = [F.col("pass_rate").desc_nulls_last(), F.col("passes").desc(), F.col("site_id").asc()]
    return rank_within(rates.select(*keys, "site_id", "pass_rate", "passes"), keys, order, ranges)


def multi_stratum_sites(recent: DataFrame) -> DataFrame:
    """Sites seen under two or more plan-and-phase strata."""
    pairs = (
        recent.where(F.col("plan").isNotNull() & F.col("phase").isNotNull())
        .select("site_id", "plan", "phase")
        .distinct()
    )
    return (
        pairs.groupBy("site_id")
        .agg(F.count(F.lit(1)).alias("strata"), F.array_sort(F.collect_set("plan")).alias("plans"))
        .where(F.col("strata") >= 2)
    )
