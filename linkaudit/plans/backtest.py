"""Schedule against random: the built schedule, a random one and the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkaudit import session
from linkaudit.config import PRODUCTION, RAN
from linkaudit.operators import baseline, evaluate, prepare, quotas
from linkaudit.plans.cleaning import extract_history
from linkaudit.plans.common import tables, window_of
from linkaudit.plans.scheduling import ScheduleBuild


def random_baseline_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """A random list: each site one random open hour, then uniform top-up draws."""
    tests = tables(spark, data_dir).speed_tests
    size = quotas.sample_size(tests).select(F.col("target").alias("size"))
    # Repeated deliveries do not change which sites were tested, so the extract needs no cleaning here.
    return baseline.random_baseline(prepare.filter_hours(tests), size, PRODUCTION.seed)


def schedule_vs_random_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators and compliant hours of the built schedule, random and fleet.

    The built schedule is the production one over the 14-day window; the
    random list has the same hourly size.  All three replay the whole history,
    which is stored once, partitioned by test date so that the window reads
    only its own days.
    """
    t = tables(spark, data_dir)
    hist = extract_history(spark, data_dir)
    build = ScheduleBuild(window_of(spark, data_dir, hist, 14), t.speed_tests, PRODUCTION)
    size = quotas.sample_size(t.speed_tests).select(F.col("target").alias("size"))
    random_list = baseline.random_baseline(hist, size, PRODUCTION.seed)
    return compare_lists(hist, build.repaired, random_list, t.plan_limits)


def compare_lists(hist: DataFrame, scheduled: DataFrame, drawn: DataFrame, plan_limits: DataFrame) -> DataFrame:
    """One row of figures for the fleet, the ``scheduled`` and the ``drawn`` list.

    Only speeds of successful tests meet the lists row by row; everything else is counted first.
    """
    weights = session.cut_lineage(evaluate.list_weights(scheduled, drawn), "list-weights")
    speeds = hist.where(F.col("status") == RAN).select(*evaluate.SITE_HOUR, "status", "plan", "down_kbps", "up_kbps")
    slots = evaluate.slot_compliance(evaluate.weigh(speeds, weights), plan_limits, ["scenario"], weight="weight")
    totals = slots.groupBy("scenario").agg(
        F.sum("down_ok").cast("long").alias("down_hours"),
        F.sum("up_ok").cast("long").alias("up_hours"),
        F.count(F.lit(1)).alias("hours"),
    )
    return evaluate.weighted_indicators(hist, weights).join(totals, "scenario", "left")
