"""Backtests: replay the test history through a schedule.

The backtest runs on the whole history, including the days the schedule was
built from, so it is in-sample.  A schedule that favours good sites and hours
overstates fleet compliance; the fleet and a random schedule are therefore
reported beside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkaudit.config import DAY_TYPES, NO, PRINCIPAL, RAN, YES
from linkaudit.functions.speed import share
from linkaudit.operators.joins import checked_broadcast, held_side
from linkaudit.operators.quantiles import exact_percentiles
from linkaudit.operators.repeats import likely_members

P05 = 0.05
SITE_HOUR = ["day_type", "site_id", "hour"]


def match_schedule(history: DataFrame, lists: DataFrame) -> DataFrame:
    """Tests whose (day type, site, hour) is in the list; each test counted once.

    Most tests outside the list are dropped where they are read, so they are not shuffled to meet it.
    """
    listed = lists.select(*SITE_HOUR)
    return likely_members(history, listed, SITE_HOUR).join(listed, SITE_HOUR, "left_semi")


def scenarios(history: DataFrame, lists: dict[str, DataFrame]) -> DataFrame:
    """Each test once as 'fleet' and once per named list that holds its day type, site and hour.

    Rows are marked in one pass and then repeated, so the history is read and cleaned once.
    Tasks hold the listed site-hours, not the tests, of which there are many more.
    """
    names = [F.lit("fleet")]
    for name, rows in lists.items():
        mark = rows.select(*SITE_HOUR).distinct().withColumn(f"_in_{name}", F.lit(name))
        history = history.join(held_side(mark), SITE_HOUR, "left")
        names.append(F.col(f"_in_{name}"))
    repeated = history.withColumn("scenario", F.explode(F.array_compact(F.array(*names))))
    return repeated.drop(*[f"_in_{name}" for name in lists])


def list_weights(scheduled: DataFrame, drawn: DataFrame) -> DataFrame:
    """(day_type, site_id, hour, lists): how often each list holds a site and hour.

    ``scheduled`` (day_type, site_id, hour) counts once.  ``drawn`` (site_id,
    hour) holds for both day types, and as often as the site was drawn, as a
    sample drawn with replacement should.
    """
    day_types = F.explode(F.array(*map(F.lit, DAY_TYPES))).alias("day_type")
    once = scheduled.select(*SITE_HOUR).distinct().withColumns({"scenario": F.lit("schedule"), "weight": F.lit(1)})
    times = drawn.groupBy("site_id", "hour").agg(F.count(F.lit(1)).alias("weight"))
    often = times.select(day_types, "site_id", "hour", F.lit("random").alias("scenario"), "weight")
    entry = F.struct("scenario", F.col("weight").cast("long").alias("weight"))
    return once.unionByName(often).groupBy(*SITE_HOUR).agg(F.collect_list(entry).alias("lists"))


def weigh(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Each row once as 'fleet', and with its ``weight`` in every list that holds its day type, site and hour."""
    fleet = F.array(F.struct(F.lit("fleet").alias("scenario"), F.lit(1).cast("long").alias("weight")))
    held = F.when(F.col("lists").isNull(), fleet).otherwise(F.concat(fleet, "lists"))
    return rows.join(weights, SITE_HOUR, "left").withColumn("_held", F.explode(held)).select(*rows.columns, "_held.*")


def _counts() -> dict[str, Column]:
    ran = F.col("status") == RAN
    return {
        "tests": F.count(F.lit(1)),
        "_ran": F.count_if(ran),
        "_principal": F.count_if(F.col("source") == PRINCIPAL),
        "_plan": F.count_if(ran & (F.col("meets_plan") == YES)),
        "_up": F.count_if(ran & (F.col("meets_up") == YES)),
        "_down": F.count_if(ran & (F.col("meets_down") == YES)),
    }


def _indicators(counted: DataFrame, keys: list[str]) -> DataFrame:
    return counted.select(
        *keys,
        "sites",
        "tests",
        share("_ran", "tests").alias("success_share"),
        share("_principal", "tests").alias("principal_share"),
        share("_plan", "_ran").alias("plan_pass_share"),
        share("_up", "_ran").alias("up_pass_share"),
        share("_down", "_ran").alias("down_pass_share"),
    )


def backtest_indicators(matched: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Sites, tests, success and source shares, and pass shares of each flag."""
    keys = keys or []
    counts = [count.alias(name) for name, count in _counts().items()]
    return _indicators(matched.groupBy(*keys).agg(F.count_distinct("site_id").alias("sites"), *counts), keys)


def weighted_indicators(history: DataFrame, weights: DataFrame) -> DataFrame:
    """The same indicators per scenario; tests are counted per site and hour before they meet the lists."""
    per_hour = history.groupBy(*SITE_HOUR).agg(*(count.alias(name) for name, count in _counts().items()))
    sums = [F.sum(F.col(name) * F.col("weight")).cast("long").alias(name) for name in _counts()]
    weighed = weigh(per_hour, weights).groupBy("scenario").agg(F.count_distinct("site_id").alias("sites"), *sums)
    return _indicators(weighed, ["scenario"])


def slot_compliance(
    matched: DataFrame, plan_limits: DataFrame, keys: list[str] | None = None, weight: str | None = None
) -> DataFrame:
    """Per plan and hour, whether the 5th-percentile speeds reach the plan limits.

    ``weight`` names a column that says how often a test counts.

    A plan-hour over the whole history is a large group, so the exact
    percentile is spread by value (:func:`exact_percentiles`).
    """
    keys = keys or []
    ran = matched.where((F.col("status") == RAN) & F.col("plan").isNotNull())
    group = [*keys, "plan", "hour"]
    q = exact_percentiles(ran, group, ["down_kbps", "up_kbps"], [P05], weight=weight, few_groups=True)
    p = q.select(*group, F.get("down_kbps", 0).alias("down_p05"), F.get("up_kbps", 0).alias("up_p05"))
    limits = checked_broadcast(
        plan_limits.select("plan", F.col("down_limit").alias("_dl"), F.col("up_limit").alias("_ul"))
    )
    joined = p.join(limits, "plan", "left")
    return joined.select(
        *keys,
        "plan",
        "hour",
        "down_p05",
        "up_p05",
        F.when(F.col("down_p05") >= F.col("_dl"), 1).otherwise(0).alias("down_ok"),
        F.when(F.col("up_p05") >= F.col("_ul"), 1).otherwise(0).alias("up_ok"),
    )


def slots_met(compliance: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Compliant hours per plan and direction."""
    keys = keys or []
    return compliance.groupBy(*keys, "plan").agg(
        F.sum("down_ok").cast("long").alias("down_hours"),
        F.sum("up_ok").cast("long").alias("up_hours"),
        F.count(F.lit(1)).alias("hours"),
    )


def margin_floor_by_hour(lists: DataFrame, stats: DataFrame) -> DataFrame:
    """Per day type and hour, the 5th percentile of listed sites' median margins."""
    s = stats.select("day_type", "site_id", "hour", "margin", F.lit(1).alias("_hit"))
    rows = lists.select("day_type", "hour", "site_id", "row_id")
    joined = rows.join(s, ["day_type", "site_id", "hour"], "left")
    per_row = joined.groupBy("day_type", "hour", "row_id").agg(F.count("_hit").alias("_found"))
    found = per_row.groupBy("day_type", "hour").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_found") > 0).alias("with_stats")
    )
    p = exact_percentiles(joined, ["day_type", "hour"], ["margin"], [P05])
    floor = F.get("margin", 0).alias("margin_p05")
    return p.join(found, ["day_type", "hour"]).select("day_type", "hour", floor, "rows", "with_stats")


# Standard errors on either side of an estimate that hold the true value 95 times in 100.
CONFIDENCE = 1.96
ALL_PLANS = "all"


def fleet_compliance(history: DataFrame, lists: DataFrame) -> DataFrame:
    """Per day type and plan, the fleet's compliance as estimated from listed site-hours alone.

    The lists name good sites in more hours, so tests are not weighed one by
    one: the pass shares of a site's hours are averaged first, then the sites.
    ``fleet_share`` is the same average over all tests, for comparison, and
    ``scheduled_share`` the plain share that the lists suggest.  Tests are
    counted per site and hour before they meet the lists, so a busy site is not
    shuffled row by row.
    """
    judged = history.where((F.col("status") == RAN) & F.col("meets_plan").isin(YES, NO))
    plans = F.explode(F.array_distinct(F.array_compact(F.array(F.lit(ALL_PLANS), "plan")))).alias("plan")
    counted = judged.groupBy(*SITE_HOUR, "plan").agg(F.count(F.lit(1)).alias("_tests"), F.count_if(F.col("meets_plan") == YES).alias("_yes"))
    cells = counted.select(*SITE_HOUR, plans, "_tests", "_yes").groupBy(*SITE_HOUR, "plan").agg(
        F.sum("_tests").alias("_tests"), F.sum("_yes").alias("_yes")
    )
    listed = lists.select(*SITE_HOUR).distinct().withColumn("_listed", F.lit(True))
    marked = cells.join(listed, SITE_HOUR, "left")
    in_list = lambda c: F.when(F.col("_listed"), c)
    hour_share = F.col("_yes") / F.col("_tests")
    sites = marked.groupBy("day_type", "plan", "site_id").agg(
        F.avg(in_list(hour_share)).alias("_share"),
        F.avg(hour_share).alias("_fleet"),
        F.sum(in_list(F.col("_yes"))).alias("_yes"),
        F.sum(in_list(F.col("_tests"))).alias("_tests"),
    )
    out = sites.groupBy("day_type", "plan").agg(
        F.count("_share").alias("sites"),
        F.avg("_share").alias("estimate"),
        F.stddev_samp("_share").alias("_spread"),
        F.sum("_yes").alias("_yes"),
        F.sum("_tests").alias("_tests"),
        F.avg("_fleet").alias("fleet_share"),
    )
    margin = F.when(F.col("sites") > 1, CONFIDENCE * F.col("_spread") / F.sqrt("sites")).alias("margin")
    return out.where(F.col("sites") > 0).select(
        "day_type", "plan", "sites", "estimate", margin, share("_yes", "_tests").alias("scheduled_share"), "fleet_share"
    )
