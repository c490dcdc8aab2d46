"""Service reports over the test history: outages, regions, and how hour lists were carried out."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkaudit.config import NO, RAN, YES
from linkaudit.functions.speed import share
from linkaudit.operators.joins import checked_broadcast


def _ran() -> Column:
    return F.col("status") == RAN


def outage_spells(history: DataFrame) -> DataFrame:
    """One row per spell of successive test days on which every test of a site failed, with the days it worked before and after.

    Tests are first reduced to one row per site and date, so a window holds at
    most as many rows as the history has days.  Down days that share their last
    successful day belong to the same spell.
    """
    days = history.where(F.col("test_date").isNotNull()).groupBy("site_id", "test_date").agg(
        F.count(F.lit(1)).alias("tests"), (F.count_if(_ran()) > 0).alias("up")
    )
    site = Window.partitionBy("site_id").orderBy("test_date")
    worked = F.when(F.col("up"), F.col("test_date"))
    marked = days.withColumns(
        {
            "last_success": F.last(worked, ignorenulls=True).over(site),
            "next_success": F.min(worked).over(site.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
        }
    )
    return marked.where(~F.col("up")).groupBy("site_id", "last_success", "next_success").agg(
        F.min("test_date").alias("first_day"),
        F.max("test_date").alias("last_day"),
        F.count(F.lit(1)).alias("down_days"),
        F.sum("tests").alias("tests"),
    )


def site_outages(history: DataFrame) -> DataFrame:
    """The spells of :func:`outage_spells`; one is still open when the site has no later test day."""
    still_open = F.col("next_success").isNull().alias("still_open")
    return outage_spells(history).select("site_id", "first_day", "last_day", "down_days", "tests", "last_success", still_open)


def site_states(register: DataFrame) -> DataFrame:
    """(site_id, state) from each site's latest register row."""
    latest = register.groupBy("site_id").agg(F.max(F.struct("register_id", "state")).alias("_r"))
    return latest.select("site_id", F.col("_r.state").alias("state"))


def outage_repair_times(history: DataFrame, register: DataFrame) -> DataFrame:
    """Per state, the share of outages that outlast each number of days (Kaplan and Meier's estimate).

    Leaving out outages that are still open would hide the longest ones.  They
    count as at risk for as long as they were watched, and never as repaired.
    Windows run over one row per state and number of days.
    """
    spells = outage_spells(history).join(site_states(register), "site_id", "left")
    days = F.date_diff(F.coalesce("next_success", "last_day"), "first_day").alias("days")
    lasted = spells.groupBy("state", days).agg(F.count(F.lit(1)).alias("_n"), F.count("next_success").alias("repaired"))
    longer = Window.partitionBy("state").orderBy(F.col("days").desc())
    shorter = Window.partitionBy("state").orderBy("days")
    at_risk = lasted.withColumn("at_risk", F.sum("_n").over(longer))
    surviving = F.product(1 - F.col("repaired") / F.col("at_risk")).over(shorter)
    curve = at_risk.withColumn("still_down", surviving).where(F.col("repaired") > 0)
    return curve.select("state", "days", "at_risk", "repaired", "still_down")


def state_monthly_compliance(history: DataFrame, register: DataFrame) -> DataFrame:
    """Per month and state: sites, tests, shares and sites that never met their plan.

    A site's state is that of its latest register row.  Tests are counted per
    site and month before the register is joined, so no busy site is shuffled row by row.
    """
    per_site = history.groupBy(F.trunc("test_date", "month").alias("month"), "site_id").agg(
        F.count(F.lit(1)).alias("tests"),
        F.count_if(_ran()).alias("_ran"),
        F.count_if(_ran() & (F.col("meets_plan") == YES)).alias("_yes"),
        F.count_if(_ran() & (F.col("meets_plan") == NO)).alias("_no"),
    )
    out = per_site.join(site_states(register), "site_id", "left").groupBy("month", "state").agg(
        F.count("site_id").alias("sites"),
        *[F.sum(c).alias(c) for c in ("tests", "_ran", "_yes", "_no")],
        F.count_if(F.col("site_id").isNotNull() & (F.col("_yes") == 0)).alias("critical_sites"),
    )
    return out.select(
        "month",
        "state",
        "sites",
        "tests",
        share("_ran", "tests").alias("success_share"),
        share("_yes", F.col("_yes") + F.col("_no")).alias("pass_share"),
        "critical_sites",
    )


def days_in_force(lists: DataFrame, before: date) -> DataFrame:
    """(day_type, published_at, test_date) for every date before ``before`` on which a list was the latest one."""
    published = lists.select("day_type", "published_at").where(F.col("published_at").isNotNull()).distinct()
    following = F.lead("published_at").over(Window.partitionBy("day_type").orderBy("published_at"))
    first = F.to_date("published_at")
    end = F.least(F.to_date(following), F.lit(before))
    spans = published.select("day_type", "published_at", first.alias("_first"), end.alias("_end"))
    dates = F.explode(F.sequence("_first", F.date_sub("_end", 1))).alias("test_date")
    return spans.where(F.col("_first") < F.col("_end")).select("day_type", "published_at", dates)


def schedule_execution(history: DataFrame, lists: DataFrame, before: date) -> DataFrame:
    """How far each published hour list was tested while in force, beside the whole fleet.

    Only tests dated before ``before`` count.  Dates are matched to lists by a
    table of one row per day, and tests are reduced to one row per site, hour
    and date before they meet the lists.
    """
    lists = lists.select("day_type", "published_at", "site_id", "hour").distinct()
    which = ["day_type", "published_at"]
    dated = history.join(checked_broadcast(days_in_force(lists, before)), ["day_type", "test_date"])
    cells = dated.groupBy(*which, "site_id", "hour", "test_date").agg(
        F.count_if(_ran()).alias("_ran"),
        F.count_if(_ran() & (F.col("meets_plan") == YES)).alias("_yes"),
        F.count_if(_ran() & (F.col("meets_plan") == NO)).alias("_no"),
    )
    listed = F.col("_listed").isNotNull()
    done = cells.join(lists.withColumn("_listed", F.lit(True)), [*which, "site_id", "hour"], "left").groupBy(*which).agg(
        F.count_distinct("test_date").alias("days"),
        F.count_if(listed).alias("tested"),
        F.count_if(listed & (F.col("_ran") > 0)).alias("succeeded"),
        F.sum(F.when(listed, F.col("_yes"))).alias("_yes"),
        F.sum(F.when(listed, F.col("_no"))).alias("_no"),
        F.sum("_yes").alias("_fleet_yes"),
        F.sum("_no").alias("_fleet_no"),
    )
    slots = lists.groupBy(*which).agg(F.count(F.lit(1)).alias("_slots"))
    counts = slots.join(done, which, "left").na.fill(0, ["days", "tested", "succeeded"])
    planned = counts.withColumn("planned", F.col("_slots") * F.col("days"))
    return planned.select(
        *which,
        "days",
        "planned",
        "tested",
        "succeeded",
        share("tested", "planned").alias("coverage"),
        share("_yes", F.col("_yes") + F.col("_no")).alias("pass_share"),
        share("_fleet_yes", F.col("_fleet_yes") + F.col("_fleet_no")).alias("fleet_pass_share"),
    )
