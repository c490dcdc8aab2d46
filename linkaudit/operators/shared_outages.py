"""Days on which unusually many sites of one beam or region were down at once, which points to a common cause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkaudit.config import NO_BEAM, RAN
from linkaudit.operators.service import site_states

# Outages count as shared if chance alone would bring as many together less than once in this many dates of a group.
RARE_DATES = 10_000


def shared_outages(history: DataFrame, register: DataFrame, rare_dates: int = RARE_DATES) -> DataFrame:
    """One row per date and group of sites: the whole fleet, each satellite beam and each state.

    A site is down on a date if none of its tests ran.  ``expected`` is the
    number of sites that would be down at the group's rate on all its other
    dates (one site up and one down are added, so that the rate is never 0).
    ``chance`` is an upper bound (Chernoff's) on the probability that at least
    as many would be down if sites failed independently; it holds for groups of
    any size, where a count of standard deviations misleads in small ones.

    Sites are never compared pair by pair: tests are reduced to one row per
    site and date, and windows hold one row per date of a group.  A site tested
    on two beams in a day counts for the one with the greater number.
    """
    beam = F.max(F.when(F.col("beam") != NO_BEAM, F.col("beam"))).alias("beam")
    days = history.groupBy("site_id", "test_date").agg((F.count_if(F.col("status") == RAN) == 0).alias("_down"), beam)
    groups = F.array(
        F.struct(F.lit("fleet").alias("dimension"), F.lit("all").alias("value")),
        F.struct(F.lit("beam").alias("dimension"), F.col("beam").cast("string").alias("value")),
        F.struct(F.lit("state").alias("dimension"), F.col("state").alias("value")),
    )
    placed = days.join(site_states(register), "site_id", "left").select("test_date", "_down", F.inline(groups))
    daily = placed.where(F.col("value").isNotNull()).groupBy("dimension", "value", "test_date").agg(
        F.count(F.lit(1)).alias("sites"), F.count_if("_down").alias("down")
    )
    group = Window.partitionBy("dimension", "value")
    others = {c: F.sum(c).over(group) - F.col(c) for c in ("down", "sites")}
    usual = daily.withColumn("_rate", (others["down"] + 1) / (others["sites"] + 2))
    usual = usual.withColumn("expected", F.col("sites") * F.col("_rate"))
    above = F.col("down") * F.ln(F.col("down") / F.col("expected")) - F.col("down") + F.col("expected")
    chance = F.when(F.col("down") > F.col("expected"), F.exp(-above)).otherwise(1.0)
    shared = (F.col("down") > 1) & (chance * rare_dates < 1)
    return usual.select(
        "dimension", "value", "test_date", "sites", "down", "expected", chance.alias("chance"), shared.alias("shared")
    )
