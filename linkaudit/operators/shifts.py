"""Lasting changes of a site's speed: the date that best splits its history in two."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkaudit.config import RAN
from linkaudit.operators.quantiles import exact_percentiles

# Test days that each side of a split needs.
SIDE_DAYS = 7
# From this strength on a change counts as lasting, not as day-to-day noise.
LASTING = 12.0
# A spread below this part of the whole is a rounding error.
ROUNDING = 1e-12


def daily_ratios(history: DataFrame) -> DataFrame:
    """(site_id, test_date, ratio): the median download speed of each site and day, as a part of the contracted one."""
    ran = history.where((F.col("status") == RAN) & (F.col("down_limit") > 0) & F.col("down_kbps").isNotNull())
    ratios = ran.select("site_id", "test_date", (F.col("down_kbps") / F.col("down_limit")).alias("ratio"))
    medians = exact_percentiles(ratios, ["site_id", "test_date"], ["ratio"], [0.5])
    return medians.select("site_id", "test_date", F.get("ratio", 0).alias("ratio"))


def speed_shifts(daily: DataFrame, side_days: int = SIDE_DAYS, lasting: float = LASTING) -> DataFrame:
    """One row per site with enough days: the split that leaves the least spread around the means of its two sides.

    ``strength`` compares the spread that the split explains with what is left
    (an F statistic).  Sums up to each day, taken from the site's first value so
    that equal days cancel out exactly, give the spread of both sides at once; a
    window holds one row per day of a site.
    """
    site = Window.partitionBy("site_id")
    by_day = site.orderBy("test_date")
    first = daily.withColumn("_first", F.first("ratio").over(by_day)).withColumn("_x", F.col("ratio") - F.col("_first"))
    sums = first.select(
        "site_id",
        "_first",
        F.lead("test_date").over(by_day).alias("shift_date"),
        F.row_number().over(by_day).alias("_k"),
        F.sum("_x").over(by_day).alias("_s"),
        F.sum(F.col("_x") ** 2).over(by_day).alias("_q"),
        F.count(F.lit(1)).over(site).alias("days"),
        F.sum("_x").over(site).alias("_all"),
        F.sum(F.col("_x") ** 2).over(site).alias("_squares"),
    )
    k, rest = F.col("_k"), F.col("days") - F.col("_k")
    total = F.col("_squares") - F.col("_all") ** 2 / F.col("days")
    within = F.col("_squares") - F.col("_s") ** 2 / k - (F.col("_all") - F.col("_s")) ** 2 / rest
    splits = sums.where((k >= side_days) & (rest >= side_days)).select(
        "site_id",
        F.when(within > ROUNDING * total, within).otherwise(F.lit(0.0)).alias("_within"),
        "shift_date",
        (F.col("_first") + F.col("_s") / k).alias("before"),
        (F.col("_first") + (F.col("_all") - F.col("_s")) / rest).alias("after"),
        "days",
        total.alias("_total"),
    )
    best = splits.groupBy("site_id").agg(F.min(F.struct(*splits.columns[1:])).alias("_best")).select("site_id", "_best.*")
    left = F.col("_within") / (F.col("days") - 2)
    strength = F.when(F.col("_within") > 0, (F.col("_total") - F.col("_within")) / left)
    found = best.withColumn("strength", strength)
    return found.select("site_id", "shift_date", "before", "after", "days", "strength", (F.col("strength") >= lasting).alias("lasting"))
