"""Expected download speed of every site and hour, from a history in which recent days count more."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkaudit.config import FIRST_HOUR, LAST_HOUR, RAN

# Days after which a test counts half; with the last one all days count alike.
HALF_LIVES = (3.0, 7.0, 14.0, 28.0, float("inf"))
# A site's own daily pattern counts as much as the fleet's once an hour holds this many recent days.
PATTERN_DAYS = 5.0


def hourly_speeds(history: DataFrame) -> DataFrame:
    """(site_id, hour, test_date, speed): mean download speed of the successful tests of one hour and date."""
    ran = history.where((F.col("status") == RAN) & F.col("down_kbps").isNotNull())
    return ran.groupBy("site_id", "hour", "test_date").agg(F.avg("down_kbps").alias("speed"))


def expected_speeds(speeds: DataFrame, start: dt.date, half_lives: list[float]) -> DataFrame:
    """(half_life, site_id, hour, days, level, expected) as known before ``start``, for every site and test hour.

    ``level`` is the site's mean speed, each day weighing half as much as one
    ``half_life`` days later.  ``expected`` follows the site's own pattern over
    the day as far as the hour was tested, and the fleet's beyond that, so hours
    that a site was never tested in have a forecast too.  Weights depend on the
    age of a day alone: sums replace the usual day-by-day smoothing, and no
    site's history has to be walked in order.
    """
    known = speeds.where((F.col("test_date") < F.lit(start)) & F.col("site_id").isNotNull())
    age = F.date_diff(F.lit(start), "test_date")
    sums = []
    for half_life in half_lives:
        weight = F.pow(F.lit(0.5), age / F.lit(half_life))
        weighed = F.sum(weight * F.col("speed")).alias("_s")
        sums.append(F.struct(F.lit(half_life).alias("half_life"), F.sum(weight).alias("_w"), weighed))
    # A site has one row per hour and date at most: they meet once, and all sums are made where they are.
    hours = known.repartition("site_id").groupBy("site_id", "hour").agg(F.count(F.lit(1)).alias("days"), F.array(*sums).alias("_sums"))
    hours = hours.select("site_id", "hour", "days", F.inline("_sums"))
    tested = F.map_from_entries(F.collect_list(F.struct("hour", F.struct("days", "_w", "_s"))))
    levels = hours.groupBy("site_id", "half_life").agg((F.sum("_s") / F.sum("_w")).alias("level"), tested.alias("_tested"))
    every_hour = F.explode(F.sequence(F.lit(FIRST_HOUR), F.lit(LAST_HOUR))).alias("hour")
    cells = levels.select("*", every_hour).withColumn("_cell", F.try_element_at("_tested", F.col("hour")))
    cells = cells.select("half_life", "site_id", "level", "hour", "_cell.*")
    own = F.when(F.col("level") > 0, F.col("_s") / F.col("_w") / F.col("level"))
    cells = cells.withColumns({"_own": own, "_w": F.when(own.isNotNull(), F.col("_w")).otherwise(0.0)})
    trust = F.col("_w") / (F.col("_w") + PATTERN_DAYS)
    fleet = cells.where(F.col("_w") > 0).groupBy("half_life", "hour").agg(
        (F.sum(trust * F.col("_own")) / F.sum(trust)).alias("_fleet")
    )
    pattern = trust * F.coalesce("_own", F.lit(0.0)) + (1 - trust) * F.coalesce("_fleet", F.lit(1.0))
    return cells.join(F.broadcast(fleet), ["half_life", "hour"], "left").select(
        "half_life",
        "site_id",
        "hour",
        F.coalesce("days", F.lit(0)).alias("days"),
        "level",
        (F.col("level") * pattern).alias("expected"),
    )


def forecast_errors(speeds: DataFrame, start: dt.date, end: dt.date, half_lives: list[float]) -> DataFrame:
    """How far forecasts made before ``start`` were off on the dates up to ``end``, per half-life.

    Errors are averaged per site first, so a busy site weighs like any other.
    ``level_error`` is the error of expecting the site's level at every hour;
    a forecast that doesn't beat it has learnt no daily pattern.
    """
    seen = speeds.where((F.col("test_date") >= F.lit(start)) & (F.col("test_date") < F.lit(end)))
    both = seen.join(expected_speeds(speeds, start, half_lives), ["site_id", "hour"])
    sites = both.groupBy("half_life", "site_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(F.abs(F.col("speed") - F.col("expected"))).alias("_error"),
        F.avg(F.abs(F.col("speed") - F.col("level"))).alias("_level_error"),
    )
    return sites.groupBy("half_life").agg(
        F.count(F.lit(1)).alias("sites"),
        F.sum("_n").alias("hours"),
        F.avg("_error").alias("error"),
        F.avg("_level_error").alias("level_error"),
    )
