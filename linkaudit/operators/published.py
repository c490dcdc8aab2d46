"""Checks of the published hour lists (the schedule as it went out)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkaudit.config import CRITICAL, NO, RAN, YES
from linkaudit.functions.speed import health_class, share
from linkaudit.operators.joins import checked_broadcast


def current_lists(published: DataFrame) -> DataFrame:
    """Rows of each day type's latest publication.

    The latest time per day type is a tiny aggregate, broadcast after a
    size check, so the list rows are filtered without a shuffle.
    """
    latest = published.groupBy("day_type").agg(F.max("published_at").alias("published_at"))
    return published.join(checked_broadcast(latest), ["day_type", "published_at"], "left_semi")


def schedule_export(lists: DataFrame) -> DataFrame:
    """Site, plan and hour of each list row, ordered by day type, hour and site."""
    return lists.select("day_type", "site_id", "plan", "hour").orderBy("day_type", "hour", "site_id")


def duplicate_slots(lists: DataFrame) -> DataFrame:
    """Per day type and hour: list rows and sites named more than once."""
    per_site = lists.groupBy("day_type", "hour", "site_id").agg(F.count(F.lit(1)).alias("_rows"))
    return per_site.groupBy("day_type", "hour").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count_if(F.col("_rows") >= 2).cast("long").alias("repeated_sites"),
    )


def schedule_crosstab(lists: DataFrame, beams: DataFrame) -> DataFrame:
    """Hour x beam row counts with row, column and grand totals per day type."""
    with_beam = lists.join(beams.select("site_id", "beam"), "site_id", "left").select(
        "day_type",
        F.col("hour").cast("string").alias("hour_label"),
        F.coalesce(F.col("beam").cast("string"), F.lit("none")).alias("beam_label"),
    )
    cubed = with_beam.cube("day_type", "hour_label", "beam_label").agg(
        F.count(F.lit(1)).alias("rows"), F.grouping_id().alias("_g")
    )
    # grouping_id bits: day_type (4), hour_label (2), beam_label (1); day_type stays.
    return cubed.where(F.col("_g") < 4).select(
        "day_type",
        F.when(F.col("_g").bitwiseAND(2) > 0, F.lit("Total")).otherwise(F.col("hour_label")).alias("hour_label"),
        F.when(F.col("_g").bitwiseAND(1) > 0, F.lit("Total")).otherwise(F.col("beam_label")).alias("beam_label"),
        "rows",
    )


def day_type_health(recent: DataFrame) -> DataFrame:
    """Each site's health per day type from its successful recent tests."""
    out = (
        recent.where(F.col("status") == RAN)
        .groupBy("day_type", "site_id")
        .agg(
            F.count_if(F.col("meets_plan") == YES).alias("_si"),
            F.count_if(F.col("meets_plan") == NO).alias("_no"),
        )
    )
    return out.select(
        "day_type", "site_id", health_class(share("_si", F.col("_si") + F.col("_no"))).alias("health")
    )


def good_bad_table(lists: DataFrame, health: DataFrame) -> DataFrame:
    """Per day type and hour, plus a total: list rows in good or bad health."""
    rows = lists.join(health, ["day_type", "site_id"], "left").withColumn(
        "health", F.coalesce(F.col("health"), F.lit(CRITICAL))
    )
    out = rows.rollup("day_type", "hour").agg(
        F.count_if(F.col("health") != CRITICAL).alias("good"),
        F.count_if(F.col("health") == CRITICAL).alias("bad"),
        F.grouping("hour").alias("_total"),
        F.grouping("day_type").alias("_all"),
    )
    return out.where(F.col("_all") == 0).select(
        "day_type",
        F.when(F.col("_total") == 1, F.lit("Total")).otherwise(F.col("hour").cast("string")).alias("hour_label"),
        "good",
        "bad",
        (F.col("good") + F.col("bad")).alias("total"),
    )
