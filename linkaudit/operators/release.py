"""Checks and crosstabs of a schedule that was just built, before it is published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkaudit.config import DAY_TYPES

CAUSES = ["1.m_aps", "2.bajos", "3.sin_E", "4.mc_hora", "5.mc"]
CHECKS = [
    "rows",
    "sites",
    "missing_sites",
    "repeated_sites",
    "repeated_rows",
    "null_site_id",
    "null_plan",
    "null_hour",
    *CAUSES,
]


def release_checks(schedule: DataFrame, recent: DataFrame) -> DataFrame:
    """One row per day type and check with the number of cases, 0 included.

    ``missing_sites`` are sites tested in the window under a known plan and
    phase that the schedule lacks; ``repeated_sites`` are sites named more than
    once in an hour, whatever their stratum; ``repeated_rows`` would repeat a
    line of the published list.  The causes add up to ``rows``.
    """
    per_day = schedule.groupBy("day_type")
    whole = per_day.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("site_id").alias("sites"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in ("site_id", "plan", "hour")],
        *[F.count_if(F.col("cause") == cause).alias(cause) for cause in CAUSES],
    )
    in_hour = schedule.groupBy("day_type", "hour", "site_id").agg(F.count(F.lit(1)).alias("_n"))
    repeated_sites = in_hour.groupBy("day_type").agg(F.count_if(F.col("_n") > 1).alias("repeated_sites"))
    lines = schedule.groupBy("day_type", "site_id", "plan", "hour").agg(F.count(F.lit(1)).alias("_n"))
    repeated_rows = lines.groupBy("day_type").agg(F.sum(F.col("_n") - 1).alias("repeated_rows"))
    tested = recent.where(F.col("plan").isNotNull() & F.col("phase").isNotNull()).select("day_type", "site_id").distinct()
    missing = tested.join(schedule, ["day_type", "site_id"], "left_anti").groupBy("day_type")
    missing_sites = missing.agg(F.count("site_id").alias("missing_sites"))

    types = recent.sparkSession.range(1).select(F.explode(F.array(*[F.lit(d) for d in DAY_TYPES])).alias("day_type"))
    for found in (whole, repeated_sites, repeated_rows, missing_sites):
        types = types.join(found, "day_type", "left")
    cases = [
        F.struct(F.lit(c).alias("check_name"), F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("long").alias("cases"))
        for c in CHECKS
    ]
    return types.select("day_type", F.inline(F.array(*cases)))


def built_crosstab(schedule: DataFrame) -> DataFrame:
    """Hour x health and hour x phase row counts with row, column and grand totals per day type."""
    kinds = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value_label")) for c in ("health", "phase")])
    rows = schedule.select("day_type", F.col("hour").cast("string").alias("hour_label"), F.inline(kinds))
    fixed = ["day_type", "attribute"]
    sets = [[*fixed, "hour_label", "value_label"], [*fixed, "hour_label"], [*fixed, "value_label"], fixed]
    counted = rows.groupingSets(sets, *fixed, "hour_label", "value_label").agg(
        F.count(F.lit(1)).alias("rows"),
        F.grouping("hour_label").alias("_all_hours"),
        F.grouping("value_label").alias("_all_values"),
    )
    return counted.select(
        *fixed,
        F.when(F.col("_all_hours") == 1, F.lit("Total")).otherwise(F.col("hour_label")).alias("hour_label"),
        F.when(F.col("_all_values") == 1, F.lit("Total")).otherwise(F.col("value_label")).alias("value_label"),
        "rows",
    )
