"""Sample sizes, stratum quotas and the slot grid they define."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkaudit.config import DAY_TYPES, FIRST_HOUR, HOURS, LAST_HOUR
from linkaudit.functions.speed import exact_ceil, exact_floor_plus_one, int_div, rounded_share
from linkaudit.operators.ranking import count_up


def sample_size(raw: DataFrame) -> DataFrame:
    """Fleet size N over the raw extract, ``ceil(0.3 N)`` and ``floor(0.1 N) + 1``."""
    return raw.select(F.count_distinct("site_id").alias("sites")).select(
        "sites",
        exact_ceil("sites", Fraction(3, 10)).alias("target"),
        exact_floor_plus_one("sites", Fraction(1, 10)).alias("older_target"),
    )


def stratum_quotas(
    recent: DataFrame,
    target: DataFrame,
    strata: list[str],
    fraction: Fraction,
    rounding: str,
    validate: bool = True,
) -> DataFrame:
    """Hourly quota per stratum; the largest stratum absorbs the gap to target.

    ``target`` is a one-row table with a ``target`` column, used as a scalar
    subquery.  With ``validate`` an adjusted quota below the stratum's
    minimum, ``ceil(sites / 15)``, fails the job with a clear error.
    """
    pairs = recent
    for s in strata:
        pairs = pairs.where(F.col(s).isNotNull())
    sized = (
        pairs.select(*strata, "site_id")
        .distinct()
        .groupBy(*strata)
        .agg(F.count(F.lit(1)).alias("sites"))
        .withColumn("quota", rounded_share("sites", fraction, rounding))
    )
    # One row per stratum: the global windows below run over a handful of rows.
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("sites").desc(), *[F.col(s).asc() for s in strata])
    goal = target.select(F.max("target")).scalar()
    adjusted = F.when(
        F.row_number().over(order) == 1, F.col("quota") + (goal - F.sum("quota").over(everything))
    ).otherwise(F.col("quota"))
    out = sized.withColumn("adjusted_quota", adjusted.cast("long")).withColumn(
        "minimum", int_div(F.col("sites") + (HOURS - 1), HOURS)
    )
    if validate:
        message = F.format_string(
            "stratum %s has an hourly quota of %d, below the %d needed to test its %d sites",
            F.to_json(F.struct(*strata)) if strata else F.lit("all"),
            F.col("adjusted_quota"),
            F.col("minimum"),
            F.col("sites"),
        )
        out = out.withColumn(
            "adjusted_quota",
            F.when(F.col("adjusted_quota") < F.col("minimum"), F.raise_error(message))
            .otherwise(F.col("adjusted_quota"))
            .cast("long"),
        )
    return out.select(*strata, "sites", "quota", "adjusted_quota", "minimum")


def quota_check(quotas: DataFrame, target: DataFrame) -> DataFrame:
    """Gap to the target before and after adjustment, and short strata."""
    goal = target.select(F.max("target")).scalar()
    return quotas.agg(
        F.sum("quota").alias("quota_sum"),
        F.sum("adjusted_quota").alias("adjusted_sum"),
        F.count(F.lit(1)).alias("strata"),
        F.count_if(F.col("adjusted_quota") < F.col("minimum")).alias("short_strata"),
    ).select(
        goal.cast("long").alias("target"),
        F.coalesce(F.col("quota_sum"), F.lit(0)).cast("long").alias("quota_sum"),
        (goal - F.coalesce(F.col("quota_sum"), F.lit(0))).cast("long").alias("gap_before"),
        F.coalesce(F.col("adjusted_sum"), F.lit(0)).cast("long").alias("adjusted_sum"),
        (goal - F.coalesce(F.col("adjusted_sum"), F.lit(0))).cast("long").alias("gap_after"),
        F.col("strata").cast("long").alias("strata"),
        F.col("short_strata").cast("long").alias("short_strata"),
    )


def slot_grid(quotas: DataFrame, strata: list[str], day_types=DAY_TYPES) -> DataFrame:
    """Every (day type, stratum, hour, slot) to fill; quota 0 or less gives none."""
    types = F.array(*[F.lit(t) for t in day_types])
    hours = F.sequence(F.lit(FIRST_HOUR), F.lit(LAST_HOUR))
    open_hours = (
        quotas.where(F.col("adjusted_quota") > 0)
        .select(F.explode(types).alias("day_type"), *strata, "adjusted_quota")
        .select("day_type", *strata, F.explode(hours).alias("hour"), "adjusted_quota")
    )
    return count_up(open_hours, F.lit(0), F.col("adjusted_quota"), "slot").drop("adjusted_quota")
