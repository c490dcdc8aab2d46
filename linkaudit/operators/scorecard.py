"""Site x hour scorecards against the contracted speed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkaudit.config import CRITICAL, FAIR, GOOD, NO, YES
from linkaudit.operators.quantiles import small_group_percentiles
from linkaudit.functions.speed import (
    ADAPTIVE_QUANTILES,
    at_least,
    attainment_ratio,
    both_yes,
    combined_nearness,
    nearness,
    quantile_by_count,
    share,
)

SCORECARD_COLUMNS = [
    "site_id",
    "hour",
    "plan",
    "down_limit",
    "up_limit",
    "down_q",
    "up_q",
    "meets_down",
    "meets_up",
    "meets_plan",
    "down_ratio",
    "up_ratio",
    "near_down",
    "near_up",
    "near",
]


def adaptive_quantiles(
    tests: DataFrame, keys: list[str], speeds: tuple[str, ...] = ("down_kbps", "up_kbps")
) -> DataFrame:
    """Per group, a quantile of each speed chosen by its non-null count.

    At most 5 values use the median, 6 to 10 the 0.2 quantile, more the 0.1
    quantile, all linearly interpolated.  ``tests`` should be a stored table: it
    is read twice, once to find busy groups, whose values are spread over
    several tasks.
    """
    known = {f"_n_{c}": F.count(F.when(~F.isnan(c), F.col(c))) for c in speeds}
    q = small_group_percentiles(tests, keys, list(speeds), list(ADAPTIVE_QUANTILES), {"tests": F.count(F.lit(1)), **known})
    names = {"down_kbps": "down_q", "up_kbps": "up_q"}
    return q.select(
        *keys,
        "tests",
        *[quantile_by_count(f"_n_{c}", c).alias(names.get(c, f"{c}_q")) for c in speeds],
    )


def score_cells(cells: DataFrame, profile: DataFrame) -> DataFrame:
    """Attach each site's plan and limits and derive flags, ratios, nearness."""
    joined = cells.join(profile, "site_id", "left")
    return joined.select(
        "site_id",
        "hour",
        "plan",
        "down_limit",
        "up_limit",
        "down_q",
        "up_q",
        at_least("down_q", "down_limit").alias("meets_down"),
        at_least("up_q", "up_limit").alias("meets_up"),
        attainment_ratio("down_q", "down_limit").alias("down_ratio"),
        attainment_ratio("up_q", "up_limit").alias("up_ratio"),
    ).select(
        *SCORECARD_COLUMNS[:7],
        "meets_down",
        "meets_up",
        both_yes("meets_down", "meets_up").alias("meets_plan"),
        "down_ratio",
        "up_ratio",
        nearness("down_ratio").alias("near_down"),
        nearness("up_ratio").alias("near_up"),
    ).withColumn("near", combined_nearness("near_down", "near_up")).select(*SCORECARD_COLUMNS)


def site_summary(scorecard: DataFrame) -> DataFrame:
    """Per site and plan: hours met, hours failed, fail share and health."""
    met = F.count_if(F.col("meets_plan") == YES).alias("hours_met")
    failed = F.count_if(F.col("meets_plan") == NO).alias("hours_failed")
    out = scorecard.where(F.col("plan").isNotNull()).groupBy("site_id", "plan").agg(met, failed)
    fail_share = share("hours_failed", F.col("hours_met") + F.col("hours_failed"))
    return out.withColumn("fail_share", fail_share).withColumn(
        "health",
        F.when(F.col("fail_share") == 1, F.lit(CRITICAL))
        .when(F.col("fail_share") == 0, F.lit(GOOD))
        .otherwise(F.lit(FAIR)),
    )


def scorecard_preview(scorecard: DataFrame, n: int = 14) -> DataFrame:
    """The first ``n`` rows by site and hour (a top-k, not a full sort)."""
    return (
        scorecard.orderBy("site_id", "hour")
        .limit(n)
        .select("site_id", "hour", "plan", "down_q", "up_q", "meets_plan", "near")
    )
