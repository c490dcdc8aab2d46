"""Descriptive counts of the recent window: shares, breakdowns, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkaudit.config import NO, PRINCIPAL, RAN, YES
from linkaudit.functions.speed import share

FLAG_COLUMNS = ("meets_plan", "meets_up", "meets_down")


def _stacked(df: DataFrame, names: list[str], keys: list[str]) -> DataFrame:
    """One row per input row and column name, with whether it is considered.

    Status and beam consider every row, the compliance flags only rows of
    tests that ran.  The stacking is a projection; nothing is shuffled.
    """
    ran = F.col("status") == RAN
    items = [
        F.struct(
            F.lit(n).alias("column_name"),
            F.col(n).cast("string").alias("value"),
            (ran if n in FLAG_COLUMNS else F.lit(True)).alias("considered"),
        )
        for n in names
    ]
    return (
        df.select(*keys, F.explode(F.array(*items)).alias("_i"))
        .select(*keys, "_i.*")
        .where(F.col("considered").isNull() | F.col("considered"))
    )


def category_shares(
    df: DataFrame, names: list[str], keys: list[str] | None = None
) -> DataFrame:
    """Count and share of each non-null value of each column in ``names``.

    NULL values get no row but count in the denominator.  ``keys`` splits the
    shares further (for example per beam).
    """
    keys = keys or []
    counted = (
        _stacked(df, names, keys)
        .where(F.col("considered"))
        .groupBy(*keys, "column_name", "value")
        .count()
        .withColumnRenamed("count", "n")
    )
    w = Window.partitionBy(*keys, "column_name")
    return (
        counted.withColumn("share", share("n", F.sum("n").over(w)))
        .where(F.col("value").isNotNull())
        .select(*keys, "column_name", "value", "n", "share")
    )


def recent_category_shares(recent: DataFrame) -> DataFrame:
    return category_shares(recent, ["status", *FLAG_COLUMNS, "beam"])


def beam_status_breakdown(recent: DataFrame) -> DataFrame:
    """Per beam, shares of principal tests by status and by each flag."""
    principal = recent.where(F.col("source") == PRINCIPAL)
    return category_shares(principal, ["status", *FLAG_COLUMNS], keys=["beam"])


def site_success_counts(raw: DataFrame, recent: DataFrame) -> DataFrame:
    """Fleet size, sites with a successful principal test, and the rest."""
    with_success = (
        recent.where((F.col("source") == PRINCIPAL) & (F.col("status") == RAN))
        .select(F.count_distinct("site_id").alias("n"))
        .scalar()
    )
    return raw.select(F.count_distinct("site_id").alias("sites")).select(
        "sites",
        with_success.alias("sites_with_success"),
        (F.col("sites") - with_success).alias("critical_sites"),
    )


def hourly_compliance(recent: DataFrame) -> DataFrame:
    """Per hour and in total, successful tests meeting and missing the plan."""
    ok = recent.where((F.col("status") == RAN) & F.col("meets_plan").isin(YES, NO))
    out = ok.rollup("hour").agg(
        F.count_if(F.col("meets_plan") == YES).alias("si"),
        F.count_if(F.col("meets_plan") == NO).alias("no"),
        F.grouping("hour").alias("_total"),
    )
    total = F.col("si") + F.col("no")
    return out.select(
        F.when(F.col("_total") == 1, F.lit("All"))
        .otherwise(F.col("hour").cast("string"))
        .alias("hour_label"),
        "si",
        "no",
        total.alias("total"),
        share("si", total).alias("si_share"),
        share("no", total).alias("no_share"),
    )


def compliance_curve(recent: DataFrame) -> DataFrame:
    """Per plan and hour, ``SI`` share of principal tests: all and successful."""
    principal = recent.where((F.col("source") == PRINCIPAL) & F.col("plan").isNotNull())
    variants = F.when(F.col("status") == RAN, F.array(F.lit("all"), F.lit("successful"))).otherwise(
        F.array(F.lit("all"))
    )
    out = (
        principal.select("plan", "hour", "meets_plan", F.explode(variants).alias("variant"))
        .groupBy("variant", "plan", "hour")
        .agg(
            F.count_if(F.col("meets_plan") == YES).alias("si"),
            F.count_if(F.col("meets_plan") == NO).alias("no"),
        )
    )
    total = F.col("si") + F.col("no")
    return out.select(
        "variant", "plan", "hour", "si", "no", total.alias("total"), share("si", total).alias("si_share")
    )


def site_coverage(recent: DataFrame) -> DataFrame:
    """Distinct sites overall, per beam and per plan; null beams and plans form no group."""
    combos = recent.select("site_id", "beam", "plan").distinct()
    dims = F.array(
        F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("value")),
        F.struct(F.lit("beam").alias("dimension"), F.col("beam").cast("string").alias("value")),
        F.struct(F.lit("plan").alias("dimension"), F.col("plan").alias("value")),
    )
    stacked = combos.select("site_id", F.explode(dims).alias("_d")).select("site_id", "_d.*")
    return stacked.where(F.col("value").isNotNull()).groupBy("dimension", "value").agg(F.count_distinct("site_id").alias("sites"))
