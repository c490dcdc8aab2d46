"""Satellite beam cap: find overloaded beam-hours and repair the schedule.

A satellite beam carries at most ``cap`` scheduled sites per hour, counted
across all strata of a day type.  Repair evicts spare-slot rows (causes
``5.mc`` then ``4.mc_hora``) and refills the freed slots with random reliable
sites of the same stratum that are not on a beam.  Evicted sites are on a
beam and replacements are not, so repairing one beam never changes another
beam's count: all evictions of a group and hour are refilled in one draw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkaudit.config import (
    CAUSE_RANKED,
    CAUSE_RELIABLE,
    CRITICAL,
    NO_BEAM,
)
from linkaudit.functions.hashing import seeded_hash
from linkaudit.operators.ranking import rank_within


def beam_load(schedule: DataFrame, beams: DataFrame) -> DataFrame:
    """Rows per day type, hour and satellite beam (beam -1 and unknown excluded)."""
    with_beam = schedule.join(beams.select("site_id", "beam"), "site_id", "left")
    return (
        with_beam.where(F.col("beam").isNotNull() & (F.col("beam") != NO_BEAM))
        .groupBy("day_type", "hour", "beam")
        .agg(F.count(F.lit(1)).alias("sites"))
    )


def beam_overload(schedule: DataFrame, beams: DataFrame, cap: int) -> DataFrame:
    """Beam-hours above ``cap`` with their excess."""
    return (
        beam_load(schedule, beams)
        .where(F.col("sites") > cap)
        .withColumn("excess", F.col("sites") - cap)
        .select("day_type", "hour", "beam", "sites", "excess")
    )


def replacement_pool(rates: DataFrame, beams: DataFrame, keys: list[str]) -> DataFrame:
    """Sites whose every successful test met the plan and that are not on a beam."""
    return (
        rates.where(F.col("pass_rate") == 1)
        .join(beams.select("site_id", "beam"), "site_id")
        .where(F.col("beam") == NO_BEAM)
        .select(*keys, "site_id", "passes")
    )


def enforce_beam_cap(
    schedule: DataFrame, beams: DataFrame, pool: DataFrame, keys: list[str], cap: int, seed: int, ranges: int = 1
) -> DataFrame:
    """Evict spare-slot satellite rows above the cap and refill from ``pool``.

    Best effort: a cell whose excess is made of other causes stays over the
    cap, and a short pool leaves the hour short.  Replacements take the freed
    slots in order, with cause ``5.mc``.
    """
    with_beam = schedule.join(beams.select("site_id", "beam"), "site_id", "left")
    over = beam_overload(schedule, beams, cap).select("day_type", "hour", "beam", "excess")
    spare = with_beam.join(over, ["day_type", "hour", "beam"]).where(F.col("cause").isin(CAUSE_RANKED, CAUSE_RELIABLE))
    last_first = [F.col("cause").desc(), F.col("site_id").asc(), *[F.col(k).asc() for k in keys if k != "day_type"]]
    evicted = (
        rank_within(spare, ["day_type", "hour", "beam"], last_first, ranges, "_r")
        .where(F.col("_r") <= F.col("excess"))
        .select(*keys, "hour", "slot", "site_id")
    )
    freed = rank_within(evicted, [*keys, "hour"], [F.col("slot").asc()], ranges, "_k").select(*keys, "hour", "slot", "_k")
    hours = freed.select(*keys, "hour").distinct()
    in_hour = schedule.select("day_type", "hour", "site_id").distinct()
    able = hours.join(pool.select(*keys, "site_id"), keys).join(in_hour, ["day_type", "hour", "site_id"], "left_anti")
    drawn = (
        rank_within(able, [*keys, "hour"], [seeded_hash(seed, "day_type", "hour", "site_id").asc()], ranges, "_k")
        .join(freed, [*keys, "hour", "_k"])
        .select(*keys, "hour", "slot", "site_id", F.lit(CAUSE_RANKED).alias("cause"))
    )
    kept = schedule.join(evicted, [*keys, "hour", "slot", "site_id"], "left_anti")
    return kept.unionByName(drawn)


def enrich_schedule(
    schedule: DataFrame, rates: DataFrame, attributes: DataFrame, stats: DataFrame, keys: list[str]
) -> DataFrame:
    """Add pass counts and health (missing: critical), beam and that hour's stats."""
    r = rates.select(
        *keys, "site_id", "passes", "fails", F.col("pass_rate").alias("site_pass_rate"), "health"
    )
    s = stats.select(*keys, "site_id", "hour", "margin", "n", F.col("pass_rate").alias("hour_pass_rate"))
    attrs = attributes.select("site_id", "beam", *[c for c in ("plan", "phase") if c not in keys])
    out = (
        schedule.join(r, [*keys, "site_id"], "left")
        .join(attrs, "site_id", "left")
        .join(s, [*keys, "site_id", "hour"], "left")
    )
    return out.withColumn("health", F.coalesce(F.col("health"), F.lit(CRITICAL)))
