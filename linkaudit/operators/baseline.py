"""Random comparison schedule.

Step 1 gives every site of the history one random open hour: sites and
slots are both put in a seeded random order and matched by position, which
is uniform over open slots.  Step 2 fills the free slots with sites drawn
uniformly with replacement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkaudit import session
from linkaudit.config import FIRST_HOUR, LAST_HOUR
from linkaudit.functions.hashing import seeded_hash, seeded_uniform_index
from linkaudit.operators.ranking import count_up, global_rank


def baseline_slots(size: DataFrame) -> DataFrame:
    """Every (hour, slot) of a list with ``size`` slots per hour (one-row table)."""
    hours = F.explode(F.sequence(F.lit(FIRST_HOUR), F.lit(LAST_HOUR))).alias("hour")
    return count_up(size.where(F.col("size") > 0).select(hours, "size"), F.lit(0), F.col("size"), "slot").drop("size")


def random_baseline(history: DataFrame, size: DataFrame, seed: int) -> DataFrame:
    """(hour, slot, site_id, draw) of a random schedule with ``size`` sites per hour.

    ``size`` is a one-row table; sizing it with the fleet rule guarantees
    room for every site (15 x ceil(0.3 N) >= N).  Ordered sites and slots are
    stored, so the history is not read again for each use.
    """
    sites = global_rank(
        history.select("site_id").distinct().withColumn("_h", seeded_hash(seed, F.lit("site"), "site_id")),
        "_h",
        "site_rank",
    ).drop("_h")
    sites = session.cut_lineage(sites, "sites")
    slots = global_rank(
        baseline_slots(size).withColumn("_h", seeded_hash(seed, F.lit("slot"), "hour", "slot")),
        "_h",
        "slot_rank",
    ).drop("_h")
    slots = session.cut_lineage(slots, "slots")
    cover = slots.join(sites, F.col("slot_rank") == F.col("site_rank")).select(
        "hour", "slot", "site_id", F.lit("cover").alias("draw")
    )
    fleet = sites.select(F.count(F.lit(1))).scalar()
    free = slots.where(F.col("slot_rank") >= fleet).withColumn(
        "_pick", seeded_uniform_index(seed, fleet, F.lit("draw"), "hour", "slot")
    )
    top_up = free.join(sites, F.col("_pick") == F.col("site_rank")).select(
        "hour", "slot", "site_id", F.lit("top_up").alias("draw")
    )
    return cover.unionByName(top_up)
