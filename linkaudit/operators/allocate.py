"""The five placement passes that fill the hourly test schedule.

Every pass handles all groups ``G`` (day type plus stratum columns) at once.
``quota`` is a group's hourly slot count and ``load`` the rows already placed
in an hour.  Passes, in order, with their cause labels:

1. ``1.m_aps``  each site asks for its best open hour; overloaded hours keep
   the sites with most to lose elsewhere (bounded rounds, see
   :func:`assign_by_regret`).
2. ``2.bajos``  sites whose best hour is below contract are dealt over the
   hours back and forth, worst first, into a reserve kept for them.
3. ``3.sin_E``  leftover sites take the emptiest (or a random) open hour.
4. ``4.mc_hora`` reliable site-hours are added while the hour has room.
5. ``5.mc``     remaining slots go to the best-ranked sites not yet there.

Rows are numbered by :func:`~linkaudit.operators.ranking.rank_within`; with
several ``ranges`` no task sorts a whole group, however large the fleet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkaudit import session
from linkaudit.config import (
    CAUSE_LEFTOVER,
    CAUSE_LOW,
    CAUSE_RANKED,
    CAUSE_REGRET,
    CAUSE_RELIABLE,
    FIRST_HOUR,
    HOURS,
    LAST_HOUR,
)
from linkaudit.functions.hashing import seeded_hash
from linkaudit.functions.speed import int_div
from linkaudit.operators.joins import join_groups
from linkaudit.operators.ranking import count_up, rank_within

PLACED_COLUMNS = ["hour", "slot", "site_id", "cause"]


def reserve_per_hour(count: Column, rounding: str) -> Column:
    """Slots each hour keeps for ``count`` low sites."""
    if rounding == "ceil":
        return int_div(count + (HOURS - 1), HOURS)
    return int_div(count, HOURS) + 1


def serpentine_low_sites(low: DataFrame, keys: list[str], rounding: str = "ceil", ranges: int = 1) -> DataFrame:
    """Deal low sites over hours 6->20, 20->6, ... worst margin first.

    Rank ``r`` counts from 0 by margin, then site.  Even laps run forward,
    odd laps backward, so ranks 0, 14, 15, 29, 30 get hours 6, 20, 20, 6, 6.
    """
    order = [F.col("margin").asc(), F.col("site_id").asc()]
    ranked = rank_within(low.select(*keys, "site_id", "margin"), keys, order, ranges, "low_rank")
    ranked = ranked.withColumn("low_rank", F.col("low_rank") - 1)
    offset = F.pmod(F.col("low_rank"), F.lit(HOURS))
    forward = int_div(F.col("low_rank"), HOURS) % 2 == 0
    hour = F.when(forward, FIRST_HOUR + offset).otherwise(LAST_HOUR - offset).cast("int")
    reserve = reserve_per_hour(F.count(F.lit(1)), rounding).cast("long")
    return join_groups(ranked, low.groupBy(*keys).agg(reserve.alias("reserve")), keys).select(
        *keys, "site_id", hour.alias("hour"), F.lit(CAUSE_LOW).alias("cause"), "reserve", "low_rank"
    )


def _option_struct() -> Column:
    """Sort key of one option: non-NULL margin first, margin desc, n desc, hour."""
    return F.struct(
        F.col("margin").isNull().cast("int").alias("k_null"),
        (-F.col("margin")).alias("k_margin"),
        (-F.col("n")).alias("k_n"),
        F.col("hour").alias("hour"),
        F.col("margin").alias("margin"),
        F.col("n").alias("n"),
    )


def site_options(options: DataFrame, keys: list[str]) -> DataFrame:
    """One row per group and site with its (at most 15) options, best first."""
    return options.groupBy(*keys, "site_id").agg(
        F.array_sort(F.collect_list(_option_struct())).alias("opts")
    )


def _first_choice(sites: DataFrame) -> DataFrame:
    """Add the hour of each site's best option, and the regret against its second one."""
    first, second = F.get("opts", 0), F.get("opts", 1)
    return sites.withColumns({"hour": first["hour"], "regret": first["margin"] - second["margin"]})


def _overflow(choices: DataFrame, capacity: DataFrame, keys: list[str]) -> DataFrame:
    """(G, hour, demand, capacity) of the hours that more sites chose than they can take."""
    demand = choices.groupBy(*keys, "hour").agg(F.count(F.lit(1)).alias("demand"))
    return demand.join(capacity, keys).where(F.col("demand") > F.col("capacity"))


def assign_by_regret(
    options: DataFrame, capacity: DataFrame, keys: list[str], max_rounds: int = HOURS + 1, ranges: int = 1
) -> DataFrame:
    """Give each site its best open hour, closing overloaded hours one per round.

    ``options``: (G, site_id, hour, margin, n); ``capacity``: (G, capacity).
    Each round every group's most demanded overloaded hour (ties: earlier
    hour) keeps its ``capacity`` sites with the largest regret (NULL first,
    then site descending) and closes.  When no hour overflows, the remaining
    sites get their choice.  Sites with no open option left get no row.
    At most one round per hour plus a final one run.  One table is stored per
    round, with the sites just placed and those still asking with the options
    left to them, so the plan stays flat.  Returns (G, site_id, hour, round).
    """
    capacity = session.cut_lineage(capacity, "capacity")
    asking = _first_choice(session.cut_lineage(site_options(options, keys), "options"))
    placed = []
    for i in range(max_rounds):
        # At most one row per group.
        pick_w = Window.partitionBy(*keys).orderBy(F.col("demand").desc(), F.col("hour").asc())
        picked = _overflow(asking, capacity, keys).withColumn("_r", F.row_number().over(pick_w)).where("_r = 1")
        if i == max_rounds - 1 or picked.isEmpty():
            placed.append(asking.select(*keys, "site_id", "hour", F.lit(i).alias("round")))
            break
        full = picked.select(*keys, F.col("hour").alias("_full"), "capacity")
        marked = asking.join(full, keys, "left").withColumn("_asks_full", F.col("hour") == F.col("_full"))
        order = [F.col("regret").desc_nulls_first(), F.col("site_id").desc()]
        ranked = rank_within(marked, [*keys, "_asks_full"], order, ranges, "_r")
        keeps = F.coalesce(F.col("_asks_full") & (F.col("_r") <= F.col("capacity")), F.lit(False))
        left = F.filter("opts", lambda o: ~o["hour"].eqNullSafe(F.col("_full")))
        done = session.cut_lineage(ranked.select(*keys, "site_id", "hour", left.alias("opts"), keeps.alias("keeps")), "round")
        placed.append(done.where("keeps").select(*keys, "site_id", "hour", F.lit(i).alias("round")))
        asking = _first_choice(done.where(~F.col("keeps") & (F.size("opts") > 0)).drop("keeps"))
    return reduce(DataFrame.unionByName, placed)


def hour_overflow(options: DataFrame, capacity: DataFrame, keys: list[str]) -> DataFrame:
    """First-choice demand per group and hour above capacity, with the excess."""
    over = _overflow(_first_choice(site_options(options, keys)), capacity, keys)
    return over.withColumn("excess", F.col("demand") - F.col("capacity"))


def number_slots(
    placed: DataFrame, keys: list[str], order: list[Column], start: DataFrame | None = None, ranges: int = 1
) -> DataFrame:
    """Slot positions within each group and hour, after the current ``load``.

    ``start``: (G, hour, load) of rows already placed; missing means 0.
    """
    numbered = rank_within(placed, [*keys, "hour"], order, ranges, "_pos")
    if start is not None:
        numbered = numbered.join(start, [*keys, "hour"], "left")
        base = F.coalesce(F.col("load"), F.lit(0))
    else:
        base = F.lit(0)
    return numbered.withColumn("slot", (base + F.col("_pos") - 1).cast("int")).drop("_pos", "load")


def hour_loads(grid_hours: DataFrame, placed: DataFrame, keys: list[str]) -> DataFrame:
    """(G, hour, quota, load) for every hour of every group."""
    counts = placed.groupBy(*keys, "hour").agg(F.count(F.lit(1)).alias("load"))
    return grid_hours.join(counts, [*keys, "hour"], "left").withColumn(
        "load", F.coalesce(F.col("load"), F.lit(0)).cast("long")
    )


def group_hours(groups: DataFrame, keys: list[str]) -> DataFrame:
    """(G, hour, quota) for the 15 test hours of each group with its quota."""
    hours = F.explode(F.sequence(F.lit(FIRST_HOUR), F.lit(LAST_HOUR))).alias("hour")
    return groups.select(*keys, "quota", hours)


def free_slots(loads: DataFrame, keys: list[str]) -> DataFrame:
    """Open (G, hour, slot) positions from each hour's load up to its quota."""
    open_hours = loads.where(F.col("load") < F.col("quota"))
    return count_up(open_hours, F.col("load"), F.col("quota"), "slot").select(*keys, "hour", "slot")


def place_leftovers(
    leftovers: DataFrame, loads: DataFrame, keys: list[str], placement: str, seed: int, ranges: int = 1
) -> DataFrame:
    """Cause ``3.sin_E``: each leftover site in turn takes an open slot.

    ``leftovers``: (G, site_id, first_seq).  Taking the emptiest hour each
    time (ties: earlier hour) visits free slots in (slot, hour) order, so the
    k-th leftover gets the k-th free slot.  ``random`` ranks the free slots
    by a seeded hash instead, uniform over open slots.  A leftover without a
    free slot fails the job: the quota cannot cover the group.
    """
    slots = free_slots(loads, keys)
    if placement == "least_loaded":
        slot_order = [F.col("slot").asc(), F.col("hour").asc()]
    else:
        slot_order = [seeded_hash(seed, *keys, "hour", "slot").asc()]
    ranked_slots = rank_within(slots, keys, slot_order, ranges, "_k")
    ranked_sites = rank_within(leftovers, keys, [F.col("first_seq").asc(), F.col("site_id").asc()], ranges, "_k")
    joined = ranked_sites.join(ranked_slots, [*keys, "_k"], "left")
    message = F.format_string(
        "no open slot left for site %d: the hourly quota cannot cover its group", F.col("site_id")
    )
    hour = F.when(F.col("hour").isNull(), F.raise_error(message)).otherwise(F.col("hour"))
    return joined.select(
        *keys, hour.cast("int").alias("hour"), "slot", "site_id", F.lit(CAUSE_LEFTOVER).alias("cause")
    )


def fill_reliable(reliable: DataFrame, placed: DataFrame, loads: DataFrame, keys: list[str], ranges: int = 1) -> DataFrame:
    """Cause ``4.mc_hora``: reliable site-hours in site order while there is room."""
    candidates = reliable.select(*keys, "site_id", "hour").join(
        placed.select(*keys, "hour", "site_id"), [*keys, "hour", "site_id"], "left_anti"
    )
    open_loads = loads.where(F.col("load") < F.col("quota"))
    return (
        rank_within(candidates.join(open_loads, [*keys, "hour"]), [*keys, "hour"], [F.col("site_id").asc()], ranges, "_r")
        .where(F.col("_r") <= F.col("quota") - F.col("load"))
        .select(
            *keys,
            "hour",
            (F.col("load") + F.col("_r") - 1).cast("int").alias("slot"),
            "site_id",
            F.lit(CAUSE_RELIABLE).alias("cause"),
        )
    )


def fill_ranked(ranked: DataFrame, placed: DataFrame, loads: DataFrame, keys: list[str], ranges: int = 1) -> DataFrame:
    """Cause ``5.mc``: fill the remaining slots in rank order, skipping sites present.

    At most ``load`` of an hour's top ``quota`` ranks are already there, so
    only ranks up to the quota are paired with the open hours: the pairing is
    no larger than the slot grid.  An hour stays short when ranks run out.
    """
    open_loads = loads.where(F.col("load") < F.col("quota"))
    top = ranked.join(open_loads.select(*keys, "quota").distinct(), keys).where(
        F.col("rank") <= F.col("quota")
    )
    pairs = top.select(*keys, "site_id", "rank").join(open_loads, keys)
    pairs = pairs.join(placed.select(*keys, "hour", "site_id"), [*keys, "hour", "site_id"], "left_anti")
    return (
        rank_within(pairs, [*keys, "hour"], [F.col("rank").asc()], ranges, "_r")
        .where(F.col("_r") <= F.col("quota") - F.col("load"))
        .select(
            *keys,
            "hour",
            (F.col("load") + F.col("_r") - 1).cast("int").alias("slot"),
            "site_id",
            F.lit(CAUSE_RANKED).alias("cause"),
        )
    )


def regret_placements(assigned: DataFrame, keys: list[str], ranges: int = 1) -> DataFrame:
    """Cause ``1.m_aps`` rows numbered by site within each hour."""
    numbered = number_slots(assigned, keys, [F.col("site_id").asc()], ranges=ranges)
    return numbered.select(*keys, "hour", "slot", "site_id", F.lit(CAUSE_REGRET).alias("cause"))


def low_placements(serpentine: DataFrame, first_pass: DataFrame, keys: list[str], ranges: int = 1) -> DataFrame:
    """Cause ``2.bajos`` rows numbered after the regret pass in each hour."""
    loads = first_pass.groupBy(*keys, "hour").agg(F.count(F.lit(1)).alias("load"))
    numbered = number_slots(serpentine, keys, [F.col("low_rank").asc()], loads, ranges)
    return numbered.select(*keys, "hour", "slot", "site_id", F.lit(CAUSE_LOW).alias("cause"))
