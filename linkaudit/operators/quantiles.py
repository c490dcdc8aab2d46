"""Exact percentiles that never gather a group in one task.

``percentile`` keeps one map of value counts per group and merges every
partial map of a group in a single task, so a busy group (one plan-hour over
the whole history, or a site holding a large share of all tests) funnels
into one reducer.  Here the work is spread by value instead:

1. ``(group, value) -> count`` is a plain aggregate, hashed on the value too,
   so a hot group lands on many partitions.
2. Per group, the size, distinct-value count and value range give the ranks
   the interpolation needs (``floor`` and ``ceil`` of ``p * (n - 1)``).
3. While a rank's value range holds more than ``final_distinct`` distinct
   values, a histogram of ``BUCKETS`` equal-width buckets over the range
   (one small aggregate, at most ``BUCKETS`` rows per range) narrows it to
   the bucket containing the rank, keeping the count of values below.
4. The narrowed ranges are small: their values are numbered by a window and
   the value at each rank is read off.  Groups that are small from the
   start (the usual case) skip straight to this step.

Where groups are few but hold much of the input (``few_groups``), even the
table of step 1 is long, and counting it fills the memory of tasks.  There the
values are first counted in coarse buckets; only those in the bucket of a
needed rank are then counted one by one, the others as one value per bucket.

The value-count table is stored once in the checkpoint folder, so the
input is evaluated a single time however many refinement rounds run.  The
result equals ``percentile`` (linear interpolation between the two closest
ranks) for every group of the input; NULL and NaN values are ignored and a
column without values in a group gives NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkaudit import session
from linkaudit.operators.joins import checked_broadcast, join_groups

BUCKETS = 1024
FINAL_DISTINCT = 200_000
MAX_LEVELS = 8
# Groups are counted together in so many parts to find those that may be large.
GROUP_PARTS = 65_536
# Coarse buckets per unit of the logarithm: values in one differ by about 1 %.
COARSE_STEPS = 100


def _bucket(buckets: int) -> Column:
    """Equal-width bucket of ``_v`` in ``[_lo, _hi]``; monotone in ``_v``."""
    ratio = (F.col("_v") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))
    inner = F.least(F.lit(buckets - 1), F.greatest(F.lit(0), F.floor(F.nanvl(ratio, F.lit(0.5)) * buckets)))
    return F.when(F.col("_v") >= F.col("_hi"), F.lit(buckets - 1)).otherwise(inner).cast("int")


def _in_range() -> Column:
    return (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))


def _before(partition: list[str], order: str, count: str) -> Column:
    """Sum of ``count`` over the earlier rows of the partition (0 for the first)."""
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(count).over(w), F.lit(0)).cast("long")


def _holds_rank() -> Column:
    start = F.col("_below") + F.col("_before")
    return (start <= F.col("_r")) & (F.col("_r") < start + F.col("_c"))


def _interpolate(pos: Column, lo_v: Column, hi_v: Column) -> Column:
    """``percentile``'s blend of the values at ``floor(pos)`` and ``ceil(pos)``."""
    lower, higher = F.floor(pos), F.ceil(pos)
    mixed = (higher - pos) * lo_v + (pos - lower) * hi_v
    return F.when((lower == higher) | (lo_v == hi_v), lo_v).otherwise(mixed)


def _at_ranks(table: DataFrame, gk: list[str], probs: list[float]) -> DataFrame:
    """Per group the values at ``floor`` and ``ceil`` of each needed rank (``_lo0``, ``_hi0``, ...), its size and rows.

    ``table`` holds (gk, _v, _c) with NULL ``_v`` for missing values; the
    aggregate runs on the window's partitioning, so no further shuffle.
    """
    valid = F.col("_v").isNotNull()
    known = F.when(valid, F.col("_c")).otherwise(F.lit(0))
    ordered = Window.partitionBy(*gk).orderBy("_v")
    before = F.coalesce(F.sum(known).over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum(known).over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    numbered = table.select(*gk, "_v", "_c", before.alias("_before"), total.alias("_n"))

    def at(rank: Column) -> Column:
        holds = valid & (F.col("_before") <= rank) & (rank < F.col("_before") + F.col("_c"))
        return F.max(F.when(holds, F.col("_v")))

    aggs = [F.max("_n").alias("_n"), F.sum("_c").alias("_rows")]
    for i, p in enumerate(probs):
        pos = (F.col("_n") - 1).cast("double") * F.lit(float(p))
        aggs += [at(F.floor(pos)).alias(f"_lo{i}"), at(F.ceil(pos)).alias(f"_hi{i}")]
    return numbered.groupBy(*gk).agg(*aggs)


def _narrow(table: DataFrame, gk: list[str], probs: list[float]) -> DataFrame:
    """Groups of few distinct values: one window numbers them, one aggregate reads the ranks."""
    per = _at_ranks(table, gk, probs)
    q = F.array(
        *[
            _interpolate((F.col("_n") - 1).cast("double") * F.lit(float(p)), F.col(f"_lo{i}"), F.col(f"_hi{i}"))
            for i, p in enumerate(probs)
        ]
    )
    return per.select(*gk, "_n", "_rows", F.when(F.col("_n") > 0, q).alias("_q"))


def _merge_far_values(values: DataFrame, gk: list[str], probs: list[float]) -> DataFrame:
    """``values`` with one value for each coarse bucket that holds no needed rank.

    Buckets keep their order and their rows, so the values at the ranks stay the same.
    """
    bucket = F.floor(F.signum("_v") * F.log1p(F.abs("_v")) * COARSE_STEPS)
    counts = values.groupBy(*gk, bucket.alias("_v")).agg(F.sum("_w").alias("_c"))
    ends = [F.col(f"_{end}{i}") for i in range(len(probs)) for end in ("lo", "hi")]
    near = session.cut_lineage(_at_ranks(counts, gk, probs).select(*gk, F.array(*ends).alias("_near")))
    middle = bucket + 0.5
    merged = F.signum(middle) * F.expm1(F.abs(middle) / COARSE_STEPS)
    value = F.when(F.array_contains("_near", bucket), F.col("_v")).otherwise(merged)
    return join_groups(values, checked_broadcast(near), gk).select(*gk, "_w", value.alias("_v"))


def _wide(
    counts: DataFrame, gk: list[str], probs: list[float], final_distinct: int, buckets: int, max_levels: int
) -> DataFrame:
    """Groups of many distinct values: narrow each needed rank by histograms first."""
    sizes = counts.groupBy(*gk).agg(
        F.sum("_c").alias("_n"),
        F.count(F.lit(1)).alias("_d"),
        F.min("_v").alias("_lo"),
        F.max("_v").alias("_hi"),
    )
    positions = [(F.col("_n") - 1).cast("double") * F.lit(float(p)) for p in probs]
    ranks = F.array_distinct(
        F.array(*[x for pos in positions for x in (F.floor(pos).cast("long"), F.ceil(pos).cast("long"))])
    )
    sizes = session.cut_lineage(sizes)
    targets = sizes.select(*gk, F.explode(ranks).alias("_r"), "_lo", "_hi", F.lit(0).cast("long").alias("_below"), "_d")

    settled = []
    for _ in range(max_levels):
        wide = targets.where(F.col("_d") > final_distinct)
        if wide.isEmpty():
            break
        settled.append(targets.where(F.col("_d") <= final_distinct))
        ranges = wide.select(*gk, "_lo", "_hi").distinct()
        hist = (
            counts.join(ranges, gk)
            .where(_in_range())
            .groupBy(*gk, "_lo", "_hi", _bucket(buckets).alias("_b"))
            .agg(
                F.sum("_c").alias("_c"),
                F.count(F.lit(1)).alias("_bd"),
                F.min("_v").alias("_blo"),
                F.max("_v").alias("_bhi"),
            )
        )
        hist = hist.withColumn("_before", _before([*gk, "_lo", "_hi"], "_b", "_c"))
        targets = session.cut_lineage(
            wide.drop("_d")
            .join(hist, [*gk, "_lo", "_hi"])
            .where(_holds_rank())
            .select(
                *gk,
                "_r",
                F.col("_blo").alias("_lo"),
                F.col("_bhi").alias("_hi"),
                (F.col("_below") + F.col("_before")).alias("_below"),
                F.col("_bd").alias("_d"),
            )
        )
    settled.append(targets)
    final = reduce(DataFrame.unionByName, settled).drop("_d")

    ranges = final.select(*gk, "_lo", "_hi").distinct()
    candidates = counts.join(ranges, gk).where(_in_range())
    candidates = candidates.withColumn("_before", _before([*gk, "_lo", "_hi"], "_v", "_c"))
    picked = final.join(candidates, [*gk, "_lo", "_hi"]).where(_holds_rank()).select(*gk, "_r", "_v")
    at_rank = picked.groupBy(*gk).agg(F.map_from_entries(F.collect_list(F.struct("_r", "_v"))).alias("_at"))
    q = F.array(
        *[
            _interpolate(pos, F.element_at("_at", F.floor(pos).cast("long")), F.element_at("_at", F.ceil(pos).cast("long")))
            for pos in positions
        ]
    )
    return sizes.select(*gk, "_n").join(at_rank, gk).select(*gk, "_n", q.alias("_q"))


def exact_percentiles(
    df: DataFrame,
    keys: list[str],
    columns: list[str],
    probs: list[float],
    names: list[str] | None = None,
    count_names: list[str] | None = None,
    rows_name: str | None = None,
    weight: str | None = None,
    few_groups: bool = False,
    final_distinct: int = FINAL_DISTINCT,
    buckets: int = BUCKETS,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Per group of ``keys``: ``array<double>`` of the ``probs`` of each column.

    Column ``columns[i]`` yields ``names[i]`` (default: the column name) and,
    when ``count_names`` is given, its non-null count as ``count_names[i]``;
    ``rows_name`` adds the group's row count.  ``weight`` names a whole-number
    column that says how often a row counts.  Groups (per column) with at
    most ``final_distinct`` distinct values are finished by one window;
    larger ones are narrowed by histograms first.  ``few_groups`` says that
    the groups are few and large; the rows are then stored and read twice.
    """
    names = names or list(columns)
    gk = [*keys, "_m"]
    if few_groups:
        df = session.cut_lineage(df.select(*keys, *columns, *([weight] if weight else [])), "values")
    stacked = F.explode(
        F.array(*[F.struct(F.lit(i).alias("_m"), F.col(c).cast("double").alias("_v")) for i, c in enumerate(columns)])
    )
    times = (F.lit(1) if weight is None else F.col(weight)).cast("long").alias("_w")
    values = df.select(*keys, times, stacked.alias("_s")).select(
        *keys, "_w", "_s._m", F.when(~F.isnan("_s._v"), F.col("_s._v")).alias("_v")
    )
    if few_groups:
        values = _merge_far_values(values, gk, probs)
    table = session.cut_lineage(values.groupBy(*gk, "_v").agg(F.sum("_w").alias("_c")))

    distinct = table.where(F.col("_v").isNotNull()).groupBy(*gk).agg(F.count(F.lit(1)).alias("_d"))
    wide_keys = distinct.where(F.col("_d") > final_distinct).select(*gk)
    if wide_keys.isEmpty():
        per_column = _narrow(table, gk, probs)
    else:
        wide_keys = session.cut_lineage(wide_keys)
        narrow_part = _narrow(table.join(wide_keys, gk, "left_anti"), gk, probs)
        wide_counts = table.where(F.col("_v").isNotNull()).join(wide_keys, gk, "left_semi")
        rows = table.join(wide_keys, gk, "left_semi").groupBy(*gk).agg(F.sum("_c").alias("_rows"))
        wide_part = _wide(wide_counts, gk, probs, final_distinct, buckets, max_levels).join(rows, gk)
        per_column = narrow_part.unionByName(wide_part)

    aggs = [F.first(F.when(F.col("_m") == i, F.col("_q")), ignorenulls=True).alias(n) for i, n in enumerate(names)]
    aggs += [
        F.coalesce(F.sum(F.when(F.col("_m") == i, F.col("_n"))), F.lit(0)).cast("long").alias(n)
        for i, n in enumerate(count_names or [])
    ]
    if rows_name:
        aggs.append(F.sum(F.when(F.col("_m") == 0, F.col("_rows"))).cast("long").alias(rows_name))
    return per_column.groupBy(*keys).agg(*aggs)


def small_group_percentiles(
    df: DataFrame,
    keys: list[str],
    columns: list[str],
    probs: list[float],
    counts: dict[str, Column],
    most_rows: int = FINAL_DISTINCT,
) -> DataFrame:
    """:func:`exact_percentiles` for very many groups of mostly few rows, such as site-hours.

    Rows are shuffled once and each group's values are sorted where they meet.
    Only groups that may hold more than ``most_rows`` rows are spread by value.
    ``counts`` names further aggregates over the same groups.  ``df`` is read
    twice, so it should be a stored table.
    """
    part = F.pmod(F.xxhash64(*keys), F.lit(GROUP_PARTS))
    sizes = df.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # Every part listed holds over ``most_rows`` rows, so there are few.
    large = [r["_part"] for r in sizes.where(F.col("_n") > most_rows).collect()]
    further = [c.alias(name) for name, c in counts.items()]
    values = [F.col(c).cast("double") for c in columns]
    sorted_values = [
        F.sort_array(F.collect_list(F.when(~F.isnan(v), v))).alias(f"_values{i}") for i, v in enumerate(values)
    ]

    def at(i: int, p: float) -> Column:
        pos = (F.size(f"_values{i}") - 1).cast("double") * F.lit(float(p))
        lower, higher = (F.get(f"_values{i}", r(pos).cast("int")) for r in (F.floor, F.ceil))
        return _interpolate(pos, lower, higher)

    found = [
        F.when(F.size(f"_values{i}") > 0, F.array(*[at(i, p) for p in probs])).alias(c) for i, c in enumerate(columns)
    ]
    few = df.where(~part.isin(large)) if large else df
    out = few.repartition(*keys).groupBy(*keys).agg(*sorted_values, *further).select(*keys, *found, *counts)
    if not large:
        return out
    many = df.where(part.isin(large))
    spread = exact_percentiles(many, keys, columns, probs)
    return out.unionByName(join_groups(spread, many.groupBy(*keys).agg(*further), keys))
