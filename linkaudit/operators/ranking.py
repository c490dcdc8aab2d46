"""Row numbers of large groups without sorting a group in one task.

A window sorts each of its groups in one task.  Here rows are first spread
over ranges of their ordering key, each range is numbered on its own, and a
tiny table of cumulative range counts turns local numbers into whole ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkaudit import session
from linkaudit.operators.joins import join_groups

# Hex digits of the ordering key that pick the bucket (16 ** 3 = 4096 buckets).
PREFIX_DIGITS = 3
# Rows that one task numbers.
ROWS_PER_RANGE = 1_000_000
# Numbers that one row is expanded to at a time.
CHUNK = 100_000


def global_rank(df: DataFrame, hex_key: str, name: str = "rank") -> DataFrame:
    """Add ``name`` = 0-based position of each row by the hex string ``hex_key``.

    The key must be a fixed-width lowercase hex string (an md5 digest), so
    its prefix order equals its full order.  Ties are broken by nothing, so
    the key should be unique.
    """
    bucket = F.conv(F.substring(F.col(hex_key), 1, PREFIX_DIGITS), 16, 10).cast("int")
    with_bucket = df.withColumn("_bucket", bucket)
    counts = with_bucket.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(hex_key)) - 1
    return (
        with_bucket.withColumn("_local", local)
        .join(offsets, "_bucket")
        .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local")).cast("long"))
        .drop("_bucket", "_local", "_off")
    )


def ranges_for(stored: DataFrame) -> int:
    """How many ranges hold the rows of a stored table, at about a million each."""
    return max(1, -(-stored.count() // ROWS_PER_RANGE))


def rank_within(df: DataFrame, keys: list[str], order: Sequence[Column], ranges: int = 1, name: str = "rank") -> DataFrame:
    """Add ``name``, the place of each row in its group, from 1.

    ``order`` should tell all rows of a group apart.  With several ``ranges``
    the rows are sorted into that many tasks, so a group may be of any size;
    the numbers are the same.
    """
    if ranges == 1:
        return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    # Stored, since another run of the sort could cut the ranges elsewhere.
    cut = df.repartitionByRange(ranges, *keys, *order).withColumn("_range", F.spark_partition_id())
    cut = session.cut_lineage(cut, "ranges")
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = cut.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    local = F.row_number().over(Window.partitionBy(*keys, "_range").orderBy(*order))
    numbered = join_groups(cut.withColumn(name, local), offsets, [*keys, "_range"])
    return numbered.withColumn(name, F.col(name) + F.col("_before")).drop("_range", "_before")


def count_up(df: DataFrame, first: Column, end: Column, name: str) -> DataFrame:
    """One row for each integer from ``first`` up to, but without, ``end``; long runs are made by many tasks."""
    first, last = first.cast("long"), F.greatest(first, end - 1).cast("long")
    chunks = df.withColumns({"_from": F.explode(F.sequence(first, last, F.lit(CHUNK).cast("long"))), "_last": last})
    spread = chunks.repartition(*chunks.columns)
    numbers = F.sequence("_from", F.least(F.col("_from") + (CHUNK - 1), F.col("_last")))
    return spread.withColumn(name, F.explode(numbers.cast("array<int>"))).drop("_from", "_last")
