"""Join helpers: broadcasts of a checked size only, and joins in which null keys are equal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables (calendars, plan limits, publication times) are broadcast
# only when they hold at most this many rows.
BROADCAST_ROW_LIMIT = 200_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows.

    The count runs one small job on the lookup side.  A larger side is
    returned unhinted, so the planner falls back to a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def held_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint that tasks hold ``df``, the much shorter side of a join with distinct keys, in memory.

    The longer side then needs no sorting.  A ``df`` of more than ``max_rows``
    rows is not broadcast; each task holds only its own partition of it.
    """
    few = df.limit(max_rows + 1).count() <= max_rows
    return df.hint("broadcast" if few else "shuffle_hash")


def join_groups(df: DataFrame, values: DataFrame, keys: list[str]) -> DataFrame:
    """Add the columns of ``values``, one row per group, to the rows of each group; null keys form groups too."""
    values = values.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    return df.join(values, same).drop(*(f"_of_{k}" for k in keys))
