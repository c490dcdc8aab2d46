"""Mixes sources to target weights by balanced sampling (the cube method).

Each document gets the expected number of copies that its source's target
asks for.  Whole copies are certain; what is left is an inclusion probability.
Probabilities move, a few documents at a time, along directions that leave the
expected words and the expected number of documents unchanged, until one of
them becomes 0 or 1.  Only the last two of each group stay open.  Groups are
seeded parts of a source, so no source is too large for a task; their open
documents are balanced again, until one group per source remains.  There the
last few documents are settled together, as near to the totals as they allow.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkaudit import session
from linkaudit.operators.joins import checked_broadcast

GROUP_ROWS = 2_000
NEAR = 1e-9
# Documents of each source that wait for the landing, and what one document too many costs there, in mean sizes.
LANDING = 12
COUNT_WEIGHT = 0.01


def targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    Sources in code point order, null last, take ``weights`` in turn and share
    ``share`` times all sizes.  No target exceeds ``most`` times its source;
    what is above goes to the others by weight.  The number of sources decides
    the size of this table, not that of documents.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn.cast("int") + 1))
    # Sources reach their cap in the order of cap per weight, so the full ones come first.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    capped = weighted.withColumn("cap", most * F.col("source_size"))
    level = capped.withColumns(
        {
            "left": share * F.sum("source_size").over(everything)
            - F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
            "weights_left": F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)),
        }
    ).withColumn("rate", F.col("left") / F.col("weights_left"))
    open_rate = F.when(F.col("rate") * F.col("weight") <= F.col("cap"), F.col("rate"))
    # Later rates are lower, as they take even more sources for full.
    found = level.withColumn("open", F.max(open_rate).over(everything))
    target = F.least(F.col("cap"), F.coalesce(F.col("open") * F.col("weight"), F.col("cap")))
    return found.select("source", "source_size", target.alias("target"))


def _move(chance: list[float], at: list[int], along: list[float], draw: random.Random) -> None:
    """Move the chances at ``at`` up or down the direction ``along`` until one is 0 or 1; none changes on average."""
    room = lambda sign: min(
        (1 - chance[i] if sign * u > 0 else chance[i]) / abs(u) for i, u in zip(at, along) if u
    )
    up, down = room(1), room(-1)
    step = up if draw.random() * (up + down) < down else -down
    for i, u in zip(at, along):
        moved = chance[i] + step * u
        chance[i] = 0.0 if moved < NEAR else 1.0 if moved > 1 - NEAR else moved


def _fly(sizes: list[float], chance: list[float], rows: list[int], draw: random.Random) -> list[int]:
    """Settle the chances of ``rows`` in turn; at most two stay open and are returned.

    Three open documents have one direction that keeps both totals.
    """
    waiting: list[int] = []
    for i in rows:
        waiting.append(i)
        while len(waiting) == 3:
            a, b, c = (sizes[j] for j in waiting)
            along = [b - c, c - a, a - b]
            _move(chance, waiting, along if any(along) else [1.0, -1.0, 0.0], draw)
            waiting = [j for j in waiting if 0 < chance[j] < 1]
    return waiting


def balance(sizes: list[float], chance: list[float], draw: random.Random, land: bool) -> list[float]:
    """Chances after the flight; with ``land`` all are 0 or 1, else at most two stay open.

    For the landing a few documents of all sizes wait on the ground.  Of all
    subsets of these and the last open ones, the one nearest to the expected
    words, then to the expected number of documents, is taken.
    """
    chance = list(chance)
    rows = [i for i, c in enumerate(chance) if 0 < c < 1]
    aside = rows[:: max(1, -(-len(rows) // LANDING))] if land else []
    waiting = _fly(sizes, chance, [i for i in rows if i not in set(aside)], draw)
    if land and (last := waiting + aside):
        subsets = np.arange(1 << len(last))[:, None] >> np.arange(len(last)) & 1
        size, wanted = np.array([sizes[i] for i in last]), np.array([chance[i] for i in last])
        words = np.abs(subsets @ size - wanted @ size) / max(1.0, size.mean())
        number = np.abs(subsets.sum(axis=1) - wanted.sum())
        best = subsets[np.argmin(words + COUNT_WEIGHT * number)]
        for i, taken in zip(last, best.tolist()):
            chance[i] = float(taken)
    return chance


def _flight(seed: int, land: bool) -> Callable[[tuple[pa.Scalar, ...], pa.Table], pa.Table]:
    def fly(group: tuple[pa.Scalar, ...], part: pa.Table) -> pa.Table:
        part = part.sort_by([("size", "descending"), ("_order", "ascending"), ("key", "ascending")])
        draw = random.Random(f"{seed}|{group[0].as_py()}|{group[1].as_py()}|{len(part)}")
        chance = balance(part["size"].to_pylist(), part["chance"].to_pylist(), draw, land)
        part = part.drop_columns(["_group", "_order"])
        return part.set_column(part.column_names.index("chance"), "chance", pa.array(chance, pa.float64()))

    return fly


def mix(
    df: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    size: str = "size",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 11,
) -> DataFrame:
    """(key, source, size, source_size, target, copies) for every row.

    ``copies`` says how often the mix takes the row, at most ``most`` rounded
    up.  The same rows and seed give the same copies.  Repeated rows are drawn
    one by one.  Null sources are a source of their own; rows of size 0 and
    null sizes count nothing.  An empty table gives an empty table.
    """
    rows = df.select(F.col(key).alias("key"), F.col(source).alias("source"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"))
    rows = session.cut_lineage(rows, "sizes")
    shares = targets(rows, weights, share, most).withColumnRenamed("source", "_source")
    joined = rows.join(checked_broadcast(shares), rows.source.eqNullSafe(F.col("_source"))).drop("_source")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    open_rows = joined.withColumn("whole", F.floor(expected + NEAR)).withColumn(
        "chance", F.greatest(F.lit(0.0), expected - F.col("whole"))
    )
    schema = open_rows.schema

    most_rows = open_rows.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    settled = []
    while True:
        groups = -(-most_rows // GROUP_ROWS)
        land = groups <= 1

        hashed = open_rows.withColumn("_order", F.xxhash64("key", "size", F.lit(seed + len(settled))))
        grouped = hashed.withColumn("_group", F.pmod("_order", F.lit(max(1, groups))))
        done = session.cut_lineage(grouped.groupBy("source", "_group").applyInArrow(_flight(seed, land), schema), "mix")
        if land:
            settled.append(done)
            break
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled.append(done.where(~is_open))
        open_rows = done.where(is_open)
        most_rows = open_rows.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    copies = (F.col("whole") + F.col("chance")).cast("int")
    return out.select(F.col("key").alias(key), F.col("source").alias(source), F.col("size").alias(size), "source_size", "target", copies.alias("copies"))
