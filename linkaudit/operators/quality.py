"""Data-quality checks: repeated rows, NULL counts, freshness."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkaudit import session
from linkaudit.operators.joins import checked_broadcast
from linkaudit.operators.repeats import split_repeats


# Copies of one row above which a group is matched through a broadcast, so
# its rows never meet in one shuffle partition.
HOT_COPIES = 1_000_000


def duplicate_rows(df: DataFrame, order: str = "seq", hot_copies: int = HOT_COPIES) -> DataFrame:
    """Rows equal to a row of lower ``order`` in every other column.

    Rows that have no copy are left out first, without a shuffle; the others
    are stored.  A partial aggregate over the whole row finds each group of copies, its
    first ``order`` and its size (grouping treats NULLs as equal and NaN as
    equal to NaN).  Only groups with two or more copies are matched back to
    the rows, with NULL-safe equality.  Groups of more than ``hot_copies``
    copies, of which there are at most ``rows / hot_copies``, are broadcast
    behind a size check, so their rows are matched where they are read;
    the others are matched by a shuffle join in which no key holds more
    than ``hot_copies`` rows.  The repeated groups are stored once, so the
    size check and the join read the same table.
    """
    rest = [c for c in df.columns if c != order]
    df = session.cut_lineage(split_repeats(df, rest)[1], "repeats")
    groups = session.cut_lineage(
        df.groupBy(*rest)
        .agg(F.min(order).alias("_first"), F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
    )

    def keyed(part: DataFrame) -> DataFrame:
        return part.select(*[F.col(c).alias(f"_k_{c}") for c in rest], "_first")

    def same_row(other: DataFrame):
        return reduce(lambda a, b: a & b, [df[c].eqNullSafe(other[f"_k_{c}"]) for c in rest])

    hot = checked_broadcast(keyed(groups.where(F.col("_copies") > hot_copies)))
    tagged = df.join(hot, same_row(hot), "left").select(*df.columns, F.col("_first").alias("_hot_first"))
    hot_rows = tagged.where(F.col("_hot_first").isNotNull()).select(
        F.col(order).alias("seq"), F.col("_hot_first").alias("first_seq"), "site_id"
    )
    cold = tagged.where(F.col("_hot_first").isNull()).select(*df.columns)
    cold_groups = keyed(groups.where(F.col("_copies") <= hot_copies))
    cold_rows = cold.join(cold_groups, [cold[c].eqNullSafe(cold_groups[f"_k_{c}"]) for c in rest]).select(
        F.col(order).alias("seq"), F.col("_first").alias("first_seq"), "site_id"
    )
    return hot_rows.unionByName(cold_rows).where(F.col("seq") != F.col("first_seq"))


def null_counts(df: DataFrame) -> DataFrame:
    """NULLs per column (NaN counted as NULL) and the row count."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    names = []
    for f in df.schema.fields:
        c = F.col(f.name)
        missing = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f"_n_{len(names)}"))
        names.append(f.name)
    items = [
        F.struct(F.lit(n).alias("column_name"), F.col(f"_n_{i}").alias("nulls"))
        for i, n in enumerate(names)
    ]
    return (
        df.agg(*aggs)
        .select(F.explode(F.array(*items)).alias("_c"), F.col("_rows").alias("rows"))
        .select("_c.column_name", "_c.nulls", "rows")
    )
