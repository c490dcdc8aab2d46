"""Speed quantiles of any range of dates, from one small sketch per day instead of the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkaudit.config import RAN

# Larger sketches are more exact: with 800, ranks are off by about half a percent.
SKETCH_SIZE = 800
QUANTILES = (0.05, 0.5, 0.95)


def daily_sketches(history: DataFrame) -> DataFrame:
    """(test_date, plan, tests, sketch): a mergeable quantile sketch of each day's successful download speeds per plan.

    Sketches are built in every task before the shuffle.  A new day adds its
    own rows and changes no earlier one, so the table can be appended to.
    """
    ran = history.where((F.col("status") == RAN) & F.col("down_kbps").isNotNull())
    return ran.groupBy("test_date", "plan").agg(
        F.count(F.lit(1)).alias("tests"), F.kll_sketch_agg_double("down_kbps", F.lit(SKETCH_SIZE)).alias("sketch")
    )


def _merged() -> list[Column]:
    ranks = F.array(*[F.lit(q) for q in QUANTILES])
    found = F.kll_sketch_get_quantile_double(F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)), ranks)
    return [F.sum("tests").alias("tests"), found.alias("_q")]


def _named(merged: DataFrame, keys: list[str]) -> DataFrame:
    names = ["down_p05", "down_p50", "down_p95"]
    return merged.select(*keys, "tests", *[F.get("_q", i).alias(n) for i, n in enumerate(names)])


def range_quantiles(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per plan, tests and speed quantiles of all dates from ``first`` to ``last``, both included."""
    inside = sketches.where(F.col("test_date").between(F.lit(first), F.lit(last)))
    return _named(inside.groupBy("plan").agg(*_merged()), ["plan"])


def rolling_quantiles(sketches: DataFrame, days: int) -> DataFrame:
    """Per plan and date, the quantiles of the ``days`` dates that end with it; dates without a test of any plan are left out."""
    ends = F.explode(F.sequence("test_date", F.date_add("test_date", days - 1))).alias("last_date")
    tested = sketches.select(F.col("test_date").alias("last_date")).distinct()
    parts = sketches.select("plan", "tests", "sketch", ends).join(tested, "last_date", "left_semi")
    return _named(parts.groupBy("plan", "last_date").agg(*_merged()), ["plan", "last_date"])
