"""Per-site attributes taken from the most recent extract row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_attributes(df: DataFrame, columns: list[str], order: str = "seq") -> DataFrame:
    """Each site's ``columns`` from its row with the greatest ``order``.

    ``max_by`` is a partial aggregate, so a site with many rows is reduced in
    every task before the shuffle.
    """
    picked = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(order)).alias("_last")
    return df.groupBy("site_id").agg(picked).select(
        "site_id", *[F.col(f"_last.{c}").alias(c) for c in columns]
    )


def latest_profile(recent: DataFrame) -> DataFrame:
    """Plan and contracted limits of each site's last row in extract order."""
    return latest_attributes(recent, ["plan", "up_limit", "down_limit"])


def site_attributes(recent: DataFrame) -> DataFrame:
    """Plan, beam and phase of each site's last row in extract order."""
    return latest_attributes(recent, ["plan", "beam", "phase"])


def site_master(recent: DataFrame) -> DataFrame:
    """Distinct (site, plan, beam, phase) combinations."""
    return recent.select("site_id", "plan", "beam", "phase").distinct()
