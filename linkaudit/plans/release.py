"""What to look at in a schedule that was just built, before its lists are published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkaudit import session
from linkaudit.config import PRODUCTION
from linkaudit.operators import release
from linkaudit.plans.common import recent, tables
from linkaudit.plans.scheduling import ScheduleBuild, production_schedule


def schedule_release_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and repeated sites, nulls, repeated lines and causes of the production schedule."""
    build = ScheduleBuild(recent(spark, data_dir), tables(spark, data_dir).speed_tests, PRODUCTION)
    return release.release_checks(session.cut_lineage(build.schedule, "schedule"), build.recent)


def built_schedule_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour by health and hour by phase counts of the production schedule, with totals."""
    return release.built_crosstab(production_schedule(spark, data_dir))
