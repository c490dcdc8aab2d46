"""Parquet tables of a data folder, read with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from linkaudit.sources import schemas

_SCHEMAS = {
    "speed_tests": schemas.SPEED_TESTS,
    "report_tests": schemas.REPORT_TESTS,
    "site_register": schemas.SITE_REGISTER,
    "published_schedule": schemas.PUBLISHED_SCHEDULE,
    "holiday_calendar": schemas.HOLIDAY_CALENDAR,
    "plan_limits": schemas.PLAN_LIMITS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class Tables:
    """Lazy handles on the tables of one data folder."""

    spark: SparkSession
    data_dir: str

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def speed_tests(self) -> DataFrame:
        return self._read("speed_tests")

    @property
    def report_tests(self) -> DataFrame:
        return self._read("report_tests")

    @property
    def site_register(self) -> DataFrame:
        return self._read("site_register")

    @property
    def published_schedule(self) -> DataFrame:
        return self._read("published_schedule")

    @property
    def holiday_calendar(self) -> DataFrame:
        return self._read("holiday_calendar")

    @property
    def plan_limits(self) -> DataFrame:
        return self._read("plan_limits")
